"""Detect license notices in text using patience alignment against templates.

Spark prefilters for texts that contain a required keyword of some template. Each template is then aligned with a
window around every occurrence of its rarest keyword. Local alignment keeps a notice's words unique regardless of
text length, and prevents scattered words from producing a false match.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from beaconlake.llm import frames, patience
from beaconlake.llm.license_templates import CATEGORIES, TEMPLATES, Template

_WORD_PATTERN = re.compile(r"[^\W_]+")
_NOTICES_SCHEMA = "array<struct<license: string, category: string, coverage: double, start: int, end: int>>"


@dataclass(frozen=True)
class Notice:
    """A template match at character offsets ``[start, end)``, with the fraction of template words matched."""

    license: str
    category: str
    coverage: float
    start: int
    end: int


@dataclass(frozen=True)
class _Pattern:
    """A tokenized template: its lowercase words and the positions of its required keywords (``telling``)."""

    template: Template
    words: tuple[str, ...]
    telling: tuple[int, ...]

    @classmethod
    def of(cls, template: Template) -> "_Pattern":
        parts = enumerate(re.split("[{}]", template.wording.lower()))
        words = [
            (word, part_idx % 2)
            for part_idx, part in parts
            for word in _WORD_PATTERN.findall(part)
        ]
        keyword_positions = tuple(
            pos for pos, (_, is_keyword) in enumerate(words) if is_keyword
        )
        if not keyword_positions or template.category not in CATEGORIES:
            raise ValueError(
                f"a template needs a word in braces and one of the categories {CATEGORIES}: {template}"
            )
        return cls(template, tuple(word for word, _ in words), keyword_positions)


def find_notices(
    text: Column | str,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> Column:
    """Return a text's notices in order, or an empty array for null. Case, punctuation and line breaks are ignored.

    A match needs all of a template's required keywords and at least ``min_coverage`` of its words, and the matched
    words must make up at least that fraction of the matched span. Overlaps are resolved by most matched words, then
    highest coverage, then template order.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError(
            f"the coverage must be above 0 and at most 1, not {min_coverage}"
        )
    patterns = [_Pattern.of(template) for template in templates]
    arrow_type = to_arrow_type(DataType.fromDDL(_NOTICES_SCHEMA))

    def kernel(texts: list[bytes]) -> pa.Array:
        results = (
            _scan(raw.decode(errors="replace"), patterns, min_coverage) if raw else []
            for raw in texts
        )
        return pa.array(
            [[asdict(notice) for notice in notices] for notices in results], arrow_type
        )

    keywords = sorted(
        {
            max((pattern.words[pos] for pos in pattern.telling), key=len)
            for pattern in patterns
        }
    )
    has_keyword = F.regexp_like(
        text, F.lit(f"(?<![A-Za-z0-9])(?iu:{'|'.join(keywords)})(?![A-Za-z0-9])")
    )
    return frames.apply_text_kernel(
        F.when(has_keyword, F.coalesce(text)), lambda: kernel, _NOTICES_SCHEMA
    )


def scan(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each document's ``doc_id``, effective ``license``, ``category`` and ``coverage``, and all ``notices``.

    The most restrictive notice takes precedence, with ties broken by highest coverage and then earliest position.
    The three fields are null if there is no notice, as with null or empty text. Duplicate rows are all returned.
    Extra columns are ignored, and empty input produces empty output.
    """

    def precedence_key(notice: Column) -> Column:
        strictness = F.array_position(F.lit(list(CATEGORIES)), notice["category"])
        return F.struct(
            strictness, notice["coverage"], -notice["start"], notice.alias("notice")
        )

    notices_df = documents.select(
        "doc_id", find_notices("text", templates, min_coverage).alias("notices")
    )
    resolved_df = notices_df.withColumn(
        "governing", F.array_max(F.transform("notices", precedence_key))["notice"]
    )
    return resolved_df.select(
        "doc_id",
        "governing.license",
        "governing.category",
        "governing.coverage",
        "notices",
    )


def _scan(text: str, patterns: Sequence[_Pattern], min_coverage: float) -> list[Notice]:
    tokens = list(_WORD_PATTERN.finditer(text))
    words = [token[0].lower() for token in tokens]
    positions = defaultdict(list)
    for pos, word in enumerate(words):
        positions[word].append(pos)

    matches = [
        (pairs, pattern)
        for pattern in patterns
        for pairs in _find_alignments(words, positions, pattern, min_coverage)
    ]
    covered_positions, notices = set(), []
    for pairs, pattern in sorted(
        matches, key=lambda match: (-len(match[0]), len(match[1].words))
    ):
        span = range(pairs[0][0], pairs[-1][0] + 1)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            template = pattern.template
            start = tokens[span[0]].start()
            end = tokens[span[-1]].end()
            notices.append(
                Notice(
                    template.license,
                    template.category,
                    len(pairs) / len(pattern.words),
                    start,
                    end,
                )
            )
    return sorted(notices, key=lambda notice: notice.start)


def _find_alignments(
    words: list[str],
    positions: dict[str, list[int]],
    pattern: _Pattern,
    min_coverage: float,
) -> Iterator[list[patience.Pair]]:
    """Yield a template's alignments that meet the coverage and keyword requirements, with absolute text positions."""
    size = len(pattern.words)
    seed = min(pattern.telling, key=lambda pos: len(positions[pattern.words[pos]]))
    for hit in positions[pattern.words[seed]]:
        # Try the unpadded window first: padding allows for inserted words but may overlap a neighbouring notice.
        for padding in (0, int(size / min_coverage) - size):
            start = max(0, hit - seed - padding)
            pairs = _trim_alignment(
                patience.align(
                    words[start : hit - seed + size + padding], pattern.words
                ),
                min_coverage,
            )
            if len(pairs) >= min_coverage * size and {
                pos for _, pos in pairs
            }.issuperset(pattern.telling):
                yield [
                    (start + text_pos, template_pos) for text_pos, template_pos in pairs
                ]
                if len(pairs) == size:
                    break


def _trim_alignment(
    pairs: list[patience.Pair], min_density: float
) -> list[patience.Pair]:
    """Drop outlying matches from the ends of an alignment until its match density reaches ``min_density``."""
    while pairs and len(pairs) < min_density * (pairs[-1][0] - pairs[0][0] + 1):
        pairs = (
            pairs[1:]
            if pairs[1][0] - pairs[0][0] > pairs[-1][0] - pairs[-2][0]
            else pairs[:-1]
        )
    return pairs
