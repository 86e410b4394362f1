"""Small test corpora. All text is synthetic, including the toxic samples."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"
TOXIC_WORDS = ("nitwit", "dunderhead", "blockhead", "numbskull")

# Names that operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_verdict",
    "_turn",
    "_place",
    "_carry",
    "_group",
    "component",
    "component_id",
    "fingerprint",
    "score",
    "threshold",
    "rejected",
    "size",
    "taken",
    "block",
    "bucket",
    "ids",
    "n_tokens",
    "documents",
    "notices",
    "license",
    "node",
    "pool",
    "host",
    "path",
    "rule",
    "verdict",
    "features",
    "probability",
    "serial",
    "rank",
    "_threshold",
    "_language",
    "turn",
)

_SYLLABLES = ("ba", "de", "fi", "go", "ku", "la", "me", "ni", "po", "ré", "sü", "ta")


def prose(rng: random.Random, words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


def insulting(rng: random.Random, words: int) -> str:
    tokens = prose(rng, words).split() + rng.sample(TOXIC_WORDS, 2)
    rng.shuffle(tokens)
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty, blank and very long texts, special characters, and duplicate texts and rows."""
    rng = random.Random(1)
    duplicate_text = prose(rng, 300)
    texts = [
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "one",
        "One TWO",
        "a  b   c ",
        "  leading",
        "▁marker ▁ in▁side▁",
        "<s> </s> <unk> <|endoftext|>",
        "nul\x00byte\x1c no-break\u00a0space ﬁ É İ",
        "漢字のテキスト 😀\nnext line\r\n",
        " " * 70 + "x",
        "x" * 20_000,
        "again " * 3_000,
        prose(rng, 70_000),
        duplicate_text,
        duplicate_text,
        duplicate_text + " more",
        *(prose(rng, rng.randint(1, 200)) for _ in range(40)),
    ]
    rows = [
        (n, text, ("en", "de", None)[n % 3], ("web", "web", "Books", None)[n % 4])
        for n, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[20],
        rows[20],
        (None, prose(rng, 50), "en", "web"),
        (-(2**62), prose(rng, 50), "", ""),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))


def compute_component_ids(
    ids: Sequence[int | None], edges: Sequence[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component, given ``edges`` as pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
