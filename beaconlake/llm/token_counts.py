"""Exact token statistics from a histogram of encoded lengths.

The corpus is tokenized once, and tasks emit only lengths. ``d`` distinct lengths require about ``d * d / 2`` tokens,
so the histogram is tiny relative to the corpus. Its suffix sums give exact totals, quantiles and token counts after
truncation at any context limit. Persist it to run multiple queries without tokenizing again.
"""

import base64
import re
from collections.abc import Sequence
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.llm import frames
from beaconlake.operators.joins import with_group_totals
from beaconlake.sources.scratch import materialize

# Pre-tokenization pattern that byte-level BPE uses to split text into words before merging bytes.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# That pattern overflows the encoder's stack on very long whitespace runs. Such a run, excluding the next word's
# leading space, always forms a separate word, so it can be split out and encoded independently.
_SPACE = r"[^\S\x1c-\x1f]"
_NOT_SPACE = r"[\S\x1c-\x1f]"
_LONG_WHITESPACE_CHARS = 10_000
_LONG_WHITESPACE_PATTERN = re.compile(
    f"(?<!{_SPACE})({_SPACE}{{{_LONG_WHITESPACE_CHARS},}})(?!{_NOT_SPACE})"
)

# Number of consecutive lengths whose suffix sums are computed in one task.
_LENGTHS_PER_BUCKET = 128


def encoded_length(text: Column | str, ranks_file: str) -> Column:
    """Count the tokens in the full text using the byte-level BPE from a ``.tiktoken`` file. Null counts as zero.

    No special tokens are added, and any special-token strings in the input are encoded as ordinary text.
    """
    ranks_bytes = Path(ranks_file).read_bytes()

    def make_kernel() -> frames.TextKernel:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_bytes.splitlines())
        }
        encode_words, encode_whitespace = (
            tiktoken.Encoding(
                ranks_file, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            ).encode_ordinary
            for pattern in (_WORD_PATTERN, r"\s+")
        )

        def count_tokens(document: str) -> int:
            parts = (
                _LONG_WHITESPACE_PATTERN.split(document)
                if len(document) > _LONG_WHITESPACE_CHARS
                else [document]
            )
            return sum(
                len((encode_whitespace if i % 2 else encode_words)(part))
                for i, part in enumerate(parts)
            )

        return lambda texts: pa.array(
            [count_tokens(raw.decode(errors="replace")) for raw in texts], pa.int64()
        )

    return frames.apply_text_kernel(text, make_kernel, "long")


def length_histogram(
    documents: DataFrame, length: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Build a histogram with one row per ``by`` group and distinct ``length`` (as ``n_tokens``), containing:

    - ``documents``, the count at that length, and the suffix sums ``longer_documents`` and ``longer_tokens``;
    - the group's ``total_documents`` and ``total_tokens``;
    - ``quantile``, the fraction of documents that fit in a context of that length;
    - ``truncated_tokens``, the group's token count after truncating every document to that length.

    Null lengths count as zero, null keys form their own group, and duplicate rows are all counted. Extra columns
    are ignored, and empty input produces an empty histogram.
    """
    group_key = F.struct(F.lit(0).alias("_corpus"), *by).alias("_group")
    lengths = documents.select(
        group_key, F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens")
    )
    counts = materialize(
        lengths.groupBy("_group", "n_tokens").agg(F.count("*").alias("documents")),
        "lengths",
    )

    n_tokens = F.col("n_tokens")
    n_documents = F.col("documents")
    totals = F.sum(n_documents).alias("total_documents"), F.sum(
        n_documents * n_tokens
    ).alias("total_tokens")
    suffix_sums = frames.with_offsets(
        with_group_totals(counts, ["_group"], *totals),
        ["_group"],
        -F.floor(n_tokens / _LENGTHS_PER_BUCKET),
        [n_tokens.desc()],
        longer_documents=n_documents,
        longer_tokens=n_documents * n_tokens,
    )
    truncated_tokens = (
        F.col("total_tokens")
        - F.col("longer_tokens")
        + n_tokens * F.col("longer_documents")
    )
    return suffix_sums.select(
        *(F.col("_group")[name].alias(name) for name in by),
        *(
            "n_tokens",
            "documents",
            "longer_documents",
            "longer_tokens",
            "total_documents",
            "total_tokens",
        ),
        (_cumulative_documents() / F.col("total_documents")).alias("quantile"),
        truncated_tokens.alias("truncated_tokens"),
    )


def quantiles(
    histogram: DataFrame, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """For each group and ``share``, return the smallest ``n_tokens`` covering at least that fraction of documents."""
    fractions = [
        Fraction(probability).limit_denominator(1_000_000)
        for probability in probabilities
    ]
    ratios = (
        F.array(F.lit(fraction.numerator), F.lit(fraction.denominator))
        for fraction in fractions
    )
    numerator = F.col("_share")[0]
    denominator = F.col("_share")[1]
    exploded = histogram.withColumn(
        "_share", F.explode(F.array(*ratios).cast("array<array<long>>"))
    )
    candidates = exploded.where(
        _cumulative_documents() * denominator >= F.col("total_documents") * numerator
    )
    return candidates.groupBy(*by, (numerator / denominator).alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Count truncated documents (``cut_documents``) and total ``kept_tokens`` per group and context ``limit``."""
    limit = F.col("limit")
    n_tokens = F.col("n_tokens")
    exploded = histogram.withColumn(
        "limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    # The shortest length above the limit has the largest suffix sums, which cover all truncated documents.
    over_limit_documents, over_limit_tokens = (
        F.max(F.when(n_tokens > limit, suffix_sum).otherwise(0))
        for suffix_sum in (
            F.col("longer_documents") + F.col("documents"),
            F.col("longer_tokens") + F.col("documents") * n_tokens,
        )
    )
    kept_tokens = (
        F.max("total_tokens") - over_limit_tokens + limit * over_limit_documents
    )
    return exploded.groupBy(*by, "limit").agg(
        over_limit_documents.alias("cut_documents"), kept_tokens.alias("kept_tokens")
    )


def _cumulative_documents() -> Column:
    return F.col("total_documents") - F.col("longer_documents")
