"""Near-duplicate document detection using SimHash fingerprints (Charikar 2002) and a multi-index hashing join.

Fingerprints are deduplicated first. Each segment's table is then partitioned into blocks by the segment's prefix
bits, and skewed prefixes are salted. The Hamming ball is enumerated in two steps: Spark flips the prefix bits to pair
blocks, then each task flips the remaining bits to look up candidates in a block and verifies their full Hamming
distance. Each block pair emits at most one edge per fingerprint, so a large cluster of near-duplicates never expands
into all of its pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.llm import arrays, frames, multi_index
from beaconlake.operators.joins import Lookup
from beaconlake.sources.scratch import materialize, materialize_with_metrics

_BITS = 64
_SEED = 42
# Maximum key width of a task's direct-address table, and the number of shingles per bit-counting batch.
_TABLE_BITS = 18
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Text is split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in the XXH64 of more than half
    the shingles, counting duplicates. Text shorter than ``shingle_words`` words forms a single shingle, and null or
    blank text hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")

    def hash_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.lower().split(), shingle_words) for text in texts],
            pa.int64(),
        )

    return frames.apply_text_kernel(text, lambda: hash_batch, "long")


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        stop = min(start + _SHINGLE_BATCH_SIZE, num_shingles)
        windows = zip(
            *(words[start + offset : stop + offset] for offset in range(width)),
            strict=True,
        )
        digests = b"".join(
            [xxhash.xxh64_digest(shingle, _SEED) for shingle in map(b" ".join, windows)]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in each document's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank texts have
    fingerprint zero and are matched like any other. Duplicate rows are preserved. A null id is the minimum only if the
    component has no other id. Other columns are ignored, and empty input produces empty output.
    """
    return _cluster_documents(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per connected component: the document with the minimum id, with all its columns."""
    clustered = _cluster_documents(documents, shingle_words, max_distance)
    canonical_docs = clustered.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    canonical_keys = canonical_docs.groupBy("doc_id", "fingerprint").agg(
        F.min("key").alias("key")
    )
    deduplicated, verdict_col = frames.join_verdicts(
        documents, canonical_keys, F.lit(True)
    )
    return deduplicated.drop(verdict_col)


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select("doc_id", frames.document_key().alias("key"), fingerprint_col),
        "fingerprints",
    )
    return frames.with_component_id(
        fingerprints, "fingerprint", "doc_id", find_edges(fingerprints, max_distance)
    )


@dataclass(frozen=True)
class _Segment:
    """A fingerprint bit range from ``start``: low ``key_bits`` for table lookups, high ``prefix_bits`` for blocking."""

    start: int
    key_bits: int
    prefix_bits: int
    radius: int

    def prefix(self, value: Column) -> Column:
        return F.shiftrightunsigned(value, self.start + self.key_bits).bitwiseAND(
            (1 << self.prefix_bits) - 1
        )

    def keys(self, values: np.ndarray) -> np.ndarray:
        return (values >> self.start) & ((1 << self.key_bits) - 1)


def _hamming_ball_masks(num_bits: int, radius: int) -> list[int]:
    return [
        mask
        for distance in range(radius + 1)
        for mask in multi_index.flips(num_bits, distance)
    ]


def _plan_segments(
    num_segments: int, num_fingerprints: int, max_distance: int, block_rows: int
) -> list[_Segment]:
    """Plan segments whose radii cover ``max_distance``, sizing prefixes so that uniform data half-fills the blocks."""
    layout = []
    for index, bits in enumerate(
        multi_index.segments(_BITS, num_segments)[: max_distance + 1]
    ):
        prefix_bits = min(
            len(bits),
            max(
                len(bits) - _TABLE_BITS,
                (2 * num_fingerprints // block_rows).bit_length(),
            ),
        )
        layout.append(
            _Segment(
                bits.start,
                len(bits) - prefix_bits,
                prefix_bits,
                (max_distance - index) // num_segments,
            )
        )
    return layout


def _estimate_cost(layout: list[_Segment], num_fingerprints: int) -> float:
    """Estimate probes, collisions and table slots per fingerprint. Larger corpora favour fewer, wider segments."""
    cost = 0.0
    for segment in layout:
        num_bits = segment.key_bits + segment.prefix_bits
        num_probes = sum(
            math.comb(num_bits, distance) for distance in range(segment.radius + 1)
        )
        cost += num_probes * (1 + num_fingerprints / 2**num_bits) + min(
            2**segment.key_bits, 2**num_bits / max(num_fingerprints, 1 << 20)
        )
    return cost


def find_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    segments: int | None = None,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return ``fingerprint`` edges that yield the same connected components as all pairs within ``max_distance``.

    By default, the number of ``segments`` is chosen from the fingerprint count. ``block_rows`` is the target number of
    fingerprints on each side of a block join. Both settings only affect performance.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(
            f"the distance must lie between 0 and {_BITS - 1} bits, not at {max_distance}"
        )
    distinct_fingerprints, metrics = materialize_with_metrics(
        fingerprints.select("fingerprint").distinct(), "distinct", n=F.count("*")
    )
    num_fingerprints = metrics["n"] or 0
    layouts = (
        _plan_segments(num_segments, num_fingerprints, max_distance, block_rows)
        for num_segments in ([segments] if segments else (2, 3))
    )
    layout = min(
        layouts, key=lambda candidate: _estimate_cost(candidate, num_fingerprints)
    )

    prefixes = F.array(*(segment.prefix(F.col("fingerprint")) for segment in layout))
    entries = distinct_fingerprints.select(
        "fingerprint", F.posexplode(prefixes).alias("segment", "prefix")
    )
    num_salts = F.ceil(F.count("*") / block_rows).alias("salts")
    salt_counts = Lookup.of(
        entries.groupBy("segment", "prefix").agg(num_salts), "prefixes"
    )
    block_key = F.struct(
        "segment", "prefix", F.pmod(F.xxhash64("fingerprint"), "salts").alias("salt")
    )
    blocks = (
        salt_counts.attach_to(entries, ["segment", "prefix"])
        .groupBy(block_key.alias("block"))
        .agg(F.collect_list("fingerprint").alias("values"))
    )

    pairs = _find_candidate_block_pairs(salt_counts.rows, layout)
    for side in ("left", "right"):
        pairs = pairs.join(blocks.toDF(side, f"{side}_values").hint("merge"), side)
    prefix_distance_col = F.bit_count(
        F.col("left.prefix").bitwiseXOR(F.col("right.prefix"))
    )
    join_inputs = pairs.select(
        "left.segment",
        prefix_distance_col.alias("spent"),
        "left_values",
        "right_values",
    )

    def join_block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment_index, prefix_distance, left, right in zip(
                *batch.columns, strict=True
            ):
                values = left.values.to_numpy(), right.values.to_numpy()
                yield _join_blocks(
                    *values,
                    layout[segment_index.as_py()],
                    prefix_distance.as_py(),
                    max_distance,
                )

    return join_inputs.mapInArrow(join_block_pairs, "source long, target long")


def _find_candidate_block_pairs(
    salt_counts: DataFrame, layout: list[_Segment]
) -> DataFrame:
    """Return each segment's block pairs, ``left <= right``, whose prefixes are within its Hamming radius."""

    def explode_salts(df: DataFrame, side: str, prefix_col: str) -> DataFrame:
        exploded = df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1))
        )
        return exploded.withColumn(
            side, F.struct("segment", F.col(prefix_col).alias("prefix"), "salt")
        ).drop("salt", "salts")

    def build_probes(index: int, segment: _Segment) -> DataFrame:
        masks = F.lit(
            np.array(_hamming_ball_masks(segment.prefix_bits, segment.radius), np.int64)
        )
        left_blocks = explode_salts(
            salt_counts.where(F.col("segment") == index), "left", "prefix"
        ).withColumn("mask", F.explode(masks))
        return left_blocks.select(
            "left", "segment", F.col("prefix").bitwiseXOR(F.col("mask")).alias("probe")
        )

    probes = reduce(
        DataFrame.union,
        (build_probes(index, segment) for index, segment in enumerate(layout)),
    )
    matches = probes.join(
        salt_counts.withColumnRenamed("prefix", "probe"), ["segment", "probe"]
    )
    return (
        explode_salts(matches, "right", "probe")
        .where(F.col("left") <= F.col("right"))
        .select("left", "right")
    )


def _join_blocks(
    left: np.ndarray,
    right: np.ndarray,
    segment: _Segment,
    prefix_distance: int,
    max_distance: int,
) -> pa.RecordBatch:
    values, nodes = np.unique(np.concatenate([left, right]), return_inverse=True)
    union_find = arrays.UnionFind(len(values))
    table = multi_index.SegmentTable(segment.keys(right), segment.key_bits)
    for left_indices, right_indices in table.matches(
        segment.keys(left),
        _hamming_ball_masks(segment.key_bits, segment.radius - prefix_distance),
    ):
        within_distance = (
            np.bitwise_count(
                (left[left_indices] ^ right[right_indices]).view(np.uint64)
            )
            <= max_distance
        )
        union_find.link(
            nodes[left_indices[within_distance]],
            nodes[len(left) + right_indices[within_distance]],
        )
    roots = values[union_find.root]
    return pa.record_batch(
        {"source": values[values != roots], "target": roots[values != roots]}
    )
