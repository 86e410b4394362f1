"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

A corpus has far fewer distinct words than total words. Each distinct space-prefixed word is tokenized once, and its
token ids are joined back to every occurrence. One row per occurrence would shuffle many times the corpus size, so the
join operates on dictionary-encoded blocks of documents:

1. A single pass reduces each block to its distinct chunks and its *layout*, the dictionary code at every position.
2. The distinct chunks are hash-partitioned into the buckets of the chunk table. Each bucket tokenizes a chunk on
   first use and responds to each block with the token ids of the chunks it requested.
3. Responses and layouts are cogrouped by block, and each dictionary code is replaced with its token ids.
"""

import pickle
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from beaconlake.llm import arrays, frames
from beaconlake.llm.piece_model import PieceModel
from beaconlake.operators.columns import named
from beaconlake.operators.fence import optimizer_barrier

# Number of input partitions that share a chunk table, and its maximum bucket count. At least one bucket per partition
# keeps a bucket's chunk count within a partition's; capping the bucket count keeps each block's requests large.
_TABLE_PARTITIONS = 1024

# Number of token ids per output Arrow batch.
_BATCH_IDS = 1 << 18

_OUTPUT_TYPES = {
    "ids": ArrayType(IntegerType()),
    "packed_ids": BinaryType(),
    "decoded": StringType(),
}


def encode(
    documents: DataFrame,
    model: PieceModel,
    outputs: Sequence[str] = ("ids",),
    *,
    keep: Sequence[str] = (),
    add_begin: bool = True,
    add_end: bool = True,
    order: Sequence[str] = (),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Encode each full text, exactly matching SentencePiece with sampling disabled.

    Returns ``doc_id``, the passthrough columns in ``keep``, and the requested ``outputs``:

    - ``ids``: the list of token ids;
    - ``packed_ids``: the same ids as little-endian unsigned 32-bit integers, the format used in token files;
    - ``decoded``: the result of ``decode`` on those ids, without needing a second Python worker per task.

    Null text is treated as empty. Duplicate rows and rows with a null id are preserved. Other columns are ignored,
    and empty input produces empty output. A recomputed partition (e.g. after executor loss) must contain the same
    rows; the job fails rather than mixing inconsistent reads. Each task processes one block at a time: up to
    ``block_bytes`` of text, or a single larger document. A block contains consecutive rows of a partition sorted by
    the ``order`` columns, and its output preserves that order.
    """
    if (add_begin and model.begin_id < 0) or (add_end and model.end_id < 0):
        raise ValueError("the model has no begin or end id to add")
    if conflicting_cols := {name.lower() for name in keep} & {"doc_id", *outputs}:
        raise ValueError(
            f"the result has its own columns called {sorted(conflicting_cols)}"
        )
    passthrough = F.struct("doc_id", *map(named, keep)).alias("kept")
    # Sort so that block boundaries are deterministic across task retries.
    sorted_df = documents.sortWithinPartitions(*order, "doc_id", "text")
    texts = sorted_df.select(
        passthrough, F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    num_buckets = min(
        max(texts.rdd.getNumPartitions(), frames.get_shuffle_partitions(texts)),
        _TABLE_PARTITIONS,
    )
    passthrough_schema = texts.schema["kept"].dataType

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            block.packets()
            for block in _blocks(batches, model, num_buckets, block_bytes)
        )

    def encode_requests(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_bucket(requests, model)

    def assemble_block(layout: pa.Table, responses: pa.Table) -> pa.Table:
        ids = _assemble_document_ids(
            layout,
            responses,
            model.id_type,
            [model.begin_id] * add_begin,
            [model.end_id] * add_end,
        )
        output_builders = {
            "ids": lambda: ids,
            "packed_ids": lambda: _pack_ids(ids),
            "decoded": lambda: _decode_ids(ids, model),
        }
        batch = pa.RecordBatch.from_struct_array(layout["kept"][0].values)
        for name in outputs:
            batch = batch.append_column(name, output_builders[name]())
        return pa.Table.from_batches(
            [
                batch[row_slice]
                for row_slice in arrays.runs(ids.value_lengths().to_numpy(), _BATCH_IDS)
            ]
        )

    packet_schema = StructType.fromDDL("block string, bucket long, packet binary").add(
        "kept", ArrayType(passthrough_schema)
    )
    partition_key = F.coalesce(F.col("bucket").cast("string"), "block")
    # The optimizer barrier makes layouts and requests reuse the same shuffle, so the texts are scanned only once.
    packets = optimizer_barrier(
        texts.mapInArrow(build_packets, packet_schema)
        .withColumn("address", partition_key)
        .repartition("address")
    )
    layouts = packets.where(F.col("bucket").isNull())
    requests = packets.where(F.col("bucket").isNotNull())
    responses = requests.groupBy("address").applyInArrow(
        encode_requests, "address string, bucket long, ids binary"
    )
    cogrouped = layouts.groupBy("address").cogroup(responses.groupBy("address"))
    output_fields = [StructField(name, _OUTPUT_TYPES[name]) for name in outputs]
    return cogrouped.applyInArrow(
        assemble_block, StructType([*passthrough_schema, *output_fields])
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token id lists to text with SentencePiece. A null list decodes to null."""
    return F.arrow_udf(lambda id_lists: _decode_ids(id_lists, model), "string")(ids)


def _decode_ids(id_lists: pa.ListArray, model: PieceModel) -> pa.StringArray:
    processor = model.processor()
    texts = (
        processor.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None
        for ids in id_lists
    )
    return pa.array(texts, pa.string(), size=len(id_lists))


def _pack_ids(id_lists: pa.ListArray) -> pa.BinaryArray:
    return pa.array(
        (ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists),
        pa.binary(),
        size=len(id_lists),
    )


@dataclass(frozen=True)
class _Block:
    """A dictionary-encoded block of consecutive documents.

    ``counts`` holds the number of chunks per document. ``codes`` index into the distinct ``chunks``, which are sorted
    by bucket.
    """

    name: str
    kept: pa.StructArray
    counts: np.ndarray
    codes: np.ndarray
    chunks: np.ndarray
    buckets: np.ndarray

    def packets(self) -> pa.RecordBatch:
        """Return a null-bucket row with the layout and passthrough columns, then one chunk request row per bucket."""
        # Transpose the codes into byte planes so that their high bytes compress to almost nothing.
        byte_planes = self.codes.view(np.uint8).reshape(-1, 4).T.copy()
        bucket_ids, starts = np.unique(self.buckets, return_index=True)
        requests = [
            _serialize(bucket_chunks.tolist())
            for bucket_chunks in np.split(self.chunks, starts)[1:]
        ]
        return pa.record_batch(
            {
                "block": pa.repeat(self.name, 1 + len(requests)),
                "bucket": pa.array([None, *bucket_ids], pa.int64()),
                "packet": [_serialize((self.counts, byte_planes)), *requests],
                "kept": pa.ListArray.from_arrays(
                    [0] + [len(self.kept)] * (1 + len(requests)), self.kept
                ),
            }
        )


def _blocks(
    batches: Iterator[pa.RecordBatch],
    model: PieceModel,
    num_buckets: int,
    block_bytes: int,
) -> Iterator[_Block]:
    partition_id = TaskContext.get().partitionId()
    first_bucket = partition_id // _TABLE_PARTITIONS * num_buckets
    block_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in arrays.runs(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        )
    )
    for block_index, block_batch in enumerate(block_batches):
        chunks, counts = model.chunks(block_batch["text"].to_pylist())
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        bucket_ids = (
            first_bucket
            + np.fromiter(
                map(zlib.crc32, distinct_chunks), np.int64, len(distinct_chunks)
            )
            % num_buckets
        )
        order = np.argsort(bucket_ids, kind="stable")
        codes = np.argsort(order).astype(np.int32)[dict_encoded.indices.to_numpy()]
        # Include the dictionary hash in the name so that a block can't be matched with another block's responses.
        name = f"{partition_id}-{block_index}-{xxhash.xxh64_hexdigest(b''.join(distinct_chunks))}"
        yield _Block(
            name,
            block_batch["kept"],
            counts,
            codes,
            distinct_chunks[order],
            bucket_ids[order],
        )


def _encode_bucket(
    requests: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    """Encode the requests for one bucket of the chunk table, tokenizing each distinct chunk only once."""
    tokenize = model.segmenter()
    cache: dict[bytes, bytes] = {}

    def get_token_ids(chunks: list[bytes]) -> list[bytes]:
        if uncached := [chunk for chunk in chunks if chunk not in cache]:
            cache.update(
                zip(
                    uncached,
                    (
                        np.array(ids, model.id_type).tobytes()
                        for ids in tokenize(uncached)
                    ),
                    strict=True,
                )
            )
        return [cache[chunk] for chunk in chunks]

    for batch in requests:
        packets = [
            _serialize(get_token_ids(_deserialize(packet)))
            for packet in batch["packet"]
        ]
        ids = pa.array(packets, pa.binary())
        yield pa.record_batch(
            {"address": batch["block"], "bucket": batch["bucket"], "ids": ids}
        )


def _assemble_document_ids(
    layout: pa.Table,
    responses: pa.Table,
    id_type: np.dtype,
    bos_ids: list[int],
    eos_ids: list[int],
) -> pa.ListArray:
    """Build the token ids of each document in a block by replacing every dictionary code with its chunk's ids."""
    counts, byte_planes = (
        _deserialize(layout["packet"][0]) if len(layout) else (None, None)
    )
    if counts is None or (counts.any() and not len(responses)):
        raise RuntimeError(
            "The documents differed between two reads. Store them before encoding them."
        )
    codes = byte_planes.T.copy().view(np.int32).ravel()

    # Append the BOS and EOS ids to the dictionary as two extra entries.
    entries = list(
        chain.from_iterable(map(_deserialize, responses.sort_by("bucket")["ids"]))
    )
    entries += [np.array(ids, id_type).tobytes() for ids in (bos_ids, eos_ids)]
    doc_boundaries = np.repeat(arrays.sizes_to_offsets(counts), 2)[1:-1]
    codes = np.insert(
        codes,
        doc_boundaries,
        np.tile([len(entries) - 2, len(entries) - 1], len(counts)),
    )

    offsets = (
        arrays.sizes_to_offsets([len(entry) for entry in entries]) // id_type.itemsize
    )
    dictionary = pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(entries), id_type).astype(np.int32)
    )
    ids_by_position = dictionary.take(codes)
    return pa.ListArray.from_arrays(
        ids_by_position.offsets.take(arrays.sizes_to_offsets(counts + 2)),
        ids_by_position.values,
    )


def _serialize(value: object) -> bytes:
    return zstandard.compress(pickle.dumps(value), 1)


def _deserialize(packet: pa.BinaryScalar) -> list | tuple:
    return pickle.loads(zstandard.decompress(packet.as_buffer()))
