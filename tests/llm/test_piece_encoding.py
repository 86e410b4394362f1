import random
import struct
import uuid
from dataclasses import replace
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from beaconlake.llm import piece_encoding, queries
from beaconlake.llm.piece_model import PieceModel
from tests.llm import corpus
from tests.support import assert_same_rows, configured, tuples


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return queries.load_piece_model(tokenizer_dir)


def reference_token_ids(model, texts, add_bos_eos=True):
    return model.processor().encode(
        [text or "" for text in texts], add_bos=add_bos_eos, add_eos=add_bos_eos
    )


def test_chunks_are_space_prefixed_words(model):
    chunks, counts = model.chunks([b"a  b\nc ", b"", "▁d".encode()])
    assert (chunks.to_pylist(), counts.tolist()) == (
        [b" a", b"  b\nc", b" ", b"  d"],
        [3, 0, 1],
    )


@pytest.mark.parametrize(
    ("splits_words", "marks", "block_bytes"),
    [(True, True, 8 << 20), (True, False, 300), (False, True, 5_000)],
)
def test_token_ids_and_decoded_texts_match_sentencepiece(
    spark, model, splits_words, marks, block_bytes
):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "▁",
        "\n",
        "\r",
        "\t",
        "a",
        "the",
        "ing",
        "é",
        "語",
        "😀",
        "1",
        ");",
        "<s>",
        "\ufffd",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(500)
    ]
    rows = corpus.make_edge_case_rows() + [
        (100 + n, text, None, None) for n, text in enumerate(random_texts)
    ]
    options = {"add_begin": marks, "add_end": marks, "block_bytes": block_bytes}
    model = replace(model, splits_words=splits_words)
    encoded_df = piece_encoding.encode(
        corpus.make_documents(spark, rows), model, ["ids", "decoded"], **options
    )

    expected_ids = reference_token_ids(model, [row[1] for row in rows], marks)
    decode = model.processor().decode
    expected = [
        (row[0], ids, decode(ids), decode(ids))
        for row, ids in zip(rows, expected_ids, strict=True)
    ]
    assert_same_rows(
        tuples(encoded_df.withColumn("text", piece_encoding.decode("ids", model))),
        expected,
    )


def test_bucket_segments_each_distinct_chunk_once(model, monkeypatch):
    segmented, segment = [], model.segmenter()
    monkeypatch.setattr(
        PieceModel,
        "segmenter",
        lambda _: lambda chunks: segmented.extend(chunks) or segment(chunks),
    )
    packets = [
        piece_encoding._serialize(chunks)
        for chunks in ([b" a", b" b"], [b" b", b" c"], [b" a"])
    ]
    requests = pa.record_batch(
        {"block": ["x", "y", "z"], "bucket": [0, 0, 0], "packet": packets}
    )
    assert (
        sum(
            map(
                len,
                piece_encoding._encode_bucket(
                    iter([requests[:1], requests[1:]]), model
                ),
            )
        )
        == 3
    )
    assert segmented == [b" a", b" b", b" c"]


def test_raises_when_documents_change_between_reads(spark, model):
    random_text_udf = F.udf(lambda: uuid.uuid4().hex, "string").asNondeterministic()
    nondeterministic_df = spark.range(3).select(
        F.col("id").alias("doc_id"), random_text_udf().alias("text")
    )
    exchange_reuse_disabled = configured(spark, {"spark.sql.exchange.reuse": "false"})
    with exchange_reuse_disabled, pytest.raises(
        PythonException, match="differed between two reads"
    ):
        piece_encoding.encode(nondeterministic_df, model).collect()


def test_reads_input_once_unless_shuffle_output_is_lost(spark, model):
    rows_read = spark.sparkContext.accumulator(0)

    def count_and_permute_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch.take(random.Random().sample(range(len(batch)), len(batch)))

    texts = [f"text {n}" for n in range(50)]
    documents = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    )
    instrumented_df = documents.mapInArrow(count_and_permute_rows, documents.schema)
    encoded_df = piece_encoding.encode(instrumented_df, model, block_bytes=30)
    jvm_context = spark.sparkContext._jsc.sc()
    first_shuffle_id = jvm_context.newShuffleId() + 1
    assert (sorted(encoded_df.collect()), rows_read.value) == (
        list(enumerate(reference_token_ids(model, texts))),
        50,
    )
    jvm_context.env().mapOutputTracker().unregisterAllMapAndMergeOutput(
        first_shuffle_id
    )
    assert (sorted(encoded_df.collect()), rows_read.value) == (
        list(enumerate(reference_token_ids(model, texts))),
        100,
    )


def test_passthrough_columns_stay_aligned_with_rows(spark, model):
    rows = [
        (n % 3, f"text {n % 2}", None if n % 4 else f"day {n}", [n, None])
        for n in range(30)
    ]
    documents = spark.createDataFrame(
        rows, "doc_id long, text string, `crawl.date` string, marks array<int>"
    )
    encoded_df = piece_encoding.encode(
        documents, model, ["decoded"], keep=["crawl.date", "marks"], block_bytes=20
    )
    assert sorted(map(repr, tuples(encoded_df))) == sorted(
        repr((n, *passthrough, text)) for n, text, *passthrough in rows
    )
    with pytest.raises(ValueError, match="its own columns"):
        piece_encoding.encode(
            documents.withColumn("IDS", F.lit(0)), model, keep=["IDS"]
        )


def test_handles_empty_tables_null_texts_and_null_ids(spark, model, no_documents):
    assert tuples(piece_encoding.encode(no_documents, model)) == []
    assert tuples(
        piece_encoding.encode(corpus.make_documents(spark, [(None,) * 4]), model)
    ) == [(None, [1, 2])]
    token_ids_df = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert tuples(token_ids_df.select(piece_encoding.decode("ids", model))) == [
        (None,),
        ("",),
    ]


def test_query_round_trips_every_text(spark, model, small_tables):
    rows = tuples(
        queries.table(spark, small_tables, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(
            rows, reference_token_ids(model, [text for _, text in rows]), strict=True
        )
    ]
    assert_same_rows(tuples(queries.piece_round_trip(spark, small_tables)), expected)


def test_rows_within_block_follow_requested_order(spark, model):
    rows = [(n % 7, f"text {n % 7}", n * 8 % 21) for n in range(21)]
    documents = spark.createDataFrame(
        rows, "doc_id long, text string, turn long"
    ).coalesce(1)
    encoded_df = piece_encoding.encode(documents, model, ["decoded"], order=["turn"])
    assert tuples(encoded_df) == [
        row[:2] for row in sorted(rows, key=lambda row: row[2])
    ]
