import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from beaconlake.llm import queries, sharding
from tests.llm import corpus
from tests.support import assert_same_rows, configured, data_files, records, tuples


def assert_contiguous_slots(rows):
    for shard, count in Counter(row["shard"] for row in rows).items():
        assert sorted(row["slot"] for row in rows if row["shard"] == shard) == list(
            range(count)
        )


def test_keys_are_distributed_in_proportion_to_shard_weights(spark):
    counts = dict(
        tuples(
            spark.range(60_000)
            .groupBy(sharding.shard_for_key(F.col("id"), [3, 1, 0, 2]))
            .count()
        )
    )
    assert counts == pytest.approx({0: 30_000, 1: 10_000, 3: 20_000}, rel=0.03)


@pytest.mark.parametrize(
    ("new_weights", "column", "share"),
    [
        ([1, 1, 1, 1, 1], "new_shard", 1 / 5),
        ([1, 1, 1, 2], "new_shard", 2 / 5 - 1 / 4),
        ([1, 1, 1, 0], "shard", 1 / 4),
    ],
)
def test_reassigns_keys_only_to_or_from_changed_shard(
    spark, new_weights, column, share
):
    reassigned_df = sharding.find_reassignments(
        spark.range(40_000), "id", [1, 1, 1, 1], new_weights
    )
    counts = dict(tuples(reassigned_df.groupBy(column).count()))
    assert counts == pytest.approx({len(new_weights) - 1: share * 40_000}, rel=0.05)


def test_slots_are_independent_of_partitioning_and_key_type(spark):
    expected = tuples(sharding.assign_shards(spark.range(2_000), "id", [1, 2]))
    with configured(spark, {"spark.sql.shuffle.partitions": "19"}):
        int_key_df = spark.range(2_000).repartition(7).select(F.col("id").cast("int"))
        assert_same_rows(
            tuples(sharding.assign_shards(int_key_df, "id", [1, 2])), expected
        )


def test_edge_case_rows_keep_columns_and_get_contiguous_slots(odd_documents):
    sharded_df = sharding.assign_shards(
        odd_documents.withColumn("Slot", F.lit("old")), "source", [1, 1, 1], ["doc_id"]
    )
    rows = records(sharded_df)
    assert_same_rows(tuples(sharded_df.drop("shard", "slot")), tuples(odd_documents))
    assert len({(row["source"], row["shard"]) for row in rows}) == len(
        {row[3] for row in corpus.make_edge_case_rows()}
    )
    assert_contiguous_slots(rows)


def test_each_file_contains_contiguous_slots_of_one_shard(spark, tmp_path):
    sharding.write(
        sharding.assign_shards(spark.range(500), "id", [1, 1]), str(tmp_path / "shards")
    )
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist() for file in data_files(tmp_path)
    ]
    assert all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )
    assert sum(map(len, slots_per_file)) == 500


def test_empty_input_returns_no_rows(no_documents):
    assert tuples(sharding.assign_shards(no_documents, "doc_id", [1])) == []


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        sharding.shard_for_key(F.col("id"), weights)


def test_query_returns_shard_metadata_for_every_document(spark, small_tables):
    texts = dict(
        tuples(
            queries.table(spark, small_tables, "documents").select(
                "doc_id", F.col("text").cast("binary")
            )
        )
    )
    rows = records(queries.shard_documents(spark, small_tables))
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert all(row["grown_shard"] in (row["shard"], 8) for row in rows)
    assert_contiguous_slots(rows)
