"""Test that operators returning input rows preserve extra columns, regardless of name or type."""

import random

import pytest
from pyspark.sql import functions as F

from beaconlake.llm import mixing, sharding, simhash, toxicity
from tests.llm import corpus
from tests.support import assert_same_rows, configured, tuples

EDGE_CASE_COLUMNS = {
    "crawl.date": "doc_id + 1",
    "back`tick": "doc_id + 2",
    "headers": "map('id', doc_id)",
    "nested": "array(named_struct('inner', map(1, doc_id)))",
    "metadata": "parse_json(string(doc_id))",
    "_SALT": "'upper case'",
    "_key_hash": "doc_id + 3",
    "_blocks": "doc_id + 4",
}


def without_toxic(documents):
    return toxicity.drop_toxic(
        documents, documents.select("doc_id", F.lit(0).alias("toxic"))
    )


def mixed_as_they_are(documents):
    return mixing.plan(
        documents, mixing.weight_by_name({}, others=1), mixing.word_count("text")
    ).resample(documents)


def sharded(documents):
    return sharding.assign_shards(documents, "doc_id", [1, 2]).drop("shard", "slot")


def collect_as_strings(df):
    return tuples(df.select(F.struct("*").cast("string")))


@pytest.mark.parametrize(
    "operator",
    [without_toxic, simhash.drop_near_duplicates, mixed_as_they_are, sharded],
)
def test_preserves_extra_columns_with_auto_broadcast_disabled(strained, operator):
    rng = random.Random(0)
    base_df = corpus.make_documents(
        strained, [(n, corpus.prose(rng, 40), "en", "web") for n in range(120)]
    )
    documents = base_df.select(
        "*", *(F.expr(expr).alias(name) for name, expr in EDGE_CASE_COLUMNS.items())
    )
    with configured(strained, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = operator(documents)
        assert result_df.dtypes == documents.dtypes
        assert_same_rows(collect_as_strings(result_df), collect_as_strings(documents))
