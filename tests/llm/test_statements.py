"""Test that queries match their reference SQL on both typical tables and synthetic edge-case tables."""

import math
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from beaconlake.llm import queries, sql
from tests.llm import corpus
from tests.support import assert_same_rows, tuples


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    chained_vectors = [
        [math.cos(0.15 * step), math.sin(0.15 * step)] for step in (4, 0, 2, 1, 3, 3, 9)
    ]
    vectors = [
        *chained_vectors,
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    labelled_vectors = [(vector, label) for label in (0, 1, None) for vector in vectors]
    hosts = [
        "org",
        "A.Example.ORG",
        "notexample.org",
        "casino.com",
        "telecom",
        "É.com:80",
        "",
    ]
    paths = ["", "/", "/es/1?q=/de/", "/en/12#top", "/de/", "/fr/x", "?next=/de/"]
    urls = [
        None,
        "",
        "example.org/es/",
        *(f"https://{host}{path}" for host in hosts for path in paths),
    ]
    tables = {
        "documents": (
            [(n, *row[1:]) for n, row in enumerate(corpus.make_edge_case_rows())],
            corpus.SCHEMA,
        ),
        "embeddings": (
            [(n, *row) for n, row in enumerate(labelled_vectors)],
            "vec_id long, embedding array<float>, label int",
        ),
        "pages": (list(enumerate(urls)), "page_id long, url string"),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


@pytest.fixture(params=["medium_tables", "odd_corpus"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_matches(result_df, reference_sql, data_dir, table_name):
    path = Path(data_dir, f"{table_name}.parquet")
    connection = duckdb.connect()
    connection.read_parquet(
        str(path / "*.parquet" if path.is_dir() else path)
    ).create_view(table_name)
    expected = connection.sql(reference_sql)
    assert_same_rows(tuples(result_df.select(*expected.columns)), expected.fetchall())


def test_embedding_duplicates_match_sql(spark, data_dir):
    assert_matches(
        queries.embedding_duplicates(spark, data_dir),
        sql.EMBEDDING_DUPLICATES,
        data_dir,
        "embeddings",
    )


def test_url_verdicts_match_sql(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert_matches(rule_verdicts_df, sql.URL_RULINGS, data_dir, "pages")
    assert set(tuples(verdicts_df.where("rule IS NULL").select("verdict"))) == {
        ("allow",),
        ("block",),
    }


def test_mix_targets_match_sql(spark, data_dir):
    assert_matches(
        queries.source_mix(spark, data_dir), sql.MIX_TARGETS, data_dir, "documents"
    )
