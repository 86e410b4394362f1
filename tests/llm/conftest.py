import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession) -> DataFrame:
    return corpus.make_documents(spark, corpus.make_edge_case_rows())


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return corpus.make_documents(spark, []).limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
