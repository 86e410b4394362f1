"""Convert raw documents to training tokens: filter toxic text, drop near-duplicates, mix sources and tokenize.

Each stage takes a Spark session, the previous stage's output and the data directory. Each result is checkpointed as
Parquet under ``spark.checkpoint.dir``, so losing an executor never recomputes an earlier stage.

    spark-submit corpus_pipeline.py <data folder> <new output folder>
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.llm import queries, simhash, toxicity
from beaconlake.session import build_session
from beaconlake.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold for their language."""
    return toxicity.drop_toxic(
        queries.ensure_parallelism(docs), queries.training_labels(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(
        queries.ensure_parallelism(docs),
        queries.SHINGLE_WORDS,
        queries.MAX_HAMMING_DISTANCE,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents in the order of the mixing schedule. Each document appears zero to three times."""
    docs = queries.ensure_parallelism(docs)
    return queries.plan_mix(docs).resample(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ids, digests of the ids and decoded text, language and source.

    Rows are encoded in storage order, so sources stay interleaved and repeated documents stay spaced apart.
    """
    indexed_docs = docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.monotonically_increasing_id().alias("turn"),
    )
    return queries.encode_with_digests(
        indexed_docs,
        queries.load_piece_model(),
        "ids",
        keep=["lang", "source"],
        order=["turn"],
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    data_folder, output_folder = sys.argv[1:]
    run(build_session(), data_folder).write.parquet(output_folder)
