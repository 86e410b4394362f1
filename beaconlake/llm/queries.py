"""Queries that run each corpus operator with production parameters on a full table in a data directory."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.llm import (
    embedding_dedup,
    hamming_search,
    licenses,
    mixing,
    piece_encoding,
    sharding,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)
from beaconlake.llm.piece_model import PieceModel
from beaconlake.llm.url_filter import ALLOW, BLOCK, Rule
from beaconlake.sources import tables

SHARD_WEIGHTS = (1.0,) * 8
MIN_COSINE = 0.98
NUM_NEIGHBOURS = 10
QUERY_STRIDE = 50
HELD_OUT_FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(data_dir, name))


def ensure_parallelism(documents: DataFrame) -> DataFrame:
    """Return the documents with enough partitions to use every core."""
    return tables.spread(documents, ["doc_id"])


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its assignment if one more shard were added."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_scale_out = sharding.shard_for_key(
        F.col("doc_id"), (*SHARD_WEIGHTS, 1.0)
    )
    return sharding.assign_shards(metadata, "doc_id", SHARD_WEIGHTS).withColumn(
        "grown_shard", shard_after_scale_out
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's count of near-duplicates with the same label, and its connected component."""
    return embedding_dedup.find_near_duplicates(
        table(spark, data_dir, "embeddings"), MIN_COSINE, "label"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and governing license."""
    return licenses.scan(ensure_parallelism(table(spark, data_dir, "documents")))


def nearest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by sign code for each embedding whose id is divisible by 50."""
    code = hamming_search.sign_code(F.col("embedding"))
    codes = table(spark, data_dir, "embeddings").select("vec_id", code.alias("code"))
    return hamming_search.find_nearest_neighbours(
        codes.where(F.col("vec_id") % QUERY_STRIDE == 0), codes, NUM_NEIGHBOURS
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are only used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").where(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label at 0.5, and rejection flag at its language's threshold."""
    classified = toxicity.classify(
        ensure_parallelism(table(spark, data_dir, "documents")),
        training_labels(spark, data_dir),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return classified.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "lang",
        "threshold",
        "rejected",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL rules, falling back to a tree model trained on hosts labelled by abusive terms."""
    pages = table(spark, data_dir, "pages")
    return url_filter.judge(
        pages, url_filter.fit(url_filter.label_by_terms(pages)), URL_RULES
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each encoded length in the corpus, with its quantile and the tokens retained at that context length."""
    length = token_counts.encoded_length(
        "text", _get_tokenizer_path(tokenizer_dir, BYTE_BPE_FILE)
    )
    return token_counts.length_histogram(
        ensure_parallelism(table(spark, data_dir, "documents")), length
    )


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return PieceModel.load(_get_tokenizer_path(tokenizer_dir, PIECE_MODEL_FILE))


def encode_with_digests(
    documents: DataFrame,
    model: PieceModel,
    *outputs: str,
    keep: Sequence[str] = (),
    order: Sequence[str] = ()
) -> DataFrame:
    """Return each document's ``outputs``, token count, and SHA-256 digests of its token ids and decoded text."""
    all_outputs = ["packed_ids", "decoded", *outputs]
    return piece_encoding.encode(
        ensure_parallelism(documents), model, all_outputs, keep=keep, order=order
    ).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *outputs,
        *keep,
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning its token count and both digests."""
    return encode_with_digests(
        table(spark, data_dir, "documents"), load_piece_model(tokenizer_dir)
    )


def plan_mix(documents: DataFrame) -> mixing.Mix:
    """Plan a data mix with the corpus's total word count, weighting sources 5, 2, 1, 5, ... in name order."""

    def get_source_weight(source: Column) -> Column:
        position = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit(list(SOURCE_WEIGHTS))[position % len(SOURCE_WEIGHTS)]

    return mixing.plan(
        documents, get_source_weight, mixing.word_count("text"), max_epochs=MAX_EPOCHS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    return plan_mix(ensure_parallelism(table(spark, data_dir, "documents"))).uptake()


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and its connected component of near-duplicates."""
    clustered = simhash.near_duplicates(
        ensure_parallelism(table(spark, data_dir, "documents")),
        SHINGLE_WORDS,
        MAX_HAMMING_DISTANCE,
    )
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
