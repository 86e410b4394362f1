import math
import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beaconlake.llm import queries, token_counts
from tests.llm import corpus
from tests.support import assert_same_rows, records, tuples


def reference_token_counts(tokenizer_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_token_counts_match_reference_tokenizer(spark, tokenizer_dir):
    whitespace_texts = [
        "a" + "\n" * 1_200_001 + "b",
        "a" + "\n " * 6_000 + "b" + "\n" * 12_000,
    ]
    whitespace_texts.append("\x1c" * 11_000 + "\n" * 10_000 + "'s")
    texts = [row[1] for row in corpus.make_edge_case_rows()] + whitespace_texts
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    length_col = token_counts.encoded_length(
        "text", os.path.join(tokenizer_dir, queries.BYTE_BPE_FILE)
    )
    assert [n for (n,) in tuples(df.select(length_col))] == reference_token_counts(
        tokenizer_dir, texts
    )


def test_histogram_statistics_match_raw_lengths(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["web", "web", None]),
            rng.choice([None, 0, 7, rng.randint(0, 30_000)]),
        )
        for _ in range(600)
    ]
    lengths_by_source = {
        source: sorted(n or 0 for row_source, n in rows if row_source == source)
        for source in ("web", None)
    }
    df = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, "source string, length int")
    )
    histogram = token_counts.length_histogram(df, F.col("length"), ["source"])

    def compute_expected_row(lengths, n):
        longer = [length for length in lengths if length > n]
        truncated_tokens = sum(min(length, n) for length in lengths)
        cdf = 1 - len(longer) / len(lengths)
        return (
            n,
            lengths.count(n),
            len(longer),
            sum(longer),
            len(lengths),
            sum(lengths),
            cdf,
            truncated_tokens,
        )

    expected = [
        (source, *compute_expected_row(lengths, n))
        for source, lengths in lengths_by_source.items()
        for n in set(lengths)
    ]
    assert_same_rows(tuples(histogram), expected)

    probabilities = [0.0, 0.25, 0.5, 0.875, 1.0]
    expected = [
        (
            source,
            probability,
            lengths[max(math.ceil(probability * len(lengths)) - 1, 0)],
        )
        for source, lengths in lengths_by_source.items()
        for probability in probabilities
    ]
    assert_same_rows(
        tuples(token_counts.quantiles(histogram, probabilities, ["source"])), expected
    )

    limits = [0, 6, 7, 2_048, 10**10]
    expected = [
        (
            source,
            limit,
            compute_expected_row(lengths, limit)[2],
            compute_expected_row(lengths, limit)[-1],
        )
        for source, lengths in lengths_by_source.items()
        for limit in limits
    ]
    assert_same_rows(
        tuples(token_counts.truncated_totals(histogram, limits, ["source"])), expected
    )


def test_empty_input_returns_empty_histogram(no_documents):
    assert tuples(token_counts.length_histogram(no_documents, F.length("text"))) == []


def test_query_counts_tokens_across_entire_corpus(spark, small_tables, tokenizer_dir):
    texts = [
        text
        for (text,) in tuples(
            queries.table(spark, small_tables, "documents").select("text")
        )
    ]
    lengths = reference_token_counts(tokenizer_dir, texts)
    rows = records(queries.token_length_histogram(spark, small_tables))
    assert {row["n_tokens"]: row["truncated_tokens"] for row in rows} == {
        limit: sum(min(length, limit) for length in lengths) for limit in lengths
    }
