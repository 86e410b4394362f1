"""Tests for the URL filter. All URLs are synthetic."""

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from beaconlake.llm import queries, url_filter
from tests.llm import corpus
from tests.support import assert_same_rows, physical_plan, records, tuples

LABELLED_SCHEMA = "url string, blocked boolean"


def make_pages(spark, urls):
    return corpus.with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    )


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) pairs. Blocked URLs have a random host, many query parameters or a TLD unique to them."""
    rng = random.Random(seed)
    for n in range(count):
        name = corpus.prose(rng, 2).replace(" ", "")
        random_host = "".join(
            rng.choices(string.ascii_lowercase + string.digits * 2, k=18)
        )
        blocked_urls = [
            f"http://{random_host}.test/a",
            f"https://{name}.test/a?x=1&y=2&z=3&id={n}",
            f"https://{name}.junk/a/{n}",
        ]
        yield (
            (rng.choice(blocked_urls), True)
            if n % 3 == 0
            else (f"https://{name}.test/a/{n}{rng.choice(['', '?p=2'])}", False)
        )


@pytest.fixture(scope="module")
def untrained(spark):
    return url_filter.fit(spark.createDataFrame([], LABELLED_SCHEMA))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, untrained):
    cases = {
        "https://WWW.Example.ORG/es/1?q=/en/#x": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "x://com/de/\nmore://other": ("com", "/de/\nmore://other", "com/de/", "block"),
        "http://a.org?next=/": ("a.org", "", None, "allow"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://telecom/de/": ("telecom", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = url_filter.judge(
        make_pages(spark, cases), untrained, queries.URL_RULES
    )
    assert_same_rows(
        tuples(classified_df),
        [(n, *expected, 0.0) for n, expected in enumerate(cases.values())],
    )
    assert tuples(url_filter.judge(make_pages(spark, []), untrained)) == []


def test_entropy(spark):
    texts = ["", "aaaa", "ab", "https://é.test/😀?q=.*"]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    expected = [
        sum(n / len(text) * math.log2(len(text) / n) for n in Counter(text).values())
        for text in texts
    ]
    assert [
        value for (value,) in tuples(df.select(url_filter.entropy(F.col("text"))))
    ] == pytest.approx(expected)


def test_label_by_terms_matches_whole_words_in_host(spark):
    urls = {
        "http://best-CASINO7.test/": True,
        "http://roads.test/": False,
        "http://news.test/casino": False,
    }
    assert (
        dict(
            tuples(url_filter.label_by_terms(make_pages(spark, [*urls, None, "junk"])))
        )
        == urls
    )


def test_model_classifies_unseen_urls_and_rules_take_precedence(strained):
    labelled = [*generate_labelled_urls(0, 900), (None, False), ("http://x.test", None)]
    model = url_filter.fit(
        corpus.with_conflicting_columns(
            strained.createDataFrame(labelled, LABELLED_SCHEMA)
        ),
        trees=5,
    )
    urls, blocked = zip(*generate_labelled_urls(1, 300), strict=True)
    edge_cases = [
        "https://mine.junk/a/1",
        None,
        "",
        "http://long.test/" + "ab/" * 50_000,
    ]
    classified_df = url_filter.judge(
        make_pages(strained, [*urls, *edge_cases]),
        model,
        [url_filter.Rule("allow", "mine.junk")],
    )
    rows = sorted(records(classified_df), key=lambda row: row["page_id"])
    assert (
        sum(
            (row["verdict"] == "block") == label
            for row, label in zip(rows, blocked, strict=False)
        )
        >= 294
    )
    assert (rows[300]["verdict"], rows[300]["risk"] > 0.5, len(rows)) == (
        "allow",
        True,
        304,
    )
    assert "EvalPython" not in physical_plan(classified_df)
