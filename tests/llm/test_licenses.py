import random
import re
from itertools import combinations, pairwise

import pytest

from beaconlake.llm import licenses, patience, queries
from beaconlake.llm.license_templates import TEMPLATES, Template
from tests.llm import corpus
from tests.support import assert_same_rows, records, tuples


def is_increasing(pairs):
    return all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )


def scan_texts(spark, texts, **options):
    result_df = licenses.scan(
        corpus.make_documents(
            spark, [(n, text, "en", "web") for n, text in enumerate(texts)]
        ),
        **options,
    )
    return records(result_df.orderBy("doc_id"))


def test_increasing_subsequence_has_maximum_length():
    rng = random.Random(0)
    for size in [*range(9)] * 20:
        pairs = list(enumerate(rng.sample(range(size), size)))
        subsequence = patience.longest_increasing_subsequence(pairs)
        assert is_increasing(subsequence) and set(subsequence) <= set(pairs)
        assert not any(map(is_increasing, combinations(pairs, len(subsequence) + 1)))


def test_alignment_matches_equal_words_in_order():
    rng = random.Random(0)
    for _ in range(300):
        text, template = (
            rng.choices("abcdefghij", k=rng.randint(0, 20)) for _ in range(2)
        )
        pairs = patience.align(text, template)
        assert is_increasing(pairs) and all(text[i] == template[j] for i, j in pairs)


def test_common_words_are_matched_within_gaps():
    text = "A x the y B z the w C".split()
    template = "A the B the C".split()
    assert patience.align(text, template) == [(0, 0), (2, 1), (4, 2), (6, 3), (8, 4)]


def test_detects_each_license_template_embedded_in_text(spark):
    rng = random.Random(0)
    notice_texts = [re.sub("[{}]", "", template.wording) for template in TEMPLATES]
    texts = [
        f"{corpus.prose(rng, 80)} the\n{notice_text.upper()}\nof the {corpus.prose(rng, 80)}"
        for notice_text in notice_texts
    ]
    for template, notice_text, text, row in zip(
        TEMPLATES, notice_texts, texts, scan_texts(spark, texts), strict=True
    ):
        (notice,) = row["notices"]
        assert (row["license"], row["category"], row["coverage"]) == (
            template.license,
            template.category,
            1,
        )
        assert text[notice["start"] : notice["end"]] == notice_text.upper().rstrip(".")


def test_detects_notices_and_ignores_near_misses(spark):
    filler = corpus.prose(random.Random(0), 60_000)
    cases = {
        f"{filler} Released under the MIT License.": ["MIT"],
        "# Distributed under the Apache\n# License (version 2.0)": ["Apache-2.0"],
        "Licensed under the famous GNU General Public License, version 3": ["GPL-3.0"],
        "All rights reserved. " * 3: ["All-Rights-Reserved"] * 3,
        "Licensed under CC BY-NC 4.0. Released under the MIT License.": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "Released under the Beerware License, mit Gruß.": [],
        "Licensed under the Apache License, Version 1.1": [],
        "He released it, under protest, to the people at MIT without a license.": [],
        "Reserved rights: all.": [],
    }
    rows = scan_texts(spark, cases)
    assert [[notice["license"] for notice in row["notices"]] for row in rows] == list(
        cases.values()
    )
    assert (rows[1]["coverage"], rows[4]["license"]) == (7 / 8, "CC-BY-NC-4.0")


def test_custom_templates_and_min_coverage(spark):
    templates = [
        Template("House", "reserved", "For {internal} use by our own staff only")
    ]
    texts = ["for internal use by staff only", "for internal reasons"]
    assert [
        row["coverage"]
        for row in scan_texts(spark, texts, templates=templates, min_coverage=0.7)
    ] == [0.75, None]
    with pytest.raises(ValueError, match="braces"):
        licenses.find_notices(
            "text", [Template("House", "reserved", "no telling word")]
        )


def test_edge_case_and_empty_inputs_have_no_notices(odd_documents, no_documents):
    expected = [(row[0], None, None, None, []) for row in corpus.make_edge_case_rows()]
    assert_same_rows(tuples(licenses.scan(odd_documents)), expected)
    assert tuples(licenses.scan(no_documents)) == []


def test_query_detects_exactly_the_expected_licenses(spark, medium_tables):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "All rights reserved": "All-Rights-Reserved",
        "the MIT License": "MIT",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    texts = tuples(
        queries.table(spark, medium_tables, "documents").select("doc_id", "text")
    )
    expected = {
        (doc_id, name)
        for doc_id, text in texts
        for phrase, name in license_by_phrase.items()
        if phrase in text
    }
    rows = records(queries.license_scan(spark, medium_tables))
    assert (
        expected
        and {
            (row["doc_id"], notice["license"])
            for row in rows
            for notice in row["notices"]
        }
        == expected
    )
