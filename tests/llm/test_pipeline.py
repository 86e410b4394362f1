import random
from collections import Counter
from itertools import pairwise

import corpus_pipeline
from beaconlake.llm import queries
from beaconlake.sources.scratch import materialize
from tests.llm import corpus
from tests.support import assert_same_rows, records, tuples


def write_input_tables(spark, data_dir, rows, labels):
    corpus.make_documents(spark, rows).write.parquet(
        str(data_dir / "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean = [
        (n, corpus.prose(rng, 200), "en", "web" if n % 4 else "books")
        for n in range(300)
    ]
    toxic = [(n, corpus.insulting(rng, 200), "en", "web") for n in range(300, 400)]
    duplicates = [
        (400 + n, text.replace("ba", "BA").replace(" ", "\n", 9), None, "web")
        for n, text, _, _ in clean[:20]
    ]
    blank = [(500, None, None, None), (501, "", None, None)]
    labels = [(n, int(n >= 300)) for n in range(20, 380)]
    data_dir = write_input_tables(
        spark, tmp_path, clean + toxic + duplicates + blank, labels
    )

    results = [queries.table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(df.schema == results[0].schema for df in results[:-1])
    non_toxic, deduplicated, mixed, encoded = map(records, results[1:])

    assert sorted(row["doc_id"] for row in non_toxic) == [
        row[0] for row in clean + duplicates + blank
    ]
    assert sorted(row["doc_id"] for row in deduplicated) == [*range(300), 500]
    assert Counter(row["source"] for row in mixed) == {
        "books": round(300 * 5 / 7),
        "web": round(300 * 2 / 7),
    }
    processor = queries.load_piece_model().processor()
    expected = [
        (row["doc_id"], processor.encode(row["text"], add_bos=True, add_eos=True))
        for row in mixed
    ]
    assert_same_rows([(row["doc_id"], row["ids"]) for row in encoded], expected)
    assert_same_rows(
        *(tuples(df.select("doc_id", "lang", "source")) for df in results[-2:])
    )
    assert (
        sum(row["doc_id"] == next_row["doc_id"] for row, next_row in pairwise(encoded))
        < len(encoded) / 20
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        tuples(corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], [])))
        == []
    )
