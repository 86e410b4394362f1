import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from beaconlake.llm import queries, text_cnn, toxicity
from tests.llm import corpus
from tests.support import assert_same_rows, configured, physical_plan, records, tuples

LABEL_SCHEMA = "doc_id long, toxic int"
FAST_TRAINING = text_cnn.TrainingConfig(steps=150)


def examples(seed, count):
    rng = random.Random(seed)
    labels = [int(n % 5 == 0) for n in range(count)]
    return [
        (corpus.insulting if label else corpus.prose)(rng, rng.randint(5, 150))
        for label in labels
    ], labels


@pytest.fixture(scope="module")
def model():
    return text_cnn.train(*examples(0, 500), text_cnn.TrainingConfig())


def test_held_out_texts_are_classified_correctly(model):
    texts, labels = examples(1, 500)
    assert np.mean((model.scores(texts) >= 0.5) == labels) >= 0.99


def test_detects_insults_at_any_position_without_leaking_across_batch(model):
    filler = corpus.prose(random.Random(2), 150_000)
    texts = [
        filler,
        f"{filler} NITWIT, blockhead!",
        "",
        f"“Nitwit” blockhead {filler}",
        "ba",
    ]
    scores = model.scores(texts)
    assert (scores >= 0.5).tolist() == [False, True, False, True, False]
    assert scores == pytest.approx(
        [model.scores([text])[0] for text in texts], abs=1e-5
    )


def test_multiple_ambiguous_words_score_higher_than_one():
    rng = random.Random(6)
    ambiguous = [
        f"{n:02}rude" for n in range(40)
    ]  # Synthetic words; a clean text may also contain one.
    labels = np.arange(2_000) % 5 == 0
    counts = [
        rng.randint(3, 5) if label else int(rng.random() < 0.15) for label in labels
    ]
    texts = [
        " ".join(
            f"{word} {corpus.prose(rng, 60 // (count + 1))}"
            for word in ["", *rng.sample(ambiguous, count)]
        )
        for count in counts
    ]
    model = text_cnn.train(texts[:1_000], labels[:1_000], text_cnn.TrainingConfig())
    assert np.mean((model.scores(texts[1_000:]) >= 0.5) == labels[1_000:]) >= 0.98


def test_gradients_match_finite_differences():
    texts, labels = examples(3, 30)
    trained = text_cnn.train(texts, labels, replace(FAST_TRAINING, steps=5))
    layers = ("filters", "filter_bias", "weights", "bias")
    model = replace(
        trained,
        **{
            name: getattr(trained, name).astype(float)
            for name in ("embeddings", *layers)
        },
    )
    # Add noise: zero embeddings and filter weights cause pooling ties, where the loss is not differentiable.
    for layer in (model.embeddings, model.filters):
        layer += np.random.default_rng(1).normal(0, 0.01, layer.shape)
    pooled_ids, vector_grads, *layer_grads = text_cnn.compute_gradients(
        model, *model.look_up(texts), np.array(labels)
    )
    embedding_grad = np.zeros_like(model.embeddings)
    np.add.at(embedding_grad, pooled_ids, vector_grads[..., None, :])

    def loss(name, delta):
        scores = replace(model, **{name: getattr(model, name) + delta}).scores(texts)
        return -np.log(
            np.where(labels, scores + text_cnn.UNEXPLAINED * (1 - scores), 1 - scores)
        ).mean()

    for name, grad in zip(
        ("embeddings", *layers), (embedding_grad, *layer_grads), strict=True
    ):
        delta = np.random.default_rng(0).normal(0, 1e-8, grad.shape)
        assert loss(name, delta) - loss(name, -delta) == pytest.approx(
            2 * (grad * delta).sum(), rel=1e-3
        )


class OverfitModelStub:
    """Stub network that memorizes its training examples and gives unseen insults a low score."""

    def __init__(self, texts, labels, config):
        self.examples = list(zip(texts, labels, strict=True))

    def scores(self, texts):
        memorized = dict(self.examples)
        return np.array(
            [
                memorized.get(text, 0.305 * any(map(text.count, corpus.TOXIC_WORDS)))
                for text in texts
            ],
            float,
        )


def test_fit_respects_sample_limits_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(text_cnn, "train", OverfitModelStub)
    texts, labels = examples(4, 400)
    documents = corpus.make_documents(
        spark, [(n, text, "en", "web") for n, text in enumerate(texts)]
    )
    labels_df = spark.createDataFrame(
        [*enumerate(labels), (None, 1), (1, None), (0, 0)], LABEL_SCHEMA
    )
    samples = [
        toxicity.fit(documents, labels_df, sample_rows=60).network.examples,
        toxicity.fit(
            documents.repartition(7), labels_df.repartition(3), sample_rows=60
        ).network.examples,
        toxicity.fit(documents, labels_df, sample_bytes=10_000).network.examples,
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 60
    assert 5_000 < sum(len(text.encode()) for text, _ in samples[2]) <= 10_000
    assert set(samples[0] + samples[2]) <= set(zip(texts, labels, strict=True))


def test_threshold_calibration_is_robust_to_overfitting(spark, monkeypatch):
    monkeypatch.setattr(text_cnn, "train", OverfitModelStub)
    texts, labels = examples(8, 300)
    documents = corpus.make_documents(
        spark, [(n, text, "en", "web") for n, text in enumerate(texts)]
    )
    labels_df = spark.createDataFrame(list(enumerate(labels[:200])), LABEL_SCHEMA)
    classified_df = toxicity.classify(documents, labels_df).select(
        "doc_id", "threshold", "rejected"
    )
    assert_same_rows(
        tuples(classified_df), [(n, 0.3, bool(label)) for n, label in enumerate(labels)]
    )
    filtered_df = toxicity.drop_toxic(documents, labels_df).select("doc_id")
    assert_same_rows(
        tuples(filtered_df), [(n,) for n, label in enumerate(labels) if not label]
    )


def test_calibrates_threshold_per_language(spark):
    class_scores = {"harsh": (0.705, 0.9), "mild": (0.1, 0.305), None: (0.1, 0.9)}
    rows = [
        (lang, scores[label], label)
        for lang, scores in class_scores.items()
        for label in (0, 1)
        for _ in range(20)
    ]
    rows.append(("rare", 0.8, 0))
    scores = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], ["doc_id", "lang", "score", "toxic"]
    )
    assert dict(tuples(toxicity.calibrate(scores, scores))) == {
        "harsh": 0.71,
        "mild": 0.3,
        None: 0.5,
        "rare": 0.5,
    }


def test_drops_only_toxic_rows_from_edge_case_documents(spark, model, odd_documents):
    insult = corpus.insulting(random.Random(5), 30)
    toxic_df = corpus.make_documents(
        spark,
        [
            (900, insult, None, None),
            (None, insult, "en", "web"),
            (4, insult, "xx", "web"),
        ],
    )
    labels_df = spark.createDataFrame([(900, 1), (5, 0)], LABEL_SCHEMA)
    filtered_df = toxicity.drop_toxic(
        odd_documents.union(toxic_df), labels_df, toxicity.Classifier(model)
    )
    assert_same_rows(tuples(filtered_df), tuples(odd_documents))


@pytest.mark.parametrize("broadcast_limit", ["10mb", "1kb"])
def test_filter_matches_calibrated_predictions_without_shuffling_text(
    spark, model, broadcast_limit
):
    texts, labels = examples(7, 200)
    rows = [
        (n, text, ("en", "strict", None)[n % 3], "web") for n, text in enumerate(texts)
    ]
    documents = corpus.make_documents(spark, rows)
    labels_df = spark.createDataFrame(
        [(n, int(labels[n] or lang == "strict")) for n, _, lang, _ in rows[:150]],
        LABEL_SCHEMA,
    )
    biased_classifier = toxicity.Classifier(replace(model, bias=model.bias + 2))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        predictions = records(
            toxicity.classify(documents, labels_df, biased_classifier)
        )
        filtered_df = toxicity.drop_toxic(documents, labels_df, biased_classifier)
        assert_same_rows(
            tuples(filtered_df.select("doc_id")),
            [(row["doc_id"],) for row in predictions if not row["rejected"]],
        )
        assert "hashpartitioning" not in physical_plan(filtered_df)
    assert filtered_df.schema == documents.schema
    assert any(row["rejected"] and row["score"] < 0.5 for row in predictions)


def test_rejects_nothing_without_labels(spark, odd_documents, no_documents):
    labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    expected = [
        (doc_id, lang, 0.0, 0.5, False)
        for doc_id, _, lang, _ in corpus.make_edge_case_rows()
    ]
    assert_same_rows(tuples(toxicity.classify(odd_documents, labels_df)), expected)
    assert tuples(toxicity.classify(no_documents, labels_df)) == []


def test_toxicity_scores_query_ranks_held_out_documents(spark, medium_tables):
    scored_df = queries.toxicity_scores(spark, medium_tables).join(
        queries.table(spark, medium_tables, "labels"), "doc_id"
    )
    rows = records(scored_df.where("held_out"))
    toxic_scores, clean_scores = (
        np.array([row["score"] for row in rows if row["toxic"] == label])
        for label in (1, 0)
    )
    assert np.mean(np.sign(toxic_scores[:, None] - clean_scores) + 1) / 2 > 0.8
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows)
    is_held_out = F.col("doc_id").isin([row["doc_id"] for row in rows])
    assert queries.training_labels(spark, medium_tables).where(is_held_out).isEmpty()
