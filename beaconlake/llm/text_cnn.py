"""A small convolutional text classifier in NumPy (Kim 2014).

Each word vector is the sum of two hashed embeddings, one for the word and one for its stem. Convolution filters of
several widths are followed by global max pooling and a logistic output layer, so an indicative phrase contributes
equally regardless of text length.

Max pooling also means that a single hash collision could cause a false positive on a long text. The hash space is
therefore large, and only buckets seen in training are stored; all others map to the zero vector.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from beaconlake.llm import arrays

_STEM_LETTERS = 5
_BUCKET_BITS = 40
# Alphanumeric lookup table for code points below U+10000; the last entry covers all higher code points.
_IS_WORD_CHAR = np.array(
    [chr(code_point).isalnum() for code_point in range(0x10000)] + [True]
)
# A word's hash is the sum of its code points, each multiplied by an odd, position-specific constant.
_HASH_MULTIPLIERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
# Long texts are hashed in chunks split at word boundaries, and convolved in batches of words.
_CHUNK_PATTERN = re.compile(r".{1,500000}\S*", re.DOTALL)
_BATCH_WORDS = 1 << 13
# The last embedding is fixed at zero and used for padding and out-of-vocabulary words.
_PADDING_ID = -1
# Label noise rate: the probability the loss assigns to label 1 without any evidence, e.g. when the label is wrong or
# dropout has masked the indicative words. Without it, the model would attribute those labels to unrelated words.
UNEXPLAINED = 0.05


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    dimensions: int = 8
    steps: int = 600
    batch_texts: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.2
    embedding_decay: float = 0.003
    word_dropout: float = 0.1
    word_swaps: float = 0.015
    seed: int = 0


def hash_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the (word, stem) hash buckets of all words, concatenated across texts, and the word count per text."""
    lowered = [text.lower() + " " for text in texts]
    positions = [np.zeros(0, np.int64)]
    buckets = [np.zeros((0, 2), np.uint64)]
    for chunk in _CHUNK_PATTERN.finditer("".join(lowered)):
        code_points = np.frombuffer(chunk[0].encode("utf-32-le"), np.uint32)
        in_word = _IS_WORD_CHAR.take(code_points, mode="clip")
        starts, stops = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        lengths = stops - starts
        terms = (
            code_points[in_word]
            * _HASH_MULTIPLIERS[
                arrays.concat_ranges(0, lengths) & (len(_HASH_MULTIPLIERS) - 1)
            ]
        )
        sums = np.cumulative_sum(terms, include_initial=True)
        offsets = arrays.sizes_to_offsets(lengths)[:-1]
        word, stem = (
            sums[offsets + sizes] - sums[offsets]
            for sizes in (lengths, lengths.clip(max=_STEM_LETTERS))
        )
        buckets.append(np.column_stack([word, ~stem]) >> (64 - _BUCKET_BITS))
        positions.append(chunk.start() + starts)
    word_offsets = np.searchsorted(
        np.concatenate(positions),
        arrays.sizes_to_offsets([len(text) for text in lowered]),
    )
    return np.concatenate(buckets), np.diff(word_offsets)


@dataclass(frozen=True)
class TextCnn:
    """A trained text CNN. ``filters`` is indexed by window position, filter and embedding dimension."""

    buckets: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        word_ids, offsets = self.padded(*self.look_up(texts))
        pooled = np.full((len(texts), len(self.weights)), -np.inf)
        for start in range(0, offsets[-1], _BATCH_WORDS):
            conv_out = self.convolve(
                word_ids[start : start + _BATCH_WORDS + len(self.filters) - 1]
            )
            in_batch = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, start + conv_out.shape[1]),
            )
            batch_max = np.maximum.reduceat(
                conv_out, (offsets[in_batch] - start).clip(min=0), axis=1
            )
            pooled[in_batch] = np.maximum(pooled[in_batch], batch_max.T)
        return self.classify(pooled)[1]

    def look_up(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the (word, stem) embedding indices of all words and the word count per text."""
        buckets, counts = hash_words(texts)
        return (
            self.buckets.get_indexer(buckets.ravel()).astype(np.int32).reshape(-1, 2),
            counts,
        )

    def padded(
        self, word_ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad the texts so that no window spans two of them. Return the padded ids and each text's window offset."""
        window_size = len(self.filters)
        offsets = arrays.sizes_to_offsets(counts + window_size)
        padded_ids = np.full((offsets[-1] + window_size - 1, 2), _PADDING_ID, np.int32)
        padded_ids[arrays.concat_ranges(offsets[:-1] + window_size, counts)] = word_ids
        return padded_ids, offsets

    def embed(self, word_ids: np.ndarray) -> np.ndarray:
        return self.embeddings.take(word_ids[..., 0], axis=0) + self.embeddings.take(
            word_ids[..., 1], axis=0
        )

    def convolve(self, word_ids: np.ndarray) -> np.ndarray:
        """Compute the output of each filter for each window."""
        vectors = self.embed(word_ids)
        num_windows = len(word_ids) - len(self.filters) + 1
        return sum(
            taps @ vectors[position : position + num_windows].T
            for position, taps in enumerate(self.filters)
        )

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the hidden features and output probabilities from the max-pooled filter outputs."""
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, np.exp(
            -np.logaddexp(0, -(features @ self.weights + self.bias))
        )


def train(
    texts: Sequence[str], labels: Sequence[int], config: TrainingConfig
) -> TextCnn:
    """Train on binary labels. If either class is missing, the score is constant: 1 with only positives, else 0."""
    labels = np.asarray(labels, np.int64)
    rng = np.random.default_rng(config.seed)
    model, filter_mask = _initialize_model(texts, labels, config, rng)
    if len(set(labels)) < 2:
        model.weights[:], model.bias[:] = 0, np.inf if labels.any() else -np.inf
        return model

    examples = [model.look_up([text])[0] for text in texts]
    unique_words = {
        word
        for word_ids in examples
        for word in word_ids.view(np.int64).ravel().tolist()
    }
    vocabulary = np.array(sorted(unique_words), np.int64).view(np.int32).reshape(-1, 2)
    optimizer = _Adam([model.filters, model.filter_bias, model.weights, model.bias])
    for step in range(config.steps):
        batch = rng.integers(len(texts), size=config.batch_texts)
        word_ids = np.concatenate([examples[index] for index in batch])
        word_ids[rng.random(len(word_ids)) < config.word_dropout] = _PADDING_ID
        # Random replacement exposes every word to label 0, which penalizes spurious correlations with label 1.
        swap_mask = rng.random(len(word_ids)) < config.word_swaps
        word_ids[swap_mask] = rng.choice(vocabulary, swap_mask.sum())
        counts = np.array([len(examples[index]) for index in batch])
        argmax_ids, vector_grad, filter_grad, *other_grads = compute_gradients(
            model, word_ids, counts, labels[batch]
        )

        lr_scale = 1 - step / config.steps
        optimizer.step(
            [filter_grad * filter_mask, *other_grads], lr_scale * config.learning_rate
        )
        model.embeddings[:] *= 1 - lr_scale * config.embedding_decay
        np.subtract.at(
            model.embeddings,
            argmax_ids,
            lr_scale * config.embedding_rate * vector_grad[..., None, :],
        )
        model.embeddings[_PADDING_ID] = 0
    return model


def compute_gradients(
    model: TextCnn, word_ids: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the word ids in the windows selected by max pooling, followed by the gradients of the mean log loss.

    The gradients are with respect to the selected word vectors, filters, filter bias, output weights and output bias.
    """
    padded_ids, offsets = model.padded(word_ids, counts)
    conv_out = model.convolve(padded_ids)
    argmax = (
        np.array(
            [part.argmax(axis=1) for part in np.split(conv_out, offsets[1:-1], axis=1)]
        )
        + offsets[:-1, None]
    )
    features, scores = model.classify(conv_out[np.arange(len(conv_out)), argmax])

    sample_weights = 1 - labels * UNEXPLAINED / (
        UNEXPLAINED + (1 - UNEXPLAINED) * scores
    )
    logit_grad = (sample_weights * (scores - labels) / len(labels)).astype(
        features.dtype
    )
    pooled_grad = logit_grad[:, None] * model.weights * (features > 0)
    argmax_ids = padded_ids[argmax + np.arange(len(model.filters))[:, None, None]]
    vector_grad = np.einsum("tf,pfd->ptfd", pooled_grad, model.filters)
    filter_grad = np.einsum("tf,ptfd->pfd", pooled_grad, model.embed(argmax_ids))
    return (
        argmax_ids,
        vector_grad,
        filter_grad,
        pooled_grad.sum(axis=0),
        logit_grad @ features,
        logit_grad.sum(keepdims=True),
    )


def _initialize_model(
    texts: Sequence[str],
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[TextCnn, np.ndarray]:
    """Return an untrained model and a mask of the taps that lie within each filter's width.

    Max pooling propagates gradients to only a few words per text, so a randomly initialized model overfits to rare
    words instead of learning the indicative ones. Each embedding is therefore scaled by its bucket's evidence score.
    Buckets are assigned to dimensions round-robin, and each filter initially reads one dimension. Different indicative
    words thus activate different filters and add up, while a single ambiguous word has little effect.
    """
    buckets, evidence = _score_buckets(texts, labels)
    widths = np.repeat(config.widths, config.filters_per_width)
    filter_mask = (np.arange(widths.max())[:, None] < widths)[..., None]
    basis = np.eye(config.dimensions)
    evidence = np.append(evidence, 0)
    rank = np.argsort(np.argsort(-evidence, kind="stable"))
    embeddings = evidence[:, None] * rng.normal(basis[rank % len(basis)], 0.1)
    taps = rng.normal(
        basis[np.arange(len(widths)) % len(basis)],
        0.1,
        (*filter_mask.shape[:2], len(basis)),
    )
    params = (
        embeddings,
        taps * filter_mask / widths[:, None],
        np.zeros(len(widths)),
        np.ones(len(widths)),
        np.full(1, -3),
    )
    return (
        TextCnn(pd.Index(buckets), *(param.astype(np.float32) for param in params)),
        filter_mask,
    )


def _score_buckets(
    texts: Sequence[str], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return buckets seen in multiple texts, scored by how far their positive rate's lower bound exceeds the prior."""
    text_buckets = [np.unique(hash_words([text])[0]) for text in texts]
    empty = [np.zeros(0, np.uint64)]
    buckets, doc_freq = np.unique(
        np.concatenate(empty + text_buckets), return_counts=True
    )
    buckets = buckets[doc_freq > 1]
    doc_freq = doc_freq[doc_freq > 1]
    positive_buckets = np.sort(
        np.concatenate(
            empty + [text_buckets[index] for index in np.flatnonzero(labels)]
        )
    )
    positives = np.searchsorted(positive_buckets, buckets, "right") - np.searchsorted(
        positive_buckets, buckets, "left"
    )
    # Lower bound of the Wilson score interval with z = 2.
    lower_bound = (
        positives + 2 - 2 * np.sqrt(positives * (doc_freq - positives) / doc_freq + 1)
    ) / (doc_freq + 4)
    prior = labels.sum() / (len(labels) + 1)
    return buckets, ((lower_bound - prior) / (1 - prior)).clip(min=0)


class _Adam:
    """Adam optimizer (Kingma and Ba 2015). Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, grads: list[np.ndarray], lr: float) -> None:
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), grad in zip(self._state, grads, strict=True):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**self._steps)) + 1e-8)
            )
