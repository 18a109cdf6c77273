"""Feature extraction, document scoring and in-memory training for the toxicity network.

Each word's embedding is concatenated with the pooled embeddings of its character n-grams, so out-of-vocabulary words
are recognised by their subwords. Texts are scored in overlapping windows. Borderline windows count in proportion to
their share of the text, while clearly toxic windows are not diluted by any amount of non-toxic text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.random import Generator

from mastmeter.llm.arrays import (
    Ragged,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
)
from mastmeter.llm.recurrent import Adam, Weights, forward, init_weights, sigmoid
from mastmeter.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    hash_rows,
    build_shingle_sets,
    iter_text_slices,
)

WINDOW_WORDS = 32
STRIDE_WORDS = 24

# Character n-gram sizes in bytes. Each word is padded with a space on both sides.
_NGRAM_BYTES = (4, 6, 8)

_EMBEDDING, _HIDDEN = 4, 8
_WINDOWS_AT_ONCE, _WORDS_AT_ONCE = 512, 16_384

# Number of buckets in which the sample's n-grams are counted, to keep the count tables small.
_COUNTING_FOLDS = 13

# A word or n-gram gets its own embedding only if it meets the minimum toxic-to-clean frequency ratio and the minimum
# likelihood-ratio statistic, which rules out chance. Additional features would only overfit the sample.
_MAX_FEATURES = 20_000
_LEAST_RATIO, _LEAST_STATISTIC = 8.0, 24.0

_EPOCHS = 3
_STEPS_PER_EPOCH = 120
_BATCH = 96
_LEARNING_RATE = 0.02
_WORD_DROPOUT, _RIDGE = 0.4, 0.1
_SKETCH_SHINGLES = 8

# The odds at which windows are considered clearly toxic.
_PLAIN_ODDS = 3


@dataclass(frozen=True)
class _Reading:
    """A batch of texts encoded as sliding windows over its vocabulary.

    `windows` holds indices into `words`, with `len(words)` as the padding index. Text i has the windows from
    `offsets[i]` to `offsets[i + 1]`, and always at least one.
    """

    words: np.ndarray
    grams: Ragged
    texts: Ragged
    windows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "_Reading":
        vocabulary, texts = _index_words(column)
        max_starts = np.maximum(texts.lengths - WINDOW_WORDS, 0)
        window_counts = 1 + -(-max_starts // STRIDE_WORDS)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = texts.starts[text_indices] + np.minimum(
            concat_ranges(0, window_counts) * STRIDE_WORDS, max_starts[text_indices]
        )
        positions = starts[:, None] + np.arange(WINDOW_WORDS)
        positions[positions >= texts.offsets[text_indices + 1, None]] = len(
            texts.values
        )
        windows = np.append(texts.values, np.int32(len(vocabulary)))[positions]
        chunk_starts = range(0, len(vocabulary) + 1, _WORDS_AT_ONCE)
        chunks = [
            Ragged.of(vocabulary[start : start + _WORDS_AT_ONCE])
            for start in chunk_starts
        ]
        word_hashes = np.concatenate(list(map(hash_rows, chunks)))
        ngrams = Ragged.stacked(list(map(_extract_char_ngrams, chunks)))
        return cls(
            word_hashes, ngrams, texts, windows, lengths_to_offsets(window_counts)
        )


def _index_words(column: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the lowercased vocabulary and each text as indices into it. Large samples are tokenized in slices."""
    word_chunks = []
    word_counts = [np.empty(0, np.int64)]
    for text_slice in iter_text_slices(column):
        words = Words.of(pc.utf8_lower(column[text_slice]), NON_ALPHANUMERIC)
        word_chunks.append(words.spellings.as_binary())
        word_counts.append(np.diff(words.offsets))
    encoded = (
        pa.chunked_array(word_chunks, pa.binary()).dictionary_encode().combine_chunks()
    )
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(), lengths_to_offsets(np.concatenate(word_counts))
    )


def _extract_char_ngrams(spellings: Ragged) -> Ragged:
    """Return each word's character n-grams, with the bytes of each n-gram packed into a uint64."""
    padded = np.insert(spellings.values, spellings.offsets, ord(" "))
    byte_windows = Ragged(
        sliding_uint64(padded)[:-1], spellings.offsets + np.arange(len(spellings) + 1)
    )
    remaining_bytes = (
        byte_windows.spread(byte_windows.offsets[1:])
        + 1
        - np.arange(len(byte_windows.values))
    )
    masks = np.array([(1 << 8 * size) - 1 for size in _NGRAM_BYTES], np.uint64)
    candidates = Ragged(
        (byte_windows.values[:, None] & masks).ravel(),
        byte_windows.offsets * len(masks),
    )
    return candidates.where((remaining_bytes[:, None] >= _NGRAM_BYTES).ravel())


@dataclass(frozen=True)
class _Inputs:
    """Embedding indices for each distinct word in a `_Reading` and for padding. Index 0 means out of vocabulary."""

    words: np.ndarray
    grams: Ragged

    def take(self, indices: np.ndarray) -> "_Inputs":
        starts = self.grams.offsets[indices]
        return _Inputs(
            self.words[indices],
            Ragged.cut(
                self.grams.values, starts, self.grams.offsets[indices + 1] - starts
            ),
        )

    def embed(self, weights: Weights) -> np.ndarray:
        """Concatenate each word's embedding with the tanh of its summed n-gram embeddings."""
        pooled = np.zeros((len(self.words), _EMBEDDING), np.float32)
        has_ngrams = self.grams.lengths > 0
        pooled[has_ngrams] = np.add.reduceat(
            weights["grams"][self.grams.values], self.grams.starts[has_ngrams]
        )
        return np.concatenate([weights["words"][self.words], np.tanh(pooled)], axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """The word and character n-gram vocabularies and all model weights, at most 2 MB in total."""

    words: np.ndarray
    grams: np.ndarray
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        logits = np.empty(len(texts))
        for text_slice in iter_text_slices(texts):
            encoded = _Reading.of(texts[text_slice])
            logits[text_slice] = (
                self._summaries(encoded, self._inputs(encoded)) @ self.weights["text"].T
            ).max(axis=1)
        return sigmoid(logits)

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, prior: float, seed: int = 0
    ) -> "ToxicityModel":
        """Train on texts with boolean labels, where `prior` is the toxic fraction of the full corpus.

        If either class is missing, the model predicts the prior for every text.
        """
        rng = np.random.default_rng(seed)
        keep_mask = _deduplication_mask(texts, labels)
        encoded = _Reading.of(texts.filter(keep_mask))
        labels = labels[keep_mask]
        pa.default_memory_pool().release_unused()
        model = cls._untrained(encoded, labels, rng)
        model.weights["text"] = np.array([[np.log(prior / (1 - prior)), 0, 0, 0]])
        if labels.any() and not labels.all():
            inputs = model._inputs(encoded)
            model._train_network(encoded, inputs, labels, rng)
            model.weights["text"] = _fit_text_weights(
                model._summaries(encoded, inputs), labels, prior
            )
        pa.default_memory_pool().release_unused()
        return model

    def _train_network(
        self, encoded: _Reading, inputs: _Inputs, labels: np.ndarray, rng: Generator
    ) -> None:
        """Train on windows. Labels are per text, so each epoch represents a text by its current top-scoring window."""
        optimiser = Adam(self.weights)
        clean_windows = np.flatnonzero(np.repeat(~labels, np.diff(encoded.offsets)))
        targets = np.repeat(np.float32([1, 1, 0, 0]), _BATCH // 4)
        word_scores = inputs.embed(self.weights)[:, ::_EMBEDDING].sum(axis=1)
        for epoch in range(_EPOCHS):
            window_scores = (
                self._logits(encoded, inputs)
                if epoch
                else word_scores[encoded.windows].sum(axis=1)
            )
            top_windows = encoded.offsets[:-1] + [
                row.argmax() for row in Ragged(window_scores, encoded.offsets)
            ]
            pools = (
                top_windows[labels],
                top_windows[labels],
                top_windows[~labels],
                clean_windows,
            )
            for _ in range(_STEPS_PER_EPOCH):
                batch = encoded.windows[
                    np.concatenate([rng.choice(pool, _BATCH // 4) for pool in pools])
                ]
                optimiser.step(
                    self._gradients(inputs, batch, targets, rng),
                    _LEARNING_RATE / 2**epoch,
                )

    @classmethod
    def _untrained(
        cls, encoded: _Reading, labels: np.ndarray, rng: Generator
    ) -> "ToxicityModel":
        """Select the vocabulary and initialise weights, seeding each embedding's first value with its feature score."""
        doc_frequencies = np.zeros((2, len(encoded.words)), np.int64)
        for word_indices, is_toxic in zip(encoded.texts, labels, strict=True):
            # NumPy increments a repeated index only once, so this counts document frequency.
            doc_frequencies[0 if is_toxic else 1, word_indices] += 1
        toxic_share = (doc_frequencies[0].sum() + 1) / (doc_frequencies.sum() + 2)

        def select_ngrams(bucket: int) -> tuple[np.ndarray, np.ndarray]:
            positions = np.flatnonzero(encoded.grams.values % _COUNTING_FOLDS == bucket)
            ngrams, inverse = np.unique(
                encoded.grams.values[positions], return_inverse=True
            )
            counts = (
                np.bincount(inverse, frequencies)
                for frequencies in doc_frequencies[:, encoded.grams.row_of(positions)]
            )
            selected, scores = _select_features(
                *counts, toxic_share, _MAX_FEATURES // _COUNTING_FOLDS
            )
            return ngrams[selected], scores

        def init_embeddings(scores: np.ndarray) -> np.ndarray:
            table = rng.normal(0, 0.02, (len(scores) + 1, _EMBEDDING)).astype(
                np.float32
            )
            table[1:, 0] += scores
            return table

        selected_words, word_scores = _select_features(
            *doc_frequencies, toxic_share, _MAX_FEATURES
        )
        ngrams, ngram_scores = map(
            np.concatenate,
            zip(*map(select_ngrams, range(_COUNTING_FOLDS)), strict=True),
        )
        weights = init_weights(2 * _EMBEDDING, _HIDDEN, rng)
        weights |= {
            "words": init_embeddings(word_scores),
            "grams": init_embeddings(ngram_scores / 2),
        }
        return cls(encoded.words[selected_words], ngrams, weights)

    def _inputs(self, encoded: _Reading) -> _Inputs:
        def lookup_ids(keys: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
            return pc.index_in(keys, pa.array(vocabulary)).fill_null(-1).to_numpy() + 1

        ngram_ids = lookup_ids(encoded.grams.values, self.grams)
        known_positions = np.flatnonzero(ngram_ids)
        offsets = np.append(
            np.searchsorted(known_positions, encoded.grams.offsets),
            len(known_positions),
        )
        return _Inputs(
            np.append(lookup_ids(encoded.words, self.words), 0),
            Ragged(ngram_ids[known_positions], offsets),
        )

    def _logits(self, encoded: _Reading, inputs: _Inputs) -> np.ndarray:
        embeddings = inputs.embed(self.weights)
        batches = np.split(
            encoded.windows,
            range(_WINDOWS_AT_ONCE, len(encoded.windows), _WINDOWS_AT_ONCE),
        )
        return np.concatenate(
            [
                forward(self.weights, embeddings.take(batch.T, axis=0).mT)[0]
                for batch in batches
            ]
        )

    def _summaries(self, encoded: _Reading, inputs: _Inputs) -> np.ndarray:
        """Return per-text features: intercept, max logit, and the toxic window count (log1p) and fraction (sqrt)."""
        logits = self._logits(encoded, inputs).astype(float)
        starts = encoded.offsets[:-1]
        max_logits = np.maximum.reduceat(logits, starts)
        expected_counts = np.add.reduceat(sigmoid(logits), starts)
        toxic_fractions = expected_counts / np.diff(encoded.offsets)
        return np.stack(
            [
                np.ones(len(starts)),
                max_logits,
                np.log1p(expected_counts),
                np.sqrt(toxic_fractions),
            ],
            axis=1,
        )

    def _gradients(
        self, inputs: _Inputs, windows: np.ndarray, targets: np.ndarray, rng: Generator
    ) -> Weights:
        """Compute the gradients of the mean log loss. Word dropout forces the model to use character n-grams."""
        batch_inputs = inputs.take(windows.T.ravel())
        batch_inputs.words[rng.random(len(batch_inputs.words)) < _WORD_DROPOUT] = 0
        embeddings = batch_inputs.embed(self.weights)
        logits, backward = forward(
            self.weights,
            embeddings.reshape(WINDOW_WORDS, len(windows), -1).mT,
            training=True,
        )
        gradients, input_grads = backward((sigmoid(logits) - targets) / len(windows))
        word_grads, pooled_grads = np.hsplit(
            input_grads.mT.reshape(embeddings.shape), 2
        )
        ngram_grads = np.repeat(
            pooled_grads * (1 - embeddings[:, _EMBEDDING:] ** 2),
            batch_inputs.grams.lengths,
            axis=0,
        )
        for name, rows, row_grads in (
            ("words", batch_inputs.words, word_grads),
            ("grams", batch_inputs.grams.values, ngram_grads),
        ):
            size = len(self.weights[name])
            gradients[name] = np.stack(
                [np.bincount(rows, column, size) for column in row_grads.T], axis=1
            )
        return gradients


def _select_features(
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    toxic_share: float,
    max_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Select features to embed from per-class counts. Return their indices and scaled log ratios (0 to about 1)."""
    total_counts = toxic_counts + clean_counts
    log_ratio = np.log(
        (toxic_counts / toxic_share + 1) / (clean_counts / (1 - toxic_share) + 1)
    )
    observed = (toxic_counts, toxic_share), (clean_counts, 1 - toxic_share)
    g_statistic = 2 * sum(
        count * np.log(np.maximum(count, 1) / (total_counts * share))
        for count, share in observed
    )
    candidates = np.flatnonzero(
        (log_ratio >= np.log(_LEAST_RATIO)) & (g_statistic >= _LEAST_STATISTIC)
    )
    selected = candidates[np.argsort(-g_statistic[candidates])[:max_features]]
    return selected, log_ratio[selected] / 5


def _fit_text_weights(
    features: np.ndarray, labels: np.ndarray, prior: float
) -> np.ndarray:
    """Fit two text-level classifiers whose max logit is used. One ignores the toxic fraction but needs higher odds."""
    strict_weights = _fit_logistic_regression(
        features * [1, 1, 1, 0], labels, prior
    ) - [np.log(_PLAIN_ODDS), 0, 0, 0]
    return np.stack([_fit_logistic_regression(features, labels, prior), strict_weights])


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: float
) -> np.ndarray:
    """Fit a ridge logistic regression with Newton's method, reweighting the classes to match the corpus prior."""
    sample_weights = np.where(
        labels, prior / labels.mean(), (1 - prior) / (1 - labels.mean())
    )
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = sigmoid(features @ weights)
        hessian = (
            features.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ features + _RIDGE * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (probabilities - labels)) + _RIDGE * weights,
        )
    return np.maximum(weights, [-np.inf, 0, 0, 0])


def _deduplication_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return False for near-duplicates of an earlier text with the same label, which would bias feature selection."""
    seen_by_label = {False: set(), True: set()}
    keep_mask = np.ones(len(texts), bool)
    for text_slice in iter_text_slices(texts):
        for index, shingles in enumerate(
            build_shingle_sets(
                Words.of(texts[text_slice], NON_ALPHANUMERIC).hashed(), 5
            ),
            text_slice.start,
        ):
            sketch = set(shingles[:_SKETCH_SHINGLES].tolist())
            seen_shingles = seen_by_label[labels[index]]
            keep_mask[index] = 2 * len(sketch & seen_shingles) <= len(sketch)
            seen_shingles |= sketch
    return keep_mask
