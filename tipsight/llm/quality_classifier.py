"""A document quality classifier based on supervised subword embeddings.

Words, word bigrams and character n-grams are hashed into a learned embedding table. A document is
represented by its mean feature embedding, which a softmax layer maps to probabilities for the bad
and good classes (Joulin et al., "Bag of tricks for efficient text classification", 2017).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipsight.llm.batches import map_slices, share
from tipsight.llm.columns import filter_preserving_columns, utf8_bytes

# An odd multiplier near 2**32 divided by the golden ratio, which spreads values over the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ClassifierSettings:
    """Model and training hyperparameters.

    Training uses at most `max_examples` labelled documents, sampled by a seeded hash of their ids.
    Sampling stops once `max_example_bytes` of text is reached; documents are never truncated. Small
    samples are trained for more than `epochs` epochs to reach `min_steps` updates.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    shortest_ngram: int = 2
    longest_ngram: int = 4
    epochs: int = 2
    min_steps: int = 2_000
    learning_rate: float = 0.5
    max_examples: int = 3_000
    max_example_bytes: int = 64 << 20
    seed: int = 0

    def features(self, text: bytes) -> np.ndarray:
        """Return the hash bucket of every word, word bigram and character n-gram in a text."""
        hashes = np.concatenate(list(self._hashes(text.split())))
        return (hashes * _HASH_MULTIPLIER) >> np.uint32(32 - self.bucket_bits)

    def _hashes(self, words: list[bytes]) -> Iterator[np.ndarray]:
        word_hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
        yield word_hashes
        # Hash bigrams by difference so repeated words share one embedding that learns repetition.
        yield word_hashes[1:] - word_hashes[:-1]
        if not words:
            return
        padded_text = b" %b " % b" ".join(words)
        code_points = np.frombuffer(
            padded_text.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        ngram_hashes = code_points
        for length in range(1, self.longest_ngram + 1):
            if length >= self.shortest_ngram:
                yield ngram_hashes
            ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + code_points[length:]


@dataclass(frozen=True)
class SubwordModel:
    """One embedding per hash bucket and a softmax layer over the classes bad (0) and good (1)."""

    settings: ClassifierSettings
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[bytes],
        labels: Sequence[float],
        settings: ClassifierSettings,
    ) -> SubwordModel:
        """Train with SGD on the cross-entropy loss, using linear learning rate decay."""
        rng = np.random.default_rng(settings.seed)
        dimensions = settings.dimensions
        num_positive = sum(labels)
        embeddings = np.zeros((1 << settings.bucket_bits, dimensions), np.float32)
        output_weights = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(
            np.float32
        )
        bias = np.log([len(labels) - num_positive + 1, num_positive + 1]).astype(
            np.float32
        )

        epochs = max(settings.epochs, -(-settings.min_steps // max(len(texts), 1)))
        order = [idx for _ in range(epochs) for idx in rng.permutation(len(texts))]
        for step, idx in enumerate(order):
            lr = settings.learning_rate * (1 - step / len(order))
            buckets, counts = np.unique(
                settings.features(texts[idx]), return_counts=True
            )
            frequencies = (counts / max(counts.sum(), 1)).astype(np.float32)
            feature_embeddings = embeddings.take(buckets, axis=0)
            doc_embedding = frequencies @ feature_embeddings
            target = np.float32([1 - labels[idx], labels[idx]])
            error = _softmax(doc_embedding @ output_weights + bias) - target
            # Scale the update so the mean embedding changes equally for long and short documents.
            update_scale = frequencies / max(frequencies @ frequencies, 1e-12)
            embeddings[buckets] = feature_embeddings - np.outer(
                update_scale, lr * (output_weights @ error)
            )
            output_weights -= 0.01 * lr * np.outer(doc_embedding, error)
            bias -= 0.01 * lr * error
        return cls(settings, embeddings, output_weights, bias)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> SubwordModel:
    """Train a classifier on a bounded sample of the documents labelled 1 (good) or 0 (bad).

    Other label values, null ids and labels with no matching document are ignored. For duplicate
    ids, labels are averaged and the minimum text is used. With no training examples every score is
    0.5, and with only one class every score is biased towards that class.
    """
    texts = docs.select(F.col(id_col).alias("id"), utf8_bytes(text_col).alias("text"))
    sample_order = [F.xxhash64(F.lit(settings.seed), "id"), "id"]
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("id"),
            F.col(label_col).try_cast("double").alias("label"),
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(*sample_order)
        .limit(settings.max_examples)
    )
    bytes_before = F.sum(F.length("text")).over(
        Window.orderBy(*sample_order)
    ) - F.length("text")
    sample = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("bytes_before", bytes_before)
        .filter(F.col("bytes_before") < settings.max_example_bytes)
        .orderBy(*sample_order)
        .collect()
    )
    return SubwordModel.fit(
        [bytes(r.text) for r in sample], [r.label for r in sample], settings
    )


def score_quality(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add `score` (the probability that a text is good) and `predicted` (`score >= threshold`).

    Scores depend only on the full text, so identical texts score the same. Null or blank text gets
    the score of the zero vector, which stays close to the fraction of good training examples. No
    shuffle is needed, and empty input gives empty output. Existing `score` and `predicted` columns
    are overwritten, and all other columns are preserved.
    """
    settings = model.settings
    bias = float(model.bias[1] - model.bias[0])
    # Averaging and the output layer are linear, so each bucket needs only its log odds.
    log_odds_bc = share(
        docs.sparkSession, model.vectors @ (model.output[:, 1] - model.output[:, 0])
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        features = map(settings.features, texts.to_pylist())
        mean_log_odds = [
            log_odds_bc.value.take(buckets).sum(dtype=float) / max(len(buckets), 1)
            for buckets in features
        ]
        return pa.array(np.exp(-np.logaddexp(0, -bias - np.array(mean_log_odds))))

    scored = docs.withColumn(
        "score", map_slices(utf8_bytes(text_col), score_batch, pa.float64())
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score at least `threshold`, with their columns unchanged."""
    return filter_preserving_columns(
        docs,
        [text_col],
        lambda df: score_quality(df, model, threshold, text_col).filter(
            "predicted = 1"
        ),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()
