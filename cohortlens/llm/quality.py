"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Every word, word bigram and character n-gram is hashed to a learned embedding. A text is represented
by the mean of its embeddings, which a softmax layer classifies. The model is trained by stochastic
gradient descent on a bounded sample of labelled documents, and then scores the full corpus.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from cohortlens.llm.batches import (
    lengths_to_offsets,
    byte_lengths,
    chunk_by_size,
    concat_ranges,
    split_words,
    make_text_udf,
)
from cohortlens.llm.frames import get_binary_labels, sample_doc_ids, with_document_text
from cohortlens.llm.subwords import PaddedVocabulary, mix_bits
from cohortlens.runtime import materialize

BUCKET_BITS = 18
NGRAM_SIZES = (3, 4)
# Mean pooling spreads the gradient over hundreds of features; the higher embedding learning rate compensates.
EMBEDDING_RATE, OUTPUT_RATE = 50.0, 0.05
# All bigrams of a repeated word share one bucket, so the repetition signal generalises to unseen words.
_REPEAT_BUCKET = 0
# Feature extraction needs about 100 times the text's size in memory.
_CHUNK_BYTES = 256 << 10


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, and a softmax layer over the classes 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality.

        A null text, or one without words, is scored by the bias alone. The score depends only on the
        text, so duplicate rows, other columns and empty tables need no special handling.
        """
        # The output layer is linear, so apply it once per embedding instead of once per pooled text.
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        bias = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                0.5 + 0.5 * np.tanh((HashedFeatures(texts).means(margins) + bias) / 2)
            )

        return make_text_udf(predict_proba, "double", _CHUNK_BYTES)(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_examples: int = 6_000,
    max_bytes: int = 16 << 20,
    dimensions: int = 8,
    epochs: int = 5,
    seed: int = 0,
) -> QualityModel:
    """Train on documents joined by ``doc_id`` to ``labels[column]``, where 1 is high quality and 0 is low.

    Training uses a reproducible random sample of untruncated texts, limited to ``max_examples`` texts and
    ``max_bytes`` in total. Null labels, null ids and labels without a document are ignored. Ids are
    deduplicated, and conflicting labels resolve to 1. With no training examples, every text scores 0.5.
    """
    sample_df = materialize(
        with_document_text(
            sample_doc_ids(get_binary_labels(docs, labels, column), max_examples, seed),
            docs,
        )
    )
    sizes_df = sample_df.selectExpr(
        "doc_id", "draw", "octet_length(text) AS bytes"
    ).where(col("bytes") <= max_bytes)
    within_budget_df = sizes_df.withColumn(
        "spent", F.sum("bytes").over(Window.orderBy("draw", "doc_id"))
    ).where(col("spent") <= max_bytes)
    table = (
        sample_df.join(broadcast(within_budget_df), "doc_id", "semi")
        .toArrow()
        .sort_by("doc_id")
    )
    texts = table["text"].combine_chunks()
    bags = [
        bag
        for chunk in chunk_by_size(byte_lengths(texts), _CHUNK_BYTES)
        for bag in HashedFeatures(texts[chunk]).bags()
    ]
    return _descend(bags, table["label"].to_numpy(), dimensions, epochs, seed)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, with the schema unchanged."""
    return docs.where(model.score("text") >= threshold)


class FeatureBag(NamedTuple):
    """A text's distinct hash buckets, and the fraction of its features in each."""

    buckets: np.ndarray
    shares: np.ndarray


class HashedFeatures:
    """Hashed features for a batch of texts. Word and subword features are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        self._words = words = split_words(texts)
        padded_vocab = PaddedVocabulary(words.vocabulary)
        word_hashes = padded_vocab.whole()
        word_indices, hashes = zip(
            (np.arange(len(word_hashes)), word_hashes),
            *map(padded_vocab.ngrams, NGRAM_SIZES),
        )
        self._owners = np.concatenate(word_indices)
        self._buckets = _bucket(np.concatenate(hashes))

        token_hashes = word_hashes[words.codes]
        same_text = words.rows[:-1] == words.rows[1:]
        first = token_hashes[:-1][same_text]
        second = token_hashes[1:][same_text]
        self._pair_rows = words.rows[1:][same_text]
        self._pair_buckets = np.where(
            first == second, _REPEAT_BUCKET, _bucket(mix_bits(3 * first + second))
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's features, or 0 for a text with no features."""
        words = self._words
        vocab_size = len(self._words.vocabulary)
        sums = words.total(
            np.bincount(self._owners, bucket_values[self._buckets], vocab_size)[
                words.codes
            ]
        )
        counts = words.total(
            np.bincount(self._owners, minlength=vocab_size)[words.codes]
        )
        sums = sums + np.bincount(
            self._pair_rows, bucket_values[self._pair_buckets], words.texts
        )
        return sums / np.maximum(
            counts + np.bincount(self._pair_rows, minlength=words.texts), 1
        )

    def bags(self) -> list[FeatureBag]:
        """Return one sparse bag of features per text."""
        words = self._words
        features_per_word = np.bincount(self._owners, minlength=len(words.vocabulary))
        buckets_by_word = self._buckets[np.argsort(self._owners, kind="stable")]
        buckets = buckets_by_word[
            concat_ranges(
                lengths_to_offsets(features_per_word)[words.codes],
                features_per_word[words.codes],
            )
        ]
        rows = np.concatenate(
            [np.repeat(words.rows, features_per_word[words.codes]), self._pair_rows]
        )
        keys, counts = np.unique(
            rows << BUCKET_BITS | np.r_[buckets, self._pair_buckets], return_counts=True
        )
        weights = (counts / np.bincount(rows)[keys >> BUCKET_BITS]).astype(np.float32)
        distinct_buckets = (keys % (1 << BUCKET_BITS)).astype(np.int32)
        offsets = np.searchsorted(keys, np.arange(words.texts + 1) << BUCKET_BITS)
        return [
            FeatureBag(distinct_buckets[start:stop], weights[start:stop])
            for start, stop in pairwise(offsets)
        ]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - BUCKET_BITS)).astype(np.int64)


def _descend(
    bags: list[FeatureBag], labels: np.ndarray, dimensions: int, epochs: int, seed: int
) -> QualityModel:
    """Minimise cross-entropy by per-example SGD, with the learning rate decaying linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    output = rng.standard_normal((dimensions, 2), np.float32) / np.float32(
        np.sqrt(dimensions)
    )
    bias = np.zeros(2, np.float32)
    # Viewing each embedding as a single void-dtype element makes take and put several times faster.
    embedding_view = embeddings.view(f"V{embeddings.itemsize * dimensions}").ravel()

    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_idx in enumerate(order):
        buckets, weights = bags[example_idx]
        lr_scale = 1 - step / len(order)
        bag_embeddings = (
            embedding_view.take(buckets).view(np.float32).reshape(-1, dimensions)
        )
        hidden = weights @ bag_embeddings
        logits = hidden @ output + bias
        grad = np.exp(logits - logits.max())
        grad /= grad.sum()
        grad[labels[example_idx]] -= 1
        bag_embeddings -= weights[:, None] * (
            EMBEDDING_RATE * lr_scale * (output @ grad)
        )
        embedding_view.put(buckets, bag_embeddings.view(embedding_view.dtype))
        output -= OUTPUT_RATE * lr_scale * np.outer(hidden, grad)
        bias -= OUTPUT_RATE * lr_scale * grad
    return QualityModel(embeddings, output, bias)
