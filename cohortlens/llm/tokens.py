"""Encode full texts as token ids using a pretrained ``tokenizers`` file."""

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortlens.llm.batches import lengths_to_offsets, concat_ranges, split_words
from cohortlens.sources.files import Location

WORD_CACHE_SIZE = 2_000_000
_WORD_BATCH_SIZE = 500
_WHITE_SPACE_PROBE = " It's  one\ttwo,\nthree\r\n\x0b4 \x0c5. "


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer definition and return a function that tasks call to get an ``Encoder``.

    The file is read on the driver, so executors need no copy. Workers retain broadcast values
    between tasks, so the encoder and its word cache are reused.
    """
    location = Location(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    )
    broadcast_state = spark.sparkContext.broadcast({"definition": location.read_text()})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


class Encoder:
    """Batch encoder that returns exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that uses an end-of-word suffix and discards whitespace encodes each word independently.
    In that case ids are cached per word and only cache misses are tokenized, which is several times faster.
    """

    def __init__(self, definition: str, remembered_words: int = WORD_CACHE_SIZE):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_words = remembered_words
        self._forget()

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        text_encoding = self._encode_each([_WHITE_SPACE_PROBE])
        word_encoding = self._encode_each(_WHITE_SPACE_PROBE.split())
        self._by_word = bool(suffix) and np.array_equal(
            text_encoding[0], word_encoding[0]
        )
        if self._by_word:
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        words = split_words(texts)
        cache_indices = self._look_up(words.vocabulary.cast(pa.large_string()))
        starts = self._bounds[cache_indices]
        counts = (self._bounds[cache_indices + 1] - starts)[words.codes]
        return self._ids[concat_ranges(starts[words.codes], counts)], words.total(
            counts
        ).astype(np.int64)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._bounds = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _look_up(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        if len(self._words) > self._remembered_words:
            self._forget()
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        is_alphabetic = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_alphabetic, self._encode_alphabetic),
            (~is_alphabetic, self._encode_words),
        ):
            if len(misses := np.flatnonzero((cache_indices < 0) & mask)):
                cache_indices[misses] = len(self._words) + np.arange(len(misses))
                self._learn(vocabulary.take(misses), encode)
        return cache_indices

    def _learn(
        self,
        words: pa.Array,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ) -> None:
        starts = range(0, len(words), _WORD_BATCH_SIZE)
        ids, counts = zip(
            *(
                encode(words[start : start + _WORD_BATCH_SIZE].to_pylist())
                for start in starts
            )
        )
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + np.concatenate(counts).cumsum()]
        )
        self._ids = np.concatenate([self._ids, *ids])

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.array(
            [len(text_ids) for text_ids in ids], np.int64
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4"), np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )

    def _encode_alphabetic(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words. Each has one end-of-word token to split on, avoiding the cost of offset tracking."""
        ids, _ = self._encode_each([" ".join(words)])
        word_ends = np.flatnonzero(self._ends_word[ids])
        return (
            (ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else self._encode_words(words)
        )


def append_separator(
    ids: np.ndarray, counts: np.ndarray, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append the ``separator`` token id to each text in the output of ``Encoder.encode``."""
    return np.insert(ids, lengths_to_offsets(counts)[1:], separator), counts + 1
