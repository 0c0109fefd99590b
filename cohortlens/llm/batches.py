"""Vectorised text processing within a task, chunked to bound worker memory."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 512 << 10


def chunk_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to at most ``limit``. An oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` as a chunked Arrow UDF. Texts are never split, and null strings are passed as empty strings."""

    def apply(*columns: pa.Array) -> pa.Array:
        filled_columns = [
            column.fill_null("") if _is_string_array(column) else column
            for column in columns
        ]
        row_sizes = sum(
            byte_lengths(column)
            for column in filled_columns
            if _is_string_array(column)
        )
        results = [
            func(*(column[chunk] for column in filled_columns))
            for chunk in chunk_by_size(row_sizes, chunk_bytes)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return arrow_udf(apply, return_type)


def _is_string_array(column: pa.Array) -> bool:
    return pa.types.is_string(column.type) or pa.types.is_large_string(column.type)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in UTF-8 bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the number of code points per text."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type)
    )[0].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), pc.utf8_length(
        texts
    ).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, in order. Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``.

    Words repeat often, so expensive computations should run once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    texts: int

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-word ``values`` for each text, or count its words if ``values`` is omitted."""
        return np.bincount(self.rows, values, self.texts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace (space, and tab through carriage return)."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces empty tokens, so filter them out.
    is_non_empty = (byte_lengths(encoded.dictionary) > 0)[codes]
    return TokenizedTexts(
        encoded.dictionary,
        codes[is_non_empty],
        pc.list_parent_indices(token_lists).to_numpy()[is_non_empty],
        len(texts),
    )
