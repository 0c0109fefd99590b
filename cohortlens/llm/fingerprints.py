"""Document fingerprints from prefix polynomial hashes (Karp and Rabin, 1987).

A text's fingerprint is the array of its prefix hashes. The hash of any span can be derived from two
entries, so spans are compared in constant time, and the longest common extension of two positions
is found by binary search. Positions are 0-based; positions and lengths are measured in code points.

The functions here are row-wise column expressions that do not shuffle, so duplicate rows, extra
columns and empty DataFrames need no special handling. Null text is treated as an empty string.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from cohortlens.llm.batches import lengths_to_offsets, to_code_points, make_text_udf

MODULUS = 2**31 - 1
# Primitive roots of the modulus. Each base yields a separate hash, for 124 bits in total.
BASES = (742938285, 950706376, 1226874159, 1343714438)
# Only one prefix hash is stored per STRIDE code points; the rest are computed from the text on demand.
STRIDE = 16
_STRIDES_PER_CHUNK = 1 << 14
# A binary search step costs about the same regardless of the number of texts, so batch this many bytes at a time.
_SEARCH_CHUNK_BYTES = 2 << 20

COMPARISON_SCHEMA = "fingerprint string, other_fingerprint string, common_prefix long, common_suffix long, likeness double"


def fingerprint(text: Column | str) -> Column:
    """Return the length and hashes of the full text as 40 hex digits. Equal texts have equal fingerprints."""
    return make_text_udf(lambda texts: PrefixHashes(texts).digests(), "string")(text)


def compare_texts(text: Column | str, other_text: Column | str) -> Column:
    """Return a ``COMPARISON_SCHEMA`` struct with both fingerprints and the common prefix and suffix lengths.

    The common suffix never overlaps the common prefix, so the span between them is the edited
    region. ``likeness`` is the fraction of the longer text that they cover. It is 1 only for equal
    texts, including two empty ones.
    """

    def compare_batch(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        left = PrefixHashes(texts)
        right = PrefixHashes(other_texts)
        min_lengths = np.minimum(left.lengths, right.lengths)
        max_lengths = np.maximum(left.lengths, right.lengths)
        start = np.zeros_like(min_lengths)
        prefix = _search_longest_extension(left, start, right, start, min_lengths)
        suffix = _search_longest_extension(
            left, left.lengths, right, right.lengths, min_lengths - prefix, direction=-1
        )
        similarity = np.where(
            max_lengths > 0, (prefix + suffix) / np.maximum(max_lengths, 1), 1.0
        )
        field_names = [field.split()[0] for field in COMPARISON_SCHEMA.split(",")]
        return pa.StructArray.from_arrays(
            [left.digests(), right.digests(), prefix, suffix, similarity], field_names
        )

    return make_text_udf(compare_batch, COMPARISON_SCHEMA, _SEARCH_CHUNK_BYTES)(
        text, other_text
    )


def spans_equal(
    text: Column | str,
    start: Column | str,
    other_text: Column | str,
    other_start: Column | str,
    length: Column | str,
) -> Column:
    """Return whether two spans of ``length`` are equal; false if a start or the length is null or out of bounds."""

    def compare_spans(
        texts: pa.Array,
        starts: pa.Array,
        other_texts: pa.Array,
        other_starts: pa.Array,
        lengths: pa.Array,
    ) -> pa.Array:
        left = PrefixHashes(texts)
        right = PrefixHashes(other_texts)
        left_pos, right_pos, max_lengths = _get_span_bounds(
            left, starts, right, other_starts
        )
        span_lengths = lengths.fill_null(-1).to_numpy()
        in_bounds = (span_lengths >= 0) & (span_lengths <= max_lengths)
        span_lengths = span_lengths * in_bounds
        return pa.array(
            in_bounds
            & (
                left.spans(left_pos, left_pos + span_lengths)
                == right.spans(right_pos, right_pos + span_lengths)
            ).all(axis=1)
        )

    return make_text_udf(compare_spans, "boolean")(
        text, start, other_text, other_start, length
    )


def longest_common_extension(
    text: Column | str,
    start: Column | str,
    other_text: Column | str,
    other_start: Column | str,
) -> Column:
    """Return the match length in code points from the given positions; 0 if either is null or out of bounds."""

    def compute_extensions(
        texts: pa.Array, starts: pa.Array, other_texts: pa.Array, other_starts: pa.Array
    ) -> pa.Array:
        left = PrefixHashes(texts)
        right = PrefixHashes(other_texts)
        left_pos, right_pos, max_lengths = _get_span_bounds(
            left, starts, right, other_starts
        )
        return pa.array(
            _search_longest_extension(
                left, left_pos, right, right_pos, np.maximum(max_lengths, 0)
            )
        )

    return make_text_udf(compute_extensions, "long", _SEARCH_CHUNK_BYTES)(
        text, start, other_text, other_start
    )


class PrefixHashes:
    """Modular prefix hashes for a batch of texts. Methods take one position per text and return one hash per base."""

    def __init__(self, texts: pa.Array):
        code_points, self.lengths = to_code_points(texts)
        self._starts = lengths_to_offsets(self.lengths)[:-1]
        self._strides = np.pad(
            code_points, (0, STRIDE - len(code_points) % STRIDE)
        ).reshape(-1, STRIDE)
        num_strides = len(self._strides)
        self._near = _base_powers(1, STRIDE)
        self._far = _base_powers(STRIDE, num_strides)
        self._near_inverse = _base_powers(-1, STRIDE)
        self._far_inverse = _base_powers(-STRIDE, num_strides)
        self._stored = np.zeros((num_strides + 1, len(BASES)), np.int64)
        for chunk_start in range(0, num_strides, _STRIDES_PER_CHUNK):
            chunk = slice(chunk_start, chunk_start + _STRIDES_PER_CHUNK)
            self._stored[1:][chunk] = _reduce_modulo(
                _reduce_modulo(self._strides[chunk] @ self._near) * self._far[chunk]
            )
        self._stored = _reduce_modulo(self._stored.cumsum(axis=0))

    def _prefixes(self, positions: np.ndarray) -> np.ndarray:
        stride_index, offset = np.divmod(self._starts + positions, STRIDE)
        tail_hash = (
            (self._strides[stride_index] * (np.arange(STRIDE) < offset[:, None]))
            @ self._near
            % MODULUS
        )
        return self._stored[stride_index] + tail_hash * self._far[stride_index]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the position-independent hashes of one span per text."""
        stride_index, offset = np.divmod(self._starts + starts, STRIDE)
        shift = self._far_inverse[stride_index] * self._near_inverse[offset] % MODULUS
        return (
            (self._prefixes(ends) - self._prefixes(starts)) % MODULUS * shift % MODULUS
        )

    def digests(self) -> pa.Array:
        """Return the length and hashes of each full text as a hex string."""
        digest_words = np.column_stack(
            [self.lengths, self.spans(np.zeros_like(self.lengths), self.lengths)]
        ).astype(">u4")
        return pa.array([row.tobytes().hex() for row in digest_words], pa.string())


def _reduce_modulo(values: np.ndarray) -> np.ndarray:
    # On large arrays, NumPy's floor division by a constant is several times faster than its modulo.
    return values - values // MODULUS * MODULUS


def _base_powers(exponent: int, count: int) -> np.ndarray:
    """Return each base raised to 0, ``exponent``, 2 * ``exponent`` and so on, with one row per power."""
    powers, num_filled = np.ones((count, len(BASES)), np.int64), 1
    while num_filled < count:
        num_new = min(num_filled, count - num_filled)
        multipliers = [pow(base, exponent * num_filled, MODULUS) for base in BASES]
        powers[num_filled : num_filled + num_new] = _reduce_modulo(
            powers[:num_new] * multipliers
        )
        num_filled += num_new
    return powers


def _get_span_bounds(
    left: PrefixHashes, starts: pa.Array, right: PrefixHashes, other_starts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both start positions and the maximum span length; (0, 0, -1) where either position is invalid."""
    left_pos, right_pos = (
        positions.fill_null(-1).to_numpy().astype(np.int64)
        for positions in (starts, other_starts)
    )
    valid = (
        (left_pos >= 0)
        & (left_pos <= left.lengths)
        & (right_pos >= 0)
        & (right_pos <= right.lengths)
    )
    return (
        left_pos * valid,
        right_pos * valid,
        np.where(
            valid, np.minimum(left.lengths - left_pos, right.lengths - right_pos), -1
        ),
    )


def _search_longest_extension(
    left: PrefixHashes,
    left_pos: np.ndarray,
    right: PrefixHashes,
    right_pos: np.ndarray,
    max_lengths: np.ndarray,
    direction: int = 1,
) -> np.ndarray:
    """Find the length of the longest equal spans starting or ending at the positions, by vectorized binary search."""
    low = np.zeros_like(max_lengths)
    high = max_lengths
    while (low < high).any():
        mid = (low + high + 1) // 2
        start_offset = np.minimum(direction * mid, 0)
        end_offset = np.maximum(direction * mid, 0)
        is_equal = (
            left.spans(left_pos + start_offset, left_pos + end_offset)
            == right.spans(right_pos + start_offset, right_pos + end_offset)
        ).all(axis=1)
        low = np.where(is_equal, mid, low)
        high = np.where(is_equal, high, mid - 1)
    return low
