"""64-bit word and subword hashes, used as features by the text classifiers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.batches import lengths_to_offsets, to_code_points, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND)
    return values ^ (values >> 31)


class PaddedVocabulary:
    """A lowercased vocabulary with each word padded by spaces, so that word boundaries count as characters."""

    def __init__(self, vocabulary: pa.Array):
        space = pa.scalar(" ", vocabulary.type)
        separator = pa.scalar("", vocabulary.type)
        code_points, self._lengths = to_code_points(
            pc.binary_join_element_wise(
                space, pc.utf8_lower(vocabulary), space, separator
            )
        )
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            code_points * np.full(len(code_points), _GOLDEN, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverse_powers = np.full(
            len(code_points), pow(_GOLDEN, -1, 1 << 64), np.uint64
        ).cumprod()

    def _hash(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix_bits(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )

    def whole(self) -> np.ndarray:
        """Return the hash of each whole word."""
        return self._hash(self._starts, self._lengths)

    def stems(self, prefix_length: int) -> np.ndarray:
        """Return the hash of each word's prefix; words shorter than ``prefix_length`` get their whole-word hash."""
        return self._hash(self._starts, np.minimum(self._lengths, prefix_length + 1))

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary index and the hash of every character n-gram of length ``size`` within a word."""
        counts = np.maximum(self._lengths - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), self._hash(
            concat_ranges(self._starts, counts), size
        )
