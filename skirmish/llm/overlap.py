"""Candidate filtering and verification for a Jaccard similarity join within a single task."""

from fractions import Fraction

import numpy as np

from skirmish.llm import arrays

_SUFFIX_PARTS = 8
_WORDS_PER_BATCH = 2**20


def meets_similarity_threshold(overlap, size_x, size_y, threshold: Fraction):
    """Check whether the overlap and set sizes give a Jaccard similarity >= `threshold`. Accepts arrays or Columns."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= (size_x + size_y) * threshold.numerator
    )


def prefix_length(
    size: np.ndarray, n_shared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the number of shared elements in each set's prefix. Elements unique to a set sort first."""
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    return n_shared - min_overlap + 1


class Sets:
    """A batch of sets, each stored as its `size` and its `n_shared` non-unique elements in ascending order."""

    def __init__(self, size: np.ndarray, n_shared: np.ndarray, elements: np.ndarray):
        self.size, self.n_shared = size, n_shared
        distinct, self.code = np.unique(elements, return_inverse=True)
        self.n_codes = len(distinct)
        self.row = arrays.segment_ids(n_shared)
        self.start = arrays.lengths_to_offsets(n_shared)[:-1]
        self._keys = self.row * self.n_codes + self.code

    def position(self, row: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Return the number of shared elements in set `row` that sort before the element encoded as `code`."""
        return np.searchsorted(self._keys, row * self.n_codes + code) - self.start[row]

    def bitmaps(self, row: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Build one bitmap of 64-bit words per set, with the given bits set."""
        words = np.zeros((len(self.size), bit.max() // 64 + 1), np.uint64)
        np.add.at(
            words.ravel(),
            row * words.shape[1] + bit // 64,
            np.uint64(1) << (bit % 64).astype(np.uint64),
        )
        return words


def similar_pairs(
    sets: Sets, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs (x in `left`, y in `right`) with x < y and a Jaccard similarity >= `threshold`."""
    size_x = sets.size[left, None]
    size_y = sets.size[right]
    passes_length_filter = (
        np.minimum(size_x, size_y) * threshold.denominator
        >= np.maximum(size_x, size_y) * threshold.numerator
    )
    i, j = np.nonzero(passes_length_filter & (left[:, None] < right))
    x, y, first_match = _first_prefix_matches(sets, left[i], right[j], threshold)

    pos_x, pos_y = sets.position(x, first_match), sets.position(y, first_match)
    max_overlap = np.minimum(sets.n_shared[x] - pos_x, sets.n_shared[y] - pos_y)
    passes_positional_filter = meets_similarity_threshold(
        max_overlap, sets.size[x], sets.size[y], threshold
    )
    x, y, pos_x, pos_y = (
        column[passes_positional_filter] for column in (x, y, pos_x, pos_y)
    )

    passes_suffix_filter = meets_similarity_threshold(
        1 + _suffix_bound(sets, x, y, pos_x, pos_y),
        sets.size[x],
        sets.size[y],
        threshold,
    )
    x, y = x[passes_suffix_filter], y[passes_suffix_filter]

    is_similar = meets_similarity_threshold(
        _count_overlaps(sets, x, y), sets.size[x], sets.size[y], threshold
    )
    return x[is_similar], y[is_similar]


def _first_prefix_matches(
    sets: Sets, x: np.ndarray, y: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the pairs whose prefixes intersect, along with the rarest element of each intersection."""
    prefix_indices = arrays.concat_ranges(
        sets.start, prefix_length(sets.size, sets.n_shared, threshold)
    )
    codes, bit = np.unique(sets.code[prefix_indices], return_inverse=True)
    first_match = np.full(len(x), -1)
    pending = np.arange(len(x))
    for word_index, word in enumerate(sets.bitmaps(sets.row[prefix_indices], bit).T):
        common_bits = word[x[pending]] & word[y[pending]]
        has_match = common_bits != 0
        trailing_zeros = np.bitwise_count(
            ~common_bits[has_match] & (common_bits[has_match] - np.uint64(1))
        )
        first_match[pending[has_match]] = codes[
            64 * word_index + trailing_zeros.astype(np.int64)
        ]
        if not len(pending := pending[~has_match]):
            break
    return x[first_match >= 0], y[first_match >= 0], first_match[first_match >= 0]


def _suffix_bound(
    sets: Sets, x: np.ndarray, y: np.ndarray, pos_x: np.ndarray, pos_y: np.ndarray
) -> np.ndarray:
    """Return an upper bound on suffix overlap: split at the same pivots and sum the shorter length per segment."""
    pivots = np.arange(_SUFFIX_PARTS + 1) * sets.n_codes // _SUFFIX_PARTS
    pivot_positions = sets.position(np.arange(len(sets.size))[:, None], pivots)
    lengths_x, lengths_y = (
        np.diff(np.maximum(pivot_positions[row], pos[:, None] + 1))
        for row, pos in ((x, pos_x), (y, pos_y))
    )
    return np.minimum(lengths_x, lengths_y).sum(axis=1)


def _count_overlaps(sets: Sets, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    bitmaps = sets.bitmaps(sets.row, sets.code)
    overlap = np.zeros(len(x), np.int64)
    batch_size = max(_WORDS_PER_BATCH // bitmaps.shape[1], 1)
    for start in range(0, len(x), batch_size):
        batch = slice(start, start + batch_size)
        overlap[batch] = np.bitwise_count(bitmaps[x[batch]] & bitmaps[y[batch]]).sum(
            axis=1
        )
    return overlap
