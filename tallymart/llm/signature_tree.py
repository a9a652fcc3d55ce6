"""Set similarity join between two blocks of sets, using a signature tree for each block.

Each node stores the bitwise OR of its sets' token bitmaps and the range of their sizes. These give
an upper bound on the overlap of any two sets under a pair of nodes, so dissimilar subtrees can be
pruned. The bitwise AND gives a lower bound, so subtrees of near-duplicates are accepted without
descending. Every shared token has its own bit, so both bounds are exact at the leaves.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FAN_OUT = 4
# Node pairs are compared in batches of this many bitmap words.
BATCH_WORDS = 2**19


class Bitmaps(NamedTuple):
    """Token bitmaps for the union (``in_any``) and intersection (``in_all``) of a node's sets."""

    in_any: np.ndarray
    in_all: np.ndarray

    def merged(self, starts: np.ndarray) -> "Bitmaps":
        return Bitmaps(
            np.bitwise_or.reduceat(self.in_any, starts),
            np.bitwise_and.reduceat(self.in_all, starts),
        )


class Level(NamedTuple):
    """The nodes at one tree depth. Pairs of sets that share a token in ``met`` are skipped."""

    tokens: Bitmaps
    met: Bitmaps
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        starts = np.arange(0, len(self.smallest), FAN_OUT)
        return Level(
            self.tokens.merged(starts),
            self.met.merged(starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )


def build_token_bitmaps(sets: pa.ListArray) -> np.ndarray:
    """Encode each set as a row of 64-bit words, one bit per shared token, most frequent first."""
    tokens = sets.flatten().dictionary_encode().indices.to_numpy()
    doc_freq = np.bincount(tokens)
    ranks = np.argsort(np.argsort(-doc_freq, kind="stable"))
    is_shared = doc_freq[tokens] > 1
    rows = pc.list_parent_indices(sets).to_numpy()[is_shared]
    bits = ranks[tokens[is_shared]]
    bitmaps = np.zeros(
        (len(sets), 8 * (np.count_nonzero(doc_freq > 1) // 64 + 1)), np.uint8
    )
    np.bitwise_or.at(bitmaps, (rows, bits // 8), (128 >> bits % 8).astype(np.uint8))
    return bitmaps.view(np.uint64)


def compute_leaf_order(tokens: np.ndarray, exclusions: np.ndarray) -> np.ndarray:
    """Return a sort order that groups sets with the same frequent tokens under the same nodes."""
    sort_keys = np.hstack([exclusions[:, :1], tokens])
    return np.argsort(
        sort_keys.view(f"V{sort_keys.shape[1] * 8}").ravel(), kind="stable"
    )


def build_leaf_level(
    tokens: np.ndarray, exclusions: np.ndarray, sizes: np.ndarray
) -> Level:
    return Level(Bitmaps(tokens, tokens), Bitmaps(exclusions, exclusions), sizes, sizes)


def find_similar_pairs(left: Level, right: Level, threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of the leaf pairs with Jaccard similarity at least ``threshold``.

    For a self-join, only the pairs above the diagonal are marked.
    """
    is_self_join = left is right
    levels = [(left, right)]
    while max(len(left.smallest), len(right.smallest)) > 1:
        left = left.parents()
        right = left if is_self_join else right.parents()
        levels.append((left, right))

    undecided, similar = np.ones((1, 1), bool), np.zeros((1, 1), bool)
    for left, right in reversed(levels):
        undecided, similar = (
            _expand_to_children(mask, left, right) for mask in (undecided, similar)
        )
        left_idx, right_idx = np.nonzero(
            np.triu(undecided) if is_self_join else undecided
        )
        batch_size = (
            BATCH_WORDS // (left.tokens.in_any.shape[1] + left.met.in_any.shape[1]) + 1
        )
        for start in range(0, len(left_idx), batch_size):
            pairs = (
                left_idx[start : start + batch_size],
                right_idx[start : start + batch_size],
            )
            may_match, must_match = _bounds(left, right, *pairs, threshold)
            undecided[pairs], similar[pairs] = may_match & ~must_match, must_match
    return np.triu(similar, 1) if is_self_join else similar


def _bounds(
    left: Level, right: Level, i: np.ndarray, j: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per node pair, whether any of its set pairs may match and whether all must match."""
    numerator, denominator = threshold.as_integer_ratio()
    max_overlap = _intersection_size(left.tokens.in_any[i], right.tokens.in_any[j])
    max_overlap = np.minimum(max_overlap, np.minimum(left.largest[i], right.largest[j]))
    min_overlap = _intersection_size(left.tokens.in_all[i], right.tokens.in_all[j])
    min_union = (
        np.maximum(left.smallest[i], max_overlap)
        + np.maximum(right.smallest[j], max_overlap)
        - max_overlap
    )
    max_union = left.largest[i] + right.largest[j] - min_overlap
    all_excluded = (left.met.in_all[i] & right.met.in_all[j]).any(axis=1)
    any_excluded = (left.met.in_any[i] & right.met.in_any[j]).any(axis=1)
    may_match = (denominator * max_overlap >= numerator * min_union) & ~all_excluded
    return (
        may_match,
        (denominator * min_overlap >= numerator * max_union) & ~any_excluded,
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left & right).sum(axis=1, dtype=np.int64)


def _expand_to_children(mask: np.ndarray, left: Level, right: Level) -> np.ndarray:
    expanded = mask.repeat(FAN_OUT, axis=0).repeat(FAN_OUT, axis=1)
    return expanded[: len(left.smallest), : len(right.smallest)]
