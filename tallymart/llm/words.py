"""Word tokenization and shingle hashing for Arrow text arrays."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts in order, each as a row index and a vocabulary index."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return _split(pc.ascii_lower(texts))


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase runs of Unicode letters and digits, discarding punctuation."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    validity, offsets, data = lowered.buffers()
    cleaned = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    return _split(
        pa.Array.from_buffers(lowered.type, len(lowered), [validity, offsets, cleaned])
    )


def hash_shingles(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of every shingle of ``width`` words, in order.

    A text with at least one word but fewer than ``width`` yields one shingle of all its words.
    """
    rows, hashes = words.rows, words.hashes()
    combined = hashes.copy()
    is_complete = np.ones(len(rows), bool)
    for offset in range(1, width):
        is_complete[-offset:] = False
        is_complete[:-offset] = rows[offset:] == rows[:-offset]
        combined *= ODD_MULTIPLIER
        combined[:-offset] += hashes[offset:] * is_complete[:-offset]
    is_shingle_start = is_complete | (np.diff(rows, prepend=-1) != 0)
    return rows[is_shingle_start], splitmix64_finalize(combined[is_shingle_start])


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each whitespace-tokenized text."""
    rows, hashes = hash_shingles(tokenize_whitespace(texts), width)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.diff(rows, prepend=-1) != 0
    is_first[1:] |= hashes[1:] != hashes[:-1]
    return np.split(
        hashes[is_first], np.searchsorted(rows[is_first], np.arange(1, len(texts)))
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that summing the results gives a good set hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _split(texts: pa.Array) -> TokenizedTexts:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    rows = pc.list_parent_indices(token_lists).filter(is_nonempty)
    return TokenizedTexts(
        rows.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )
