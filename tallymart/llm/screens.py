"""Fixed-size bitmap filters (single-hash Bloom filters) that prune rows before a selective join.

A filter can return false positives but never false negatives. An exact join always follows, so
a saturated filter hurts performance but does not affect the result.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

SCREEN_BITS = 2**26


def split_by_bitmap_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the single-column ``keys_df``, and the rest.

    The bitmap is broadcast, so neither output requires shuffling ``df``.
    """
    bitmap = broadcast(_build_bitmap(keys_df.select(xxhash64(keys_df.columns[0]))))
    word, bit = _bit_position(xxhash64(key))
    might_match = (word == bitmap["word"]) & (bit_get(bitmap["bits"], bit) == 1)
    return df.join(bitmap, might_match, "left_semi"), df.join(
        bitmap, might_match, "left_anti"
    )


class BitmapFilter:
    """A bitmap filter for use inside tasks, built from a one-column DataFrame of 64-bit hashes."""

    def __init__(self, hashes: DataFrame):
        nonzero_words = _build_bitmap(hashes).toArrow()
        self._words = np.zeros(SCREEN_BITS // 64, np.int64)
        self._words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes & (SCREEN_BITS - 1)
        return (self._words[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1


def _build_bitmap(hashes: DataFrame) -> DataFrame:
    """Return the non-zero words of the bitmap, at most ``SCREEN_BITS / 64`` rows."""
    word, bit = _bit_position(col("hash"))
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    return (
        hashes.toDF("hash").groupBy(word.alias("word")).agg(bit_or(mask).alias("bits"))
    )


def _bit_position(hash_col: Column) -> tuple[Column, Column]:
    bit_index = hash_col.bitwiseAND(SCREEN_BITS - 1)
    return shiftright(bit_index, 6), bit_index.bitwiseAND(63).cast("int")
