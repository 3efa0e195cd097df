"""A fixed-size Bloom filter that drops non-matching rows before a join's shuffle."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each hash sets three bits in one 64-bit cell. The number of cells bounds the broadcast size.
_NUM_CELLS = 1 << 20
_BIT_SHIFTS = (20, 26, 32)


class BloomFilter:
    """A Bloom filter over the 64-bit ``hashes`` of ``df``, with no false negatives.

    The false positive rate is about 2% at 5 million hashes. With far more, the filter saturates;
    this affects performance but not correctness, since an exact join always follows.
    """

    def __init__(self, df: DataFrame, hashes: Column):
        by_cell = df.groupBy(_cell_index(hashes).alias("cell"))
        self._cells = by_cell.agg(F.bit_or(_bit_positions(hashes)).alias("bits"))

    def sift(self, df: DataFrame, hashes: Column) -> DataFrame:
        """Return the rows whose hash may be in the filter."""
        return self.split(df, hashes)[0]

    def split(self, df: DataFrame, hashes: Column) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches."""
        cells, mask = self._cells, _bit_positions(hashes)
        condition = (cells.cell == _cell_index(hashes)) & (
            cells.bits.bitwiseAND(mask) == mask
        )
        join_cells = partial(df.join, F.broadcast(cells), condition)
        return join_cells("left_semi"), join_cells("left_anti")

    def to_numpy(self) -> np.ndarray:
        """Collect the filter as an 8 MB array for use with ``probe_bloom_filter`` inside a task."""
        populated = self._cells.toArrow()
        cells = np.zeros(_NUM_CELLS, np.int64)
        cells[populated["cell"].to_numpy()] = populated["bits"].to_numpy()
        return cells


def probe_bloom_filter(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed 64-bit ``hashes`` that may be in the filter."""
    cell_bits = cells[hashes & (_NUM_CELLS - 1)]
    indices = np.flatnonzero(cell_bits)
    for shift in _BIT_SHIFTS:
        indices = indices[
            (cell_bits[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1
        ]
    return indices


def _cell_index(hashes: Column) -> Column:
    return hashes.bitwiseAND(_NUM_CELLS - 1)


def _bit_positions(hashes: Column) -> Column:
    mask = F.lit(0)
    for shift in _BIT_SHIFTS:
        bit_index = F.shiftright(hashes, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    return mask
