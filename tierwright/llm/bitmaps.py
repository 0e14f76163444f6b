"""Bitmaps of 64-bit hashes that rule out most hashes that are not in a set."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored

#: Binary logarithm of the most 64-bit words that a bitmap has (64 MB).
MOST_BITMAP = 23


@dataclass
class Bitmap:
    """One bit for each hash of a set; others share a bit with one of them only by chance."""

    bits: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - (len(self.bits).bit_length() - 1))
        return (self.bits[place] >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)


def bitmap_of(rows: DataFrame, column: str = "h") -> Bitmap:
    """Bitmap of a column of hashes, with 32 bits or more for each row until it has its full size."""
    size = min(max((rows.count() // 2).bit_length(), 6), MOST_BITMAP)
    # bounded: at most 2 ** MOST_BITMAP rows
    found = stored(rows.groupBy(F.shiftrightunsigned(column, 64 - size).alias("place"))
                   .agg(F.expr(f"bit_or(shiftleft(1L, cast({column} & 63 as int)))").alias("bits")), "bitmap").toArrow()
    bits = np.zeros(1 << size, np.uint64)
    bits[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return Bitmap(bits)
