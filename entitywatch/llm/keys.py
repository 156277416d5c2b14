"""Look for many keys in a large table without moving its rows.

A join on keys that are too many for a broadcast shuffles every row, texts
included, even if few rows have one of the keys. A bitmap of hashed keys takes
two bytes a key; it tells most rows without a key where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap for each key, so that one in so many other rows is taken for a candidate, and bits of one of its parts.
KEY_BITS, PART_BITS = 16, 32_768


def split_by_keys(rows: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may be among the ``keys``, and rows where it surely is not.

    ``keys`` has the keys in a column of the same name and type. They are read twice.
    """
    bits = PART_BITS * (keys.count() * KEY_BITS // PART_BITS + 1)
    place = F.pmod(F.xxhash64(column), F.lit(bits))
    part, bit = F.floor(place / PART_BITS), place % PART_BITS
    bitmaps = keys.groupBy(part.alias("__part")).agg(F.bitmap_construct_agg(bit).alias("__bitmap"))
    byte = F.conv(F.hex(F.substring("__bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    told = rows.withColumn("__part", part).join(F.broadcast(bitmaps), "__part", "left")
    return told.where(held).select(*rows.columns), told.where(~held).select(*rows.columns)
