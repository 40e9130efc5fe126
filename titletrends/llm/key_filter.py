"""Tells which rows a join by key can concern, so that the others, with their texts, stay where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: With so many bits for each key, one of so many other rows is moved in vain.
BITS_A_KEY = 16


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits ``rows`` into those whose key may be among ``keys`` and those whose key is not.

    ``keys`` has one column, which ``rows`` has, too. It is read twice, and so is ``rows``.
    Every task gets two bytes for each key, a bitmap of the keys' hashes (Bloom, "Space/time
    trade-offs in hash coding with allowable errors", 1970), and no key itself.
    """
    key = keys.schema[0]
    size = F.lit(BITS_A_KEY * max(keys.count(), 1)).cast("long")
    place = F.pmod(F.xxhash64(F.col(key.name).cast(key.dataType)), size).alias("place")
    maps = keys.select(place).groupBy(F.bitmap_bucket_number("place").alias("map")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    marked = (rows.select(F.struct("*").alias("row"), place)
              .select("row", F.bitmap_bucket_number("place").alias("map"),
                      F.bitmap_bit_position("place").cast("int").alias("bit"))
              .join(F.broadcast(maps), "map", "left"))
    byte = "cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int)"
    possible = F.expr(f"coalesce(getbit({byte}, bit % 8) = 1, false)")
    return marked.where(possible).select("row.*"), marked.where(~possible).select("row.*")
