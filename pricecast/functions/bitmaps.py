"""Bitmaps for exact sets of dense integers, such as positions or day numbers.

Group by :func:`bitmap_bucket`, and each integer sets one bit of a 64-bit word. Each task then
shuffles one row per bucket, whereas ``distinct`` would shuffle one per integer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bitmap_bucket(number: Column | str) -> Column:
    """Return the grouping column ``word``, which buckets 64 consecutive integers together."""
    return F.shiftright(number, 6).alias("word")


def bitmap_agg(number: Column) -> Column:
    """Aggregate the integers in one bucket into a bitmap, ignoring nulls."""
    return F.coalesce(F.bit_or(_bit_mask(number)), F.lit(0))


def bitmap_count_distinct(number: Column) -> Column:
    """Aggregate the integers in one bucket into a distinct count."""
    return F.bit_count(bitmap_agg(number))


def has_bit(number: Column) -> Column:
    """Check whether ``number`` is set in its bucket's ``bits`` bitmap; false if that is null."""
    return F.coalesce(F.col("bits").bitwiseAND(_bit_mask(number)) != 0, F.lit(False))


def unpack(words: DataFrame, name: str) -> DataFrame:
    """Explode ``word`` and ``bits`` into one row per set bit, with its integer in column ``name``."""
    bucket_start = F.col("word") * 64
    candidates = words.withColumn(
        name, F.explode(F.sequence(bucket_start, bucket_start + 63))
    )
    return candidates.filter(has_bit(F.col(name)))


def _bit_mask(number: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )
