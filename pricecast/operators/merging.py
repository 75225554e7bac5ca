"""Key-based merges as pure transformations; :mod:`pricecast.storage` applies them to tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.bitmaps import bitmap_agg, has_bit, bitmap_bucket


def keep_latest(df: DataFrame, key: Sequence[str], version_col: str) -> DataFrame:
    """Keep the row with the highest ``version_col`` per key. Ties must be exact duplicates.

    Partial aggregation means each task shuffles one row per key, however often the key repeats.
    """
    value_cols = [name for name in df.columns if name not in (*key, version_col)]
    return df.groupBy(*key).agg(
        F.max(version_col).alias(version_col),
        *(F.max_by(name, version_col).alias(name) for name in value_cols),
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_no``.

    Spark also applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    rank_no = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= count)


def anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other``."""
    return df.join(other.select(*key), list(key), "left_anti").select(*df.columns)


def split_series_key(df: DataFrame, key: Sequence[str]) -> tuple[list[str], str | None]:
    """Split a key into the columns that identify a series and its date column, if any."""
    dtypes = dict(df.dtypes)
    date_col = next((name for name in key if dtypes[name] == "date"), None)
    return [name for name in key if name != date_col], date_col


def anti_join_history(
    df: DataFrame, history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like :func:`anti_join`, optimized for a ``history`` of long series much larger than ``df``.

    Spark cannot broadcast the left side of an anti join and would shuffle every key of the
    history. Its dates are shuffled as bitmaps instead, about one row per series every two months.
    """
    series_cols, date_col = split_series_key(df, key)
    if date_col is None:
        return anti_join(df, history, key)
    epoch_day = F.unix_date(date_col)
    bitmaps = history.groupBy(*series_cols, bitmap_bucket(epoch_day)).agg(
        bitmap_agg(epoch_day).alias("bits")
    )
    return (
        df.select("*", bitmap_bucket(epoch_day))
        .join(bitmaps, [*series_cols, "word"], "left")
        .filter(~has_bit(epoch_day))
        .select(*df.columns)
    )


def upsert(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], newer_by: str | None = None
) -> DataFrame:
    """Upsert ``batch`` into ``stored``, replacing matched rows in full and inserting the rest.

    With ``newer_by``, a stored row is replaced only by one with a higher value in that column;
    null counts as lowest. Both sides must have at most one row per key.

    The union of both sides is range-partitioned by ``key`` in one shuffle. The result is sorted
    by key and evenly distributed, so it can be written without repartitioning.
    """
    if newer_by is not None:
        batch = get_upsert_changes(stored, batch, key, newer_by).drop("replaces")
    old = stored.withColumn("_new", F.lit(False))
    new = batch.withColumn("_new", F.lit(True))
    has_key = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key))
    in_batch = F.bool_or(F.col("_new") & has_key).over(Window.partitionBy(*key))
    return (
        old.unionByName(new)
        .repartitionByRange(*key)
        .withColumn("_in_batch", in_batch)
        .filter(F.col("_new") | ~F.col("_in_batch"))
        .select(*stored.columns)
    )


def get_upsert_changes(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], newer_by: str | None = None
) -> DataFrame:
    """Return the rows of ``batch`` that would change ``stored`` in an :func:`upsert`.

    ``replaces`` is true for updates and false for inserts.
    """
    new = F.struct(*([newer_by] if newer_by else batch.drop(*key).columns))
    old = F.col("_old")
    return (
        batch.join(stored.select(*key, new.alias("_old")), list(key), "left")
        .filter(old.isNull() | (new > old if newer_by else new != old))
        .select(*batch.columns, old.isNotNull().alias("replaces"))
    )


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two sides."""
    signed = left.withColumn("_side", F.lit(1)).unionByName(
        right.withColumn("_side", F.lit(-1))
    )
    count_diffs = signed.groupBy(*left.columns).agg(F.sum("_side").alias("_side"))
    return count_diffs.filter(F.col("_side") != 0).drop("_side")
