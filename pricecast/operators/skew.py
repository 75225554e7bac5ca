"""Joins and window operations that stay parallel when keys are heavily skewed."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.session import materialize, get_shuffle_partitions

# Maximum row count and total string/binary bytes for broadcasting a lookup table.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT = 64 << 20
# Maximum rows of one group to sort in a single task.
MAX_GROUP_ROWS = 500_000
# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
LOOKUP_ROWS_PER_SALT = 500_000
FAN_OUT_ROWS_PER_SALT = 1_000

_BLOCK = "_block"


def lookup_join(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Broadcast-join a narrow ``lookup``, falling back to :func:`salted_join` if it is too large.

    By default, Spark would shuffle ``skewed`` before the size of ``lookup`` is known. Here the
    lookup is measured first, so cache or materialize it if it is expensive to compute.
    """
    text_cols = (
        name for name, data_type in lookup.dtypes if data_type in ("string", "binary")
    )
    ((row_count, *byte_sizes),) = lookup.agg(
        F.count("*"), *map(F.sum, map(F.octet_length, text_cols))
    ).collect()
    if (
        row_count <= MAX_BROADCAST_ROWS
        and sum(filter(None, byte_sizes)) <= MAX_BROADCAST_TEXT
    ):
        return skewed.join(F.broadcast(lookup), list(keys), how)
    return salted_join(skewed, lookup, keys, spread_by, how, counts=counts)


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = LOOKUP_ROWS_PER_SALT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join that distributes the hot keys of ``skewed`` across tasks.

    Spark splits a skewed join automatically only when both sides come directly from a shuffle,
    which is not the case when ``other`` was just aggregated on the join keys. Here a hot key's rows
    are salted and its matches in ``other`` are replicated once per salt; other keys cost nothing
    extra. The salt is a hash of ``spread_by`` and the row's input partition ID, which also
    distributes exact duplicates and, unlike a random number, is deterministic across task retries.

    Pass ``counts`` to skip a scan of ``skewed`` if the ``count`` of each hot key is already known.
    """
    left, right = _add_salt(skewed, other, keys, spread_by, rows_per_salt, counts)
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def fan_out_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    rows_per_salt: int = FAN_OUT_ROWS_PER_SALT,
) -> DataFrame:
    """Perform a salted inner join whose result is much larger than its inputs.

    Spark sizes tasks by their input, so the partition count is set explicitly instead.
    """
    join_keys = [*keys, "_salt"]
    partitions = get_shuffle_partitions(skewed.sparkSession)
    left, right = _add_salt(skewed, other, keys, spread_by, rows_per_salt)
    joined = left.repartition(partitions, *join_keys).join(
        right.repartition(partitions, *join_keys), join_keys
    )
    return joined.drop("_salt")


def _add_salt(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    rows_per_salt: int,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    if counts is None:
        counts = skewed.groupBy(*keys).count()
    hot_keys = F.broadcast(
        counts.filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, F.ceil(F.col("count") / rows_per_salt).alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(*spread_by, F.spark_partition_id())
    has_null_key = reduce(or_, map(F.isnull, keys))

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(hot_keys, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    return (
        with_salt(
            skewed,
            F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_salts)),
        ),
        with_salt(other, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def split_into_blocks(
    rows: DataFrame, keys: Sequence[str], order: str, sized_by: DataFrame
) -> DataFrame:
    """Prepare rows for :func:`scan_blocks`, splitting them if any group is too large for a task.

    Group sizes are measured on ``sized_by``, the input from which ``rows`` was derived, to avoid
    computing ``rows`` twice. Blocks are evenly sized range partitions on ``keys`` and ``order``: a
    small group fits in one and a large group spans many. The boundaries come from a sample, so the
    blocks are materialized to keep them consistent across consumers and retries.
    """
    if (
        sized_by.groupBy(*keys)
        .count()
        .filter(F.col("count") > MAX_GROUP_ROWS)
        .isEmpty()
    ):
        return rows
    partitioned = rows.repartitionByRange(*keys, order)
    return materialize(partitioned.withColumn(_BLOCK, F.spark_partition_id()))


def scan_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    order: str,
    carry: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute lag, lead and running totals within groups of any size.

    ``blocks`` comes from :func:`split_into_blocks` and may have been filtered since. ``order``
    must be unique within a group; null sorts first. These columns are added:

    * ``previous``, ``next``: ``order`` and ``carry`` of the adjacent rows, as structs;
    * ``running_total``, ``group_total``: sums of ``weight``, or row counts if it is not given.

    Each block is scanned independently, then corrected with the boundary values and totals of the
    group's other blocks.
    """
    value = F.struct(order, *carry)
    amount = F.col(weight) if weight else F.lit(1)
    if _BLOCK not in blocks.columns:
        return _add_window_columns(blocks, keys, order, value, amount)

    block_keys = [*keys, _BLOCK]
    corrected_cols = {
        "previous": F.coalesce("previous", "_before"),
        "next": F.coalesce("next", "_after"),
        "running_total": F.col("running_total") + F.coalesce("_offset", F.lit(0)),
        "group_total": F.coalesce("_total", "group_total"),
    }
    return (
        _add_window_columns(blocks, block_keys, order, value, amount)
        .join(
            F.broadcast(_compute_boundary_corrections(blocks, keys, value, amount)),
            block_keys,
            "left",
        )
        .withColumns(corrected_cols)
        .drop("_before", "_after", "_offset", "_total")
    )


def _add_window_columns(
    rows: DataFrame, keys: Sequence[str], order: str, value: Column, amount: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "previous": F.lag(value).over(window),
            "next": F.lead(value).over(window),
            "running_total": F.sum(amount).over(cumulative_window),
            "group_total": F.sum(amount).over(full_window),
        }
    )


def _compute_boundary_corrections(
    blocks: DataFrame, keys: Sequence[str], value: Column, amount: Column
) -> DataFrame:
    """Compute boundary values and totals for groups that span blocks (at most two per block)."""
    block_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        blocks.groupBy(*keys, _BLOCK)
        .agg(
            F.min(value).alias("head"),
            F.max(value).alias("tail"),
            F.sum(amount).alias("total"),
        )
        .select(
            *keys,
            _BLOCK,
            F.lag("tail").over(block_window).alias("_before"),
            F.lead("head").over(block_window).alias("_after"),
            (F.sum("total").over(block_window) - F.col("total")).alias("_offset"),
            F.sum("total").over(full_window).alias("_total"),
        )
        .filter(F.col("_before").isNotNull() | F.col("_after").isNotNull())
    )
