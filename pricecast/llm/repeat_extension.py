"""Extend partial repeats until they are maximal across the whole corpus.

A repeat's layout is the set of its occurrence positions, relative to the first occurrence.
Extending a repeat over bytes common to all its occurrences changes its bounds, ``low`` and
``high``, but not its layout.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.llm.corpus import let
from pricecast.llm.scale import salted_join, materialize

NAME = ["first_doc_id", "first_start", "n_bytes"]
# Initial and maximum number of bytes compared on each side of an occurrence per iteration.
FIRST_REACH = 256
MAX_REACH = 1 << 20

_GROWTH = 8
_REACHES_PER_BLOCK = 8
_PLACE = ["doc_id", "shift"]


def extend_repeats(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Extend each repeat to its maximal length and return one row per occurrence.

    ``texts`` has ``doc_id`` and ``bytes``. ``occurrences`` is a materialized table with the repeat
    key (:data:`NAME`), the ``doc_id`` of each occurrence and its ``shift`` from ``first_start``.
    The result has the :data:`NAME` columns, ``n_copies``, ``doc_id`` and ``start``.
    """
    layout = F.struct(
        "first_doc_id",
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64(*_PLACE)).alias("digest"),
    )
    partial_repeats = materialize(
        occurrences.groupBy(*NAME).agg(layout.alias("layout"))
    ).rows
    representatives = partial_repeats.groupBy("layout").agg(
        F.min(F.struct(*NAME)).alias("name")
    )
    members = salted_join(
        occurrences, representatives.select("layout", "name.*"), NAME, _PLACE
    )
    members = materialize(members.select("layout", *_PLACE)).rows

    bounds = partial_repeats.selectExpr(
        "layout", "first_start as low", "first_start + n_bytes as high"
    )
    extended = salted_join(
        members, _extend_until_maximal(bounds, members, texts), ["layout"], _PLACE
    )
    return extended.selectExpr(
        "layout.first_doc_id",
        "low as first_start",
        "high - low as n_bytes",
        "layout.size as n_copies",
        "doc_id",
        "low + shift as start",
    )


def _extend_until_maximal(
    repeats: DataFrame, members: DataFrame, texts: DataFrame
) -> DataFrame:
    """Compare increasingly long flanks, revisiting only unconverged repeats and their texts."""
    converged, flank_size = [], FIRST_REACH
    while True:
        occurrences = materialize(
            salted_join(members, _merge_adjacent_repeats(repeats), ["layout"], _PLACE)
        )
        active_doc_ids = (
            occurrences.rows.select("doc_id").distinct().hint("shuffle_hash")
        )
        texts = materialize(texts.join(active_doc_ids, "doc_id", "left_semi")).rows
        extended = materialize(
            _extend_once(
                _extract_flanks(occurrences.rows, texts, flank_size), flank_size
            ),
            open=F.count_if("open"),
        )
        occurrences.discard()
        converged.append(extended.rows.filter("not open").drop("open"))
        if not extended.measures["open"]:
            return reduce(DataFrame.union, converged).distinct()
        repeats = extended.rows.filter("open")
        flank_size = min(flank_size * _GROWTH, MAX_REACH)


def _merge_adjacent_repeats(repeats: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent repeats with the same layout to avoid redundant extension."""
    layout_window = Window.partitionBy("layout").orderBy("low", "high")
    prev_max_high = F.max("high").over(
        layout_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.withColumn("after_gap", F.col("low") > prev_max_high)
        .withColumn("stretch", F.count_if("after_gap").over(layout_window))
        .groupBy("layout", "stretch")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .drop("stretch")
    )


def _extract_flanks(
    occurrences: DataFrame, texts: DataFrame, flank_size: int
) -> DataFrame:
    """Return two rows per occurrence, with up to ``flank_size`` bytes ``before`` or ``after`` it.

    The ``before`` bytes are reversed, so both flanks start at the occurrence. Texts are split into
    overlapping blocks so that a long text with many occurrences does not cause task skew.
    """
    stride = flank_size * _REACHES_PER_BLOCK

    def split_into_blocks(text: Column) -> Column:
        starts = F.sequence(F.lit(0), F.length(text), F.lit(stride))
        return F.transform(
            starts, lambda start: F.substring(text, start + 1, stride + flank_size)
        )

    def locate_flank(is_before: bool, start: Column, stop: Column) -> Column:
        return F.struct(
            F.lit(is_before).alias("is_before"),
            F.floor(start / stride).cast("int").alias("block"),
            (start % stride).cast("int").alias("offset"),
            (stop - start).cast("int").alias("size"),
        )

    low = F.col("low") + F.col("shift")
    high = F.col("high") + F.col("shift")
    flank_ranges = locate_flank(
        True, F.greatest(low - flank_size, F.lit(0)), low
    ), locate_flank(False, high, high + flank_size)
    blocks = texts.select(
        "doc_id",
        F.posexplode(let(F.col("bytes"), split_into_blocks)).alias("block", "bytes"),
    )
    flank = F.substring("bytes", F.col("offset") + 1, F.col("size"))
    # Spark cannot reverse binary values, so reverse the hex string. This also swaps each byte's
    # nibbles, which preserves byte equality.
    reversed_flank = F.unhex(F.reverse(F.hex(flank)))
    return (
        occurrences.select("*", F.inline(F.array(*flank_ranges)))
        .join(blocks, ["doc_id", "block"])
        .withColumn("before", F.when(F.col("is_before"), reversed_flank))
        .withColumn("after", F.when(~F.col("is_before"), flank))
    )


def _extend_once(flanks: DataFrame, flank_size: int) -> DataFrame:
    """Extend each repeat's bounds by the common prefix of its flanks on each side.

    A repeat is marked ``open`` if all ``flank_size`` bytes matched on either side.
    """
    prefix_lengths = (
        _common_prefix_length(name, flank_size).alias(name)
        for name in ("before", "after")
    )
    return (
        flanks.groupBy("layout", "low", "high")
        .agg(*prefix_lengths)
        .withColumn("open", F.greatest("before", "after") == flank_size)
        .selectExpr("layout", "low - before as low", "high + after as high", "open")
    )


def _common_prefix_length(column: str, max_length: int) -> Column:
    """Compute a group's longest common prefix length by binary search on its min and max values."""
    min_value = F.min(column)
    max_value = F.max(column)

    def extend_prefix(prefix_length: Column, step: Column) -> Column:
        size = prefix_length + step
        prefixes_match = F.substring(min_value, 1, size) == F.substring(
            max_value, 1, size
        )
        return F.when((size <= F.length(min_value)) & prefixes_match, size).otherwise(
            prefix_length
        )

    steps = [1 << bit for bit in reversed(range(max_length.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), extend_prefix)
