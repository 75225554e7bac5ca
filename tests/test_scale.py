"""Tests that jobs stay parallel on large and skewed data, simulated with small datasets."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricecast import RunSettings, schemas, session
from pricecast.jobs.forecast import fit_watched_symbols
from pricecast.jobs.workflows import preview_final
from pricecast.operators import feed_quality, skew
from pricecast.operators.cleaning import clean_bars, get_latest_bars
from pricecast.operators.merging import anti_join_history, upsert
from pricecast.operators.wide import frames_to_long
from pricecast.plans.common import SNAPSHOT_RUN_TS
from pricecast.plans.forecasts import forecast_run_status, forecast_trend
from pricecast.sources.datasets import read_tables
from pricecast.storage.staging import StagingArea
from tests.support import day, make_df, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which most rows share one hot key."""
    rng = random.Random(1)
    keys = rng.choices(["HOT", *"ABCDEFGH"], weights=[24] + [1] * 8, k=800)
    rows = [(key, index, rng.randrange(5)) for index, key in enumerate(keys)]
    return make_df(
        spark, "key string, place int, amount int", [*rows, ("HOT", None, 1)]
    )


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles_with_column(column, df, capsys):
    """Count the shuffles in the query plan of ``df`` whose input includes ``column``."""
    exchanges = re.findall(r"\(\d+\) Exchange\nInput .*", get_query_plan(df, capsys))
    return sum(f"{column}#" in exchange for exchange in exchanges)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    right_df = make_df(
        spark, "key string, label int", [("HOT", 1), ("HOT", 2), ("A", 3), ("Z", 4)]
    )
    salted_df = skew.salted_join(
        skewed, right_df, ["key"], ["place"], how, rows_per_salt=20
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(right_df, "key", how)
    )


def test_lookup_join_broadcasts_only_within_size_limits(
    spark, skewed, as_if_large, monkeypatch, capsys
):
    lookup_df = make_df(spark, "key string, label int", [("HOT", 1), ("A", 3)])
    for max_rows, max_text_size, is_shuffled in [
        (2, 4, False),
        (1, 4, True),
        (2, 3, True),
    ]:
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_rows)
        monkeypatch.setattr(skew, "MAX_BROADCAST_TEXT", max_text_size)
        joined_df = skew.lookup_join(skewed, lookup_df, ["key"], ["place"], "left")
        assert ("SortMergeJoin" in get_query_plan(joined_df, capsys)) == is_shuffled
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(lookup_df, "key", "left")
        )


@pytest.mark.parametrize(("key", "how"), [("HOT", "inner"), (None, "left")])
def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, as_if_large, key, how
):
    duplicates_df = make_df(spark, "key string", [(key,)] * 800).repartition(40)
    right_df = make_df(spark, "key string, label int", [("HOT", 1)])
    joined_df = skew.salted_join(
        duplicates_df, right_df, ["key"], ["key"], how, rows_per_salt=10
    )
    assert joined_df.count() == 800 and get_max_partition_rows(joined_df) < 800 / 3


def test_fan_out_join_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    right_df = make_df(spark, "key string, label int", [("HOT", n) for n in range(5)])
    joined_df = skew.fan_out_join(
        skewed, right_df, ["key"], ["place"], rows_per_salt=10
    )
    expected = collect_sorted_rows(skewed.join(right_df, "key"))
    assert (
        collect_sorted_rows(joined_df) == expected
        and get_max_partition_rows(joined_df) < len(expected) / 3
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_blocks_matches_window_functions_over_full_groups(
    skewed, as_if_large, keys
):
    blocks = skew.split_into_blocks(skewed, keys, "place", sized_by=skewed)
    assert get_max_partition_rows(blocks) < 200

    window = Window.partitionBy(*keys).orderBy("place")
    window_columns = {
        "previous": F.lag("amount").over(window),
        "next": F.lead("place").over(window),
        "running_total": F.sum("amount").over(window),
        "group_total": F.sum("amount").over(Window.partitionBy(*keys)),
    }
    output_columns = [
        *skewed.columns,
        "previous.amount",
        "next.place",
        "running_total",
        "group_total",
    ]
    for predicate in (F.lit(True), ~F.col("place").between(100, 700)):
        result = skew.scan_blocks(
            blocks.filter(predicate), keys, "place", ["amount"], weight="amount"
        )
        assert collect_sorted_rows(result, *output_columns) == collect_sorted_rows(
            skewed.filter(predicate).withColumns(window_columns)
        )


def test_clean_bars_aggregates_duplicates_before_first_shuffle(spark, capsys):
    # Synthetic batch with the same bar key at 500 row positions, each row appearing twice.
    duplicate_quotes = [
        {
            "batch_id": 1,
            "row_ord": n,
            "symbol": "A",
            "quote_date": str(day(0)),
            "close": str(n),
        }
        for n in range(500, 0, -1)
    ]
    bars = clean_bars(make_df(spark, schemas.QUOTE_ROWS, duplicate_quotes * 2))
    assert (
        re.search(r"\(\d+\) (Exchange|HashAggregate)", get_query_plan(bars, capsys))[1]
        != "Exchange"
    )
    assert collect_sorted_rows(bars, "close") == [(1,)]


def test_get_latest_bars_shuffles_measure_columns_once(spark, as_if_large, capsys):
    # Synthetic batches. Only batch 2 has an adjusted close, dated months after its other bars.
    raw_quotes = [
        *((1, offset, "1", None) for offset in (-19_790, 0, 1, 2)),
        *((2, offset, "2", None) for offset in (1, 2)),
        (2, 200, "2", "1.5"),
        (3, 0, "n/a", None),
        (3, 2, "3", None),
    ]
    quotes = [
        (
            batch_id,
            row_ord,
            "A",
            str(day(offset)),
            None,
            None,
            None,
            close,
            adj_close,
            "7",
        )
        for row_ord, (batch_id, offset, close, adj_close) in enumerate(raw_quotes)
    ]
    bars = get_latest_bars(make_df(spark, schemas.QUOTE_ROWS, quotes))
    assert collect_sorted_rows(bars, "trade_date", "batch_id", "adj_close") == [
        (day(-19_790), 1, 1),
        (day(0), 1, 1),
        (day(1), 2, None),
        (day(2), 3, 3),
        (day(200), 2, 1.5),
    ]
    assert count_shuffles_with_column("volume", bars, capsys) == 1


def test_upsert_shuffles_rewritten_rows_once(
    spark, warehouse, as_if_large, monkeypatch, capsys
):
    def make_bars_df(offsets, close):
        rows = [{"symbol": "A", "trade_date": day(n), "close": close} for n in offsets]
        return make_df(spark, schemas.BARS, rows)

    def capture_plan(staging_area, df):
        plans.append(get_query_plan(df, capsys))
        return original_holding(staging_area, df)

    plans, original_holding = [], StagingArea.holding
    warehouse.prices.append(make_bars_df([0, 1], 1.0))
    monkeypatch.setattr(StagingArea, "holding", capture_plan)
    warehouse.prices.upsert(make_bars_df([1, 2], 2.0))
    closes = collect_sorted_rows(warehouse.prices.read(), "trade_date", "close")
    assert closes == [(day(0), 1), (day(1), 2), (day(2), 2)]
    (plan,) = plans
    assert plan[: plan.index("Scan parquet")].count("Exchange") == 1


def test_upsert_matches_anti_join_plus_union_and_distributes_hot_key(
    skewed, as_if_large, capsys
):
    key = ["key", "place"]
    existing_df = skewed.union(skewed.filter("place < 50"))
    updates_df = skewed.filter("amount = 1").selectExpr(
        "key", "place * 2 AS place", "9 AS amount"
    )
    merged_df = upsert(existing_df, updates_df, key)
    assert (
        count_shuffles_with_column("amount", merged_df, capsys) == 1
        and get_max_partition_rows(merged_df) < 800 / 3
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        existing_df.join(updates_df, key, "anti").union(updates_df)
    )


def test_trend_forecast_prunes_scan_and_shuffles_once(spark, sample_dataset, capsys):
    plan = get_query_plan(forecast_trend(spark, str(sample_dataset)), capsys)
    assert "GreaterThanOrEqual(trade_date,2024-10-01)" in plan
    assert "ReadSchema: struct<symbol:string,trade_date:date,close:double>" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_daily_forecast_avoids_forced_broadcasts_and_python_udfs(
    spark, sample_dataset, as_if_large, capsys
):
    prices, forecasts, watchlist = read_tables(
        spark, str(sample_dataset), "stock_prices", "forecasts", "watchlist"
    )
    plan = get_query_plan(
        preview_final(prices, forecasts, RunSettings(watchlist, SNAPSHOT_RUN_TS)),
        capsys,
    )
    assert not re.search("Broadcast|Cartesian|Python", plan)
    # Only the validation subquery, which aggregates the model to one flag, may use a single partition.
    assert plan.count("SinglePartition") == plan.partition("Subqueries")[2].count(
        "SinglePartition"
    )


def test_frames_to_long_does_not_shuffle(spark, sample_dataset, as_if_large, capsys):
    (frames,) = read_tables(spark, str(sample_dataset), "quote_frames")
    assert "Exchange" not in get_query_plan(frames_to_long(frames), capsys)


@pytest.mark.parametrize(
    "report", [feed_quality.missing_symbols, feed_quality.load_summary]
)
def test_feed_report_scans_quotes_once(spark, odd_dataset, as_if_large, report):
    quotes, runs, prices = read_tables(
        spark, str(odd_dataset), "quote_rows", "fetch_runs", "stock_prices"
    )
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_quotes = quotes.filter(
        F.udf(lambda: rows_read.add(1) is None, "boolean").asNondeterministic()()
    )
    report(
        instrumented_quotes, runs, *[prices] * (report is feed_quality.load_summary)
    ).collect()
    assert rows_read.value == quotes.count()


def test_watchlist_runs_push_down_max_lookback_filter(
    spark, sample_dataset, as_if_large, capsys
):
    plan = get_query_plan(forecast_run_status(spark, str(sample_dataset)), capsys)
    assert "GreaterThanOrEqual(trade_date," in plan and "watchlist.parquet" not in plan


def test_large_watchlist_is_joined_after_model_aggregation(
    spark, sample_dataset, as_if_large, capsys
):
    prices, watchlist = read_tables(
        spark, str(sample_dataset), "stock_prices", "watchlist"
    )
    plan = get_query_plan(
        fit_watched_symbols(prices, RunSettings(watchlist, SNAPSHOT_RUN_TS)), capsys
    )
    assert plan.index("Join LeftSemi") < plan.index("HashAggregate")


def test_small_watchlist_filter_is_pushed_down_to_scan(spark, sample_dataset, capsys):
    (prices,) = read_tables(spark, str(sample_dataset), "stock_prices")
    plan = get_query_plan(
        fit_watched_symbols(prices, RunSettings("aaa, bbb", SNAPSHOT_RUN_TS)), capsys
    )
    assert "In(symbol, [AAA,BBB])" in plan and "Join" not in plan


def test_bitmap_anti_join_matches_standard_anti_join(spark):
    rng = random.Random(2)
    # Dates span the Unix epoch to cover negative day numbers.
    keys = [
        (symbol, day(n - 19_783)) for symbol in ("A", "B", None) for n in range(-70, 70)
    ]
    incoming_df, history_df = (
        make_df(
            spark, "symbol string, ts date", [*rng.choices(keys, k=300), ("A", None)]
        )
        for _ in range(2)
    )
    join_key = ["symbol", "ts"]
    assert collect_sorted_rows(
        anti_join_history(incoming_df, history_df, join_key)
    ) == collect_sorted_rows(incoming_df.join(history_df, join_key, "anti"))


def test_reading_recent_rows_prunes_partitions(spark, warehouse, capsys):
    rows = [{"symbol": "AAA", "trade_date": day(offset)} for offset in (0, 35, 40)]
    warehouse.prices.append(make_df(spark, schemas.BARS, rows))
    recent_df = warehouse.prices.read(since=day(40))
    assert re.search(
        r"PartitionFilters: .*month#\d+ >= 2024-04-01",
        get_query_plan(recent_df, capsys),
    )
    assert collect_sorted_rows(recent_df, "trade_date") == [(day(40),)]


def test_scratch_path_uses_checkpoint_dir_and_raises_if_unset_on_cluster(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    assert session.new_scratch_path(spark, "test").startswith(f"{checkpoint_dir}/")

    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")
