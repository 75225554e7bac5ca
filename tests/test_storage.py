"""Tests for keyed tables: write operations, constraint checks and crash recovery."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from pricecast import Layers, Warehouse
from pricecast.operators.constraints import ConstraintError, audit_rows, audit_series
from pricecast.schemas import BAR_KEY
from pricecast.storage import Table, UnfinishedWriteError, files
from pricecast.storage.layout import Partition
from pricecast.storage.specs import build_pooled_model_spec
from tests.support import day, make_df, open_warehouse, collect_sorted_rows

MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
MAY = date(2024, 5, 1)
STORED_CLOSES = {0: 10.0, 3: 11.0, 35: 12.0, 40: 13.0, 70: 14.0}


class SimulatedCrash(BaseException):
    """Simulates a killed writer by bypassing ``except Exception`` handlers."""


def bars(spark, closes, **constants):
    rows = [("AAA", day(offset), close) for offset, close in closes.items()]
    df = make_df(spark, "symbol string, trade_date date, close double", rows)
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def read_closes(table):
    rows = table.read().collect()
    closes = {(row.trade_date - day(0)).days: row.close for row in rows}
    assert len(closes) == len(rows)
    return closes


def list_data_files(tmp_path, month_pattern="*"):
    return set(
        (tmp_path / "warehouse/raw/stock_prices").glob(
            f"month={month_pattern}/*/*.parquet"
        )
    )


def get_partition_months(table):
    return {partition.period for partition in table.cells()}


def list_staging_folders(tmp_path):
    return list(tmp_path.rglob("*.staging"))


def inject_crash_during_publish(patch):
    """Make the next write crash after dropping the partitions it would overwrite."""

    def drop_partitions_and_crash(table, rows, overwrite):
        table._drop(
            {Partition(*row) for row in rows.select("bucket", "month").collect()}
        )
        raise SimulatedCrash

    patch.setattr(Table, "_insert", drop_partitions_and_crash)


@pytest.fixture
def prices(spark, warehouse):
    warehouse.prices.append(bars(spark, STORED_CLOSES, open=1.0))
    return warehouse.prices


def test_rows_persist_across_repeated_set_up_and_new_sessions(spark, tmp_path):
    location = str(tmp_path / "it's 100% here")
    layers = Layers(raw="Bronze")
    warehouse = open_warehouse(spark, location, layers)
    warehouse.set_up()
    assert warehouse.prices.read().isEmpty()
    warehouse.prices.append(bars(spark, STORED_CLOSES))
    warehouse.set_up()

    reopened = open_warehouse(spark, location, layers)
    assert (
        read_closes(warehouse.prices) == read_closes(reopened.prices) == STORED_CLOSES
    )
    assert spark.table(f"{reopened.prefix}bronze.stock_prices").count() == len(
        STORED_CLOSES
    )
    assert (tmp_path / "it's 100% here/bronze/stock_prices").is_dir()


def test_sequential_upserts_from_different_sessions_preserve_all_rows(
    spark, warehouse, prices
):
    other_prices = open_warehouse(spark, warehouse.location).prices
    assert read_closes(prices) == STORED_CLOSES
    other_prices.upsert(bars(spark, {1: 1.0, 100: 2.0}))
    prices.upsert(bars(spark, {2: 3.0, 101: 4.0}))
    assert read_closes(prices) == STORED_CLOSES | {1: 1.0, 100: 2.0, 2: 3.0, 101: 4.0}


def test_set_up_rejects_conflicting_or_invalid_names(
    spark, warehouse, prices, tmp_path
):
    with pytest.raises(ValueError, match="another table"):
        Warehouse(spark, str(tmp_path / "other"), prefix=warehouse.prefix).set_up()
    with pytest.raises(ValueError, match="must be a letter"):
        Warehouse(spark, str(tmp_path), Layers(raw="../raw")).set_up()


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_months(
    spark, prices, tmp_path
):
    unaffected_files = list_data_files(tmp_path) - list_data_files(tmp_path, MARCH)
    batch_df = bars(spark, {3: 21.0, 4: 22.0}, unknown=1).toDF(
        "SYMBOL", "Trade_Date", "close", "x"
    )
    for _ in range(2):
        assert [month for _, month in prices.upsert(batch_df).partitions] == [MARCH]
        assert read_closes(prices) == STORED_CLOSES | {3: 21.0, 4: 22.0}
    assert collect_sorted_rows(
        prices.read().filter(F.isnull("open")), "trade_date"
    ) == [(day(3),), (day(4),)]
    assert len(unaffected_files) == 2 and unaffected_files < list_data_files(tmp_path)
    assert list_staging_folders(tmp_path) == []


def test_versioned_upsert_ignores_stale_and_duplicate_versions(spark, prices):
    for delivery_id, close in [(5, 50.0), (4, 40.0), (5, 51.0)]:
        prices.upsert(
            bars(spark, {0: close, delivery_id: close}, delivery_id=delivery_id),
            "delivery_id",
        )
    assert read_closes(prices) == STORED_CLOSES | {0: 50.0, 4: 40.0, 5: 50.0}


def test_insert_missing_does_not_rewrite_existing_files(spark, prices, tmp_path):
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        prices.insert_missing(bars(spark, {0: 99.0, 1: 20.0, 100: 21.0}))
        assert read_closes(prices) == STORED_CLOSES | {1: 20.0, 100: 21.0}
    assert files_before < list_data_files(tmp_path)


def test_retry_discards_task_output_from_crashed_append(spark, prices, tmp_path):
    batch_df = bars(spark, {1: 20.0})
    temporary_dir = tmp_path / "warehouse/raw/stock_prices/_temporary"
    batch_df.write.parquet(
        f"{temporary_dir}/0/task_20240301_0001_m_000000/month={MARCH}/bucket=0"
    )
    prices.insert_missing(batch_df)
    assert (
        read_closes(prices) == STORED_CLOSES | {1: 20.0} and not temporary_dir.exists()
    )


def test_compaction_merges_small_files_and_skips_other_months(spark, prices, tmp_path):
    april_files = list_data_files(tmp_path, APRIL)
    prices.insert_missing(bars(spark, {1: 20.0}, delivery_id=7))
    rows_before = collect_sorted_rows(prices.stored())
    assert (
        len(list_data_files(tmp_path, MARCH)) == 2
        and prices.compact(small_file_bytes=10) == 0
    )
    assert [prices.compact(), prices.compact()] == [3, 0]
    assert (
        len(list_data_files(tmp_path, MARCH)) == 1
        and list_data_files(tmp_path, APRIL) == april_files
    )
    assert collect_sorted_rows(prices.stored()) == rows_before


def test_series_and_row_audits_report_same_violations(spark):
    # Use dates that share a bit position or a bitmap word, on both sides of the Unix epoch.
    valid_df = bars(spark, dict.fromkeys([-19_784, -19_783, -19_720, 0, 1, 64], 1.0))
    invalid_df = valid_df.union(valid_df.limit(3)).union(
        valid_df.withColumn("trade_date", F.lit(None))
    )
    for df, expected_duplicates in [(valid_df, 0), (invalid_df, 4)]:
        audit = audit_series(df, BAR_KEY, BAR_KEY)
        assert (
            audit == audit_rows(df, BAR_KEY, BAR_KEY)
            and audit.repeated_keys == expected_duplicates
        )


def test_delete_keys_drops_empty_partitions(spark, warehouse, prices, tmp_path):
    for _ in range(2):
        prices.delete_keys(bars(spark, dict.fromkeys([0, 35, 40, 41, 200])))
        assert read_closes(prices) == {3: 11.0, 70: 14.0}
    assert get_partition_months(prices) == {MARCH, MAY} and not list_data_files(
        tmp_path, APRIL
    )
    assert read_closes(open_warehouse(spark, warehouse.location).prices) == {
        3: 11.0,
        70: 14.0,
    }


def test_delete_before_supports_mid_month_cutoff(prices, tmp_path):
    may_files = list_data_files(tmp_path, MAY)
    for _ in range(2):
        prices.delete_before(day(40))
        assert read_closes(prices) == {40: 13.0, 70: 14.0}
    assert (
        get_partition_months(prices) == {APRIL, MAY}
        and list_data_files(tmp_path, MAY) == may_files
    )


def test_replace_discards_all_existing_rows(spark, prices, tmp_path):
    prices.replace(bars(spark, {36: 1.0}))
    assert read_closes(prices) == {36: 1.0}
    with pytest.raises(ValueError, match="outside"):
        prices.replace(bars(spark, {0: 1.0}), cells=prices.cells())
    prices.replace(bars(spark, {}))
    assert read_closes(prices) == {} and not list_data_files(tmp_path)


@pytest.mark.parametrize("change", [Table.upsert, Table.replace, Table.insert_missing])
def test_rejected_or_failed_write_leaves_table_unchanged(
    spark, prices, tmp_path, change
):
    files_before = list_data_files(tmp_path)
    batch_df = bars(spark, {0: 1.0, 1: 2.0})
    with pytest.raises(ConstraintError, match="2 colliding keys"):
        change(prices, batch_df.union(batch_df))
    with pytest.raises(ConstraintError, match="2 nulls in symbol"):
        change(prices, batch_df.withColumn("symbol", F.lit(None)))
    with pytest.raises(ValueError, match="lack the required"):
        change(prices, batch_df.drop("trade_date"))
    with pytest.raises(Exception, match="lost its input"):
        change(
            prices,
            batch_df.repartition(2).withColumn(
                "close", F.raise_error("lost its input")
            ),
        )
    assert (
        list_data_files(tmp_path) == files_before
        and read_closes(prices) == STORED_CLOSES
    )
    assert list_staging_folders(tmp_path) == []


def test_crash_between_drop_and_insert_loses_no_data(
    spark, warehouse, prices, tmp_path, monkeypatch
):
    batch_df = bars(spark, {3: 21.0, 36: 22.0})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_during_publish(patch)
        prices.upsert(batch_df)
    assert not list_data_files(tmp_path, MARCH)

    reopened = open_warehouse(spark, warehouse.location).prices
    with pytest.raises(UnfinishedWriteError):
        reopened.read()
    reopened.upsert(batch_df)
    assert read_closes(reopened) == STORED_CLOSES | {3: 21.0, 36: 22.0}
    assert list_staging_folders(tmp_path) == []


def test_recover_completes_interrupted_replace_exactly_once(
    spark, warehouse, prices, monkeypatch, tmp_path
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_during_publish(patch)
        prices.replace(bars(spark, {1: 1.0}))

    reopened = open_warehouse(spark, warehouse.location).prices
    reopened.recover()
    assert read_closes(reopened) == {1: 1.0} and list_staging_folders(tmp_path) == []
    reopened.append(bars(spark, {2: 2.0}))
    reopened.recover()
    assert read_closes(reopened) == {1: 1.0, 2: 2.0}


def test_staged_rows_with_truncated_manifest_are_not_published(spark, prices, tmp_path):
    staging_dir = tmp_path / "warehouse/raw/stock_prices.staging"
    bars(spark, {0: 99.0}, month=MARCH).write.parquet(str(staging_dir))
    (staging_dir / "_pending.json").write_text('{"empt')
    prices.upsert(bars(spark, {71: 1.0}))
    assert read_closes(prices) == STORED_CLOSES | {71: 1.0}
    assert list_staging_folders(tmp_path) == []


def test_crash_before_commit_leaves_table_unchanged(
    spark, warehouse, prices, tmp_path, monkeypatch
):
    def crash(*_, **__):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_insert", crash)
        prices.replace(bars(spark, {1: 1.0}))
    reopened = open_warehouse(spark, warehouse.location).prices
    assert read_closes(reopened) == STORED_CLOSES and list_staging_folders(tmp_path)
    reopened.recover()
    assert (
        read_closes(reopened) == STORED_CLOSES and list_staging_folders(tmp_path) == []
    )


def test_warehouse_recovers_unregistered_tables(
    spark, warehouse, tmp_path, monkeypatch
):
    def drop_partitions_and_fail(table, rows, overwrite):
        table._drop(table.cells())
        raise OSError("the commit failed half way")

    spec = build_pooled_model_spec("mine")
    warehouse.table(spec).replace(make_df(spark, "term string", [("old",)]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_insert", drop_partitions_and_fail)
        warehouse.table(spec).replace(make_df(spark, "term string", [("new",)]))
    reopened = open_warehouse(spark, warehouse.location)
    reopened.recover()
    assert collect_sorted_rows(reopened.table(spec).read(), "term") == [("new",)]
    assert list_staging_folders(tmp_path) == []


def test_only_partitions_with_changed_rows_are_rewritten(spark, prices, tmp_path):
    other_symbols_df = bars(spark, STORED_CLOSES).withColumn(
        "symbol", F.explode(F.lit(list("BCDEFGHIJKLMNOPQ")))
    )
    prices.replace(other_symbols_df.unionByName(bars(spark, STORED_CLOSES)))
    files_before = list_data_files(tmp_path)
    assert len(files_before) == 3 * prices.layout.buckets == 12

    prices.upsert(bars(spark, STORED_CLOSES))
    prices.delete_keys(bars(spark, {1: None, 36: None}))
    assert list_data_files(tmp_path) == files_before

    prices.upsert(bars(spark, STORED_CLOSES | {35: 99.0}))
    (rewritten_file,) = files_before - list_data_files(tmp_path)
    assert (
        f"month={APRIL}" in str(rewritten_file) and len(list_data_files(tmp_path)) == 12
    )

    files_before = list_data_files(tmp_path)
    prices.upsert(bars(spark, STORED_CLOSES | {35: 99.0, 71: 1.0}))
    assert (
        files_before < list_data_files(tmp_path)
        and prices.count() == 17 * len(STORED_CLOSES) + 1
    )


def test_reopened_table_keeps_original_bucket_count(spark, tmp_path):
    Warehouse(spark, str(tmp_path), prefix="seven_", buckets=7).prices.append(
        bars(spark, STORED_CLOSES)
    )
    reopened = open_warehouse(spark, str(tmp_path)).prices
    reopened.upsert(bars(spark, {0: 1.0}))
    assert reopened.layout.buckets == 7 and read_closes(reopened) == STORED_CLOSES | {
        0: 1.0
    }


def test_glob_paths_treats_base_path_as_literal(spark, tmp_path):
    (tmp_path / "a[1],{b}*" / "month=1" / "bucket=2").mkdir(parents=True)
    assert files.glob_paths(spark, f"{tmp_path}/a[1],{{b}}*", "month=*/*") == [
        "month=1/bucket=2"
    ]
    assert files.glob_paths(spark, f"{tmp_path}/absent", "month=*/*") == []


def test_set_up_rejects_incompatible_partition_layout(spark, warehouse, tmp_path):
    bars(spark, STORED_CLOSES).write.parquet(
        f"{tmp_path}/warehouse/raw/stock_prices/month={MARCH}"
    )
    with pytest.raises(ValueError, match="append them to a new table"):
        warehouse.set_up()


def test_large_partition_is_written_by_multiple_tasks(
    spark, warehouse, tmp_path, session_settings
):
    session_settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    symbols_df = spark.range(0, 40_000, 1, 8).select(
        F.col("id").cast("string").alias("symbol")
    )
    warehouse.prices.append(symbols_df.withColumn("trade_date", F.lit(MARCH)))
    task_ids = {path.name.split("-")[1] for path in list_data_files(tmp_path)}
    assert len(task_ids) >= 3 * len(warehouse.prices.cells())
