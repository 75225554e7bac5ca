"""End-to-end CLI tests, from landed files to the published table."""

import json
import uuid
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricecast import schemas
from pricecast.cli import main
from pricecast.plans import get_all_plans
from tests.support import day, make_df, collect_sorted_rows


@pytest.fixture
def layers():
    return {
        name: f"{name}_{uuid.uuid4().hex[:8]}" for name in ("raw", "model", "analytics")
    }


@pytest.fixture
def run(spark, tmp_path, layers, capsys):
    """Return a function that runs a job against the test warehouse and returns its reports."""

    def run_job(command, **options):
        options |= {f"{layer}_layer": name for layer, name in layers.items()}
        options["warehouse"] = tmp_path / "warehouse"
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([command, *flags], spark)
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_job


@pytest.fixture
def write(spark, tmp_path):
    """Return a function that writes rows as Parquet to a new directory and returns its path."""

    def write_rows(columns, *rows):
        output_dir = tmp_path / uuid.uuid4().hex
        make_df(spark, columns, rows).write.parquet(str(output_dir))
        return output_dir

    return write_rows


def quote(offset, close):
    fields = {"symbol": "aapl", "quote_date": str(day(offset)), "close": close}
    return {"batch_id": 1, "row_ord": offset, **fields}


def make_staged_row(offset, close):
    fields = {"symbol": "AAPL", "trade_date": day(offset), "close": float(close)}
    return {"load_id": 1, "load_ts": datetime(2024, 3, 9), **fields}


def test_all_input_types_are_loaded_into_price_table(spark, tmp_path, run, write):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    for name, closes in {"1.csv": [9], "2.csv": [2, 8]}.items():
        lines = [
            ",".join(schemas.QUOTE_FIELDS),
            *(f"AAPL,{day(2)},,,,{close},," for close in closes),
        ]
        (landing_dir / name).write_text("\n".join(lines))
    frame_row = (
        1,
        datetime(2024, 3, 9),
        ["AAPL"],
        [(None, "Close")],
        [(str(day(3)), ["3"])],
    )

    run("setup")
    run(
        "ingest",
        input=write(schemas.QUOTE_ROWS, quote(0, "0"), quote(1, "1")),
        run_ts=day(9),
    )
    run(
        "ingest-files",
        input=landing_dir,
        file_type="csv",
        quarantine=tmp_path / "bad",
        run_ts=day(9),
    )
    run("ingest-frames", input=write(schemas.QUOTE_FRAMES, frame_row))
    run("upsert", input=write(schemas.STAGED_BARS, make_staged_row(4, 4)))
    run(
        "stream-ingest",
        input=write(schemas.QUOTE_ROWS, quote(5, "5")),
        checkpoint=tmp_path / "c",
    )
    (expire_report,) = run("expire", run_ts=day(9), lookback_days=8)
    run("export", output=tmp_path / "export")

    assert (expire_report["table_rows"], expire_report["note"]) == (5, "1 bars removed")
    exported_df = spark.read.parquet(str(tmp_path / "export"))
    assert collect_sorted_rows(exported_df, "trade_date", "close") == [
        (day(n), n) for n in range(1, 6)
    ]


def test_ingest_wide_accepts_different_schemas_and_prefers_last_file(
    spark, tmp_path, layers, run
):
    # Synthetic downloads with a duplicate date and an invalid date.
    downloads = {
        "1.parquet": {
            "Day": ["03/01/2024"],
            "AAPL_Close": [9.0],
            "BRK.B_Close": [400.0],
        },
        "2.parquet": {
            "Day": ["03/01/2024", "03/01/2024", "02/30/2024"],
            "AAPL_Close": [1.0, 2, 3],
        },
    }
    input_dir = tmp_path / "wide"
    input_dir.mkdir()
    for name, columns in downloads.items():
        pq.write_table(pa.table(columns), input_dir / name)
    options = {"date_column": "Day", "date_format": "MM/dd/yyyy", "run_ts": day(9)}
    run("ingest-wide", input=input_dir, symbols="aapl, brk.b", **options)
    prices_df = spark.table(f"{layers['raw']}.stock_prices")
    assert collect_sorted_rows(
        prices_df, "symbol", "trade_date", "close", "adj_close"
    ) == [
        ("AAPL", day(0), 1, 1),
        ("BRK.B", day(0), 400, 400),
    ]


def test_date_format_applies_to_csv_json_and_long_form_feeds(
    spark, tmp_path, layers, run, write
):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    (landing_dir / "1.csv").write_text(
        ",".join(schemas.QUOTE_FIELDS) + "\nZZZ,03/01/2024,,,,1,,"
    )
    (landing_dir / "2.jsonl").write_text(
        json.dumps(quote(0, 2) | {"quote_date": "03/02/2024 16:00"})
    )
    options = {"date_format": "MM/dd/yyyy", "run_ts": day(9), "symbols": "aapl, zzz"}
    run("ingest-files", input=landing_dir, quarantine=tmp_path / "bad", **options)
    long_form_dir = write(
        schemas.QUOTE_ROWS, quote(0, "3") | {"quote_date": "03/03/2024"}
    )
    run("ingest", input=long_form_dir, **options)
    prices_df = spark.table(f"{layers['raw']}.stock_prices")
    assert collect_sorted_rows(prices_df, "trade_date", "adj_close") == [
        (day(0), 1),
        (day(1), 2),
        (day(2), 3),
    ]


def test_forecasts_can_be_generated_merged_and_queried(
    spark, tmp_path, layers, run, write
):
    def write_model_output(run_id, value):
        row = (
            run_id,
            "OUTSIDE",
            datetime(2024, 3, 4),
            1,
            '"AAPL"',
            datetime(2024, 3, 5),
            value,
        )
        return write(schemas.MODEL_OUTPUT, row)

    def read_published_forecasts():
        table = f"{layers['analytics']}.final_prices_forecast"
        return collect_sorted_rows(
            spark.sql(f"SELECT ts, close FROM {table} WHERE source = 'FORECAST'")
        )

    quotes_dir = write(
        schemas.QUOTE_ROWS, quote(0, "10"), quote(1, "11"), quote(2, "14")
    )
    reports = run("daily", input=quotes_dir, run_ts=day(3), horizon=1)
    assert [report["job"] for report in reports] == [
        "set_up",
        "ingest",
        "forecast",
        "publish",
    ]
    run("backfill", first_run=day(2), run_ts=day(3), horizon=1)
    run("publish", watchlist=write(schemas.WATCHLIST, (1, " aapl")))
    assert read_published_forecasts() == [(day(2), 12), (day(3), 16)]
    run("predict", horizon=2, output=tmp_path / "predicted")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/predicted"), "forecast"
    ) == [(16,), (18,)]

    run("forecast", symbols="aapl", run_ts=day(3), horizon=1, method="naive")
    assert read_published_forecasts() == [(day(3), 14)]
    run("merge", input=write_model_output(2, 20.0))
    run(
        "stream-merge",
        input=write_model_output(1, 10.0),
        checkpoint=tmp_path / "progress",
    )
    run("publish", model_name="OUTSIDE")
    assert read_published_forecasts() == [(day(4), 20)]


def test_price_table_maintenance_commands(spark, tmp_path, layers, run, write):
    run(
        "upsert",
        input=write(
            schemas.STAGED_BARS, make_staged_row(0, 10), make_staged_row(1, 11)
        ),
    )
    run("withdraw", input=write(schemas.STAGED_BARS, make_staged_row(0, 0)))
    (add_report,) = run(
        "add-missing",
        input=write(
            schemas.STAGED_BARS, make_staged_row(1, 99), make_staged_row(2, 12)
        ),
    )
    (compact_report,) = run("compact")
    (quarantine_report,) = run(
        "quarantine", input=write(schemas.QUOTE_ROWS, quote(3, None))
    )
    run("recover")
    run(
        "fetch-plan",
        symbols="aapl",
        run_ts=day(9),
        lookback_days=20,
        output=tmp_path / "plan",
    )

    assert (add_report["rows"], compact_report["rows"], quarantine_report["rows"]) == (
        1,
        2,
        1,
    )
    assert collect_sorted_rows(
        spark.table(f"{layers['raw']}.stock_prices"), "close"
    ) == [(11,), (12,)]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/plan")) == [
        ("AAPL", day(-11), day(-4), "head"),
        ("AAPL", day(-4), day(9), "latest"),
    ]


def test_staged_bars_propagate_to_all_downstream_tables(
    spark, tmp_path, layers, run, write
):
    def read_rows(layer, name, *columns):
        return collect_sorted_rows(spark.table(f"{layers[layer]}.{name}"), *columns)

    bars_dir = write(
        schemas.STAGED_BARS, make_staged_row(0, 10), make_staged_row(1, 12)
    )
    ts = datetime(2024, 3, 1)
    model_output_dir = write(
        schemas.MODEL_OUTPUT, (1, "OUTSIDE", ts, 1, "AAPL", ts, 13.0)
    )
    run(
        "stream-forecast",
        input=bars_dir,
        checkpoint=tmp_path / "forecast",
        run_ts=day(2),
        horizon=1,
    )
    for job in ("publish", "latest", "monitor"):
        run(f"stream-{job}", input=bars_dir, checkpoint=tmp_path / job)
    run(
        "stream-score",
        input=model_output_dir,
        bars=bars_dir,
        checkpoint=tmp_path / "score",
    )
    run("publish-lists", input=write(schemas.WATCHLIST, (7, "aapl")))

    assert read_rows("model", "current_forecasts", "predicted_close") == [(14,)]
    for name in ("final_prices_forecast", "last_two_bars", "watchlist_prices_forecast"):
        assert read_rows("analytics", name, "close") == [(10,), (12,)]
    assert read_rows("analytics", "load_tallies", "bar_count") == [(2,)]
    assert read_rows("analytics", "daily_scores", "mae") == [(3,)]


def test_plans_can_be_listed_and_run(spark, sample_dataset, tmp_path, capsys):
    main(["plans"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_plans())
    main(
        [
            "plan",
            "check_not_null",
            f"--data={sample_dataset}",
            f"--output={tmp_path}/out",
        ],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 15

    future_run_flags = [
        f"--data={sample_dataset}",
        f"--output={tmp_path}/late",
        "--run-ts=2040-01-01",
    ]
    main(["plan", "training_panel", *future_run_flags], spark)
    assert spark.read.parquet(f"{tmp_path}/late").isEmpty()
