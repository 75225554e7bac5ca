"""A small dataset dominated by edge cases: nulls, duplicates, ties and boundary dates.

All values, including the deliberately malformed strings, are synthetic test data.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from pricecast import schemas
from pricecast.schemas import MEASURES, PRICE_MEASURES
from tests.support import make_df

TODAY = date(2025, 10, 1)
# Recent dates, plus dates on both sides of the lookback window start boundaries.
DAYS = [
    TODAY + timedelta(n)
    for n in (*range(-397, -393), *range(-367, -355), *range(-45, 9))
]
SYMBOLS = [
    "AAA",
    "B.B",
    "^C",
    "D-D",
    "E\xd6",
    "FLAT",
    "TWO",
    "ONE",
    "OLD",
    "WILD",
    "NONE",
]
RAW_SYMBOLS = [*SYMBOLS, " aaa", "b.b\t", "\xa0^c ", "e\xf6", "UNKNOWN", "", " ", None]
NUMERIC_STRINGS = ["1", "2.5", " 3 ", "4e1", "-5", "0", "200.0", "99999999999999999999"]
INVALID_NUMERIC_STRINGS = [None, None, "", "NaN", "n/a", "1,204.50", "$12.40"]
EDGE_CASE_DOUBLES = [None, math.nan, 0.0, -3.0]
INFINITIES = [math.inf, -math.inf]
FIELDS = ["Open", "High", "Low", "Close", "Close", "Adj Close", "Adj_Close", "Volume"]
NESTED_FIELDS = {
    "qzindx": MEASURES,
    "vortqk": MEASURES,
    "kelwnz": ("open", "high", "low", "close", "volume"),
    "duxbrt": ("open", "close", "adj_close", "volume"),
}

TABLE_SCHEMAS = {
    "fetch_runs": schemas.FETCH_RUNS,
    "quote_rows": schemas.QUOTE_ROWS,
    "quote_frames": schemas.QUOTE_FRAMES,
    "quotes_nested": {
        "download_id": "bigint",
        "row_ord": "bigint",
        "quote_date": "string",
    }
    | {
        name: f"struct<{schemas.to_ddl(dict.fromkeys(fields, 'double'))}>"
        for name, fields in NESTED_FIELDS.items()
    },
    "landed_lines": schemas.LANDED_LINES,
    "staged_bars": schemas.STAGED_BARS,
    "stock_prices": schemas.STOCK_PRICES,
    "watchlist": schemas.WATCHLIST,
    "forecast_settings": schemas.FORECAST_SETTINGS,
    "forecasts": schemas.FORECASTS,
    "model_output": schemas.MODEL_OUTPUT,
    "lineitem": {
        "l_suppkey": "bigint",
        "l_shipdate": "timestamp_ntz",
        "l_quantity": "double",
    },
}


def write_dataset(spark: SparkSession, output_dir: Path, seed: int | None) -> Path:
    """Write all tables to ``output_dir``, generated from ``seed`` or empty if it is None."""
    generator = _TableGenerator(seed)
    for name, columns in TABLE_SCHEMAS.items():
        rows = [] if seed is None else list(getattr(generator, name)())
        generator.shuffle(rows)
        pq.write_table(
            make_df(spark, columns, rows).toArrow(), output_dir / f"{name}.parquet"
        )
    return output_dir


class _TableGenerator(random.Random):
    def fetch_runs(self):
        for batch_id in range(1, 15):
            symbols = self.choices(RAW_SYMBOLS, k=12)
            as_json = json.dumps(symbols)
            as_csv = ",\n".join(filter(None, symbols))
            setting = self.choice(
                [as_json, as_json, as_csv, as_csv, as_json[:-1], '"AAA"', "[]", ""]
            )
            yield batch_id, self._moment(DAYS[-4:]), setting, self.choice(
                [None, 0, 1, 5, 400]
            )

    def quote_rows(self):
        for batch_id in range(12):
            overrides = self.choice([{}, {"adj_close": None}])
            for row_ord in range(70):
                row = {
                    "batch_id": batch_id,
                    "row_ord": row_ord,
                    **self._quote(),
                    **overrides,
                }
                yield from self._maybe_twice(row)

    def quote_frames(self):
        for frame_id in range(15):
            header = []
            for field in self.choices(FIELDS, k=self.choice([0, 8, 20])):
                symbol = self.choice(SYMBOLS[:3])
                variants = [(symbol, field), (None, f"{symbol}_{field}"), ("", field)]
                header.append(self.choice(variants))
            body = [
                (self._date_text(), [self._number_text() for _ in header])
                for _ in range(self.choice([0, 3, 8]))
            ]
            symbols = self.choices(RAW_SYMBOLS, k=self.choice([0, 6, 12]))
            yield frame_id, self._moment(DAYS[-4:]), symbols, header, body

    def quotes_nested(self):
        for download_id in range(8):
            for row_ord in range(self.choice([1, 2, 12])):
                structs = (
                    self.choice(
                        [None, *[{field: self._double(0.5) for field in fields}] * 4]
                    )
                    for fields in NESTED_FIELDS.values()
                )
                yield from self._maybe_twice(
                    (download_id, row_ord, self._date_text(), *structs)
                )

    def landed_lines(self):
        for file_no in range(3):
            yield f"{file_no}.csv", 1, ",".join(schemas.QUOTE_FIELDS)
            for line_no in range(2, 50):
                quote = self._quote()
                values = (value or "" for value in quote.values())
                cells = [f'"{value}"' if "," in value else value for value in values]
                line = ",".join(cells)
                csv_variants = [line] * 6 + [
                    "",
                    "junk",
                    f"{line},1",
                    ",".join(cells[:-1]),
                ]
                yield f"{file_no}.csv", line_no, self.choice(csv_variants)
                line = json.dumps(
                    quote | self.choice([{}, {"close": 7.25, "note": {"a": 1}}])
                )
                json_variants = [line] * 6 + [
                    "",
                    "junk",
                    line[:-1],
                    f"[{line}]",
                    line * 2,
                    "{}",
                ]
                yield f"{file_no}.jsonl", line_no, self.choice(json_variants)

    def staged_bars(self):
        keys = [(symbol, day) for symbol in SYMBOLS for day in DAYS[-12:-6]]
        for load_id in range(12):
            metadata = {"load_id": load_id, "load_ts": self._moment(DAYS[-2:])}
            for symbol, day in self.sample(keys, 20):
                close = self.choice([10.0, 10.0, 10.0, 11.0, 11.0, 12.0, 0.0, math.nan])
                if symbol == "WILD":
                    close = self.choice([close, *INFINITIES])
                yield from self._maybe_twice(
                    self._bar(symbol, day) | metadata | {"close": close}
                )

    def stock_prices(self):
        past_dates = [day for day in DAYS if day < TODAY]
        dates = {
            "TWO": past_dates[-9::4][:2],
            "ONE": past_dates[-1:],
            "OLD": past_dates[:3],
            "NONE": [],
        }
        for symbol in SYMBOLS:
            for day in dates.get(symbol, self.sample(past_dates, 48)):
                bar = self._bar(symbol, day)
                if symbol in ("FLAT", "TWO", "ONE"):
                    bar["close"] = 10.1
                elif symbol != "WILD" and bar["close"] in INFINITIES:
                    bar["close"] = 1000.0
                yield bar | {"load_ts": self.choice([None, self._moment(past_dates)])}

    def watchlist(self):
        for list_id in range(24):
            for symbol in self.choices(RAW_SYMBOLS, k=self.choice([1, 2, 8])):
                yield list_id, None if symbol == "D-D" else symbol

    def forecast_settings(self):
        counts = [None, None, "1", "3", " 30 ", "00007", "400"] * 2 + [
            "0",
            "-1",
            "",
            "x",
            "100000",
        ]
        naive = '{"method":"naive"}'
        abort = '{"on_error":"abort"}'
        options = [
            None,
            "{}",
            naive,
            abort,
            abort,
            naive[:-1],
            f"[{abort}]",
            '{"method":null}',
        ]
        for list_id in range(2, 28):
            yield list_id, self.choice(counts), self.choice(counts), self.choice(
                options
            )

    def forecasts(self):
        models = ("DRIFT", "LEARNED", "TREND")
        keys = [
            (s, day, model)
            for s in SYMBOLS[1:]
            for day in DAYS[-20:]
            for model in models
        ]
        for key in self.sample(keys, 300):
            value = self.choice(
                [self.uniform(9, 12)] * 8 + [math.nan, math.inf, -1.0, 10.1]
            )
            yield *key, value, self._moment(DAYS[-18:-14]), 14, None

    def model_output(self):
        keys = [(symbol, day) for symbol in SYMBOLS[:4] for day in DAYS[-10:-6]]
        faults = [
            (3, 0),
            (3, 100_000),
            (4, None),
            (5, None),
            (6, None),
            (6, math.nan),
            (6, 1.0),
        ]
        for run_id in range(30):
            metadata = [
                run_id,
                self.choice(["DRIFT", "TREND"]),
                self._moment(DAYS[-4:]),
                14,
            ]
            rows = [
                [
                    *metadata,
                    self.choice([s, f'"{s}"']),
                    self._moment([day]),
                    self.uniform(9, 12),
                ]
                for s, day in self.sample(keys, 6)
            ]
            if self.random() < 0.5:
                col_index, value = self.choice(faults)
                rows.append([*rows[0][:col_index], value, *rows[0][col_index + 1 :]])
            for row in rows:
                yield from self._maybe_twice(row)

    def lineitem(self):
        yield 99, self._moment(DAYS), 1.0
        for _ in range(80):
            ship_ts = self.choice([None, *[self._moment(DAYS[-9:])] * 9])
            yield from self._maybe_twice(
                (self.choice([1, 2, 3, None]), ship_ts, self._double(0.2))
            )

    def _maybe_twice(self, row):
        return [row] * self.choice([1, 1, 2])

    def _moment(self, days):
        return datetime.combine(
            self.choice(days), self.choice([time(0), time(23, 59, 59)])
        )

    def _double(self, edge_case_rate):
        if self.random() < edge_case_rate:
            return self.choice(EDGE_CASE_DOUBLES * 2 + INFINITIES)
        return self.randrange(900, 1200) / 100

    def _bar(self, symbol, day):
        prices = {name: self._double(0.15) for name in PRICE_MEASURES}
        volume = self.choice([None, -1, 500])
        return {"symbol": symbol, "trade_date": day, "volume": volume, **prices}

    def _date_text(self):
        day = self.choice(DAYS[-14:] + DAYS[5:7])
        variants = [
            f"{day}",
            f"{day} 23:30:00-05:00",
            f"{day}T00:00:00+09:00",
            f"{day}T16:00:00Z",
        ]
        return self.choice(variants * 4 + [None, "", "junk", "2025-02-30"])

    def _number_text(self):
        return self.choice(NUMERIC_STRINGS * 2 + INVALID_NUMERIC_STRINGS)

    def _quote(self):
        measures = {name: self._number_text() for name in MEASURES}
        return {
            "symbol": self.choice(RAW_SYMBOLS),
            "quote_date": self._date_text(),
            **measures,
        }
