"""Unpivot wide feed data (one column per symbol and measure) into long-format quotes.

Two input formats are supported. A *wide table* has regular columns, flat or nested. A *frame* is a
single row that stores a download's ``header`` and ``body`` as arrays, so layouts can vary by row
and the query plan does not grow with the number of symbols.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricecast.functions.feed_text import WHITE_SPACE
from pricecast.functions.numeric import nan_to_null
from pricecast.operators.watchlists import normalize_symbols
from pricecast.schemas import MEASURES

# Source field names for each measure, in priority order.
FIELD_NAMES = {
    "open": ("Open",),
    "high": ("High",),
    "low": ("Low",),
    "close": ("Close",),
    "adj_close": ("Adj Close", "Adj_Close"),
    "volume": ("Volume",),
}

# Try the symbol-prefixed name first, then the unprefixed name used by single-symbol downloads.
_COLUMN_CANDIDATES = [
    (measure, field, prefixed)
    for measure, fields in FIELD_NAMES.items()
    for field in fields
    for prefixed in (True, False)
]


def get_nested_symbols(wide_df: DataFrame) -> list[str]:
    """Return the names of the struct columns, each of which holds one symbol's measures."""
    return [
        field.name for field in wide_df.schema if isinstance(field.dataType, StructType)
    ]


def get_column_symbols(wide_df: DataFrame) -> set[str]:
    """Extract symbols from measure column names; unprefixed columns yield an empty string."""
    field_pattern = "|".join(
        field for fields in FIELD_NAMES.values() for field in fields
    )
    column_pattern = re.compile(f"(?:(.*?)_)??(?:{field_pattern})", re.IGNORECASE)
    matches = filter(
        None, map(column_pattern.fullmatch, flatten_struct_columns(wide_df).columns)
    )
    return {(match[1] or "").upper() for match in matches}


def flatten_struct_columns(wide_df: DataFrame) -> DataFrame:
    """Flatten each struct into ``<column>_<field>`` columns, leaving other columns unchanged."""
    columns = []
    for field in wide_df.schema:
        column = _quoted_column(field.name)
        if isinstance(field.dataType, StructType):
            columns += [
                column[name].alias(f"{field.name}_{name}")
                for name in field.dataType.names
            ]
        else:
            columns.append(column)
    return wide_df.select(*columns)


def resolve_columns(columns: Sequence[str], symbol: str) -> dict[str, str]:
    """Map each measure to its source column for ``symbol``, omitting measures with no match.

    Matching is case-insensitive, like Spark's column resolution.
    """
    columns_by_name = {name.upper(): name for name in reversed(columns)}
    column_map: dict[str, str] = {}
    for measure, field, prefixed in _COLUMN_CANDIDATES:
        name = (f"{symbol}_{field}" if prefixed else field).upper()
        if name in columns_by_name:
            column_map.setdefault(measure, columns_by_name[name])
    return column_map


def wide_to_long(
    wide_df: DataFrame, symbols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and symbol, with ``keep`` columns, ``symbol`` and measures.

    Measures with no source column are null. Measures are doubles if every source column is a float
    or double; otherwise all are cast to strings, which the cleaning step parses losslessly.
    """
    flat_df = flatten_struct_columns(wide_df)
    dtypes = dict(flat_df.dtypes)
    requested_symbols = {symbol.strip(WHITE_SPACE).upper() for symbol in symbols} - {""}
    column_maps = {
        symbol: resolve_columns(flat_df.columns, symbol)
        for symbol in sorted(requested_symbols)
    }
    source_types = {
        dtypes[name]
        for column_map in column_maps.values()
        for name in column_map.values()
    }
    common_type = "double" if source_types <= {"double", "float"} else "string"

    def get_measure_column(name: str | None) -> Column:
        if name is None:
            return F.lit(None)
        return (
            nan_to_null(_quoted_column(name))
            if dtypes[name] in ("double", "float")
            else _quoted_column(name)
        )

    def build_quote(symbol: str | None, column_map: dict[str, str]) -> Column:
        measures = (
            get_measure_column(column_map.get(name)).cast(common_type).alias(name)
            for name in MEASURES
        )
        return F.struct(F.lit(symbol).cast("string").alias("symbol"), *measures)

    if not column_maps:
        return flat_df.select(*keep, F.inline(F.array(build_quote(None, {})))).filter(
            F.lit(False)
        )
    return flat_df.select(
        *keep, F.inline(F.array(*(build_quote(*item) for item in column_maps.items())))
    )


def frames_to_long(frames: DataFrame) -> DataFrame:
    """Unpivot frames into raw quotes.

    ``frame_id`` becomes ``batch_id`` and ``fetched_at`` becomes ``load_ts``. Header resolution and
    cell extraction happen within each frame's row, so no shuffle is needed.
    """
    # Use explode to evaluate each expression once; a projection might be re-evaluated per symbol.
    return (
        frames.withColumn("symbols", F.array_distinct(normalize_symbols("symbols")))
        .withColumn("positions", F.explode(F.array(_candidate_positions())))
        .withColumn(
            "layout",
            F.explode(F.array(F.transform("symbols", _resolve_measure_positions))),
        )
        .select(
            "frame_id",
            "fetched_at",
            "layout",
            F.posexplode("body").alias("row_ord", "row"),
        )
        .select(
            "frame_id",
            "fetched_at",
            "row_ord",
            "row.*",
            F.explode("layout").alias("source"),
        )
        .select(
            F.col("frame_id").alias("batch_id"),
            F.col("fetched_at").alias("load_ts"),
            "row_ord",
            "source.symbol",
            "quote_date",
            *(F.get("cells", F.col("source")[name]).alias(name) for name in MEASURES),
        )
    )


def build_frame_column_report(frames: DataFrame) -> DataFrame:
    """Report the source column and non-null cell count per frame, requested symbol and measure."""
    non_null_counts = (
        frames.select("frame_id", F.explode("body.cells").alias("cells"))
        .select("frame_id", F.posexplode("cells").alias("position", "cell"))
        .groupBy("frame_id", "position")
        .agg(F.count("cell").alias("filled_cells"))
    )
    requested_measures = _explode_requested_symbols(frames).withColumn(
        "measure", F.explode(F.lit(list(MEASURES)))
    )
    return (
        requested_measures.join(
            _resolve_source_columns(frames).join(
                non_null_counts, ["frame_id", "position"], "left"
            ),
            ["frame_id", "symbol", "measure"],
            "left",
        )
        .select("frame_id", "symbol", "measure", "source_column", "filled_cells")
        .fillna({"filled_cells": 0})
    )


def _header_name(column: Column) -> Column:
    return F.concat_ws(
        "_", *(F.nullif(column[part], F.lit("")) for part in ("ticker", "field"))
    )


def _candidate_names(symbol: Column) -> list[Column]:
    return [
        F.concat(symbol, F.lit(f"_{field}")) if prefixed else F.lit(field)
        for _, field, prefixed in _COLUMN_CANDIDATES
    ]


def _candidate_positions() -> Column:
    """Return the first header index (or null) of each candidate name, by symbol then candidate.

    Scanning the header for every name would take quadratic time, so this uses a sort-merge lookup:
    sort candidates and header names together, compare each candidate with the next entry, then
    restore the original order. Unprefixed names repeat for every symbol, and only the last
    symbol's copy gets a match.
    """
    candidate_names = F.flatten(
        F.transform("symbols", lambda symbol: F.array(*_candidate_names(symbol)))
    )

    def build_entries(names: Column, in_header: bool) -> Column:
        header_flag = F.lit(in_header).alias("found")
        return F.transform(
            names,
            lambda name, index: F.struct(
                name.alias("text"), header_flag, index.alias("at")
            ),
        )

    def find_positions(sorted_entries: Column) -> Column:
        def match_entry(entry: Column, index: Column) -> Column:
            next_entry = F.get(sorted_entries, index + 1)
            position = F.when(
                next_entry.found & (next_entry.text == entry.text), next_entry.at
            )
            return F.when(~entry.found, F.struct(entry.at, position.alias("position")))

        return F.sort_array(F.array_compact(F.transform(sorted_entries, match_entry)))[
            "position"
        ]

    entries = F.concat(
        build_entries(candidate_names, False),
        build_entries(F.transform("header", _header_name), True),
    )
    return F.transform(F.array(F.sort_array(entries)), find_positions)[0]


def _resolve_measure_positions(symbol: Column, number: Column) -> Column:
    """Build a struct of the symbol and its measure positions from :func:`_candidate_positions`."""
    positions = defaultdict(list)
    for offset, (measure, _, prefixed) in enumerate(_COLUMN_CANDIDATES):
        symbol_index = number if prefixed else F.size("symbols") - 1
        positions[measure].append(
            F.get("positions", symbol_index * len(_COLUMN_CANDIDATES) + offset)
        )
    measures = (F.coalesce(*positions[name]).alias(name) for name in MEASURES)
    return F.struct(symbol.alias("symbol"), *measures)


def _explode_requested_symbols(frames: DataFrame) -> DataFrame:
    symbols = F.array_distinct(normalize_symbols("symbols"))
    return frames.select("frame_id", F.explode(symbols).alias("symbol"))


def _resolve_source_columns(frames: DataFrame) -> DataFrame:
    """Return the ``source_column`` and ``position`` of each requested measure found in the header.

    Joins on column name, because scanning the header for every symbol would take quadratic time.
    """
    header = frames.select(
        "frame_id", F.posexplode("header").alias("position", "column")
    ).select(
        "frame_id", "position", _header_name(F.col("column")).alias("source_column")
    )
    candidate_names = _candidate_names(F.col("symbol"))
    candidates = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.lit(preference).alias("preference"),
            candidate_names[preference].alias("source_column"),
        )
        for preference, (measure, _, _) in enumerate(_COLUMN_CANDIDATES)
    )
    return (
        _explode_requested_symbols(frames)
        .select("frame_id", "symbol", F.inline(F.array(*candidates)))
        .join(header, ["frame_id", "source_column"])
        .groupBy("frame_id", "symbol", "measure")
        .agg(F.min(F.struct("preference", "position", "source_column")).alias("best"))
        .select("frame_id", "symbol", "measure", "best.position", "best.source_column")
    )


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column, so a name like ``BRK.B`` is not parsed as a nested field."""
    return F.col("`" + name.replace("`", "``") + "`")
