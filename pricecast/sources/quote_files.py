"""Quote file I/O for long-format CSV and JSON Lines, and wide-format Parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.feed_text import normalize_date_text
from pricecast.functions.json_text import parse_json, quote_numbers
from pricecast.operators.skew import lookup_join
from pricecast.schemas import MALFORMED_LINES, QUOTE_FIELDS, to_ddl
from pricecast.session import get_shuffle_partitions
from pricecast.sources.datasets import read_with_schema
from pricecast.storage import files

LINES_PER_PART = 1_000_000

_CSV_HEADER = ",".join(QUOTE_FIELDS)
_CSV_FIELD_PATTERN = r'(?>(?:"[^"]*+")++(?=,|\z)|[^,]*+)'
_FILE_MANIFEST_PATH = "_names/files"
_FILE_MANIFEST_COLUMNS = {"file_id": "string", "file_name": "string"}


def write_landing_files(
    lines: DataFrame,
    landing_dir: str,
    file_type: str | None = None,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Reconstruct source files (``csv``, ``jsonl`` or both) from archived lines.

    Large files are split into parts so that no single task has to write a whole file. File names
    are not always valid directory names, so each part goes to ``landed=<part>-<file name hash>``
    and the names to a hidden manifest. Each CSV's first line is replaced by the declared header.
    """
    selected_lines = lines.filter(
        _file_extension().isin([file_type] if file_type else list(_PARSERS))
    )
    selected_lines = selected_lines.withColumn("file_id", F.sha1("file_name"))
    is_header = (_file_extension() == "csv") & (F.col("line_no") <= 1)
    part_no = F.floor(F.col("line_no") / lines_per_part)
    (
        selected_lines.withColumn("landed", F.concat_ws("-", part_no, "file_id"))
        .repartition(get_shuffle_partitions(lines.sparkSession), "landed")
        .sortWithinPartitions("landed", "line_no")
        .select("landed", F.when(is_header, _CSV_HEADER).otherwise(F.col("line_text")))
        .write.partitionBy("landed")
        .option("maxRecordsPerFile", 0)
        .text(landing_dir)
    )
    selected_lines.select(*_FILE_MANIFEST_COLUMNS).distinct().write.parquet(
        f"{landing_dir}/{_FILE_MANIFEST_PATH}"
    )


def read_quote_files(
    spark: SparkSession,
    input_dir: str,
    file_type: str | None,
    quarantine_dir: str,
    date_format: str | None = None,
) -> DataFrame:
    """Read well-formed records from a directory of ``csv`` or ``jsonl`` files as string fields.

    If ``file_type`` is None, it is inferred from each file's extension. Each record includes its
    ``file_name`` and a ``row_ord`` sort key that preserves line order; empty fields become null.
    ``date_format`` is a Spark datetime pattern for dates not formatted as ``yyyy-MM-dd``.

    Empty lines and the declared CSV header are skipped. Other unparseable lines are appended to
    ``quarantine_dir`` with their file name, unless they are already quarantined.
    """
    if file_type not in (None, *_PARSERS):
        raise ValueError(
            f"file_type must be one of {sorted(_PARSERS)}, not {file_type!r}"
        )
    line = F.col("value")
    file_format = F.lit(file_type) if file_type else _file_extension()
    quote = F.coalesce(
        *(F.when(file_format == name, parse(line)) for name, parse in _PARSERS.items())
    )
    lines = (
        _read_lines(spark, input_dir).filter(
            (line != "") & ~(file_format.eqNullSafe("csv") & (line == _CSV_HEADER))
        )
        # explode() blocks predicate pushdown, so downstream filters do not each re-parse the line.
        .withColumn("quote", F.explode(F.array(quote)))
    )
    malformed = (
        lines.filter(F.isnull("quote")).select("file_name", line).toDF(*MALFORMED_LINES)
    )
    if files.exists(spark, quarantine_dir):
        malformed = malformed.exceptAll(
            read_with_schema(spark, quarantine_dir, MALFORMED_LINES)
        )
    writer = malformed.hint("rebalance").write.mode("append")
    writer.option(*files.new_attempt_option()).parquet(quarantine_dir)

    fields = {name: F.nullif(F.col("quote")[name], F.lit("")) for name in QUOTE_FIELDS}
    fields["quote_date"] = normalize_date_text(fields["quote_date"], date_format)
    quotes = lines.filter(F.isnotnull("quote")).withColumns(fields)
    return quotes.select("file_name", "row_ord", *fields)


def read_wide_files(
    spark: SparkSession,
    input_dir: str,
    date_column: str = "Date",
    date_format: str | None = None,
) -> DataFrame:
    """Read wide-format Parquet with one file per batch and one column per symbol and measure.

    The file name is used as ``batch_id`` and the row index as ``row_ord``. ``date_format`` is a
    Spark datetime pattern for dates not formatted as ``yyyy-MM-dd``.
    """
    return (
        spark.read.option("mergeSchema", True)
        .parquet(input_dir)
        .withColumns(
            {
                "batch_id": F.col("_metadata.file_name"),
                "row_ord": F.col("_metadata.row_index"),
                "quote_date": normalize_date_text(F.col(date_column), date_format),
            }
        )
    )


def _read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read plain text or :func:`write_landing_files` output, adding ``file_name`` and ``row_ord``."""
    lines = spark.read.text(input_dir)
    is_landing_layout = "landed" in lines.columns
    part_no = F.substring_index("landed", "-", 1) if is_landing_layout else F.lit(0)
    row_ord = F.struct(
        part_no.cast("bigint").alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    if not is_landing_layout:
        file_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
        return lines.withColumns({"file_name": file_name, "row_ord": row_ord})
    lines = lines.withColumns(
        {"file_id": F.substring_index("landed", "-", -1), "row_ord": row_ord}
    )
    manifest = read_with_schema(
        spark, f"{input_dir}/{_FILE_MANIFEST_PATH}", _FILE_MANIFEST_COLUMNS
    )
    return lookup_join(lines, manifest, ["file_id"], spread_by=["row_ord"], how="inner")


def _file_extension() -> Column:
    return F.when(
        F.col("file_name").contains("."), F.substring_index("file_name", ".", -1)
    )


def _parse_csv(line: Column) -> Column:
    """Parse a CSV line, returning null if it has the wrong number of fields.

    The count is checked first because Spark would pad missing fields or fail on too many.
    """
    has_expected_fields = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(QUOTE_FIELDS) - 1}}}\z"
    )
    return F.when(
        has_expected_fields, F.from_csv(line, to_ddl(QUOTE_FIELDS), {"escape": '"'})
    )


def _parse_json(line: Column) -> Column:
    return parse_json(quote_numbers(line), f"struct<{to_ddl(QUOTE_FIELDS)}>")


_PARSERS = {"csv": _parse_csv, "jsonl": _parse_json}
