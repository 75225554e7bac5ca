"""Deduplicate runs of consecutive lines using a suffix array over the corpus's line ids.

The suffixes are sorted by prefix doubling; see Manber and Myers, "Suffix Arrays: A New Method for
On-Line String Searches", SIAM Journal on Computing 22(5), 1993.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricecast.llm.corpus import (
    WHITESPACE,
    indexes_where,
    let,
    deduplicate_by_id,
    join_edits,
    with_struct_fields,
)
from pricecast.llm.scale import MaterializedTable, salt, materialize

# End-of-suffix sentinel. Ranks start at 0, so a suffix sorts before any that extend it.
_END_RANK = -1


def dedup_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove every run of at least ``min_lines`` lines that also starts earlier in the corpus.

    Occurrences are ordered by document id, then line number, and only the first is kept. Lines are
    compared after trimming whitespace. Blank lines are ignored when matching and are removed only
    inside a removed run. Runs never cross document boundaries and are detected on the original
    input. ``text`` is rewritten and ``n_lines_removed`` is added or replaced.

    Null and empty texts are unchanged, fully duplicated texts become empty, and long texts are not
    truncated. Null and duplicate ids follow :func:`deduplicate_by_id`. Other columns are
    preserved. Empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    edits = (
        _find_repeated_runs(docs, min_lines)
        .filter(~F.col("is_first"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("line", "n_lines")).alias("edit"))
    )
    joined, runs_col = join_edits(docs, edits)
    return with_struct_fields(joined, _remove_runs(F.col(runs_col))).drop(runs_col)


def find_repeated_runs(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Return every occurrence of each repeated run, using the same rules as :func:`dedup_lines`.

    Positions that share their next ``min_lines`` lines form a suffix array interval, whose longest
    common prefix is the run. When ``min_lines`` is 1, two-line intervals are included too, so a
    frequent line does not mask a longer run. Runs that are only a suffix of another are omitted.
    Each row has ``doc_id``, ``line`` (a zero-based index over non-blank lines), and the run's
    ``n_lines``, ``n_copies``, ``first_doc_id`` and ``first_line``. ``is_first`` flags the first
    occurrence.
    """
    return _find_repeated_runs(deduplicate_by_id(docs), min_lines)


def _find_repeated_runs(docs: DataFrame, min_lines: int) -> DataFrame:
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    levels = _sort_suffixes(_rank_repeated_lines(docs, min_lines))

    prefixes = _get_prefix_keys(levels, min_lines)
    if min_lines == 1:
        # Pairs are needed to tell if two duplicate lines and any blanks between them form one run.
        prefixes = prefixes.union(_get_prefix_keys(levels, 2))
    suffixes = materialize(levels[-1].join(prefixes, ["doc_id", "line"])).rows
    suffixes = suffixes.withColumn("salt", salt(suffixes, "doc_id", "line"))
    suffix_sort_key = F.struct("rank", "doc_id", "line", "remaining")
    prefix_cols = ["depth", "head", "tail"]
    intervals = (
        suffixes.groupBy(*prefix_cols)
        .agg(
            F.count("*").alias("n_copies"),
            F.min(F.struct("doc_id", "line")).alias("first"),
            F.min(suffix_sort_key).alias("low"),
            F.max(suffix_sort_key).alias("high"),
            F.collect_set("salt").alias("salts"),
        )
        .filter("n_copies > 1")
    )
    runs = (
        _with_common_prefix(intervals, levels)
        # A line that always has the same successor is already covered by that pair's interval.
        .filter("depth > 1 OR n_lines = 1").select(
            *prefix_cols,
            F.explode("salts").alias("salt"),
            "n_lines",
            "n_copies",
            "first",
        )
    )

    enclosing_run = F.array(F.col("n_lines") + 1, "n_copies")
    prev_line_window = _line_window().rangeBetween(-1, -1)
    prev_line_runs = F.collect_list(F.array("n_lines", "n_copies")).over(
        prev_line_window
    )
    return (
        suffixes.join(runs, [*prefix_cols, "salt"])
        .withColumn("is_tail", F.array_contains(prev_line_runs, enclosing_run))
        .filter(~F.col("is_tail"))
        .select(
            "doc_id",
            "line",
            "n_lines",
            "n_copies",
            F.col("first.doc_id").alias("first_doc_id"),
            F.col("first.line").alias("first_line"),
            (F.struct("doc_id", "line") == F.col("first")).alias("is_first"),
        )
    )


def _rank_repeated_lines(docs: DataFrame, min_lines: int) -> DataFrame:
    """Return the lines that could belong to a repeated run, with their ``rank`` by line id.

    A unique line terminates any common prefix, just like the end of a document, so it does not
    need sorting. ``remaining`` is the number of lines up to the next such boundary.
    """
    non_blank = F.array_remove(F.transform(F.split("text", "\n"), _trim_whitespace), "")
    line_id = F.unhex(F.left(F.sha2("content", 256), F.lit(32)))
    lines = docs.select("doc_id", F.posexplode(non_blank).alias("line", "content"))
    lines = materialize(lines.select("doc_id", "line", line_id.alias("line_id"))).rows
    ranked = _with_rank(lines, _rank_values(lines, ["line_id"], at_least=2))

    segment_window = Window.partitionBy("doc_id", "stretch")
    return (
        ranked.withColumn(
            "stretch", F.col("line") - F.row_number().over(_line_window())
        )
        .withColumn("remaining", F.max("line").over(segment_window) - F.col("line") + 1)
        .withColumn("length", F.count("*").over(segment_window))
        .filter(F.col("length") >= min_lines)
        .select("doc_id", "line", "remaining", "rank")
    )


def _sort_suffixes(lines: DataFrame) -> list[DataFrame]:
    """Rank suffixes by prefix doubling until no more of them can be distinguished.

    Returns one DataFrame per level. At level ``k``, ``rank`` orders suffixes by their first
    ``2 ** k`` lines. The last level gives the suffix array order.
    """

    def build_rank_pairs(df: DataFrame, span: int) -> MaterializedTable:
        next_rank = F.lead("rank", span).over(_line_window())
        second_rank = F.when(F.col("remaining") > span, next_rank).otherwise(_END_RANK)
        halves = F.col("rank").alias("first_half"), second_rank.alias("second_half")
        return materialize(
            df.select("doc_id", "line", "remaining", *halves), most=F.max("remaining")
        )

    span, n_prefixes = 1, 0
    levels = [build_rank_pairs(lines, span)]
    while span < (levels[0].measures["most"] or 0):
        prefixes = _rank_values(levels[-1].rows, ["first_half", "second_half"])
        if prefixes.count == n_prefixes:
            break
        span, n_prefixes = 2 * span, prefixes.count
        levels.append(build_rank_pairs(_with_rank(levels[-1].rows, prefixes), span))
        prefixes.discard()
    rank = F.col("first_half").alias("rank")
    return [level.rows.select("doc_id", "line", "remaining", rank) for level in levels]


def _get_prefix_keys(levels: list[DataFrame], depth: int) -> DataFrame:
    """Key each suffix's first ``depth`` lines as ``head`` and ``tail``; drop shorter suffixes."""
    # Cover the prefix with two possibly overlapping ranges whose length is a power of two.
    level = min(depth.bit_length(), len(levels)) - 1
    tail = F.lead("rank", depth - 2**level).over(_line_window())
    return (
        levels[level]
        .withColumns({"depth": F.lit(depth), "head": F.col("rank")})
        .withColumn("tail", F.col("rank") if depth == 2**level else tail)
        .filter(F.col("remaining") >= depth)
        .select("doc_id", "line", "depth", "head", "tail")
    )


def _rank_values(
    df: DataFrame, keys: list[str], at_least: int = 1
) -> MaterializedTable:
    """Assign an increasing ``rank`` to each distinct ``keys`` value and collect its ``salts``."""
    values = (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.collect_set(salt(df, "doc_id", "line")).alias("salts"),
        )
        .filter(F.col("n") >= at_least)
        .orderBy(*keys)
    )
    return materialize(
        values.select(*keys, "salts", F.monotonically_increasing_id().alias("rank"))
    )


def _with_rank(df: DataFrame, rank_table: MaterializedTable) -> DataFrame:
    """Add ``rank`` using a salted join to avoid skew from hot keys."""
    ranks = rank_table.rows.withColumn("salt", F.explode("salts")).drop("salts")
    join_keys = ranks.drop("rank").columns
    return (
        df.withColumn("salt", salt(df, "doc_id", "line"))
        .join(ranks, join_keys)
        .drop(*join_keys)
    )


def _with_common_prefix(intervals: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add ``n_lines``, the longest common prefix length of the ``low`` and ``high`` suffixes.

    Most intervals contain identical suffixes. For the rest, iterate from the highest level down,
    advancing both suffixes by ``2 ** level`` lines whenever their ranks match.
    """
    intervals = materialize(intervals).rows
    is_uniform = F.col("low.rank") == F.col("high.rank")
    mixed = intervals.filter(~is_uniform).withColumn("n_lines", F.lit(0))
    for level in reversed(range(len(levels) - 1)):
        # Distinct suffixes cannot share a prefix that extends past the end of either.
        eligible = levels[level].filter(F.col("remaining") >= 2**level)
        for bound in ("low", "high"):
            ranks = eligible.select(
                "doc_id", "line", F.col("rank").alias(f"{bound}_rank")
            )
            position = {
                "doc_id": F.col(bound).doc_id,
                "line": F.col(bound).line + F.col("n_lines"),
            }
            mixed = mixed.withColumns(position).join(ranks, list(position), "left")
        step = F.when(F.col("low_rank") == F.col("high_rank"), 2**level).otherwise(0)
        prefix_length = (F.col("n_lines") + step).alias("n_lines")
        mixed = materialize(mixed.select(*intervals.columns, prefix_length)).rows
    return (
        intervals.filter(is_uniform)
        .withColumn("n_lines", F.col("low.remaining"))
        .union(mixed)
    )


def _remove_runs(runs: Column) -> Column:
    """Remove ``runs`` from the text and return a struct of ``text`` and ``n_lines_removed``."""

    def build_result(text: Column, n_removed: Column) -> Column:
        return F.struct(
            text.alias("text"), n_removed.cast("long").alias("n_lines_removed")
        )

    def expand_runs(indexes: Column) -> Column:
        return F.flatten(
            F.transform(
                runs,
                lambda run: F.sequence(
                    indexes[run.line], indexes[run.line + run.n_lines - 1]
                ),
            )
        )

    def remove_lines(lines: Column) -> Column:
        to_remove = let(
            indexes_where(lines, lambda line: _trim_whitespace(line) != ""), expand_runs
        )
        return let(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), to_remove),
            lambda kept_indexes: build_result(
                F.array_join(
                    F.transform(kept_indexes, lambda index: lines[index]), "\n"
                ),
                F.size(lines) - F.size(kept_indexes),
            ),
        )

    unchanged = build_result(F.col("text"), F.lit(0))
    return F.when(runs.isNull(), unchanged).otherwise(
        let(F.split("text", "\n"), remove_lines)
    )


def _trim_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE))


def _line_window() -> WindowSpec:
    return Window.partitionBy("doc_id").orderBy("line")
