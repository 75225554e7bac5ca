"""Remove long repeated substrings using suffix arrays sharded by content.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better", ACL 2022. Windows,
anchors and segments are defined in :mod:`suffix_arrays`. There are four steps:

1. Shuffle only the anchors. A window whose anchor occurs once is unique, which prunes most text.
2. Extract the remaining candidate windows as segments, and deduplicate those with a copy count.
3. Find repeats in each anchor shard with a bounded-size suffix array. Equal windows have equal
   anchors, so shards are independent.
4. Remove all but the first occurrence of each window from the documents.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pricecast.llm.arrays import expand_ranges, slice_batches, with_computed_columns
from pricecast.llm.corpus import deduplicate_by_id, text_or_empty, join_edits
from pricecast.llm.repeat_extension import NAME, extend_repeats
from pricecast.llm.scale import MaterializedTable, salted_join, materialize
from pricecast.llm.suffix_arrays import (
    Occurrences,
    split_segments,
    find_maximal_repeats,
)
from pricecast.operators.skew import lookup_join

# Average number of distinct segments per shard, and the maximum that one anchor may contribute.
SEGMENTS_PER_SHARD = 2_000

_SEGMENTS = (
    "doc_id long, start long, copies long, bytes binary, anchor long, twice boolean"
)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs earlier in the corpus.

    Occurrences are ordered by document ID, then start offset, so only the first is kept. Matches
    may overlap, never cross document boundaries and are evaluated against the original input.
    These columns are added or replaced:

    - ``n_bytes``: the UTF-8 size of the original text.
    - ``spans``: the ``start`` and ``stop`` of each maximal removed range.
    - ``kept_bytes``: the remaining bytes.
    - ``text``: the remaining bytes decoded, with U+FFFD replacing partially removed characters.

    Null text is treated as empty, and long texts are not truncated. Null and duplicate IDs are
    handled by :func:`deduplicate_by_id`. Other columns are preserved, and empty input produces
    empty output.
    """
    docs = deduplicate_by_id(docs)
    candidates = _find_candidate_windows(docs, length)
    shards, _ = _build_candidate_segments(docs, candidates, length)

    def find_first_windows(shard: pa.Table) -> pa.Table:
        return _find_first_occurrence_windows(shard, length)

    first_windows = shards.applyInArrow(find_first_windows, "doc_id long, edge long")
    duplicate_windows = _merge_range_boundaries(
        candidates.select("doc_id", F.explode("edges").alias("edge")).union(
            first_windows
        )
    )
    joined, edges_col = join_edits(
        docs, duplicate_windows.withColumnRenamed("edges", "edit")
    )
    edited = with_computed_columns(
        joined.withColumn("text", _text_bytes()),
        "n_bytes long, spans array<struct<start long, stop long>>, kept_bytes binary",
        lambda batch: _remove_windows(batch["text"], batch[edges_col], length),
        consumed=["text", edges_col],
    )
    return edited.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def find_repeat_groups(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return the maximal repeats and their occurrences, using the rules of :func:`remove_repeats`.

    A group is keyed by ``first_doc_id``, ``first_start`` and ``n_bytes``, and has one row with
    ``doc_id`` and ``start`` for each of its ``n_copies`` occurrences. Each shard finds repeats that
    are maximal within segments, which are then extended until their occurrences differ on both
    sides. Every repeated ``length``-byte substring is therefore reported as the longest string
    that contains it at all of its occurrences.

    The output has at most one row per input byte. Other maximal repeats occur only where several
    groups overlap; they can be derived from the groups and would take quadratic space to list.
    """
    docs = deduplicate_by_id(docs)
    shards, all_segments = _build_candidate_segments(
        docs, _find_candidate_windows(docs, length), length
    )

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        repeats, doc_id, start, first_idx = _scan_shard(shard, length)
        return pa.table(
            {
                "bytes": shard["bytes"].take(repeats.segment),
                "offset": repeats.offset,
                "first_doc_id": doc_id[first_idx],
                "first_start": start[first_idx],
                "n_bytes": repeats.size,
            }
        )

    def hash_and_materialize(df: DataFrame) -> DataFrame:
        return materialize(df.withColumn("bytes", F.unhex(F.sha2("bytes", 256)))).rows

    fields_ddl = ", ".join(f"{column} long" for column in ["offset", *NAME])
    repeats = hash_and_materialize(
        shards.applyInArrow(find_shard_repeats, f"bytes binary, {fields_ddl}")
    )
    occurrences = salted_join(
        hash_and_materialize(all_segments), repeats, ["bytes"], ["doc_id", "start"]
    )
    shift = (F.col("start") + F.col("offset") - F.col("first_start")).alias("shift")
    return extend_repeats(
        _select_text_bytes(docs),
        materialize(occurrences.select(*NAME, "doc_id", shift)).rows,
    )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), _text_bytes().alias("bytes"))


def _get_anchor_lengths(length: int) -> list[int]:
    """Return anchor lengths: a short one to limit segments and longer ones to split hot anchors."""
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    return [math.ceil(length / 3), math.ceil(length * 3 / 4), length]


def _find_candidate_windows(docs: DataFrame, length: int) -> DataFrame:
    """Return the range boundaries of the windows whose anchor occurs more than once.

    See :func:`_merge_range_boundaries` for the output format.
    """
    ngram_size = _get_anchor_lengths(length)[0]

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, stop, anchor, anchor_recurs = split_segments(
                batch["bytes"], length, ngram_size
            )
            # Two segments per batch are enough to detect a duplicate anchor. The rest are already
            # known candidates, so salt them to keep a hot anchor from causing task skew.
            order = np.argsort(anchor)
            excess_idx = order[2:][anchor[order[2:]] == anchor[order[:-2]]]
            salt = np.zeros(len(anchor), np.int32)
            salt[excess_idx], anchor_recurs[excess_idx] = excess_idx + 1, True
            columns = [
                batch["doc_id"].take(row),
                start,
                stop,
                anchor,
                salt,
                anchor_recurs,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "stop", "anchor", "spread", "twice"]
            )

    schema = (
        "doc_id long, start long, stop long, anchor long, spread int, twice boolean"
    )
    candidates = (
        _select_text_bytes(docs)
        .mapInArrow(extract_anchors, schema)
        .withColumn("n", F.count("*").over(Window.partitionBy("anchor", "spread")))
        .filter("twice or n > 1")
        .select("doc_id", F.explode(F.array("start", "stop")).alias("edge"))
    )
    return materialize(_merge_range_boundaries(candidates)).rows


def _merge_range_boundaries(edges: DataFrame) -> DataFrame:
    """Return each document's sorted boundaries (``edges``) that occur an odd number of times.

    For disjoint ranges, this yields the boundaries of their union. If the input also includes
    disjoint ranges nested inside those, it yields the boundaries of the set difference.
    """
    return (
        edges.repartition("doc_id")
        .groupBy("doc_id", "edge")
        .count()
        .filter("count % 2 = 1")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )


def _build_candidate_segments(
    docs: DataFrame, candidates: DataFrame, length: int
) -> tuple[GroupedData, DataFrame]:
    """Return the distinct candidate segments grouped by shard, and all candidate segments.

    Each distinct segment carries the position of its first occurrence.
    """

    def extract_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = batch["edges"].value_lengths().to_numpy() // 2
        passages = [
            text[start : stop + length - 1]
            for text, edges in zip(
                map(memoryview, batch["bytes"]), batch["edges"].to_pylist()
            )
            for start, stop in zip(edges[::2], edges[1::2], strict=True)
        ]
        return pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
                "start": batch["edges"].flatten().to_numpy()[::2],
                "copies": np.ones(len(passages), np.int64),
                "bytes": pa.array(passages, pa.binary()),
            }
        )

    def extract_segments(
        df: DataFrame, ngram_size: int, preprocess: Callable = lambda batch: batch
    ) -> DataFrame:
        return df.mapInArrow(
            lambda batches: (
                _split_into_segments(preprocess(chunk), length, ngram_size)
                for chunk in slice_batches(batches)
            ),
            _SEGMENTS,
        )

    def split_hot_anchors(
        df: DataFrame, hot_anchors: DataFrame, ngram_size: int
    ) -> list[DataFrame]:
        flagged = lookup_join(df, hot_anchors, ["anchor"], ["doc_id", "start"], "left")
        refined = extract_segments(flagged.filter("count is not null"), ngram_size)
        return [flagged.filter("count is null").drop("count"), refined]

    def deduplicate_segments(df: DataFrame) -> MaterializedTable:
        first_occurrence = F.min(F.struct("doc_id", "start")).alias("first")
        dedup_keys = ["anchor", "bytes", "twice"]
        merged = df.groupBy(*dedup_keys).agg(
            first_occurrence, F.sum("copies").alias("copies")
        )
        return materialize(merged.select("first.*", "copies", *dedup_keys))

    initial_size, *larger_sizes = _get_anchor_lengths(length)
    all_segments = extract_segments(
        _select_text_bytes(docs).join(candidates.hint("shuffle_hash"), "doc_id"),
        initial_size,
        extract_passages,
    )
    finalized = []
    pending = deduplicate_segments(all_segments)
    n_segments = pending.count
    for ngram_size in larger_sizes:
        anchor_counts = pending.rows.groupBy("anchor").count()
        hot_anchors = materialize(
            anchor_counts.filter(F.col("count") > SEGMENTS_PER_SHARD)
        )
        if not hot_anchors.count:
            break
        unskewed, refined = split_hot_anchors(
            pending.rows, hot_anchors.rows, ngram_size
        )
        finalized = [*finalized, unskewed]
        pending = deduplicate_segments(refined)
        n_segments += pending.count
        all_segments = reduce(
            DataFrame.unionByName,
            split_hot_anchors(all_segments, hot_anchors.rows, ngram_size),
        )
    shard = F.pmod(
        F.xxhash64("anchor"), max(1, math.ceil(n_segments / SEGMENTS_PER_SHARD))
    )
    distinct_segments = reduce(DataFrame.unionByName, finalized, pending.rows)
    return distinct_segments.withColumn("shard", shard).groupBy("shard"), all_segments


def _split_into_segments(
    passages: pa.RecordBatch, length: int, ngram_size: int
) -> pa.RecordBatch:
    """Split a batch of text passages into segments."""
    row, start, stop, anchor, anchor_recurs = split_segments(
        passages["bytes"], length, ngram_size
    )
    texts = passages["bytes"].to_pylist()
    byte_ranges = zip(
        row.tolist(), start.tolist(), (stop + length - 1).tolist(), strict=True
    )
    return pa.record_batch(
        {
            "doc_id": passages["doc_id"].take(row),
            "start": passages["start"].to_numpy()[row] + start,
            "copies": passages["copies"].take(row),
            "bytes": pa.array(
                (texts[i][low:high] for i, low, high in byte_ranges), pa.binary()
            ),
            "anchor": anchor,
            "twice": anchor_recurs,
        }
    )


def _scan_shard(
    shard: pa.Table, length: int
) -> tuple[Occurrences, np.ndarray, np.ndarray, np.ndarray]:
    """Find the maximal repeats in a shard.

    Return the occurrences and, for each one, its document ID, its start offset and the index of
    the first occurrence in its group.
    """
    _, anchor_idx, anchor_counts = np.unique(
        shard["anchor"], return_inverse=True, return_counts=True
    )
    is_isolated = (anchor_counts[anchor_idx] == 1) & ~shard["twice"].to_numpy()
    segments = shard["bytes"].combine_chunks()
    copies = shard["copies"].to_numpy()
    repeats = find_maximal_repeats(
        segments, copies, length, is_isolated, with_own_window=True
    )
    doc_id = shard["doc_id"].to_numpy()
    start = shard["start"].to_numpy()
    # Segments cover disjoint windows, so sorting them avoids sorting the far larger occurrence set.
    sort_key = (
        np.argsort(np.lexsort((start, doc_id)))[repeats.segment] * length
        + repeats.offset
    )
    min_sort_key = np.minimum.reduceat(
        sort_key, np.flatnonzero(np.diff(repeats.group, prepend=-1))
    )
    first_idx = np.flatnonzero(sort_key == min_sort_key[repeats.group])[repeats.group]
    return (
        repeats,
        doc_id[repeats.segment],
        start[repeats.segment] + repeats.offset,
        first_idx,
    )


def _find_first_occurrence_windows(shard: pa.Table, length: int) -> pa.Table:
    """Return the range boundaries of the windows not covered by a later occurrence of a repeat.

    Returning the retained windows avoids a join back to every copy of a segment, because later
    copies retain none.
    """
    repeats, _, _, first_idx = _scan_shard(shard, length)
    # Allocate one slot per window, plus a separator slot after each segment.
    n_slots = pc.binary_length(shard["bytes"]).to_numpy() - length + 2
    segment, offset = expand_ranges(np.zeros_like(n_slots), n_slots)
    is_duplicate = first_idx != np.arange(len(first_idx))
    low = ((np.cumsum(n_slots) - n_slots)[repeats.segment] + repeats.offset)[
        is_duplicate
    ]
    high = low + repeats.size[is_duplicate] - length + 1
    coverage_delta = np.bincount(low, minlength=len(offset)) - np.bincount(
        high, minlength=len(offset)
    )
    keep_mask = (np.cumsum(coverage_delta) == 0) & (offset < n_slots[segment] - 1)
    edge = np.flatnonzero(np.diff(keep_mask, prepend=False))
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(segment[edge]),
            "edge": shard["start"].to_numpy()[segment[edge]] + offset[edge],
        }
    )


def _remove_windows(
    texts: pa.Array, boundaries: pa.Array, length: int
) -> list[pa.Array]:
    """Remove the given window ranges; return original sizes, removed spans and remaining bytes."""
    all_spans, output_texts = [], []
    for text, edges in zip(map(memoryview, texts), boundaries.to_pylist(), strict=True):
        spans, retained_chunks, prev_stop = [], [], 0
        for start, stop in zip((edges or [])[::2], (edges or [])[1::2], strict=True):
            if not spans or start > prev_stop:
                retained_chunks.append(text[prev_stop:start])
                spans.append({"start": start})
            prev_stop = spans[-1]["stop"] = stop + length - 1
        all_spans.append(spans)
        output_texts.append(b"".join([*retained_chunks, text[prev_stop:]]))
    span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    return [
        pc.binary_length(texts).cast(pa.int64()),
        pa.array(all_spans, pa.list_(span_type)),
        pa.array(output_texts, pa.binary()),
    ]
