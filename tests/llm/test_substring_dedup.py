import hashlib
import random
import re
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricecast.llm import queries, repeat_extension, substring_dedup, suffix_arrays
from pricecast.llm.substring_dedup import remove_repeats, find_repeat_groups
from pricecast.llm.suffix_arrays import split_segments, find_maximal_repeats
from tests.llm.support import corpus, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

short_bytes_strategy = st.lists(st.sampled_from([0, 97, 255]), max_size=24).map(bytes)


def brute_force_substring_dedup(texts, length):
    """Return each document's original size in bytes, removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if (window := content[start : start + length]) in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(content, removal_mask, strict=True)
            if not is_removed
        )
        result[doc_id] = (
            len(content),
            [run.span() for run in re.finditer(b"x+", removal_mask)],
            kept_bytes,
        )
    return result


def collect_dedup_results(df):
    return {
        r.doc_id: (r.n_bytes, list(map(tuple, r.spans)), r.kept_bytes)
        for r in df.collect()
    }


def generate_edge_case_texts(seed):
    """Generate exact and near duplicates, a passage shared across contexts, and periodic text."""
    rng = random.Random(seed)
    base = generate_text(seed, 90)
    passage = generate_text(seed + 1, 22)
    texts = [base] * 5 + [
        None,
        "",
        "a" * 700,
        "ab" * 52,
        "\0" * 101,
        "xyz" * 300,
        "é" * 60,
    ]
    for n in range(40):
        edit_offset = rng.randrange(len(base))
        texts.append(
            base[:edit_offset] + rng.choice(["", "è", "\0"]) + base[edit_offset + 1 :]
        )
        texts.append(
            generate_text(100 + n, 15)
            + passage[: rng.randrange(140)]
            + generate_text(200 + n, 15)
        )
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def find_duplicate_groups_brute_force(texts, length):
    """Return every occurrence of each repeated window, extended left and right while all match."""
    contents = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}
    windows, rows = defaultdict(list), set()
    for doc_id, content in contents.items():
        for offset in range(len(content) - length + 1):
            windows[content[offset : offset + length]].append((doc_id, offset))
    for positions in (
        positions for positions in windows.values() if len(positions) > 1
    ):
        left_extension = len(
            commonprefix([contents[n][:offset][::-1] for n, offset in positions])
        )
        size = left_extension + len(
            commonprefix([contents[n][offset:] for n, offset in positions])
        )
        extended_positions = [(n, offset - left_extension) for n, offset in positions]
        rows.update(
            (*extended_positions[0], size, len(extended_positions), *position)
            for position in extended_positions
        )
    return sorted(rows)


def test_sample_matches_brute_force(spark, sample_dataset, sample_texts):
    assert collect_sorted_rows(
        queries.query_repeated_substrings(spark, str(sample_dataset))
    ) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in brute_force_substring_dedup(
            sample_texts, 100
        ).items()
    ]


@pytest.mark.parametrize(
    ("length", "shard_size"), [(100, 2_000), (100, 8), (7, 2_000), (1, 50)]
)
def test_edge_case_texts_match_brute_force(spark, monkeypatch, length, shard_size):
    monkeypatch.setattr(substring_dedup, "SEGMENTS_PER_SHARD", shard_size)
    texts = generate_edge_case_texts(length)
    assert collect_dedup_results(
        remove_repeats(corpus(spark, texts), length)
    ) == brute_force_substring_dedup(texts, length)


def test_repeat_groups_are_maximal_and_list_all_occurrences(spark):
    passage = generate_text(5, 120)
    other = generate_text(6, 30)
    texts = {
        3: f"A{passage}B",
        1: f"CC{passage}D{passage}E",
        8: passage,
        4: other,
        6: other,
    }
    size = len(passage.encode())
    other_size = len(other.encode())
    assert collect_sorted_rows(find_repeat_groups(corpus(spark, texts))) == [
        (1, 2, size, 4, 1, 2),
        (1, 2, size, 4, 1, size + 3),
        (1, 2, size, 4, 3, 1),
        (1, 2, size, 4, 8, 0),
        (4, 0, other_size, 2, 4, 0),
        (4, 0, other_size, 2, 6, 0),
    ]


def test_repeat_groups_of_near_duplicates_cover_all_occurrences_and_removed_spans(
    spark,
):
    base = generate_text(9, 150).encode("ascii", "ignore").decode()
    texts = {n: f"{base[: 60 * n]}#{base[60 * n + 1 :]}" for n in range(12)}
    groups = defaultdict(set)
    removed_offsets = defaultdict(set)
    for row in find_repeat_groups(corpus(spark, texts)).collect():
        groups[row[:3]].add((row.doc_id, row.start))
        if (row.doc_id, row.start) != row[:2]:
            removed_offsets[row.doc_id].update(
                range(row.start, row.start + row.n_bytes)
            )
    for (doc_id, start, size), positions in groups.items():
        repeat = texts[doc_id][start : start + size]
        assert positions == {
            (n, text.find(repeat)) for n, text in texts.items() if repeat in text
        }
    for doc_id, (_, spans, _) in brute_force_substring_dedup(texts, 100).items():
        assert removed_offsets[doc_id] == {
            offset for span in spans for offset in range(*span)
        }


@pytest.mark.parametrize(
    ("length", "shard_size", "reach"), [(100, 2_000, 256), (30, 8, 3)]
)
def test_repeat_groups_of_edge_case_texts_match_brute_force(
    spark, monkeypatch, length, shard_size, reach
):
    monkeypatch.setattr(substring_dedup, "SEGMENTS_PER_SHARD", shard_size)
    monkeypatch.setattr(repeat_extension, "FIRST_REACH", reach)
    base = generate_text(11, 700)
    variants = [f"{base[: 37 * n * n]}#{base[37 * n * n + 1 :]}" for n in range(10)]
    variants += [base, base, base[500:900] + generate_text(12, 40) + base[700:3_000]]
    texts = generate_edge_case_texts(length) | dict(enumerate(variants, 1_000))
    result = find_repeat_groups(corpus(spark, texts), length)
    assert sorted(collect_sorted_rows(result)) == find_duplicate_groups_brute_force(
        texts, length
    )


def test_corpus_without_repeats_has_no_groups(spark):
    assert (
        collect_sorted_rows(
            find_repeat_groups(corpus(spark, {1: None, 2: "", 3: generate_text(1, 50)}))
        )
        == []
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(7, 300_000)
    rows = [
        (1, long_text + "é"),
        (1, long_text + "é"),
        (2, long_text + "è!"),
        (3, None),
        (None, long_text),
    ]
    result = remove_repeats(with_conflicting_columns(corpus(spark, rows)))
    assert collect_sorted_rows(result, "doc_id", "text", "anchor") == [
        (1, long_text + "é", "mine"),
        (2, "\ufffd!", "mine"),
        (3, "", "mine"),
    ]
    assert collect_sorted_rows(remove_repeats(corpus(spark, {}))) == []


@settings(deadline=None, max_examples=300)
@given(
    st.lists(short_bytes_strategy, max_size=5), st.integers(1, 10), st.integers(0, 4)
)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, ngram_size, extra_length
):
    length = ngram_size + extra_length
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_arrays, "_BLOCK", 7)
        segments = split_segments(
            pa.array([b"before", *texts], pa.binary())[1:], length, ngram_size
        )
    positions, anchors = [], {}
    for row, start, stop, anchor, may_have_repeats in zip(*segments, strict=True):
        windows = [
            texts[row][offset : offset + length] for offset in range(start, stop)
        ]
        positions += [(row, offset) for offset in range(start, stop)]
        assert len(windows) <= extra_length + 1 and (
            may_have_repeats or len(set(windows)) == len(windows)
        )
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        short_bytes_strategy.filter(lambda text: len(text) > 2),
        st.integers(1, 2),
        min_size=1,
    )
)
def test_maximal_repeats_match_brute_force(text_counts):
    positions = defaultdict(set)
    contexts = defaultdict(list)
    for text_index, (text, count) in enumerate(text_counts.items()):
        for start in range(len(text)):
            for stop in range(start + 3, len(text) + 1):
                positions[text[start:stop]].add((text_index, start))
                for _ in range(count):
                    adjacent_bytes = (
                        text[:start][-1:] or object(),
                        text[stop:][:1] or object(),
                    )
                    contexts[text[start:stop]].append(adjacent_bytes)
    expected = {
        repeat: positions[repeat]
        for repeat, adjacent_bytes in contexts.items()
        if all(len(set(side)) > 1 for side in zip(*adjacent_bytes, strict=True))
    }
    texts = list(text_counts)
    actual = defaultdict(set)
    occurrences = find_maximal_repeats(
        pa.array(texts), np.array(list(text_counts.values())), 3
    )
    for _, size, text_index, start in zip(*occurrences, strict=True):
        actual[texts[text_index][start : start + size]].add((text_index, start))
    assert actual == expected
