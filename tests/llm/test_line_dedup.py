import random
from itertools import combinations

import pytest

from pricecast.llm import line_dedup, queries, queries_sql
from pricecast.llm.line_dedup import dedup_lines, find_repeated_runs
from tests.llm.support import corpus, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows


def brute_force_line_dedup(texts, min_lines):
    seen, result = set(), []
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        nonblank_indices, removed_indices = [
            i for i, line in enumerate(lines) if line.strip()
        ], set()
        for start, end in combinations(range(len(nonblank_indices) + 1), 2):
            run_indices = nonblank_indices[start:end]
            run = tuple(lines[i].strip() for i in run_indices)
            if len(run) >= min_lines and run in seen:
                removed_indices.update(range(run_indices[0], run_indices[-1] + 1))
            seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result.append((doc_id, text and deduped_text, len(removed_indices)))
    return result


def generate_overlapping_texts(seed):
    """Generate texts from a few distinct lines to produce nested and overlapping runs."""
    rng = random.Random(seed)
    choices = ["a", "a", "a", "b", "b", " b\r", "c", "", " "]
    doc_lines = [rng.choices(choices, k=rng.randrange(25)) for _ in range(40)]
    doc_lines += [
        [*rng.choice(doc_lines), f"only {n}", *rng.choice(doc_lines)[3:]]
        for n in range(10)
    ]
    return {rng.randrange(-(10**12), 10**12): "\n".join(lines) for lines in doc_lines}


def test_sample_matches_sql(spark, sample_dataset):
    result = queries.query_deduplicated_lines(spark, str(sample_dataset))
    assert_matches_sql(result, sample_dataset, queries_sql.DEDUPLICATED_LINES)


def test_keeps_only_first_occurrence_of_single_line(spark, tmp_path):
    passage = generate_text(1, 60)
    texts = {
        1: f"a\n{passage}\nb",
        2: f"c\n{passage}\nd",
        3: f" {passage}\r",
        4: "e\nf\ne",
    }
    corpus(spark, texts).toPandas().to_parquet(tmp_path / "documents.parquet")
    result = queries.query_deduplicated_lines(spark, str(tmp_path))
    assert collect_sorted_rows(result) == [
        (1, texts[1], 0),
        (2, "c\nd", 1),
        (3, "", 1),
        (4, "e\nf", 1),
    ]
    assert_matches_sql(result, tmp_path, queries_sql.DEDUPLICATED_LINES)


def test_removes_blank_lines_within_but_not_between_duplicate_runs(spark, tmp_path):
    texts = {1: "a\n\nb\n\nc", 2: "a\n\nb\n\nc", 3: "x\nb\n\na\ny"}
    corpus(spark, texts).toPandas().to_parquet(tmp_path / "documents.parquet")
    result = queries.query_deduplicated_lines(spark, str(tmp_path))
    assert collect_sorted_rows(result) == [
        (1, texts[1], 0),
        (2, "", 5),
        (3, "x\n\ny", 2),
    ]
    assert_matches_sql(result, tmp_path, queries_sql.DEDUPLICATED_LINES)


@pytest.mark.parametrize("min_lines", [1, 2, 5])
def test_overlapping_runs_match_brute_force(spark, min_lines):
    texts = generate_overlapping_texts(min_lines) | {1: None, 2: "", 3: "\n\n"}
    assert collect_sorted_rows(
        dedup_lines(corpus(spark, texts), min_lines)
    ) == brute_force_line_dedup(texts, min_lines)


def test_ranks_order_suffixes_lexicographically(spark):
    texts = {1: "abaababaabaab", 2: "baababab", 3: "baababab"}
    docs = corpus(spark, {doc_id: "\n".join(text) for doc_id, text in texts.items()})
    initial_ranks, *_, final_ranks = line_dedup._sort_suffixes(
        line_dedup._rank_repeated_lines(docs, 1)
    )
    line_ids = {
        texts[row.doc_id][row.line]: row.rank for row in initial_ranks.collect()
    }
    sorted_rows = final_ranks.orderBy("rank").collect()
    suffixes = [
        [line_ids[line] for line in texts[row.doc_id][row.line :]]
        for row in sorted_rows
    ]
    assert len(suffixes) == 29 and suffixes == sorted(suffixes)


def test_reports_maximal_runs_with_all_occurrences(spark):
    texts = {5: "xabcdefgy", 7: "yabcdefgx", 9: "abcdefg", 11: "pqr-pqr"}
    docs = corpus(spark, {doc_id: "\n".join(text) for doc_id, text in texts.items()})
    assert collect_sorted_rows(find_repeated_runs(docs)) == [
        (5, 0, 1, 2, 5, 0, True),
        (5, 1, 7, 3, 5, 1, True),
        (5, 8, 1, 2, 5, 8, True),
        (7, 0, 1, 2, 5, 8, False),
        (7, 1, 7, 3, 5, 1, False),
        (7, 8, 1, 2, 5, 0, False),
        (9, 0, 7, 3, 5, 1, False),
        (11, 0, 3, 2, 11, 0, True),
        (11, 4, 3, 2, 11, 0, False),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(30_000)))
    rows = [
        (1, long_text),
        (1, long_text),
        (2, f"new\n{long_text}"),
        (3, long_text),
        (None, "no id"),
    ]
    result = dedup_lines(with_conflicting_columns(corpus(spark, rows)))
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_lines_removed", "line", "edit"
    ) == [
        (1, long_text, 0, "mine", "mine"),
        (2, "new", 30_000, "mine", "mine"),
        (3, "", 30_000, "mine", "mine"),
    ]
    assert collect_sorted_rows(dedup_lines(corpus(spark, {}))) == []
