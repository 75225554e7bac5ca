import random
import zlib

import pytest
from pyspark.sql import functions as F

from pricecast.llm import queries, toxicity
from pricecast.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    corpus,
    generate_text,
    table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

EXAMPLE_SCHEMA = "text string, toxic int"
# Fictional insults used only for testing.
TOXIC_WORDS = ["grubwort", "snivelpox", "muckwit", "dolthead"]


def make_toxic_text(seed, n_words):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for _ in range(2 + n_words // 60):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(generate_text(n, 20 + n), 0) for n in range(300)]
    rows += [(make_toxic_text(1_000 + n, 20 + 5 * n), 1) for n in range(60)]
    return make_df(
        spark, EXAMPLE_SCHEMA, [*rows, rows[0], (None, 0), ("", 0), ("muckwit", None)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(examples)


@pytest.fixture(scope="module")
def held_out(spark, sample_dataset):
    """Count true positives, false negatives and false positives on the sf0.1 held-out split."""
    dataset = sample_dataset.with_name("sf0.1")
    labels = dict(table_rows(dataset, "labels", "doc_id", "toxic"))
    rows = queries.query_toxicity_scores(spark, str(dataset)).collect()
    assert len(rows) == len(table_rows(dataset, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    return [outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]]


def test_held_out_recall_and_precision(held_out):
    tp, fn, fp = held_out
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, examples, tmp_path):
    def train_model(name, held_out_label):
        rows = [
            (
                doc_id,
                text,
                held_out_label if zlib.crc32(b"%d" % doc_id) % 3 == 1 else label,
            )
            for doc_id, (text, label) in enumerate(examples.collect())
        ]
        for table in ("documents", "labels"):
            make_df(spark, f"doc_id long, {EXAMPLE_SCHEMA}", rows).write.parquet(
                f"{tmp_path}/{name}/{table}.parquet"
            )
        return queries.train_toxicity_model(spark, f"{tmp_path}/{name}")

    assert train_model("zeros", 0) == train_model("ones", 1)


def test_classifies_edge_case_and_unseen_texts(spark, model):
    clean_texts = [
        None,
        "",
        "?!",
        "\0",
        generate_text(5_000, 40),
        generate_text(5_001, 100_000),
    ]
    toxic_texts = [
        "MUCKWIT, dolthead!",
        make_toxic_text(5_002, 200),
        make_toxic_text(5_003, 20_000),
    ]
    rows = [(None, text) for text in (clean_texts + toxic_texts) * 2]
    scored_rows = score_toxicity(
        with_conflicting_columns(corpus(spark, rows)), model
    ).collect()
    assert (
        len(scored_rows) == len(rows)
        and len({(row.text, row.score) for row in scored_rows}) == 9
    )
    assert all((row.score >= 0.7) == (row.text in toxic_texts) for row in scored_rows)
    assert collect_sorted_rows(score_toxicity(corpus(spark, {}), model)) == []


def test_long_text_is_scored_without_truncation(spark, model):
    texts = {1: "ba " * 120_000, 2: "ba " * 120_000 + "snivelpox"}
    scored_df = score_toxicity(corpus(spark, texts), model)
    assert collect_sorted_rows(scored_df, "n_windows", "n_flagged") == [
        (20_000, 0),
        (20_001, 1),
    ]


def test_dictionary_training_sample_size_is_bounded(examples):
    sampled_df = toxicity._sample_per_class(
        examples.dropna(), [250_000, 50_000], 20_000
    )
    bytes_per_class = collect_sorted_rows(
        sampled_df.groupBy("toxic").agg(F.sum(F.octet_length("text")))
    )
    assert [10_000 < size <= 20_000 for _, size in bytes_per_class] == [True, True]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([0] * 30, 0), ([1] * 30, 1)])
def test_falls_back_to_prior_when_class_is_missing(spark, labels, score):
    model = fit_toxicity(
        make_df(spark, EXAMPLE_SCHEMA, [("some text", label) for label in labels])
    )
    scored_df = score_toxicity(corpus(spark, {1: "other words"}), model)
    assert scored_df.first().score == pytest.approx(score, abs=0.05)


def test_detects_toxicity_despite_one_mislabelled_example(spark, examples):
    model = fit_toxicity(
        examples.union(make_df(spark, EXAMPLE_SCHEMA, [(" ".join(TOXIC_WORDS), 0)]))
    )
    assert (
        score_toxicity(corpus(spark, {1: make_toxic_text(5_004, 100)}), model)
        .first()
        .score
        >= 0.7
    )
