from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pricecast.llm.queries import get_tokenizer_path
from tests.llm.support import corpus, generate_text, with_conflicting_columns
from tests.llm.test_toxicity import make_toxic_text
from tests.support import make_df, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "\nfirst line of a footer\nsecond line of a footer"
LONG_TEXT = generate_text(900, 50_000)
CLEAN_TEXTS = {n: generate_text(n, 60) for n in range(120)}
TOXIC_TEXTS = {n: make_toxic_text(n, 60) for n in range(200, 240)}
EDGE_CASE_TEXTS = {
    300: generate_text(300, 60) + FOOTER,
    301: generate_text(301, 60) + FOOTER,
    302: generate_text(300, 60) + FOOTER,
    303: LONG_TEXT,
    304: LONG_TEXT + " x",
    305: None,
    306: "",
}


def write_dataset(spark, data_dir, texts):
    rows = [
        (doc_id, text, None, "web" if (doc_id or 0) % 10 else None, len(text or ""))
        for doc_id, text in texts
    ]
    labels = [
        (doc_id, int(doc_id in TOXIC_TEXTS))
        for doc_id, _ in set(texts)
        if doc_id in CLEAN_TEXTS or doc_id in TOXIC_TEXTS
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run each stage on the previous stage's Parquet output and return rows by stage name."""
    texts = [
        *(CLEAN_TEXTS | TOXIC_TEXTS | EDGE_CASE_TEXTS).items(),
        (7, CLEAN_TEXTS[7]),
        (None, "no id"),
    ]
    data_dir = write_dataset(spark, tmp_path_factory.mktemp("corpus"), texts)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        results[name] = docs.collect()
    return results


def test_toxicity_filter_drops_only_toxic_documents(outputs):
    id_counts = Counter(row.doc_id for row in outputs["toxicity"])
    assert id_counts == Counter([*CLEAN_TEXTS, *EDGE_CASE_TEXTS, 7, None])


def test_line_dedup_removes_later_occurrences(outputs):
    expected = CLEAN_TEXTS | EDGE_CASE_TEXTS | {301: generate_text(301, 60)}
    del expected[302]
    assert sorted(row[:2] for row in outputs["line_dedup"]) == sorted(expected.items())
    assert all(
        row.n_chars == len(row.text) for row in outputs["line_dedup"] if row.text
    )


def test_line_dedup_removes_single_line_duplicates(spark, tmp_path):
    passage = generate_text(1, 60)
    texts = {1: f"a\n{passage}\nb", 2: f"c\n{passage}\nd", 3: passage}
    deduped_df = corpus_pipeline.drop_repeated_lines(
        spark, corpus(spark, texts), str(tmp_path)
    )
    assert collect_sorted_rows(deduped_df) == [(1, texts[1]), (2, "c\nd")]


def test_keeps_one_document_per_near_duplicate_group(outputs):
    kept_ids = sorted(row.doc_id for row in outputs["simhash_near_dedup"])
    assert kept_ids == [*CLEAN_TEXTS, 300, 301, 303, 305]


def test_mixing_upsamples_small_source_and_preserves_extra_columns(outputs):
    id_counts = Counter(
        row.doc_id for row in outputs["source_mixing"] if row.source is None
    )
    assert id_counts == dict.fromkeys([*range(0, 120, 10), 300], 4)
    assert {value for row in outputs["source_mixing"] for value in row[5:]} == {"mine"}


def test_encodes_every_sampled_row(outputs):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert sorted((row.doc_id, row.ids) for row in outputs["bpe_encoding"]) == sorted(
        (row.doc_id, reference_tokenizer.encode(row.text).ids)
        for row in outputs["source_mixing"]
    )


def test_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_dataset(spark, tmp_path, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "n_tokens", "ids", "decoded_sha256"],
        0,
    )
