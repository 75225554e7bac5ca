import re

import pytest

from pricecast.llm import queries
from pricecast.llm.license_templates import LITERAL_PHRASES, NOTICES, Template
from pricecast.llm.licenses import scan_licenses
from tests.llm.support import (
    corpus,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def find_phrase_positions(text):
    words = re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )
    return len(words), [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


def collect_license_matches(spark, texts, *args, **kwargs):
    docs = corpus(spark, dict(enumerate(texts)))
    return [
        row.matches for row in sorted(scan_licenses(docs, *args, **kwargs).collect())
    ]


def test_sample_matches_brute_force(spark, sample_dataset, sample_texts):
    result = queries.query_license_notices(spark, str(sample_dataset))
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Join", "Exchange", "Python")
    )
    rows = result.collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        n_words, positions = find_phrase_positions(text := sample_texts[row.doc_id])
        starts = [start for start, _ in positions]
        labels = {label for _, label in positions}
        assert (row.n_words, row.n_base) == (n_words, len(positions))
        assert (row.first_word, row.last_word) == (
            min(starts or [None]),
            max(starts or [None]),
        )
        assert row.base_labels == ",".join(sorted(labels))
        assert labels <= set(row.labels.split(","))
        assert "under the MIT License" not in text or "mit" in row.labels
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_finds_all_phrase_positions_in_edge_case_texts(spark):
    texts = [
        None,
        "",
        "by cc",
        "CC cc-BY by; cc_by",
        "rights reserved all rights",
        "ALL\n\trights...Reserved general public licensed cc byé ćc by",
        generate_text(2, 50_000) + " cc by" * 5_000,
    ]
    docs = with_conflicting_columns(corpus(spark, [(None, text) for text in texts * 2]))
    rows = scan_licenses(docs, LITERAL_PHRASES).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        positions = [(match.start, match.label) for match in row.matches]
        assert (row.n_words, positions) == find_phrase_positions(row.text)
    assert collect_sorted_rows(scan_licenses(corpus(spark, {}))) == []


def test_every_notice_matches_with_full_score(spark):
    texts = [
        f"{generate_text(3, 9)}\n{notice.text.upper()}. {generate_text(4, 9)}"
        for notice in NOTICES
    ]
    for notice, matches in zip(
        NOTICES, collect_license_matches(spark, texts, NOTICES), strict=True
    ):
        assert {(match.label, match.score) for match in matches} == {
            (notice.label, 1.0)
        }


def test_tolerates_edits_only_outside_key_phrases(spark):
    # Fictional license used only for testing.
    text = "you may copy under the zebra charter provided that no fee is asked"
    template = Template("zebra", text, ("zebra charter", "no fee"))
    texts = [
        text.replace("provided", "always and provided"),
        text.replace("may copy", "can share"),
        text.replace("no fee", "a fee"),
        text.replace("zebra charter", "zebra old charter"),
        "zebra charter x y no fee",
    ]
    shifted, reworded, *rejected = collect_license_matches(spark, texts, [template])
    assert [(match.start, match.score) for match in shifted] == [(5, 1.0)]
    assert 0.5 < reworded[0].score < 1
    assert rejected == [[], [], []]


def test_rare_words_have_higher_weight_than_common_words(spark):
    template = Template("x", "key common rare", ("key",))
    texts = ["key common", "key other rare", *["common"] * 20]
    common_matches, rare_matches, *_ = collect_license_matches(
        spark, texts, [template], min_score=0
    )
    assert common_matches[0].score < rare_matches[0].score


def test_rejects_template_missing_its_key_phrase(spark):
    with pytest.raises(ValueError, match="lacks its key phrase"):
        collect_license_matches(spark, [], [Template("x", "one two", ("three",))])
