"""Detect license notices using a positional inverted index of their rarest words."""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.corpus import (
    ascii_lower,
    indexes_where,
    let,
    text_or_empty,
    with_struct_fields,
)
from pricecast.llm.license_templates import LITERAL_PHRASES, NOTICES, Template

# Alphanumeric and non-ASCII characters. Java matches named classes much faster than ranges.
WORD = r"[\p{Alnum}\P{ASCII}]+"
# Number of words indexed per template.
RARE_WORDS = 3

_TERMS = "array<struct<word string, at int, weight double>>"
_TEMPLATES = (
    "array<struct<label string, literal boolean, "
    f"lead {_TERMS}, phrases array<{_TERMS}>, terms {_TERMS}>>"
)
_POSTINGS = "map<string, array<struct<template int, at int, rarity int>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = LITERAL_PHRASES + NOTICES,
    min_score: float = 0.5,
    slop: int = 3,
) -> DataFrame:
    """Add ``n_words`` and a ``matches`` array listing every occurrence of the ``templates``.

    Each match is a struct of ``start`` (the zero-based word offset of the template's first key
    phrase), ``label``, ``literal`` and ``score``. Matches are sorted by those fields, and matches
    at the same offset are all kept. Case and punctuation are ignored.

    A first pass computes the document frequency of each template word. The highest-IDF words in
    each template's first key phrase are indexed with their offsets. Each index hit in a document
    implies a start position, which becomes a candidate if all of the template's postings agree.
    A candidate matches if all key phrases are present and ``score``, the matched fraction of the
    template's total IDF, is at least ``min_score``. Words outside the first phrase may be shifted
    by up to ``slop`` positions. No text is shuffled.

    Null and empty texts have no words or matches, and long texts are not truncated. Duplicate rows
    are all scanned. Existing output columns are overwritten. Empty input returns no rows.
    """
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    words = F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(WORD), 0)
    idf = _compute_idf(docs, words, vocabulary)
    compiled = [_compile_template(template, idf) for template in templates]
    templates_col = F.from_json(F.lit(json.dumps(compiled)), _TEMPLATES)

    def scan(text: Column) -> Column:
        candidates = _find_candidate_matches(
            text, _build_inverted_index(compiled), len(compiled)
        )
        scored = F.transform(
            candidates,
            lambda c: _verify_match(text, templates_col[c.template], c.start, slop),
        )
        matches = F.sort_array(F.filter(scored, lambda match: match.score >= min_score))
        return F.struct(
            F.size(text).cast("long").alias("n_words"), matches.alias("matches")
        )

    return with_struct_fields(docs, let(words, scan))


def _tokenize(text: str) -> list[str]:
    return regex.findall(WORD, text.encode().lower().decode())


def _compute_idf(
    docs: DataFrame, words: Column, vocabulary: list[str]
) -> Mapping[str, float]:
    """Compute each word's smoothed IDF, using an empty-string sentinel to count the documents."""
    vocabulary_col = F.split(F.lit(" ".join(vocabulary)), " ")
    doc_terms = F.explode(F.array_append(F.array_intersect(words, vocabulary_col), ""))
    doc_freq = dict(
        docs.select(doc_terms.alias("word")).groupBy("word").count().collect()
    )
    n_docs = doc_freq.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freq.get(word, 0)))
        for word in vocabulary
    }


def _compile_template(template: Template, idf: Mapping[str, float]) -> dict:
    """Convert a template to IDF-weighted terms with offsets relative to its first key phrase."""
    words = _tokenize(template.text)
    spans = []
    for phrase in map(_tokenize, template.phrases or [template.text]):
        starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        if not (phrase and starts):
            raise ValueError(
                f"the text of {template.label} lacks its key phrase {phrase}"
            )
        spans.append(slice(starts[0], starts[0] + len(phrase)))
    terms = [
        {"word": word, "at": offset, "weight": idf[word]}
        for offset, word in enumerate(words, -spans[0].start)
    ]
    return {
        "label": template.label,
        "literal": not template.phrases,
        "lead": terms[spans[0]],
        "phrases": [terms[span] for span in spans[1:]],
        "terms": terms,
    }


def _build_inverted_index(templates: list[dict]) -> dict[str, list[dict]]:
    """Map rare words to their postings. Only required words are indexed, so no match is missed."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        rarest = sorted(template["lead"], key=lambda term: -term["weight"])
        for rarity in range(RARE_WORDS):
            term = rarest[rarity % len(rarest)]
            postings[term["word"]].append(
                {"template": template_id, "at": term["at"], "rarity": rarity}
            )
    return postings


def _find_candidate_matches(
    text: Column, postings: dict[str, list[dict]], n_templates: int
) -> Column:
    """Return each (``template``, ``start``) pair on which all of the template's postings agree."""
    index = F.from_json(F.lit(json.dumps(postings)), _POSTINGS)

    def lookup_candidates(position: Column) -> Column:
        # Encode (template, start) as a long, as Spark intersects struct arrays in quadratic time.
        return F.transform(
            index[text[position]],
            lambda posting: F.struct(
                (
                    (position - posting.at).cast("long") * n_templates
                    + posting.template
                ).alias("to"),
                posting.rarity.alias("rarity"),
            ),
        )

    def intersect(candidates: Column) -> Column:
        def get_keys_for_rarity(rarity: int) -> Column:
            return F.filter(candidates, lambda candidate: candidate.rarity == rarity)[
                "to"
            ]

        return reduce(F.array_intersect, map(get_keys_for_rarity, range(RARE_WORDS)))

    hits = indexes_where(text, lambda word: word.isin(*postings))
    return F.transform(
        let(F.flatten(F.transform(hits, lookup_candidates)), intersect),
        lambda key: F.struct(
            F.pmod(key, n_templates).alias("template"),
            F.floor(key / n_templates).alias("start"),
        ),
    )


def _verify_match(text: Column, template: Column, start: Column, slop: int) -> Column:
    """Return the scored match of ``template`` at ``start``, or null if a key phrase is missing."""
    shifts = F.sequence(F.lit(-slop), F.lit(slop))

    def matches_at(terms: Column, shift: Column | int) -> Column:
        return F.forall(
            terms,
            lambda term: F.get(text, (start + term.at + shift).cast("int")).eqNullSafe(
                term.word
            ),
        )

    def matches_within_slop(terms: Column) -> Column:
        return F.exists(shifts, lambda shift: matches_at(terms, shift))

    def sum_weights(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term.weight)

    matched_terms = F.filter(
        template.terms, lambda term: matches_within_slop(F.array(term))
    )
    return F.when(
        matches_at(template.lead, 0) & F.forall(template.phrases, matches_within_slop),
        F.struct(
            start.alias("start"),
            template.label.alias("label"),
            template.literal.alias("literal"),
            (sum_weights(matched_terms) / sum_weights(template.terms)).alias("score"),
        ),
    )
