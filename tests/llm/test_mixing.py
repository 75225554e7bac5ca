import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricecast.llm import queries
from pricecast.llm.mixing import get_sampled_documents, mix_sources
from tests.llm.support import get_physical_plan, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Number of documents per source. Each document has ten words.
SOURCE_SIZES = {"web": 1_600, "books": 400, None: 100}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(i, "word " * 10, source) for i, source in enumerate(sources)],
    )


def entropy(weights):
    return -sum(weight * math.log2(weight) for weight in weights)


def test_exponent_achieves_target_entropy_and_draws_match_weights(docs):
    mixture = mix_sources(
        docs, budget=17_500, target_entropy=entropy([4 / 7, 2 / 7, 1 / 7])
    )
    assert mixture.exponent == pytest.approx(0.5, abs=1e-6)
    assert "Python" not in get_physical_plan(mixture.draws)
    draws = sorted(mixture.draws.collect(), key=lambda draw: draw.position)
    assert Counter((draw.source, draw.epoch) for draw in draws) == {
        ("web", 0): 1_000,
        ("books", 0): 400,
        ("books", 1): 100,
        (None, 0): 100,
        (None, 1): 100,
        (None, 2): 50,
    }
    assert len({(draw.doc_id, draw.epoch) for draw in draws}) == len(draws)
    assert Counter(draw.source for draw in draws[:175]) == {
        "web": 100,
        "books": 50,
        None: 25,
    }
    epoch0_ids, epoch1_ids = (
        [d.doc_id for d in draws if (d.source, d.epoch) == (None, e)] for e in (0, 1)
    )
    assert epoch0_ids != epoch1_ids and sorted(epoch0_ids) == sorted(epoch1_ids)


def test_max_epochs_limits_upsampling(docs):
    mixture = mix_sources(docs, target_entropy=math.log2(3), max_epochs=3)
    assert mixture.exponent == pytest.approx(0.5, abs=1e-6)
    assert (
        max(Counter(collect_sorted_rows(get_sampled_documents(docs, mixture))).values())
        == 3
    )


def test_budget_is_capped_by_max_epochs(docs):
    mixture = mix_sources(docs, budget=10**9, max_epochs=2)
    assert mixture.exponent == pytest.approx(1)
    assert collect_sorted_rows(mixture.draws.groupBy("epoch").count()) == [
        (0, 2_100),
        (1, 2_100),
    ]


def test_sampling_depends_on_seed_not_partitioning(docs, as_if_large):
    def collect_draws(df, seed):
        mixture = mix_sources(df, budget=300, tokens=F.lit(1), seed=seed)
        return collect_sorted_rows(mixture.draws, "doc_id", "epoch")

    assert (
        collect_draws(docs.repartition(7), 1)
        == collect_draws(docs, 1)
        != collect_draws(docs, 2)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "b"),
        (3, "x y", None),
        (3, "x y", None),
        (None, "z", None),
        (4, "long " * 200_000, None),
    ]
    input_df = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    mixture = mix_sources(input_df)
    assert collect_sorted_rows(mixture.draws, "doc_id", "n_tokens", "weight") == [
        (3, 2, 1),
        (4, 200_000, 1),
    ]
    sampled_df = get_sampled_documents(input_df, mixture)
    assert (sampled_df.columns, collect_sorted_rows(sampled_df, "doc_id")) == (
        input_df.columns,
        [(3,), (4,)],
    )
    assert (
        collect_sorted_rows(mix_sources(make_df(spark, DOCUMENT_SCHEMA, [])).draws)
        == []
    )


def test_sample_token_counts_match_source_weights(spark, sample_dataset, sample_texts):
    token_counts = [len(text.split()) for text in sample_texts.values()]
    draws = queries.query_source_mix(spark, str(sample_dataset))
    source_totals = draws.groupBy("source", "weight").sum("n_tokens").collect()
    assert sum(source.weight for source in source_totals) == pytest.approx(1)
    for _, weight, n_tokens in source_totals:
        assert abs(n_tokens - weight * sum(token_counts)) <= max(token_counts) / 2 + 1
