"""Property-based tests comparing upserts with a reference dictionary updated in load order."""

from functools import partial, reduce

from hypothesis import given, settings
from hypothesis import strategies as st

from pricecast.operators.merging import keep_latest, upsert
from tests.support import make_df, collect_sorted_rows

SCHEMA = "key string, load_id int, value int"
LOAD_STRATEGY = st.dictionaries(st.sampled_from("ABCD"), st.none() | st.integers(0, 9))


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    stored=LOAD_STRATEGY,
    loads=st.tuples(LOAD_STRATEGY, LOAD_STRATEGY, LOAD_STRATEGY),
    arrival=st.permutations([0, 1, 1, 2]),
)
def test_out_of_order_and_bulk_upserts_match_in_order_upserts(
    spark, stored, loads, arrival
):
    def make_rows_by_key(load, load_id):
        return {key: (key, load_id, value) for key, value in load.items()}

    expected = make_rows_by_key(stored, None)
    for load_id, load in enumerate(loads):
        expected |= make_rows_by_key(load, load_id)

    initial_df = make_df(spark, SCHEMA, make_rows_by_key(stored, None).values())
    batches = [
        make_df(spark, SCHEMA, make_rows_by_key(loads[n], n).values()) for n in arrival
    ]
    incremental_df = reduce(
        partial(upsert, key=["key"], newer_by="load_id"), batches, initial_df
    )
    all_batches_df = reduce(lambda left, right: left.union(right), batches)
    bulk_df = upsert(
        initial_df, keep_latest(all_batches_df, ["key"], "load_id"), ["key"]
    )
    assert (
        collect_sorted_rows(incremental_df)
        == collect_sorted_rows(bulk_df)
        == sorted(expected.values())
    )
