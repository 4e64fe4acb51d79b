"""Laws of the pipeline and of its operators."""

from __future__ import annotations

import collections

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from noteledger.functions.clock import clock_for
from noteledger.operators.reduce import latest_per_key
from noteledger.plans import activity, extract
from noteledger.sources.tables import SCHEMAS, Tables
from tests.conftest import data_dir, row_bag


def test_latest_selection_is_idempotent_and_keeps_activity_rows(spark):
    t = Tables(spark, data_dir("odd"))
    clock = clock_for()
    rows = activity.activity_rows(t, clock)
    once = activity.latest_rows(rows)
    twice = activity.latest_rows(once)
    assert row_bag(once.collect()) == row_bag(twice.collect())
    assert once.exceptAll(rows.distinct()).count() == 0


def test_enrichment_keeps_row_count_and_extract_notes_come_from_activity(spark):
    t = Tables(spark, data_dir("odd"))
    clock = clock_for()
    assert extract.note_observation_enrichment(t, clock).count() == activity.latest_note_status(t, clock).count()
    in_extract = extract.daily_note_extract(t, clock).select("DocumentGUID").distinct()
    in_activity = activity.document_activity(t, clock).select("DocumentGUID").distinct()
    assert in_extract.exceptAll(in_activity).count() == 0


def test_result_ignores_input_order_and_partitioning(spark):
    t = Tables(spark, data_dir("sf0.01"))
    shuffled = t
    for i, name in enumerate(SCHEMAS):
        df = t[name]
        shuffled = shuffled.with_table(name, df.repartition(7 + i).orderBy(F.rand(seed=i)))
    clock = clock_for()
    assert row_bag(extract.daily_note_extract(shuffled, clock).collect()) == row_bag(
        extract.daily_note_extract(t, clock).collect()
    )


rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 9)),
    max_size=30,
)


@settings(max_examples=25, deadline=None)
@given(rows_strategy)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = row_bag(latest_per_key(df, ["k"], "t").collect())
    best = collections.defaultdict(lambda: None)
    for k, t, _ in rows:
        if t is not None and (best[k] is None or t > best[k]):
            best[k] = t
    expected = [r for r in rows if r[1] is not None and r[1] == best[r[0]]]
    assert got == row_bag(expected)
