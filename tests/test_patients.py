"""Patients with two record numbers among namesakes, on made-up visits."""

from __future__ import annotations

import random

from noteledger.plans.patients import patients_under_two_numbers
from noteledger.sources.sinks import checkpoint_stage
from noteledger.sources.tables import Tables, schema_of


def table_of(spark, rows):
    """Visits of (record number, name)."""
    visits = [(g, 0, 0, str(g), number, name, 0, "DSC", None, None) for g, (number, name) in enumerate(rows)]
    return Tables(spark, "").with_table("client_visit", spark.createDataFrame(visits, schema_of("client_visit")))


def found(spark, rows):
    return patients_under_two_numbers(table_of(spark, rows), checkpoint_stage(spark)).collect()


def made_up_names(n):
    """Names of ``n`` people, some far more common than others."""
    pick = random.Random(5)
    return [f"Sur{int(3000 * pick.random() ** 3)}, Giv{int(500 * pick.random() ** 2)}" for _ in range(n)]


def test_second_numbers_stand_out_from_namesakes(spark):
    people = made_up_names(6000)
    rows = [(f"A{i}", name) for i, name in enumerate(people)]
    twice = range(0, 6000, 20)
    rows += [(f"B{i}", people[i].upper().replace(", ", " ,  ")) for i in twice]
    likely = [r for r in found(spark, rows) if r.probability >= 0.5]
    planted = {f"{side}{i}" for i in twice for side in "AB"}
    hits = sum(r.IDCode in planted for r in likely)
    precision, recall = hits / len(likely), hits / len(planted)
    assert precision >= 0.85 and recall >= 0.8, (precision, recall)
    assert abs(precision - sum(r.probability for r in likely) / len(likely)) < 0.07  # as likely as stated


def test_namesakes_alone_give_no_findings(spark):
    rows = found(spark, [(f"A{i}", name) for i, name in enumerate(made_up_names(6000))])
    assert rows and sum(r.probability for r in rows) < 0.02 * 6000


def test_spellings_of_one_name(spark):
    rows = [("1", "O'GÖRÉ-ŁAN, Zoë"), ("1", "o'göré-łan, zoë  "), ("2", "Gore Lan, Zoe"), ("3", "OGORELAN,ZOE"), ("4", None), ("5", ""), ("6", "Solo"), ("7", " solo ,"), ("7", "Solo")]
    rows = {(r.IDCode, r.surname, r.given_name, r.n_visits, r.n_numbers) for r in found(spark, rows)}
    assert rows == {("1", "ogorelan", "zoe", 2, 2), ("3", "ogorelan", "zoe", 1, 2), ("6", "solo", "", 1, 2), ("7", "solo", "", 2, 2)}
    assert found(spark, []) == []
