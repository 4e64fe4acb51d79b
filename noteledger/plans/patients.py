"""Patients who may have been registered twice.

Visits carry a name but no date of birth, so a shared name alone proves little.
Each shared name is weighed by how many namesakes chance would give: common
names meet by chance, rare ones hardly ever.  How often patients really have a
second number is learned from the visits, as the shared names beyond those that
chance explains.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Accented lower-case letters of European names, and the letters below the accents.
_ACCENTED = [c for c in map(chr, range(0xDF, 0x180)) if c.islower() and unicodedata.decomposition(c)]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _ACCENTED]


def name_part(text: Column) -> Column:
    """A name's letters without case, accents, blanks, hyphens and apostrophes."""
    letters = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]", "")
    return F.translate(letters, "".join(_ACCENTED) + "łøđ", "".join(_PLAIN) + "lod")


def second_number_rate(counts: list[tuple[bool, float, float]], steps: int = 500) -> float:
    """The share of numbers whose patient has another number, by expectation
    maximisation.  ``counts`` holds, for numbers alike: whether they share their
    name, the namesakes expected by chance, and how many numbers these are."""
    shared, expected, n = (np.array(c, float) for c in zip(*counts)) if counts else np.zeros((3, 0))
    rate = 0.01
    for _ in range(steps if n.sum() else 0):
        rate = float((n * shared * rate / (1 - (1 - rate) * np.exp(-expected) + 1e-300)).sum() / n.sum())
    return rate


def patients_under_two_numbers(t, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per record number and name that other numbers have too.

    ``n_numbers`` counts the numbers of that name, ``expected_namesakes`` the
    other patients who would have it by chance, and ``probability`` says how
    likely another of its numbers belongs to the same patient.  Numbers of one
    name are never paired, so a very common name costs one row per number.
    Visits without a name are left out.
    """
    name = F.col("ClientDisplayName")
    given = F.when(F.contains(name, F.lit(",")), F.regexp_replace(name, r"^[^,]*,", "")).otherwise("")
    parts = t.client_visit.select("IDCode", "GUID", name_part(F.substring_index(name, ",", 1)).alias("surname"), name_part(given).alias("given_name"))
    numbers = stage(parts.where("surname != '' or given_name != ''").groupBy("IDCode", "surname", "given_name").agg(F.count_distinct("GUID").alias("n_visits")))

    total = numbers.count()
    names = numbers.groupBy("surname", "given_name").agg(F.count("*").alias("n_numbers"))
    for part in ("surname", "given_name"):
        names = names.join(numbers.groupBy(part).agg(F.count("*").alias(f"{part}_numbers")), part)
    expected = (F.col("surname_numbers") - 1) * (F.col("given_name_numbers") - 1) / F.lit(max(total - 1, 1))
    names = stage(names.select("surname", "given_name", "n_numbers", expected.alias("expected_namesakes")))

    # Names of about the same expectation are counted together: at most some hundred rows.
    level = F.round(F.log2(F.col("expected_namesakes") + 1e-12), 1)
    alike = names.groupBy((F.col("n_numbers") > 1).alias("shared"), level.alias("level"))
    counts = alike.agg((F.sum(F.col("expected_namesakes") * F.col("n_numbers")) / F.sum("n_numbers")).alias("expected"), F.sum("n_numbers").alias("n"))
    rate = second_number_rate([(r["shared"], r["expected"], r["n"]) for r in counts.collect()])

    by_chance = (1 - F.lit(rate)) * F.exp(-F.col("expected_namesakes"))
    found = names.where("n_numbers > 1").withColumn("probability", F.lit(rate) / (1 - by_chance))
    return numbers.join(found, ["surname", "given_name"]).select(
        "IDCode", "surname", "given_name", "n_visits", "n_numbers", "expected_namesakes", "probability",
    )
