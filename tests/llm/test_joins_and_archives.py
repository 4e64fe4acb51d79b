"""Joins, mixing and archive conversion against brute force and round trips."""

from __future__ import annotations

import gzip
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from noteledger.llm.archives import arc_records, convert_archives, read_arc, read_warc
from noteledger.llm.cells import bins_for, cut_groups, deal
from noteledger.llm.components import connected_components
from noteledger.llm.contamination import PassageIndex, banded_alignment, contaminated_documents
from noteledger.llm.mixing import mix_sources, word_count
from noteledger.llm.near_duplicates import near_duplicate_classes
from noteledger.llm.near_vectors import near_vector_components
from noteledger.sources.sinks import checkpoint_stage, workspace_dir
from tests.conftest import data_dir


def _components(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40, 60)] + [(7, i) for i in range(8, 30)] + [(3, 3), (100, 30), (30, 99)]
    df = spark.createDataFrame(links, "id long, root long")
    found = {r["id"]: r["component"] for r in connected_components(df, checkpoint_stage(spark)).collect()}
    expected = _components(sorted({x for link in links for x in link}), links)
    assert found == {i: c for i, c in expected.items() if i != 3}


def _near_texts():
    rng = random.Random(5)
    base = [[rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(60)] for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base[:6]:
        for k in range(6):
            words = list(b)
            for _ in range(k // 2):
                words[rng.randrange(60)] = f"w{rng.random()}"
            texts.append(" ".join(words))
    return [*texts, texts[0], texts[0], None, None, "", "one two", "one  two", "   ", "long words " * 20_000]


@pytest.mark.parametrize("limit", [1000, 4])
def test_near_duplicates_equal_brute_force(spark, limit):
    texts = _near_texts()
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_links int")
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    label = _components(range(len(texts)), links)
    rows = near_duplicate_classes(df, checkpoint_stage(spark), recall=0.999999, limit=limit).collect()
    assert {r["doc_id"]: (r["n_links"], r["class_id"], r["kept"]) for r in rows} == {
        i: (sum(i in link for link in links), label[i], label[i] == i) for i in range(len(texts))
    }


def test_large_groups_lose_no_near_copies(spark):
    # Each copy is similar enough to the first text only, at 0.82.
    rng = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    texts = [base]
    for i in range(1500):
        texts.append(list(base))
        for place in rng.sample(range(5, 295, 5), 6):
            texts[-1][place] = f"x{i}"
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = near_duplicate_classes(df, checkpoint_stage(spark), limit=20).collect()
    assert len(rows) == 1501 and [r["doc_id"] for r in rows if r["class_id"] != 0 or r["n_links"] == 0] == []


@pytest.mark.parametrize("limit", [16_000, 8])
def test_near_vectors_equal_brute_force(spark, limit):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 24))
    vectors = [(centres[i % 6] + rng.normal(size=24) * 0.25 * (i % 4)).tolist() for i in range(60)]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23, vectors[0], vectors[0], [1.0], [2.0], [-1.0]]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    exact = {r["vec_id"]: np.array(r["embedding"], float) for r in df.collect() if r["vec_id"] < 60 or r["vec_id"] >= 66}
    links = [
        (a, b) for a, b in itertools.combinations(exact, 2)
        if len(exact[a]) == len(exact[b]) and exact[a] @ exact[b] >= 0.9 * np.linalg.norm(exact[a]) * np.linalg.norm(exact[b])
    ]
    label = _components(range(71), links)
    rows = near_vector_components(df, checkpoint_stage(spark), limit=limit).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in rows} == {
        i: (sum(i in link for link in links), label[i], label[i] == i) for i in range(71)
    }


def test_near_vector_cells_are_not_broadcast(spark):
    plans, write = [], checkpoint_stage(spark)

    def stage(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df)

    vectors = np.random.default_rng(4).normal(size=(200, 8)).tolist()
    near_vector_components(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>"), stage)
    compared = next(plan for plan in plans if "FlatMapGroupsInArrow" in plan)
    joins = [line.strip(" :+-") for line in compared.splitlines() if "Join [" in line]
    assert [re.sub(r"#\d+L?", "", j).split(",")[0] for j in joins] == ["SortMergeJoin [id]", "BroadcastHashJoin [group]"] and "BuildRight" in joins[1]


def test_banded_alignment_equals_full_edit_distance():
    rng = np.random.default_rng(1)
    for _ in range(60):
        passage, text = rng.integers(0, 3, rng.integers(1, 12)), rng.integers(0, 3, rng.integers(0, 16))
        row = np.zeros(len(text) + 1, int)
        for i, p in enumerate(passage, 1):
            new = [i]
            for j, t in enumerate(text, 1):
                new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
            row = np.array(new)
        assert banded_alignment(passage, text, -20, 20, 99)[0] == row.min()


def test_benchmark_passages_are_found(spark):
    passage = "A quick study of rivers shows that water finds its way down to the sea, whatever stands between them."
    edited = passage.replace("quick", "brief").replace(",", "").upper()
    texts = [f"é before. {passage} after", f"x {edited} y", "rivers and water find a way to the sea", None, "", "filler " * 30_000 + passage, passage[:50]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(7, passage), (7, passage), (8, None), (9, "short"), (10, "")], "item_id long, text string")
    bench = bench.union(spark.createDataFrame([(100 + i, f"other passage {i} that no text has {i * i}") for i in range(5)], bench.schema))
    for sizes in ({}, {"block_bytes": 40}, {"block_bytes": 40, "scan_bytes": 100}):
        rows = {r["doc_id"]: r for r in contaminated_documents(docs, bench, **sizes).collect()}
        assert sorted(rows) == [0, 1, 5] and {r["item_id"] for r in rows.values()} == {7}
        assert texts[0][rows[0]["start"]:rows[0]["end"]] == passage[:-1] and rows[0]["edits"] == 0 < rows[1]["edits"]
    assert contaminated_documents(docs, bench.limit(0)).isEmpty() and contaminated_documents(docs.limit(0), bench).isEmpty()


def test_documents_are_read_once_for_all_blocks(spark, tmp_path):
    spark.range(5).selectExpr("id doc_id", "'text' text").write.parquet(f"{tmp_path}/docs")
    bench = spark.range(50).selectExpr("id item_id", "repeat(concat('passage ', id), 9) text")
    found = contaminated_documents(spark.read.parquet(f"{tmp_path}/docs"), bench, block_bytes=500)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_passage_search_equals_full_alignment():
    rng = random.Random(4)
    hits = 0
    for _ in range(300):
        passage = "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(8, 60)))
        index = PassageIndex([(1, passage)], 0.1)
        budget = int(index.budgets[0])
        copy = list(passage)
        for _ in range(rng.randrange(budget + 3)):
            at = rng.randrange(len(copy))
            copy[at:at + 1] = rng.choice([[], [rng.choice("abcdefgh")], [copy[at], rng.choice("abcdefgh")]])
        text = "".join(rng.choice("abcdefgh") for _ in range(40)) + "".join(copy) + "".join(rng.choice("abcdefgh") for _ in range(40))
        row = [0] * (len(text) + 1)
        for i, p in enumerate(passage, 1):
            new = [i]
            for j, t in enumerate(text, 1):
                new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
            row = new
        found = index.search(text)
        assert bool(found) == (min(row) <= budget)
        assert not found or found[0]["edits"] == min(row)
        hits += bool(found)
    assert 100 < hits < 290


def test_every_place_of_a_passage_is_found():
    passage = "a quick study of rivers shows that water finds its way down to the sea"
    edited = passage.replace("quick", "brief")
    text = f"{passage} {passage} and then {edited} " + "filler " * 50 + passage
    found = PassageIndex([(7, passage)], 0.1).search(text)
    assert [text[m["start"]:m["end"]] for m in found] == [passage, passage, edited, passage]
    assert [m["edits"] > 0 for m in found] == [False, False, True, False]


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 50 + 1), ("big", "mid", "tiny", None)[min(3, i % 37 % 9)]) for i in range(600)]
    rows += [(9000, None, "empty"), (9001, "", "big"), (9002, "x " * 30_000, "mid"), (1, "w w", "big")]
    df = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, size int")
    mixed = mix_sources(df, word_count(F.col("text")), checkpoint_stage(spark), ["doc_id", "source"], rows_per_task=100).collect()
    assert len(mixed) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in mixed)
    total = sum(r["size"] for r in mixed)
    by = {r["document"]["source"]: (r["source_size"], r["target"]) for r in mixed}
    assert abs(sum(t for _, t in by.values()) - 1.5 * total) < 1e-3 and all(t <= 2 * s + 1e-6 for s, t in by.values())
    for source, (size, target) in by.items():
        own = [r for r in mixed if r["document"]["source"] == source]
        assert sum(r["size"] for r in own) == size and sum(r["taken"] for r in own) == int(target)
    # Below their caps, targets keep the ratio of the weights: big 5, mid 1, then null 5.
    level = {s: t for s, (z, t) in by.items() if t < 2 * z - 1e-6}
    weight = dict(zip(["big", "empty", "mid", "tiny", None], [5, 2, 1, 5, 2]))
    assert len({round(t / weight[s], 3) for s, t in level.items()}) <= 1
    assert mix_sources(df.limit(0), word_count(F.col("text")), checkpoint_stage(spark), ["doc_id"]).isEmpty()


def _arc(version, records):
    names = "URL IP-address Archive-date Content-type Archive-length" if version == 1 else "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
    about = f"{version} 0 test\n{names}\n".encode()
    out = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(about) + about + b"\n"
    for url, date, kind, block in records:
        more = "" if version == 1 else " 200 - - 0 a.arc"
        out += f"{url} 192.0.2.1 {date} {kind}{more} {len(block)}\n".encode() + block + b"\n"
    return out


def test_arc_to_warc_round_trip(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    page, binary = b"WARC/1.1\r\n\r\n" + b"x" * 200, bytes(range(256)) * 2
    first = [("http://b/", "20010203040506", "text/html", http + page), ("http://a b/", "20010203", "text/html", http + page), ("http://c/", "20010203040506", "text/html", http)]
    second = [("dns:c", "20010203040506", "text/dns", b"short"), ("http://d/", "20010203040506", "image/png", http + binary), ("http://e/", "20010203040506", "text/html", http + page)]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(_arc(1, first))
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(_arc(2, second)))
    convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), F.col("target_uri"))
    arc = {r["target_uri"]: r for r in read_arc(spark, str(tmp_path / "arc")).collect()}
    warc = {r["target_uri"]: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert set(arc) == set(warc) == {u for u, *_ in first + second}
    assert all((warc[u]["payload_digest"], warc[u]["payload_bytes"]) == (arc[u]["payload_digest"], arc[u]["payload_bytes"]) for u in arc)
    assert {u: (r["record_type"], r["refers_to_uri"]) for u, r in warc.items()} == {
        "http://a b/": ("response", None), "http://b/": ("revisit", "http://a b/"), "http://e/": ("revisit", "http://a b/"),
        "http://c/": ("response", None), "http://d/": ("response", None), "dns:c": ("resource", None),
    }
    assert warc["http://a b/"]["date"] == "2001-02-03T00:00:00Z" and warc["http://c/"]["payload_bytes"] == 0
    with pytest.raises(ValueError, match="ends inside"):
        list(arc_records(_arc(1, first)[:-100]))


def test_pipeline_keeps_columns_and_clean_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    stage = checkpoint_stage(spark)
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "x", 0), (-3, "123", "en", "x", 3)], docs.schema)
    current = docs.union(odd).union(docs.limit(3))
    for name, function in corpus_pipeline.STAGES[:-1]:
        after = stage(function(spark, current, data_dir("sf0.001")))
        assert after.columns == docs.columns and 0 < after.count() <= current.count(), name
        assert function(spark, current.limit(0), data_dir("sf0.001")).isEmpty()
        current = after
    assert current.where("doc_id < 0").isEmpty() and current.count() > 0.8 * docs.count()
    mixed = corpus_pipeline.mix_to_targets(spark, current, data_dir("sf0.001"))
    words = mixed.agg(F.sum("mix_words"), F.sum(word_count(F.col("text")))).first()
    assert words[0] == words[1]


def test_pipeline_leaves_only_its_result(spark):
    staged = workspace_dir(spark, "_staged")
    before = set(os.listdir(staged)) if os.path.exists(staged) else set()
    mixed = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert len(set(os.listdir(staged)) - before) == 1 and mixed.count() > 0


def test_bins_stay_level_as_a_group_grows(spark):
    for size in (2_000, 8_000, 32_000):
        members = spark.range(size).select("id", F.lit(1).alias("group"), F.lit(size).alias("size"))
        cells = deal(cut_groups(members, 400), bins_for(members, 400, 2_000))
        rows = cells.groupBy("bin").count().agg(F.avg("count"), F.max("count")).first()
        assert rows[0] <= 2_600 and rows[1] <= 8_000


def test_pipeline_tells_texts_under_one_id_apart(spark, tmp_path):
    rng = random.Random(9)
    a, b, c = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(3))
    rows = [(1, a), (2, a), (2, b), (None, b), (None, c), (4, None), (5, "")]
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows], "doc_id long, text string, source string, mix_words int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r["text"] or "" for r in kept) == sorted([a, b, c, "", ""])
    spark.createDataFrame([(7, a)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in clean) == sorted((i or 0, t or "") for i, t in rows if t != a)
    mixed = corpus_pipeline.mix_to_targets(spark, docs, "")
    assert mixed.columns == ["doc_id", "text", "source", "mix_words", "mix_position"] and mixed.count()
