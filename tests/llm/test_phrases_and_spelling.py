"""Spelling variants, collocations and page texts against plain versions."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from noteledger.llm import queries
from noteledger.llm.page_text import article_spans, extract_main_text, main_text
from noteledger.llm.phrases import collocations, count_pairs
from noteledger.llm.spelling import count_words, spelling_variants
from noteledger.llm.words import letter_runs
from noteledger.sources.sinks import checkpoint_stage
from tests.conftest import data_dir


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    p = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[p + 1:] == b[p + 1:] if len(a) == len(b) else a[p:] == b[p + 1:]


@pytest.mark.parametrize("limit", [50_000, 30])
def test_variants_equal_brute_force(spark, limit):
    random.seed(1)
    words = {"", "a" * 3000, "a" * 3001} | {"".join(random.choices("abeié😀", k=random.randint(1, 5))) for _ in range(500)}
    n = {w: random.choice([1, 2, 20, 300, 300, 5000]) for w in sorted(words)}
    form, near = {}, {}
    for w in n:
        others = [x for x in n if one_edit(w, x)]
        best = min(others, key=lambda x: (-n[x], x), default=None)
        near[w], form[w] = len(others), best if best is not None and n[best] >= 10 * n[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    counted = spark.createDataFrame([*n.items(), (None, 5)], "word string, n int").withColumn("form", F.lit("x"))
    rows = spelling_variants(counted, checkpoint_stage(spark), limit=limit).collect()
    expected = {(w, form[w], root(w), n[w], near[w], n.get(form[w])) for w in n}
    assert {tuple(r) for r in rows} == expected and len(rows) == len(n)


def test_words_are_counted_in_lower_case(spark):
    docs = spark.createDataFrame([(1, "Größenwahn GRößenwahn, abcdefg1abcdefg"), (2, None), (2, ""), (None, "abcdefg ÀBCDEFG àbcdefg")], "doc_id long, text string")
    rows = count_words(letter_runs(docs, 7)).collect()
    assert {tuple(r) for r in rows} == {("größenwahn", 2), ("abcdefg", 3)}
    assert spelling_variants(count_words(letter_runs(docs.limit(0))), checkpoint_stage(spark)).count() == 0


def plain_collocations(rows, least, most, share):
    count, total, longer, found = collections.Counter(), collections.Counter(), collections.Counter(), collections.defaultdict(list)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    candidates = {x: a for x, a in count.items() if len(x[1]) > 1 and a >= least}
    for (lang, p), a in candidates.items():
        for part in {p[i:i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
            longer[lang, part] = max(longer[lang, part], a)
    for (lang, p), a in candidates.items():
        if 100 * longer[lang, p] < share * a:
            parts = [(count[lang, p[:k]], count[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
            found[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, i, p.decode(), -a, x, y, total[lang], -s) for lang, rows in found.items() for i, (s, a, p, x, y) in enumerate(sorted(rows)[:most], 1)}


@pytest.mark.parametrize("most", [5, 2000])
def test_collocations_equal_a_plain_count(spark, most):
    random.seed(2)
    rows = [(random.choice(["en", "en", "fr", None, "und"]), " ".join(random.choices(["New", "york", "CITY", "é", "of.", "the", "a,b", "\t", "x!"], k=60))) for _ in range(60)]
    rows += [("en", None), ("en", ""), (None, " .,! "), ("de", "one only"), ("en", "Far Out " * 3000), *rows[:5]]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1)).repartition(3)
    assert {tuple(r) for r in collocations(docs, checkpoint_stage(spark), 6, most, 80).collect()} == plain_collocations(rows, 6, most, 80)
    assert collocations(docs.limit(0), checkpoint_stage(spark)).count() == 0


def test_collocations_of_a_table(spark):
    folder = data_dir("sf0.01")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()
    assert {tuple(r) for r in queries.language_collocations(spark, folder).collect()} == plain_collocations(rows, 30, 2000, 80)


def test_pairs_are_counted_in_dense_and_sparse_tiles():
    random_ = np.random.default_rng(3)
    a, b = (np.minimum(random_.geometric(0.004, 200_000) - 1, 3000) for _ in range(2))
    expected = collections.Counter(zip(a.tolist(), b.tolist()))
    assert dict(zip(zip(*(x.tolist() for x in count_pairs(a, b)[:2])), count_pairs(a, b)[2].tolist())) == expected


LONG = "This sentence is long enough to be part of an article, as its line holds many characters."
PAGES = {
    None: "",
    "": "",
    "<p> </p><script>var a = '<p>no</p>'</script>": "",
    "plain&nbsp;text &amp": "plain text &",
    # An advert in the article, a short last line, references, inline markup, and a page that breaks off.
    f"<title>no</title><nav><a href=x>Menu</a></nav><div class='ad'>Buy</div><article><h1>A&#233; <b>T</b>itle</h1><p>{LONG}<br>more<div class='ad box'>Buy <p>now</p></div><p>End.</article>"
    f"<div id=comments><p>{LONG}</div><footer>&copy; x</footer>": f"Aé Title\n{LONG} more\nEnd.",
    f"<article><p>{LONG}</p><p>Cut &lt;of": f"{LONG}\nCut <of",
    # Without an article element, the distribution of text alone decides.
    f"<div><a href=a>One</a></div><div><a href=b>Two</a></div><div>x</div><p>{LONG}</p><p>{LONG}</p><div>y</div><div>z</div><form>Name <p>{LONG}</form><aside>{LONG}</aside>": f"{LONG}\n{LONG}",
    "<main>" + f"<p>{LONG}" * 3000: "\n".join([LONG] * 3000),
}


def test_main_texts(spark):
    assert {html: main_text(html) for html in PAGES} == PAGES
    pages = spark.createDataFrame([(i, h, 1) for i, h in enumerate([*PAGES, *PAGES])], "page_id int, html string, text int")
    rows = pages.select("page_id", extract_main_text(F.col("html")).alias("found")).collect()
    assert [r["found"] for r in sorted(rows)] == [*PAGES.values()] * 2


def test_article_spans():
    assert article_spans(np.array([0, 5, 90, 0, 0, 90, 30, 0, 0, 0, 95, 0.0]), 3, 80) == [(2, 7), (10, 11)]
    assert article_spans(np.zeros(4)) == [] and article_spans(np.array([3.0])) == [(0, 1)]


def test_pages_of_a_table(spark):
    folder = data_dir("sf0.01")
    rows = queries.page_main_texts(spark, folder).join(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html"), "page_id").collect()
    for r in rows:
        article = re.split("</article>|<footer>", r["html"].split("<article>")[1])[0]
        words = re.sub("<[^>]*>", " ", article).replace("&amp;", "&").replace("&quot;", '"').split()
        assert r["text"].split() == words and r["n_chars"] == len(r["text"])
