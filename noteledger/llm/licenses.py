"""License notices in texts, found with DataFrame functions alone.

Phrases are looked up as runs of consecutive words.  Notices are found by an
exact set-similarity join: every line that contains at least a given share of a
template's distinct words, and every run of about as many words as the template
that does, as notices are often wrapped over several lines.  Template words are put in global order of their
frequency in the corpus, rarest first.  A line can only reach the threshold if
it holds a word of the template's short rare prefix; length and positional
filters then drop lines too short to reach it before the words are compared.

Some notices differ by a single word, which a threshold can't see.  Of such
notices that match one block, the one that its words fit best counts.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case.  A null text is empty and has no words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license outright.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Usual wordings of license notices, by label.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("epl-2", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]
for _label, _name in (("gpl", ""), ("lgpl", "Lesser "), ("agpl", "Affero ")):
    NOTICES += [
        (_label, f"This work is licensed under the GNU {_name}General Public License, version 3"),
        (_label, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name}General Public License as published by the Free Software Foundation"),
    ]
for _label, _terms in (
    ("cc-by", ""), ("cc-by-sa", "-ShareAlike"), ("cc-by-nd", "-NoDerivatives"),
    ("cc-by-nc", "-NonCommercial"), ("cc-by-nc-sa", "-NonCommercial-ShareAlike"), ("cc-by-nc-nd", "-NonCommercial-NoDerivatives"),
):
    NOTICES.append((_label, f"This work is licensed under a Creative Commons Attribution{_terms} 4.0 International License"))
_SIGNS = r"[\x00-/:-`{-\x7F]+"
_SIGNS_IN_LINE = r"[\x00-\x09\x0B-/:-`{-\x7F]+"


def _words(text: Column, signs: str = _SIGNS) -> Column:
    """The text's words with single blanks between them."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), signs, " "))


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(text: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """A struct with the text's number of words (``n_words``), the number of
    places where a phrase stands (``n_base``), the first and last word number
    at which one starts (null if none) and the ``labels`` found.

    Each word is wrapped in blanks of its own, so places can adjoin and the
    blanks before a place give its word number.
    """
    words = _words(text)
    spaced = F.concat(F.lit(" "), F.replace(words, F.lit(" "), F.lit("  ")), F.lit(" "))
    n_words = F.when(words == "", 0).otherwise(_blanks(words) + 1)
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in phrases.items():
        wrapped = " " + phrase.replace(" ", "  ") + " "
        found = F.contains(spaced, F.lit(wrapped))
        counts.append(F.when(found, (F.length(spaced) - F.length(F.replace(spaced, F.lit(wrapped), F.lit("")))) / len(wrapped)).otherwise(0).cast("long"))
        firsts.append(F.when(found, _blanks(F.substring_index(spaced, wrapped, 1)) / 2))
        after = _blanks(F.substring_index(spaced, wrapped, -1)) / 2
        lasts.append(F.when(found, n_words - after - len(phrase.split())))
        labels.append(F.when(found, F.lit(label)))
    return F.struct(
        n_words.cast("long").alias("n_words"),
        sum(counts, F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.array(*firsts)).cast("long").alias("first_word"),
        F.array_max(F.array(*lasts)).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("labels"),
    )


def notice_blocks(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.8) -> DataFrame:
    """Every line of ``text`` that holds at least ``least`` of a notice's
    distinct words: ``doc_id``, ``line`` (from 0), ``label``, ``containment``.

    Only the notices, a short list given by the caller, are broadcast.
    """
    return _best_fit(_similar(documents, notices, least, False)).groupBy("doc_id", "line", "label").agg(F.max("containment").alias("containment"))


def document_notices(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.8) -> DataFrame:
    """The notices of each document, on one line or wrapped over several:
    ``doc_id``, ``label`` and the best ``containment``.

    Across lines, a notice of ``n`` words is looked for in every run of
    ``n / least`` words, which leaves room for words between its own.
    """
    return _best_fit(_similar(documents, notices, least, True)).groupBy("doc_id", "label").agg(F.max("containment").alias("containment"))


def _families(notices: list[set[str]], least: float) -> list[int]:
    """For each notice the first one that it is linked to by notices which hold
    ``least`` of each other's words."""
    family = list(range(len(notices)))
    for i, words in enumerate(notices):
        for j in range(i):
            if len(words & notices[j]) >= least * max(len(words), len(notices[j])):
                low, high = sorted((family[i], family[j]))
                family = [low if f == high else f for f in family]
    return family


def _best_fit(matches: DataFrame) -> DataFrame:
    """Of the notices of a family that match a block, those that share the
    largest part of their words with it, and of these the longest."""
    fit = F.struct("fit", "near")
    best = matches.groupBy("doc_id", "line", "is_run", "family").agg(F.max(fit).alias("best"))
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("doc_id", "line", "is_run", "family")]
    return matches.alias("m").join(best.alias("b"), [*same, F.struct("m.fit", "m.near") == F.col("b.best")]).select("m.*")


def _similar(documents: DataFrame, notices: list[tuple[str, str]], least: float, across: bool) -> DataFrame:
    """Lines, and with ``across`` also runs of words, that hold enough of a notice."""
    spark = documents.sparkSession
    table = spark.createDataFrame([(i, *x) for i, x in enumerate(notices)], "notice int, label string, text string")
    table = table.select("notice", "label", F.split(_words(F.col("text")), " ").alias("all")).withColumn("words", F.array_distinct("all"))
    vocabulary = sorted({w for row in table.select("words").collect() for w in row["words"] if w})
    lines = F.split(_words(F.col("text"), _SIGNS_IN_LINE), "\n")

    # Global order: by the number of documents that hold the word.
    known = F.array_intersect(F.array(*map(F.lit, vocabulary)), F.split(_words(F.col("text")), " "))
    counts = {r["word"]: r["count"] for r in documents.select(F.explode(known).alias("word")).groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))

    prefixes, longest, rows = [], 1, table.orderBy("notice").collect()
    families = _families([set(filter(None, row["words"])) for row in rows], least)
    for row, family in zip(rows, families):
        room = math.ceil(len(row["all"]) / least)
        longest = max(longest, room)
        words = sorted(filter(None, row["words"]), key=order.index)
        need = max(1, math.ceil(least * len(words) - 1e-9))
        prefixes += [(row["notice"], family, row["label"], words, need, room, i, w) for i, w in enumerate(words[:len(words) - need + 1])]
    index = spark.createDataFrame(prefixes, "notice int, family int, label string, words array<string>, need int, room int, place int, word string")
    rare = F.array(*map(F.lit, sorted({p[-1] for p in prefixes})))

    blocks = F.transform(lines, lambda x: F.struct(x.alias("block"), F.lit(False).alias("run")))
    if across:
        # Runs start every ``longest`` words and are twice as long, so each place lies whole in one.
        word = "(?:[^ ]++ ?+)"
        runs = F.regexp_extract_all(_words(F.col("text")), F.lit(f"(?=({word}{{1,{2 * longest}}}+)){word}{{1,{longest}}}+"), F.lit(1))
        blocks = F.concat(blocks, F.transform(runs, lambda x: F.struct(x.alias("block"), F.lit(True).alias("run"))))
    held = (
        documents.where(F.arrays_overlap(F.split(_words(F.col("text")), " "), rare))
        .select("doc_id", F.posexplode(blocks).alias("line", "x"))
        .select("doc_id", "line", F.split("x.block", " ").alias("all"), F.col("x.run").alias("is_run"), F.array_intersect(F.array(*map(F.lit, order)), F.split("x.block", " ")).alias("held"))
        .where(F.size("held") > 0)
    )
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - F.col("room") + 1))
    best = F.array_max(F.transform(starts, lambda i: F.size(F.array_intersect("words", F.slice("all", i, F.col("room"))))))
    return (
        held.select("doc_id", "line", "is_run", "all", "held", F.posexplode("held").alias("at", "word"))
        .join(F.broadcast(index), "word")
        .where(F.size("held") >= F.col("need"))
        .where(F.least(F.size("words") - F.col("place"), F.size("held") - F.col("at")) >= F.col("need"))
        .withColumn("shared", F.size(F.array_intersect("words", "held")))
        .where(F.col("shared") >= F.col("need"))
        # Close together: within as many words as the notice may take up.
        .withColumn("near", best)
        .withColumn("shared", F.when(F.col("is_run"), F.col("near")).otherwise(F.col("shared")))
        .where(F.col("shared") >= F.col("need"))
        .select("doc_id", "line", "is_run", "family", "label", "near", (F.col("near") / F.size("words")).alias("fit"), (F.col("shared") / F.size("words")).alias("containment"))
    )
