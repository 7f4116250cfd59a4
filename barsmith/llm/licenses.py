"""License notices found by an exact set-similarity join of text blocks with notice templates.

A block (a sentence, or what stands between blank lines; notices are often
wrapped, so a single line break ends nothing) matches a template when it
contains at least ``CONTAINMENT`` of the template's different words and, where
licenses share their wording, what tells this one from the others. Words are
ordered by how rare they are in the whole collection, rarest first. A block
that reaches the threshold must then hold one of the template's first few
words (prefix filter), have enough words of its own (length filter), and have
enough words left after the first common one (positional filter); only blocks
that pass are compared in full, so no match is lost.

Everything is DataFrame and SQL functions. The templates are a short fixed
list, so they and their words' counts travel inside the expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.store import read_table

CONTAINMENT = 0.8
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_END = r"(?:\r\n?+|\n)[ \t]*+[\r\n]|[.!?;][ \t\n\r]"

# Phrases that name a license wherever their words follow each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Sentences by which texts state their license, with the label of each.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc-sa", "CC BY-NC-SA"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("all-rights-reserved", "All rights reserved"),
]

# What a block must hold besides, where notices of several licenses share most of their words.
TELLING = {"apache": "apache", "gpl": "gnu", "mpl": "mozilla", "cc-by-nc": r"\bby-nc\b(?!-)", "cc-by-nc-sa": "by-nc-sa", "cc-by-sa": "by-sa", "cc-by-nd": "by-nd",
           "cc0": "cc0", "all-rights-reserved": r"all\s+rights\s+reserved"}


def _lowered(text: Column) -> Column:
    """A-Z in lower case, everything else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(_lowered(text), F.lit(WORD), F.lit(0))


def _plain_words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def rarest_first(texts: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> list[str]:
    """The templates' words in order of how many blocks of all ``texts`` hold them; as many rows as the templates have words."""
    vocabulary = sorted({w for _, notice in notices for w in _plain_words(notice)})
    blocks = texts.select(F.explode(F.split("text", BLOCK_END)).alias("block"))
    held = blocks.select(F.explode(F.array_intersect(_strings(vocabulary), _words(F.col("block")))).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _need(notice: str, containment: float = CONTAINMENT) -> int:
    """How many of a notice's different words a block must hold."""
    return math.ceil(containment * len(set(_plain_words(notice))) - 1e-9)


def may_match(held: Column, notices: list[tuple[str, str]] = NOTICES) -> Column:
    """Whether a text with these template words has enough of them for any notice; a block holds no word that its text lacks."""
    enough = F.lit(False)
    for _, notice in notices:
        enough = enough | (F.size(F.array_intersect(_strings(sorted(set(_plain_words(notice)))), held)) >= _need(notice))
    return enough


def notice_matches(text: Column, order: list[str], notices: list[tuple[str, str]] = NOTICES,
                   containment: float = CONTAINMENT) -> Column:
    """The matches of a text's blocks: an array of (label, share of the template's words)."""
    rank = {w: i for i, w in enumerate(order)}
    templates = []
    for label, notice in notices:
        words = sorted(set(_plain_words(notice)), key=rank.__getitem__)
        need = _need(notice, containment)
        templates.append(F.struct(F.lit(label).alias("label"), _strings(words).alias("words"), F.lit(need).alias("need"),
                                  F.lit("(?i)" + TELLING.get(label, "")).alias("telling"),
                                  _strings(words[:len(words) - need + 1]).alias("prefix")))
    least = min(_need(n, containment) for _, n in notices)

    def enough_left(words: Column, first: Column, need: Column) -> Column:
        return F.size(words) - F.array_position(words, first) + 1 >= need

    def matches(own: Column) -> Column:
        block = own["words"]

        def passes(t: Column) -> Column:
            first = F.get(F.array_intersect(t["prefix"], block), F.lit(0))
            return ((F.size(block) >= t["need"]) & first.isNotNull() & enough_left(t["words"], first, t["need"])
                    & enough_left(block, first, t["need"]) & (F.size(F.array_intersect(t["words"], block)) >= t["need"])
                    & F.rlike(own["text"], t["telling"]))

        return F.transform(F.filter(F.array(*templates), passes), lambda t: F.struct(
            t["label"].alias("label"), (F.size(F.array_intersect(t["words"], block)) / F.size(t["words"])).alias("share")))

    blocks = F.transform(F.split(text, BLOCK_END), lambda b: F.struct(F.array_intersect(_strings(order), _words(b)).alias("words"), b.alias("text")))
    return F.flatten(F.transform(F.filter(blocks, lambda b: F.size(b["words"]) >= least), matches))


def phrase_places(words: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """Where the phrases' words follow each other: an array of (word number from 0, label)."""

    def places(parts: list[str], label: str) -> Column:
        def at(word: Column, i: Column) -> Column:
            same = word == parts[0]
            for k, part in enumerate(parts[1:], 1):
                same = same & (F.get(words, i + k) == part)
            return F.when(same, F.struct(i.cast("long").alias("word"), F.lit(label).alias("label")))

        return F.filter(F.transform(words, at), lambda place: place.isNotNull())

    return F.concat(*[places(phrase.split(), label) for phrase, label in phrases.items()])


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The license phrases and notices of every row of ``docs``.

    Returns ``id_col``, ``n_words``, ``n_base`` (places of ``PHRASES``),
    ``first_word`` and ``last_word`` (null without any), ``base_labels``,
    ``labels`` (with those of the notices) and ``score``: 1 with a phrase,
    else the largest share of a notice's words among the matches, else 0.
    A null text counts as empty. Repeated rows are scanned one by one, other
    columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    order = rarest_first(texts)
    # The words of a text are listed once; its blocks are only looked at if all of them together hold enough for a notice.
    last_words = _strings(sorted({p.split()[-1] for p in PHRASES}))
    matches = notice_matches(F.col("text"), order)
    found = (texts.withColumn("words", _words(F.col("text")))
             .withColumn("n_words", F.size("words").cast("long"))
             .withColumn("held", F.array_intersect(_strings(order), F.col("words")))
             .withColumn("notices", F.when(may_match(F.col("held")), matches).otherwise(F.array().cast("array<struct<label:string,share:double>>")))
             .withColumn("places", F.when(F.arrays_overlap("held", last_words), phrase_places(F.col("words")))
                         .otherwise(F.array().cast("array<struct<word:bigint,label:string>>"))))
    labels = F.transform("places", lambda p: p["label"])
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return found.select(
        F.col("id").alias(id_col), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["word"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["word"])).alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(F.concat(labels, F.transform("notices", lambda m: m["label"]))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.transform("notices", lambda m: m["share"])), F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license phrases and notices of every stored document."""
    return license_scan(read_table(spark, tables_dir, "documents"))
