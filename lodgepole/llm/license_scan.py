"""Licence notices in documents: fixed phrases and a set-similarity join with notice templates.

A block of consecutive words, which may run across line ends, matches a template if it holds at
least `threshold` of the template's distinct words, the word that tells it from similar ones, and
`threshold` of all its words in their order, so that prose using the same words is no notice.
Blocks are twice as long as the template, so words put into a notice do not hide it.

Template words are ordered by the number of documents that hold them, rarest first.  The rarest
word that a matching block shares with a template is one of the template's first in this order (the
prefix), so only blocks around those are compared.  All other shared words come later in the order,
so the words from there on must suffice for the threshold (the positional filter).

Everything is DataFrame operations.  The templates are constants of this module, so their tables
are small and broadcast.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgepole.llm.text import let, words
from lodgepole.operators.lineage import reuse

#: Everything in ASCII that is neither a letter nor a digit separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
THRESHOLD = 0.8
#: Length of a block, as a multiple of the template's.
BLOCK = 2

#: Phrases whose every place is reported, with their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Notices as projects print them: label, text, and a word without which it is another notice.
TEMPLATES = [
    ("agpl", "GNU Affero General Public License", "affero"),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    ("boost", "Distributed under the Boost Software License, Version 1.0", "boost"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ""),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "nc"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "sa"),
    ("epl", "made available under the terms of the Eclipse Public License", "eclipse"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", ""),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License", ""),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ""),
    ("lgpl", "GNU Lesser General Public License", "lesser"),
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", ""),
    ("unlicense", "This is free and unencumbered software released into the public domain", ""),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications", ""),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Notice(NamedTuple):
    """A template as it is compared: its distinct words rarest first, and how many a block needs."""

    label: str
    telling: str
    ordered: list[str]
    least: int
    #: Positions of every word in the template, last first, and how many words must keep their order.
    places: dict[str, list[int]]
    least_in_order: int
    #: Length of a block.
    length: int

    @property
    def prefix(self) -> list[str]:
        return self.ordered[: len(self.ordered) - self.least + 1]


NOTICE_SCHEMA = (
    "label string, telling string, ordered array<string>, least int, places map<string, array<int>>, least_in_order int, length int"
)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other characters unchanged."""
    return F.translate(text, UPPER, LOWER)


def template_table(docs: DataFrame, templates: list[tuple[str, str, str]], threshold: float) -> list[Notice]:
    """Every template with its words ordered by the number of `docs` that hold them."""
    spark = docs.sparkSession
    tokens = spark.createDataFrame(list(enumerate(templates)), "template int, notice struct<label: string, text: string, telling: string>").select(
        "template", "notice.label", "notice.telling", words(lower_ascii(F.col("notice.text")), SEPARATORS).alias("words")
    )
    rows = tokens.orderBy("template").collect()
    known = F.array(*[F.lit(word) for word in sorted({word for row in rows for word in row.words})])
    held = docs.select(F.explode(F.array_intersect(words(F.lower("text"), SEPARATORS), known)).alias("word"))
    frequency = {row.word: row["count"] for row in held.groupBy("word").count().collect()}
    found = []
    for row in rows:
        ordered = sorted(set(row.words), key=lambda word: (frequency.get(word, 0), word))
        places = {word: [i for i in reversed(range(len(row.words))) if row.words[i] == word] for word in ordered}
        least, least_in_order = (math.ceil(threshold * len(items)) for items in (ordered, row.words))
        found.append(Notice(row.label, row.telling, ordered, least, places, least_in_order, BLOCK * len(row.words)))
    return found


def words_in_order(block: Column, places: Column) -> Column:
    """How many words of a template stand in a block in the template's order.

    This is the longest rising run of template positions: `ends` holds the smallest position at
    which a run of each length can end so far.
    """
    positions = F.flatten(F.transform(block, lambda word: F.coalesce(F.element_at(places, word), F.array().cast("array<int>"))))

    def put(ends: Column, position: Column) -> Column:
        lower = F.filter(ends, lambda end: end < position)
        return F.concat(lower, F.array(position), F.slice(ends, F.size(lower) + 2, F.size(ends)))

    return F.size(F.aggregate(positions, F.array().cast("array<int>"), put))


def matching_blocks(places: DataFrame, table: list[Notice]) -> DataFrame:
    """`doc_id`, `label` and `containment` of the blocks that match a template.

    `places` holds prefix words (`word`) with the words `before` and `after` them in the text.
    """
    templates = places.sparkSession.createDataFrame(table, NOTICE_SCHEMA)
    prefixes = templates.select("*", F.posexplode(F.slice("ordered", F.lit(1), F.size("ordered") - F.col("least") + 1)).alias("rank", "word"))
    from_here = F.slice("ordered", F.col("rank") + 1, F.size("ordered"))
    # All words that share a block with the prefix word.
    reach = F.col("length") - 1
    left = F.slice("before", F.greatest(F.size("before") - reach, F.lit(0)) + 1, reach)
    near = F.concat(left, F.array("word"), F.slice("after", F.lit(1), reach))
    candidates = (
        places.join(F.broadcast(prefixes), "word")
        .withColumn("near", near)
        .where(F.size(F.array_intersect(from_here, "near")) >= F.col("least"))
    )

    def common(start: Column) -> Column:
        block = F.slice("near", start, F.col("length"))
        shared = F.size(F.array_intersect("ordered", block))
        told = (F.col("telling") == "") | F.array_contains(block, F.col("telling"))
        return F.when(told & (shared >= F.col("least")) & (words_in_order(block, F.col("places")) >= F.col("least_in_order")), shared).otherwise(0)

    starts = F.sequence(F.lit(1), F.greatest(F.size("near") - reach, F.lit(1)))
    return (
        candidates.withColumn("common", F.array_max(F.transform(starts, common)))
        .where(F.col("common") >= F.col("least"))
        .select("doc_id", "label", (F.col("common") / F.size("ordered")).alias("containment"))
    )


def phrase_places(items: Column) -> Column:
    """Start word and label of every place where the words of a phrase stand consecutively."""

    def found(wanted: list[str], label: str) -> Column:
        here = F.array(*map(F.lit, wanted))
        starts = F.filter(
            F.sequence(F.lit(0), F.size(items) - 1), lambda i: F.slice(items, i + 1, F.lit(len(wanted))) == here
        )
        return F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))

    return F.when(F.size(items) > 0, F.concat(*[found(phrase.split(), label) for phrase, label in PHRASES.items()]))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with its licence phrases and the labels of matching notices.

    `n_base` counts the phrases, `first_word` and `last_word` are their smallest and largest
    start; `labels` adds those of matching templates to `base_labels`; `score` is 1 with a phrase
    and else the best containment.  NULL and empty texts have no words and no labels; an empty
    table gives no rows.
    """
    table = template_table(docs, templates, threshold)
    prefix = sorted({word for notice in table for word in notice.prefix})
    text, reach = F.col("text"), max(notice.length for notice in table) - 1
    # Only a text with "license" can hold a phrase, and only one with a prefix word a notice.
    places = F.when(text.rlike("(?i)license"), let(words(lower_ascii(text), SEPARATORS), phrase_places))

    def around(items: Column) -> Column:
        """The prefix words of a text with the words before and after them."""
        indexed = F.transform(items, lambda word, i: F.struct(word.alias("word"), i.alias("i")))
        return F.transform(
            F.filter(indexed, lambda x: x["word"].isin(prefix)),
            lambda x: F.struct(
                x["word"].alias("word"),
                F.slice(items, F.greatest(x["i"] - reach, F.lit(0)) + 1, F.least(x["i"], F.lit(reach))).alias("before"),
                F.slice(items, x["i"] + 2, F.lit(reach)).alias("after"),
            ),
        )

    near = F.when(
        F.arrays_overlap(words(F.lower(text), SEPARATORS), F.array(*map(F.lit, prefix))),
        let(words(lower_ascii(text), SEPARATORS), around),
    )
    scanned = docs.select(
        "doc_id",
        F.size(words(text, SEPARATORS)).cast("long").alias("n_words"),
        F.coalesce(places, F.array().cast("array<struct<start: bigint, label: string>>")).alias("places"),
        near.alias("near"),
    )
    scanned = reuse(scanned)
    matches = matching_blocks(scanned.select("doc_id", F.inline("near")), table)
    # Labels are few, so the set of a document stays small.
    notices = matches.groupBy("doc_id").agg(F.collect_set("label").alias("found"), F.max("containment").alias("best"))
    starts, base = F.col("places.start"), F.col("places.label")
    nothing = F.array().cast("array<string>")
    return scanned.join(notices, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", nothing))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
