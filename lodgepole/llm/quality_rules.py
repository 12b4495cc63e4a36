"""Quality rules as a short-circuit cascade.

Every rule rejects some texts at some cost.  Both are estimated on a bounded sample, and the
rules then run in descending order of rejections per second: a text leaves the cascade at the
first rule it fails, so the expensive rules only see what the cheap ones let through.  The
order changes the work and the rule that is named, never which texts are rejected.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgepole.llm.text import let, windows, words
from lodgepole.operators.lineage import reuse

#: Words in a window of the repetition measure.
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A named condition that holds for the rows to reject; NULL counts as not rejected."""

    name: str
    rejects: Column


def n_repeat_words(items: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the text, first ones included.

    Windows are compared by 64-bit hash.  Most texts repeat none and stop at the distinct count.
    """

    def covered(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda s, k: F.coalesce(F.least(F.get(starts, k + 1) - s, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW))
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated_starts(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        return let(
            ranked,
            lambda r: F.sort_array(
                F.transform(
                    F.filter(
                        r,
                        lambda x, k: F.coalesce(x["h"] == F.get(r, k + 1)["h"], F.lit(False))
                        | F.coalesce(x["h"] == F.get(r, k - 1)["h"], F.lit(False)),
                    ),
                    lambda x: x["k"],
                )
            ),
        )

    return (
        F.when(F.size(items) <= REPEAT_WINDOW, F.lit(0))
        .otherwise(
            let(
                windows(items, REPEAT_WINDOW),
                lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
                    let(repeated_starts(h), covered)
                ),
            )
        )
        .cast("long")
    )


def n_symbols(text: Column) -> Column:
    """Characters that mark markup, tables or junk rather than prose."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def text_rules(text: Column, known: dict[str, Column] | None = None) -> list[Rule]:
    """The default rules over a text column, each computing only what it needs.

    Rejected are texts of under 20 words, with over 30 % of their words in repeated passages,
    with more than one symbol to ten words, with over 30 % of their characters in repeated
    lines, or with over 40 % of their letters, of any script, in upper case.  `known` names
    columns that already hold `n_words`, `n_symbols` or `n_repeat_words`.
    """
    known = known or {}
    n_words = known.get("n_words", F.size(words(text)))
    repeated = known.get("n_repeat_words", let(words(text), n_repeat_words))
    distinct_lines = F.array_join(F.array_distinct(F.split(text, "\n")), "\n")
    return [
        Rule("too_short", n_words < 20),
        Rule("repeated_passages", 100 * repeated > 30 * n_words),
        Rule("symbols", 10 * known.get("n_symbols", n_symbols(text)) > n_words),
        Rule("repeated_lines", 10 * F.length(distinct_lines) < 7 * F.length(text)),
        Rule("upper_case", 10 * F.regexp_count(text, F.lit(r"\p{Lu}")) > 4 * F.regexp_count(text, F.lit(r"\p{L}"))),
    ]


def order_rules(
    docs: DataFrame,
    rules: list[Rule],
    sample_rows: int = 2000,
    seed: int = 7,
    prepare: Callable[[DataFrame], DataFrame] = lambda sample: sample,
) -> list[Rule]:
    """The rules by descending rejections per second, measured on about `sample_rows` rows.

    `prepare` adds to the sampled rows what the rules need beside `docs`, so only the sample is
    computed.  Without rows to measure, the given order stays.
    """
    total = docs.select().count()
    if not total:
        return list(rules)
    share = min(1.0, sample_rows / total)
    sample = reuse(prepare(reuse(docs.sample(fraction=share, seed=seed))))

    def measure(condition: Column) -> tuple[float, float]:
        """Share of rejected rows and seconds; the second run counts, as its code is compiled."""
        for _ in range(2):
            start = time.perf_counter()
            rejected = sample.agg(F.avg(F.coalesce(condition, F.lit(False)).cast("int"))).first()[0]
            seconds = time.perf_counter() - start
        return rejected or 0.0, seconds

    _, idle = measure(F.lit(False))
    gain = {}
    for rule in rules:
        rejected, seconds = measure(rule.rejects)
        gain[rule.name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def first_rejection(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects the row, NULL if none does; later rules are skipped."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(rule.name)).otherwise(verdict)
    return verdict


def cascade(docs: DataFrame, rules: list[Rule], sample_rows: int = 2000, column: str = "rejected_by") -> DataFrame:
    """`docs` with the name of the first rule that rejects each row, NULL for rows to keep.

    All input rows and columns stay; an existing column of that name is replaced.  An empty
    table stays empty.
    """
    return docs.withColumn(column, first_rejection(order_rules(docs, rules, sample_rows)))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document (`doc_id`, `text`): its counts and the verdict of the rules.

    `base_failed` covers the rules `too_short` and `repeated_passages`, whose counts are
    reported anyway; rows that pass them run through the cascade of the other rules.  NULL
    and empty texts have no words and fail.
    """
    text = F.col("text")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base, rest = [], []
    for rule in text_rules(text, {name: F.col(name) for name in counts}):
        (base if rule.name in ("too_short", "repeated_passages") else rest).append(rule)

    def measured(some: DataFrame) -> DataFrame:
        split = some.select("doc_id", "text", words(text).alias("words"))
        return split.select(
            *("doc_id", "text"),
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            n_symbols(text).alias("n_symbols"),
            n_dup_lines(text).alias("n_dup_lines"),
            n_repeat_words(F.col("words")).alias("n_repeat_words"),
        ).withColumn("base", first_rejection(base))

    ordered = order_rules(docs.select("doc_id", "text"), [Rule("base", F.col("base").isNotNull()), *rest], prepare=measured)
    return (
        measured(docs)
        .withColumn("rejected_by", F.coalesce("base", first_rejection(ordered)))
        .select(
            *("doc_id", *counts),
            F.col("base").isNotNull().alias("base_failed"),
            F.col("rejected_by").isNull().alias("kept"),
            "rejected_by",
        )
    )
