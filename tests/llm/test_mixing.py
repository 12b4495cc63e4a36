"""Source mixing against targets worked out step by step, on small tables made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lodgepole.llm import mixing
from lodgepole.llm.storage import run_folder


def plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5) -> dict:
    """Deal by weight; fix every source above twice its size there; deal the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    found, left = {}, share * sum(sizes.values())
    while len(found) < len(sizes):
        open_weight = sum(weight[s] for s in sizes if s not in found)
        above = [s for s in sizes if s not in found and left * weight[s] / open_weight > 2 * sizes[s]]
        if not above:
            return found | {s: left * weight[s] / open_weight for s in sizes if s not in found}
        for s in above:
            found[s] = 2 * sizes[s]
        left = share * sum(sizes.values()) - sum(found.values())
    return found


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for i in range(600):
        source = ["b", "a", "é", None, "big", "big", "big", "Z"][i % 8]
        text = " ".join(f"w{(i * j) % (7 + i % 50)}" for j in range(1 + (i * 37) % 120))
        rows.append((i, source, text, "mine", 1.0))
    rows += [(600, "a", None, "", 0.0), (601, "none", "", "", 0.0), (602, "none", " \t\n", "", 0.0)]
    rows += [(603, "long", "very long text " * 20_000, "", 0.0), (604, "long", "short text", "", 0.0)]
    columns = "doc_id long, source string, text string, copies string, target double"
    return spark.createDataFrame(rows, columns).repartition(3)


def test_sources_reach_their_targets(docs):
    texts = {r.doc_id: r for r in docs.collect()}
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    sizes, taken, got = defaultdict(int), defaultdict(int), {}
    for row in rows:
        doc = texts[row.doc_id]
        assert row.size == len((doc.text or "").split()) and row.taken == row.copies * row.size and row.copies in (0, 1, 2)
        sizes[doc.source] += row.size
        taken[doc.source] += row.taken
        got[doc.source] = (row.source_size, row.target)
    want = plain_targets(sizes)
    for source, (size, target) in got.items():
        assert size == sizes[source] and target == pytest.approx(want[source])
        if source != "long":  # one of its two documents holds nearly all words
            assert abs(taken[source] - target) <= 0.01 * target + 4


def test_reruns_agree_and_order_does_not_matter(docs):
    first, second = (mixing.mix_sources(d).orderBy("doc_id").collect() for d in (docs, docs.repartition(7, "text")))
    assert first == second


def test_preferred_documents_are_sampled_more_often(spark):
    sized = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.lit(1).alias("source_no"),
        F.lit(10).cast("long").alias("size"),
        F.when(F.col("id") % 2 == 0, 4).otherwise(1).alias("preference"),
    )
    targets = spark.createDataFrame([(1, 100_000.0)], "source_no int, target double")
    counts = mixing.sample_copies(sized, targets).groupBy("preference").agg(F.sum("copies").alias("n"))
    found = {row.preference: row.n for row in counts.collect()}
    assert abs(sum(found.values()) - 10_000) <= 5  # half of what shares a rank bin
    assert 7_800 <= found[4] <= 8_200  # four times the chance: 8,000 and 2,000 are expected


def test_written_mix_repeats_documents(spark, docs):
    mixed, path = mixing.mix_sources(docs), run_folder(spark, "mix")
    mixing.write_mix(docs, mixed, path)
    stored = spark.read.parquet(path)
    assert stored.columns == docs.columns
    assert stored.count() == mixed.agg(F.sum("copies")).first()[0]


def test_empty_table(docs):
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs.where("source = 'none'")).agg(F.sum("copies")).first()[0] == 0
