"""Benchmark items inside training documents, by MinHash containment.

An item counts as contained if a document holds at least `threshold` of its distinct five-word
shingles, however long the document is.  An item of fewer words is contained where its words stand
in a row.  Items are partitioned by size.  Each partition has its
own sketch length k: the k smallest shingle hashes of an item always include one that the
document holds too, if the item is contained, so the search over sketches misses nothing.  The
documents it finds are then verified by exact shingle containment.

Everything is DataFrame operations; the sketches are broadcast only while they are few.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgepole.llm.storage import broadcast_if_small
from lodgepole.llm.text import let, windows, words
from lodgepole.operators.lineage import reuse

SHINGLE = 5
THRESHOLD = 0.8
#: Most rows of a broadcast table: sketch hashes, item shingles or documents found.
BROADCAST_ROWS = 1_000_000


def shingle_hashes(text: Column, shingle: int = SHINGLE, shorter: Iterable[int] = ()) -> Column:
    """Distinct hashes of the word shingles of a text in lower case; a shorter text is one shingle.

    Runs of the `shorter` lengths are added; they hash like a text of those words alone.
    """
    return F.array_distinct(let(words(F.lower(text)), lambda w: F.concat(*[windows(w, n) for n in (shingle, *shorter)])))


def short_lengths(items: DataFrame, shingle: int) -> list[int]:
    """The numbers of words, below a shingle's, that texts of `items` have."""
    sizes = items.select(F.size(words(F.col("text"))).alias("size")).where(F.col("size").between(1, shingle - 1))
    return sorted(row.size for row in sizes.distinct().collect())


def sketches(items: DataFrame, threshold: float) -> DataFrame:
    """The sketch hashes (`hash`) of items (`item_id`, `hashes`), by size partition.

    A partition holds the items whose sizes share the power of two.  The sketch length fits its
    largest item: if n hashes may miss n - ceil(threshold * n), one more must meet the document.
    """
    sized = items.where(F.size("hashes") > 0).withColumn("partition", F.floor(F.log2(F.size("hashes"))))
    longest = F.max(F.size("hashes"))
    lengths = sized.groupBy("partition").agg((longest - F.ceil(longest * threshold) + 1).cast("int").alias("k"))
    return sized.join(lengths, "partition").select("item_id", F.explode(F.slice(F.sort_array("hashes"), F.lit(1), F.col("k"))).alias("hash"))


def contained_items(
    docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, shingle: int = SHINGLE
) -> DataFrame:
    """Pairs of `doc_id` and `item_id` with the item's `containment` in the document.

    Of each pair, `n_shingles` are the item's distinct shingles and `n_found` those the document
    holds.  Items without words match nothing, as do NULL and empty documents; repeated item ids
    count as one item with the shingles of all its rows.
    """
    items = benchmark.select("item_id", shingle_hashes(F.col("text"), shingle).alias("hashes"))
    items = reuse(items.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("hashes"))).alias("hashes")))
    sketch = broadcast_if_small(reuse(sketches(items, threshold)), BROADCAST_ROWS)

    shorter = short_lengths(benchmark, shingle)
    hashed = docs.select("doc_id", F.explode(shingle_hashes(F.col("text"), shingle, shorter)).alias("hash"))
    found = reuse(hashed.join(sketch, "hash").select("doc_id", "item_id").distinct())

    # Exact containment, for the found documents only: their text is read again.
    some = broadcast_if_small(reuse(found.select("doc_id").distinct()), BROADCAST_ROWS)
    texts = docs.select("doc_id", "text").join(some, "doc_id", "left_semi")
    shingles = items.select("item_id", F.size("hashes").alias("n_shingles"), F.explode("hashes").alias("hash"))
    held = texts.select("doc_id", F.explode(shingle_hashes(F.col("text"), shingle, shorter)).alias("hash"))
    return (
        held.join(broadcast_if_small(reuse(shingles), BROADCAST_ROWS), "hash")
        .groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.count("*").alias("n_found"))
        .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
        .where(F.col("containment") >= threshold)
        .select("doc_id", "item_id", "containment", "n_found", F.col("n_shingles").cast("long").alias("n_shingles"))
    )


def decontaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    tainted = reuse(contained_items(docs, benchmark, threshold).select("doc_id").distinct())
    return docs.join(broadcast_if_small(tainted, BROADCAST_ROWS), "doc_id", "left_anti").select(*docs.columns)
