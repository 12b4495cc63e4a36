"""Mixing sources to target weights by Pareto order sampling.

Every source has a number of words that the mix shall take from it, up to a fixed number of times
its own size.  A document's expected number of copies follows from that target and from how much
it is preferred within its source.  The whole part of that number is certain.  The rest is the
chance of one more copy: documents are ranked by their random odds divided by the odds of that
chance, and the first ones are taken until the words are reached.

No task ever sorts a source.  Ranks fall into a fixed number of bins, and only the bins' sizes
are looked at to find where each size class of a source is cut; long documents are settled first
and shorter ones make up for the remainder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgepole.llm.storage import broadcast_if_small
from lodgepole.llm.text import let, words
from lodgepole.operators.lineage import reuse

#: No document occurs more often in the mix.
MAX_COPIES = 2
#: Bins of the sampling ranks within one size class of a source.
RANK_BINS = 4096
#: Levels of preference among the documents of one source.
LEVELS = 16
#: Broadcast tables have at most this many narrow rows; larger ones are joined by shuffling.
BROADCAST_ROWS = 200_000


def capped_shares(parts: DataFrame, weight: str, cap: str, total: Column, group: Sequence[str] = ()) -> DataFrame:
    """`parts` with `share`: `total` dealt within each group by `weight`, no share above `cap`.

    What a capped row leaves goes to the others by weight, until none is above its cap.  In order
    of cap per weight, the capped rows come first, and the share per weight of the others is the
    highest that any row would get if just the rows before it were capped.
    """
    order = Window.partitionBy(*group).orderBy(F.col(cap) / F.col(weight), weight)
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("level").over(Window.partitionBy(*group))
    return (
        parts.withColumn("level", (total - before) / rest)
        .withColumn("share", F.least(F.col(cap).cast("double"), F.col(weight) * level))
        .drop("level")
    )


def source_targets(sized: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Target words of every source of a table with `source` and `size`.

    Sources in order of their names, NULL last, take the `weights` in turn.  The mix has `share`
    times the words of all sources.  The result has `source`, `source_no`, `source_size` and
    `target`, one row per source; it alone is handled in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = reuse(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    mix_size = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    nth = F.row_number().over(by_name)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (
        sources.withColumn("mix_size", mix_size)
        .withColumn("source_no", nth)
        .withColumn("source_weight", F.get(turn, (F.col("source_no") - 1) % len(weights)))
        .withColumn("most", F.col("source_size") * MAX_COPIES)
    )
    shared = capped_shares(weighed, "source_weight", "most", F.col("mix_size"))
    return shared.select("source", "source_no", "source_size", F.col("share").alias("target"))


def expected_copies(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Expected copies of the documents of each `source_no` and `preference` level, as `copies`.

    They are proportional to the level, but for the highest possible number, and such that the
    expected words of a source are its target.
    """
    levels = sized.where("size > 0").groupBy("source_no", "preference").agg(F.sum("size").alias("level_size"))
    weighed = levels.join(targets.select("source_no", "target"), "source_no").select(
        "*",
        (F.col("level_size") * F.col("preference")).alias("level_weight"),
        (F.col("level_size") * MAX_COPIES).alias("most"),
    )
    shared = capped_shares(weighed, "level_weight", "most", F.col("target"), ["source_no"])
    return shared.select("source_no", "preference", (F.col("share") / F.col("level_size")).alias("copies"))


def rank_bin(key: Column, chance: Column, seed: int) -> Column:
    """Bin of the Pareto rank: random odds, fixed by key and seed, over the odds of `chance`."""
    random = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(2**52)) + F.lit(0.5)) / F.lit(2.0**52)
    rank = random / (1 - random) * (1 - chance) / chance
    return F.least((rank / (1 + rank) * RANK_BINS).cast("int"), F.lit(RANK_BINS - 1))


def last_bins(dealt: DataFrame) -> DataFrame:
    """The last bin taken of every `source_no` and `size_class`, as `last_bin`; -1 for none.

    A class needs the words its chances expect plus what longer classes left open.  Its bins are
    taken in order while that brings the words closer to the need.
    """
    bins = dealt.where("chance > 0").groupBy("source_no", "size_class", "bin").agg(
        F.sum("size").alias("n"), F.sum(F.col("size") * F.col("chance")).alias("need")
    )
    classes = bins.groupBy("source_no", "size_class").agg(
        F.sum("need").alias("need"), F.sort_array(F.collect_list(F.struct("bin", "n"))).alias("bins")
    )
    longest_first = F.struct((-F.col("size_class")).alias("order"), "size_class", "need", "bins")
    sources = classes.groupBy("source_no").agg(F.sort_array(F.collect_list(longest_first)).alias("classes"))

    def take(state: Column, some: Column) -> Column:
        fits = state["open"] & (2 * state["left"] >= some["n"])
        return F.struct(
            F.when(fits, state["left"] - some["n"]).otherwise(state["left"]).alias("left"),
            F.when(fits, some["bin"]).otherwise(state["last_bin"]).alias("last_bin"),
            fits.alias("open"),
        )

    def settle(state: Column, one: Column) -> Column:
        start = F.struct(
            (state["left"] + one["need"]).alias("left"), F.lit(-1).alias("last_bin"), F.lit(True).alias("open")
        )
        return let(
            F.aggregate(one["bins"], start, take),
            lambda end: F.struct(
                end["left"].alias("left"),
                F.concat(
                    state["cuts"],
                    F.array(F.struct(one["size_class"].alias("size_class"), end["last_bin"].alias("last_bin"))),
                ).alias("cuts"),
            ),
        )

    none = F.array().cast("array<struct<size_class:int,last_bin:int>>")
    folded = F.aggregate("classes", F.struct(F.lit(0.0).alias("left"), none.alias("cuts")), settle)
    return sources.select("source_no", F.inline(folded["cuts"]))


def sample_copies(sized: DataFrame, targets: DataFrame, seed: int = 11) -> DataFrame:
    """`sized` with `copies`, how often each document occurs in the mix.

    `sized` has `doc_id`, `source_no`, `size` (words) and `preference` (a whole number above 0),
    `targets` has the words to take per `source_no`.  Copies depend on ids, sizes and seed only,
    so reruns agree.
    """
    expected = broadcast_if_small(reuse(expected_copies(sized, targets)), BROADCAST_ROWS)
    whole = F.floor(F.coalesce("copies", F.lit(0.0)) + 1e-9).cast("int")
    dealt = (
        sized.join(expected, ["source_no", "preference"], "left")
        .withColumn("whole", whole)
        .withColumn("chance", F.greatest(F.coalesce("copies", F.lit(0.0)) - F.col("whole"), F.lit(0.0)))
        .withColumn("chance", F.when(F.col("chance") > 1e-9, F.col("chance")).otherwise(0.0))
        .withColumn("size_class", F.when(F.col("size") > 0, F.floor(F.log2("size"))).otherwise(0).cast("int"))
        .withColumn("bin", F.when(F.col("chance") > 0, rank_bin(F.col("doc_id"), F.col("chance"), seed)))
        .drop("copies")
    )
    cuts = broadcast_if_small(reuse(last_bins(dealt)), BROADCAST_ROWS)
    extra = F.coalesce(F.col("bin") <= F.col("last_bin"), F.lit(False)).cast("int")
    return dealt.join(cuts, ["source_no", "size_class"], "left").select(
        *sized.columns, (F.col("whole") + extra).alias("copies")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """How often every document (`doc_id`, `source`, `text`) occurs in a mix of the sources.

    Within a source, texts of many different words are preferred to repetitive ones.  The result
    has one row per document: `doc_id`, its `size` in words, `source_size`, the source's `target`,
    `copies`, and the words `taken`.  NULL, empty and blank texts have no words and no copies; an
    empty table gives an empty result.  Equal texts are separate documents.  A source's taken
    words miss the target by about half of one of its shortest documents, if it has enough of
    them, or by half of what shares a rank bin.
    """
    split = docs.select("doc_id", "source", words(F.col("text")).alias("items"))
    n = F.size("items")
    variety = F.ceil(LEVELS * F.size(F.array_distinct("items")) / F.greatest(n, F.lit(1))).cast("int")
    sized = reuse(split.select("doc_id", "source", n.cast("long").alias("size"), F.greatest(variety, F.lit(1)).alias("preference")))
    targets = reuse(source_targets(sized.select("source", "size"), weights, share))
    named = broadcast_if_small(targets.withColumnRenamed("source", "name"), BROADCAST_ROWS)
    numbered = sized.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    return sample_copies(numbered, targets).select(
        *("doc_id", "size", "source_size", "target"),
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )


def write_mix(docs: DataFrame, mixed: DataFrame, path: str) -> None:
    """Write the documents of the mix as Parquet, each as often as its `copies` say."""
    chosen = mixed.where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    docs.join(chosen.drop("copy"), "doc_id").select(*docs.columns).write.parquet(path)
