"""URL filtering by listed rules and by rules mined from labelled pages.

Listed rules name a host and a path prefix and always win.  For all other URLs, FP-growth mines
combinations of URL tokens that mostly occur on bad pages; a URL that holds all tokens of such a
combination is blocked.  Mined rules are matched through an index from their rarest token.

Tokens found on exactly the same bad pages count as one, named by the one on the fewest pages.
Otherwise every subset of a long URL that many bad pages share would be a combination of its own.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgepole.llm.storage import broadcast_if_small
from lodgepole.operators.lineage import reuse

#: Action, host and path prefix; the longest rule that fits decides.
LISTED = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Bad pages that a mined combination needs.
MIN_PAGES = 25
#: Share of bad pages among those with the combination, and its most tokens.
MIN_CONFIDENCE, MAX_TOKENS = 0.7, 4
#: Most rows of a table of tokens or rules that is sent to all executors.
MAX_BROADCAST = 1_000_000
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = LISTED) -> Column:
    """The longest listed rule that fits a host or its parent domains and a path, as (rule, verdict)."""
    fits = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(action).alias("verdict")),
        )
        for action, name, start in sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    ]
    return F.coalesce(*fits)


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: host labels, path parts and query names, with digits as `0`."""
    parts = F.filter(F.split(path(url), "/"), lambda part: part != "")
    names = F.transform(F.split(F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1), "&"), lambda x: F.split_part(x, F.lit("="), F.lit(1)))
    return F.array_distinct(
        F.concat(
            F.transform(F.filter(F.split(host(url), r"\."), lambda x: x != ""), lambda x: F.concat(F.lit("host:"), x)),
            F.transform(parts, lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"\d+", "0"))),
            F.transform(F.filter(names, lambda x: x != ""), lambda x: F.concat(F.lit("query:"), x)),
        )
    )


def holding(pages: DataFrame, rules: DataFrame, max_rows: int = MAX_BROADCAST) -> DataFrame:
    """Pairs of a page and a rule all of whose `tokens` are in the page's `found`, with both sides' other columns.

    Pages and rules meet at the rule's `rarest` token only, so common tokens make no pairs.
    """
    met = pages.withColumn("rarest", F.explode("found")).join(broadcast_if_small(rules, max_rows), "rarest")
    return met.where(F.size(F.array_except("tokens", "found")) == 0)


def told_apart(judged: DataFrame, min_pages: int) -> DataFrame:
    """`page` and `items` of the bad pages, without rare tokens and with one token for those that always go together.

    Sets of pages are compared by their size and two hashes over them.
    """
    page = F.when(F.col("bad"), F.col("page"))
    tokens = judged.select("bad", "page", F.explode("found").alias("token")).groupBy("token").agg(
        F.count("*").alias("pages"),
        F.struct(F.count(page).alias("n"), F.bit_xor(F.when(F.col("bad"), F.xxhash64("page"))), F.bit_xor(F.when(F.col("bad"), F.xxhash64("page", F.lit(1))))).alias("where"),
    )
    kept = reuse(tokens.where(F.col("where.n") >= min_pages).groupBy("where").agg(F.min_by("token", F.struct("pages", "token")).alias("token")).select("token"))
    found = judged.where("bad").select("page", F.explode("found").alias("token"))
    return found.join(broadcast_if_small(kept, MAX_BROADCAST), "token").groupBy("page").agg(F.collect_list("token").alias("items"))


def mine_rules(
    labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """`rule_id`, `tokens`, their `rarest` one and `confidence` of token combinations that mark bad pages.

    `labelled` holds `url` and the boolean `bad`; rows with a NULL label are left out.  A
    combination needs `min_pages` bad pages, however many pages there are.  Combinations are mined
    from the bad pages; all labelled pages count for their confidence.
    """
    judged = reuse(labelled.where("bad is not null").select("bad", url_tokens(F.col("url")).alias("found"), F.monotonically_increasing_id().alias("page")))
    bad = reuse(told_apart(judged, min_pages).select("items"))
    # Half a page less, as the share is multiplied by the number of pages and rounded up again.
    support = min(1.0, (min_pages - 0.5) / max(bad.count(), 1))
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(bad).freqItemsets.where((F.col("freq") >= min_pages) & (F.size("items") <= max_tokens))
    sets = reuse(sets.select(F.monotonically_increasing_id().alias("rule_id"), F.col("items").alias("tokens"), "freq"))

    each = sets.select("rule_id", F.explode("tokens").alias("token"))
    ruling = broadcast_if_small(reuse(each.select("token").distinct()), MAX_BROADCAST)
    counts = judged.select(F.explode("found").alias("token")).join(ruling, "token").groupBy("token").count()
    rarest = each.join(counts, "token").groupBy("rule_id").agg(F.min_by("token", F.struct("count", "token")).alias("rarest"))
    sets = reuse(sets.join(rarest, "rule_id"))
    good = holding(judged.where("not bad"), sets).groupBy("rule_id").agg(F.count("*").alias("good"))
    confidence = F.col("freq") / (F.col("freq") + F.coalesce("good", F.lit(0)))
    return sets.join(good, "rule_id", "left").select("rule_id", "tokens", "rarest", confidence.alias("confidence")).where(F.col("confidence") >= min_confidence)


def mined_matches(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """`page_id` of the pages whose URL holds all tokens of a rule, with the best `confidence`."""
    tokens = pages.select("page_id", url_tokens(F.col("url")).alias("found"))
    return holding(tokens, rules).groupBy("page_id").agg(F.max("confidence").alias("confidence"))


def judge_urls(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per page: `page_id`, `host`, `path`, the listed `rule` if one fits, and the `verdict`.

    Pages without a fitting listed rule are blocked if a mined rule fits, else allowed.  NULL
    URLs and URLs without `://` have an empty host and path and are allowed.
    """
    matches = mined_matches(pages, reuse(mine_rules(labelled)))
    parsed = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    return (
        parsed.withColumn("listed", listed_rule(F.col("host"), F.col("path")))
        .join(matches, "page_id", "left")
        .select(
            *("page_id", "host", "path", "listed.rule"),
            F.coalesce("listed.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
            F.col("confidence").alias("mined_confidence"),
        )
    )
