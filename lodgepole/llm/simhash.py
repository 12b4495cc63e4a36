"""Near-duplicate documents by SimHash, compared exactly in tiles.

Equal fingerprints collapse to one.  The distinct ones are grouped by their number of set bits
and cut into tiles; two fingerprints within the radius differ by at most the radius in that
number, so only tile pairs that close are compared, by exclusive-or and bit counts in numpy.
Every tile pair reports a spanning forest of its links, at most one edge per fingerprint, and the
components of all edges are the groups of near-duplicates.

The comparison is exact and therefore grows with the square of the distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepole.llm.components import components
from lodgepole.operators.lineage import reuse

#: Most fingerprints in a tile, on average.
TILE = 65_536
SEED = 42


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles.

    Words are separated by ASCII white space, with A-Z in lower case.  Repeated shingles count
    each time; a text shorter than a shingle is one shingle, and one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    begins = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)][shingle - 1 :] or [len(joined)]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(ends), 65_536):
        some = ends[k : k + 65_536]
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(begins[k:], some, strict=False)], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """`doc_id` and `fingerprint` (the 64 bits as a signed integer) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], "<u8")
            yield pa.record_batch([batch["doc_id"], pa.array(found.view("<i8"))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def find(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while not np.array_equal(above := parent[roots], roots):
        roots = above
    return roots


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair of nodes under their smaller root."""
    while True:
        a, b = find(parent, a), find(parent, b)
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def spanning_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> np.ndarray:
    """The root of every fingerprint of two tiles (or of one, if `right` is None) within `radius` links."""
    bits = left if right is None else np.concatenate([left, right])
    parent, first = np.arange(len(bits)), 0 if right is None else len(left)
    for i in range(0, len(left), 16):
        rows = bits[i : min(i + 16, len(left)), None]
        for j in range(first or i, len(bits), 4096):
            a, b = np.nonzero(np.bitwise_count(rows ^ bits[None, j : j + 4096]) <= radius)
            # Rows of a single tile also meet themselves.
            if len(a) > (len(rows) if right is None and j == i else 0):
                unite(parent, a + i, b + j)
    return find(parent, np.arange(len(bits)))


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """Edges (`a`, `b`) between the nodes of `distinct` (`node`, `fingerprint`) that span all links."""
    counted = distinct.withColumn("ones", F.bit_count("fingerprint").cast("int"))
    sizes = reuse(counted.groupBy("ones").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")))
    tiled = counted.join(F.broadcast(sizes), "ones").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    tiles = sizes.select("ones", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"))
    near = tiles.select(
        *(F.col("ones").alias("ones_a"), F.col("tile").alias("tile_a")),
        F.explode(F.sequence(F.col("ones"), F.col("ones") + radius)).alias("ones"),
    )
    pairs = near.join(tiles, "ones").where("ones > ones_a or tile >= tile_a").withColumn("pair", F.monotonically_increasing_id())
    pairs = reuse(pairs)
    sides = pairs.select("pair", F.col("ones_a").alias("ones"), F.col("tile_a").alias("tile"), F.lit(0).alias("side")).union(
        pairs.where("ones > ones_a or tile > tile_a").select("pair", "ones", "tile", F.lit(1))
    )

    def compare(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        order = np.argsort(side, kind="stable")
        n_left = int((side == 0).sum())
        nodes = table["node"].to_numpy()[order]
        bits = table["fingerprint"].to_numpy()[order].view("<u8")
        alone = not table["two"][0].as_py()
        if not alone and n_left in (0, len(nodes)):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        roots = spanning_links(bits[:n_left], None if alone else bits[n_left:], radius)
        moved = roots != np.arange(len(nodes))
        return pa.table({"a": nodes[moved], "b": nodes[roots[moved]]})

    sides = sides.join(pairs.select("pair", F.expr("ones > ones_a or tile > tile_a").alias("two")), "pair")
    return tiled.join(sides, ["ones", "tile"]).select("pair", "side", "two", "node", "fingerprint").groupBy("pair").applyInArrow(
        compare, "a long, b long"
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: `doc_id`, its `fingerprint` in hex, and `component_id`.

    Documents are linked if their fingerprints differ in at most `radius` bits;
    `component_id` is the smallest `doc_id` reachable over links, the document's own if it has
    none.  NULL, empty and wordless texts have fingerprint zero and are linked like others.
    """
    marked = reuse(fingerprints(docs, shingle))
    distinct = reuse(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = distinct.join(components(links(distinct, radius)), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
