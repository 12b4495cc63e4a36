"""Removal of passages that repeat across or within documents.

A Rabin-Karp hash of every window of fixed length is counted in Spark.  Of the windows with equal
words the first in the corpus stays (smallest document, then earliest start); the words of all
others are removed.  Their overlapping windows merge into maximal intervals per document.

Windows travel in buckets of their hash, packed as arrays.  Before the shuffle each block of
documents keeps only the first of its equal windows, so a passage found in a third of all
documents reaches its bucket once per block.  Windows are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepole.llm.storage import broadcast_if_small
from lodgepole.operators.lineage import reuse

WINDOW = 20
#: Bytes of text hashed at a time.
CHUNK = 1_000_000
#: Most documents with repeats whose intervals are broadcast; beyond it texts are joined by shuffle.
BROADCAST_ROWS = 500_000

#: Bases of the rolling hashes over bytes and over words, odd and hence invertible modulo 2**64.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95

#: The windows of one block of documents in one bucket.
BLOCK = pa.schema(
    [
        ("bucket", pa.int32()),
        ("block", pa.int64()),
        ("doc_ids", pa.binary()),
        ("firsts", pa.binary()),
        ("steps", pa.binary()),
        ("hashes", pa.binary()),
        ("repeated", pa.bool_()),
    ]
)
BLOCK_DDL = "bucket int, block long, doc_ids binary, firsts binary, steps binary, hashes binary, repeated boolean"


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def rolling(values: np.ndarray, base: int, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of `values[begin:end]` modulo 2**64, from one running sum."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return (sums[ends] - sums[begins]) * powers(pow(base, -1, 1 << 64), len(values) + 1)[begins]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole hash."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def window_hashes(texts: list[str], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows, the word each starts at, and the first word of every text.

    Words are numbered through all texts.
    """
    word_hashes, counts, some, size = [np.zeros(0, np.uint64)], [], [], 0

    def hash_words() -> None:
        data = np.frombuffer(b" ".join(some), np.uint8)
        spaces = np.flatnonzero(data == 32)
        begins, ends = np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(data)]])
        lengths = (ends - begins).astype(np.uint64)
        word_hashes.append(mixed(rolling(data.astype(np.uint64) + np.uint64(1), BYTE_BASE, begins, ends) + lengths))

    for text in texts:
        words = text.encode().split()
        counts.append(len(words))
        some += words
        size += len(text)
        if size > CHUNK and some:
            hash_words()
            some, size = [], 0
    if some:
        hash_words()
    hashes = np.concatenate(word_hashes)
    firsts = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    sizes = np.maximum(np.array(counts, np.int64) - (window - 1), 0)
    starts = np.arange(sizes.sum()) + np.repeat(firsts[:-1] - (np.cumsum(sizes) - sizes), sizes)
    return mixed(rolling(hashes, WORD_BASE, starts, starts + window)), starts, firsts[:-1]


def pack(numbers: np.ndarray) -> bytes:
    """Ascending numbers as differences, high bytes apart from low ones, which compresses well."""
    return np.diff(numbers, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.int64)


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows that also start earlier in the corpus, packed by block of documents.

    `doc_ids` and `counts` name the documents and how many of the word positions in `starts`
    are theirs.  There is a row for each block and bucket, whatever they hold.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("doc_id")
            hashes, starts, firsts = window_hashes([text or "" for text in batch["text"].to_pylist()], window)
            unique = np.zeros(len(hashes), bool)
            unique[np.unique(hashes, return_index=True)[1]] = True
            common = (batch["doc_id"][0].as_py(), batch["doc_id"].to_numpy().astype("<i8").tobytes(), firsts.astype("<i8").tobytes())
            rows = []
            target = (hashes % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(target, kind="stable")
            edges = np.searchsorted(target[order], np.arange(buckets + 1))
            for bucket in range(buckets):
                inside = order[edges[bucket] : edges[bucket + 1]]
                kept, again = inside[unique[inside]], inside[~unique[inside]]
                if len(kept):
                    rows.append((bucket, *common, pack(starts[kept]), hashes[kept].tobytes(), False))
                if len(again):
                    rows.append((bucket, *common, pack(starts[again]), b"", True))
            for row in rows:
                yield pa.record_batch([pa.array([x], kind) for x, kind in zip(row, BLOCK.types, strict=True)], schema=BLOCK)

    def compare(table: pa.Table) -> pa.Table:
        hashes, origins, owners, places, marked = [], [], [], [], []
        for row in table.to_pylist():
            firsts, at = np.frombuffer(row["firsts"], "<i8"), unpack(row["steps"])
            # Texts without words share their first word number with the next text.
            text = np.searchsorted(firsts, at, side="right") - 1
            entry = np.full(len(at), row["block"]), np.frombuffer(row["doc_ids"], "<i8")[text], at - firsts[text]
            if row["repeated"]:
                marked.append(entry)
            else:
                hashes.append(np.frombuffer(row["hashes"], "<u8"))
                for parts, part in zip((origins, owners, places), entry, strict=True):
                    parts.append(part)
        if hashes:
            found, origin, owner, place = map(np.concatenate, (hashes, origins, owners, places))
            ordered = np.sort(found)
            twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
            if len(twice):
                several = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, found), len(twice) - 1)] == found)
                several = several[np.lexsort((place[several], owner[several], found[several]))]
                later = several[1:][found[several[1:]] == found[several[:-1]]]
                marked.append((origin[later], owner[later], place[later]))
        rows = []
        if marked:
            origin, owner, place = map(np.concatenate, zip(*marked, strict=True))
            order = np.lexsort((place, owner, origin))
            origin, owner, place = origin[order], owner[order], place[order].astype("<i4")
            edges = np.flatnonzero(np.diff(origin, prepend=origin[0] - 1, append=origin[-1] + 1)).tolist() if len(origin) else []
            for a, b in zip(edges, edges[1:], strict=False):
                ids, counts = np.unique(owner[a:b], return_counts=True)
                rows.append((int(origin[a]), ids.tobytes(), counts.astype("<i4").tobytes(), place[a:b].tobytes()))
        columns = zip(*rows, strict=True) if rows else ((), (), (), ())
        types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
        arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
        return pa.table(arrays, names=["block", "doc_ids", "counts", "starts"])

    blocks = docs.select("doc_id", "text").mapInArrow(hash_blocks, BLOCK_DDL)
    return blocks.groupBy("bucket").applyInArrow(
        compare, "block long, doc_ids binary, counts binary, starts binary"
    )


def removal_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """`doc_id` and `spans`, the maximal word intervals [from, to) to remove, of documents with any."""

    def merge(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)

        owner, starts = np.repeat(joined("doc_ids", "<i8"), joined("counts", "<i4")), joined("starts", "<i4")
        order = np.lexsort((starts, owner))
        owner, starts = owner[order], starts[order]
        # An interval ends where the next window starts beyond it or belongs to another document.
        last = np.append((np.diff(starts) > window) | (np.diff(owner) != 0), True)
        first = np.concatenate([[True], last[:-1]])
        spans = np.stack([starts[first], starts[last] + window], axis=1)
        ids, begins = np.unique(owner[first], return_index=True)
        listed = pa.array([part.tolist() for part in np.split(spans, begins[1:])], pa.list_(pa.list_(pa.int32())))
        return pa.table({"doc_id": ids, "spans": listed})

    return repeated_windows(docs, window).groupBy("block").applyInArrow(merge, "doc_id long, spans array<array<int>>")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: `doc_id`, `n_words`, `n_removed` and `text`, the kept words joined by spaces.

    NULL, empty and short texts hold no window and keep all their words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                for begin, end in reversed(spans or []):
                    del words[begin:end]
                removed.append(sizes[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    spans = broadcast_if_small(reuse(removal_spans(docs, window)), BROADCAST_ROWS)
    marked = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return marked.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def removal_report(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """`without_repeats` with the SHA-256 of the kept text in its place."""
    return without_repeats(docs, window).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
