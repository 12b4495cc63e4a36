"""Passages that repeat themselves word for word, such as loops of generated or scraped text.

A run is a stretch of words with a period: words that many places apart are equal.  Every word of
a run occurs in it at least twice, so a word that occurs once in a stretch of text splits it, and
the counts are taken again in each part, until no part can be split.  In ordinary prose nothing is
left by then.  What is left is scanned lag by lag for runs.

Both steps work on numpy arrays that hold the words of many documents at once; a document is
never divided between tasks, and tasks share nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shorter stretches are no runs.
MIN_LENGTH = 12
#: Documents are handled together up to this many characters; a longer one is handled alone.
SLICE_CHARS = 4_000_000

RUNS_TYPE = "array<struct<start:long,length:long,period:long>>"


def surviving_words(codes: np.ndarray, docs: np.ndarray, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions that can belong to a run, and the number of the segment that each is in.

    `codes` are word numbers, `docs` the ascending document numbers beside them.
    """
    kept, segment = np.arange(len(codes)), docs.astype(np.int64)
    n_codes = int(codes.max(initial=0)) + 1
    while len(kept):
        keys = segment * n_codes + codes[kept]
        order = np.argsort(keys, kind="stable")
        same = np.diff(keys[order]) == 0
        frequent = np.empty(len(keys), bool)
        frequent[order] = np.append(same, False) | np.append(False, same)
        starts = np.ones(int(frequent.sum()), bool)
        starts[1:] = (np.diff(kept[frequent]) > 1) | (np.diff(segment[frequent]) > 0)
        parts = np.cumsum(starts) - 1
        long = np.bincount(parts)[parts] >= min_length if len(parts) else parts.astype(bool)
        settled = len(parts) == len(kept) and long.all()
        kept, segment = kept[frequent][long], np.unique(parts[long], return_inverse=True)[1]
        if settled:
            break
    return kept, segment


def block_names(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For k = 0, 1, ...: numbers that are equal where the blocks of 2**k words are, up to `longest` words."""
    names = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
    while 2 ** len(names) <= min(longest, len(codes)):
        half, last = 2 ** (len(names) - 1), names[-1]
        pairs = last[: len(last) - half] * len(codes) + last[half:]
        names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))
    return names


def equal_words(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from `a` and `b` onwards (`step` 1) or just before them (`step` -1)."""
    found = np.zeros(len(a), np.int64)
    for k in range(len(names) - 1, -1, -1):
        size, name = 2**k, names[k]
        x, y = (a + found, b + found) if step > 0 else (a - found - size, b - found - size)
        inside = (x >= 0) & (y < len(name))
        equal = np.zeros(len(a), bool)
        equal[inside] = name[x[inside]] == name[y[inside]]
        found += equal * size
    return found


def scan_lags(codes: np.ndarray, longest: int, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Runs as rows (start, length, period) of `codes`, whose segments have at most `longest` words.

    At lag q, the words that equal the one q places on form a stretch of q or more in any run of
    that period.  It fully covers one of the blocks that start at every multiple of half its
    length, so only those blocks are compared, and the stretch is measured where they agree.
    """
    names = block_names(codes, longest)
    found = [np.empty((0, 3), np.int64)]
    lags = np.arange(1, longest // 2 + 1)
    steps = (np.maximum(lags, min_length - lags) + 1) // 2
    sizes = np.floor(np.log2(steps)).astype(np.int64)
    for k in np.unique(sizes):
        for some in np.array_split(lags[sizes == k], max(1, int((sizes == k).sum()) >> 10)):
            step = steps[some - 1]
            places = np.maximum((len(names[k]) - some + step - 1) // step, 0)
            lag, stride = np.repeat(some, places), np.repeat(step, places)
            start = (np.arange(len(lag)) - np.repeat(np.cumsum(places) - places, places)) * stride
            hit = names[k][start] == names[k][start + lag]
            start, lag = start[hit], lag[hit]
            before = equal_words(names, start, start + lag, -1)
            length = before + equal_words(names, start, start + lag, 1) + lag
            enough = length >= np.maximum(min_length, 2 * lag)
            found.append(np.stack([start - before, length, lag], axis=1)[enough])
    runs = np.concatenate(found)
    # A run is found at every multiple of its period, too; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    return runs[first]


def find_runs(codes: np.ndarray, docs: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """All runs of the documents as rows (start, length, period), by position in `codes`."""
    kept, segment = surviving_words(codes, docs, min_length)
    if not len(kept):
        return np.empty((0, 3), np.int64)
    # One word that occurs nowhere else stands before each segment, so no run leaves its segment.
    places = np.arange(len(kept)) + segment + 1
    spaced = int(codes.max()) + 1 + np.arange(places[-1] + 1)
    spaced[places] = codes[kept]
    runs = scan_lags(spaced, int(np.bincount(segment).max()), min_length)
    runs[:, 0] = kept[np.searchsorted(places, runs[:, 0])]
    return runs


def repeated_words(n_words: int, runs: np.ndarray) -> np.ndarray:
    """Whether each word lies in a run behind its first period."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def collapse_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Word count, runs and collapsed text of every text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    filled = pc.not_equal(split.values, "").to_numpy(zero_copy_only=False)
    docs = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))[filled]
    words = split.values.filter(pa.array(filled))
    runs = find_runs(words.dictionary_encode().indices.to_numpy(), docs)
    firsts = np.searchsorted(docs, np.arange(len(texts) + 1))
    kept = ~repeated_words(len(words), runs)
    ends = np.append(0, np.cumsum(kept))[firsts]
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept))), " ")

    run_docs = docs[runs[:, 0]] if len(runs) else np.empty(0, np.int64)
    rows = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - firsts[run_docs]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"]
    )
    bounds = np.searchsorted(run_docs, np.arange(len(texts) + 1))
    return pa.array(np.diff(firsts)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows), joined


def slices(batch: pa.RecordBatch, chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch (`doc_id`, `text`) with at most `chars` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
    start, total = 0, 0
    for row, size in enumerate(sizes):
        if total and total + size > chars:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if len(sizes):
        yield batch.slice(start)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs, and its text without their repetitions.

    `docs` has `doc_id` and `text`; the result has `doc_id`, `n_words`, `runs` (start, length and
    period in words from 0, by start, then period) and `collapsed`, the words left when each run
    keeps its first period only, joined by one space.  NULL, empty and blank texts have no words
    and an empty collapsed text; an empty table gives an empty result.  Every row is judged on its
    own, repeated ones too.
    """

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = [part["doc_id"], *collapse_texts(part["text"])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    named = docs.select("doc_id", F.col("text").cast("string"))
    return named.mapInArrow(collapse, f"doc_id {kind}, n_words long, runs {RUNS_TYPE}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and checksums of all runs and of the collapsed text."""
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = collapse_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        (-F.col("best.order")).alias("length"),
        F.col("best.period").alias("period"),
        F.floor(-1000 * F.col("best.order") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
