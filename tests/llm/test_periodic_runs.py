"""Periodic runs against a scan of every lag, on small texts made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgepole.llm import periodic_runs


def every_lag(words: list, min_length: int = 12) -> list[tuple]:
    """Runs by comparing all words at all lags; the first lag that gives a stretch is its period."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > start and end - start + lag >= max(min_length, 2 * lag):
                found.setdefault((start, end - start + lag), lag)
            start = end + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def collapsed(words: list, runs: list[tuple]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


piece = st.tuples(st.lists(st.integers(0, 4), min_size=1, max_size=9), st.integers(1, 7)).map(lambda x: x[0] * x[1])
text = st.lists(piece, max_size=5).map(lambda pieces: [w for p in pieces for w in p])


@settings(max_examples=300, deadline=None)
@given(st.lists(text, min_size=1, max_size=4))
def test_runs_equal_a_scan_of_every_lag(texts):
    codes = np.array([w for t in texts for w in t], np.int64)
    docs = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    want, offset = [], 0
    for words in texts:
        want += [(start + offset, length, period) for start, length, period in every_lag(words)]
        offset += len(words)
    assert [tuple(map(int, run)) for run in periodic_runs.find_runs(codes, docs)] == want


TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "a " * 11,
    "a " * 12,
    "intro x\ty\nz " + "x y z " * 7 + "outro",
    "a a b " * 5 + "a b " * 9,
    "Größe ☃ 日本 𝄞 " * 6,
    " ".join(f"w{i * i % 101}" for i in range(404)),
    " ".join(f"v{i}" for i in range(500)),
]


def test_report_of_odd_texts(spark):
    rows = [(i, t, "mine", 5) for i, t in enumerate(TEXTS + TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string, n_words int").repartition(3)
    found = {row.doc_id: row for row in periodic_runs.run_report(docs).collect()}
    assert len(found) == len(rows)
    for i, source, *_ in rows:
        words = [w.decode() for w in (source or "").encode().split()]
        runs, row = every_lag(words), found[i]
        assert (row.n_words, row.n_runs) == (len(words), len(runs))
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()


def test_very_long_text_and_empty_table(spark):
    loop = [f"w{i * i % 9973}" for i in range(50_000)]
    docs = spark.createDataFrame([(1, " ".join(["start", *loop, *loop, *loop[:100], "end"]))], "doc_id long, text string")
    row = periodic_runs.collapse_runs(docs).first()
    assert max(row.runs, key=lambda run: run.length).length >= 100_100
    assert len(row.collapsed.split()) < row.n_words / 2 + 1
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
