"""Phrases against plain counting of all phrases, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from lodgepole.llm import collocations

TEXTS = [
    ("en", "New York is big. New York\tis old; new york IS new, New\nYork " * 6),
    ("en", "the cat and the dog and the cat and the bird the the the " * 9),
    ("en", "the cat and the dog and the cat and the bird the the the " * 9),
    (None, "São Paulo ☃ 日本 São Paulo! " * 12),
    (None, None),
    ("fr", ""),
    ("fr", " \t\n.,;:!?\r"),
    ("de", "selten"),
    ("long", " ".join(f"w{i * i % 613}" for i in range(60_000))),
]


def plain_phrases(rows, min_count, top, percent) -> dict:
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = {}
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        absorbed = {
            part for p, a in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= percent * f[part]
        }
        rows = []
        for p, a in frequent.items():
            if p not in absorbed:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            found[lang, rank] = (phrase.decode(), -a, left, right, n[lang], -score)
    return found


def test_phrases_equal_plain_counting(spark):
    docs = spark.createDataFrame([(*row, "mine", 3) for row in TEXTS], "lang string, text string, w1 string, n int")
    for min_count, top, percent in ((10, 2000, 50), (2, 5, 90)):
        got = collocations.mine_phrases(docs.repartition(3), min_count, top, percent).collect()
        found = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got}
        assert found == plain_phrases(TEXTS, min_count, top, percent)


def test_scores_are_exact_for_huge_counts(spark):
    a, left, right = 10**14 + 7, 3 * 10**14 + 1, 10**15 - 1
    frame = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert frame.select(collocations.score(frame.a, frame.l, frame.r)).first()[0] == 10**6 * a * a // (left * right)


def test_nothing_frequent(spark):
    docs = spark.createDataFrame(TEXTS, "lang string, text string")
    assert collocations.mine_phrases(docs.limit(0)).count() == 0
    assert collocations.mine_phrases(docs.where("lang = 'de'")).count() == 0


def shuffled_bytes(spark) -> int:
    """Bytes that all stages of the session so far have written for a shuffle."""
    context = spark.sparkContext
    jvm = context._jvm
    quantiles = context._gateway.new_array(jvm.double, 0)
    stages = context._jsc.sc().statusStore().stageList(None, False, False, quantiles, jvm.java.util.ArrayList())
    return sum(stages.apply(i).shuffleWriteBytes() for i in range(stages.size()))


def test_rare_phrases_of_frequent_words_shuffle_less_than_their_text(spark):
    chance = random.Random(5)
    texts = [" ".join(f"w{chance.randrange(3000)}" for _ in range(5000)) for _ in range(80)]
    docs = spark.createDataFrame([("en", text) for text in texts], "lang string, text string").coalesce(2)
    before = shuffled_bytes(spark)
    collocations.mine_phrases(docs).collect()
    assert 0 < shuffled_bytes(spark) - before < sum(map(len, texts))
