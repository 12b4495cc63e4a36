"""Corpus operators against brute force on small tables made up for the tests.

The texts include NULL, empty, very long and repeated ones, and columns whose names clash with
those the operators use themselves.
"""

from __future__ import annotations

import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lodgepole.llm import (
    decontamination,
    license_scan,
    pii,
    quality_rules,
    sharding,
    simhash,
    storage,
    subword_lattice,
    substring_dedup,
    token_files,
    url_filter,
)

PROSE = " ".join(f"word{i * 37 % 101}x{i}" for i in range(60))
TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    PROSE,
    PROSE,
    PROSE.upper(),
    PROSE + " tail",
    "intro words " + PROSE + "\n\nmore\r\n text  here",
    "again and again it goes " * 12,
    "Größe 日本語 ☃ 𝄞 " * 5,
    "### $$$ *** " * 30,
    " ".join(f"long{i % 7919}" for i in range(30_000)),
    "see <|endoftext|> here",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, f"s{i}", 7, 1.5) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, size int, component double").repartition(3)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def split(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def test_quality_counts_and_verdict(docs):
    found = by_id(quality_rules.quality_report(docs))
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words, row = split(text), found[i * 3]
        seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if seen[tuple(words[k : k + 8])] > 1 for j in range(8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)
    assert found[4 * 3].kept and not found[11 * 3].kept


def test_upper_case_counts_letters_of_all_scripts(spark):
    russian = " ".join(f"слово{i} и" for i in range(30))
    texts = [f"{russian} NATO", russian.upper(), f"{PROSE} NATO", PROSE.upper()]
    rows = by_id(quality_rules.quality_report(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    assert [rows[i].rejected_by for i in range(4)] == [None, "upper_case", None, "upper_case"]


def test_cascade_verdict_does_not_depend_on_the_order(docs):
    rules = quality_rules.text_rules(F.col("text"))
    verdicts = [by_id(quality_rules.cascade(docs, some)) for some in (rules, rules[::-1])]
    assert [{i for i, r in v.items() if r.rejected_by} for v in verdicts][0] == {i for i, r in verdicts[1].items() if r.rejected_by}
    assert quality_rules.cascade(docs.limit(0), rules).count() == 0


def test_shards_are_even_and_few_slots_move(spark, docs):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 97).cast("int")).alias("text"))
    folder = storage.run_folder(spark, "maps")
    rows = sharding.shard_documents(many, 8, folder).toPandas()
    loads = rows.groupby("shard")["size"].sum()
    assert len(loads) == 8 and loads.max() - loads.min() <= 97
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in rows.groupby("shard"))
    grown = sharding.shard_documents(many, 9, folder).toPandas().merge(rows, on="doc_id")
    assert (grown.shard_x != grown.shard_y).mean() < 0.3
    assert sharding.load_map(spark, folder).version == grown.map_version_x.max()
    assert sharding.shard_documents(docs.limit(0), 4, storage.run_folder(spark, "maps")).count() == 0


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    index = token_files.write_token_files(docs, file, storage.run_folder(spark, "ids"), 2, length=64)
    found, start = by_id(token_files.checksums(index)), 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        row = found[i * 3]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    stored = token_files.read_sequences(spark, index)
    assert stored.select(F.explode("mask").alias("m")).where("m").count() == start
    assert {len(row.ids) for row in stored.collect()} == {64}


def test_word_memo_equals_the_tokenizer_on_any_white_space():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, memo = Tokenizer.from_file(file), token_files.WordMemo(file)
    texts = [" a\tb", "name\tage\n\n\nann\t7", "a  b\tc", "a b\nc", " a", "a ", "a\u00a0b  c", "", " "]
    found = [np.frombuffer(ids, memo.dtype).tolist() for ids in memo.encode(texts)]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_word_memo_equals_the_tokenizer_on_mixed_characters(tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file) as source:
        rules = json.load(source)
    rules["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(rules))
    # Made up: characters whose order decides where tokens begin.
    some = [*" \n\t\r\v\f\0\x1c\x85\u00a0\u2003\u2028\u3000aB1.'é日。“", "  ", "'s", "it", "\u0301", "<|endoftext|>"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(some, k=draw.randrange(12))) for _ in range(5000)]
    for path in (file, str(tmp_path / "prefixed.json")):
        tokenizer, memo = Tokenizer.from_file(path), token_files.WordMemo(path)
        for k in range(0, len(texts), 500):
            found = [np.frombuffer(ids, memo.dtype).tolist() for ids in memo.encode(texts[k : k + 500])]
            assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts[k : k + 500]]


def test_known_words_are_not_encoded_again():
    memo = token_files.WordMemo(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    memo.encode(["One two three, four.\n\nOne"])
    memo.tokenizer = None
    assert len(memo.encode(["One four, two.\n\nOne three two", "One two"])) == 2


def test_near_duplicates_equal_all_pairs(docs):
    found = by_id(simhash.near_duplicates(docs))
    prints = []
    for text in TEXTS:
        words = split("".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)))
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert [found[i * 3].fingerprint for i in range(len(TEXTS))] == [f"{x:016x}" for x in prints]
    assert [found[i * 3].component_id for i in range(len(TEXTS))] == [g * 3 for g in group]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_few_fingerprints_of_equal_bit_count_are_linked():
    for n in (2, 18):
        apart = [0b1111111 << 3 * i for i in range(2, n)]
        bits = np.array([*apart, 0b01 << 62, 0b10 << 62], "<u8")
        roots = simhash.spanning_links(bits, None, 2)
        assert roots[-1] == roots[-2]


def test_repeated_passages_equal_brute_force(docs):
    found, seen = by_id(substring_dedup.without_repeats(docs)), set()
    for i, text in enumerate(TEXTS):
        words, gone = split(text), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        assert found[i * 3].text == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i * 3].n_words, found[i * 3].n_removed) == (len(words), len(gone))


def test_license_notices(spark):
    texts = [None, "Prose.\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.", "the mit  LICENSE and mit-license", "a license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = by_id(license_scan.scan_licenses(docs))
    assert [found[i].labels for i in range(5)] == ["", "mit", "cc-by-nc", "mit", ""]
    assert (found[3].n_base, found[3].first_word, found[3].last_word, found[3].n_words) == (2, 1, 4, 6)
    assert found[2].base_labels == "" and found[2].score == 1.0 and found[4].score == 0.0


def test_license_notices_across_lines_and_near_equal_ones(spark):
    texts = [
        " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        "GNU General Public License",
        "under the GNU Affero\nGeneral Public License",
        "Licensed under the Creative Commons licence:\nCC BY-SA 4.0",
        "Released under the BSD License",
    ]
    found = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    assert [found[i].labels for i in range(5)] == ["bsd", "gpl", "agpl,gpl", "cc-by-sa", ""]
    assert found[0].score == 1.0


def test_prose_with_the_words_of_a_notice_is_none(spark):
    texts = ["Researchers at MIT released the data under a license of their own", "Released, in 2020, under the MIT open license"]
    found = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    assert [found[i].labels for i in range(2)] == ["", "mit"]


def longest_in_order(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
    return row[-1]


def test_notices_equal_a_comparison_of_every_block(spark):
    """Templates with words swapped, lost and put in, between other words."""
    rng = np.random.default_rng(5)
    split = re.compile(license_scan.SEPARATORS).split
    templates = [(label, [w for w in split(text.lower()) if w], telling) for label, text, telling in license_scan.TEMPLATES]
    texts = []
    for _, notice, _ in templates * 8:
        items = [w for w in notice if rng.random() > 0.08]
        for _ in range(rng.integers(0, 3)):
            i, j = rng.integers(0, len(items), 2)
            items[i], items[j] = items[j], items[i]
        for _ in range(rng.integers(0, len(notice))):
            items.insert(rng.integers(0, len(items) + 1), "other")
        texts.append(" ".join(["start"] * rng.integers(0, 30) + items + ["end"] * rng.integers(0, 30)))
    found = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    hits = 0
    for i, text in enumerate(texts):
        items, labels = text.split(), set(filter(None, found[i].base_labels.split(",")))
        for label, notice, telling in templates:
            length = 2 * len(notice)
            for start in range(max(1, len(items) - length + 1)):
                block = items[start : start + length]
                enough = len(set(block) & set(notice)) >= 0.8 * len(set(notice)) and (not telling or telling in block)
                if enough and longest_in_order(block, notice) >= 0.8 * len(notice):
                    labels.add(label)
                    break
        hits += bool(labels)
        assert found[i].labels == ",".join(sorted(labels)), text
    assert 0 < hits < len(texts)


def test_items_below_a_shingle_are_found_as_runs(spark):
    docs = spark.createDataFrame([(1, PROSE + " Blue whale song " + PROSE), (2, "blue song whale"), (3, "whale"), (4, PROSE)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "blue whale song"), (2, "Whale")], "item_id long, text string")
    pairs = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()}
    assert pairs == {(1, 1), (1, 2), (2, 2), (3, 2)}


def test_short_items_inside_long_documents(spark, docs):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    longer = [(1000, TEXTS[-1] + " " + item.title() + " end"), (1001, item[:40]), (1002, None)]
    items = spark.createDataFrame([(1, item), (2, PROSE), (3, ""), (4, None)], "item_id long, text string")
    both = docs.select("doc_id", "text").union(spark.createDataFrame(longer, "doc_id long, text string"))
    pairs = {(r.doc_id, r.item_id) for r in decontamination.contained_items(both, items).collect()}
    assert pairs == {(1000, 1), *((i * 3, 2) for i in (4, 5, 6, 7, 8))}
    assert decontamination.decontaminated(both, items).count() == both.count() - 6


def test_surrogates_are_consistent_and_typed(spark):
    # Invented addresses, numbers and names.
    texts = [
        "Write to ann.lee@mail.example.com or +1 (555) 010-0199; card 4111 1111 1111 1111.",
        'ANN.LEE@mail.example.com, 4111111111111111, host 10.1.2.3, token = "0123456789abcdef0123"',
        "Mrs. Anna Smith met Mr. Smith; г-жа Иванова left. Number 4111111111111112 stays.",
        None,
        "nothing here",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, others string")
    found = by_id(pii.with_surrogates(docs, "test key"))
    assert [found[i].n_replaced for i in range(5)] == [3, 4, 3, 0, 0]
    assert found[3].text is None and found[4].text == texts[4] and found[0].others == "x"
    first, second = ({e[2]: e[3] for e in pii.entities(found[i].text)} for i in (0, 1))
    assert first["email"] == second["email"] and first["card"] == second["card"] != "4111111111111111"
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}; card 4\d{3} \d{4} \d{4} \d{4}\.", found[0].text)
    assert "Smith" not in found[2].text and re.search("г-жа [А-Я][а-я]+ left", found[2].text) and "4111111111111112" in found[2].text


def test_names_are_linked_within_a_document(spark):
    # Invented people.
    texts = [
        "Mrs. Anna Smith spoke. Mrs. Smith and Dr. Smith agreed; later Anna Smith left.",
        "Mr. Jean-Luc Picard, Mr. O'Brien's dog and Mr. John Ronald Reuel Stone.",
    ]
    assert [value for *_, value in pii.entities(texts[0])] == ["f Anna Smith"] * 4
    assert [value for *_, value in pii.entities(texts[1])] == ["m Jean-Luc Picard", "m O'Brien", "m John Ronald Reuel Stone"]
    found = by_id(pii.with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "test key"))
    given, surname = re.match(r"Mrs\. (\w+) (\w+) spoke", found[0].text).groups()
    assert found[0].text == f"Mrs. {given} {surname} spoke. Mrs. {surname} and Dr. {surname} agreed; later {given} {surname} left."
    assert re.fullmatch(r"Mr\. \w+ \w+, Mr\. \w+'s dog and Mr\. \w+ \w+\.", found[1].text)


def test_secrets_of_any_length_case_and_quoting():
    # Invented secrets.
    long = "aB3x" * 75
    texts = [f'token = "{long}"', 'API_KEY = "abcd1234efgh"', "password=correcthorse\nnext line"]
    assert [[value for *_, value in pii.entities(text)] for text in texts] == [[long], ["abcd1234efgh"], ["correcthorse"]]


def test_colliding_surrogates_are_redrawn(spark, monkeypatch):
    monkeypatch.setattr(pii, "surrogate", lambda key, kind, value, attempt=0: "same" if attempt == 0 else f"{value}{attempt}")
    found = spark.createDataFrame([(i, "email", f"u{i}") for i in range(4)], "doc_id long, kind string, value string")
    again = pii.redrawn(found, "k").collect()
    assert {(r.value, r.attempt) for r in again} == {("u1", 1), ("u2", 1), ("u3", 1)}


def test_url_rules(spark):
    urls = ["https://A.Example.org/es/1", "http://x.example.org/en/12?q", "https://b.com/de/1", "https://b.com/fr", None, "no url"]
    urls += [f"https://bad.net/win/{i}" for i in range(40)] + [f"https://good.net/read/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    labelled = pages.where("page_id >= 6").select("url", F.col("url").contains("bad").alias("bad"))
    found = {row.page_id: row for row in url_filter.judge_urls(pages, labelled).collect()}
    assert [found[i].rule for i in range(6)] == ["example.org/es/", "example.org/en/1", "com/de/", None, None, None]
    assert [found[i].verdict for i in range(6)] == ["block", "block", "block", "allow", "allow", "allow"]
    assert found[0].host == "a.example.org" and (found[4].host, found[5].path) == ("", "")
    assert {found[i].verdict for i in range(6, 46)} == {"block"} and {found[i].verdict for i in range(46, 86)} == {"allow"}


def test_support_of_mined_rules_does_not_grow_with_the_table(spark):
    good = spark.range(40_000).select(F.concat(F.lit("https://good"), F.col("id") % 5000, F.lit(".net/read")).alias("url"), F.lit(False).alias("bad"))
    bad = spark.range(30).select(F.concat(F.lit("https://bad.net/read/"), "id").alias("url"), F.lit(True).alias("bad"))
    rules = {tuple(sorted(r.tokens)): r.confidence for r in url_filter.mine_rules(good.union(bad)).collect()}
    assert rules[("host:bad",)] == 1.0 and ("host:net",) not in rules
    assert url_filter.mine_rules(bad.limit(24)).count() == url_filter.mine_rules(bad.limit(0)).count() == 0


def test_long_urls_shared_by_many_bad_pages(spark):
    """24 query names on the same 25 bad pages are one token, not millions of combinations."""
    url = "https://bad.net/?" + "&".join(f"name{chr(97 + i)}=1" for i in range(24))
    labelled = spark.createDataFrame([(url, True)] * 25 + [("https://fine.net/?namea=1", False)] * 20 + [(None, False), (url, None)], "url string, bad boolean")
    (rule,) = url_filter.mine_rules(labelled).collect()
    assert rule.confidence == 1.0 and len(rule.tokens) == 1 and rule.tokens != ["query:namea"]
    pages = spark.createDataFrame([(1, url), (2, "https://fine.net/?namea=1")], "page_id int, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages, labelled).collect()} == {1: "block", 2: "allow"}
    assert url_filter.judge_urls(pages.limit(0), labelled.limit(0)).count() == 0


def test_subword_ids_equal_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    odd = ["      if x[10]:\n    return 'ab²...'", "▁a▁▁b \u2581", "», «da» 。」 don't", "aaaaaaaa ((((((( ======= 1,024.50", "\t\x00\r\n\n", "Ünïcödé naïve", "x" * 70 + "      y"]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, text) for i, text in enumerate(odd)], "doc_id long, text string"))
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    encoded = subword_lattice.encode(docs, file)
    found = by_id(encoded)
    texts = {i * 3: text or "" for i, text in enumerate(TEXTS)} | {1000 + i: text for i, text in enumerate(odd)}
    assert {i: list(row.ids) for i, row in found.items()} == {i: model.encode(text) for i, text in texts.items()}
    back = by_id(subword_lattice.decode(encoded, file))
    assert {i: row.text for i, row in back.items()} == {i: text.replace("▁", " ") for i, text in texts.items()}
    assert subword_lattice.encode(docs.limit(0), file).count() == 0


def test_subword_encoding_shuffles_neither_texts_nor_words(spark, docs):
    encoded = subword_lattice.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    steps = encoded._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in steps and "Exchange" not in steps.split("MapInArrow")[0]
    assert encoded.count() == docs.count()


def test_there_are_always_enough_surrogates(spark):
    # Made up: more addresses, numbers and surnames than surrogates of the first length.
    texts = [f"write to a@b.{x}{y}" for x in "abcdefg" for y in "uvwxyz"]
    texts += ["password: ********", "password: --------!", *(f"call +1 23 {i:02d}" for i in range(0, 100, 2))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(pii.with_surrogates(docs, "test key"))
    assert all(found[i].n_replaced == 1 and found[i].text != text for i, text in enumerate(texts))
    assert len({row.text for row in found.values()}) == len(texts)


def test_ordinary_words_after_a_colon_stay():
    texts = ["Turkey: Istanbul is large", "The key: understanding people", "my monkey: wonderful123", "secret: everything counts"]
    assert [list(pii.entities(text)) for text in texts] == [[]] * 4
    # Made up, as are all credentials here.
    secrets = ["api_key: abcdefgh12", "apikey=abcdefghij", "accessKey: abcd-efgh-1", "KEY = 'abcdefgh'", "password: hunterhunter"]
    assert [value for text in secrets for *_, value in pii.entities(text)] == [
        "abcdefgh12", "abcdefghij", "abcd-efgh-1", "abcdefgh", "hunterhunter",
    ]
