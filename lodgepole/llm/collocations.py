"""Phrases whose words occur together more often than apart.

Phrases come in three streams: words, pairs and triples.  A phrase can only be frequent if its
parts are.  So hashes of pairs are counted where both words are frequent, hashes of triples where
both pairs are, and only phrases with a frequent hash are counted word by word.  They are then merged
with the streams of their parts, once in the order of their first words (prefix order) and once in
the order of their last words (suffix order): sorted streams that advance together give the counts
of both parts, and of longer phrases around them, without a table in memory.

Most of what is counted is rare, so hashes and phrases leave their tasks sorted and compressed, one
row for each part of the range of hashes.  Equal ones meet in the same part, where they are added up.
The number of parts follows the number of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgepole.operators.lineage import reuse

MIN_COUNT = 10
TOP = 2000
#: Texts are counted together up to this many bytes before counts leave the task.
SLICE_BYTES = 16_000_000
#: Bits of the sieve that keeps phrases with a rare part from being counted (16 MB at any size of
#: the corpus).  A phrase that slips through is counted and dropped later, so results stay exact.
SIEVE_BITS = 27
#: Phrases of about this many words of text are added up together.
PART_WORDS = 4_000_000

#: A-Z in lower case, ends of pieces as full stops, tabs as spaces.
LETTERS = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b",;:!?\n\v\f\r" + b"\t", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9 + b" "
)


def coded_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Word numbers of all texts, -1 between two pieces, and the words they stand for."""
    joined = b".".join(texts.to_pylist()).translate(LETTERS).replace(b".", b" . ")
    coded = pc.split_pattern(pa.array([joined], pa.large_binary()), b" ").values.dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy()
    blank, stop = (words.index(pa.scalar(x, words.type)).as_py() for x in (b"", b"."))
    codes = codes[codes != blank]
    # Numbers in the order of the words put counts in prefix order, which also packs them well.
    order = pc.array_sort_indices(words)
    place = np.empty(len(words), np.int32)
    place[order.to_numpy()] = np.arange(len(words), dtype=np.int32)
    return np.where(codes == stop, -1, place[codes]), words.take(order)


def slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive texts of at most `size` bytes together, or a single longer one."""
    start, total = 0, 0
    for row, length in enumerate(pc.binary_length(texts).to_numpy()):
        if total and total + length > size:
            yield texts.slice(start, row - start)
            start, total = row, 0
        total += length
    yield texts.slice(start)


def phrase_hashes(texts_words: tuple[np.ndarray, pa.Array], length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the `length` words from every place on, and whether they lie in one piece."""
    codes, words = texts_words
    hashed = np.array([xxhash.xxh64_intdigest(w, 42) for w in words.to_pylist()], np.uint64)[codes]
    n = max(len(codes) - length + 1, 0)
    found, inside = hashed[:n], codes[:n] >= 0
    for k in range(1, length):
        found = (found << np.uint64(1)) ^ hashed[k : k + n]
        inside = inside & (codes[k : k + n] >= 0)
    return found, inside


def passes(sieve: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    bit = hashed & np.uint64(2**SIEVE_BITS - 1)
    return (sieve[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def find_hashes(texts: pa.Array, length: int, sieve: np.ndarray, most: int) -> np.ndarray:
    """Sorted short hashes of the phrases of `length` words whose two parts, one word shorter, pass the sieve.

    A hash is repeated as often as it occurs, up to `most` times.
    """
    coded = coded_words(texts)
    parts = passes(sieve, phrase_hashes(coded, length - 1)[0])
    hashed, inside = phrase_hashes(coded, length)
    found = np.sort(hashed[inside & parts[:-1] & parts[1:]].astype(np.uint32))
    return np.concatenate([found[:most], found[most:][found[most:] != found[:-most]]])


def part_of(hashed: np.ndarray, parts: int) -> np.ndarray:
    """The part of the range of short hashes, of `parts` equal ones, that each hash lies in."""
    return hashed.astype(np.uint32) // np.uint32(2**32 // parts)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers of 32 bits, compressed with their high bytes apart from the low ones."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(decompressed(data), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def decompressed(data: bytes) -> bytes:
    return pa.input_stream(pa.py_buffer(data), compression="zstd").read()


def count_phrases(
    texts: pa.Array, length: int, sieve: np.ndarray | None = None
) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
    """The words, counts and hashes of all phrases of `length` words that pass the sieve, if there is one."""
    codes, words = coded = coded_words(texts)
    hashed, inside = phrase_hashes(coded, length)
    if sieve is not None:
        inside &= passes(sieve, hashed)
    parts = [codes[k : k + len(inside)][inside].astype(np.int64) for k in range(length)]
    keys = parts[0]
    for part in parts[1:]:
        # Numbers of the phrases so far stay small enough to combine with one more word.
        keys = np.unique(keys, return_inverse=True)[1] * len(words) + part
    _, firsts, counts = np.unique(keys, return_index=True, return_counts=True)
    return [words.take(pa.array(part[firsts])).cast(pa.string()) for part in parts], counts, hashed[inside][firsts]


def count_words(texts: DataFrame) -> DataFrame:
    """`lang`, `w1` and `n`, its occurrences, of a table with `lang` and `text`."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, some in by_language(batches):
            (words,), counts, _ = count_phrases(some, 1)
            yield from rows_of([pa.repeat(lang, len(counts)), words, pa.array(counts, pa.int64())], ["lang", "w1", "n"])

    return texts.mapInArrow(count, "lang string, w1 string, n long").groupBy("lang", "w1").agg(F.sum("n").alias("n"))


def frequent_hashes(texts: DataFrame, length: int, sieve, min_count: int, parts: int) -> DataFrame:
    """`h`, the short hashes of phrases of `length` words that occur often enough in all languages together."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in held_back(batches):
            for some in slices(table["text"].combine_chunks(), SLICE_BYTES):
                found = find_hashes(some, length, sieve.value, min_count)
                ends = np.searchsorted(part_of(found, parts), np.arange(1, parts))
                gaps = [packed(np.diff(hashed, prepend=np.uint32(0))) for hashed in np.split(found, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(gaps)], ["part", "gaps"])

    def often(part: pa.Table) -> pa.Table:
        found = [np.cumsum(unpacked(gaps), dtype=np.uint32) for gaps in part["gaps"].to_pylist()]
        found = np.sort(np.concatenate(found))
        last = found[min_count - 1 :]
        return pa.table({"h": np.unique(last[last == found[: len(last)]]).astype(np.int64)})

    return texts.mapInArrow(find, "part int, gaps binary").groupBy("part").applyInArrow(often, "h long")


def count_frequent(texts: DataFrame, pairs, triples, min_count: int, parts: int) -> DataFrame:
    """`lang`, `w1`, `w2`, `w3` (NULL for pairs) and `n` of all frequent phrases, given their sieves."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, some in by_language(batches):
            for length, sieve in ((2, pairs), (3, triples)):
                words, counts, hashed = count_phrases(some, length, sieve.value)
                part = part_of(hashed, parts)
                order = np.argsort(part, kind="stable")
                ends = np.searchsorted(part[order], np.arange(parts + 1))
                # No word holds a space or a line end.
                phrases = pc.binary_join_element_wise(*words, " ").take(pa.array(order))
                lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), phrases), "\n")
                columns = [
                    pa.array(range(parts), pa.int32()),
                    pa.repeat(lang, parts),
                    pa.array([pa.compress(x.as_buffer(), "zstd", asbytes=True) for x in lines]),
                    pa.array([packed(x) for x in np.split(counts[order].astype(np.uint32), ends[1:-1])]),
                ]
                some_rows = pa.RecordBatch.from_arrays(columns, ["part", "lang", "phrases", "counts"])
                yield some_rows.filter(pa.array(np.diff(ends) > 0))

    def add_up(part: pa.Table) -> pa.Table:
        tables = []
        for row in part.to_pylist():
            phrases = pc.split_pattern(pa.array([decompressed(row["phrases"]).decode()]), "\n").values
            langs = pa.repeat(pa.scalar(row["lang"], pa.string()), len(phrases))
            tables.append(pa.table({"lang": langs, "phrase": phrases, "n": unpacked(row["counts"]).astype(np.int64)}))
        counted = pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
        return counted.filter(pc.field("n_sum") >= min_count).select(["lang", "phrase", "n_sum"])

    counted = texts.mapInArrow(count, "part int, lang string, phrases binary, counts binary")
    counted = counted.groupBy("part").applyInArrow(add_up, "lang string, phrase string, n_sum long")
    words = F.split("phrase", " ")
    return counted.select("lang", *(F.get(words, F.lit(k)).alias(f"w{k + 1}") for k in range(3)), F.col("n_sum").alias("n"))


def rows_of(columns: list[pa.Array], names: list[str], size: int = 100_000) -> Iterator[pa.RecordBatch]:
    """The columns as batches of at most `size` rows."""
    whole = pa.RecordBatch.from_arrays(columns, names)
    for start in range(0, len(whole), size):
        yield whole.slice(start, size)


def by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, pa.Array]]:
    """Slices of texts of one language, and that language."""
    for table in held_back(batches):
        for lang in table["lang"].unique():
            of_lang = table.filter(pc.equal(table["lang"], lang))["text"].combine_chunks()
            for some in slices(of_lang, SLICE_BYTES):
                yield lang, some


def held_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they hold enough text to be worth counting."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SLICE_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def make_sieve(spark: SparkSession, hashed: DataFrame):
    """Broadcast bits that are set for every value of the one column, `h`."""
    bit = F.col("h").bitwiseAND(F.lit(2**SIEVE_BITS - 1))
    words = (
        hashed.select(F.shiftright(bit, 6).alias("place"), F.expr("shiftleft(1L, cast(h & 63 as int))").alias("bit"))
        .groupBy("place")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    sieve = np.zeros(2 ** (SIEVE_BITS - 6), np.uint64)
    sieve[words["place"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast(sieve)


def merged(rows: DataFrame, counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """`rows` with the count `n` of another stream as `name`; both are sorted by the keys and merged."""
    return rows.join(counts.withColumnRenamed("n", name).hint("merge"), ["lang", *keys])


def score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a^2 / (left right)), exact up to counts of 10^15."""
    whole = [x.cast("decimal(16,0)") for x in (a, left, right)]
    top = (whole[0] * whole[0]).cast("decimal(32,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", top.cast("decimal(38,0)"), (whole[1] * whole[2]).cast("decimal(38,0)"))


def mine_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, absorbed_percent: int = 50
) -> DataFrame:
    """The strongest phrases of two and three words of every language.

    `docs` has `lang` and `text`; NULL languages count as `und`, NULL texts as empty.  Texts are
    split at `.,;:!?` and line ends, and phrases stay within such pieces.  A phrase occurs `a`
    times, its first part `l` and its other part `r` times; its score is a million times a^2 / (l r)
    at the cut that gives the lowest.  A pair goes if a frequent triple around it occurs at least
    `absorbed_percent` percent as often.  `rank` orders by score, then `a`, then the phrase.  An
    empty table, or one without frequent phrases, gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    words = reuse(count_words(texts))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    parts = 2 ** max(4, ((words.agg(F.sum("n")).first()[0] or 0) // PART_WORDS).bit_length())
    words = words.where(F.col("n") >= min_count)
    sieve = make_sieve(spark, words.select(F.xxhash64("w1").alias("h")))
    pairs = make_sieve(spark, frequent_hashes(texts, 2, sieve, min_count, parts))
    triples = make_sieve(spark, frequent_hashes(texts, 3, pairs, min_count, parts))
    frequent = reuse(count_frequent(texts, pairs, triples, min_count, parts))
    return ranked_phrases(
        words, frequent.where("w3 is null").drop("w3"), frequent.where("w3 is not null"), totals, top, absorbed_percent
    )


def ranked_phrases(
    words: DataFrame, pairs: DataFrame, triples: DataFrame, totals: DataFrame, top: int, absorbed_percent: int
) -> DataFrame:
    """The result of `mine_phrases` from the streams of frequent words, pairs and triples."""

    def named(stream: DataFrame, *names: str) -> DataFrame:
        return stream.toDF("lang", *names, "n")

    # Prefix order: first parts, and triples that start with the pair.
    longer = triples.groupBy("lang", "w1", "w2").agg(F.max("n").alias("n"))
    pairs_left = merged(pairs.withColumnRenamed("n", "a"), words, ["w1"], "l")
    pairs_left = pairs_left.join(longer.withColumnRenamed("n", "after").hint("merge"), ["lang", "w1", "w2"], "left")
    triples_left = merged(merged(triples.withColumnRenamed("n", "a"), words, ["w1"], "l1"), pairs, ["w1", "w2"], "l2")

    # Suffix order: last parts, and triples that end with the pair.
    around = named(triples.groupBy("lang", "w2", "w3").agg(F.max("n").alias("n")), "w1", "w2")
    pairs_both = merged(pairs_left, named(words, "w2"), ["w2"], "r")
    pairs_both = pairs_both.join(around.withColumnRenamed("n", "before").hint("merge"), ["lang", "w1", "w2"], "left")
    triples_both = merged(
        merged(triples_left, named(words, "w3"), ["w3"], "r2"), named(pairs, "w2", "w3"), ["w2", "w3"], "r1"
    )

    longest = F.coalesce(F.greatest("after", "before"), F.lit(0))
    two = pairs_both.where(100 * longest < absorbed_percent * F.col("a")).select(
        "lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", "l", "r", score(*map(F.col, "alr")).alias("score")
    )
    cuts = [
        F.struct(
            score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"),
            F.lit(k).alias("k"),
            F.col(f"l{k}").alias("l"),
            F.col(f"r{k}").alias("r"),
        )
        for k in (1, 2)
    ]
    three = triples_both.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", F.least(*cuts).alias("cut"))
    found = two.unionByName(three.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )
