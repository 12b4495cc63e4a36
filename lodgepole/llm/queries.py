"""The corpus operators applied to a folder of tables.

Every function takes a session and a folder that holds `documents`, `benchmark`, `pages` and
`labels` as Parquet, runs one operator over the whole table it is meant for, and returns its rows.
Files that an operator leaves behind go to a new folder inside the cluster's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepole.llm import (
    collocations,
    decontamination,
    license_scan,
    mixing,
    pii,
    quality_rules,
    sharding,
    simhash,
    subword_lattice,
    substring_dedup,
    token_files,
    url_filter,
)
from lodgepole.llm.storage import run_folder

N_SHARDS = 16


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    """The secret of the surrogates: PII_KEY, or one that only this run knows."""
    return os.environ.get("PII_KEY") or os.urandom(32).hex()


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and keep/reject verdict of every document."""
    return quality_rules.quality_report(read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with nearly equal bytes per shard."""
    assigned = sharding.shard_documents(read(spark, folder, "documents"), N_SHARDS, run_folder(spark, "slot-maps"))
    return assigned.select(
        *("doc_id", "size", "text_crc32"),
        F.lit("bytes").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        *("virtual_slot", "map_version"),
    )


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the token files."""
    return token_files.encoded_documents(
        read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), run_folder(spark, "token-files")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur earlier in the corpus."""
    return substring_dedup.removal_report(read(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.scan_licenses(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data and secrets replaced."""
    return pii.with_surrogates(read(spark, folder, "documents"), surrogate_key())


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the URL of every page.

    Rules are mined from the pages whose path names a labelled document: bad ones are of low
    quality or toxic.
    """
    pages = read(spark, folder, "pages")
    document = F.regexp_extract(url_filter.path(F.col("url")), r"/(\d+)", 1).try_cast("long")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labelled = pages.select("url", document.alias("doc_id")).join(read(spark, folder, "labels"), "doc_id")
    return url_filter.judge_urls(pages, labelled.select("url", bad.alias("bad")))


def subword_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return subword_lattice.encode(read(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often every document occurs in a mix of the sources by weight."""
    return mixing.mix_sources(read(spark, folder, "documents"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language."""
    return collocations.mine_phrases(read(spark, folder, "documents"))
