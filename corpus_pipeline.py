"""From raw documents to token ids: five stages over a folder of corpus tables.

    from corpus_pipeline import run
    run(spark, "/data/corpus")

Each stage takes the session, the documents its predecessor kept and the folder, and is stored
as Parquet before the next one reads it.  All stages but the last return documents with the
columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepole.llm import decontamination, pii, queries, quality_rules, simhash, subword_lattice
from lodgepole.llm.storage import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    judged = quality_rules.cascade(docs, quality_rules.text_rules(F.col("text")), column="quality_rule")
    return judged.where("quality_rule is null").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id from every group of near-duplicates."""
    first = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.decontaminated(docs, queries.read(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets and a fresh `n_chars`."""
    replaced = pii.with_surrogates(docs, queries.surrogate_key())
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(*docs.columns)


def encode_subwords(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return subword_lattice.encode(docs, queries.tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("subword encoding", encode_subwords),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return what the last one stored."""
    docs, stored = queries.read(spark, folder, "documents"), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/stage={number}")
        docs = spark.read.parquet(f"{stored}/stage={number}")
    return docs
