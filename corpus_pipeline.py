"""Prepare a corpus for training: reject bad documents, remove repeats and benchmark text, mix the sources.

``run(spark, tables_dir)`` applies ``STAGES`` in order to the table of documents. Each stage is a
function of (spark, docs, tables_dir); what it returns is written as Parquet in the session's
shared folder and read again as the next stage's documents. Columns that the stages know
nothing about are carried along unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import contamination, fingerprints, mixing, quality_model, similar_lines
from eventmart.llm.staging import staged

KNOWN = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carrying_other_columns(stage: Stage) -> Stage:
    """``stage`` with all columns but ``KNOWN`` packed into one, so that none can clash with a name it uses."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        known = [c for c in docs.columns if c in KNOWN]
        others = [c for c in docs.columns if c not in KNOWN]
        if not others:
            return stage(spark, docs, tables_dir)
        packed = docs.select(*known, F.struct(*[F.col(f"`{c}`") for c in others]).alias("carried"))
        return stage(spark, packed, tables_dir).select(*[c if c in known else F.col("carried").getField(c).alias(c) for c in docs.columns])

    return run_stage


@carrying_other_columns
def reject_bad_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model finds neither junk nor abusive."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality_model.score_quality(docs, labels).where("reject_chance <= 0.5").select(*docs.columns)


@carrying_other_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has; ``n_chars`` follows the text."""
    cut = similar_lines.remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


@carrying_other_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Every group keeps exactly one row, also if its ids are missing or stand in other groups too.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    groups = fingerprints.near_duplicates(keyed.select(order.alias("doc_id"), "text"), shingle=4, radius=4)
    kept = staged(groups.where("doc_id <=> component_id").select("doc_id.row_key").distinct(), "kept-rows")
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns)


@carrying_other_columns
def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = contamination.find_benchmark_text(docs, benchmark, window=10)
    bad = staged(found.where("contaminated").select("text_key").distinct(), "contaminated-texts")
    return docs.join(bad, F.md5("text") == F.col("text_key"), "left_anti")


@carrying_other_columns
def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks for."""
    mixed = mixing.mix_sources(docs, mixing.word_count("text"), cycle=[3, 1, 2], ratio=1.5, most=2.0)
    return mixing.repeat_rows(mixed, docs.columns)


STAGES = [
    ("quality classifier", reject_bad_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``tables_dir`` after all stages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
