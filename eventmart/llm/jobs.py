"""One job per operator over a folder of tables (documents, benchmark, labels as Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import (
    contamination,
    credentials,
    fingerprints,
    language_model,
    manifest,
    mixing,
    near_copies,
    quality_model,
    quality_rules,
    repeated_bytes,
    repeated_passages,
    similar_lines,
    spelling,
)
from eventmart.llm.staging import staged


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 by turns, takes from every document."""
    docs = _table(spark, tables_dir, "documents")
    sized = staged(docs.select("doc_id", "source", mixing.word_count("text").alias("size")), "document-sizes")
    mixed = mixing.mix_sources(sized, F.col("size"), cycle=[3, 1, 2], ratio=1.5, most=2.0)
    return mixed.select(
        "doc_id",
        "size",
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_copies") * F.col("size")).alias("taken"),
        "source",
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats ten-word passages of the benchmark, and of which items."""
    found = contamination.find_benchmark_text(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window=10
    )
    return found.drop("text_key")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    found = fingerprints.near_duplicates(_table(spark, tables_dir, "documents"), shingle=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier one has, as a digest."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"), window=13)
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and rule verdict for every document, with thresholds per language and source."""
    return quality_rules.apply_quality_rules(_table(spark, tables_dir, "documents"))


def byte_string_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur twice in the corpus, as a digest."""
    cut = repeated_bytes.remove_repeated_bytes(_table(spark, tables_dir, "documents"), length=400)
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and baseline scores of every document; a tenth, chosen by id, is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    scored = language_model.score_texts(docs, training=~held_out, language=F.col("lang"))
    return scored.withColumn("held_out", ~F.col("trained")).drop("trained")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is junk or abusive, and whether it is kept."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    scored = quality_model.score_quality(docs, labels)
    return scored.select("doc_id", "reject_chance", (F.col("reject_chance") <= 0.5).alias("kept"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or nearly."""
    cut = similar_lines.remove_repeated_lines(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "text", "n_lines_removed")


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every possible credential in the documents, with the chance that it is one."""
    return credentials.find_secrets(_table(spark, tables_dir, "documents"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle manifest of the documents, checked against a copy in which every third text lost its capitals."""
    docs = _table(spark, tables_dir, "documents")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", spelling.UPPER, spelling.LOWER)).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select(
        "doc_id",
        F.col("lang").alias("part"),
        manifest.row_hash(*fields, F.col("text")).alias("hash"),
        manifest.row_hash(*fields, altered).alias("presented"),
    )
    built = manifest.build_manifest(rows)
    root = F.lit(built.root)
    return manifest.check_rows(built).select(
        "doc_id",
        F.col("hash").alias("leaf"),
        F.col("part_hash").alias("subroot"),
        root.alias("root"),
        F.sha2("siblings", 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words of the documents with the more frequent spelling that each may stand for.

    One word in 199, chosen by its document and spelling, first loses a letter, so that there
    are slips of the pen to find.
    """
    docs = _table(spark, tables_dir, "documents")
    runs = docs.select("doc_id", F.explode(spelling.letter_runs(F.col("text"))).alias("run")).where(F.length("run") >= 6)
    chance = F.crc32(F.concat_ws(":", "doc_id", "run"))
    at = (chance % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    words = runs.select(F.when(chance % 199 == 0, shorter).otherwise(F.col("run")).alias("word")).where(F.length("word") >= 6)
    return spelling.group_spellings(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n >= 5"), ratio=5)


def near_copy_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and the one of each group to keep."""
    found = near_copies.near_copies(_table(spark, tables_dir, "documents"), length=3, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
