"""The corpus pipeline on small made-up documents."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_the_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(60)
    assert [len(s) for s in corpus_pipeline.STAGES] == [2] * 5
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).columns == docs.columns
        assert stage(spark, docs.limit(0), odd_dir).count() == 0


def test_each_group_keeps_one_document_whatever_its_id(spark):
    # Made-up texts: two without an id, two that share one, and a copy of each.
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in ("oak", "elm", "ash", "fir")]
    rows = [*zip([None, None, 7, 7], texts), *zip([None, 3, 8, 7], texts)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=lambda r: texts.index(r[1])) == list(zip([None, 3, 7, 7], texts))


@pytest.mark.parametrize("numbered", [True, False], ids=["number ids", "text ids"])
def test_other_columns_pass_through_whatever_their_names(spark, odd_dir, numbered):
    names = ["row_key", "line_row", "reject_chance", "text_key", "mix_target", "mix_row", "carried", "bucket", "Row Key.1"]
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(60)
    docs = docs if numbered else docs.withColumn("doc_id", F.concat(F.lit("a"), "doc_id"))
    docs = docs.select(*[F.concat_ws("-", F.lit(n), "doc_id").alias(n) for n in names], "*")
    for _, stage in corpus_pipeline.STAGES[1:]:
        out = stage(spark, docs, odd_dir)
        assert out.columns == docs.columns
        rows = out.collect()
        assert rows and all(r[n] == f"{n}-{r['doc_id']}" for r in rows for n in names)
