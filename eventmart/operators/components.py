"""Connected components of a link table, by alternating large-star and small-star steps.

Each step replaces a node's links with links to the smallest node it can see, so the links
shrink to one star per component in a logarithmic number of steps. Every step is a grouped
minimum (combined before the shuffle) and a join that adaptive execution can split, so a
node with very many links is not one task's work. Steps are staged in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.plans.storage import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back, so that lost executors cost no recomputation."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Small-star: a node and its smaller neighbours all link to the smallest of them."""
    low = links.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = links.where("low IS NOT NULL").join(low, "high").where("low > smallest").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    return moved.union(low.select("high", F.col("smallest").alias("low"))).distinct()


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Large-star: a node's larger neighbours link to the smallest node it can see."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    low = both.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
    moved = both.where("other > node").join(low, "node")
    return moved.select(F.col("other").alias("high"), F.col("smallest").alias("low")).distinct()


def _digest(links: DataFrame):
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of one type, undirected).

    The component is its smallest node. Links to itself and NULL ends are ignored; an empty
    table gives an empty result.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = staged(links.distinct(), "links")
    before = _digest(links)
    while before[0]:
        links = staged(_toward_smallest(_larger_to_smallest(links)), "links")
        after = _digest(links)
        if after == before:
            break
        before = after
    members = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(links.select("low", "low").distinct())
