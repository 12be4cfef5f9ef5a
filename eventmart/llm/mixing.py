"""Mix sources of documents to target shares by systematic sampling.

A source's target is a number of words; its documents each have the same expected number of
copies, target / source size. Documents are put in order of size within their source, their
expected copies are summed up in that order from one random offset, and a document is emitted
once for each whole number its sum passes. The order keeps the words taken within about one
document of the target, and no document appears more often than its expected copies rounded up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.staging import staged
from eventmart.operators.numbering import number_rows

WORD = r"[^\x20\x09-\x0D]+"
OFFSET_STEPS = 1 << 20


def word_count(text: str) -> Column:
    """Number of words separated by ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: list[int]) -> DataFrame:
    """Weights by turns, in code-point order of ``source`` with NULL last."""
    ranked = number_rows(sources, [F.col("source").asc_nulls_last()], "turn", start=0)
    weights = F.array(*[F.lit(w) for w in cycle])
    return ranked.withColumn("weight", F.get(weights, F.pmod("turn", F.lit(len(cycle))).cast("int"))).drop("turn")


def share_out(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Add ``target``: ``total`` words shared by ``weight``, none above ``most`` times its ``source_size``.

    What is cut off at the limit is shared again among the others by weight, until no target
    is above its limit. Only sums reach the driver. Weights are positive whole numbers.
    """
    limit = F.col("source_size") * F.lit(float(most))
    per_weight, capped = 0.0, -1
    while True:
        full = limit <= F.col("weight") * F.lit(per_weight)
        free, used, n = sources.agg(
            F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, limit)), F.count(F.when(full, 1))
        ).first()
        if n == capped or not free:
            break
        per_weight, capped = (total - (used or 0.0)) / free, n
    return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * F.lit(per_weight)))


def mix_sources(docs: DataFrame, size: Column, cycle: list[int], ratio: float, most: float = 2.0, seed: int = 7) -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_copies`` added to each row.

    ``ratio`` times all words are shared out over the column ``source`` (NULL is a source of
    its own). Rows that are equal in every column share their copies as evenly as possible.
    A source without words has target 0 and no copies. An empty table gives an empty result.
    """
    keyed = docs.withColumns({"mix_row": F.xxhash64(*docs.columns) if docs.columns else F.lit(0), "mix_size": size})
    slim = staged(keyed.select("mix_row", "source", "mix_size"), "mix-sizes")
    per_source = slim.groupBy("source").agg(
        F.sum("mix_size").alias("source_size"), F.count(F.lit(1)).alias("source_rows")
    )
    sources = staged(cyclic_weights(per_source, cycle), "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = share_out(sources, ratio * total, most)

    ranked = number_rows(slim, [F.col("source").asc_nulls_last(), "mix_size", "mix_row"], "rank", start=1)
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    targets = targets.withColumn("first_rank", F.coalesce(F.sum("source_rows").over(before), F.lit(0)))
    targets = targets.withColumnRenamed("source", "mix_source")
    rows = ranked.join(targets, F.col("source").eqNullSafe(F.col("mix_source")))
    copies_each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(OFFSET_STEPS)) / F.lit(float(OFFSET_STEPS))
    place = F.col("rank") - F.col("first_rank")
    passed = F.floor(place * copies_each + offset) - F.floor((place - 1) * copies_each + offset)
    per_row = rows.groupBy("mix_row").agg(
        F.sum(passed).alias("all_copies"),
        F.count(F.lit(1)).alias("equal_rows"),
        F.first("source_size").alias("mix_source_size"),
        F.first("target").alias("mix_target"),
    )
    turn = F.row_number().over(Window.partitionBy("mix_row").orderBy("mix_size"))
    even = F.floor(F.col("all_copies") / F.col("equal_rows"))
    extra = (turn <= F.col("all_copies") % F.col("equal_rows")).cast("long")
    return (
        keyed.join(per_row, "mix_row").withColumn("mix_copies", even + extra).drop("mix_row", "all_copies", "equal_rows")
    )


def repeat_rows(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: each row of ``mix_sources`` as often as its copies."""
    chosen = mixed.where("mix_copies > 0")
    return chosen.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(*columns)
