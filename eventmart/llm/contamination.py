"""Find benchmark passages inside documents with a prefix-filtered set join, all in DataFrame operators.

Every benchmark item is cut into windows of consecutive words. A document holds a window only
if it holds every shingle (short run of words) of it, so one shingle is enough to find the
candidates: the one that is rarest in the documents. In one pass over the texts the shingles
that some window has are picked out with a bitmap of fixed size; their counts give the rarity
order, the rarest shingle of each window is joined, positions that would push the window out
of the document are dropped, and what is left is compared word by word.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventmart.llm.staging import staged

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 4
BITMAP_WORDS = 1 << 14


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def folded_words(text: str) -> Column:
    """Words of a text with A-Z lower-cased; NULL has none."""
    ascii_only = ~F.col(text).rlike(r"[^\x00-\x7F]")
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), NOT_WORD), lambda w: w != "")


def _shingle(words: Column, at: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, (at + i).cast("int")) for i in range(length)])


def _positions(words: Column, length: int | Column) -> Column:
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Distinct windows (``window``: their words, ``window_id``) with the items that have them (``item_id``)."""
    items = benchmark.select("item_id", folded_words("text").alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(length))
    starts = items.select("item_id", "words", size.alias("size"), F.explode(_positions(F.col("words"), size)).alias("at"))
    windows = starts.select("item_id", F.slice("words", F.col("at") + 1, F.col("size")).alias("window"))
    return windows.distinct().withColumn("window_id", F.md5(F.array_join("window", " ")))


def _bitmap(hashes: DataFrame) -> Column:
    """Literal array of 64-bit words with a bit set for every hash; its size is fixed."""
    slot = F.shiftright("hash", 6).bitwiseAND(F.lit(BITMAP_WORDS - 1))
    bit = F.expr("shiftleft(1L, CAST(hash & 63 AS INT))")
    filled = dict(map(tuple, hashes.groupBy(slot.alias("slot")).agg(F.bit_or(bit)).collect()))
    return F.from_json(F.lit(json.dumps([filled.get(i, 0) for i in range(BITMAP_WORDS)])), "array<bigint>")


def _listed(bitmap: Column, h: Column) -> Column:
    word = F.get(bitmap, F.shiftright(h, 6).bitwiseAND(F.lit(BITMAP_WORDS - 1)).cast("int"))
    mask = F.get(F.array(*[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)]), h.bitwiseAND(F.lit(63)).cast("int"))
    return word.bitwiseAND(mask) != 0


def _candidates(words: Column, length: int, bitmap: Column, window: int) -> Column:
    """Positions of shingles that some window may have, each with the words around it."""

    def near(hashes: Column) -> Column:
        found = F.filter(_positions(hashes, 1), lambda i: _listed(bitmap, F.get(hashes, i)))

        def around(i: Column) -> Column:
            start = F.greatest(i - (window - length), F.lit(0))
            return F.struct(
                i.alias("at"),
                F.get(hashes, i).alias("hash"),
                start.alias("from"),
                F.slice(words, start + 1, i + window - start).alias("around"),
            )

        return F.transform(found, around)

    return _let(F.transform(_positions(words, length), lambda i: _shingle(words, i, length)), near)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): how many of its words lie in benchmark windows, and whose.

    Returns doc_id, text_key (MD5 of the text), n_words, n_hit, n_items, items_sha256 and
    contaminated. Items shorter than ``window`` words are one window; items without words, and
    NULL texts, match nothing. An item without an id is matched and marks words, but is not
    listed. Repeated rows and repeated ids each get their own row; other columns are ignored.
    """
    shingle = min(SHINGLE, window)
    items = staged(benchmark_windows(benchmark, window), "benchmark-windows")
    windows = items.select("window_id", "window").distinct()
    parts = [
        windows.where(F.least(F.size("window"), F.lit(shingle)) == k)
        .select("window_id", "window", F.explode(_positions(F.col("window"), k)).alias("offset"))
        .withColumn("hash", _shingle(F.col("window"), F.col("offset"), k))
        for k in range(1, shingle + 1)
    ]
    shingles = parts[0]
    for part in parts[1:]:
        shingles = shingles.union(part)
    shingles = staged(shingles, "benchmark-shingles")
    lengths = [
        r[0] for r in shingles.select(F.least(F.size("window"), F.lit(shingle)).alias("k")).distinct().collect()
    ]
    bitmap = _bitmap(shingles.select("hash"))

    def scan(words: Column) -> Column:
        found = [_candidates(words, k, bitmap, window) for k in sorted(lengths)]
        none = F.array().cast("array<struct<at:int,hash:bigint,from:int,around:array<string>>>")
        return F.struct(F.size(words).cast("long").alias("n_words"), (F.concat(*found) if found else none).alias("found"))

    scanned = staged(
        docs.select("doc_id", "text")
        .select("doc_id", F.md5("text").alias("text_key"), _let(folded_words("text"), scan).alias("scan"))
        .select("doc_id", "text_key", "scan.*", F.monotonically_increasing_id().alias("row")),
        "scanned",
    )
    found = scanned.select("row", "n_words", F.inline("found"))
    rarity = found.groupBy("hash").agg(F.count(F.lit(1)).alias("uses"))
    # A window with a shingle that no document has cannot occur: the inner join on its rarest one drops it.
    rarest = (
        shingles.join(rarity, "hash", "left")
        .groupBy("window_id")
        .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "offset", "hash")).alias("rarest"), F.first("window").alias("window"))
        .where("rarest.uses > 0")
        .select("window_id", "window", "rarest.hash", "rarest.offset")
    )
    start = F.col("at") - F.col("offset")
    inside = (start >= F.col("from")) & (start + F.size("window") <= F.col("n_words"))
    same = F.slice("around", F.greatest(start - F.col("from"), F.lit(0)) + 1, F.size("window")) == F.col("window")
    hits = staged(
        found.join(rarest, "hash")
        .where(inside & same)
        .select("row", "window_id", start.alias("start"), (start + F.size("window")).alias("end")),
        "benchmark-hits",
    )
    before = W.partitionBy("row").orderBy("start", "end").rowsBetween(W.unboundedPreceding, -1)
    covered = (
        hits.groupBy("row", "start").agg(F.max("end").alias("end"))
        .withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
        .groupBy("row")
        .agg(F.sum(F.greatest(F.col("end") - F.greatest("start", "reached"), F.lit(0))).alias("n_hit"))
    )
    listed = (
        hits.select("row", "window_id").distinct()
        .join(items.select("window_id", F.col("item_id").cast("string").alias("item")), "window_id")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    items_of = F.coalesce("items", F.array().cast("array<string>"))
    return (
        scanned.select("row", "doc_id", "text_key", "n_words")
        .join(covered, "row", "left")
        .join(listed, "row", "left")
        .select(
            "doc_id",
            "text_key",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(items_of).cast("long").alias("n_items"),
            F.sha2(F.array_join(items_of, ","), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        )
    )
