"""Remove passages that an earlier document already has, found with a count-min prefilter.

A passage is a window of consecutive words. Grouping all windows would move many times the
input, so a first pass over the texts counts them in a count-min sketch: each task fills its
own sketch of fixed size, and the sketches are merged in small groups. The sketch can only
overestimate, so windows it has seen once are unique and stay where they are; a second pass
sends on the others, and those are grouped exactly. To need fewer cells, the sketch counts one
shorter run per window (the one with the smallest hash, which equal windows share), and so
about a quarter of the positions. ``sketch_bits`` sets the sketch's size: a sketch too small
for its corpus makes the second pass larger, never the result wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.staging import staged
from eventmart.llm.text_blocks import blocks, run_hashes, span_hashes, whole_runs, word_spans

RUN = 8
DEPTH = 2
SLICE_BYTES = 1 << 20
MERGE_AT_ONCE = 16
LAST = (1 << 63) - 1


def _lowest_run(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each run, smallest of them within each window)."""
    length = min(RUN, window)
    runs = run_hashes(words, length)
    n = max(0, len(words) - window + 1)
    low = runs[:n].copy()
    for i in range(1, window - length + 1):
        np.minimum(low, runs[i : i + n], out=low)
    return runs, low


def _cells(values: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (values >> np.uint64(row * 30)) & np.uint64((1 << bits) - 1)


def _count(sketch: np.ndarray, values: np.ndarray) -> None:
    """Count values into ``sketch[row, 0]`` (cells seen) and ``sketch[row, 1]`` (cells seen again)."""
    bits = int(sketch.shape[2] * 8).bit_length() - 1
    for row in range(DEPTH):
        cell = np.sort(_cells(values, row, bits))
        byte, bit = cell >> np.uint64(3), np.left_shift(np.uint8(1), (cell & np.uint64(7)).astype(np.uint8))
        again = (sketch[row, 0][byte] & bit) > 0
        again[1:] |= cell[1:] == cell[:-1]
        np.bitwise_or.at(sketch[row, 1], byte[again], bit[again])
        np.bitwise_or.at(sketch[row, 0], byte, bit)


def _seen_again(sketch: list[bytes], values: np.ndarray) -> np.ndarray:
    found = np.ones(len(values), bool)
    for row, again in enumerate(sketch):
        again = np.frombuffer(again, np.uint8)
        cell = _cells(values, row, len(again).bit_length() + 2)
        found &= (again[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & np.uint8(1)) > 0
    return found


def repeat_sketch(docs: DataFrame, window: int, sketch_bits: int) -> list[bytes]:
    """Per sketch row, a bit for each cell that counted two or more; 2**sketch_bits bits in all."""
    size = (1 << sketch_bits) // 8 // DEPTH
    step = min(SLICE_BYTES, size)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((DEPTH, 2, size), np.uint8)
        for batch in batches:
            for _, data, bounds in blocks(batch.column(0)):
                starts, ends, first = word_spans(data, bounds)
                runs, low = _lowest_run(span_hashes(data, starts, ends), window)
                at = whole_runs(first, window)
                chosen = np.zeros(len(runs), bool)
                for i in range(window - min(RUN, window) + 1):
                    chosen[at[runs[at + i] == low[at]] + i] = True
                _count(sketch, runs[chosen])
        task = TaskContext.get().partitionId()
        pack = zstandard.ZstdCompressor(level=1).compress
        for row in range(DEPTH):
            for a in range(0, size, step):
                if sketch[row, 0, a : a + step].any():
                    part = [pack(sketch[row, k, a : a + step].tobytes()) for k in range(2)]
                    yield pa.RecordBatch.from_pylist([{"row": row, "first": a, "task": task, "seen": part[0], "again": part[1]}])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        seen, again = np.zeros(step, np.uint8), np.zeros(step, np.uint8)
        for s, a in zip(group["seen"], group["again"]):
            s = np.frombuffer(unpack(s), np.uint8)
            again |= np.frombuffer(unpack(a), np.uint8) | (seen & s)
            seen |= s
        pack = zstandard.ZstdCompressor(level=1).compress
        first = group.iloc[:1]
        return first.assign(seen=[pack(seen.tobytes())], again=[pack(again.tobytes())])

    schema = "row long, first long, task long, seen binary, again binary"
    parts = staged(docs.select("text").mapInArrow(fill, schema), "sketches")
    tasks = (parts.agg(F.max("task")).first()[0] or 0) + 1
    while tasks > 1:
        fewer = parts.withColumn("task", F.floor(F.col("task") / MERGE_AT_ONCE))
        parts = staged(fewer.groupBy("row", "first", "task").applyInPandas(merge, schema), "sketches")
        tasks = -(-tasks // MERGE_AT_ONCE)
    whole = np.zeros((DEPTH, size), np.uint8)
    for r in parts.select("row", "first", "again").toLocalIterator():
        whole[r["row"], r["first"] : r["first"] + step] = np.frombuffer(zstandard.decompress(r["again"]), np.uint8)
    return [row.tobytes() for row in whole]


def later_windows(docs: DataFrame, window: int, sketch_bits: int) -> DataFrame:
    """(doc_order, text_tag, places): windows of each document that start in one with a smaller id too.

    ``docs`` has doc_order, text_tag and text.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(repeat_sketch(docs, window, sketch_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order, tag = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            for rows, data, bounds in blocks(batch.column(2)):
                starts, ends, first = word_spans(data, bounds)
                words = span_hashes(data, starts, ends)
                at = whole_runs(first, window)
                at = at[_seen_again(sketch.value, _lowest_run(words, window)[1][at])]
                doc = np.searchsorted(first, at, "right") - 1
                columns = [
                    run_hashes(words, window)[at].view(np.int64),
                    order[rows][doc],
                    tag[rows][doc],
                    (at - first[doc]).astype(np.int32),
                ]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["hash", "doc_order", "text_tag", "place"])

    # Cheaper to find again than to keep: the rows are used twice, but take more room than the texts.
    found = docs.mapInArrow(suspects, "hash long, doc_order long, text_tag int, place int")
    first = found.groupBy("hash").agg(F.min("doc_order").alias("first_doc"))
    later = found.join(first, "hash").where("doc_order > first_doc")
    return later.groupBy("doc_order", "text_tag").agg(F.collect_set("place").alias("places"))


def remove_repeated_passages(docs: DataFrame, window: int = 13, sketch_bits: int = 29) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs`` (``doc_id``, ``text``).

    A word goes if a window of ``window`` words over it also starts in a document with a smaller
    doc_id; ``kept`` is what is left, joined by single blanks. Repeats within one document
    stay. NULL and empty texts have no words. A NULL doc_id counts as larger than all others;
    rows with the same id never remove each other's words. Other columns are ignored.
    """
    keyed = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_order"),
        F.hash("text").alias("text_tag"),
        "text",
    )
    places = later_windows(keyed.select("doc_order", "text_tag", "text"), window, sketch_bits)

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for text, at in zip(texts, places):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            keep = np.ones(len(words), bool)
            for p in () if at is None else at:
                keep[p : p + window] = False
            left = b" ".join(w for w, k in zip(words, keep) if k).decode("utf-8", "surrogatepass")
            rows.append((len(words), int((~keep).sum()), left))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    joined = keyed.join(places, ["doc_order", "text_tag"], "left")
    return joined.select("doc_id", cut("text", "places").alias("cut")).select("doc_id", "cut.*")
