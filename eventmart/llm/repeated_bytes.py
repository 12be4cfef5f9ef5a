"""Remove every byte string of a given length that occurs more than once, by a depth-limited radix sort.

A suffix array would sort all suffixes to the end; here they are ordered only through
``length`` bytes, most significant digit first, and suffixes that stand alone drop out after
each digit. Those left equal at the end are exactly the repeated strings.

* The first digit is a short run of bytes chosen inside the string by its content (the one
  with the smallest hash), so neighbouring suffixes share it and move as one row.
* The second digit is everything that the suffixes of such a row cover. Equal rows repeat whole.
* Rows that share the first digit only are compared through the remaining digits within their
  group. A group of very many different rows is sorted through Spark's grouping instead, one
  row per suffix, so that no task holds it.

Digits are compared by 64-bit hashes; two strings count as equal when all their digits agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.staging import staged
from eventmart.llm.text_blocks import BASE, INVERSE, mixed

ANCHOR = 32
SEGMENT = 1 << 18
DIGIT = 80
CROWD = 4096
SORT_AT_ONCE = 1 << 21
PLACE = np.uint64((1 << 20) - 1)


class Hasher:
    """Hashes of byte spans within pieces of at most ``size`` bytes."""

    def __init__(self, size: int):
        self.values = mixed(np.arange(1, 257, dtype=np.uint64))
        self.powers = np.cumprod(np.full(size, BASE, np.uint64), dtype=np.uint64)
        self.inverse = np.cumprod(np.r_[np.uint64(1), np.full(size, INVERSE, np.uint64)], dtype=np.uint64)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        return np.r_[np.uint64(0), np.cumsum(self.values[data] * self.powers[: len(data)], dtype=np.uint64)]

    def spans(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((prefix[ends] - prefix[starts]) * self.inverse[starts])


def _sliding_low(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored_rows(hasher: Hasher, data: np.ndarray, length: int) -> list[np.ndarray]:
    """(anchor, context, start, suffixes, lead): consecutive suffixes that choose the same run of bytes."""
    short = min(ANCHOR, length)
    prefix = hasher.prefix(data)
    at = np.arange(len(data) - short + 1)
    runs = hasher.spans(prefix, at, at + short)
    chosen = (_sliding_low(runs & ~PLACE | at.astype(np.uint64), length - short + 1) & PLACE).astype(np.int64)
    start = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    suffixes = np.diff(np.r_[start, len(chosen)])
    anchor, lead = chosen[start], chosen[start] - start
    context = hasher.spans(prefix, start, start + suffixes - 1 + length)
    context = mixed(context * BASE + (lead * 65536 + suffixes).astype(np.uint64))
    return [runs[anchor].view(np.int64), context.view(np.int64), start, suffixes, lead]


def suffix_digits(hasher: Hasher, prefix: np.ndarray, at: np.ndarray, digit: int, length: int) -> np.ndarray:
    return hasher.spans(prefix, at + digit, at + min(digit + DIGIT, length))


def _crowd_keys(hasher: Hasher, body: np.ndarray, lead: int, suffixes: int, length: int) -> np.ndarray:
    """One key for all digits of every suffix of a row."""
    at, prefix = np.arange(suffixes), hasher.prefix(body)
    key = mixed((lead - at).astype(np.uint64))
    for digit in range(0, length, DIGIT):
        key = mixed(key * BASE + suffix_digits(hasher, prefix, at, digit, length))
    return key.view(np.int64)


def equal_suffixes(hasher: Hasher, rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """(anchor, context, first, last) of the suffixes in ``rows`` that equal one of another row."""
    sizes = rows["suffixes"].to_numpy()
    data = np.frombuffer(b"".join(rows["body"]), np.uint8)
    base = np.cumsum(sizes + length - 1) - (sizes + length - 1)
    row = np.repeat(np.arange(len(rows)), sizes)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    prefix, at = hasher.prefix(data), base[row] + inside
    key = mixed(rows["anchor"].to_numpy().view(np.uint64)[row] + (rows["lead"].to_numpy()[row] - inside).astype(np.uint64))
    left = np.arange(len(row))
    for digit in range(0, length, DIGIT):
        key = mixed(key * BASE + suffix_digits(hasher, prefix, at[left], digit, length))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        order = np.sort(order[np.r_[same, False] | np.r_[False, same]]) if len(order) else order
        left, key = left[order], key[order]
    first = np.flatnonzero(np.r_[True, (np.diff(left) != 1) | (np.diff(row[left]) != 0)]) if len(left) else left
    last = np.r_[first[1:], len(left)] - 1 if len(left) else left
    found = rows.iloc[row[left[first]]][["anchor", "context"]].reset_index(drop=True)
    return found.assign(first=inside[left[first]], last=inside[left[last]])


def _suffix_rows(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher(SEGMENT + length)
        for batch in batches:
            parts = []
            for row, text in zip(batch["row"], batch["text"]):
                data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
                for a in range(0, len(data) - length + 1, SEGMENT):
                    part = anchored_rows(hasher, data[a : a + SEGMENT + length - 1], length)
                    part[2] = part[2] + a
                    parts.append([np.full(len(part[0]), row, np.int64), *part])
            if parts:
                names = ["row", "anchor", "context", "start", "suffixes", "lead"]
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))))

    return docs.select("row", "text").mapInPandas(cut, "row long, anchor long, context long, start long, suffixes int, lead int")


def _partly_equal(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(anchor, context, first, last): suffixes of ``wanted`` rows that repeat in a different row."""
    listed = wanted.groupBy("row").agg(F.collect_list(F.struct("anchor", "context", "start", "suffixes", "lead", "crowded")).alias("rows"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher(2 * length)
        for batch in batches:
            found = []
            for text, rows in zip(batch["text"], batch["rows"]):
                data = text.encode("utf-8", "surrogatepass")
                for r in rows:
                    body = data[r["start"] : r["start"] + r["suffixes"] - 1 + length]
                    keys = _crowd_keys(hasher, np.frombuffer(body, np.uint8), r["lead"], r["suffixes"], length) if r["crowded"] else None
                    found.append((r["anchor"], r["context"], r["suffixes"], r["lead"], None if r["crowded"] else body, keys))
            yield pd.DataFrame(found, columns=["anchor", "context", "suffixes", "lead", "body", "keys"])

    schema = "anchor long, context long, suffixes int, lead int, body binary, keys array<long>"

    bodies = staged(docs.select("row", "text").join(listed, "row").mapInPandas(read, schema), "suffix-bodies")

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        hasher = Hasher((CROWD + 2) * 2 * length + SORT_AT_ONCE)
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            while len(held):
                size = np.cumsum(held["suffixes"].to_numpy() + length)
                if size[-1] < SORT_AT_ONCE:
                    break
                anchors = held["anchor"].to_numpy()
                edge = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
                ready = edge[size[edge - 1] <= SORT_AT_ONCE]
                cut = ready[-1] if len(ready) else edge[0] if len(edge) else 0
                if not cut:
                    break
                yield equal_suffixes(hasher, held.iloc[:cut], length)
                held = held.iloc[cut:].reset_index(drop=True)
        if len(held):
            yield equal_suffixes(hasher, held, length)

    grouped = bodies.where("body IS NOT NULL").drop("keys").repartition("anchor").sortWithinPartitions("anchor")
    within = grouped.mapInPandas(sort, "anchor long, context long, first int, last int")

    crowd = bodies.where("keys IS NOT NULL").select("anchor", "context", F.posexplode("keys").alias("first", "key"))
    repeated = crowd.groupBy("anchor", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    across = crowd.join(repeated, ["anchor", "key"]).select("anchor", "context", "first", F.col("first").alias("last"))
    return within.union(across)


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (``doc_id``, ``text``).

    A byte of the UTF-8 text goes if a string of ``length`` bytes over it also starts anywhere
    else, in this text or another; all occurrences go. ``kept`` has the bytes that are left
    (binary, as a character may be cut). NULL counts as empty; repeated rows are copies of each
    other. Other columns are ignored.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    rows = staged(_suffix_rows(keyed, length), "suffix-rows")
    contexts = rows.groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "suffixes", "lead")).alias("one")
    )
    kinds = contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.max("copies").alias("most"))
    shared = staged(contexts.join(kinds.where("kinds > 1 OR most > 1"), "anchor"), "shared-suffixes")
    wanted = shared.where("kinds > 1").select("anchor", "context", "one.*", (F.col("kinds") > CROWD).alias("crowded"))
    whole = shared.where("copies > 1").select("anchor", "context", F.lit(0).alias("first"), (F.col("one.suffixes") - 1).alias("last"))
    repeated = whole.union(_partly_equal(keyed, wanted, length))
    spans = (
        rows.join(repeated, ["anchor", "context"])
        .groupBy("row")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.col("last") + length).alias("b"))).alias("spans"))
    )

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            data = (text or "").encode("utf-8", "surrogatepass")
            kept, at, removed, n = [], 0, 0, 0
            for a, b in sorted((s["a"], s["b"]) for s in (() if found is None else found)):
                if a > at or not n:
                    kept.append(data[at:a])
                    n += 1
                    removed -= a
                else:
                    removed -= at
                    b = max(b, at)
                removed += b
                at = b
            kept.append(data[at:])
            out.append((len(data), removed, n, b"".join(kept)))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return keyed.join(spans, "row", "left").select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
