"""Near-duplicate documents: SimHash fingerprints compared with bit-sliced counters.

Fingerprints that differ in at most four of 64 bits agree in at least three of seven blocks
of bits, so only fingerprints that share three blocks are compared. Within such a bucket the
fingerprints are stored as bit planes (one bit of 64 fingerprints in each machine word);
carry-save counters then update 64 distances at once, and a block of 64 is given up as soon
as all its distances exceed the radius. A bucket hands on only as many links as it takes to
connect its members, never all its pairs. Very large buckets are cut into tiles that are
compared two by two in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.components import connected_components
from eventmart.llm.staging import staged

SEED = 42
BITS = 64
TILE = 2048
ROWS_AT_ONCE = 1 << 16
LANES_AT_ONCE = 1 << 17
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of a text's word shingles as a signed number; 0 when it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for first in range(0, n, ROWS_AT_ONCE):
        last = min(n, first + ROWS_AT_ONCE)
        hashes = [digest(b" ".join(words[i : i + shingle]), SEED) for i in range(first, last)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (a signed 64-bit number) of its column ``text``."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprint("text"))


def _exceeds(counter: list[np.ndarray], overflow: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose counted bits are more than ``radius``."""
    more, equal = overflow.copy(), ~overflow
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal &= counter[k]
        else:
            more |= equal & counter[k]
            equal &= ~counter[k]
    return more


def _close_lanes(planes, valid, values, query, word, radius):
    """(query, word, lanes) of the blocks in which some fingerprint lies within ``radius`` of the query's."""
    digits = max(1, radius.bit_length())
    counter = [np.zeros(len(word), np.uint64) for _ in range(digits)]
    overflow = ~valid[word]
    for bit in range(BITS):
        asked = np.where(values[query] >> np.uint64(bit) & np.uint64(1), ALL, np.uint64(0))
        carry = planes[bit, word] ^ asked
        for k in range(digits):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        overflow |= carry
        if bit % 8 == 7:
            beyond = _exceeds(counter, overflow, radius)
            live = beyond != ALL
            if not live.all():
                query, word, overflow = query[live], word[live], overflow[live]
                counter = [c[live] for c in counter]
    return query, word, ~_exceeds(counter, overflow, radius)


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]


def links_in_groups(group: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints within ``radius`` of each other in each run of equal ``group``."""
    edge = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[edge, len(group)])
    edge, sizes = edge[sizes > 1], sizes[sizes > 1]
    words = -(-sizes // 64)
    chunk = np.cumsum(words) * 64 // LANES_AT_ONCE
    left, right = [], []
    for c in np.unique(chunk):
        first, size, width = edge[chunk == c], sizes[chunk == c], words[chunk == c]
        of = np.repeat(np.arange(len(size)), size)
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        own = values[first[of] + inside]
        base = np.cumsum(width) - width
        lane = base[of] * 64 + inside
        bits = np.zeros((width.sum() * 64, BITS), np.uint8)
        bits[lane] = np.unpackbits(own.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
        used = np.zeros(width.sum() * 64, np.uint8)
        used[lane] = 1
        valid = np.packbits(used, bitorder="little").view("<u8")
        row_at = np.zeros(len(used), np.int64)
        row_at[lane] = np.arange(len(own))
        labels = np.arange(len(own))
        blocks = np.cumsum(width[of])
        for part in np.split(np.arange(len(own)), np.searchsorted(blocks, np.arange(1 << 14, blocks[-1], 1 << 14))):
            query = np.repeat(part, width[of[part]])
            ends = np.cumsum(width[of[part]])
            word = base[of[query]] + np.arange(len(query)) - np.repeat(ends - width[of[part]], width[of[part]])
            query, word, close = _close_lanes(planes, valid, own, query, word, radius)
            block, bit = np.nonzero(np.unpackbits(close.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            labels = _join_labels(labels, query[block], row_at[word[block] * 64 + bit])
        moved = np.flatnonzero(labels != np.arange(len(own)))
        left.append(own[moved])
        right.append(own[labels[moved]])
    empty = np.empty(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _block_masks(radius: int, blocks: int) -> list[int]:
    """Bit masks of every choice of ``blocks - radius`` blocks of the fingerprint."""
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - radius)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def close_links(prints: DataFrame, radius: int, agreeing: int = 3) -> DataFrame:
    """Links (a, b) that connect the distinct numbers of the column ``fingerprint`` within ``radius`` bits.

    Only fingerprints that agree in ``agreeing`` of ``radius + agreeing`` blocks are compared:
    more blocks make smaller buckets, but more of them.
    """
    masks = _block_masks(radius, radius + agreeing)
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(masks)]
    buckets = prints.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    large = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TILE)
    tiled = buckets.join(staged(large, "large-buckets"), "bucket", "left")
    tiles = F.coalesce(F.ceil(F.col("n") / TILE), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint", F.lit(SEED)), tiles).cast("int")
    paired = tiled.select("fingerprint", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    group = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    sorted_rows = paired.select(group.alias("group"), "fingerprint").repartition("group").sortWithinPartitions("group")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, value = np.empty(0, np.int64), np.empty(0, np.int64)
        held: list[pd.DataFrame] = []

        def linked(g, v):
            a, b = links_in_groups(g, v.view(np.uint64), radius)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS_AT_ONCE:
                group = np.r_[group, np.concatenate([h["group"] for h in held])]
                value = np.r_[value, np.concatenate([h["fingerprint"] for h in held])]
                held = []
                done = np.searchsorted(group, group[-1])  # the last group may go on in the next batch
                yield linked(group[:done], value[:done])
                group, value = group[done:], value[done:]
        group = np.r_[group, *[h["group"] for h in held]].astype(np.int64)
        value = np.r_[value, *[h["fingerprint"] for h in held]].astype(np.int64)
        if len(group):
            yield linked(group, value)

    return sorted_rows.mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints differ in ``radius`` or fewer bits are linked; component_id is
    the smallest doc_id that can be reached. NULL texts and texts without words have
    fingerprint zero and are linked like any other. A NULL doc_id is never the smallest, unless
    its component has no other. Other columns are ignored; repeated rows are all returned.
    """
    prints = staged(with_fingerprint(docs.select("doc_id", "text"), shingle).drop("text"), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(close_links(firsts.select("fingerprint"), radius))
    roots = firsts.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    ids = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = roots.join(ids, "root").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
