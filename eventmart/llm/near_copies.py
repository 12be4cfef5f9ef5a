"""Near-duplicate documents: b-bit MinHash signatures, then exact similarity of whole shingle sets.

A document's set of word shingles is hashed by many functions, and the smallest hash of each is
kept. Documents that agree in all minima of some band are candidates. For each candidate only
the two lowest bits of every minimum are compared: counting equal ones, less those equal by
chance, estimates the similarity of the sets. Whatever may reach the limit, with a wide margin
for the estimate's error, is put into one loose group; within these the whole sets are compared
exactly, so the estimate alone never links two documents.

At a similarity of 0.85, two documents share no band with odds of about one in fifty million.
Large buckets and groups are cut into tiles that are compared two by two in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from eventmart.llm.buckets import by_bucket, merged, tile_pairs
from eventmart.operators.components import connected_components
from eventmart.llm.staging import staged
from eventmart.llm.text_blocks import BASE, blocks, lowered, mixed, run_hashes, span_hashes, whole_runs, word_spans

MINIMA = 128
BAND = 4
BANDS = 24
CHANCE = 0.25  # two low bits of different minima are equal once in four
MARGIN = 0.17  # more than four standard errors of the estimate
SIGNATURE = ["low_a", "low_b", "high_a", "high_b"]  # a bit of each minimum, 64 minima to a number
TILE = 2048
TILE_SHINGLES = 1 << 19
TILE_TEXTS = 1024
ROWS_AT_ONCE = 1 << 16
TEXTS_AT_ONCE = 1 << 11


def shingle_sets(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the distinct shingles of each text, ascending; text i has hashes[first[i]:first[i + 1]].

    A text of fewer than ``length`` words has all of them as its one shingle; one without words has none.
    """
    data = lowered(data)
    starts, ends, first = word_spans(data, bounds)
    words, n_words = span_hashes(data, starts, ends), np.diff(first)
    at = whole_runs(first, length)
    found, text = [run_hashes(words, length)[at]], [np.searchsorted(first, at, "right") - 1]
    for size in range(1, length):
        short = np.flatnonzero(n_words == size)
        found.append(run_hashes(words, size)[first[short]])
        text.append(short)
    found, text = np.concatenate(found), np.concatenate(text)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.r_[True, (found[1:] != found[:-1]) | (text[1:] != text[:-1])][: len(found)]
    return found[new], np.searchsorted(text[new], np.arange(len(bounds)))


def set_names(hashes: np.ndarray, first: np.ndarray) -> pa.Array:
    """Sixteen bytes that name each set; equal sets have equal names."""
    sums = [np.r_[np.uint64(0), np.cumsum(mixed(hashes ^ salt), dtype=np.uint64)][first] for salt in (np.uint64(0), BASE)]
    both = np.stack([mixed(np.diff(s)) for s in sums], axis=1)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(both), [None, pa.py_buffer(both.tobytes())]).cast(pa.binary())


def minima(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The smallest hash of each set under each function, a row per function; sets must not be empty."""
    out = np.empty((MINIMA, len(first) - 1), np.uint64)
    salts = mixed(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64)).reshape(-1, 2)
    for row, (salt, factor) in zip(out, salts):
        np.minimum.reduceat((hashes ^ salt) * (factor | np.uint64(1)), first[:-1], out=row)
    return mixed(out)


def signature(smallest: np.ndarray) -> list[np.ndarray]:
    """The two lowest bits of all minima, packed into four numbers per set."""
    bits = [(smallest >> np.uint64(bit) & np.uint64(1)).astype(np.uint8).T for bit in (0, 1)]
    planes = [np.ascontiguousarray(np.packbits(plane, axis=1)).view("<i8") for plane in bits]
    return [np.ascontiguousarray(plane[:, half]) for plane in planes for half in (0, 1)]


def may_be_similar(rows: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Whether the similarity estimated from the signatures is at least ``least``, less the margin."""
    unequal = [
        (rows[low][a] ^ rows[low][b]) | (rows[high][a] ^ rows[high][b]) for low, high in (SIGNATURE[0::2], SIGNATURE[1::2])
    ]
    differ = sum(np.bitwise_count(bits.view(np.uint64)).astype(np.int64) for bits in unequal)
    return (1 - differ / MINIMA - CHANCE) / (1 - CHANCE) >= least - MARGIN


def _with_sets(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``row`` with the size, name, bands and signature of each text's set (NULL for an empty set)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in blocks(batch.column("text")):
                hashes, first = shingle_sets(data, bounds, length)
                sizes = np.diff(first)
                filled = np.flatnonzero(sizes)
                smallest = minima(hashes, np.r_[first[filled], len(hashes)]) if len(filled) else np.empty((MINIMA, 0), np.uint64)
                bands = [run_hashes(smallest[b * BAND : (b + 1) * BAND], BAND)[0] + np.uint64(b) for b in range(BANDS)]
                bands = mixed(np.stack(bands, axis=1)).view(np.int64).ravel()
                lists = pa.ListArray.from_arrays(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32), bands)
                at = np.full(len(sizes), -1)
                at[filled] = np.arange(len(filled))
                at = pa.array(at, mask=at < 0)
                part = batch.slice(rows.start, rows.stop - rows.start)
                columns = [set_names(hashes, np.r_[first[filled], len(hashes)]), lists, *map(pa.array, signature(smallest))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array(sizes), *(c.take(at) for c in columns)],
                    names=["doc_id", "row", "n_shingles", "name", "bands", *SIGNATURE],
                )

    schema = docs.select("doc_id", "row").schema.add("n_shingles", "long").add("name", "binary").add("bands", ArrayType(LongType()))
    for column in SIGNATURE:
        schema = schema.add(column, "long")
    return docs.select("doc_id", "row", "text").mapInArrow(read, schema)


def candidate_links(sets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between keys that connect the ``sets`` (``key``, ``bands``, signature) that may be similar enough."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        columns = {c: rows[c].to_numpy() for c in rows.columns}
        bucket, group = columns["bucket"], np.arange(len(rows))
        a, step = np.arange(len(rows)), 0
        while len(a):
            step += 1
            a = a[a + step < len(rows)]
            a = a[bucket[a] == bucket[a + step]]
            apart = a[group[a] != group[a + step]]
            close = apart[may_be_similar(columns, apart, apart + step, least)]
            group = merged(group, close, close + step)
        moved = np.flatnonzero(group != np.arange(len(rows)))
        return pd.DataFrame({"a": columns["key"][moved], "b": columns["key"][group[moved]]})

    rows = sets.select(F.explode("bands").alias("bucket"), "key", *SIGNATURE)
    large = rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles")).where("tiles > 1")
    tiles = F.coalesce("tiles", F.lit(1))
    rows = rows.join(staged(large, "large-buckets"), "bucket", "left")
    rows = rows.select(F.explode(tile_pairs("bucket", "key", tiles)).alias("bucket"), "key", *SIGNATURE)
    return by_bucket(rows, compare, "a long, b long", ROWS_AT_ONCE).distinct()


def similar_sets(texts: list[str], length: int, percent: int, groups: np.ndarray) -> tuple[pa.Array, list[tuple[int, int]]]:
    """Names of the texts' sets, and links that connect those with ``percent`` of their union in common.

    Only texts in the same run of equal ``groups`` are compared, and none that are connected already.
    """
    sets, names = [], []
    for _, data, bounds in blocks(pa.array(texts, pa.string())):
        hashes, first = shingle_sets(data, bounds, length)
        sets += np.split(hashes, first[1:-1])
        names.append(set_names(hashes, first))
    links, edge = [], np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True])
    for start, end in zip(edge, edge[1:]):
        local = np.unique(np.concatenate(sets[start:end]), return_inverse=True)[1]
        sizes = np.array([len(s) for s in sets[start:end]])
        parts = np.split(local, np.cumsum(sizes)[:-1])
        seen, cluster = np.zeros(len(local), bool), np.arange(end - start)
        for i in range(1, len(parts)):
            seen[parts[i]] = True
            fits = 100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])
            for j in np.flatnonzero(fits):
                if cluster[i] != cluster[j]:
                    shared = np.count_nonzero(seen[parts[j]])
                    if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                        links.append((start + i, start + j))
                        cluster[cluster == cluster[j]] = cluster[i]
            seen[parts[i]] = False
    return pa.concat_arrays(names), links


def exact_links(docs: DataFrame, sets: DataFrame, loose: DataFrame, length: int, percent: int) -> DataFrame:
    """Links (a, b) between the names of similar sets within the groups ``loose`` (``node``, ``component``)."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        names, links = similar_sets(list(rows["text"]), length, percent, rows["bucket"].to_numpy())
        pairs = [(names[a].as_py(), names[b].as_py()) for a, b in links]
        return pd.DataFrame(pairs, columns=["a", "b"])

    members = loose.join(sets.select("key", "n_shingles"), F.col("node") == F.col("key"))
    tiles = F.ceil(F.greatest(F.sum("n_shingles") / TILE_SHINGLES, F.count(F.lit(1)) / TILE_TEXTS))
    of_group = members.groupBy("component").agg(tiles.alias("tiles"))
    dealt = members.join(of_group, "component").select(F.col("key").alias("row"), tile_pairs("component", "key", F.col("tiles")).alias("buckets"))
    # The groups grow with the corpus, so they are never broadcast, not even while they are small.
    texts = docs.select("row", "text").join(staged(dealt, "similar-groups").hint("merge"), "row")
    return by_bucket(texts.select(F.explode("buckets").alias("bucket"), F.col("row").alias("key"), "text"), compare, "a binary, b binary", TEXTS_AT_ONCE)


def near_copies(docs: DataFrame, length: int = 3, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their sets of ``length``-word shingles, A-Z lower-cased, have at least
    ``percent`` of their union in common; component_id is the smallest doc_id that can be reached.
    A text of fewer words is one shingle. NULL texts and texts without words have none and stay
    alone. A NULL doc_id is never the smallest, unless its component has no other. Repeated rows
    are all returned; other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    rows = staged(_with_sets(docs, length), "shingle-sets")
    filled = rows.where("name IS NOT NULL")
    sets = filled.groupBy("name").agg(
        F.min("doc_id").alias("first_id"), F.min("row").alias("key"), F.first("n_shingles").alias("n_shingles"),
        F.first(F.struct("bands", *SIGNATURE)).alias("sketch"),
    )
    sets = staged(sets.select("name", "first_id", "key", "n_shingles", "sketch.*"), "distinct-sets")
    loose = connected_components(candidate_links(sets, percent / 100))
    linked = connected_components(exact_links(docs, sets, loose, length, percent))
    rooted = sets.select("name", "first_id").join(linked.withColumnRenamed("node", "name"), "name")
    ids = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    moved = staged(rooted.join(ids, "component").select("name", "component_id"), "linked-sets")
    firsts = sets.select("name", "first_id").join(moved, "name", "left")
    firsts = firsts.select("name", F.coalesce("component_id", "first_id").alias("component_id"))
    found = rows.select("doc_id", "n_shingles", "name").join(firsts, "name", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("name").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
