"""Reject documents that are junk or abusive: weak labels, combined by their estimated accuracy, train a scorer.

Eight simple labellers each flag a document or not: five look at its form (symbols, capitals,
punctuation, repeated words, repeated lines), three for words, long and short word beginnings
that a bounded sample of labelled documents shows to be telling. They overlap and err.
Expectation-maximisation over how often each combination of flags occurs in all documents
estimates how often each labeller flags good and bad ones, and so the probability that a
combination means a bad document. Those probabilities are the training labels of a linear
scorer over hashed words, which decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventmart.llm.text_blocks import blocks, lowered, run_hashes, span_hashes, sums, word_spans

BEGINNINGS = (4096, 8, 5)
FORMS = 5
FLAGS = FORMS + len(BEGINNINGS)
BUCKETS = 1 << 20
PIECES = len(BEGINNINGS) * BUCKETS
LABELLED_ROWS = 20_000
TRAINING_ROWS = 6_000
#: Largest share of good documents that a labeller of forms, or of words, is taken to flag.
MOST_WRONG = np.repeat([0.002, 0.01], [FORMS, len(BEGINNINGS)])
LEAST_TELLING = 0.03
LEAST_USE = 0.002
SPARSITY = 0.002


def _pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, piece) of every word and word beginning; pieces are numbers below ``PIECES``."""
    starts, ends, first = word_spans(data, bounds)
    pieces = [
        span_hashes(data, starts, np.minimum(ends, starts + longest)) % np.uint64(BUCKETS) + np.uint64(kind * BUCKETS)
        for kind, longest in enumerate(BEGINNINGS)
    ]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return np.tile(text, len(BEGINNINGS)), np.concatenate(pieces).astype(np.int64)


def _distinct(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once per text, in order of the texts."""
    key = np.sort(text << 32 | feature)
    key = key[np.r_[True, key[1:] != key[:-1]]] if len(key) else key
    return key >> 32, key & 0xFFFFFFFF


def _forms(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flags of the five labellers that look at a text's form, one row per text."""
    starts, ends, first = word_spans(data, bounds)
    n = np.maximum(np.diff(first), 1)
    upper, letter = (data >= 65) & (data <= 90), (data | 32 >= 97) & (data | 32 <= 122)
    symbol = np.isin(data, np.frombuffer(b"#*$%&|<>{}[]\\^~", np.uint8))
    mark = ~letter & (data > 32) & (data < 127) & ~((data >= 48) & (data <= 57))
    words = span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(n)), np.diff(first))
    again = np.zeros(len(words), bool)
    pairs = run_hashes(words, 2) ^ (text[1:].astype(np.uint64) << np.uint64(40)) if len(words) > 1 else words[:0]
    order = np.argsort(pairs, kind="stable")
    again[order[1:][pairs[order][1:] == pairs[order][:-1]]] = True
    same = np.r_[False, words[1:] == words[:-1]][: len(words)]
    return np.stack(
        [
            sums(symbol, bounds) > 0.1 * n,
            sums(upper, bounds) > 0.3 * np.maximum(sums(letter, bounds), 1),
            sums(mark, bounds) > 0.8 * n,
            sums(again, first) > 0.4 * n,
            sums(same, first) > 0.1 * n,
        ],
        axis=1,
    )


def _flags(data: np.ndarray, bounds: np.ndarray, pieces, telling: np.ndarray) -> np.ndarray:
    """Flags of all labellers, one row per text; ``telling`` is true for the telling pieces."""
    text, piece = pieces
    flags = np.zeros((len(bounds) - 1, FLAGS), bool)
    flags[:, :FORMS] = _forms(data, bounds)
    found = telling[piece]
    flags[text[found], FORMS + piece[found] // BUCKETS] = True
    return flags


def telling_pieces(docs: DataFrame, labels: DataFrame, rows: int) -> np.ndarray:
    """Pieces that are far more common in documents labelled toxic than in the others.

    At most ``rows`` labelled documents are read, chosen by a hash of their id.
    """
    some = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic_rows = batch.column("toxic").to_numpy(zero_copy_only=False) > 0
            for part, data, bounds in blocks(batch.column("text")):
                text, piece = _distinct(*_pieces(lowered(data), bounds))
                toxic = toxic_rows[part]
                keys, at = np.unique(piece, return_inverse=True)
                bad = np.bincount(at, toxic[text], len(keys)).astype(np.int64)
                good = np.bincount(at, minlength=len(keys)) - bad
                total = [np.array([-1]), np.array([toxic.sum()]), np.array([(~toxic).sum()])]
                columns = [np.concatenate(x).astype(np.int64) for x in zip(total, (keys, bad, good))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["piece", "bad", "good"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "toxic")
    counts = labelled.mapInArrow(count, "piece long, bad long, good long").groupBy("piece").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    totals = counts.where("piece = -1").first()
    telling = np.zeros(PIECES, bool)
    if not totals or not totals["bad"] or not totals["good"]:
        return telling
    often = F.col("bad") * totals["good"] > 25 * (F.col("good") + 1) * totals["bad"]
    several = F.col("bad") >= max(4, LEAST_TELLING * totals["bad"])
    telling[counts.where((F.col("piece") >= 0) & several & often).select("piece").toArrow()["piece"].to_numpy()] = True
    return telling


def combine_flags(flags: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that each combination of flags means a bad document, by expectation-maximisation.

    No labeller is taken to flag more than ``MOST_WRONG`` of the good documents.
    """
    share, rates = 0.1, np.array([np.full(flags.shape[1], 0.01), np.full(flags.shape[1], 0.4)])
    for _ in range(rounds):
        chance = [np.log(s) + (flags * np.log(r) + ~flags * np.log1p(-r)).sum(axis=1) for s, r in zip((1 - share, share), rates)]
        bad = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -500, 500)))
        for k, w in enumerate((counts * (1 - bad), counts * bad)):
            rates[k] = np.clip((w @ flags + 0.01) / (w.sum() + 1), 1e-5, (MOST_WRONG, 1 - 1e-5)[k])
        share = np.clip((counts @ bad) / counts.sum(), 1e-4, 0.5)
    return bad


def _features(flags: np.ndarray, pieces) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs: every piece, and every flag behind them."""
    flagged, flag = np.nonzero(flags)
    return np.r_[pieces[0], flagged], np.r_[pieces[1], PIECES + flag]


def train_scorer(text: np.ndarray, feature: np.ndarray, label: np.ndarray, rounds: int = 120) -> tuple[np.ndarray, float]:
    """(weight of every feature, bias) of a logistic regression that leaves rare and useless features at zero."""
    features, at, uses = np.unique(feature, return_inverse=True, return_counts=True)
    common = uses[at] >= max(3, LEAST_USE * len(label))
    text, at = text[common], at[common]
    weights, squares = np.zeros(len(features)), np.full(len(features), 1e-6)
    bias, n = -2.0, len(label)
    for _ in range(rounds if n else 0):
        chance = 1 / (1 + np.exp(-np.clip(bias + np.bincount(text, weights[at], n), -50, 50)))
        error = chance - label
        slope = np.bincount(at, error[text], len(features)) / n
        slope = np.where(weights == 0, np.sign(slope) * np.maximum(np.abs(slope) - SPARSITY, 0), slope + SPARSITY * np.sign(weights))
        squares += slope**2
        moved = weights - 0.5 * slope / np.sqrt(squares)
        weights = np.where(weights * moved < 0, 0.0, moved)
        bias -= error.mean()
    out = np.zeros(PIECES + FLAGS, np.float32)
    out[features] = weights
    return out, bias


def score_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``reject_chance`` added: how likely a document is junk or abusive.

    Needs ``doc_id`` and ``text``; ``labels`` has doc_id and toxic. ``labelled_rows`` bounds the
    labelled sample and ``training_rows`` is the expected number of documents the scorer learns
    from; the flags are counted over all documents, and all are scored. NULL and empty texts
    get the chance of a text without features. All columns and repeated rows stay; a column
    named ``reject_chance`` is replaced.
    """
    docs = docs.drop("reject_chance")
    context = docs.sparkSession.sparkContext
    telling = context.broadcast(telling_pieces(docs, labels, labelled_rows))
    powers = 1 << np.arange(FLAGS)

    def combinations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << FLAGS, np.int64)
        for batch in batches:
            for _, data, bounds in blocks(batch.column(0)):
                flags = _flags(data, bounds, _pieces(lowered(data), bounds), telling.value)
                seen += np.bincount(flags @ powers, minlength=len(seen))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(seen)), pa.array(seen[seen > 0])], names=["flags", "n"])

    counted = docs.select("text").mapInArrow(combinations, "flags long, n long").groupBy("flags").agg(F.sum("n").alias("n")).toArrow()
    met, n = counted["flags"].to_numpy(), counted["n"].to_numpy()
    bad = np.zeros(1 << FLAGS)
    if len(met):
        bad[met] = combine_flags((met[:, None] & powers) > 0, n)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in blocks(batch.column(0)):
                pieces = _pieces(lowered(data), bounds)
                flags = _flags(data, bounds, pieces, telling.value)
                text, feature = _distinct(*_features(flags, pieces))
                offsets = np.searchsorted(text, np.arange(len(bounds))).astype(np.int32)
                listed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(bad[flags @ powers]), listed], names=["label", "features"])

    part = min(1.0, training_rows / max(int(n.sum()), 1))
    some = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int(part * (1 << 30))).select("text")
    sample = some.mapInArrow(examples, "label double, features array<int>").toArrow()
    features = sample["features"].combine_chunks()
    text = np.repeat(np.arange(len(sample)), features.value_lengths().to_numpy())
    scorer = context.broadcast(train_scorer(text, features.flatten().to_numpy(), sample["label"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = scorer.value
        for batch in batches:
            chances = []
            for _, data, bounds in blocks(batch.column("text")):
                pieces = _pieces(lowered(data), bounds)
                text, feature = _features(_flags(data, bounds, pieces, telling.value), pieces)
                used = weights[feature] != 0
                text, feature = _distinct(text[used], feature[used])
                total = bias + np.bincount(text, weights[feature], len(bounds) - 1)
                chances.append(1 / (1 + np.exp(-np.clip(total, -50, 50))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.empty(0), *chances]))], names=[*batch.schema.names, "reject_chance"])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("reject_chance", DoubleType())]))
