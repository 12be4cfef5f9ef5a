"""Quality rules whose thresholds follow each language and source.

Every text is measured once. Per language and source, mergeable quantile sketches give the
quartiles of each measure, and a document fails when a measure lies far outside them; the
thresholds are joined back to the documents. There is no fixed cutoff besides the two basic
rules and the smallest spread that counts as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.staging import staged
from eventmart.llm.text_blocks import (
    blocks,
    byte_table,
    covered,
    mixed,
    run_hashes,
    span_hashes,
    sums,
    whole_runs,
    word_spans,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
FENCE = 4.0
ACCURACY = 2000
#: Count that is divided by the words of a document, and the least spread between quartiles to allow for.
MEASURES = {
    "symbols_per_word": ("n_symbols", 0.02),
    "dup_lines_per_word": ("n_dup_lines", 0.02),
    "repeated_share": ("n_repeat_words", 0.06),
    "word_length": ("word_chars", 0.5),
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of values found twice or more in their group, and of all but the first of each."""
    key = value ^ mixed(group.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    if not len(order):
        return order, order
    same = key[order][1:] == key[order][:-1]
    return order[np.r_[same, False] | np.r_[False, same]], order[np.r_[False, same]]


def _measure_block(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    starts, ends, first = word_spans(data, bounds)
    n_words = np.diff(first)
    letters = ~byte_table(" \t\n\x0b\x0c\r")[data] & ((data & 0xC0) != 0x80)

    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    cut[np.flatnonzero(data == 10) + 1] = True
    cut = np.flatnonzero(cut)
    line, end = cut[:-1], cut[1:] - (data[cut[1:] - 1] == 10)
    with_word = np.searchsorted(starts, line) < np.searchsorted(starts, end)
    line, end = line[with_word], end[with_word]
    text_of_line = np.searchsorted(bounds, line, "right") - 1
    _, again = _repeated(text_of_line, span_hashes(data, line, end))

    at = whole_runs(first, REPEAT_WINDOW)
    text_of_word = np.repeat(np.arange(len(n_words)), n_words)
    twice, _ = _repeated(text_of_word[at], run_hashes(span_hashes(data, starts, ends), REPEAT_WINDOW)[at])
    return [
        n_words,
        sums(letters, bounds),
        sums(byte_table(SYMBOLS)[data], bounds),
        np.bincount(text_of_line[again], minlength=len(n_words)),
        sums(covered(at[twice], REPEAT_WINDOW, len(starts)), first),
    ]


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``source`` of every document with the counts of its whole text."""
    kept = docs.select("doc_id", "lang", "source", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in blocks(batch.column("text")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                counts = [pa.array(c.astype(np.int64)) for c in _measure_block(data, bounds)]
                yield pa.RecordBatch.from_arrays(part.columns[:3] + counts, names=["doc_id", "lang", "source", *COUNTS])

    schema = kept.drop("text").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return kept.mapInArrow(run, schema)


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict (``base_failed``, ``kept``) for every row of ``docs``.

    Needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. NULL and
    empty texts have no words and fail the basic rules. NULL languages and sources form
    groups of their own. Only documents that pass the basic rules shape the thresholds.
    """
    measured = staged(measure(docs), "quality-counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measured.withColumns(
        {"base_failed": failed} | {m: F.try_divide(count, "n_words") for m, (count, _) in MEASURES.items()}
    )
    quartiles = judged.where("NOT base_failed").groupBy("lang", "source").agg(
        *[F.percentile_approx(m, [0.25, 0.75], ACCURACY).alias(f"{m}_q") for m in MEASURES]
    )
    limits = quartiles.select(
        F.col("lang").alias("of_lang"),
        F.col("source").alias("of_source"),
        *[
            (F.get(f"{m}_q", F.lit(1)) + FENCE * F.greatest(F.get(f"{m}_q", F.lit(1)) - F.get(f"{m}_q", F.lit(0)), F.lit(least))).alias(f"{m}_limit")
            for m, (_, least) in MEASURES.items()
        ],
    )
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    within = F.lit(True)
    for m in MEASURES:
        within &= F.col(m) <= F.col(f"{m}_limit")
    return judged.join(limits, same_group, "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept")
    )
