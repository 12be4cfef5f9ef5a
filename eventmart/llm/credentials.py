"""Find leaked credentials, and drop false alarms with a random forest over each finding's looks and surroundings.

A scan of the whole texts lists every value given to a name such as token or password, and every
other long run of characters that credentials use. Most of the runs are harmless: long words, paths,
checksums. A forest trained on the findings whose kind is clear tells the others apart by
length, changes between kinds of characters, how much of the run is made of words that are
common in the corpus, marks of a path around it, and the neighbouring words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.staging import staged
from eventmart.llm.text_blocks import PIECE, Tally, blocks, lowered, span_hashes, word_spans

#: A run of the characters of keys; an equals sign only ends it, so a name before one is not part of it.
CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}={0,2}"
NEIGHBOURS = 24
DICTIONARY_SHARE = 1 << 15
TRAINING_FINDINGS = 20_000
LOOKS = ["length", "changes", "digits", "capitals", "in_words", "path_marks", "quoted"]
#: The name of a credential and, as the last group, the value given to it: quoted, or up to a blank.
NAMED = (
    r"(?i)(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key|private[_-]?key|credential)[\w.\-\]]{0,40}[\"']?\s{0,8}(?:=>|:=|[=:])\s{0,8}"
    r"(?:\"([^\"\n]{4,200})\"|'([^'\n]{4,200})'|[\"']?([^\s\"'<>,;]{4,}))"
)
#: Keys that their form alone gives away.
KNOWN_KEYS = r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{10,}(?:\.[A-Za-z0-9_.-]+)?"
CHECKSUM_NAMES = r"(?i)(?:md5|sha-?\d+|checksum|digest|commit|integrity)\W{0,4}$"


def common_words(docs: DataFrame) -> np.ndarray:
    """Hashes, in order, of the words that make up at least one part in ``DICTIONARY_SHARE`` of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for _, data, bounds in blocks(batch.column(0)):
                starts, ends, _ = word_spans(data, bounds)
                long = ends - starts >= 3
                words = span_hashes(lowered(data), starts[long], ends[long]).view(np.int64)
                tally.add(*np.unique(words, return_counts=True))
        keys, uses = tally.fold()
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(uses)], names=["word", "uses"])

    counts = staged(docs.select("text").mapInArrow(count, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses")), "word-counts")
    total = counts.agg(F.sum("uses")).first()[0] or 0
    return counts.where(F.col("uses") * DICTIONARY_SHARE >= total).select("word").orderBy("word").toArrow()["word"].to_numpy()


def _share_in_words(found: str, dictionary: np.ndarray) -> float:
    """Part of ``found`` that lies in common words of three to twelve characters."""
    data = np.frombuffer(found.lower().encode(), np.uint8)
    covered = np.zeros(len(data), bool)
    for size in range(3, min(12, len(data)) + 1) if len(dictionary) else ():
        for first in range(0, len(data) - size + 1, PIECE):
            at = np.arange(first, min(first + PIECE, len(data) - size + 1))
            words = span_hashes(data, at, at + size).view(np.int64)
            known = at[dictionary[np.minimum(np.searchsorted(dictionary, words), len(dictionary) - 1)] == words]
            for i in range(size):
                covered[known + i] = True
    return float(covered.mean())


def findings(text: str) -> Iterator[tuple[int, int, bool]]:
    """(start, end, named) of every value given to a credential's name, and of every other candidate."""
    done = 0
    for m in re.finditer(NAMED, text):
        yield from ((x.start(), x.end(), False) for x in re.compile(CANDIDATE).finditer(text, done, m.start()) if x.end() < m.start())
        yield *m.span(m.lastindex), True
        done = m.end()
    yield from ((x.start(), x.end(), False) for x in re.compile(CANDIDATE).finditer(text, done))


def clear_label(found: str, named: bool, before: str, in_words: float) -> float | None:
    """1 for a finding that is clearly a credential, 0 for one that is clearly harmless, None for all others.

    Words given to a credential's name ("password: required") may be either, and so may keys without a name.
    """
    if re.fullmatch(KNOWN_KEYS, found) or named and re.search(r"\d", found) and re.search(r"[^\W\d]", found):
        return 1.0
    if named:
        return None
    wordy = in_words > 0.6 or found.isdigit() or not re.search(r"\d", found) and (found[1:].islower() or found.count("/") > 1)
    return 0.0 if wordy or len(set(found)) < 4 or re.search(CHECKSUM_NAMES, before) else None


def scan(docs: DataFrame) -> DataFrame:
    """Every finding of every text: doc_id, start, size, before (text), clear (label or NULL) and the features of the forest."""
    dictionary = docs.sparkSession.sparkContext.broadcast(common_words(docs))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                for start, end, named in findings(text or ""):
                    found, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 40]
                    kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "/" for c in found]
                    near = np.zeros(NEIGHBOURS)
                    for word in [*before.lower().split()[-3:], *after.lower().split()[:1]]:
                        near[xxhash.xxh64_intdigest(word.strip("\"'").encode()) % NEIGHBOURS] = 1
                    looks = [
                        len(found),
                        sum(a != b for a, b in zip(kinds, kinds[1:])) / len(kinds),
                        kinds.count("0") / len(kinds),
                        kinds.count("A") / len(kinds),
                        _share_in_words(found, dictionary.value),
                        (found + before[-8:] + after[:8]).count("/"),
                        before[-1:] in tuple("\"'"),
                    ]
                    clear = clear_label(found, named, before, looks[LOOKS.index("in_words")])
                    rows.append((doc, start, len(found), before, clear, *map(float, looks), near.tolist()))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "size", "before", "clear", *LOOKS, "near"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    looks = ", ".join(f"{x} double" for x in LOOKS)
    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id {id_type}, start long, size long, before string, clear double, {looks}, near array<double>")


def find_secrets(docs: DataFrame, label: Column | None = None) -> DataFrame:
    """(doc_id, start, length, secret_chance, is_secret) of every candidate in ``docs`` (``doc_id``, ``text``).

    ``label`` says which findings are labelled (1 secret, 0 harmless, NULL unknown); by default
    those of ``clear_label``. The forest learns from about ``TRAINING_FINDINGS`` of them. If there are none of one label, every
    finding gets the share of secrets among the labelled, or 1 without labels. NULL and empty
    texts have no findings; repeated rows repeat theirs. The credentials are not returned.
    """
    found = staged(scan(docs).withColumn("label", F.col("clear") if label is None else label), "findings")
    n, share, labels = found.agg(F.count("label"), F.avg("label"), F.count_distinct("label")).first()
    if labels < 2:
        scored = found.withColumn("secret_chance", F.lit(1.0 if share is None else share))
    else:
        near = [F.get("near", F.lit(i)).alias(f"near_{i}") for i in range(NEIGHBOURS)]
        inputs = [*LOOKS, *(f"near_{i}" for i in range(NEIGHBOURS))]
        wide = VectorAssembler(inputCols=inputs, outputCol="features").transform(found.select("*", *near))
        chosen = F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 << 30)) < int(min(1.0, TRAINING_FINDINGS / n) * (1 << 30))
        forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=11)
        model = forest.fit(wide.where(chosen & F.col("label").isNotNull()).select("features", "label"))
        scored = model.transform(wide).withColumn("secret_chance", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select("doc_id", "start", F.col("size").alias("length"), "secret_chance", (F.col("secret_chance") > 0.5).alias("is_secret"))
