"""Spelling variants: words that differ in one letter, grouped under the form that is written most.

Words are points whose coordinates count their letters. One edit moves a point by at most one
letter more and one letter less, so near words are found by range searches in k-d trees, one
tree for each word length: a word asks the tree of its own length and that of the next length.
Boxes that no single edit can reach are pruned; what is left is compared letter by letter.

The trees over a sample of the words only decide how the words are dealt to tasks: each task
holds the words of one box with all words that may be near them, and searches a tree of its
own. Any sample gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.staging import staged

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = 90  # a-z and the 64 characters from U+00C0
SAMPLE = 1 << 17
BOX = 4096
SMALL_BOX = 8
CUTS = 3
CELLS_AT_ONCE = 1 << 22

# A tree is the number of a box, or a split: (letter, most, words with at most that many of it, the others).
Tree = int | tuple[int, int, "Tree", "Tree"]


def letter_runs(text: Column) -> Column:
    """All maximal runs of letters in a text, A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTER_RUN), F.lit(0))


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter is in each word, as one row of ``LETTERS`` counts per word."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    column = np.where(points < 0xC0, points - ord("a"), points - 0xC0 + 26) % LETTERS
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * LETTERS + column, minlength=len(words) * LETTERS)
    return np.minimum(counts, 127).astype(np.int8).reshape(-1, LETTERS)


def build_tree(counts: np.ndarray, size: int) -> Tree:
    """Split the rows by the most even cut of one letter's count until at most about ``size`` share a box."""
    boxes = 0

    def split(rows: np.ndarray) -> Tree:
        nonlocal boxes
        if len(rows) > size:
            shares = np.array([(counts[rows] > most).mean(axis=0) for most in range(CUTS)])
            most, letter = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
            over = counts[rows, letter] > most
            if 0 < over.sum() < len(rows):
                return int(letter), int(most), split(rows[~over]), split(rows[over])
        boxes += 1
        return boxes - 1

    return split(np.arange(len(counts)))


def search(tree: Tree, counts: np.ndarray, added: int, dropped: int) -> Iterator[tuple[int, np.ndarray]]:
    """(box, rows): the rows that reach each box by adding and dropping at most so many letters."""
    none = np.zeros(len(counts), np.int16)
    stack = [(tree, np.arange(len(counts)), none, none, {}, {})]
    while stack:
        node, rows, lacking, surplus, least, greatest = stack.pop()
        near = (lacking <= added) & (surplus <= dropped)
        rows, lacking, surplus = rows[near], lacking[near], surplus[near]
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        letter, most, fewer, more = node
        have = counts[rows, letter].astype(np.int16)
        low, high = least.get(letter, 0), greatest.get(letter, 127)
        to_add = np.maximum(most + 1 - have, 0) - np.maximum(low - have, 0)
        to_drop = np.maximum(have - most, 0) - np.maximum(have - high, 0)
        stack.append((more, rows, lacking + to_add, surplus, least | {letter: most + 1}, greatest))
        stack.append((fewer, rows, lacking, surplus + to_drop, least, greatest | {letter: most}))


def one_edit(a: str, b: str) -> bool:
    """Whether ``b``, as long as ``a`` or one longer, differs from it by one replaced or inserted character."""
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def near_in_box(words: list[str], asking: list[str]) -> Iterator[tuple[int, int]]:
    """(i, j) for every asking word i that is one edit from word j; both lists have words of one length each."""
    counts, asked = letter_counts(words), letter_counts(asking)
    longer = len(words[0]) - len(asking[0])
    tree = build_tree(counts, SMALL_BOX)
    members = dict(search(tree, counts, 0, 0))
    for box, rows in search(tree, asked, 1, 1 - longer):
        inside = members[box]
        step = max(1, CELLS_AT_ONCE // (len(inside) * LETTERS))
        for first in range(0, len(rows), step):
            part = rows[first : first + step]
            apart = np.abs(asked[part, None].astype(np.int16) - counts[None, inside]).sum(axis=2)
            for i, j in zip(*np.nonzero(apart <= 2 - longer)):
                if one_edit(asking[part[i]], words[inside[j]]):
                    yield part[i], inside[j]


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n): both ways round, each two of the distinct ``words`` (``word``, ``n``) that are one edit apart."""
    total = max(1, words.count())
    some = words.where(F.pmod(F.xxhash64("word"), F.lit(total)) < SAMPLE).select("word").toPandas()["word"]
    box = max(8, BOX * SAMPLE // max(total, SAMPLE))
    trees = {n: build_tree(letter_counts(list(group)), box) for n, group in some.groupby(some.str.len())}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(list(rows["word"]))
                for length, added, dropped in ((size, 0, 0), (size, 1, 1), (size + 1, 1, 0)):
                    for box, found in search(trees.get(length, 0), counts, added, dropped):
                        yield rows.iloc[found].assign(length=length, box=box, asks=added > 0)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        inside, pairs = group[~group["asks"]], []
        words, n = list(inside["word"]), inside["n"].to_numpy()
        for _, asking in group[group["asks"]].groupby(group["word"].str.len()):
            others, other_n = list(asking["word"]), asking["n"].to_numpy()
            for i, j in near_in_box(words, others) if words else ():
                pairs.append((others[i], words[j], n[j]))
                if len(others[i]) < len(words[j]):  # words of equal length ask each other
                    pairs.append((words[j], others[i], other_n[i]))
        return pd.DataFrame(pairs, columns=["word", "other", "other_n"])

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n long, length int, box int, asks boolean")
    return dealt.groupBy("length", "box").applyInPandas(compare, "word string, other string, other_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each ``word`` ends when its ``form`` is followed on and on; forms may not run in circles."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        roots = moved.drop("next")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of the distinct ``words`` (``word``, ``n``).

    Two words are near if one character is added, dropped or replaced. A word's form is its most
    frequent near word (of equals, the first by code point) if that is at least ``ratio`` times as
    frequent, else NULL; ``root`` is the end of the chain of forms, the word itself without one.
    ``n_near`` counts near words. An empty table gives an empty result.
    """
    words = staged(words.select("word", F.col("n").cast("long").alias("n")), "spelling-words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    enough = F.col("form_n") >= ratio * F.col("n")
    found = found.select(
        "word",
        F.when(enough, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("form_n")).alias("form_n"),
    )
    found = staged(found, "spelling-forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
