"""The dataset manifest against a plain version, on small rows made up for the tests."""

import hashlib

import pytest

from eventmart.llm import manifest

SCHEMA = "doc_id long, part string, hash string, presented string, tree string, slot string"


def _sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _levels(hashes):
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([_sha(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _expected(rows):
    key = lambda v: (v is not None, v if v is not None else 0)
    parts = {}
    for row in sorted(rows, key=lambda r: (key(r[0]), r[2])):
        parts.setdefault(row[1], []).append(row)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = [_levels([r[2] for r in parts[p]]) for p in names]
    top = _levels([t[-1][0] for t in trees])
    out = []
    for k, part in enumerate(names):
        for i, row in enumerate(parts[part]):
            folded, siblings = row[3], ""
            for levels, at in ((trees[k], i), (top, k)):
                for level in levels[:-1]:
                    run, slot = level[at // 8 * 8 :][:8], at % 8
                    siblings += "".join(run[:slot] + run[slot + 1 :])
                    folded = _sha(*run[:slot], folded, *run[slot + 1 :])
                    at //= 8
            out.append((str(row[0]), row[2], trees[k][-1][0], siblings, folded))
    return top[-1][0] if rows else None, sorted(out)


def _rows(sizes):
    """Rows of parts of the given sizes; every fifth is presented with another hash, and ids may be missing or repeated."""
    rows = []
    for part, size in sizes.items():
        for i in range(size):
            digest = _sha(str(part), str(i))
            rows.append((None if i == 3 else i // 2 * 2, part, digest, _sha("x", digest) if i % 5 == 0 else digest, "clash", None))
    return rows + rows[:1]


@pytest.mark.parametrize(
    "sizes",
    [{"en": 70, None: 9, "": 1, "zh": 8}, {str(i): 1 + i % 3 for i in range(11)}, {"one": 12}],
    ids=["uneven parts", "more than eight parts", "one part"],
)
def test_every_row_is_proven_up_to_the_root(spark, sizes):
    rows = _rows(sizes)
    root, want = _expected(rows)
    built = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA))
    assert built.root == root
    got = manifest.check_rows(built).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == want
    assert {r["folded_root"] == root for r in got} == {True, False}


def test_one_row_and_none(spark):
    alone = manifest.build_manifest(spark.createDataFrame([(1, "en", "aa", "bb", None, None)], SCHEMA))
    assert [tuple(r) for r in manifest.check_rows(alone).collect()] == [(1, "aa", "aa", "", "bb")]
    assert alone.root == "aa"
    empty = manifest.build_manifest(spark.createDataFrame([], SCHEMA))
    assert empty.root is None and manifest.check_rows(empty).count() == 0


def test_row_hashes_keep_values_apart(spark):
    from pyspark.sql import functions as F

    rows = [("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc"), ("é", "")]
    got = spark.createDataFrame(rows, "a string, b string").select(manifest.row_hash(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in got] == [_sha("2:ab1:c"), _sha("1:a2:bc"), _sha("-3:abc"), _sha("0:3:abc"), _sha("2:é0:")]
