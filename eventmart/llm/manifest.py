"""Merkle manifest of a table: one root hash that changes with any row, and a proof for every row.

Rows are hashed, put in order within their part and hashed together eight at a time, level by
level, until each part has one hash; the parts' hashes are joined in the same way to the root.
Each built level is stored as rows of nodes that name their parent. To check rows, a recursive
query climbs from them to the root: at each node it adds the siblings' hashes to the proof and
folds the presented hash into the parent's. Leaves with the same parent climb in one row, as
they share everything above it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.staging import staged
from eventmart.operators.numbering import number_rows

FANOUT = 8
TOP = -1  # the tree over the parts' own hashes
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb(parent, slot, leaves, run, above) AS (
    SELECT parent, slot, leaves, run, '' FROM {start}
    UNION ALL
    SELECT node.parent, node.slot,
           transform(leaves, leaf -> named_struct(
               'doc_id', leaf.doc_id, 'tree', leaf.tree, 'slot', leaf.slot,
               'folded', sha2(concat(
                   array_join(slice(children, 1, climb.slot), ''), leaf.folded,
                   array_join(slice(children, climb.slot + 2, {fanout}), '')), 256))),
           run,
           concat(above, array_join(slice(children, 1, climb.slot), ''),
                  array_join(slice(children, climb.slot + 2, {fanout}), ''))
    FROM climb JOIN {nodes} AS node ON climb.parent = node.name
)
SELECT leaves, run, above FROM climb WHERE parent IS NULL
"""


@dataclass
class Manifest:
    """``leaves``: the rows with their ``tree``, ``parent`` and ``slot``; ``nodes``: the inner nodes with the
    hashes of their ``children``; ``parts``: the hash of each ``tree``; ``root``: None for an empty table."""

    leaves: DataFrame
    nodes: DataFrame
    parts: DataFrame
    root: str | None


def row_hash(*values: Column) -> Column:
    """SHA-256 of the values in turn, each with its length in bytes, so that no two rows read the same."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _name(tree: Column, level: int, place: Column) -> Column:
    return F.concat_ws("/", tree, F.lit(level), place)


def _linked(nodes: DataFrame, level: int, n_parts: int) -> DataFrame:
    """``nodes`` of one level with the name of their parent (NULL for the root) and their slot below it."""
    inside = F.col("n") > 1
    of_part = (F.col("tree") != TOP) & F.lit(n_parts > 1)
    parent = F.when(inside, _name(F.col("tree"), level + 1, F.expr(f"place DIV {FANOUT}")))
    parent = parent.when(of_part, _name(F.lit(TOP), 1, F.expr(f"tree DIV {FANOUT}")))
    slot = F.when(inside, F.col("place") % FANOUT).otherwise(F.pmod("tree", F.lit(FANOUT)))
    return nodes.withColumns({"parent": parent, "slot": slot.cast("int")})


def _grown(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The levels above ``nodes``, of whose trees the largest has ``largest`` nodes."""
    levels = []
    while largest > 1:
        largest = -(-largest // FANOUT)
        runs = nodes.where("n > 1").groupBy("tree", "n", F.expr(f"place DIV {FANOUT}").alias("run"))
        children = F.array_sort(F.collect_list(F.struct("place", "hash"))).getField("hash")
        nodes = runs.agg(children.alias("children")).select(
            "tree",
            F.col("run").alias("place"),
            F.ceil(F.col("n") / FANOUT).alias("n"),
            F.sha2(F.array_join("children", ""), 256).alias("hash"),
            "children",
        )
        nodes = staged(nodes, "manifest-level")
        levels.append(nodes)
    return levels


def build_manifest(rows: DataFrame) -> Manifest:
    """The manifest of ``rows`` (``doc_id``, ``part``, ``hash``), ordered by doc_id within each part.

    ``presented`` is the hash of the same row as somebody else holds it; ``check_rows`` tests it.
    Parts are ordered by name, NULL first; a NULL doc_id comes first in its part, and rows with the
    same id are ordered by hash. Every repeated row is a leaf of its own. Other columns are ignored.
    """
    rows = rows.select("doc_id", "part", "hash", "presented")
    ranked = number_rows(rows, ["part", "doc_id", "hash"], "rank", start=0)
    sizes = ranked.groupBy("part").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n"))
    sizes = staged(number_rows(sizes, ["first"], "tree", start=0).withColumnRenamed("part", "of_part"), "manifest-parts")
    n_parts, largest = sizes.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    leaves = ranked.join(sizes, F.col("part").eqNullSafe(F.col("of_part"))).withColumn("place", F.col("rank") - F.col("first"))
    leaves = staged(_linked(leaves.drop("rank", "first", "of_part"), 0, n_parts), "manifest-leaves")

    own = ["tree", "place", "n", "hash"]
    levels = _grown(leaves.select(*own), largest)
    tops = [level.where("n = 1").select("tree", "hash") for level in [leaves, *levels]]
    parts = staged(reduce(DataFrame.union, tops), "manifest-parts")
    over = _grown(parts.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n_parts).alias("n"), "hash"), n_parts)
    nodes = [
        _linked(nodes, level, n_parts).select(_name(F.col("tree"), level, F.col("place")).alias("name"), "parent", "slot", "children")
        for group in (levels, over)
        for level, nodes in enumerate(group, 1)
    ]
    none = leaves.where(F.lit(False)).select(F.lit("").alias("name"), "parent", "slot", F.array("hash").alias("children"))
    root = (over[-1] if over else parts).select("hash").first()
    return Manifest(leaves, reduce(DataFrame.union, nodes, none), parts, root[0] if root else None)


def check_rows(manifest: Manifest) -> DataFrame:
    """(doc_id, hash, part_hash, siblings, folded_root) for every leaf.

    ``siblings`` are the hashes that prove the row, from its own level upwards; ``folded_root`` is the
    root as it follows from them and the presented hash. Only the right hash gives the manifest's root.
    """
    spark = manifest.leaves.sparkSession
    alone = manifest.leaves.where("parent IS NULL").select(
        "doc_id", "tree", "hash", F.lit("").alias("siblings"), F.col("presented").alias("folded_root")
    )
    runs = manifest.leaves.where("parent IS NOT NULL").groupBy("parent").agg(
        F.collect_list(F.struct("doc_id", "tree", "slot", F.col("presented").alias("folded"))).alias("leaves")
    )
    first = manifest.nodes.withColumnRenamed("parent", "next")
    beside = lambda leaf: (
        F.array_join(F.slice("children", F.lit(1), leaf["slot"]), ""),
        F.array_join(F.slice("children", leaf["slot"] + 2, F.lit(FANOUT)), ""),
    )

    def fold(leaf: Column) -> Column:
        left, right = beside(leaf)
        return leaf.withField("folded", F.sha2(F.concat(left, leaf["folded"], right), 256))

    start = runs.join(first, F.col("parent") == F.col("name")).select(
        F.col("next").alias("parent"), "slot", F.transform("leaves", fold).alias("leaves"), F.col("children").alias("run")
    )
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, -1)
    try:
        climbed = spark.sql(CLIMB, start=staged(start, "manifest-start"), nodes=manifest.nodes, fanout=FANOUT)
        climbed = staged(climbed, "manifest-climb")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    each = climbed.select(F.explode("leaves").alias("leaf"), F.col("run").alias("children"), "above")
    left, right = beside(F.col("leaf"))
    proven = each.select(
        "leaf.doc_id",
        "leaf.tree",
        F.get("children", F.col("leaf.slot")).alias("hash"),
        F.concat(left, right, "above").alias("siblings"),
        F.col("leaf.folded").alias("folded_root"),
    )
    parts = manifest.parts.withColumnRenamed("hash", "part_hash")
    return proven.union(alone).join(parts, "tree").select("doc_id", "hash", "part_hash", "siblings", "folded_root")
