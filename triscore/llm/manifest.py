"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of each group, in order, are the leaves of a binary hash tree; the roots of
the groups, in order, are the leaves of one more tree, whose root stands for the
dataset. Only every ``HEIGHT``-th level is saved. A proof needs the levels between:
they are worked out again from the saved nodes below, one aligned subtree at a time,
and dropped once the siblings on the way up are written out.

No task holds more than one subtree at a time, however many rows a group has.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from triscore.llm.shared import saved

HEIGHT = 8
STEPS = ArrayType(StructType().add("left", "string").add("right", "string"))
# What a node hands down to the nodes below it, after the tree and the place that name it.
PROOF = StructType().add("tree", "string").add("at", "long").add("root", "string").add("subroot", "string").add("steps", STEPS)


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, ``:`` and its text, or as ``-`` if null."""
    return F.sha2(F.concat(*map(_framed, values)), 256)


def _framed(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def prove(leaves: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """The columns of ``leaves`` with ``subroot``, ``root`` and ``steps`` for each row.

    The leaves of a ``group`` ascend by ``order``, then by ``digest``; groups ascend
    too, null first. ``steps`` leads from the leaf to the root: at each step the
    digest has a sibling to its ``left`` or ``right``, or none. A group of one leaf
    has that leaf as its root. Repeated rows and rows without an ``order`` are leaves
    like any other. Columns of ``leaves`` may have any name; those named like a new
    one are replaced.
    """
    kept = [name for name in leaves.columns if name not in ("subroot", "root", "steps")]
    rows = leaves.select(
        F.struct(*kept).alias("row"), F.col(group).alias("tree"), F.col(order).alias("sort"), F.col(digest).alias("digest")
    )
    levels = _levels(_placed(rows))
    subroots = levels[-1].select(
        F.col("tree").alias("row"), F.lit(None).cast("int").alias("tree"), F.col("tree").alias("sort"), "digest"
    )
    groups = _levels(_placed(subroots))
    whole = groups[-1].withColumns({"root": F.col("digest"), "subroot": F.lit(""), "steps": F.array().cast(STEPS)})
    proved = _unfolded(groups, whole)
    tops = proved.withColumns({"tree": F.col("row"), "at": F.lit(0).cast("long"), "subroot": F.col("digest")})
    return _unfolded(levels, tops).select("row.*", "subroot", "root", "steps")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest and the siblings on its way lead to."""
    joined = lambda below, step: F.concat(
        F.coalesce(step["left"], F.lit("")), below, F.coalesce(step["right"], F.lit(""))
    )
    return F.aggregate(steps, leaf, lambda below, step: F.sha2(joined(below, step), 256))


def siblings(steps: Column) -> Column:
    """The digests of all siblings on the way from a leaf to the root, joined."""
    return F.array_join(F.transform(steps, lambda step: F.coalesce(step["left"], step["right"], F.lit(""))), "")


def _placed(rows: DataFrame) -> DataFrame:
    """Numbers the rows of each tree from 0, ``at``, and counts them, ``width``. Each part is sorted on its own,
    and the sizes of the parts before it give the number of its first row."""
    ordered = rows.repartitionByRange("tree", "sort", "digest").sortWithinPartitions("tree", "sort", "digest")
    ordered = saved(
        ordered.withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()}), "ordered-leaves"
    )
    parts = ordered.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("line").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("tree").alias("of"),
        F.col("part").alias("of_part"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("width"),
    )
    same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part"))
    return ordered.join(parts, same).select("row", "tree", (F.col("line") + F.col("shift")).alias("at"), "width", "digest")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and every ``HEIGHT``-th level above them, saved, up to the one where each tree has one node."""
    levels = [saved(leaves, "leaves")]
    while not levels[-1].where("width > 1").isEmpty():
        level = levels[-1].select("tree", _subtree().alias("parent"), "at", "width", "digest")
        schema = StructType([level.schema["tree"]]).add("at", "long").add("width", "long").add("digest", "string")
        levels.append(saved(level.groupBy("tree", "parent").applyInArrow(_subtree_root, schema), "tree-level"))
    return levels


def _subtree() -> Column:
    return F.shiftright("at", HEIGHT)


def _subtree_root(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    top = subtree(nodes["digest"].to_pylist(), nodes["width"][0].as_py())[-1]
    width = (nodes["width"][0].as_py() - 1 >> HEIGHT) + 1
    return pa.table({"tree": nodes["tree"][:1], "at": nodes["parent"][:1], "width": [width], "digest": top})


def subtree(digests: list[str], width: int) -> list[list[str]]:
    """All levels over some neighbouring nodes of a level that has ``width`` nodes; a node without a
    neighbour is hashed alone, but the only node of a level is the root."""
    levels = [digests]
    for _ in range(min(HEIGHT, (width - 1).bit_length())):
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _unfolded(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Leads the proofs of the ``tops`` of the trees down to the leaves, level by level."""
    above = tops
    for level in reversed(levels):
        fields = [field for field in level.schema if field.name != "width"]
        children = level.withColumn("parent", _subtree()).groupBy("tree", "parent")
        above = children.cogroup(above.select(PROOF.names).groupBy("tree", "at")).applyInArrow(
            _prove_children, StructType(fields + PROOF.fields[2:])
        )
    return above


def _prove_children(children: pa.Table, parent: pa.Table) -> pa.Table:
    children = children.sort_by("at")
    levels = subtree(children["digest"].to_pylist(), children["width"][0].as_py())
    above = parent["steps"][0].as_py()
    steps = []
    for place in range(children.num_rows):
        own = []
        for level in levels[:-1]:
            beside = level[place ^ 1] if place ^ 1 < len(level) else None
            own.append({"left": beside if place & 1 else None, "right": None if place & 1 else beside})
            place >>= 1
        steps.append(own + above)
    count = children.num_rows
    out = children.drop_columns(["parent", "width"])
    for name in ("root", "subroot"):
        out = out.append_column(name, pa.array([parent[name][0].as_py()] * count, pa.string()))
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return out.append_column("steps", pa.array(steps, kind))
