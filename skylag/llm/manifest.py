"""Merkle manifest of a document table: one root, and a witness for every document.

Each document is a leaf.  The leaves of a language, in order of their id, are
hashed two by two until one root remains, and the roots of all languages
likewise.  A document's witness lists the siblings on its way up, so whoever
knows the root can check the document without the others.

Blocks of leaves are read as streams.  A node that arrives closes the open
subtrees it completes, and each side's root extends the witnesses of the other.
The root of a block is appended to the next level's stream in the same way, so
a language of any size is spread over many tasks.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.session import work_folder

#: Levels of a tree that one task builds at once, over 4,096 nodes.
BLOCK_LEVELS = 12
_WITNESSES = pa.list_(pa.field("element", pa.string()))
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    """SHA-256 in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's fields, each with its length in bytes; ``changed`` replaces fields."""
    values = [F.col(name) if name not in changed else changed[name] for name in LEAF_FIELDS]
    texts = [value.cast("string") for value in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]))


def join_nodes(*nodes: str) -> str:
    """The node above one or two others."""
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


class OpenSubtrees:
    """Complete subtrees of a stream of nodes, and the witness of every node so far.

    A witness lists siblings from the bottom up; it is empty text where a node
    has none.
    """

    def __init__(self):
        self.witnesses: list[list[str]] = []
        self.open: list[tuple[int, int, str]] = []  # level, first node, root

    def append(self, node: str) -> None:
        self.open.append((0, len(self.witnesses), node))
        self.witnesses.append([])
        self._join_siblings()

    def _join_siblings(self) -> None:
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            _, middle, right = self.open.pop()
            level, first, left = self.open.pop()
            for witness in self.witnesses[first:middle]:
                witness.append(right)
            for witness in self.witnesses[middle:]:
                witness.append(left)
            self.open.append((level + 1, first, join_nodes(left, right)))

    def close(self, height: int) -> str:
        """The root at ``height``, once no more nodes follow; nodes without a sibling are hashed alone."""
        while self.open[-1][0] < height:
            level, first, root = self.open.pop()
            for witness in self.witnesses[first:]:
                witness.append("")
            self.open.append((level + 1, first, join_nodes(root)))
            self._join_siblings()
        return self.open[-1][2]


def _witness_block(nodes: pa.Table, levels: int) -> pa.Table:
    """Add the witnesses within a block and the block's root, ``top``."""
    nodes = nodes.sort_by("position")
    subtrees = OpenSubtrees()
    for node in nodes["node"].to_pylist():
        subtrees.append(node)
    size = nodes["size"][0].as_py()
    top = subtrees.close(min(levels, (size - 1).bit_length()))
    return (nodes.append_column("witness", pa.array(subtrees.witnesses, _WITNESSES))
            .append_column("top", pa.array([top] * len(nodes), pa.string())))


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _number(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add each node's ``position`` in its tree and the tree's ``size``.

    Sorted ranges are numbered on their own and then shifted by the rows before
    them, so one huge tree keeps all tasks busy.  Equal rows are spread as well.
    """
    keys = ["tree", *order, "tie"]
    ranges = _store(nodes.withColumn("tie", F.monotonically_increasing_id())
                    .repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("row", F.monotonically_increasing_id()).drop("tie"), f"{folder}/sorted")
    part = F.shiftright("row", 33)
    counts = ranges.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    shifts = counts.select("tree", "part", (before - F.col("first")).alias("shift"),
                           F.sum("rows").over(whole).alias("size"))
    return (ranges.withColumn("part", part).join(shifts, ["tree", "part"])
            .select("tree", (F.col("row") + F.col("shift")).alias("position"), "size", "kept", "node"))


def _build(nodes: DataFrame, order: list[str], folder: str, block_levels: int) -> DataFrame:
    """``kept``, ``node``, ``root`` and ``witness`` of every node, given with its ``tree``.

    A witness entry is a struct: the ``sibling``, and whether it comes ``before``.
    """
    blocks = _number(nodes, order, folder)
    many, block = f"size > {1 << block_levels}", F.shiftright("position", block_levels)
    levels: list[DataFrame] = []
    while not levels or not levels[-1].where(many).isEmpty():
        if levels:  # the roots of the blocks are the nodes of the next level
            blocks = levels[-1].where(many).where(F.col("position") % (1 << block_levels) == 0).select(
                "tree", block.alias("position"), F.ceil(F.col("size") / (1 << block_levels)).alias("size"),
                F.struct(F.lit(0)).alias("kept"), F.col("top").alias("node"))
        schema = (blocks.select("tree", "position", "size", "kept", "node").schema
                  .add("witness", T.ArrayType(T.StringType())).add("top", T.StringType()))
        witnessed = blocks.groupBy("tree", block).applyInArrow(
            lambda nodes: _witness_block(nodes, block_levels), schema)
        levels.append(_store(witnessed, f"{folder}/level-{len(levels)}"))

    def with_sides(level: DataFrame) -> DataFrame:
        sides = F.transform("witness", lambda sibling, i: F.struct(
            sibling.alias("sibling"), (F.getbit(F.col("position"), i) == 1).alias("before")))
        return level.withColumn("witness", sides)

    found = with_sides(levels.pop())
    while levels:
        higher = found.select("tree", F.col("position").alias("block"), F.col("top").alias("root"),
                              F.col("witness").alias("further"))
        found = with_sides(levels.pop()).withColumn("block", block).join(higher, ["tree", "block"], "left")
        found = found.withColumn("top", F.coalesce("root", "top")).withColumn(
            "witness", F.when(F.col("further").isNull(), F.col("witness")).otherwise(F.concat("witness", "further")))
        found = found.drop("block", "root", "further")
    return found.select("tree", "position", "kept", "node", F.col("top").alias("root"), "witness")


def build_manifest(docs: DataFrame, keep: dict[str, Column] | None = None,
                   block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``(doc_id, lang, leaf, subroot, root, witness)`` of every document, and the columns of ``keep``.

    ``docs`` has the columns of ``LEAF_FIELDS``; others are not read unless
    ``keep`` names them.  A null field, text included, differs from an empty one.
    Documents without id come first in their language, those without language
    form the first tree, and rows that share an id are ordered by their leaf.
    """
    folder = work_folder(docs.sparkSession, "manifest")
    kept = [F.col("doc_id"), F.col("lang"), *[column.alias(name) for name, column in (keep or {}).items()]]
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
                         F.col("doc_id").alias("id"), leaf_digest().alias("node"), F.struct(*kept).alias("kept"))
    trees = _build(leaves, ["id", "node"], f"{folder}/documents", block_levels)
    languages = trees.where("position = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("node"),
        F.struct("tree").alias("kept"))
    tops = _build(languages, ["name"], f"{folder}/languages", block_levels).select(
        "kept.tree", F.col("root").alias("whole"), F.col("witness").alias("further"))
    return trees.join(tops, "tree").select(
        "kept.doc_id", "kept.lang", F.col("node").alias("leaf"), F.col("root").alias("subroot"),
        F.col("whole").alias("root"), F.concat("witness", "further").alias("witness"),
        *[F.col("kept")[name].alias(name) for name in keep or {}])


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to with a witness; the manifest's own root if the leaf is unchanged."""
    return F.aggregate(witness, leaf, lambda node, step: digest(
        F.when(step["before"], F.concat(step["sibling"], node)).otherwise(F.concat(node, step["sibling"]))))


def witness_digest(witness: Column) -> Column:
    """Digest of all siblings of a witness, from the bottom up."""
    return digest(F.array_join(F.transform(witness, lambda step: step["sibling"]), ""))
