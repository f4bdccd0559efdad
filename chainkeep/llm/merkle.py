"""A Merkle manifest of a table: one digest for the whole, and a proof for each row.

Rows are the leaves.  The rows of one group form a binary tree in a fixed
order; the group's digests, in order of the groups, form one more tree whose root
stands for the table.  A last node without a partner is hashed alone.

Trees grow by 1,024 neighbouring nodes at a time.  Proofs come from pointer
jumping: at first every node holds its sibling, which is the way to its parent.
Each pass joins the nodes with those that their way leads to and puts both ways
together, so the distance doubles until every leaf reaches the root: about five
passes for any table.  A pass whose upper side has few nodes finds them broadcast
by Spark, and any other joins each of them with no more than 2^distance nodes.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainkeep.session import materialize

#: A task hashes up to 2^STEP neighbouring nodes, STEP levels up.
STEP = 10
NODE = "tree string, size bigint, level int, at bigint, digest binary, sibling binary"


def leaf_digest(*columns: Column | str) -> Column:
    """Hex SHA-256 of a row's values: ``-`` for null, else the length in UTF-8 bytes, ``:`` and the value."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each leaf's place ``at`` in its tree (from 0) and the tree's ``size``.

    Leaves are sorted by range.  Places come from counts of the pieces of a
    tree that each range holds, so no task sees a whole tree.
    """
    held = [c for c in leaves.columns if c != "row"]
    by = ["tree", *order, "digest", "row"]
    placed = materialize(leaves.repartitionByRange(*by).sortWithinPartitions(*by)
                         .select(*held, F.monotonically_increasing_id().alias("place")), "leaves-in-order")
    placed = placed.withColumn("range", F.shiftright("place", 33))
    pieces = placed.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("place").alias("lowest"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("tree", "range", F.sum("n").over(whole).alias("size"),
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("lowest")).alias("shift"))
    return placed.join(pieces, ["tree", "range"]).select(*held, "size", (F.col("place") + F.col("shift")).alias("at"))


def _height(size: int) -> int:
    return (int(size) - 1).bit_length()


def _growing(step: int):
    """Neighbouring nodes to all above them, ``step`` levels up: the siblings of each, and the digest of the highest."""
    def grown(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("at")
        tree, size, level, at = nodes[["tree", "size", "level", "at"]].iloc[0]
        row, found = list(nodes["digest"]), []
        for _ in range(min(step, _height(size) - level)):
            found += [(tree, size, level, at + i, None, row[i ^ 1] if i ^ 1 < len(row) else None) for i in range(len(row))]
            row = [sha256("".join(d.hex() for d in row[i:i + 2]).encode()).digest() for i in range(0, len(row), 2)]
            level, at = level + 1, at // 2
        found.append((tree, size, level, at, row[0], None))
        return pd.DataFrame(found, columns=["tree", "size", "level", "at", "digest", "sibling"])
    return grown


def _forest(leaves: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
    """Leaves (tree, size, at, digest) to each tree's root (tree, digest) and each leaf's way up (tree, at, way)."""
    tallest = _height(leaves.agg(F.max("size")).first()[0] or 1)
    todo, parts = leaves.select("tree", "size", F.lit(0).alias("level"), "at", "digest"), []
    for top in range(0, max(tallest, 1), step):
        grown = materialize(todo.groupBy("tree", F.shiftright("at", step)).applyInPandas(_growing(step), NODE), "tree-nodes")
        parts.append(grown)
        todo = grown.filter((F.col("level") == top + step) & (F.col("size") > 1 << (top + step))).drop("sibling")
    nodes = parts[0]
    for part in parts[1:]:
        nodes = nodes.unionByName(part)
    rooted = F.col("digest").isNotNull() & (F.col("level") == F.ceil(F.log2(F.col("size").cast("double"))))
    ways = nodes.filter("digest is null").select("tree", "level", "at", F.array("sibling").alias("way"))
    distance = 1
    while distance < tallest:
        place = F.col("level") % (2 * distance)
        upper = ways.filter(place == distance).select("tree", (F.col("level") - distance).alias("level"), F.col("at").alias("above"),
                                                      F.col("way").alias("further"))
        lower = ways.filter(place == 0).withColumn("above", F.shiftright("at", distance))
        ways = materialize(lower.join(upper, ["tree", "level", "above"], "left").select(
            "tree", "level", "at", F.concat("way", F.coalesce("further", F.array().cast("array<binary>"))).alias("way")), "ways")
        distance *= 2
    return nodes.filter(rooted).select("tree", "digest"), ways.select("tree", "at", "way")


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _proof(way: str, at: str) -> Column:
    """Siblings from the lowest level up, with the side they stand on."""
    return F.transform(F.coalesce(F.col(way), F.array().cast("array<binary>")), lambda s, level: F.struct(
        _hex(s).alias("sibling"), (F.getbit(F.col(at), level) == 1).alias("left")))


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf digest and a proof lead to; equal to the table's root if neither was changed."""
    def up(below: Column, step: Column) -> Column:
        pair = F.when(step["left"], F.concat(step["sibling"], below)).otherwise(F.concat(below, step["sibling"]))
        return F.sha2(F.when(step["sibling"].isNull(), below).otherwise(pair), 256)
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def proof_digest(proof: Column | str) -> Column:
    """Hex SHA-256 of all siblings of a proof, lowest first."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: s["sibling"]), ""), 256)


def manifest(rows: DataFrame, columns: list[str], group: str, order: str, keep: dict[str, Column],
             step: int = STEP) -> DataFrame:
    """One row for each row: the columns ``keep`` names, leaf, subroot, root and proof.

    ``columns`` go into the leaf.  Rows ascend by ``order`` in their group, null
    first, and then by their digest; groups ascend as text, null first.  Repeated
    rows are leaves of their own.  ``proof`` lists the siblings (null where a node
    had none) from the leaf up to the root.  An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = materialize(rows.select(tree.alias("tree"), F.col(order).alias("order"), F.struct(*[c.alias(n) for n, c in keep.items()]).alias("kept"),
                                     F.unhex(leaf_digest(*columns)).alias("digest"), F.monotonically_increasing_id().alias("row")), "leaves")
    leaves = materialize(_numbered(leaves, ["order"]), "numbered-leaves")
    subroots, ways = _forest(leaves, step)
    groups = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest", F.lit(0).alias("row")), ["order"])
    groups = materialize(groups, "groups")
    root, group_ways = _forest(groups, step)
    above = (groups.join(group_ways, ["tree", "at"], "left").join(root.select("tree", F.col("digest").alias("root")), "tree")
             .select(F.col("order").alias("tree"), F.col("digest").alias("subroot"), "root", _proof("way", "at").alias("upper")))
    above = materialize(above, "group-proofs")
    return (leaves.join(ways, ["tree", "at"], "left").join(above, "tree")
            .select("kept.*", _hex(F.col("digest")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"), _hex(F.col("root")).alias("root"),
                    F.concat(_proof("way", "at"), "upper").alias("proof")))
