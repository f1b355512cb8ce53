"""A Merkle manifest of a dataset: one digest for all rows, and for each row a short proof that it belongs to them.

Rows are the leaves of one tree per group, in the order of their ids; 16 nodes in a row become one node of the next
level, and the groups' roots form one more tree in the same way. The base-16 digits of a leaf's rank say where it
hangs. Blocks of 16^3 leaves are built by grouping one digit away after the other, each time nesting the nodes as
structs in their parent. The finished block is then taken apart from the top down, and each node leaves with the
digests of its siblings. So neither step joins nodes of a block, and no row ever holds more than a block.

A group with more leaves has further trees above its blocks, with the blocks' digests as their leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.stored import stored

FAN_OUT = 16
# Levels inside one block; a block holds at most FAN_OUT ** LEVELS leaves.
LEVELS = 3
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(*values: Column) -> Column:
    """The SHA-256 of texts put one behind the other, as lower-case hex digits."""
    return F.sha2(F.concat(*values), 256)


def row_digest(*fields: Column) -> Column:
    """The digest of a row: each field with its length in bytes before it, so that no two rows read alike."""
    texts = [field.cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds each node's ``rank`` in its ``tree``, from 0, and the tree's number of nodes ``n``.

    Sorted ranges of nodes are counted where they lie; only those counts are summed up, and no task sorts a whole tree.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = stored(ranges.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "ranges")
    one = Window.partitionBy("tree")
    before = F.sum("size").over(one.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.groupBy("tree", "part").agg(F.min("at").alias("head"), F.count("*").alias("size")).select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("head")).alias("shift"), F.sum("size").over(one).alias("n"))
    return ranges.join(starts, ["tree", "part"]).select("tree", "n", (F.col("at") + F.col("shift")).alias("rank"), "node")


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, n, block, node): the nodes of each block, nested under its top node."""
    digits = [f"digit{k}" for k in range(levels)]
    places = [F.floor(F.col("rank") / FAN_OUT**k) % FAN_OUT for k in range(levels)]
    rows = nodes.select("tree", "n", F.floor(F.col("rank") / FAN_OUT**levels).alias("block"), "node",
                        *[place.alias(name) for place, name in zip(places, digits, strict=True)]).repartition("tree", "block")
    for k in range(levels):
        keys = ["tree", "n", "block", *digits[k + 1:]]
        rows = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(digits[k], "node")))["node"].alias("children"))
        # A tree is finished as soon as one node is left; the levels above it change nothing.
        own = F.when(F.col("n") > FAN_OUT**k, digest(F.array_join(F.col("children.digest"), ""))).otherwise(F.col("children")[0]["digest"])
        rows = rows.select(*keys, F.struct(own.alias("digest"), "children").alias("node"))
    return rows


def _unfolded(blocks: DataFrame, levels: int) -> DataFrame:
    """(tree, top, path, node): the leaves of blocks, each with the digests beside its way up put before ``path``."""
    around = F.col("node.children.digest")

    def with_siblings(child: Column, at: Column) -> Column:
        return F.struct(child.alias("node"), F.array_join(F.slice(around, F.lit(1), at), "").alias("left"),
                        F.array_join(F.slice(around, at + 2, F.lit(FAN_OUT)), "").alias("right"))

    rows = blocks
    for k in reversed(range(levels)):
        rows = rows.select("tree", "n", "top", "path", F.explode(F.transform("node.children", with_siblings)).alias("child"))
        longer = F.concat(F.array(F.struct("child.left", "child.right")), "path")
        rows = rows.select("tree", "n", "top", F.when(F.col("n") > FAN_OUT**k, longer).otherwise(F.col("path")).alias("path"), "child.node")
    return rows.select("tree", "top", "path", "node")


def _grown(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The blocks of all trees; each further table has the trees above the blocks of the one before."""
    most, tables = nodes.agg(F.max("n")).first()[0] or 0, []
    while True:
        tables.append(stored(_blocks(nodes, levels), "blocks"))
        if most <= FAN_OUT**levels:
            return tables
        most = -(-most // FAN_OUT**levels)
        nodes = tables[-1].select("tree", F.ceil(F.col("n") / FAN_OUT**levels).alias("n"), F.col("block").alias("rank"),
                                  F.struct("node.digest", "block").alias("node"))


def _leaves(tables: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The leaves of all trees with their whole path; ``tops`` has (tree, top, path), what lies above each tree."""
    rows = _unfolded(tables[-1].join(tops, "tree"), levels)
    for blocks in reversed(tables[:-1]):
        above = rows.select("tree", F.col("node.block").alias("block"), "top", "path")
        rows = _unfolded(blocks.join(above, ["tree", "block"]), levels)
    return rows


def manifest(docs: DataFrame, leaf: Column, now: Column, tree: Column, levels: int = LEVELS) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof, folded_root, verified): the place of each row in the dataset's tree.

    ``leaf`` is the digest that a row had when the manifest was made and ``now`` the digest that it has when checked.
    ``tree`` is the text of a row's group; null groups come first, then bytewise. ``proof`` lists, from the leaf's level
    up to the root's, the digests on the left and on the right of its way. ``folded_root`` is what they make of ``now``;
    ``verified`` says whether that is the root. Rows with one doc_id are leaves of their own, in the order of their
    digests, and null ids come first. An empty table gives no rows. Extra columns don't matter.
    """
    key = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))
    digests = stored(docs.select(key.alias("tree"), F.col("doc_id").cast("long").alias("id"), leaf.alias("leaf"), now.alias("now")), "digests")
    changed = F.when(F.col("now") != F.col("leaf"), F.col("now"))
    nodes = digests.select("tree", "id", "leaf", F.struct(F.col("leaf").alias("digest"), F.col("id").alias("doc_id"), changed.alias("now")).alias("node"))
    trees = _grown(_ranked(nodes, "id", "leaf"), levels)

    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.struct("node.digest", F.col("tree").alias("name")).alias("node"))
    crown = _grown(_ranked(subroots, "name"), levels)
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    above = _leaves(crown, crown[-1].select("tree", F.col("node.digest").alias("top"), no_path.alias("path")), levels)
    tops = above.select(F.col("node.name").alias("tree"), F.struct(F.col("node.digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "path")

    folded = F.aggregate("path", F.coalesce("node.now", "node.digest"), lambda below, at: digest(at["left"], below, at["right"]))
    return _leaves(trees, tops, levels).select(
        F.col("node.doc_id").alias("doc_id"), F.col("node.digest").alias("leaf"), "top.subroot", "top.root", F.col("path").alias("proof"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def corpus_manifest(spark, data_dir: str) -> DataFrame:
    """The manifest of all documents, one tree per source, checked after a fifth of them had their capitals changed.

    The changed fifth shows that a proof fails for a row that isn't what it was.
    """
    from auditlake.sources.tables import read_table
    docs = read_table(spark, data_dir, "documents")
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", LETTERS, LETTERS.lower())).otherwise(F.col("text"))
    found = manifest(docs, row_digest(*others, F.col("text")), row_digest(*others, changed), F.col("source"))
    siblings = F.array_join(F.transform("proof", lambda at: F.concat(at["left"], at["right"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")
