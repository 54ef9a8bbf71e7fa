"""A trie of conversations that begin alike, with totals for each of its nodes.

A node stands for a distinct sequence of first turns. It tells how many conversations begin
with it, and how much text a model need not read again if it keeps what it has read.

The trie is built by halving, as in van Emde Boas layouts, so the number of steps grows with the
logarithm of the longest conversation:

1. *Cut.* Every sequence is cut at half its depth, and the part before the cut gets a name: a
   digest of the name it hangs from and of its turns. Equal prefixes are merged to one.
2. *Recur.* What lies above the cut belongs to an upper trie, what lies below to a forest under the
   cut's name. All of them are halved again in the same Spark job, until a piece is one turn: a node.
3. *Graft.* A node adds its own figures to the cuts above it, one for each halving. Going back,
   each cut hands its sum to the two halves of the path that it ends, down to single nodes.

Only digests and lengths of turns take part; texts stay where they are. Keys that many rows share
(a common first turn, a parent with many children) are summed up before they are shuffled, or joined by a
broadcast list of fewer than `HOT_SHARE` such parents.

Defined results: turns are ordered by number (null first), then by role and text; null roles and texts
are empty. Turns without a conversation id are left out. Repeated turns count as often as they
occur. An empty table gives an empty result. The digests of one conversation's turns pass through one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import new_run_dir

HOT_SHARE = 1000

Batches = Iterator[pa.RecordBatch]


def _name(root: Column, steps: Column) -> Column:
    """The name of the node that these steps lead to from `root`."""
    return F.sha2(F.concat(root, F.array_join(F.transform(steps, lambda s: s["key"]), "")), 256)


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id and its turns in order, each as a digest and a length.

    `conversations` may list ids of conversations that have no turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    step = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"),
                    F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("key"), F.length(text).cast("bigint").alias("chars"))
    rows = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.transform(F.array_sort(F.collect_list("step")), lambda s: F.struct(s["key"].alias("key"), s["chars"].alias("chars")))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(ordered.alias("steps"))


def _halve(pieces: DataFrame, level: int) -> DataFrame:
    """Cuts pieces of up to 2 * 2**level turns in two, and merges those that are equal."""
    height = 1 << level
    size, steps = F.size("steps"), F.col("steps")
    cut = pieces.withColumn("cut", F.when(size >= height, _name(F.col("root"), F.slice(steps, 1, height))))
    upper = F.struct("root", "depth", F.slice(steps, 1, height).alias("steps"), F.col("cut").alias("end"), "above")
    lower = F.struct(F.col("cut").alias("root"), (F.col("depth") + height).alias("depth"), F.slice(steps, height + 1, height).alias("steps"), "end",
                     F.concat("above", F.array(F.struct(F.lit(level).alias("level"), F.col("cut").alias("name")))).alias("above"))
    halves = cut.select("n_convs", "conv_id", F.explode(F.when(size > height, F.array(upper, lower)).otherwise(F.array(upper))).alias("half"))
    return (halves.select("n_convs", "conv_id", "half.*").groupBy("root", "depth", "steps", "end", "above")
            .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")))


def _last_node(levels: int) -> Column:
    """The name of the node at which a conversation ends."""
    size, steps = F.size("steps"), F.col("steps")

    def descend(at: Column, height: Column) -> Column:
        further = F.struct(_name(at["name"], F.slice(steps, at["depth"] + 1, height)).alias("name"), (at["depth"] + height).alias("depth"))
        return F.when(size - at["depth"] >= height, further).otherwise(at)

    heights = F.array(*[F.lit(1 << level) for level in reversed(range(levels))]).cast("array<int>")
    return F.aggregate(heights, F.struct(F.lit("").alias("name"), F.lit(0).alias("depth")), descend)["name"]


def _lists(batches: Batches) -> Batches:
    """Joins the ids of consecutive rows of one node."""
    for batch in batches:
        names, ids = batch.column("name").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [i for i in range(len(names)) if not i or names[i] != names[i - 1]]
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, starts[1:] + [len(ids)])]
        yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in starts], pa.string()), pa.array([ids[i] for i in starts], pa.int64()), pa.array(texts, pa.string())],
                                         ["name", "conv_id", "ids"])


def _digests(batches: Batches) -> Batches:
    """The SHA-256 of each node's lists, which come in order."""
    name, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist()):
            if node == name:
                state.update(b",")
            else:
                done.append((name, state.hexdigest()))
                name, state = node, hashlib.sha256()
            state.update(ids.encode())
        yield _named([d for d in done if d[0] is not None])
    if name is not None:
        yield _named([(name, state.hexdigest())])


def _named(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["name", "ends_sha256"])


def _ends(conversations: DataFrame, levels: int) -> DataFrame:
    """For each node at which conversations end, the digest of their ids; a node's ids are joined by many tasks."""
    ends = conversations.select(_last_node(levels).alias("name"), F.col("conv_id").cast("bigint").alias("conv_id"))
    lists = ends.repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id").mapInArrow(_lists, "name string, conv_id bigint, ids string")
    return lists.repartition("name").sortWithinPartitions("name", "conv_id").mapInArrow(_digests, "name string, ends_sha256 string")


def _with_parents(nodes: DataFrame, total: int) -> DataFrame:
    """Adds each node's parent_conv_id. Nodes of a parent with very many children stay where they are."""
    parents = nodes.where("n_children > 0").select(F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    is_hot = F.col("n_children") * HOT_SHARE > total
    hot = parents.where(is_hot).select(F.col("above").alias("hot"), F.col("parent_conv_id").alias("hot_conv_id"))
    rows = nodes.join(F.broadcast(hot), F.col("parent") == F.col("hot"), "left")
    key = F.when(F.col("hot").isNull(), F.col("parent")).otherwise(F.concat(F.lit("-"), F.col("name")))
    others = parents.where(~is_hot).select("above", "parent_conv_id")
    return (rows.withColumn("key", F.coalesce(key, F.lit("-"))).join(others, F.col("key") == F.col("above"), "left")
            .withColumn("parent_conv_id", F.coalesce("hot_conv_id", "parent_conv_id")).drop("hot", "hot_conv_id", "key", "above"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie.

    conv_id: the smallest id of its conversations; depth: its number of turns; parent_conv_id: its parent's
    conv_id; n_convs: its conversations; n_children; n_leaves: nodes without children in its subtree; saved_tokens:
    the characters of last turns in its subtree, each for all conversations but one; ends_sha256: digest of
    the ids of conversations that end here. The root has no turns and no parent.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "prefix-trie")

    def kept(rows: DataFrame, name: str, *by: str) -> DataFrame:
        rows.write.partitionBy(*by).parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    convs = kept(sequences(turns, conversations), "conversations")
    root = convs.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max(F.size("steps")).alias("longest"))
    levels = (root.first()["longest"] or 0).bit_length()

    start = [F.lit("").alias("root"), F.lit(0).alias("depth"), "steps", F.lit(None).cast("string").alias("end"),
             F.array().cast("array<struct<level:int,name:string>>").alias("above")]
    pieces = convs.where(F.size("steps") > 0).select(*start, F.lit(1).cast("bigint").alias("n_convs"), "conv_id")
    by_level = {}
    for level in reversed(range(levels)):
        pieces = by_level[level] = kept(_halve(pieces, level), f"pieces-{level}")

    no_parent = root.where("n_convs > 0").select(F.lit("").alias("name"), F.lit(None).cast("string").alias("parent"), F.lit(0).alias("depth"), "n_convs", "conv_id",
                                                 F.lit(0).cast("bigint").alias("chars"), start[-1])
    nodes = no_parent
    if levels:
        nodes = nodes.union(pieces.select("end", "root", F.col("depth") + 1, "n_convs", "conv_id", F.col("steps")[0]["chars"], "above"))
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "name", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "leaves": F.col("n_children").isNull().cast("bigint"), "saved": (F.col("n_convs") - 1) * F.col("chars")})
    nodes = kept(nodes, "nodes")

    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    own = F.struct(F.lit(0).alias("level"), F.col("name").alias("name"))
    figures = kept(nodes.select(F.explode(F.concat("above", F.array(own))).alias("to"), "leaves", "saved").groupBy("to").agg(*sums)
                   .select("to.name", "leaves", "saved", "to.level"), "figures", "level")
    handed = figures.where("level < 0").drop("level")
    for level in reversed(range(1, levels)):
        mid = _name(F.col("root"), F.slice("steps", 1, 1 << (level - 1)))
        halves = by_level[level].where(F.col("end").isNotNull()).select(F.col("end").alias("name"), mid.alias("mid"))
        sent = figures.where(F.col("level") == level).drop("level").union(handed).groupBy("name").agg(*sums)
        handed = sent.join(halves, "name").select(F.explode(F.array("name", "mid")).alias("name"), "leaves", "saved")
    totals = figures.where("level = 0").drop("level").union(handed).where("name <> ''")
    everything = nodes.select(F.lit("").alias("name"), "leaves", "saved")
    totals = totals.union(everything).groupBy("name").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    found = (_with_parents(nodes.drop("above", "leaves", "saved", "chars"), nodes.count())
             .join(totals, "name").join(_ends(convs, levels), "name", "left"))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
