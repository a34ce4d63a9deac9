"""The trie of conversation beginnings, with totals over every subtree.

Conversations that start with the same turns share work: what a model computes
for a common beginning can be kept and used again.  Each distinct beginning is
a node; the totals tell what keeping it and all that follows would save.

Totals come from tree contraction.  Each round first rakes the leaves, adding
them to their parents, and then takes every other node out of each unary chain.
So the rounds grow with the logarithm of the longest conversation.  Going back
through the rounds gives the total of each node that was taken out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchrank.operators.ranking import numbered
from merchrank.session import stored

BLOCK_TURNS = 4_096     # turns of one conversation that a task sums up in order
BLOCK_IDS = 256         # ids in one row while a node's list of ids is hashed
OPEN, RAKED, TAKEN_OUT = 0, 1, 2
KEY = ("depth", "k1", "k2")


def in_order(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns of each conversation, numbered
    from 1 by turn, NULL first.

    NULL role and text become empty.  Equal turns are ordered by role and text;
    repeated rows are turns of their own.  Rows without conv_id are left out.
    """
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return numbered(turns, ["turn", "role", "text"], "place", by=["conv_id"]).drop("turn")


def _beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, k1, k2, p1, p2, size): for each turn, the key of the
    conversation up to it and up to the turn before.

    A key sums up hashes of (place, role, text), so that a long conversation can
    be summed in blocks; its two parts have 60 bits each.
    """
    digest = F.sha2(F.concat_ws(":", "place", F.length("role"), "role", "text"), 256)

    def part(start: int) -> Column:
        return F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(20,0)")

    hashed = turns.select("conv_id", F.col("place").alias("depth"), part(1).alias("h1"),
                          part(16).alias("h2"), F.length("text").cast("long").alias("size"),
                          F.expr(f"place div {BLOCK_TURNS}").alias("block"))
    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (hashed.groupBy("conv_id", "block").agg(F.sum("h1").alias("h1"), F.sum("h2").alias("h2"))
              .select("conv_id", "block", F.sum("h1").over(earlier).alias("b1"),
                      F.sum("h2").over(earlier).alias("b2")).where(F.col("block") > 0))
    summed = (hashed.withColumns({"s1": F.sum("h1").over(inside), "s2": F.sum("h2").over(inside)})
              .join(before, ["conv_id", "block"], "left"))

    def key(n: int, up_to: Column) -> Column:
        total = up_to + F.coalesce(f"b{n}", F.lit(0).cast("decimal(20,0)"))
        return F.pmod(total, F.lit(1 << 60).cast("decimal(20,0)")).cast("long")

    return summed.select(
        "conv_id", "depth", key(1, F.col("s1")).alias("k1"), key(2, F.col("s2")).alias("k2"),
        key(1, F.col("s1") - F.col("h1")).alias("p1"), key(2, F.col("s2") - F.col("h2")).alias("p2"), "size")


def _hashed_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of each key's rows of ids, which follow each other."""
    now, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*[batch[c] for c in KEY], batch["ids"]):
            if key == now:
                digest.update(b"," + ids.encode())
                continue
            if now:
                done.append((*now, digest.hexdigest()))
            now, digest = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
    if now:
        yield pd.DataFrame([(*now, digest.hexdigest())], columns=[*KEY, "ends_sha256"])


def _end_digests(beginnings: DataFrame) -> DataFrame:
    """(depth, k1, k2, ends_sha256) where conversations end.  Ids are joined in
    short lists first, so however many copies a conversation has, a task only
    streams through the lists."""
    ends = beginnings.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("end.*", "conv_id")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    lists = (ends.groupBy(*KEY, F.expr(f"conv_id div {BLOCK_IDS}").alias("block"))
             .agg(F.array_join(ids, ",").alias("ids")))
    return (lists.repartition(*KEY).sortWithinPartitions(*KEY, "block").select(*KEY, "ids")
            .mapInPandas(_hashed_lists, "depth long, k1 long, k2 long, ends_sha256 string"))


def _told(tree: DataFrame, messages: DataFrame, values: list[str]) -> DataFrame:
    """The tree after each node has taken in the messages (to, kids, kid_id,
    kid_depth, up, values) for it.  Messages to one node are summed before they
    move.  The ids of all children are kept as one exclusive or: when a single
    child is left, that is its id."""
    news = messages.groupBy(F.col("to").alias("node")).agg(
        F.sum("kids").alias("d_kids"), F.bit_xor("kid_id").alias("d_kid_id"),
        F.bit_xor("kid_depth").alias("d_kid_depth"), F.max("up").alias("d_up"),
        *[F.sum(v).alias(f"d_{v}") for v in values])

    def grown(c: str) -> Column:
        return (F.col(c) + F.coalesce(f"d_{c}", F.lit(0))).alias(c)

    def crossed(c: str) -> Column:
        return F.col(c).bitwiseXOR(F.coalesce(f"d_{c}", F.lit(0))).alias(c)

    changed = {"up", "kids", "kid_id", "kid_depth", *values}
    return tree.join(news, "node", "left").select(
        *[c for c in tree.columns if c not in changed], F.coalesce("d_up", "up").alias("up"),
        grown("kids"), crossed("kid_id"), crossed("kid_depth"), *[grown(v) for v in values])


def _no_node() -> Column:
    return F.lit(None).cast("struct<id:long,depth:long>")


def _raked(tree: DataFrame, values: list[str]) -> DataFrame:
    """Leaves add their values to their parents and leave the tree."""
    leaf = F.col("kids") == 0
    news = tree.where(leaf & F.col("up").isNotNull()).select(
        F.col("up").alias("to"), F.lit(-1).alias("kids"), F.col("node.id").alias("kid_id"),
        F.col("node.depth").alias("kid_depth"), _no_node().alias("up"), *values)
    return _told(tree.withColumn("gone", F.when(leaf, RAKED).otherwise(OPEN)), news, values)


def _compressed(tree: DataFrame, values: list[str]) -> DataFrame:
    """Nodes with a parent and one child leave the tree if they come first
    around there: never two neighbours at once, but every other one of a chain.

    What comes first is the depth that fewer powers of two divide.
    """
    def order(depth: Column) -> Column:
        return F.when(depth == 0, F.lit(2 ** 62)).otherwise(depth.bitwiseAND(-depth))

    here = order(F.col("node.depth"))
    out = ((F.col("gone") == OPEN) & (F.col("kids") == 1) & F.col("up").isNotNull()
           & (here < order(F.col("up.depth"))) & (here <= order(F.col("kid_depth"))))
    kid = F.struct(F.col("kid_id").alias("id"), F.col("kid_depth").alias("depth"))
    to_parent = F.struct(
        F.col("up").alias("to"), F.lit(0).alias("kids"),
        F.col("node.id").bitwiseXOR(F.col("kid_id")).alias("kid_id"),
        F.col("node.depth").bitwiseXOR(F.col("kid_depth")).alias("kid_depth"),
        _no_node().alias("up"), *values)
    to_kid = F.struct(kid.alias("to"), F.lit(0).alias("kids"), F.lit(0).cast("long").alias("kid_id"),
                      F.lit(0).cast("long").alias("kid_depth"), "up",
                      *[F.lit(0).cast("long").alias(v) for v in values])
    news = tree.where(out).select(F.explode(F.array(to_parent, to_kid)).alias("m")).select("m.*")
    return _told(tree.withColumn("gone", F.when(out, TAKEN_OUT).otherwise(F.col("gone"))), news, values)


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Add n_children and n_leaves, and replace each of the BIGINT ``values`` by
    its sum over the node's subtree.

    ``node`` is a struct of id and depth, ``up`` that of its parent, one level
    higher, or NULL for a root.
    """
    start = tree.withColumns({"kids": F.lit(0).cast("long"), "kid_id": F.lit(0).cast("long"),
                              "kid_depth": F.lit(0).cast("long")})
    born = tree.where(F.col("up").isNotNull()).select(
        F.col("up").alias("to"), F.lit(1).alias("kids"), F.col("node.id").alias("kid_id"),
        F.col("node.depth").alias("kid_depth"), _no_node().alias("up"),
        *[F.lit(0).cast("long").alias(v) for v in values])
    whole = stored(_told(start, born, values).withColumn(
        "n_leaves", (F.col("kids") == 0).cast("long")), "tree")
    sums = [*values, "n_leaves"]

    rounds, now = [], whole.select("node", "up", "kids", "kid_id", "kid_depth", *sums)
    while not now.isEmpty():
        rounds.append(stored(_compressed(_raked(now, sums), sums), "tree"))
        now = rounds[-1].where(F.col("gone") == OPEN).drop("gone")

    totals = None
    for done in reversed(rounds):
        raked = done.where(F.col("gone") == RAKED).select("node", *sums)
        if totals is not None:
            # A node taken out had one child left, whose total is known by now.
            above = done.where(F.col("gone") == TAKEN_OUT).select(
                F.struct(F.col("kid_id").alias("id"), F.col("kid_depth").alias("depth")).alias("kid"),
                F.struct("node", *sums).alias("above"))
            both = F.array(F.struct("node", *sums), F.struct(
                F.col("above.node").alias("node"), *[(F.col(s) + F.col(f"above.{s}")).alias(s) for s in sums]))
            known = totals.join(above, F.col("node") == F.col("kid"), "left").select(F.explode(
                F.filter(both, lambda t: t["node"].isNotNull())).alias("t")).select("t.*")
            raked = raked.union(known)
        totals = raked
    kept = whole.drop("up", "kid_id", "kid_depth", *sums).withColumnRenamed("kids", "n_children")
    if totals is None:
        return kept.withColumns({s: F.lit(0).cast("long") for s in sums})
    return kept.join(totals, "node")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations.

    ``turns`` holds (conv_id, place, role, text) with places from 1 on, as
    ``in_order`` gives them.  ``conversations`` may list more conv_id, for those
    without turns.  Every conversation is a member of the root, which has depth 0.

    conv_id is the node's smallest member, so conv_id and depth name it;
    parent_conv_id is its parent's.  n_convs counts members and n_children the
    nodes right below.  Over the node's subtree, itself included, n_leaves counts
    the childless nodes, and saved_tokens sums the characters of each last text
    for every member but one.  ends_sha256 is the digest of the conv_id that end
    at the node, in order.  Without conversations there is no node.
    """
    ids = turns.where(F.col("place") == 1).select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id")).distinct()
    none = F.lit(None).cast("long")
    zero = F.lit(0).cast("long")
    beginnings = stored(_beginnings(turns).union(ids.select(
        "conv_id", zero, zero, zero, none, none, zero)), "beginnings")
    nodes = (beginnings.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.max("p1").alias("p1"), F.max("p2").alias("p2"), F.max("size").alias("size"))
        .join(_end_digests(beginnings), list(KEY), "left"))
    nodes = stored(nodes, "beginnings")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"),
                           F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(parents, ["depth", "p1", "p2"], "left").select(
        F.struct(F.col("conv_id").alias("id"), "depth").alias("node"),
        F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("id"),
                                            (F.col("depth") - 1).alias("depth"))).alias("up"),
        "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    return subtree_totals(tree, ["saved_tokens"]).select(
        F.col("node.id").alias("conv_id"), "node.depth", "parent_conv_id", "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ends_sha256")
