"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

Conversations are taken in id order, in shards of bounded size. A shard keeps
vertical bitmaps: for each position and turn the set of its conversations that
have this turn there. Going down from the root, the conversations of a node
that also have a turn are those of a child; the bits set count them. What the
shards found for the same beginning is then added up.

Numbers over a subtree need no walk through the trie. A conversation with the
smallest id at some node has the smallest id at all its nodes below, too. So every
node belongs to one conversation, which has one depth from which on nodes are
its own, and what lies below a node follows from that depth of its members.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from microsurvey.llm.common import stored

# Turns in a shard. A longer conversation goes on in the next one.
SHARD_TURNS = 32_768
KEY = ("key", "key_check")
PARENT = ("parent", "parent_check")
NUMBERS = (*KEY, *PARENT, "depth", "before", "conv_id", "n_convs", "first_end", "n_ends")
NODE = pa.schema([*((name, pa.int64()) for name in NUMBERS), ("ends", pa.string())])
DIGEST = pa.schema([*((name, pa.int64()) for name in KEY), ("ends_sha256", pa.string())])


def as_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each turn, and one before the first, with 128 bits of hash over all turns so far.

    ``before`` counts the words of the turns before, ``last`` marks the end of the conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit(r"\S+")).cast("long")
    rows = turns.select("conv_id", F.lit(1).alias("level"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), words.alias("words"))
    roots = conversations.select("conv_id").distinct().selectExpr("conv_id", "0 as level", "null as turn", "0L as a", "0L as b", "0L as words")
    in_order = Window.partitionBy("conv_id").orderBy("level", "turn", "a", "b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.unionByName(roots).where("conv_id is not null").select(
        "*",
        (F.row_number().over(in_order) - 1).cast("long").alias("depth"),
        (F.sum("words").over(so_far) - F.col("words")).alias("before"),
        F.lead("level").over(in_order).isNull().alias("last"),
    )
    own = [F.when(F.col("depth") > 0, F.xxhash64(*order)).otherwise(F.lit(0).cast("long")) for order in (("depth", "a", "b"), ("b", "depth", "a"))]
    hashed = rows.withColumns({"own": own[0], "own_check": own[1]})
    keys = [F.bit_xor(c).over(so_far).alias(k) for c, k in zip(("own", "own_check"), KEY)]
    return hashed.select("conv_id", "depth", "a", "b", "words", "before", "last", "own", "own_check", *keys).select(
        "conv_id", "depth", "a", "b", "words", "before", "last", *KEY,
        F.col("key").bitwiseXOR(F.col("own")).alias(PARENT[0]), F.col("key_check").bitwiseXOR(F.col("own_check")).alias(PARENT[1]),
    )


def nodes_of_shard(rows: list[tuple]) -> Iterator[tuple]:
    """The nodes that the conversations of a shard go through, from their sorted rows."""
    ids: list[int] = []
    turn_at, postings, ending, starts = {}, defaultdict(int), defaultdict(int), defaultdict(int)
    for row in rows:
        conv_id, depth, a, b, last = row[:5]
        if not ids or ids[-1] != conv_id:
            ids.append(conv_id)
            starts[depth] |= 1 << len(ids) - 1  # at depth 0, unless the shard before held its first turns
        bit = 1 << len(ids) - 1
        turn_at[len(ids) - 1, depth] = row
        postings[depth, a, b] |= bit
        if last:
            ending[depth] |= bit
    having = defaultdict(int)
    for (depth, _, _), members in postings.items():
        having[depth] |= members
    open_nodes = [(members, depth) for depth, members in starts.items()]
    while open_nodes:
        parent, depth = open_nodes.pop()
        left = parent & having[depth]
        while left:
            first = (left & -left).bit_length() - 1
            _, _, a, b, _, before, *keys = turn_at[first, depth]
            members = parent & postings[depth, a, b]
            left ^= members
            open_nodes.append((members, depth + 1))
            ends, found = members & ending[depth], []
            while ends:
                found.append(ids[(ends & -ends).bit_length() - 1])
                ends &= ends - 1
            yield *keys, depth, before, ids[first], members.bit_count(), found[0] if found else None, len(found), ",".join(map(str, found))


def shard_nodes(rows: DataFrame, shard_turns: int) -> DataFrame:
    """The nodes of every shard of ``shard_turns`` rows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                held += zip(*(c.to_pylist() for c in batch.slice(at, 4096).columns))
                if len(held) >= shard_turns:
                    yield as_batch(nodes_of_shard(held), NODE)
                    held.clear()
        if held:
            yield as_batch(nodes_of_shard(held), NODE)

    columns = rows.select("conv_id", "depth", "a", "b", "last", "before", *KEY, *PARENT)
    return columns.repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth").mapInArrow(run, from_arrow_schema(NODE))


def digests_of_ends(found: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, read in order so that no list is held whole."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for key, check, ends in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ends"))):
                if now == (key, check):
                    digest.update(b",")
                else:
                    if now:
                        done.append((*now, digest.hexdigest()))
                    now, digest = (key, check), hashlib.sha256()
                digest.update(ends.encode())
            if done:
                yield as_batch(done, DIGEST)
        if now:
            yield as_batch([(*now, digest.hexdigest())], DIGEST)

    ends = found.where("n_ends > 0").select(*KEY, "first_end", "ends")
    return ends.repartition(*KEY).sortWithinPartitions(*KEY, "first_end").drop("first_end").mapInArrow(run, from_arrow_schema(DIGEST))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each beginning that a conversation has, from the empty one on.

    A node is named by its ``depth`` in turns and the smallest ``conv_id`` that
    starts so; ``parent_conv_id`` names the node a turn shorter. ``n_convs``
    counts the conversations that start so, ``n_children`` the different next
    turns, ``n_leaves`` the nodes at or below it that nothing follows.
    ``saved_tokens`` are the words at or below it that need not be stored
    again, and ``ends_sha256`` is the digest of the ids of conversations that
    end there, in ascending order with commas between.

    Turns are equal in role and text, null ones counting as empty. They follow
    each other by ``turn``, nulls first; where that ties, in a fixed order of
    their own. ``conversations`` lists ids that may have no turn. Rows without
    a ``conv_id`` are left out, repeated rows are turns of their own, further
    columns don't matter, and without conversations there is no node.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    rows = stored(beginnings(turns, ids))
    found = stored(shard_nodes(rows, shard_turns))
    nodes = stored(
        found.groupBy(*KEY, "depth").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"),
            *(F.min(c).alias(c) for c in ("before", *PARENT)),
        )
    )
    owners = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own_depth"), F.min("before").alias("shared"), F.max(F.when(F.col("n_convs") == F.col("n_ends"), 1).otherwise(0)).alias("leaf")
    )
    # A conversation without a node of its own repeats an earlier one or its beginning, so all its words are shared.
    members = rows.where("last").select("conv_id", (F.col("before") + F.col("words")).alias("all")).join(owners, "conv_id", "left")
    members = members.select("conv_id", "own_depth", F.coalesce("shared", "all").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    below = rows.select("conv_id", "depth", "before", "last", *KEY).join(members, "conv_id").groupBy(*KEY).agg(
        F.count_if(~F.col("last") & (F.col("own_depth") <= F.col("depth") + 1)).alias("n_children"),
        F.sum("leaf").cast("long").alias("n_leaves"),
        F.sum(F.greatest(F.col("shared") - F.col("before"), F.lit(0))).alias("saved_tokens"),
    )
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), *(F.col(k).alias(p) for k, p in zip(KEY, PARENT)))
    whole = nodes.join(below, list(KEY)).join(digests_of_ends(found), list(KEY), "left").join(parents, ["depth", *PARENT], "left")
    nothing = hashlib.sha256().hexdigest()
    counts = "n_convs", "n_children", "n_leaves", "saved_tokens"
    return whole.select("conv_id", "depth", "parent_conv_id", *counts, F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
