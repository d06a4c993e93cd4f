"""The trie of conversation prefixes, built as a burst trie.

Conversations that start with the same turns share the work of encoding them. A node stands for one
distinct sequence of first turns; its members are the conversations that start so.

A conversation becomes a string of turn ids (fixed-length digests of role and text). Equal strings are
merged first. A container holds the strings below one head of the trie, at first all of them below the
root. A container that holds more than `container_turns` turns bursts: its head moves down to where its
strings part, and every next turn id gets a container of its own. When none is too large, the tasks sort
the containers and sweep each one into nodes, with a stack as deep as the longest string. What the heads
need from below is added up per head.

Turns are ordered by `turn`, null first, equal ones by role and text digest; null roles and texts are
empty. Rows without a conv_id are one conversation without a name: it can be a member, but names a node
only if it is the only one. A conversation's turn ids (22 bytes each) must fit in a row. Without any
conversation there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeshelf.llm.text import stored

ID = 22  # characters of a turn id
SLICE = 1 << 16  # conv_ids listed in one row
HEADS = "array<struct<head:string,depth:int,conv_id:bigint>>"
NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string")
COLUMNS = [c.split()[0] for c in NODE.split(", ")]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = 10_000) -> DataFrame:
    """One row per node: its smallest member, depth, parent's smallest member, members, children, leaves below,
    characters that members need not repeat, and a digest of the conversations that end there.

    `turns` has conv_id, turn, role and text. `conversations` names all conv_ids, where some have no turn.
    """
    members, groups = merge_equal(conversation_strings(turns, conversations)), []
    done = []
    while True:
        found = stored(members.groupBy("container").agg(
            F.sum(F.size("sizes")).alias("n_turns"), F.sum("n").alias("n_convs"), F.min("conv_id").alias("first_id"),
            F.min(F.struct("string", "sizes", "at", "heads")).alias("low"), F.max("string").alias("high"))
            .where((F.col("n_turns") > container_turns) & (F.col("low.string") != F.col("high")))
            .withColumn("depth", shared_turns(F.col("low.string"), F.col("high")))
            .withColumn("head", F.md5(F.substring("high", F.lit(1), F.col("depth") * ID))), "trie_heads")
        if found.isEmpty():
            break
        groups.append(found)
        marked = stored(members.join(found.select("container", "depth", "first_id", "head"), "container", "left"),
                        "trie_containers")
        done.append(marked.where("head is null").select(members.columns))
        head = F.struct("head", F.col("depth").cast("int").alias("depth"), F.col("first_id").alias("conv_id"))
        members = (marked.where("head is not null")
                   .withColumn("heads", F.concat("heads", F.array(head)))
                   .withColumn("at", F.least(F.col("depth") + 1, F.size("sizes")).cast("int"))
                   .withColumn("container", F.md5(F.substring("string", F.lit(1), (F.col("depth") + 1) * ID)))
                   .select(members.columns))
    for part in done:
        members = members.union(part)
    swept = members.repartition("container").sortWithinPartitions("container", "string", "slice")
    nodes = swept.drop("slice").mapInArrow(sweep, f"{NODE}, heads {HEADS}")
    if not groups:
        return nodes.select(COLUMNS)
    nodes = stored(nodes, "trie_nodes")
    heads = groups[0]
    for part in groups[1:]:
        heads = heads.union(part)
    return nodes.where(~at_head(F.col("heads"))).select(COLUMNS).union(head_nodes(heads, nodes))


def conversation_strings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, the string of its turn ids, and the turns' lengths in characters."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn_id = F.substring(F.base64(F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))), 1, ID)
    rows = turns.select(F.col("conv_id").cast("bigint"), F.struct("turn", role.alias("role"), turn_id.alias("id"),
                                                  F.length(text).alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    turns = F.sort_array(F.collect_list("t"))
    return (rows.groupBy("conv_id").agg(turns.alias("t"))
            .select("conv_id", F.array_join("t.id", "").alias("string"), F.col("t.size").alias("sizes")))


def merge_equal(strings: DataFrame) -> DataFrame:
    """One row per distinct string and stretch of conv_ids, all in the root's container."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    merged = (strings.groupBy("string", F.floor(F.col("conv_id") / SLICE).alias("slice"))
              .agg(F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
                   ids.alias("ids")))
    return stored(merged.withColumn("at", F.lit(0)).withColumn("heads", F.array().cast(HEADS))
                  .withColumn("container", F.lit("")), "trie_strings")


def shared_turns(a: "F.Column", b: "F.Column") -> "F.Column":
    """Number of turns with which two different strings both start."""
    turn = F.filter(F.sequence(F.lit(0), F.length(a).cast("int"), F.lit(ID)),
                    lambda i: F.substring(a, i + 1, F.lit(ID)) != F.substring(b, i + 1, F.lit(ID)))
    return F.coalesce(F.floor(F.array_min(turn) / ID), F.floor(F.length(a) / ID)).cast("int")


def at_head(heads: "F.Column") -> "F.Column":
    """True for the rows that only say which conversations end at a head."""
    return F.coalesce(F.try_element_at(heads, F.lit(-1))["depth"] == F.col("depth"), F.lit(False))


def total(sizes: "F.Column") -> "F.Column":
    return F.aggregate(sizes, F.lit(0).cast("bigint"), lambda s, x: s + x)


def head_nodes(groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes of the bursts: each head, and the nodes with a single child that lead to it."""
    sizes = F.concat(F.array(F.lit(0)), "low.sizes")  # of the last turn, by depth; the root has none
    groups = groups.withColumn("above", F.slice(sizes, F.col("low.at") + 1, F.col("depth") - F.col("low.at") + 1))
    spared = total(F.col("above")) * (F.col("n_convs") - 1)
    # The tops of containers and of lower bursts tell every head above them what they hold.
    tops = nodes.where("heads is not null").select(
        "heads", F.when(at_head(F.col("heads")), F.col("ends_sha256")).alias("ends"), "n_leaves", "saved_tokens")
    below = tops.unionByName(groups.select(F.col("low.heads").alias("heads"), F.lit(None).cast("string").alias("ends"),
                                           F.lit(0).cast("bigint").alias("n_leaves"), spared.alias("saved_tokens")))
    below = below.select("*", F.posexplode("heads").alias("place", "above")).withColumn(
        "direct", F.col("place") == F.size("heads") - 1)
    sums = below.groupBy(F.col("above.head").alias("head")).agg(
        F.count_if(F.col("direct") & F.col("ends").isNull()).alias("n_children"),
        F.sum(F.when(F.col("ends").isNull(), F.col("n_leaves"))).alias("n_leaves"),
        F.sum(F.when(F.col("ends").isNull(), F.col("saved_tokens"))).alias("saved_tokens"),
        F.max(F.when(F.col("direct"), F.col("ends"))).alias("ends"))
    rest = total(F.slice("above", F.col("step") + 1, F.size("above")))
    last = F.col("step") == F.size("above") - 1
    return (groups.join(sums, "head").select("*", F.posexplode("above").alias("step", "size")).select(
        F.col("first_id").alias("conv_id"), (F.col("low.at") + F.col("step")).cast("bigint").alias("depth"),
        F.when(F.col("step") > 0, F.col("first_id")).otherwise(
            F.try_element_at("low.heads", F.lit(-1))["conv_id"]).alias("parent_conv_id"),
        "n_convs", F.when(last, F.col("n_children")).otherwise(1).cast("bigint").alias("n_children"), "n_leaves",
        (F.col("saved_tokens") + rest * (F.col("n_convs") - 1)).alias("saved_tokens"),
        F.coalesce(F.when(last, F.col("ends")), F.lit(NO_ENDS)).alias("ends_sha256")))


class Node:
    def __init__(self, size: int):
        self.size, self.n, self.first, self.leaves, self.saved = size, 0, None, 0, 0
        self.ends = None
        self.children: list[list] = []  # rows that wait for this node's smallest member

    def add(self, n: int, first: int | None) -> None:
        self.n += n
        if self.first is None or first is not None and first < self.first:
            self.first = first

    def row(self, depth: int) -> list:
        saved = self.saved + (self.n - 1) * self.size
        return [self.first, depth, None, self.n, len(self.children), self.leaves or 1, saved,
                self.ends.hexdigest() if self.ends else NO_ENDS, None]


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted containers into nodes. A node is complete when a string no longer starts with it."""
    kinds = pa.schema([(c, pa.string() if c == "ends_sha256" else pa.int64()) for c in COLUMNS]
                      + [("heads", pa.list_(pa.struct([("head", pa.string()), ("depth", pa.int32()),
                                                       ("conv_id", pa.int64())])))])
    out: list[list] = []
    stack: list[Node] = []
    container = string = heads = None
    at = 0

    def close(keep: int) -> None:
        """Close the nodes from the deepest up, but for the first `keep`."""
        while len(stack) > keep:
            node = stack.pop()
            row = node.row(at + len(stack))
            for child in node.children:
                child[2] = node.first
                out.append(child)
            if stack:
                up = stack[-1]
                up.add(node.n, node.first)
                up.leaves += row[5]
                up.saved += row[6]
                up.children.append(row)
            else:
                row[2], row[8] = heads[-1]["conv_id"] if heads else None, heads
                out.append(row)

    def written() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out), kinds.types)], schema=kinds)

    for batch in batches:
        for r in batch.to_pylist():
            if r["container"] != container:
                close(0)
                container, at, heads, string = r["container"], r["at"], r["heads"], None
                stack.append(Node(r["sizes"][at - 1] if at else 0))
                shared = at
            else:
                shared = at
                while string[shared * ID:(shared + 1) * ID] == r["string"][shared * ID:(shared + 1) * ID] != "":
                    shared += 1
            if r["string"] != string:
                string = r["string"]
                close(shared - at + 1)
                stack += map(Node, r["sizes"][shared:])
                stack[-1].ends = hashlib.sha256()
            else:
                stack[-1].ends.update(b",")
            stack[-1].add(r["n"], r["conv_id"])
            stack[-1].ends.update(r["ids"].encode())
        if out:
            yield written()
            out.clear()
    close(0)
    if out:
        yield written()
