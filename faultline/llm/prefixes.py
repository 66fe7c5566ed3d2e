"""The trie of conversation prefixes: which openings conversations share, and what storing them once saves."""

from __future__ import annotations

import hashlib
import itertools
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from faultline.llm.common import saved

# A path has one step for each turn: 16 bytes that stand for the turn and all
# before it, and 4 bytes for the turn's code points.
KEY, STEP = 16, 20

# Conversations of one opening that a single task may peel together.
GROUP = 1_000

AMOUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def conversation_paths(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str,
                       ids: DataFrame | None = None) -> DataFrame:
    """``id`` and ``path`` of every conversation; equal openings have equal first steps.

    Turns are ordered by ``turn_col``, null first, equal ones by their content.
    A null role or text is empty.  Rows whose id is null form one conversation.
    ``ids`` (one column) may name conversations that have no turns; their path is
    empty.  Texts are hashed where they lie, so only digests are shuffled.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    step = F.concat(digest, F.lpad(F.hex(F.length(text)), 2 * (STEP - KEY), "0"))
    rows = turns.select(F.col(id_col).alias("id"), F.struct(F.col(turn_col).alias("turn"), step.alias("step")).alias("t"))
    if ids is not None:
        rows = rows.unionByName(ids.toDF("id"), allowMissingColumns=True)
    steps = rows.groupBy("id").agg(F.sort_array(F.collect_list("t"))["step"].alias("steps"))
    joined = steps.select("id", F.unhex(F.array_join("steps", "")).alias("path"))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for path in batch.column("path").to_pylist():
                key, out = b"", []
                for at in range(0, len(path), STEP):
                    key = hashlib.md5(key + path[at:at + STEP]).digest()
                    out += key, path[at + KEY:at + STEP]
                paths.append(b"".join(out))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(paths, pa.binary())], ["id", "path"])

    return joined.mapInArrow(chained, joined.schema)


def cut(path: Column | str, depth: int) -> Column:
    """The first ``depth`` turns of a path."""
    return F.substring(path, 1, depth * STEP)


def node_key(path: Column) -> Column:
    """What names a node: the key of its last turn, nothing for the root."""
    return F.when(F.octet_length(path) == 0, path).otherwise(F.substring(F.substring(path, -STEP, STEP), 1, KEY))


def peel(group: list[tuple[bytes, int | None, int]], top: int) -> Iterator[tuple]:
    """The nodes deeper than ``top`` of conversations ``(path, id, n_convs)``, then what is left of them at ``top``.

    From the deepest turn upwards, conversations that end at a depth join the
    nodes that survive from below; each node is finished, loses its last turn
    and is merged with its siblings.
    """
    ending = defaultdict(list)
    for row in group:
        ending[len(row[0]) // STEP].append(row)
    live: dict[bytes, list] = {}
    for depth in range(max(ending), top - 1, -1):
        end = depth * STEP
        for path, first, n in ending[depth]:
            merge(live, path, end, [first, n, 0, 0, 0])
        parents: dict[bytes, list] = {}
        for path, first, n, children, leaves, savings in live.values():
            if depth == top:
                yield path[:end], depth, first, n, children, leaves, savings
                continue
            leaves = leaves or 1
            savings += (n - 1) * int.from_bytes(path[end - STEP + KEY:end])
            yield path[max(0, end - 2 * STEP):end], depth, first, n, children, leaves, savings
            merge(parents, path, end - STEP, [first, n, 1, leaves, savings])
        live = parents


def merge(nodes: dict[bytes, list], path: bytes, end: int, amounts: list) -> None:
    """Add a conversation's or a child's amounts to the node of ``path`` that ends at byte ``end``."""
    key = path[max(0, end - STEP):end]
    if key not in nodes:
        nodes[key] = [path, *amounts]
        return
    node = nodes[key]
    first = [i for i in (node[1], amounts[0]) if i is not None]
    node[1:] = [min(first, default=None), *(a + b for a, b in zip(node[2:], amounts[1:]))]


def peeled_groups(conversations: DataFrame, top: int) -> DataFrame:
    """``peel`` applied to all conversations of at least ``top`` turns, those with the same first ``top`` turns together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("path", "id", "n_convs"))))
        nodes = (node for _, group in itertools.groupby(rows, lambda row: row[0][:top * STEP])
                 for node in peel(list(group), top))
        while some := list(itertools.islice(nodes, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], arrow.names)

    schema = T.StructType([T.StructField("path", T.BinaryType()), T.StructField("depth", T.IntegerType()),
                           conversations.schema["id"], *(T.StructField(c, T.LongType()) for c in AMOUNTS)])
    arrow = to_arrow_schema(schema)
    opening = cut("path", top)
    return (conversations.where(F.octet_length("path") >= top * STEP).repartition(opening)
            .sortWithinPartitions(opening).mapInArrow(run, schema))


def sharing_depth(conversations: DataFrame, group: int) -> int:
    """A depth, 1 at least, at which no more than ``group`` different conversations share all their turns so far."""
    depth = 1
    while True:
        longer = conversations.where(F.octet_length("path") > depth * STEP)
        if not longer.groupBy(cut("path", depth)).count().where(F.col("count") > group).take(1):
            return depth
        depth *= 2


def prefix_trie(paths: DataFrame, group: int = GROUP) -> DataFrame:
    """One row for each node of the trie of ``conversation_paths``, the root included if there is any conversation.

    Returns ``node`` (as in ``node_key``), ``depth``, ``id`` (smallest member),
    ``parent_id`` (the parent's smallest member, null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` and ``saved_tokens``: the code points
    that storing each turn once saves in the node's subtree.  A null id never is
    the smallest, except alone.

    The trie is peeled from its deepest turns to the root.  As long as few
    conversations share an opening, a task peels all of them.  Openings that many
    share lie near the root; there each depth is one aggregation over Spark, in
    which equal nodes are merged before they are shuffled.
    """
    ended = saved(paths.groupBy("path").agg(F.min("id").alias("id"), F.count("*").alias("n_convs")))
    top = sharing_depth(ended, group)
    deep = saved(peeled_groups(ended, top))
    levels = [deep.where(F.col("depth") > top)]
    live = deep.where(F.col("depth") == top)
    for depth in range(top, -1, -1):
        if depth < top:
            ending = ended.where(F.octet_length("path") == depth * STEP)
            live = live.unionByName(ending.select("path", "id", "n_convs", *(
                F.lit(0).cast("long").alias(c) for c in AMOUNTS[1:])))
        length = F.conv(F.hex(F.substring("path", -(STEP - KEY), STEP - KEY)), 16, 10).cast("long") if depth else F.lit(0)
        nodes = saved(live.groupBy("path").agg(F.min("id").alias("id"), *(
            F.sum(c).alias(c) for c in AMOUNTS)).withColumns({
                "depth": F.lit(depth), "n_leaves": F.greatest("n_leaves", F.lit(1)),
                "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * length}))
        levels.append(nodes)
        live = nodes.select(cut("path", depth - 1).alias("path"), "id", "n_convs", F.lit(1).cast("long").alias("n_children"),
                            "n_leaves", "saved_tokens") if depth else None
    nodes = reduce(DataFrame.unionByName, levels).withColumns({
        "node": node_key(F.col("path")),
        "parent": F.when(F.col("depth") > 0, node_key(F.expr(f"substring(path, 1, octet_length(path) - {STEP})")))})
    parents = nodes.select(F.col("node").alias("parent"), F.col("id").alias("parent_id"))
    return nodes.join(parents, "parent", "left").select(
        "node", "depth", "id", "parent_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
