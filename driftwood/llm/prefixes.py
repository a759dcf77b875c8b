"""Conversations that begin alike, as a tree of shared turns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.llm.tables import written

#: Rows of one conversation, and ids that end at one node, are handled in stretches of at most this many values.
STRETCH = 65_536
NODE = ("p", "q")


def _along(rows: DataFrame, by: str, place: Column, order: list[Column], values: dict[str, Column],
           total: Callable[[Column], Column], add: Callable[[Column, Column], Column]) -> DataFrame:
    """Running totals of ``values`` along each ``by`` group, under the given names.

    Groups are cut into stretches by ``place``, so a conversation that holds a large share of all turns is worked on by
    many tasks; each stretch then gets what the ones before it add up to.
    """
    cut = rows.select("*", F.coalesce(F.floor(place / STRETCH), F.lit(-1 << 62)).alias("_cut"),
                      *[v.alias(f"_of_{n}") for n, v in values.items()])
    inside = Window.partitionBy(by, "_cut").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(by).orderBy("_cut").rowsBetween(Window.unboundedPreceding, -1)
    sums = cut.groupBy(by, "_cut").agg(*[total(F.col(f"_of_{n}")).alias(f"_all_{n}") for n in values])
    starts = sums.select(by, "_cut", *[F.coalesce(total(F.col(f"_all_{n}")).over(before), F.lit(0)).alias(f"_start_{n}")
                                       for n in values])
    local = cut.select("*", *[total(F.col(f"_of_{n}")).over(inside).alias(f"_in_{n}") for n in values])
    return local.join(starts, [by, "_cut"]).select(
        *rows.columns, *[add(F.col(f"_in_{n}"), F.col(f"_start_{n}")).alias(n) for n in values])


def _paths(turns: DataFrame) -> DataFrame:
    """Every turn with its ``depth`` from 1 and 128-bit names of its node (``p``, ``q``) and the node above (``up_p``, ``up_q``).

    A node's name combines the checksums of all turns on the way to it, each taken together with its depth.
    """
    placed = _along(turns, "conv", F.col("turn"), [F.col(c).asc_nulls_first() for c in ("turn", "one", "two")],
                    {"depth": F.lit(1)}, F.sum, lambda a, b: a + b)
    step = {"p": F.xxhash64("depth", "one"), "q": F.xxhash64("depth", "two")}
    named = _along(placed, "conv", F.col("depth"), [F.col("depth")], step, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    return named.select("conv", "depth", "p", "q", *[F.col(n).bitwiseXOR(s).alias(f"up_{n}") for n, s in step.items()], "size")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted suffixes into nodes, holding only the nodes on the way to the current suffix and their children."""
    names = ["p", "q", "conv", "depth", "above", "n_convs", "n_children", "n_leaves", "saved", "top"]
    kinds = [pa.int64()] * 9 + [pa.bool_()]
    ready: list[tuple] = []
    open_nodes: list[dict] = []

    def close(keep: int) -> None:
        while len(open_nodes) > keep:
            node = open_nodes.pop()
            node["saved"] += (node["n"] - 1) * node["size"]
            leaves = node["leaves"] or 1
            row = (*node["name"], node["conv"], node["depth"])
            sums = (node["n"], len(node["below"]), leaves, node["saved"])
            ready.extend((*child, node["conv"], *rest, False) for child, rest in node["below"])
            if open_nodes:
                up = open_nodes[-1]
                up["below"].append((row, sums))
                up["conv"] = node["conv"] if up["conv"] is None else min(up["conv"], node["conv"])
                up["n"], up["leaves"], up["saved"] = up["n"] + node["n"], up["leaves"] + leaves, up["saved"] + node["saved"]
            else:
                ready.append((*row, node["above"], *sums, True))

    def packed() -> pa.RecordBatch:
        columns = zip(*ready) if ready else [()] * len(names)
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        ready.clear()
        return batch

    for batch in batches:
        suffixes = batch.column("suffix")
        at, turns = 0, suffixes.flatten()
        p, q, size, depth = (turns.field(name).to_pylist() for name in ("p", "q", "size", "depth"))
        for length, conv, n, above in zip(suffixes.value_lengths().to_pylist(), *(
                batch.column(c).to_pylist() for c in ("conv", "n", "above"))):
            shared = 0
            while shared < min(length, len(open_nodes)) and open_nodes[shared]["name"] == (p[at + shared], q[at + shared]):
                shared += 1
            close(shared)
            for i in range(at + shared, at + length):
                open_nodes.append({"name": (p[i], q[i]), "depth": depth[i], "size": size[i], "conv": None, "n": 0, "leaves": 0,
                                   "saved": 0, "below": [], "above": above})
            end = open_nodes[-1]
            end["n"] += n
            end["conv"] = conv if end["conv"] is None else min(end["conv"], conv)
            at += length
            if len(ready) >= 4096:
                yield packed()
    close(0)
    yield packed()


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ids that end at each node.

    Ids are joined in stretches by many tasks; the digest of a node then reads its stretches one after another.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *name, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if name != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = name, sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "digest"), d)) for d in done], schema)
        yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "digest"), (*node, digest.hexdigest())))] if node else [], schema)

    schema = pa.schema([("p", pa.int64()), ("q", pa.int64()), ("digest", pa.string())])
    joined = ends.groupBy(*NODE, F.floor(F.col("conv") / STRETCH).alias("stretch")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "stretch").select(*NODE, "ids").mapInArrow(
        digested, "p long, q long, digest string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text", burst: int = 4096) -> DataFrame:
    """One row per distinct beginning of a conversation: the nodes of a burst trie over turns.

    Equal conversations are merged first. A container holds the suffixes of all conversations that begin alike; one with
    more than ``burst`` turns is burst by its next turn into smaller ones and leaves a head. How far each goes is counted
    for all levels in one pass. Tasks sort the remaining containers and sweep them into nodes; heads get the sums of what
    hangs below them along the path of one member.

    ``conversations`` may name further ids, of conversations without turns. Turns are ordered by number, NULL first, equal
    ones in a fixed order; a NULL role or text counts as empty, and turns without a conversation id are left out. Ids have to be
    whole numbers.

    Returns ``id`` (smallest member), ``depth`` (0 for the root), ``parent`` (the smallest member of the node above, NULL for
    the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the subtree, itself included), ``saved``
    (characters that members share with another one, over the subtree) and ``ends`` (SHA-256 of the ascending, comma-joined
    ids of conversations that end there). Without conversations there are no rows.
    """
    said = turns.select(F.col(id).cast("long").alias("conv"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    said = said.filter("conv is not null").select("conv", "turn", F.xxhash64(F.lit(1), "role", "text").alias("one"),
                                                  F.xxhash64(F.lit(2), "role", "text").alias("two"),
                                                  F.char_length("text").cast("long").alias("size"))
    paths = written(_paths(said), "paths")
    last = paths.groupBy("conv").agg(F.max(F.struct("depth", *NODE)).alias("end")).select("conv", "end.*")
    if conversations is not None:
        ids = conversations.select(F.col(id).cast("long").alias("conv")).dropna().distinct()
        last = ids.join(last, "conv", "full").select("conv", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("depth", *NODE)])
    ends = written(last, "ends")

    # One conversation stands for all equal ones; n counts them.
    merged = ends.groupBy(*NODE).agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n"), F.max("depth").alias("length"))
    steps = written(paths.join(merged.select("conv", "n", "length"), "conv"), "steps")
    heads = written(steps.groupBy(*NODE).agg(
        F.sum(F.col("length") - F.col("depth") + 1).alias("turns"), F.min("conv").alias("conv"), F.sum("n").alias("n_convs"),
        *[F.first(c).alias(c) for c in ("depth", "up_p", "up_q", "size")]).filter(F.col("turns") > burst), "heads")
    root = ends.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").select(
        F.lit(0).cast("long").alias("p"), F.lit(0).cast("long").alias("q"), "conv", "n_convs", F.lit(0).cast("long").alias("depth"))
    above = heads.select("p", "q", "conv").union(root.select("p", "q", "conv")).select(
        F.col("p").alias("up_p"), F.col("q").alias("up_q"), F.col("conv").alias("above"))

    suffixes = steps.join(heads, list(NODE), "left_anti").groupBy("conv").agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("depth", *NODE, "size", "up_p", "up_q"))).alias("suffix"))
    top = F.get("suffix", F.lit(0))
    contained = suffixes.select("*", *[top[c].alias(c) for c in (*NODE, "up_p", "up_q")]).join(above, ["up_p", "up_q"])
    nodes = written(contained.repartition(*NODE).sortWithinPartitions(*NODE, "suffix").select("conv", "n", "above", "suffix").mapInArrow(
        _sweep, "p long, q long, conv long, depth long, above long, n_convs long, n_children long, n_leaves long, saved long, top boolean"),
        "nodes")

    # What lies at or below a head is summed along the path of each part's smallest member, then over members.
    tops = nodes.filter("top")
    parts = tops.select("conv", "depth", "n_leaves", "saved").union(
        heads.select("conv", "depth", F.lit(0), (F.col("n_convs") - 1) * F.col("size")))
    passed = steps.join(heads.select(*NODE), list(NODE)).select("conv", "depth", *NODE)
    marked = (parts.withColumns({"p": F.lit(None).cast("long"), "q": F.lit(None).cast("long")}).unionByName(
        passed.withColumns({"n_leaves": F.lit(0), "saved": F.lit(0)})).groupBy("conv", "depth").agg(
            F.max("p").alias("p"), F.max("q").alias("q"), F.sum("n_leaves").alias("own_leaves"), F.sum("saved").alias("own_saved")))
    below = _along(marked, "conv", -F.col("depth"), [F.desc("depth")],
                   {"n_leaves": F.col("own_leaves"), "saved": F.col("own_saved")}, F.sum, lambda a, b: a + b)
    sums = below.filter("p is not null").groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    sums = sums.union(parts.agg(F.lit(0), F.lit(0), F.greatest(F.sum("n_leaves"), F.lit(1)), F.coalesce(F.sum("saved"), F.lit(0))))
    child = heads.select(*NODE, "up_p", "up_q").union(
        tops.select(*NODE).join(steps.select(*NODE, "up_p", "up_q").distinct(), list(NODE)))
    children = child.groupBy(F.col("up_p").alias("p"), F.col("up_q").alias("q")).agg(F.count(F.lit(1)).alias("n_children"))
    upper = (heads.join(above, ["up_p", "up_q"]).select(*NODE, "conv", "depth", "above", "n_convs")
             .union(root.select(*NODE, "conv", "depth", F.lit(None), "n_convs"))
             .join(sums, list(NODE)).join(children, list(NODE), "left"))
    columns = [*NODE, "conv", "depth", "above", "n_convs", "n_children", "n_leaves", "saved"]
    return nodes.select(columns).union(upper.select(columns)).join(_digests(ends), list(NODE), "left").select(
        F.col("conv").alias(id), "depth", F.col("above").alias("parent"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), F.col("n_leaves").cast("long").alias("n_leaves"),
        F.col("saved").cast("long").alias("saved"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends"))
