"""The prefix tree of conversations: which openings they share, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.llm.rows import column, stored

CHUNK = 8192
ROOT = "0" * 32


def _prefix_keys(turns: DataFrame) -> DataFrame:
    """Add ``depth`` and ``node``, the same for equal sequences of turns up to this one, and ``parent``.

    Each turn is hashed with its place, so the XOR of the hashes up to a turn
    (128 bits) stands for the whole sequence.  A conversation passes through its
    task as a stream, however long it is.
    """
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    turns = turns.withColumn("depth", F.row_number().over(order).cast("long"))
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = [F.xxhash64(F.lit(seed), "depth", "said") for seed in (1, 2)]
    high, low = (F.bit_xor(part).over(so_far) for part in parts)
    said = F.md5(F.concat_ws("\0", F.length("role").cast("string"), "role", "text"))

    def name(a: Column, b: Column) -> Column:
        return F.lower(F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0")))

    keyed = turns.withColumn("said", said).select(
        "conv", "depth", F.length("text").cast("long").alias("chars"), high.alias("high"), low.alias("low"),
        *[part.alias(f"own_{i}") for i, part in enumerate(parts)])
    return keyed.select("conv", "depth", "chars", name(F.col("high"), F.col("low")).alias("node"),
                        name(F.col("high").bitwiseXOR(F.col("own_0")), F.col("low").bitwiseXOR(F.col("own_1"))).alias("parent"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the conversation ids of each sequence, at most ``CHUNK`` to a row."""
    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        made = []
        for sequence, own in groupby(rows, key=lambda row: row[0]):
            ids = [conv for _, conv in own]
            made += [(sequence, part[0], len(part), ",".join(map(str, part)))
                     for part in (ids[at:at + CHUNK] for at in range(0, len(ids), CHUNK))]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*made) if made else [[]] * 4, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
            ["sequence", "conv", "weight", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sequence: its smallest conversation, their number and the digest of all their ids."""
    current, made = None, []

    def rows() -> pa.RecordBatch:
        columns = zip(*[(s, c, w, d.hexdigest()) for s, c, w, d in made]) if made else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["sequence", "conv", "weight", "ends"])

    for batch in batches:
        for sequence, conv, weight, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current[0] != sequence:
                if current:
                    made.append(current)
                current = [sequence, conv, 0, hashlib.sha256()]
            else:
                ids = "," + ids
            current[2] += weight
            current[3].update(ids.encode())
        yield rows()
        made = []
    if current:
        made.append(current)
        yield rows()


def weighted_sequences(whole: DataFrame) -> DataFrame:
    """Collapse equal conversations: (conv, sequence) to (sequence, conv, weight, ends).

    ``conv`` is the smallest id, ``weight`` the number of conversations and
    ``ends`` the SHA-256 of their ids in order, joined by commas.  Ids are sorted
    over the whole cluster and joined in chunks first, so a sequence that very
    many conversations share reaches its last task as few rows.
    """
    ids = whole.select("sequence", "conv").repartitionByRange("sequence", "conv").sortWithinPartitions("sequence", "conv")
    chunks = ids.mapInArrow(_chunks, "sequence string, conv long, weight long, ids string")
    return (chunks.repartition("sequence").sortWithinPartitions("sequence", "conv")
            .mapInArrow(_digests, "sequence string, conv long, weight long, ends string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """The prefix tree of all conversations, a row for each distinct opening.

    A node stands for the first ``depth`` turns (role and text) of the
    conversations that begin with them, its members; the root (depth 0) has all.
    Turns are taken by ``turn``, NULL first, equal ones by role and text; a NULL
    role or text is empty.  ``conversations`` lists ids that count even if they
    have no turns.  Rows with a NULL id are left out; repeated rows are turns of
    their own.  Without conversations there are no nodes.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (the
    parent node's), ``n_convs`` (members), ``n_children``, ``n_leaves`` (of the
    subtree), ``saved_tokens`` (characters that storing each node of the subtree
    once saves) and ``ends_sha256`` (SHA-256 of the ids, joined by commas, of the
    members that end here).

    Equal conversations are collapsed into weighted sequences first; the
    sequences that begin no longer one are the leaves; then each sequence adds
    its weight to its prefixes.
    """
    said = turns.where(column(key).isNotNull()).select(
        column(key).cast("long").alias("conv"), column(turn).alias("turn"),
        F.coalesce(column(role), F.lit("")).alias("role"), F.coalesce(column(text), F.lit("")).alias("text"))
    steps = stored(_prefix_keys(said), "turns")
    ends = steps.groupBy("conv").agg(F.max_by("node", "depth").alias("sequence"))
    if conversations is not None:
        ids = conversations.where(column(key).isNotNull()).select(column(key).cast("long").alias("conv")).distinct()
        ends = ids.join(ends, "conv", "full").select("conv", F.coalesce("sequence", F.lit(ROOT)).alias("sequence"))
    sequences = stored(weighted_sequences(ends), "sequences")
    paths = steps.join(sequences.select("conv", "sequence", "weight"), "conv")
    inner = paths.where("node != sequence").select(F.col("node").alias("sequence")).distinct()
    leaves = sequences.where(F.col("sequence") != ROOT).join(inner, "sequence", "left_anti").select(
        "conv", F.lit(1).cast("long").alias("leaf"))
    paths = stored(paths.join(leaves, "conv", "left").select(
        "conv", "depth", "node", "parent", "chars", "weight", F.coalesce("leaf", F.lit(0)).alias("leaf")), "paths")
    nodes = paths.groupBy("node").agg(
        F.min("conv").alias("conv"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        (F.first("chars") * (F.sum("weight") - 1)).alias("saved"))
    nodes = stored(nodes, "nodes")
    # Each node's saving is counted on the path of its smallest member alone, then added up from the end of the path.
    below = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    saved = (paths.select("conv", "depth", "node").join(nodes.select("conv", "depth", "saved"), ["conv", "depth"], "left")
             .select("node", F.sum(F.coalesce("saved", F.lit(0))).over(below).alias("saved"))
             .groupBy("node").agg(F.sum("saved").alias("saved_tokens")))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    inner_nodes = (nodes.drop("saved").join(saved, "node").join(children, "node", "left")
                   .join(sequences.select(F.col("sequence").alias("node"), "ends"), "node", "left"))
    nothing = F.lit(None).cast("long")
    everything = sequences.select("conv", "weight", F.when(F.col("sequence") == ROOT, F.col("ends")).alias("ends"),
                                  *[nothing.alias(c) for c in ("saved", "child", "leaves")])
    everything = everything.unionByName(nodes.select(
        *[nothing.alias(c) for c in ("conv", "weight")], F.lit(None).cast("string").alias("ends"), "saved",
        F.when(F.col("depth") == 1, 1).alias("child"), F.when(F.col("depth") == 1, F.col("n_leaves")).alias("leaves")))
    top = everything.agg(
        F.min("conv").alias("conv"), F.sum("weight").alias("n_convs"), F.max("ends").alias("ends"),
        F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"), F.count("child").alias("n_children"),
        F.coalesce(F.sum("leaves"), F.lit(1)).alias("n_leaves")).where("n_convs > 0")
    top = top.withColumns({"node": F.lit(ROOT), "depth": F.lit(0).cast("long"), "parent": F.lit(None).cast("string")})
    tree = stored(inner_nodes.unionByName(top), "tree")
    parents = tree.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    return tree.join(parents, "parent", "left").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
