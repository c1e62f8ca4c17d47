"""Nearest vectors by cosine, with a vantage-point tree for each shard of the table."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.llm.rows import column, stored

LEAF = 128
BLOB = pa.schema([("size", pa.int32()), ("part", pa.int64()), ("blob", pa.binary())])


class VantageTree:
    """Vantage-point tree over the distinct directions of some vectors.

    Each inner node holds a vantage point, the median distance to it, and the
    nearer and the farther half of the points below.  Distances are those of
    unit vectors, which order points as the cosine does.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, *vectors.T[::-1]))
        ids, vectors = ids[order], vectors[order]
        first = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        self.ids = np.split(ids, np.flatnonzero(first)[1:])  # by distinct vector, rising
        self.vectors = vectors[first]
        self.units = self.vectors / np.linalg.norm(self.vectors, axis=1, keepdims=True)
        self.nodes: list[tuple] = []
        self.build(np.arange(len(self.units)))

    @classmethod
    def restored(cls, state: dict) -> VantageTree:
        """The tree whose ``vars`` were stored as ``state``."""
        tree = cls.__new__(cls)
        vars(tree).update(state)
        return tree

    def build(self, rows: np.ndarray) -> int:
        number = len(self.nodes)
        self.nodes.append((rows,))
        if len(rows) > LEAF:
            point = self.units[rows[len(rows) // 2]]
            away = np.sqrt(np.maximum(0, 2 - 2 * self.units[rows] @ point))
            order = np.argsort(away, kind="stable")
            half = len(rows) // 2
            border = away[order[half]]
            self.nodes[number] = (point, border, self.build(rows[order[:half]]), self.build(rows[order[half:]]))
        return number

    def search(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and rows of the ``k`` nearest distinct vectors of each unit query.

        Every query first looks into the leaf it falls in.  Then all go through the
        tree together; a query leaves out a branch if ``relax`` times the least
        distance that the triangle inequality allows there exceeds its k-th best.
        """
        best = np.full((len(queries), k), np.inf)
        rows = np.full((len(queries), k), -1)

        def look(active: np.ndarray, leaf: np.ndarray) -> None:
            away = np.sqrt(np.maximum(0, 2 - 2 * queries[active] @ self.units[leaf].T))
            every = np.hstack([best[active], away])
            named = np.hstack([rows[active], np.broadcast_to(leaf, away.shape)])
            order = np.argsort(every, axis=1, kind="stable")[:, :k]
            best[active] = np.take_along_axis(every, order, 1)
            rows[active] = np.take_along_axis(named, order, 1)

        home = np.zeros(len(queries), int)

        def descend(number: int, active: np.ndarray) -> None:
            node = self.nodes[number]
            if not len(active):
                return
            if len(node) == 1:
                home[active] = number
                look(active, node[0])
                return
            near = np.sqrt(np.maximum(0, 2 - 2 * queries[active] @ node[0])) < node[1]
            descend(node[2], active[near])
            descend(node[3], active[~near])

        def visit(number: int, active: np.ndarray) -> None:
            node = self.nodes[number]
            if len(node) == 1:
                active = active[home[active] != number]
                if len(active):
                    look(active, node[0])
                return
            point, border, inner, outer = node
            away = np.sqrt(np.maximum(0, 2 - 2 * queries[active] @ point))
            for branch, least in ((inner, away - border), (outer, border - away)):
                kept = active[least * relax <= best[active, -1] + 1e-9]
                if len(kept):
                    visit(branch, kept)

        everyone = np.arange(len(queries))
        descend(0, everyone)
        visit(0, everyone)
        return best, rows


def usable(vector: Column) -> Column:
    """Not NULL, not all zero, and free of NULL and non-finite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _gathered(rows: DataFrame, part_rows: int, total: int, index: bool) -> DataFrame:
    """One row (size, part, blob) for each part of about ``part_rows`` vectors of one length."""
    def gather(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        vectors = table["vector"].combine_chunks().values.to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        made = vars(VantageTree(ids, vectors)) if index else (ids, vectors)
        return pa.Table.from_pylist([{"size": table["size"][0].as_py(), "part": table["part"][0].as_py(),
                                      "blob": pickle.dumps(made)}], BLOB)

    parts = max(1, -(-total // part_rows))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id", "vector"), F.lit(parts)))
    return dealt.groupBy("size", "part").applyInArrow(gather, "size int, part long, blob binary")


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.0, key: str = "vec_id",
                    vector: str = "embedding", shard_rows: int = 20_000, block_rows: int = 2_000) -> DataFrame:
    """The ``k`` rows of ``table`` nearest to each row of ``queries``, itself (same ``key``) left out.

    Rows are dealt by hash into shards, each with its own tree, and queries into
    blocks; every block searches every shard, and the best of all shards are
    merged.  ``relax`` 1 is exact; larger values leave out more branches and may
    miss neighbours.  Vectors that are NULL, all zero, or hold NULL or non-finite
    components take no part, and only vectors of equal length are compared.
    Equal scores go to the smaller key; with fewer than ``k`` candidates all are
    returned.  Rows with a NULL key take no part.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double precision.
    """
    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.where(usable(column(vector)) & column(key).isNotNull())
        return rows.select(column(key).cast("long").alias("id"), column(vector).cast("array<double>").alias("vector"),
                           F.size(column(vector)).alias("size"))

    rows, asked = clean(table), clean(queries)
    shards = stored(_gathered(rows, shard_rows, rows.count(), index=True), "vantage_trees")
    blocks = _gathered(asked, block_rows, asked.count(), index=False).withColumnsRenamed(
        {"part": "block", "blob": "asked"})
    found = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob, block in zip(batch["blob"], batch["asked"]):
                tree = VantageTree.restored(pickle.loads(blob.as_py()))
                ids, vectors = pickle.loads(block.as_py())
                norms = np.linalg.norm(vectors, axis=1)
                _, near = tree.search(vectors / norms[:, None], min(k + 1, len(tree.units)), relax)
                out = []
                for i, own in enumerate(near):
                    for row in own[own >= 0].tolist():
                        other = tree.vectors[row]
                        score = float(np.sum(vectors[i] * other) / (norms[i] * np.linalg.norm(other)))
                        out += [(ids[i], v, score) for v in tree.ids[row][:k + 1].tolist() if v != ids[i]]
                yield pa.record_batch([pa.array(c) for c in zip(*out)] if out else [[], [], []], schema=found)

    pairs = shards.join(blocks, "size").select("blob", "asked").repartition(F.xxhash64("asked", "blob"))
    hits = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
