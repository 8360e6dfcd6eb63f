"""Exact top-k inner-product search with KD-trees.

Vectors are quantised to whole numbers, dealt to shards by id and stored as one
KD-tree per shard: median splits along the widest side, tight bounding boxes.
Queries come in blocks.  Each block searches one home shard first; the k-th best
scores found there travel with it to all other shards.  A search visits nodes
best-first by the largest inner product their box allows and stops at the k-th
score so far, so results equal a full scan's.

Vectors that are null or hold null or non-finite values take no part; vectors
are only compared with those of the same length.  Equal scores go to the smaller
id.  Ids are taken as unique; a query never meets rows of its own id.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.llm.common import Scratch, table

SCALE = 1024
TOP = 10
SHARD_ROWS = 16_384
BLOCK_ROWS = 1_024
LEAF_ROWS = 256


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> tuple:
    """Vectors in leaf order and, per node, its rows, children, box and smallest id."""
    order = np.arange(len(ids))
    nodes: list[tuple[int, int, int]] = []
    boxes: list[tuple[np.ndarray, np.ndarray, int]] = []
    todo = [(0, len(ids))]
    while todo:  # breadth-first: children of node k are appended in pairs
        below = []
        for start, end in todo:
            rows = order[start:end]
            low, high = vectors[rows].min(axis=0), vectors[rows].max(axis=0)
            boxes.append((low, high, int(ids[rows].min())))
            if end - start <= LEAF_ROWS:
                nodes.append((start, end, -1))
                continue
            middle = (end - start) // 2
            order[start:end] = rows[np.argpartition(vectors[rows, int((high - low).argmax())], middle)]
            nodes.append((start, end, len(below)))
            below += [(start, start + middle), (start + middle, end)]
        base = len(nodes)
        level = len(todo)
        for k in range(base - level, base):
            if nodes[k][2] >= 0:
                nodes[k] = (*nodes[k][:2], base + nodes[k][2])
        todo = below
    low, high, least = zip(*boxes)
    return ids[order], vectors[order], nodes, np.array(low), np.array(high), least


def search(tree: tuple, ids: np.ndarray, queries: np.ndarray, bounds: list[tuple[int, int] | None], k: int) -> list[tuple[int, int, int]]:
    """(query, id, score) of each query's best ``k`` rows of the tree that can beat its bound."""
    own, vectors, nodes, low, high, least = tree
    # The largest inner product with any point of a box, for all queries and nodes.
    reach = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    found = []
    for q, (query, bound) in enumerate(zip(ids.tolist(), bounds)):
        best: list[tuple[int, int]] = []  # a heap whose root is the worst of the best: (score, -id)
        worst = (bound[0], -bound[1]) if bound else None
        queue = [(-int(reach[q, 0]), 0)]
        while queue:
            limit, node = heapq.heappop(queue)
            if worst and -limit < worst[0]:
                break
            if worst and -limit == worst[0] and -least[node] < worst[1]:
                continue
            start, end, child = nodes[node]
            if child >= 0:
                for c in (child, child + 1):
                    heapq.heappush(queue, (-int(reach[q, c]), c))
                continue
            scores = vectors[start:end] @ queries[q]
            near = np.flatnonzero(scores >= worst[0]) if worst else np.arange(len(scores))
            near = near[own[start:end][near] != query]
            near = near[np.lexsort((own[start:end][near], -scores[near]))[:k]]
            for entry in zip(scores[near].tolist(), (-own[start:end][near]).tolist()):
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
            if len(best) == k and (worst is None or best[0] > worst):
                worst = best[0]
        found += [(query, -i, score) for score, i in best]
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """Each query's ``k`` best rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries.
    """
    scratch = Scratch(vectors.sparkSession, "nearest")
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = (vectors.filter(F.col("vec_id").isNotNull() & (F.size(x) > 0) & finite)
             .select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * SCALE)).alias("v"), is_query.alias("asks")))
    rows = scratch.write(whole, "vectors")
    shards = rows.count() // SHARD_ROWS + 1
    blocks = rows.filter("asks").count() // BLOCK_ROWS + 1

    def packed(build):
        def run(key: tuple, group: pa.Table) -> pa.Table:
            ids = group["vec_id"].to_numpy()
            values = np.array(group["v"].combine_chunks().flatten().to_numpy(), np.int64).reshape(len(ids), -1)
            return pa.table({"dim": [key[0].as_py()], "part": [key[1].as_py()], "data": [pickle.dumps(build(ids, values))]})
        return run

    dim, shape = F.size("v").cast("long").alias("dim"), "dim long, part long, data binary"
    trees = scratch.write(rows.groupBy(dim, F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("part"))
                          .applyInArrow(packed(build_tree), shape), "trees")
    asked = scratch.write(rows.filter("asks").groupBy(dim, F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("part"))
                          .applyInArrow(packed(lambda ids, values: (ids, values, [None] * len(ids))), shape), "queries")

    def look(batches):
        for batch in batches:
            for tree, block in zip(batch.column("tree"), batch.column("data")):
                found = search(pickle.loads(tree.as_py()), *pickle.loads(block.as_py()), k)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * 3)],
                                                 ["query_id", "vec_id", "score"])

    def searched(blocks_: DataFrame) -> DataFrame:
        """Blocks with the ``shard`` each is to search."""
        stored = trees.select("dim", F.col("part").alias("shard"), F.col("data").alias("tree"))
        return (blocks_.join(stored, ["dim", "shard"]).select("tree", "data")
                .mapInArrow(look, "query_id long, vec_id long, score long"))

    home = F.pmod(F.col("part"), F.lit(shards)).cast("int")
    first = scratch.write(searched(asked.withColumn("shard", home)), "first")
    # The k-th best of the home shard bounds the search in the others.
    worst = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min(F.struct("score", -F.col("vec_id"))).alias("w")).filter(F.col("n") == k)
    bounds = (rows.filter("asks").select("vec_id", dim, F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("part"))
              .join(worst, F.col("vec_id") == F.col("query_id")).groupBy("dim", "part")
              .agg(F.collect_list(F.struct("vec_id", F.col("w.score").alias("score"), (-F.col("w.col2")).alias("last"))).alias("bounds")))

    def bounded(batches):
        for batch in batches:
            out = []
            for data, known in zip(batch.column("data").to_pylist(), batch.column("bounds").to_pylist()):
                ids, values, _ = pickle.loads(data)
                limit = {b["vec_id"]: (b["score"], b["last"]) for b in known or ()}
                out.append(pickle.dumps((ids, values, [limit.get(i) for i in ids.tolist()])))
            yield pa.RecordBatch.from_arrays([batch.column("dim"), batch.column("part"), pa.array(out, pa.binary())], ["dim", "part", "data"])

    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != home)).alias("shard")
    rest = searched(asked.join(bounds, ["dim", "part"], "left").mapInArrow(bounded, shape).select("dim", "data", others))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.union(rest).withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
