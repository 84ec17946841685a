"""Approximate nearest neighbours by inner product, through a hierarchical k-means tree.

The tree is fitted on a bounded sample, then every vector goes down to a leaf.  A
query visits leaves best bin first: a priority queue holds the nodes seen so far,
and the one whose centre has the largest product with the query is opened next.
How many leaves to visit is calibrated: for some queries the true neighbours are
found by holding them against all vectors, and visits widen until the leaves hold
the wanted share of them.

Equal vectors are searched once, so copies cost nothing however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.llm.joins import spread_join, stored
from weatherloom.llm.textbytes import mix


@dataclass(frozen=True)
class Search:
    """``recall``: share of the true neighbours to be found, measured on ``probes`` queries.

    The tree is fitted on at most ``sample`` vectors, fewer if they have more than ``components`` numbers in all.  Each
    node has ``fan`` children, and leaves are to hold about ``leaf`` vectors, but there is never more than one leaf for
    16 vectors of the sample.  ``part`` vectors are held against the queries at a time.
    """

    recall: float = 0.95
    probes: int = 256
    sample: int = 32_768
    components: int = 1 << 22
    fan: int = 8
    leaf: int = 512
    part: int = 4_096


class Tree:
    """Centres of all nodes, the children of each, and the number of each leaf (-1 for others); node 0 is the root."""

    def __init__(self, sample: np.ndarray, leaves: int, fan: int):
        self.centres, self.children, self.leaf = [sample.mean(axis=0)], [np.zeros(0, np.int64)], [-1]
        self.leaves = 0
        self._split(0, sample, max(1, leaves), fan, np.random.default_rng(11))
        self.centres = np.array(self.centres)

    def _split(self, node: int, rows: np.ndarray, leaves: int, fan: int, pick: np.random.Generator) -> None:
        """Deal ``rows`` to children by k-means, and ``leaves`` by their shares of the rows."""
        if leaves < 2 or len(rows) < 2 * fan:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
            return
        centres = rows[pick.choice(len(rows), min(fan, leaves), replace=False)]
        for _ in range(10):
            own = _nearest(rows, centres)
            centres = np.array([rows[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))])
        own = _nearest(rows, centres)
        used = np.unique(own)
        if len(used) < 2:  # rows that no centre tells apart
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
            return
        self.children[node] = np.arange(len(self.centres), len(self.centres) + len(used))
        self.centres += list(centres[used])
        self.children += [np.zeros(0, np.int64)] * len(used)
        self.leaf += [-1] * len(used)
        for child, k in zip(self.children[node].tolist(), used):
            part = rows[own == k]
            self._split(child, part, round(leaves * len(part) / len(rows)), fan, pick)

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row: from the root down, always to the nearest centre."""
        node = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows)) if len(self.children[0]) else np.zeros(0, np.int64)
        while len(active):
            for parent in np.unique(node[active]):
                own = active[node[active] == parent]
                node[own] = self.children[parent][_nearest(rows[own], self.centres[self.children[parent]])]
            active = active[[len(self.children[k]) > 0 for k in node[active]]]
        return np.array(self.leaf)[node]

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves in best-bin-first order."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heappop(queue)
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
            for child, near in zip(self.children[node].tolist(), (self.centres[self.children[node]] @ query).tolist()):
                heappush(queue, (-near, child))
        return found


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of every row."""
    return (rows @ centres.T - (centres * centres).sum(axis=1) / 2).argmax(axis=1)


def _matrix(lists: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows of doubles."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def best_products(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query its ``keep`` rows with the largest inner product, and the products, ties to the smaller id.

    A matrix product rounds by the place of a row in the matrix; so the last candidates are summed up again, one
    component after the other, and equal sums are equal wherever they stand.
    """
    scores = queries @ rows.T
    slack = 1e-12 * np.sqrt((queries * queries).sum(axis=1) * (rows * rows).sum(axis=1).max(initial=0))
    least = np.partition(scores, -keep, axis=1)[:, -keep] if len(rows) > keep else np.full(len(queries), -np.inf)
    for query, own, floor in zip(queries, scores, least - slack):
        near = np.flatnonzero(own >= floor)
        exact = np.cumsum(rows[near] * query, axis=1)[:, -1]
        first = np.lexsort((ids[near], -exact))[:keep]
        yield near[first], exact[first]


def _distinct(vectors: DataFrame, every: int, keep: int) -> tuple[DataFrame, DataFrame]:
    """``(id, vec_id)`` of the queries, ``id`` being the smallest of their vector, and ``(id, vector, ids)`` of each vector.

    ``ids`` are its ``keep`` smallest ids: no search for so many neighbours can return more of them.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (usual.size if usual else 0)).distinct()
    first = Window.partitionBy("vector").orderBy("vec_id")
    few = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= keep)
    groups = few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    groups = stored(groups.select(F.col("ids")[0].alias("id"), "vector", "ids"))
    copied = groups.where(F.size("ids") > 1).select("id", "vector")
    queries = spread_join(rows.where(F.col("vec_id") % every == 0), copied, "vector", F.col("vec_id"))
    return stored(queries.select(F.coalesce("id", "vec_id").alias("id"), "vec_id")), groups


def _some(rows: DataFrame, total: int, most: int) -> tuple[list[int], np.ndarray]:
    """Ids and vectors of at most ``most`` of ``total`` rows, chosen by the hash of their id."""
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, 0.95 * most / total)) + 1
    found = sorted((r.id, r.vector) for r in (rows if total <= most else rows.where(share)).select("id", "vector").limit(most).collect())
    return [i for i, _ in found], np.array([v for _, v in found], np.float64)


def _with_leaf(groups: DataFrame, tree) -> DataFrame:
    @F.arrow_udf("int")
    def leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.value.assign(_matrix(vectors)), pa.int32())

    return groups.select("id", "vector", leaf("vector").alias("leaf"))


def _calibrated(indexed: DataFrame, total: int, tree: Tree, keep: int, how: Search) -> int:
    """The fewest leaves in which ``how.probes`` queries find the wanted share of their true neighbours."""
    own, queries = _some(indexed, total, how.probes)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, leaf = batch["id"].to_numpy(), batch["leaf"].to_numpy()
            best = list(best_products(queries, _matrix(batch["vector"]), ids, keep + 1))
            probe = np.repeat(np.arange(len(best)), [len(near) for near, _ in best])
            near = np.concatenate([near for near, _ in best])
            columns = probe.astype(np.int32), ids[near], leaf[near], np.concatenate([score for _, score in best])
            yield pa.record_batch([pa.array(c) for c in columns], ["probe", "id", "leaf", "score"])

    found = indexed.mapInArrow(of, "probe int, id long, leaf int, score double")
    best = Window.partitionBy("probe").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= keep + 1).collect()
    order = [{leaf: k for k, leaf in enumerate(tree.visits(q, tree.leaves))} for q in queries]
    visits = sorted(order[r.probe][r.leaf] + 1 for r in ranked if r.id != own[r.probe])
    return visits[min(len(visits) - 1, int(how.recall * len(visits)))] if visits else 1


class Parts:
    """Neighbouring leaves packed into parts of about ``most`` vectors; a larger leaf gets several parts of its own."""

    def __init__(self, sizes: dict[int, int], leaves: int, most: int):
        self.first, self.count = np.zeros(leaves, np.int64), np.zeros(leaves, np.int64)
        part, room = 0, most
        for leaf, n in sorted(sizes.items()):
            if n > room:
                part, room = part + 1, most
            self.first[leaf], self.count[leaf] = part, -(-n // most)
            part, room = part + self.count[leaf] - 1, room - n if n <= most else 0

    def of(self, leaf: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The part of every vector."""
        return self.first[leaf] + (mix(ids.astype(np.uint64)) % self.count[leaf].astype(np.uint64)).astype(np.int64)

    def reached(self, leaves: list[int]) -> list[dict]:
        """The parts that a visit to ``leaves`` reaches, with the leaves it visits there."""
        found: dict[int, list[int]] = {}
        for leaf in leaves:
            for part in range(self.first[leaf], self.first[leaf] + self.count[leaf]):
                found.setdefault(part, []).append(leaf)
        return [{"part": part, "visits": own} for part, own in found.items()]


def _held_together(rows: DataFrame, keep: int) -> DataFrame:
    """``(query, id, score)``: for every query of a part its best vectors there, among the leaves it visits.

    The vectors of a part come first and are kept in memory; its queries follow and pass by in batches.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, ready = None, [], None
        for batch in batches:
            parts = batch["part"].to_numpy()
            cuts = np.flatnonzero(np.diff(parts)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(parts)]):
                piece = batch.slice(begin, end - begin)
                if parts[begin] != part:
                    part, held, ready = parts[begin], [], None
                is_query = piece["visits"].is_valid().to_numpy(zero_copy_only=False)
                if not is_query.all():
                    held.append(piece.filter(pa.array(~is_query)).select(["id", "vector", "leaf"]))
                if not is_query.any():
                    continue
                if ready is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    order = np.argsort(table["leaf"].to_numpy(), kind="stable")
                    ready = table["id"].to_numpy()[order], _matrix(table["vector"].combine_chunks())[order], table["leaf"].to_numpy()[order]
                yield from _searched(piece.filter(pa.array(is_query)), *ready, keep)

    return rows.mapInArrow(of, "query long, id long, score double")


def _searched(queries: pa.RecordBatch, ids: np.ndarray, rows: np.ndarray, leaf: np.ndarray, keep: int) -> Iterator[pa.RecordBatch]:
    """The best vectors for each query, among those in the leaves that it visits."""
    for begin in range(0, len(queries), 512):
        some = queries.slice(begin, 512)
        matrix = _matrix(some["vector"])
        visits = some["visits"].to_pylist()
        out: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in visits]
        for one in np.unique(leaf):
            own = slice(*np.searchsorted(leaf, (one, one + 1)))
            who = [k for k, leaves in enumerate(visits) if one in leaves]
            for k, (near, score) in zip(who, best_products(matrix[who], rows[own], ids[own], keep) if who else ()):
                out[k].append((ids[own][near], score))
        columns = [], [], []
        for query, found in zip(some["id"].to_pylist(), out):
            if found:
                near, score = (np.concatenate([x[k] for x in found]) for k in (0, 1))
                first = np.lexsort((near, -score))[:keep]
                for column, values in zip(columns, (np.full(len(first), query), near[first], score[first])):
                    column.append(values)
        if columns[0]:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in columns], ["query", "id", "score"])


def nearest(vectors: DataFrame, *, every: int = 20, keep: int = 20, how: Search = Search()) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: ``keep`` near vectors for each row whose ``vec_id`` is divisible by ``every``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  ``score`` is the inner product in
    double precision; ties go to the smaller id, and a row is not its own neighbour.  Rows without id take no part,
    nor do vectors that are null, empty, zero, hold null or non-finite components, or differ in length from most.
    Repeated rows count once; an id with several vectors is searched for each.
    """
    members, groups = _distinct(vectors, every, keep + 1)
    total = groups.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = len(groups.first().vector)
    _, sample = _some(groups, total, max(1, min(how.sample, how.components // size)))
    tree = Tree(sample, min(-(-total // how.leaf), len(sample) // 16), how.fan)
    context = vectors.sparkSession.sparkContext
    indexed = stored(_with_leaf(groups, context.broadcast(tree)))
    most = _calibrated(indexed, total, tree, keep, how)
    shared = context.broadcast((tree, Parts(dict(indexed.groupBy("leaf").count().toLocalIterator()), tree.leaves, how.part)))

    @F.arrow_udf("int")
    def part(leaf: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(shared.value[1].of(leaf.to_numpy(), ids.to_numpy()), pa.int32())

    @F.arrow_udf("array<struct<part: int, visits: array<int>>>")
    def reached(queries: pa.Array) -> pa.Array:
        tree, parts = shared.value
        kind = pa.list_(pa.struct([("part", pa.int32()), ("visits", pa.list_(pa.int32()))]))
        return pa.array([parts.reached(tree.visits(q, most)) for q in _matrix(queries)], kind)

    rows = indexed.select(part("leaf", "id").alias("part"), "id", "vector", "leaf", F.lit(None).cast("array<int>").alias("visits"))
    asking = indexed.join(members.select("id").distinct(), "id", "left_semi").select("id", "vector", F.explode(reached("vector")).alias("to"))
    asking = asking.select("to.part", "id", "vector", F.lit(None).cast("int").alias("leaf"), "to.visits")
    together = rows.union(asking).repartition("part").sortWithinPartitions("part", F.col("visits").isNotNull())
    found = _held_together(together, keep + 1)

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= keep + 1)
    near = found.join(groups.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("vec_id"))
    first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= keep + 1)
    lists = near.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    asked = spread_join(members.select(F.col("id").alias("query"), F.col("vec_id").alias("query_id")), lists, "query", F.col("query_id"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, keep)
    ranked = asked.select("query_id", F.posexplode(others).alias("place", "one"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", "one.score")
