"""Exact top-k search by inner product with a paged M-tree.

Integer vectors gain one component that gives all of them the same length. In
that space a larger inner product with a query is a smaller distance, so a
metric tree finds the best products exactly.

The tree has three levels. The root holds a bounded number of pivots. Every
vector belongs to the branch of its nearest pivot. The vectors of a branch are
cut into pages; a page stores its centre, its covering radius, its centre's
distance to the pivot, and each member's distance to the centre. Pages are rows
of a table, so the index is spread over the cluster and a branch of any size is
many pages.

A search takes the queries in blocks. Each task visits the nearest page first
and stops when no other page can hold a better vector. The stored distances
rule out pages and members before anything is computed for them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.staging import pick_rows, store

#: Pivots in the root, vectors in a page, and vectors that a task cuts into pages at once.
PIVOTS, PAGE, CHUNK = 128, 256, 1 << 15
#: Queries searched together; their vectors are broadcast.
QUERY_BLOCK = 1 << 14

_PAGES = "branch int, centre binary, radius double, to_pivot double, ids binary, vectors binary, to_centre binary"


def integer_vectors(rows: DataFrame, vector: str, scale: int = 256) -> DataFrame:
    """Turn each component x of ``vector`` into floor(scale * x), a long.

    Rows whose vector is null, or holds a null or a value that is not finite,
    are left out.
    """
    column = F.col(vector)
    broken = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(column.isNotNull() & ~broken).withColumn(
        vector, F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    )


class Space:
    """Distances between vectors that one more component makes equally long."""

    def __init__(self, size: int, length: float) -> None:
        self.size, self.length = size, length

    def matrix(self, vectors: list) -> np.ndarray:
        """Rows of equal size; components that a shorter vector lacks are zero."""
        out = np.zeros((len(vectors), self.size), np.int64)
        for row, vector in zip(out, vectors, strict=True):
            row[: len(vector)] = vector
        return out

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        flat = vectors.astype(np.float64)
        rest = np.maximum(0, self.length**2 - (flat**2).sum(axis=1))
        return np.hstack([flat, np.sqrt(rest)[:, None]])

    def reach(self, query_length: np.ndarray | float, score: np.ndarray | float) -> np.ndarray | float:
        """Distance at which a vector has this inner product with a query."""
        return np.sqrt(np.maximum(0, query_length**2 + self.length**2 - 2 * score))


def _between(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(0, squares))


def cut_pages(points: np.ndarray, page: int = PAGE) -> Iterator[np.ndarray]:
    """Row numbers of pages: nearest of some spread centres, at most ``page`` rows each."""
    centres = points[:: max(1, page // 2)]
    nearest = np.concatenate([_between(points[i : i + 1024], centres).argmin(axis=1) for i in range(0, len(points), 1024)])
    order = np.argsort(nearest, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(nearest[order])) + 1):
        yield from (own[i : i + page] for i in range(0, len(own), page))


def build_pages(vectors: DataFrame, space: Space, pivots: np.ndarray) -> DataFrame:
    """Index every row of ``vectors`` (``first`` long, ``vector``) as pages of the tree."""
    roots = vectors.sparkSession.sparkContext.broadcast(space.lifted(pivots))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = space.lifted(space.matrix(batch.column("vector").to_pylist()))
            branch = pa.array(_between(points, roots.value).argmin(axis=1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([branch, *batch.columns], ["branch", *batch.schema.names])

    def page_rows(branch: int, ids: np.ndarray, rows: np.ndarray) -> Iterator[dict]:
        points = space.lifted(rows)
        for own in cut_pages(points):
            middle = points[own].mean(axis=0)
            centre = own[((points[own] - middle) ** 2).sum(axis=1).argmin()]
            away = np.sqrt(((points[own] - points[centre]) ** 2).sum(axis=1))
            yield {
                "branch": branch,
                "centre": points[centre].tobytes(),
                "radius": away.max(),
                "to_pivot": float(np.sqrt(((points[centre] - roots.value[branch]) ** 2).sum())),
                "ids": ids[own].tobytes(),
                "vectors": rows[own].tobytes(),
                "to_centre": away.tobytes(),
            }

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                branches = part.column("branch").to_numpy()
                ids = part.column("first").to_numpy()
                rows = space.matrix(part.column("vector").to_pylist())
                found = [p for b in np.unique(branches) for p in page_rows(int(b), ids[branches == b], rows[branches == b])]
                yield pa.RecordBatch.from_pylist(found, page_schema)

    page_schema = pa.schema(
        [("branch", pa.int32()), ("centre", pa.binary()), ("radius", pa.float64()), ("to_pivot", pa.float64())]
        + [(name, pa.binary()) for name in ("ids", "vectors", "to_centre")]
    )
    located = vectors.mapInArrow(locate, "branch int, first long, vector array<long>")
    # A range of branch and row, not a hash of the branch: a branch with most of the rows is still many ranges.
    return located.repartitionByRange("branch", "first").sortWithinPartitions("branch").mapInArrow(cut, _PAGES)


class Search:
    """Best-first search for a block of queries, page batch after page batch."""

    def __init__(self, space: Space, pivots: np.ndarray, queries: np.ndarray, wanted: int) -> None:
        self.space, self.queries, self.wanted = space, queries, wanted
        self.lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        lifted = np.hstack([queries.astype(np.float64), np.zeros((len(queries), 1))])
        self.to_pivots = _between(lifted, space.lifted(pivots))
        # The pivots are indexed vectors too, so the last of the wanted scores is at least theirs.
        products = np.sort(queries @ pivots.T, axis=1)
        self.least = products[:, -wanted] if len(pivots) >= wanted else np.full(len(queries), np.iinfo(np.int64).min)
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries]
        self.slack = 1e-6 * (1 + space.length)

    def _reach(self, i: int) -> float:
        found = self.best[i]
        least = max(self.least[i], -found[-1][0]) if len(found) == self.wanted else self.least[i]
        return np.inf if least == np.iinfo(np.int64).min else self.space.reach(self.lengths[i], float(least)) + self.slack

    def visit(self, pages: list[dict]) -> None:
        size = self.space.size
        branch = np.array([p["branch"] for p in pages])
        radius, to_pivot = (np.array([p[n] for p in pages]) for n in ("radius", "to_pivot"))
        centres = np.array([np.frombuffer(p["centre"]) for p in pages])[:, :size]
        away = [np.frombuffer(p["to_centre"]) for p in pages]
        ids = [np.frombuffer(p["ids"], np.int64) for p in pages]
        rows = [np.frombuffer(p["vectors"], np.int64).reshape(-1, size) for p in pages]
        for i, query in enumerate(self.queries):
            reach = self._reach(i)
            near = np.flatnonzero(np.abs(self.to_pivots[i, branch] - to_pivot) - radius <= reach)
            distance = self.space.reach(self.lengths[i], centres[near] @ query)
            queue = list(zip((distance - radius[near]).tolist(), near.tolist(), distance.tolist(), strict=True))
            heapq.heapify(queue)
            while queue and queue[0][0] <= reach:
                _, page, far = heapq.heappop(queue)
                own = np.flatnonzero(np.abs(far - away[page]) <= reach)
                scores = rows[page][own] @ query
                least = -self.best[i][-1][0] if len(self.best[i]) == self.wanted else self.least[i]
                good = scores >= least
                if good.any():
                    new = zip((-scores[good]).tolist(), ids[page][own[good]].tolist(), strict=True)
                    self.best[i] = heapq.nsmallest(self.wanted, [*self.best[i], *new])
                    reach = self._reach(i)


def _search_block(pages: DataFrame, space: Space, pivots: np.ndarray, block: list, wanted: int) -> DataFrame:
    shared = pages.sparkSession.sparkContext.broadcast(([r[0] for r in block], space.matrix([r[1] for r in block])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        state = Search(space, pivots, queries, wanted)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                state.visit(batch.slice(start, 256).to_pylist())
        for i, found in zip(ids, state.best, strict=True):
            if found:
                columns = [pa.array([i] * len(found)), pa.array([f[1] for f in found]), pa.array([-f[0] for f in found])]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "first", "score"])

    return pages.mapInArrow(search, "query_id long, first long, score long")


def _one_per_id(rows: DataFrame) -> DataFrame:
    known = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").dropna()
    return known.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables hold ``vec_id`` (long) and ``vector`` (array of long).
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Ties go
    to the smaller ``vec_id``. A row with the query's own ``vec_id`` is not a
    candidate. With fewer candidates than ``k``, all are returned. Rows where
    one of the two is null take no part. A ``vec_id`` stands for one vector:
    repeated rows count once, and of different vectors the smallest counts.
    Components that a shorter vector lacks count as zero.

    Equal vectors are indexed once, however many rows share them: only the
    ``k + 1`` smallest ids of a vector can be among the best.
    """
    spark = vectors.sparkSession
    same = Window.partitionBy("vector").orderBy("vec_id")
    kept = (
        _one_per_id(vectors)
        .withColumns({
            "place": F.row_number().over(same),
            "first": F.first("vec_id").over(same.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        })
        .where(F.col("place") <= k + 1)
    )
    kept = store(kept, "search-vectors")
    leaders = kept.where("place = 1").select("first", "vector")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size, length, total = leaders.agg(F.max(F.size("vector")), F.sqrt(F.max(square)), F.count("*")).first()
    answers = spark.createDataFrame([], "query_id long, first long, score long")
    if size is not None:
        asked = _one_per_id(queries)
        size = max(size, asked.agg(F.max(F.size("vector"))).first()[0] or 0)
        space = Space(size, length)
        roots = pick_rows(leaders, F.xxhash64("first"), PIVOTS, total).collect()
        pivots = space.matrix([r["vector"] for r in roots])
        pages = store(build_pages(leaders, space, pivots), "search-pages")
        blocks = -(-asked.count() // query_block)
        for block in range(blocks):
            part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
            answers = answers.unionByName(_search_block(pages, space, pivots, part, k + 1))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        answers.join(kept.select("first", "vec_id"), "first")
        .where("query_id != vec_id")
        .select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )
