"""Exact nearest vectors by inner product: shards cover separate parts of the space, each with a KD-tree."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.inputs import table

#: Vectors in a shard, about, and queries that are searched together.
SHARD_ROWS = 20_000
QUERY_ROWS = 2_000
LEAF_ROWS = 128
#: Numbers in the queries that one task holds, about.
TASK_NUMBERS = 2_500_000
#: The space is cut into up to 2**MAX_DEPTH regions, so their boxes stay small enough for every task.
MAX_DEPTH = 10
#: Vectors per region, about, in the sample that places the cuts. The result doesn't depend on it.
SAMPLE_ROWS = 16


class BoxTree:
    """Median splits along the widest side, with a tight box around the vectors of every node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        order = np.arange(len(ids))
        self.ranges: list[tuple[int, int]] = [(0, len(ids))]
        self.children: list[int] = []  # the first of two, or -1 in a leaf
        low, high, node = [], [], 0
        while node < len(self.ranges):
            start, end = self.ranges[node]
            own = vectors[order[start:end]]
            low.append(own.min(0))
            high.append(own.max(0))
            side = int((high[-1] - low[-1]).argmax()) if own.shape[1] else 0
            if end - start > leaf_rows and high[-1][side] > low[-1][side]:
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(own[:, side], middle)]
                self.children.append(len(self.ranges))
                self.ranges += [(start, start + middle), (start + middle, end)]
            else:
                self.children.append(-1)
            node += 1
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = np.array(low), np.array(high)
        self.places: dict[int, list[int]] = {}
        for place, vec_id in enumerate(self.ids.tolist()):
            self.places.setdefault(vec_id, []).append(place)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each query can reach in each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, least: float) -> list[tuple[int, int]]:
        """The (score, id) of the best ``k`` vectors that score ``least`` or more, apart from the query's own row."""
        own = next((p for p in self.places.get(query_id, ()) if (self.vectors[p] == query).all()), -1)
        best: list[tuple[int, int]] = []  # a heap with the worst first: (score, -id)
        nodes = [(-bounds[0], 0)]
        while nodes and -nodes[0][0] >= least:
            _, node = heapq.heappop(nodes)
            child = self.children[node]
            if child >= 0:
                for c in (child, child + 1):
                    if bounds[c] >= least:
                        heapq.heappush(nodes, (-bounds[c], c))
                continue
            start, end = self.ranges[node]
            scores = self.vectors[start:end] @ query
            for i in np.flatnonzero(scores >= least):
                if start + i == own:
                    continue
                item = (int(scores[i]), -int(self.ids[start + i]))
                if len(best) < k:
                    heapq.heappush(best, item)
                elif item > best[0]:
                    heapq.heapreplace(best, item)
                if len(best) == k:
                    least = max(least, best[0][0])
        return [(score, -negative) for score, negative in best]


def by_length(vectors: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors of equal length as a matrix, with their places in the series."""
    lengths = np.array([len(v) for v in vectors], int)
    for d in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == d)
        yield d, at, np.stack(vectors.to_numpy()[at])


class Regions:
    """Cuts that divide the space of vectors of one length, and what lies in each region.

    A cut lies in the widest gap among the middle half of the values, so it spares clusters.
    """

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self.depth = depth
        cuts = (1 << depth) - 1
        self.side, self.value = np.zeros(cuts, int), np.full(cuts, np.inf)
        parts = [sample]
        for cut in range(cuts):
            own = parts[cut]
            above = np.zeros(len(own), bool)
            if len(own) and (own.max(0) > own.min(0)).any():
                side = self.side[cut] = int((own.max(0) - own.min(0)).argmax())
                x = np.sort(own[:, side])
                low, high = len(x) // 4, 3 * len(x) // 4 + 1
                if x[low] == x[high - 1]:
                    low, high = 0, len(x)
                self.value[cut] = x[low + np.diff(x[low:high]).argmax()]
                above = own[:, side] > self.value[cut]
            parts += [own[~above], own[above]]

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The region of each vector."""
        at = np.zeros(len(vectors), int)
        for _ in range(self.depth):
            at = 2 * at + 1 + (vectors[np.arange(len(at)), self.side[at]] > self.value[at])
        return at - len(self.side)

    def fill(self, boxes: list, shard_rows: int) -> None:
        """Take the rows and box of every region; one with many rows, however alike, gets several shards."""
        self.numbers = np.array([b["region"] for b in boxes])
        self.low, self.high = np.array([b["low"] for b in boxes]), np.array([b["high"] for b in boxes])
        self.shards = np.array([-(-b["n"] // shard_rows) for b in boxes])
        self.first = np.cumsum(self.shards) - self.shards

    def shard(self, region: np.ndarray, key: np.ndarray) -> np.ndarray:
        """The shard for a key within a region, which is given by its place among the filled ones."""
        return self.first[region] + key % self.shards[region]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each query can reach in each region."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def divide_space(vectors: DataFrame, shard_rows: int) -> dict[int, Regions]:
    """Regions for each length of the vectors ``v``, with about ``shard_rows`` rows each where the depth allows."""
    size = F.size("v")
    regions, rate, most = {}, F.lit(0.0), 0
    depths = {r["d"]: (min(MAX_DEPTH, (-(-r["n"] // shard_rows) - 1).bit_length()), r["n"]) for r in vectors.groupBy(size.alias("d")).agg(F.count(F.lit(1)).alias("n")).collect()}
    for d, (depth, n) in depths.items():
        if depth:
            rate = F.when(size == d, SAMPLE_ROWS * 2.0**depth / n).otherwise(rate)
            most += 2 * SAMPLE_ROWS << depth
    chosen = vectors.where(F.pmod(F.xxhash64("v", "id"), F.lit(1 << 20)) < rate * (1 << 20)).select("v").limit(most).toPandas()["v"] if most else pd.Series([], dtype=object)
    samples = {d: rows for d, _, rows in by_length(chosen)}
    for d, (depth, _) in depths.items():
        regions[d] = Regions(samples.get(d, np.zeros((0, d))), depth if d in samples else 0)

    box = "d int, region int, n long, low array<double>, high array<double>"

    def boxes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[int, int], tuple] = {}
        for batch in batches:
            for d, _, rows in by_length(batch["v"]):
                place = regions[d].place(rows)
                for region in np.unique(place).tolist():
                    own = rows[place == region]
                    n, low, high = found.get((d, region), (0, own[0], own[0]))
                    found[d, region] = n + len(own), np.minimum(low, own.min(0)), np.maximum(high, own.max(0))
        yield pd.DataFrame([(*k, *x) for k, x in found.items()], columns=["d", "region", "n", "low", "high"])

    def joined(parts: pd.DataFrame) -> pd.DataFrame:
        return parts.iloc[:1].assign(n=parts["n"].sum(), low=[np.stack(parts["low"]).min(0)], high=[np.stack(parts["high"]).max(0)])

    filled: dict[int, list] = {}
    for row in vectors.select("v").mapInPandas(boxes, box).groupBy("d", "region").applyInPandas(joined, box).orderBy("d", "region").collect():
        filled.setdefault(row["d"], []).append(row)
    for d, rows in filled.items():
        regions[d].fill(rows, shard_rows)
    return regions


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector", shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own row.

    Both tables hold an id and an array of whole numbers. Cuts divide the space into
    regions, and each region's vectors into shards of about ``shard_rows`` with a tree each.
    A query first searches a shard of the region that promises the highest score. The kth
    score found there limits all further search, and only shards whose region can reach it
    are sent the query. Queries that start in the same region stay together, and a task
    holds one shard and a bounded number of them.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, fewer than ``k`` rows
    where there are fewer vectors; ties go to the smaller id. Rows with a null id, a null
    or empty vector or a null in it take no part; only vectors of equal length meet. A
    repeated query row gets its result once per copy. An empty table gives no rows. Sums
    must stay below 2**53.
    """
    usable = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("id is not null and size(v) > 0 and not exists(v, x -> x is null)")
    vectors, queries = usable(vectors), usable(queries)
    regions = divide_space(vectors, shard_rows)

    @F.pandas_udf("int")
    def shard_of(v: pd.Series, key: pd.Series) -> pd.Series:
        out = np.zeros(len(v), int)
        for d, at, rows in by_length(v):
            own = regions[d]
            out[at] = own.shard(np.searchsorted(own.numbers, own.place(rows)), key.to_numpy()[at])
        return pd.Series(out)

    @F.pandas_udf("region int, shard int")
    def start_of(v: pd.Series, key: pd.Series) -> pd.DataFrame:
        out = np.full((len(v), 2), -1)
        for d, at, rows in by_length(v):
            if d in regions:
                best = regions[d].bounds(rows).argmax(1)
                out[at] = np.stack([best, regions[d].shard(best, key.to_numpy()[at])], 1)
        return pd.DataFrame(out, columns=["region", "shard"])

    @F.pandas_udf("array<int>")
    def others_of(v: pd.Series, least: pd.Series, searched: pd.Series) -> pd.Series:
        out = np.empty(len(v), object)
        for d, at, rows in by_length(v):
            own = regions[d]
            reach = np.repeat(own.bounds(rows) >= least.to_numpy()[at, None], own.shards, axis=1)
            reach[np.arange(len(at)), searched.to_numpy()[at]] = False
            for i, row in zip(at, reach, strict=True):
                out[i] = np.flatnonzero(row)
        return pd.Series(out)

    key = F.xxhash64("id", "v")
    pack = "d int, shard int, ids binary, data binary"

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        data = np.stack(rows["v"].to_numpy()).astype("<f8")
        return pd.DataFrame({"d": [rows["d"][0]], "shard": [rows["shard"][0]], "ids": [rows["id"].to_numpy("<i8").tobytes()], "data": [data.tobytes()]})

    packed_shards = vectors.select("id", "v", F.size("v").alias("d"), shard_of("v", key).alias("shard")).groupBy("d", "shard").applyInPandas(packed, pack)

    asked = queries.groupBy("id", "v").agg(F.count(F.lit(1)).alias("copies")).select("*", key.alias("key"), F.size("v").alias("d"))
    asked = asked.withColumn("start", start_of("v", "key")).select("id", "v", "copies", "key", "d", "start.*").where("region >= 0").checkpoint()
    spans = asked.groupBy("d", "region").agg(F.count(F.lit(1)).alias("n"))
    spans = spans.withColumn("before", F.sum("n").over(Window.partitionBy("d").orderBy("region")) - F.col("n"))
    part = F.floor((F.col("before") + F.pmod("key", "n")) / F.greatest(F.floor(F.lit(TASK_NUMBERS) / F.col("d")), F.lit(1))).cast("int")
    asked = asked.join(F.broadcast(spans), ["d", "region"]).withColumn("part", part).drop("n", "before", "region")

    found = "key long, query_id long, copies long, least double, vec_id long, score long"

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(shard):
            ids = np.frombuffer(shard["ids"][0], "<i8")
            tree = BoxTree(ids, np.frombuffer(shard["data"][0], "<f8").reshape(len(ids), -1))
            for at in range(0, len(asked), query_rows):
                rows = asked.iloc[at : at + query_rows]
                matrix = np.stack(rows["v"].to_numpy())
                for row, query, bounds in zip(rows.itertuples(), matrix, tree.bounds(matrix), strict=True):
                    best = tree.search(row.id, query, bounds, k, row.least)
                    least = max(row.least, min(s for s, _ in best)) if len(best) == k else row.least
                    out += [(row.key, row.id, row.copies, least, vec_id, score) for score, vec_id in best]
        return pd.DataFrame(out, columns=[x.split()[0] for x in found.split(", ")])

    def meet(rows: DataFrame) -> DataFrame:
        """Search each row's shard, which is sent just to the parts that have queries for it."""
        group = ["d", "shard", "part"]
        needed = rows.select("d", "shard", F.col("part").alias("needed_by")).distinct()
        sent = packed_shards.join(needed, ["d", "shard"]).withColumn("part", F.col("needed_by") + 0)
        return rows.groupBy(*group).cogroup(sent.groupBy(*group)).applyInPandas(search, found)

    every = meet(asked.withColumn("least", F.lit(float("-inf"))))
    if any(own.shards.sum() > 1 for own in regions.values()):
        every = every.checkpoint()
        limits = every.groupBy(F.col("key").alias("limit_key")).agg(F.max("least").alias("least"))
        rest = asked.join(limits, F.col("key") == F.col("limit_key"), "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
        every = every.unionByName(meet(rest.withColumn("shard", F.explode(others_of("v", "least", "shard")))))
    order = Window.partitionBy("key", "query_id").orderBy(F.desc("score"), "vec_id")
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others, in whole 256ths."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.when(finite(x), F.floor(256 * x.cast("double"))))
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", whole.alias("vector"))
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)
