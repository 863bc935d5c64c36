"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard and anchors in a block, about; a task scores one block against one shard.
SHARD_ROWS = 50_000
#: Scores that a task holds at a time, about.
TILE_SCORES = 4_000_000

MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
PAIR = "anchor long, score long, id long, positive boolean"


class Rows:
    """Ids, labels and vectors of one shard or block, sorted by label and id."""

    def __init__(self, ids: bytes, labels: bytes, data: bytes) -> None:
        self.ids, self.labels = np.frombuffer(ids, "<i8"), np.frombuffer(labels, "<i8")
        self.vectors = np.frombuffer(data, "<f8").reshape(len(self.ids), -1)

    def of_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))


def _packed(rows: DataFrame, *by: str) -> DataFrame:
    """One row per group of (``id``, ``label``, ``v``, ``least``) rows, with their numbers side by side."""

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["label", "id"])
        numbers = [group["id"].to_numpy("<i8"), group["label"].to_numpy("<i8"), np.stack(group["v"].to_numpy()).astype("<f8"), np.stack(group["windows"].to_numpy()).astype("<i8")]
        return pd.DataFrame([[*key, *(x.tobytes() for x in numbers)]], columns=[*by, "ids", "labels", "data", "windows"])

    return rows.groupBy(*by).applyInPandas(pack, ", ".join(f"{c} int" for c in by) + ", ids binary, labels binary, data binary, windows binary")


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; ties go to the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _positives(anchors: Rows, shard: Rows, windows: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor with the ids and scores of its ``k`` best rows of its own label in the shard."""
    for label in np.unique(anchors.labels):
        own, same = anchors.of_label(label), shard.of_label(label)
        ids, vectors = shard.ids[same], shard.vectors[same].T
        tile = max(1, TILE_SCORES // max(len(ids), 1))
        for at in range(own.start, own.stop, tile):
            for anchor, scores in zip(anchors.ids[at : min(at + tile, own.stop)], anchors.vectors[at : min(at + tile, own.stop)] @ vectors, strict=True):
                others = np.flatnonzero(ids != anchor)
                best = others[_best(ids[others], scores[others], k)]
                yield anchor, ids[best], scores[best]


def _negatives(anchors: Rows, shard: Rows, windows: np.ndarray, k: int, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor with the rows of other labels that may be among the ``k`` best below one of its positives."""
    tile = max(1, TILE_SCORES // max(len(shard.ids), 1))
    for at in range(0, len(anchors.ids), tile):
        for i, scores in enumerate(anchors.vectors[at : at + tile] @ shard.vectors.T, at):
            scores[shard.of_label(anchors.labels[i])] = -np.inf
            near = np.flatnonzero((scores <= windows[i].max()) & (100 * scores >= percent * windows[i].min()))
            ids, scores, found = shard.ids[near], scores[near], set()
            for top in set(windows[i].tolist()):
                inside = np.flatnonzero((scores <= top) & (100 * scores >= percent * top))
                found.update(inside[_best(ids[inside], scores[inside], k)].tolist())
            chosen = np.array(sorted(found), np.int64)
            yield anchors.ids[i], ids[chosen], scores[chosen]


def _scored(blocks: DataFrame, shards: DataFrame, n_blocks: int, n_shards: int, find: Callable, positive: bool) -> DataFrame:
    """What ``find`` returns for every block of anchors and every shard of vectors of the same length."""

    def meet(key: tuple, block: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(shard):
            anchors, vectors = (Rows(x["ids"][0], x["labels"][0], x["data"][0]) for x in (block, shard))
            windows = np.frombuffer(block["windows"][0], "<i8").reshape(len(anchors.ids), -1)
            for anchor, ids, scores in find(anchors, vectors, windows):
                out.append(pd.DataFrame({"anchor": anchor, "score": scores.astype(np.int64), "id": ids, "positive": positive}))
        return pd.concat(out) if out else pd.DataFrame({"anchor": [], "score": [], "id": [], "positive": []})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sent, met = blocks.withColumn("shard", every(n_shards)), shards.withColumn("block", every(n_blocks))
    keys = ("d", "block", "shard")
    return sent.groupBy(*keys).cogroup(met.groupBy(*keys)).applyInPandas(meet, PAIR)


def negatives_in_order(pairs: DataFrame, negatives: int, percent: int) -> DataFrame:
    """Read each anchor's pairs from the highest score down and pick the negatives of each positive.

    A secondary sort: pairs are shuffled by anchor and sorted by (anchor, descending score,
    id) within partitions. One pass then opens a window at each positive and hands the next
    ``negatives`` rows of other labels to it. It keeps the open windows and the first rows of
    the current score, never an anchor's pairs, so an anchor may have any number of them.
    """
    key = F.struct("anchor", (-F.col("score")).alias("descending"), "id")
    ordered = pairs.select(key.alias("key"), "anchor", "positive").repartition("anchor").sortWithinPartitions("key").select(
        "key.anchor", "key.descending", "key.id", "positive")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, level, opened, tied = None, None, [], []
        for batch in batches:
            out = []
            for anchor, descending, row_id, positive in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                score = -descending
                if anchor != current:
                    current, level, opened = anchor, None, []
                if score != level:
                    level, tied = score, []
                if positive:
                    # Rows of the same score and a smaller id came before their positive.
                    out += [(anchor, row_id, n, other, score, score) for n, other in enumerate(tied, 1) if score >= 0]
                    opened.append([row_id, score, len(tied)])
                    continue
                if len(tied) < negatives:
                    tied.append(row_id)
                for window in opened:
                    if window[2] < negatives and percent * window[1] <= 100 * score:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], row_id, window[1], score))
            columns = list(zip(*out, strict=True)) if out else [()] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[x.split()[0] for x in MINED.split(", ")])

    return ordered.mapInArrow(pick, MINED)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels close below it.

    ``anchor`` is a condition on ``vectors`` that picks the anchors. A row's score is its
    inner product with the anchor; ties go to the smaller id. An anchor's positives are its
    first ``positives`` other rows of its label, and a positive's negatives the first
    ``negatives`` rows of other labels that score at most as much and at least ``percent`` of it.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Blocks of anchors meet shards of vectors twice: first for the positives, then for the few
    rows of each shard that can be negatives. Only those are shuffled and put in order.
    Ids, labels and components are whole numbers, and only vectors of equal length meet. Rows
    with a null id or label, a null or empty vector or a null in it take no part. Of rows
    that share an id, the one with the smallest label and vector counts. Scores must stay
    below 2**53. A positive below zero has no negatives. An empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("v"), anchor.alias("asks"))
    rows = rows.where("id is not null and label is not null and size(v) > 0 and not exists(v, x -> x is null)")
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("row")).select("id", "row.*", F.size("row.v").alias("d")).checkpoint()
    sizes = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("asks").alias("asking")).first()
    n_shards, n_blocks = (max(1, -(-n // shard_rows)) for n in sizes)
    dealt = lambda name, n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int").alias(name)
    none = F.array(F.lit(0)).cast("array<long>").alias("windows")

    shards = _packed(rows.select("id", "label", "v", "d", dealt("shard", n_shards, 0), none), "d", "shard")
    asking = rows.where("asks").select("id", "label", "v", "d", dealt("block", n_blocks, 1))
    near = _scored(_packed(asking.select("*", none), "d", "block"), shards, n_blocks, n_shards, lambda a, s, w: _positives(a, s, w, positives), True)
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    best = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives).drop("n").checkpoint()

    # Missing windows repeat another one, so that all anchors have the same number of them.
    scores = best.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("w"))
    windows = F.concat("w", F.array_repeat(F.col("w")[0], F.lit(positives) - F.size("w"))).alias("windows")
    framed = asking.join(scores, "id").select("id", "label", "v", "d", "block", windows)
    below = _scored(_packed(framed, "d", "block"), shards, n_blocks, n_shards, lambda a, s, w: _negatives(a, s, w, negatives, percent), False)
    return negatives_in_order(best.unionByName(below), negatives, percent)

