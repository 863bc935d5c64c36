"""Documents linked by the Jaccard similarity of their word shingles, and the components they form."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.inputs import table, work_path
from starforge.operators.graph import star_components

#: Sets of fewer shingles than this are indexed by their smallest shingles, larger ones by slices.
SMALL_SET = 32
#: Slices beyond those that the differences of linked sets can spoil, so at least so many are equal.
#: Just empty ones give no key; the chance that all equal ones are empty is below 1e-10.
SPARE_SLICES = 5
#: From this size on, a single key shared with another set is mostly chance and joins no families.
MANY_KEYS_SET = 150
#: Shingles that one task compares, about.
TASK_SHINGLES = 1_000_000
GROUP_ROWS = 32

_ODD = np.random.default_rng(20_250_101).integers(0, 1 << 63, 300, np.uint64) * np.uint64(2) + np.uint64(1)
_held: list[np.ndarray] = []
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over 64 bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, at least ``size`` of each."""
    if not _held or len(_held[0]) < size:
        base = 0x9E3779B97F4A7C15
        _held[:] = [np.full(1 << max(16, size.bit_length()), b, np.uint64) for b in (base, pow(base, -1, 1 << 64))]
        for x in _held:
            x[0] = 1
            np.multiply.accumulate(x, out=x)
    return _held[0], _held[1]


def shingle_hashes(text: bytes | None, words: int = 4) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a UTF-8 text's word shingles; A-Z count as a-z.

    A text of fewer words is one shingle; a text without words has none.
    """
    data = np.frombuffer((text or b"").lower(), np.uint8)
    edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(data))
    summed = np.append(np.uint64(0), np.cumsum(_ODD[data] * up[: len(data)]))
    each = mix((summed[ends] - summed[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    size = min(words, len(each))
    whole = sum(each[i : len(each) - size + 1 + i] * _ODD[256 + i] for i in range(size))
    return np.unique(mix(whole + np.uint64(size)))


def content_sum(hashes: np.ndarray) -> np.int64:
    """A number that stands for the content of a set."""
    return mix(hashes).sum(dtype=np.uint64).view(np.int64)


def index_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share one if their similarity is at least ``percent``.

    Small sets: with the shingles in hash order, linked sets share one of the first few.
    Larger sets: the hash range is cut into more slices than linked sets of that size can
    differ in, so they have a slice with equal content. The larger set's size decides the
    number of slices; a set that may have a partner in the next size class has keys in both.
    """
    n = len(hashes)
    if n < 2:
        return np.zeros(0, np.int64)
    keys = []
    if n < SMALL_SET:
        keys.append(mix(hashes[: n - -(-n * percent // 100) + 1]))
    for size_class in {n.bit_length(), (n * 100 // percent).bit_length()}:
        if 1 << size_class > SMALL_SET:
            differ = 2 * (100 - percent) / (100 + percent) * (1 << size_class)
            slices = int(differ) + SPARE_SLICES
            own = (((hashes >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.diff(own, prepend=-1))
            content = np.add.reduceat(mix(hashes + np.uint64(1)), first)
            keys.append(mix(content + own[first].astype(np.uint64) * _ODD[270] + _ODD[200 + size_class]))
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A component number for each set, where sets of the given similarity are linked.

    Similar sets are put into groups, and a matrix keeps which shingles each group has in
    all. A set can only be linked into a group that has enough of its shingles; just those
    groups are opened, unless the set is connected to all of their members already.
    """
    sizes = np.array([len(s) for s in sets])
    labels = np.arange(len(sets))
    _, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1  # other shingles can't be in two sets
    number = np.cumsum(common) - 1
    owner = np.repeat(np.arange(len(sets)), sizes)[common[tokens]]
    tokens = number[tokens[common[tokens]]]
    if not len(tokens):
        return labels
    bounds = np.searchsorted(owner, np.arange(len(sets) + 1))
    own = [tokens[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    order = np.lexsort((sizes, [t[0] if len(t) else -1 for t in own]))
    rows = max(GROUP_ROWS, -(-len(sets) // 256))
    groups = [order[i : i + rows] for i in range(0, len(order), rows)]
    has = np.zeros((int(number[-1]) + 1, len(groups)), bool)
    held = []
    for g, members in enumerate(groups):
        inside = np.concatenate([own[m] for m in members])
        has[inside, g] = True
        held.append((inside, np.cumsum([0, *(len(own[m]) for m in members)])))
    mark = np.zeros(len(has), np.int32)
    for at, q in enumerate(order):
        if 100 * len(own[q]) < percent * sizes[q]:
            continue
        overlap = has[own[q]].sum(0)
        mark[own[q]] = 1
        for g in np.flatnonzero(100 * overlap >= percent * sizes[q]):
            members = groups[g]
            if (g + 1) * rows <= at or (labels[members] == labels[q]).all():
                continue
            inside, ends = held[g]
            both = np.diff(np.append(0, np.cumsum(mark[inside]))[ends])
            linked = members[100 * both >= percent * (sizes[q] + sizes[members] - both)]
            joined = np.unique(labels[linked])
            if len(joined) > 1 or len(joined) and joined[0] != labels[q]:
                labels[np.isin(labels, [*joined, labels[q]])] = min(labels[q], joined[0])
        mark[own[q]] = 0
    return labels


def similarity_components(docs: DataFrame, percent: int = 85, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The component of each document under links of ``percent`` Jaccard similarity or more.

    A document's set holds its distinct shingles of ``words`` words. Returns the id column,
    ``n_shingles`` and ``component_id`` (the smallest id that links lead to), one row per
    input row. Documents without words are linked with nothing; rows that share an id are
    one document; a row with a null id has a null component.

    Equal sets are merged first. The others are indexed by keys of which linked sets always
    share some, and sets that share keys form families; a key whose sets are in several families makes one
    more group of them, so all sets that share a key are compared. The sets of a group that
    are of similar size are compared within one task or, where they are many, in pairs of
    blocks. Only a spanning forest of the links leaves a task, so a large group of near
    copies never becomes a table of pairs.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(t.as_py(), words) for t in batch.column(1)]
            sums = [np.array([f(s) for s in sets], np.int64) for f in (content_sum, lambda s: content_sum(s ^ _ODD[272]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums)], ["id", "n", "a", "b"])

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies that one task reads are keyed once
        for batch in batches:
            sets = {content_sum(s): s for s in (shingle_hashes(t.as_py(), words) for t in batch.column(0))}
            new = [node for node in sets if node not in seen]
            seen.update(new)
            keys = [np.unique(index_keys(sets[node], percent)) for node in new]
            counts = [len(k) for k in keys]
            links = np.concatenate([np.zeros(0, np.int64), *keys])
            columns = [links, np.repeat(np.array(new, np.int64), counts), np.repeat(np.array([len(sets[node]) for node in new], np.int64), counts)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["link", "node", "n"])

    path = work_path(spark, "shingle-index")
    rows.mapInArrow(index, "id long, n long, a long, b long").write.parquet(path)
    indexed = spark.read.parquet(path)
    content = ["n", "a", "b"]
    same = indexed.where("n > 0 and id is not null").groupBy(*content).agg(F.min("id").alias("first"))
    # Until texts are compared, a set goes by its content's sum. Keys are not stored but made where they are shuffled.
    sizes = same.select(F.col("a").alias("id"), "n")
    keyed = rows.where("id is not null").select("text").mapInArrow(key, "link long, node long, n long")
    sharing = Window.partitionBy("link")  # the keys are shuffled once; a very common one spills
    shared = keyed.select("*", F.min("node").over(sharing).alias("leader"), F.max("node").over(sharing).alias("last")).where("leader != last").drop("last").distinct().checkpoint()
    ties = shared.where("node != leader").groupBy(F.col("node").alias("u"), F.col("leader").alias("v")).agg(F.count(F.lit(1)).alias("keys"), F.max("n").alias("n"))
    likely = ties.join(sizes.withColumnRenamed("n", "other_n"), F.col("v") == F.col("id")).where((F.least("n", "other_n") < MANY_KEYS_SET) | (F.col("keys") > 1))
    families = star_components(likely.select("u", "v"))

    # Linked sets are of the same size range or of neighbouring ones; a range meets the next one up.
    # Where a family has no sets in the next range, the range is compared with the one below alone.
    size_range = F.floor(F.log("n") / (1.001 * np.log(100 / percent))).cast("int")
    own = families.join(sizes, F.col("node") == F.col("id")).select("node", "n", "component", size_range.alias("own"))
    spans = own.groupBy(F.col("component").alias("c")).agg(F.collect_set("own").alias("has"))
    below, above = F.array_contains("has", F.col("own") - 1), F.array_contains("has", F.col("own") + 1)
    ranges = F.array_compact(F.array(F.when(above | ~below, F.col("own")), F.when(below, F.col("own") - 1)))
    sized = own.join(spans, F.col("component") == F.col("c")).select("node", "n", F.explode(ranges).alias("range"), F.concat_ws("/", "component", "range").alias("family"), F.col("component").alias("home"))

    # Keys whose sets are in several families; those with equal members count once.
    split = shared.join(families.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left").select("link", "node", "n", F.coalesce("component", "node").alias("component"))
    split = split.select("*", F.explode(F.array(size_range, size_range - 1)).alias("range"))
    members = [F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("node", "n")).alias("x"), F.bit_xor(F.xxhash64("n", "node")).alias("y")]
    open_keys = split.groupBy("link", "range").agg(F.min("component").alias("a"), F.max("component").alias("b"), *members).where("a != b").groupBy("size", "x", "y").agg(F.min(F.struct("link", "range", F.col("a").alias("home"))).alias("k")).select("k.*")
    grouped = split.join(open_keys, ["link", "range"]).select("node", "n", "range", F.concat_ws("/", F.lit("key"), "link", "range").alias("family"), "home")
    firsts = same.select("a", "first")
    sized = sized.unionByName(grouped).join(firsts, F.col("node") == F.col("a")).select(F.col("first").alias("node"), "n", "range", "family", "home").checkpoint()
    blocks = sized.groupBy("family", "home").agg(F.ceil(F.sum("n") / TASK_SHINGLES).cast("int").alias("blocks"), F.sum("n").alias("total"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    blocks = blocks.withColumn("at_home", F.sum(F.when(F.col("blocks") == 1, F.col("total"))).over(Window.partitionBy("home")))
    n_tasks = max(1, -(-(blocks.where("blocks = 1").agg(F.sum("total")).first()[0] or 0) // TASK_SHINGLES))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    pairs = F.transform(F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array(block)), lambda i: F.concat_ws("-", "family", F.least(i, block), F.greatest(i, block)))
    # Groups that share most sets go to the same task, unless they are too many for one, so that it gets each text once.
    place = F.when(F.col("at_home") <= TASK_SHINGLES, F.xxhash64("home")).otherwise(F.xxhash64("family"))
    alone = F.array(F.pmod(place, F.lit(8 * n_tasks)).cast("string"))
    placed = sized.drop("home").join(blocks, "family").select("node", "family", F.explode(F.when(F.col("blocks") > 1, pairs).otherwise(alone)).alias("task"))
    placed = placed.groupBy("task", "node").agg(F.collect_set("family").alias("families"))

    def compare(members: pd.DataFrame) -> pd.DataFrame:
        edges = []
        sets = [shingle_hashes(zlib.decompress(t), words) for t in members["packed"]]
        nodes = members["node"].to_numpy()
        for at in members["families"].reset_index(drop=True).explode().reset_index().groupby("families")["index"]:
            own = at[1].to_numpy()
            ids, labels = nodes[own], link_sets([sets[i] for i in own], percent)
            edges.append(np.stack([ids, ids[labels]], 1)[labels != np.arange(len(ids))])
        return pd.DataFrame(np.concatenate(edges), columns=["u", "v"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([zlib.compress(t.as_py() or b"") for t in batch.column(1)], pa.binary())], ["id", "packed"])

    packed = rows.where("id is not null").mapInArrow(pack, "id long, packed binary")  # texts travel twice: to their id, then to their tasks
    links = placed.join(packed, F.col("node") == F.col("id")).select("task", "families", "node", "packed").groupBy("task").applyInPandas(compare, "u long, v long")
    components = star_components(links)
    return (
        indexed.select("id", *content)
        .join(same, content, "left")
        .join(components, F.col("first") == F.col("node"), "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component_id"))
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the component of near duplicates that it belongs to."""
    return similarity_components(table(spark, sf_dir, "documents"))
