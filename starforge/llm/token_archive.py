"""A compact token archive: ids in document order, Huffman-coded in independent blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.inputs import byte_tokenizer, remove_work, table, work_path
from starforge.llm.tokens import text_encoder

#: Longest code in bits: one look-up in a table of 2**MAX_BITS entries decodes any token.
MAX_BITS = 16
#: A block is closed at the first document end after so many tokens.
BLOCK_TOKENS = 1 << 19
#: Tokens between two bit-offset checkpoints; decoding runs from all checkpoints of a block at once.
STRIDE = 256
CHUNK = 256

BLOCKS = T.StructType(
    [
        T.StructField("part", T.IntegerType()),  # parts and blocks, in this order, are in document order
        T.StructField("block", T.IntegerType()),
        T.StructField("first_token", T.LongType()),  # the part's tokens before this block
        T.StructField("n_tokens", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(T.LongType())),
        T.StructField("doc_tokens", T.ArrayType(T.LongType())),
        T.StructField("checkpoints", T.ArrayType(T.LongType())),  # bit offset of every STRIDE-th token
        T.StructField("payload", T.BinaryType()),
    ]
)


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Lengths in bits of the best prefix code without a code over ``max_bits`` (package-merge); 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids don't fit into codes of {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaf = counts[used].astype(np.float64)
    levels, weight = [], np.empty(0)
    for _ in range(max_bits):  # each level: the leaves, and pairs of the level below
        pairs = weight[: len(weight) // 2 * 2].reshape(-1, 2).sum(1)
        order = np.argsort(np.concatenate([leaf, pairs]), kind="stable")
        weight = np.concatenate([leaf, pairs])[order]
        levels.append(order < len(leaf))
    take = 2 * len(leaf) - 2
    for is_leaf in reversed(levels):  # the cheapest items of the top level open pairs below
        chosen = int(is_leaf[:take].sum())
        lengths[used[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The canonical code of each id: shorter codes first, then smaller ids."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    step = np.uint64(1) << (np.uint64(63) - lengths[order].astype(np.uint64))
    codes[order] = (np.cumsum(step) - step) >> (np.uint64(63) - lengths[order].astype(np.uint64))
    return codes


def encode_block(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Checkpoints and bits of a block; the bits are written from the highest of each byte on."""
    bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    starts = ends - bits
    total = int(ends[-1]) if len(ends) else 0
    # Each code touches at most two 32-bit words, and codes never overlap, so sums are unions.
    words = np.zeros(total // 32 + 3, np.uint64)
    value = codes[ids] << (64 - (starts & 31) - bits).astype(np.uint64)
    high, at = value >> np.uint64(32), starts >> 5
    low = value & np.uint64(0xFFFFFFFF)
    for part, shift in ((high, 0), (low, 1)):
        first = np.flatnonzero(np.diff(at, prepend=-1))
        if len(first):
            words[at[first] + shift] += np.add.reduceat(part, first)
    return starts[::STRIDE], words.astype(">u4").tobytes()


def decoding_table(lengths: np.ndarray, codes: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """The id and the code length for every value of the next ``max_bits`` bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    repeat = 1 << (max_bits - lengths[order].astype(np.int64))
    ids, size = np.zeros(1 << max_bits, np.uint32), np.ones(1 << max_bits, np.int64)
    ids[: repeat.sum()], size[: repeat.sum()] = np.repeat(order, repeat), np.repeat(lengths[order], repeat)
    return ids, size


def decode_block(payload: bytes, checkpoints: np.ndarray, n_tokens: int, ids: np.ndarray, size: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The ids of a block: every checkpoint is a lane, and a step decodes one token in each lane."""
    words = np.frombuffer(payload, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    lanes = np.zeros((STRIDE, len(checkpoints)), "<u4")
    at = checkpoints.astype(np.int64)
    last = 32 * len(pairs) - 1
    mask, top = np.uint64((1 << max_bits) - 1), 64 - max_bits
    for step in range(STRIDE):
        window = (pairs[at >> 5] >> (top - (at & 31)).astype(np.uint64)) & mask
        lanes[step] = ids[window]
        at = np.minimum(at + size[window], last)  # the last lane may run past its end
    return lanes.T.reshape(-1)[:n_tokens]


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> DataFrame:
    """The ids of each document with ``end_id`` behind them, packed: (doc_id, n_tokens, packed)."""
    end = int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                rows = batch.slice(at, CHUNK)
                ids = [x + end for x in encoder.encode(rows.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([pack_ids(x) for x in ids], pa.binary())], names=["doc_id", "n_tokens", "packed"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(encode, "doc_id long, n_tokens long, packed binary")


def pack_ids(ids: bytes) -> bytes:
    """Compressed ids, in 16 bits each where they all fit (then the first byte is 2, else 4)."""
    wide = np.frombuffer(ids, "<u4")
    width = 2 if not len(wide) or wide.max() < 1 << 16 else 4
    return bytes([width]) + pa.compress(wide.astype(f"<u{width}").tobytes(), codec="zstd", asbytes=True)


def unpack_ids(packed: bytes, n_tokens: int) -> np.ndarray:
    data = pa.decompress(packed[1:], decompressed_size=packed[0] * n_tokens, codec="zstd", asbytes=True)
    return np.frombuffer(data, f"<u{packed[0]}")


def count_ids(encoded: DataFrame) -> DataFrame:
    """How often each id occurs over all encoded documents: (id, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                rows = batch.slice(at, CHUNK)
                ids = np.concatenate([unpack_ids(p, n) for n, p in zip(*(c.to_pylist() for c in rows.columns), strict=True)])
                found = np.bincount(ids, minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    return encoded.select("n_tokens", "packed").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_archive(docs: DataFrame, tokenizer_path: str, path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> None:
    """Encode every document and store the ids under ``path``, in ascending order of the id column.

    ``path/blocks`` holds the coded blocks and ``path/code`` the bits of each token id,
    which is all a reader needs. Texts are encoded once, into a temporary table of the
    shared folder; it is counted, then sorted and coded. Only the counts, at most one per
    entry of the vocabulary, reach the Spark driver. A null text is stored as an empty
    one; a null id comes first; documents that share an id are ordered by their ids'
    bytes. An empty table gives an archive without blocks.
    """
    spark = docs.sparkSession
    held = work_path(spark, "token-ids")
    encode_texts(docs, tokenizer_path, id_col, text_col, end_id).write.parquet(held)
    encoded = spark.read.parquet(held)
    counted = count_ids(encoded).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    spark.createDataFrame([(i, int(b)) for i, b in enumerate(lengths)], "id int, bits int").coalesce(1).write.parquet(f"{path}/code")

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before, size = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids, docs_held = [], []

        def closed() -> pa.RecordBatch:
            ids = np.concatenate(docs_held)
            checkpoints, payload = encode_block(ids, lengths, codes)
            row = [part, block, before, len(ids), doc_ids, [len(x) for x in docs_held], checkpoints, payload]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, types, strict=True)], names=BLOCKS.names)

        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                for doc_id, n, packed in zip(*(c.to_pylist() for c in batch.slice(at, CHUNK).columns), strict=True):
                    doc_ids.append(doc_id)
                    docs_held.append(unpack_ids(packed, n))
                    size += n
                    if size >= BLOCK_TOKENS:
                        yield closed()
                        block, before, size, doc_ids, docs_held = block + 1, before + size, 0, [], []
        if docs_held:
            yield closed()

    encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "packed").mapInArrow(write_blocks, BLOCKS).write.parquet(f"{path}/blocks")
    remove_work(spark, held)


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """The documents of an archive: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit. Blocks are decoded independently of each
    other; the token totals of the archive's parts, one row per part, place them.
    """
    code = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(len(code), np.uint8)
    lengths[code["id"]] = code["bits"]
    ids_of, size_of = decoding_table(lengths, canonical_codes(lengths))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, first, n, doc_ids, sizes, checkpoints, payload = (batch.column(c)[i] for c in range(7))
                ids = decode_block(payload.as_py(), checkpoints.values.to_numpy(), n.as_py(), ids_of, size_of).tobytes()
                sizes = sizes.values.to_numpy()
                starts = np.cumsum(sizes) - sizes
                for at in range(0, len(sizes), CHUNK):
                    own, size = starts[at : at + CHUNK], sizes[at : at + CHUNK]
                    cut = pa.array([ids[4 * s : 4 * (s + k)] for s, k in zip(own.tolist(), size.tolist(), strict=True)], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), part.as_py(), np.int32)), doc_ids.values.slice(at, CHUNK), pa.array(own + first.as_py()), pa.array(size), cut], names=["part", "doc_id", "in_part", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", before.alias("before"))
    docs = blocks.select("part", "first_token", "n_tokens", "doc_ids", "doc_tokens", "checkpoints", "payload").mapInArrow(decode, "part int, doc_id long, in_part long, n_tokens long, ids binary")
    return docs.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("in_part")).alias("start"), "n_tokens", "ids")


def archived_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as a token archive, read it back, and return each document's place and checksum."""
    path = work_path(spark, "token-archive")
    write_token_archive(table(spark, sf_dir, "documents"), byte_tokenizer(), path)
    return read_token_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
