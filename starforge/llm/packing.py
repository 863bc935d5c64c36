"""Training sequences from documents, by splitting token counts into powers of two."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.inputs import byte_tokenizer, table
from starforge.llm.tokens import text_encoder

MAX_LENGTH = 2048
END_ID = 1
#: Documents encoded at a time, so that a task holds the ids of few texts at once.
CHUNK = 256
#: Words that a worker remembers: few, as it also serves the stages before and after this one.
REMEMBERED = 300_000


def binary_lengths(n_tokens: int, max_length: int = MAX_LENGTH) -> list[int]:
    """The piece lengths of a document, longest first: full sequences, then the binary digits of the rest."""
    rest = n_tokens % max_length
    return [max_length] * (n_tokens // max_length) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, max_length: int = MAX_LENGTH, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document into pieces of power-of-two length; each piece is a whole training sequence.

    No sequence crosses documents and none needs padding: a trainer batches the
    sequences of one length together. ``length`` buckets them, and the upper bits of
    ``sequence_id`` repeat that bucket, so ordering by it keeps equal lengths together.

    Returns one row per piece: the id column, ``start`` (the document's tokens before
    it), ``length``, ``doc_tokens`` (with the end token), ``sequence_id``, ``offset``
    (always 0) and ``ids`` (little-endian unsigned 32-bit token ids). A null or empty
    text gives one piece holding the end token; repeated rows are packed separately; a
    null id stays null; other columns are not read. The work is one pass without a
    shuffle, and a document of any length only adds pieces.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)])
    for name in ("start", "length", "doc_tokens", "sequence_id", "offset"):
        schema.add(name, T.LongType())
    schema.add("ids", T.BinaryType())
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, REMEMBERED)
        task = TaskContext.get().partitionId() << 32
        used = 0
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                rows, starts, lengths, totals, ids = [], [], [], [], []
                for row, encoded in enumerate(encoder.encode(part.column(1).to_pylist())):
                    encoded += end
                    start = 0
                    for length in binary_lengths(len(encoded) // 4, max_length):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        totals.append(len(encoded) // 4)
                        ids.append(encoded[4 * start : 4 * (start + length)])
                        start += length
                size = np.array(lengths, np.int64)
                bucket = np.log2(size).astype(np.int64)
                sequence = (bucket << 56) + task + used + np.arange(len(size))
                used += len(size)
                columns = [part.column(0).take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array(size), pa.array(totals, pa.int64()), pa.array(sequence), pa.array(np.zeros_like(size)), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of the packed corpus with a checksum of its ids, to verify a training set against its source."""
    docs = table(spark, sf_dir, "documents")
    pieces = pack_documents(docs, byte_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
