"""Finds and removes passages of benchmark items in training documents."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.inputs import table

#: Consecutive words that count as a copied passage.
WINDOW = 10
#: Words of items that one automaton holds; larger item sets take several passes.
BLOCK_WORDS = 200_000

#: Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

FOUND = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text."""
    return (text or b"").translate(_LOWER).split()


class ItemAutomaton:
    """A generalised suffix automaton over the words of many items.

    After each word of a document, its state stands for the longest run of words up to
    there that also occurs in some item.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int = WINDOW) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        split = [(item, words(text)) for item, text in items]
        for _, row in split:
            state = 0
            for word in row:
                state = self._extend(state, word)
        #: Per state: (words, items) of the windows that are its own runs.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for item, row in split:
            size, state = min(window, len(row)), 0
            for i, word in enumerate(row):
                state = self.next[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if i + 1 >= size:
                    self.windows.setdefault(state, {}).setdefault(size, set()).update([] if item is None else [item])
        #: Per state: the nearest one, itself or a shorter suffix, that has windows; and the shortest window from there on.
        self.nearest, self.least = [-1] * len(self.next), [1 << 60] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = self.windows.get(state)
            self.nearest[state] = state if own else self.nearest[self.link[state]]
            self.least[state] = min([*(own or ()), self.least[self.link[state]]])

    def _extend(self, last: int, word: bytes) -> int:
        """The state of ``last``'s run with one more word, as a new state where none fits."""
        if (known := self.next[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        state = self._add({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        return state

    def _split(self, last: int, known: int, word: bytes) -> int:
        """Give the shorter runs of a state, those that follow ``last``, a state of their own."""
        copy = self._add(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _add(self, after: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def scan(self, row: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The merged spans of words inside item windows, and the items they come from."""
        after, link, length, least = self.next, self.link, self.length, self.least
        spans: list[tuple[int, int]] = []
        met: set[tuple[int, int]] = set()
        state = matched = 0
        for i, word in enumerate(row):
            to = after[state].get(word)
            if to is None:
                while state and to is None:
                    state = link[state]
                    to = after[state].get(word)
                if to is None:
                    matched = 0
                    continue
                matched = length[state]
            state = to
            matched += 1
            if matched >= least[state]:
                ending = self.nearest[state]
                while ending > 0:  # shorter windows end there too; their sizes differ, so these are few
                    for size in self.windows[ending]:
                        if size <= matched:
                            met.add((ending, size))
                            start = i + 1 - size
                            while spans and spans[-1][1] >= start:
                                start = min(start, spans.pop()[0])
                            spans.append((start, i + 1))
                    ending = self.nearest[link[ending]]
        return spans, set().union(*(self.windows[state][size] for state, size in met))


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and merged[-1][1] >= start:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", block_words: int = BLOCK_WORDS, kept: Sequence[str] = (), cut: bool = False) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of an item, or a whole shorter item.

    Returns the id and text columns, ``n_words``, ``spans`` (merged word ranges, end
    exclusive), ``items`` (ids of the items found, as text) and any ``kept`` columns, one
    row per input row.
    An item with a null id counts in the spans and is not listed in ``items``.
    With ``cut``, the text comes back without those ranges. Null and empty texts have no
    words; an item without words is never found; repeated
    items and repeated rows count as they are; an empty table gives no rows. Documents
    stream through without a shuffle. The items reach the driver and the tasks in blocks of
    ``block_words`` words, each with an automaton of its own and a pass over the documents;
    what a pass found is stored before the next one, so a task holds one automaton at a time.
    """
    spark = docs.sparkSession
    texts = items.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).cast("string").cast("binary").alias("text"))
    size = F.coalesce(F.length("text"), F.lit(0))
    blocks = max(1, -(-(texts.agg(F.sum(size)).first()[0] or 0) // (4 * block_words)))
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField(text_col, T.StringType()), *T._parse_datatype_string(FOUND).fields, *docs.select(*kept).schema.fields])

    def scan(index, cut: bool) -> object:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = index.value
            for batch in batches:
                totals, spans, found = [], [], []
                before = [x.to_pylist() for x in batch.columns[2:5]]
                for k, text in enumerate(batch.column(1).cast(pa.binary())):
                    row = words(text.as_py())
                    new, items = automaton.scan(row)
                    totals.append(len(row))
                    spans.append([{"start": a, "end": b} for a, b in merge_spans([*new, *((x["start"], x["end"]) for x in before[1][k])])])
                    found.append(sorted(items.union(before[2][k])))
                texts = batch.column(1)
                if cut and any(spans):
                    texts = pa.array([cut_spans(t.as_py(), [(x["start"], x["end"]) for x in s]) if s else t.as_py() for t, s in zip(texts, spans, strict=True)], pa.string())
                span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([batch.column(0), texts, pa.array(totals, pa.int64()), pa.array(spans, span), pa.array(found, pa.list_(pa.string())), *batch.columns[5:]], names=schema.names)

        return run

    none = [F.lit(0).cast("long").alias("n_words"), F.array().cast(schema["spans"].dataType).alias("spans"), F.array().cast("array<string>").alias("items")]
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias(text_col), *none, *kept)
    for block in range(blocks):
        held = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemAutomaton([(r["item"], r["text"]) for r in held], window))
        rows = rows.mapInArrow(scan(index, cut and block == blocks - 1), schema)
        if block < blocks - 1:
            rows = rows.checkpoint()
    return rows


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given ranges of words."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def remove_benchmark_text(docs: DataFrame, items: DataFrame, max_share: float = 0.5, id_col: str = "doc_id", text_col: str = "text", kept: Sequence[str] = (), **options: object) -> DataFrame:
    """Documents with copied benchmark passages cut out: the id, text and any ``kept`` columns.

    A document of which more than ``max_share`` of the words are copied is left out. Null
    texts and documents without copied words come back unchanged.
    """
    found = find_benchmark_text(docs, items, id_col=id_col, text_col=text_col, kept=kept, cut=True, **options)
    return found.where(words_hit() <= max_share * F.col("n_words")).select(id_col, text_col, *kept)


def words_hit() -> Column:
    """The words inside the spans of a row."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document are copied from the benchmark, and from which items."""
    found = find_benchmark_text(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        words_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
