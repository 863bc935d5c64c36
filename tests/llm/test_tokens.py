"""Token ids, packing and the token archive against the tokenizer library itself."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from starforge.llm import packing, token_archive
from starforge.llm.inputs import byte_tokenizer
from starforge.llm.tokens import TextEncoder

SCHEMA = "doc_id long, text string, lang string, length string, ids string, part string"
#: Made-up texts with odd spacing, other scripts and the spelled-out end token.
TEXTS = [None, "", " ", "a  b ", "l'été du  chat\n\n fin", "x <|endoftext|> y", "日本 語 \U0001f600", "it's 12 o'clock ...", "word " * 5000, "same text", "same text", "\x1c a\x85 b"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "x", "y", "z") for i, t in enumerate(TEXTS)] + [(9, "repeated id", None, None, None, None)], SCHEMA).repartition(3)


def library_ids(text: str | None) -> list[int]:
    return TextEncoder(byte_tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_library_on_random_texts() -> None:
    rng = random.Random(5)
    signs = [*" \n\tabé'sñ1_-.×²語\x1c\x85", "  ", " the", "'s"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    encoder = TextEncoder(byte_tokenizer(), remembered=500)
    assert encoder.encode(texts) == encoder.whole(texts)


def test_other_tokenizers_are_encoded_whole() -> None:
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert encoder.encode(["Two  words", None]) == encoder.whole(["Two  words", ""])


def test_pieces_are_powers_of_two_and_rebuild_each_document(docs) -> None:
    rows = packing.pack_documents(docs, byte_tokenizer(), max_length=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length & (r.length - 1) == 0 and r.length <= 64 and r.offset == 0 and len(r.ids) == 4 * r.length for r in rows)
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i and (i != 9 or r.doc_tokens == len(library_ids(text)) + 1)), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*library_ids(text), packing.END_ID]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(library_ids(text)) + 1}


def test_packing_takes_an_empty_table_and_refuses_other_lengths(docs) -> None:
    assert packing.pack_documents(docs.limit(0), byte_tokenizer()).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        packing.pack_documents(docs, byte_tokenizer(), max_length=100)


def test_archive_round_trip_in_document_order(spark, docs, scratch, monkeypatch) -> None:
    monkeypatch.setattr(token_archive, "BLOCK_TOKENS", 40)
    token_archive.write_token_archive(docs, byte_tokenizer(), scratch + "/a")
    rows = sorted(token_archive.read_token_archive(spark, scratch + "/a").collect(), key=lambda r: r.start)
    expected = [*enumerate(TEXTS), (9, "repeated id")]
    expected.sort(key=lambda x: (x[0], [r.n_tokens for r in rows if r.doc_id == x[0]].index(len(library_ids(x[1])) + 1)))
    start = 0
    for row, (doc_id, text) in zip(rows, expected, strict=True):
        ids = np.array([*library_ids(text), 0], "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens


def test_empty_archive(spark, docs, scratch) -> None:
    token_archive.write_token_archive(docs.limit(0), byte_tokenizer(), scratch + "/a")
    assert token_archive.read_token_archive(spark, scratch + "/a").count() == 0


def brute_force_cost(counts: list[int], max_bits: int) -> int:
    """The least total bits of any prefix code within the limit, over all Kraft-feasible length lists."""
    best = 10**9
    ordered = sorted(counts, reverse=True)

    def search(i: int, least: int, room: int, cost: int) -> None:
        nonlocal best
        if i == len(ordered):
            best = min(best, cost)
            return
        for bits in range(least, max_bits + 1):
            if (used := 1 << (max_bits - bits)) * 1 <= room:
                search(i + 1, bits, room - used, cost + bits * ordered[i])

    search(0, 1, 1 << max_bits, 0)
    return best


@pytest.mark.parametrize("seed", range(12))
def test_code_lengths_are_the_best_within_the_limit(seed: int) -> None:
    rng = random.Random(seed)
    counts = [int(2 ** rng.uniform(0, 12)) for _ in range(rng.randint(2, 7))]
    limit = rng.randint(3, 5)
    lengths = token_archive.code_lengths(np.array(counts), limit)
    assert lengths.max() <= limit
    assert int((lengths * np.array(counts)).sum()) == brute_force_cost(counts, limit)


def test_blocks_decode_from_every_checkpoint() -> None:
    rng = np.random.default_rng(3)
    ids = np.minimum(rng.zipf(1.3, 10_000), 5000)
    lengths = token_archive.code_lengths(np.bincount(ids))
    codes = token_archive.canonical_codes(lengths)
    checkpoints, payload = token_archive.encode_block(ids, lengths, codes)
    table = token_archive.decoding_table(lengths, codes)
    assert token_archive.decode_block(payload, checkpoints, len(ids), *table).tolist() == ids.tolist()
    part = token_archive.decode_block(payload, checkpoints[7:8], token_archive.STRIDE, *table)
    assert part.tolist() == ids[7 * token_archive.STRIDE : 8 * token_archive.STRIDE].tolist()
