"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np

#: A space before a letter, digit or ASCII sign: byte-level tokenizers always start a new token there.
SPLIT = re.compile(r" (?=[^\W_]|[!-/:-@\[-`{-~])")
STARTS_TOKEN = re.compile(r"[^\W_]|[!-/:-@\[-`{-~]")

#: Words of these characters are cut here, as byte-level tokenizers cut them; others go through the library whole.
LATIN = re.compile(r"[\t\n\r -~À-ɏ]+")
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
WORD = re.compile(rf"([{LETTERS}]+)([^\s0-9{LETTERS}'][^\s0-9{LETTERS}]*)?")
PARTS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[0-9]+| ?[^\s0-9{LETTERS}]+|\s+(?!\S)|\s+")

#: Byte-level vocabularies write each byte as one visible character: itself, or the next one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}

_encoders: dict[str, TextEncoder] = {}


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added.

    A byte-level tokenizer never merges across a space that a word follows, nor across
    a change between letters, digits and signs. So each distinct part of a word goes
    through the library's model once and is remembered; ``remembered`` bounds how many.
    Tokenizers of another kind, and texts that spell out one of the tokenizer's own
    special tokens, are encoded whole.
    """

    def __init__(self, path: str, remembered: int = 800_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        kind = json.loads(self.tokenizer.to_str())
        split = kind.get("pre_tokenizer") or {}
        self.by_word = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not kind.get("normalizer")
        self.remembered = remembered
        self.words: dict[str, bytes | None] = {}
        self.parts: dict[str, bytes] = {}
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text is read as an empty one."""
        texts = [t or "" for t in texts]
        if not self.by_word:
            return self.whole(texts)
        rows = [[t] if any(s in t for s in self.special) else t.split(" ") for t in texts]
        self._learn(set(chain.from_iterable(row[1:] for row in rows)))
        heads = self.whole([row[0] for row in rows])
        known, out = self.words.__getitem__, []
        for text, row, head in zip(texts, rows, heads, strict=True):
            try:
                out.append(head + b"".join(map(known, row[1:])))
            except TypeError:  # a space that may belong to the token before it
                out.append(b"".join(self.whole([p if i == 0 else f" {p}" for i, p in enumerate(SPLIT.split(text))])))
        return out

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self.words)
        if len(self.words) + len(new) > self.remembered // 2:
            self.words.clear()
            new = words
        if len(self.parts) > self.remembered:
            self.parts.clear()
        learnt, parts = self.words, self.parts
        for word in new:
            if (m := WORD.fullmatch(word)) and LATIN.fullmatch(m[2] or " "):
                head = f" {m[1]}"
                ids = parts.get(head) or self._part(head)
                learnt[word] = ids + (parts.get(m[2]) or self._part(m[2])) if m[2] else ids
            elif not STARTS_TOKEN.match(word):
                learnt[word] = None
            elif LATIN.fullmatch(word):
                learnt[word] = b"".join([parts.get(p) or self._part(p) for p in PARTS.findall(f" {word}")])
            else:
                learnt[word] = self.whole([f" {word}"])[0]

    def _part(self, part: str) -> bytes:
        named = part.encode().decode("latin-1").translate(BYTE_NAMES) if not part.isprintable() or not part.isascii() else part.replace(" ", "Ġ")
        ids = self.parts[part] = b"".join([self.id_bytes[t.id] for t in self.model.tokenize(named)])
        return ids


def text_encoder(path: str, remembered: int = 800_000) -> TextEncoder:
    """This process's encoder for a tokenizer file; tasks that share a worker share its words."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path, remembered)
    return _encoders[path]
