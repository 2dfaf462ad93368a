"""Byte-level BPE encoding and decoding of whole texts.

Texts are split into pre-tokens; those not seen before are encoded together.
Their symbols lie in one flat array, and every round merges, in each word at
once, all occurrences of the pair that was learned first.  Pairs are found by
binary search over sorted keys, so no Python code runs per symbol.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tickframe.llm.storage import map_texts

#: Letters and numbers that Unicode added after version 16, which byte-level vocabularies take for other signs.
LATER_CHARACTERS = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f")


def _split_pattern(letters: str, numbers: str) -> regex.Pattern:
    """How byte-level vocabularies split a text before merging."""
    return regex.compile(
        rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^\p{{White_Space}}[{letters}][{numbers}]]+"
        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


PRE_TOKENS = _split_pattern(r"\p{L}", r"\p{N}")
_LATER = regex.compile(f"[{LATER_CHARACTERS}]")
_WITH_LATER = _split_pattern(rf"\p{{L}}--[{LATER_CHARACTERS}]", rf"\p{{N}}--[{LATER_CHARACTERS}]")
# The same split for texts of these characters alone, on which the faster re module agrees with it.
_LETTER, _SPACE = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", r"\t-\r \x85\xa0"
_OTHER_SCRIPT = re.compile(r"[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027\u2030-\u205e]")
_LATIN = re.compile(rf" ?[{_LETTER}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^{_LETTER}{_SPACE}0-9]+"
                    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Longer pre-tokens are merged one pair at a time, in order of rank.
LONG_WORD = 1000
#: Bytes of pre-tokens and their codes that a worker keeps, each with what Python adds; beyond that it starts afresh.
CACHE_BYTES, ENTRY_BYTES = 24 << 20, 200
_NO_RANK = np.int64(1 << 40)


def _printable_bytes() -> dict[str, int]:
    """The character by which vocabulary files write each byte: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class ByteBpe:
    """One vocabulary, as read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, byte_of = spec["model"]["vocab"], _printable_bytes()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self.pieces |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = np.array([vocabulary[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([self._key(vocabulary[a], vocabulary[b]) for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.split_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.special_codes = {token: i.to_bytes(4, "little") for token, i in self.special.items()}
        self.codes, self.cached = dict(self.special_codes), 0

    @cached_property
    def rank_of(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.ranks.tolist(), strict=True))

    @staticmethod
    def _key(left, right):
        return (left << 24) | right

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of every word as little-endian unsigned 32-bit integers."""
        raw = [w.encode() for w in words]
        out = [self._encode_long(r) if len(r) > LONG_WORD else b"" for r in raw]
        sizes = np.array([len(r) for r in raw], np.int64)
        alive = np.flatnonzero((sizes > 0) & (sizes <= LONG_WORD))
        symbols = self.byte_ids[np.frombuffer(b"".join([raw[i] for i in alive]), np.uint8)]
        sizes = sizes[alive]
        while len(alive):
            starts = np.cumsum(sizes) - sizes
            keys = self._key(symbols, np.append(symbols[1:], 0))
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.where(self.keys[at] == keys, self.ranks[at], _NO_RANK)
            rank[starts + sizes - 1] = _NO_RANK  # the last symbol of a word has no partner
            best = np.minimum.reduceat(rank, starts)
            done = best == _NO_RANK
            if done.any():
                ids = symbols.astype("<u4").tobytes()
                for word, start, end in zip(alive[done].tolist(), (4 * starts[done]).tolist(),
                                            (4 * (starts + sizes)[done]).tolist(), strict=True):
                    out[word] = ids[start:end]
            hit = np.flatnonzero((rank == np.repeat(best, sizes)) & (rank < _NO_RANK))
            # In a run of equal symbols every second pair overlaps the one before.
            run = np.cumsum(np.diff(hit, prepend=-2) != 1) - 1
            first = hit[np.searchsorted(run, np.arange(run[-1] + 1))] if len(hit) else hit
            hit = hit[(hit - first[run]) % 2 == 0] if len(hit) else hit
            symbols[hit] = self.merged[rank[hit]]
            keep = np.repeat(~done, sizes)
            keep[hit + 1] = False
            gone = np.bincount(np.searchsorted(starts, hit, side="right") - 1, minlength=len(sizes))
            symbols, sizes, alive = symbols[keep], (sizes - gone)[~done], alive[~done]
        return out

    def _encode_long(self, raw: bytes) -> bytes:
        """The ids of one long word, by a heap of the pairs that can be merged."""
        symbols = self.byte_ids[np.frombuffer(raw, np.uint8)].tolist()
        before, after = list(range(-1, len(raw) - 1)), [*range(1, len(raw)), -1]

        def candidate(i: int):
            j = after[i] if i >= 0 else -1
            rank = self.rank_of.get(self._key(symbols[i], symbols[j])) if j >= 0 else None
            return [] if rank is None else [(rank, i, symbols[i], symbols[j])]

        heap = [c for i in range(len(raw)) for c in candidate(i)]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue  # one of the two was merged meanwhile
            symbols[i], symbols[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for c in candidate(i) + candidate(before[i]):
                heapq.heappush(heap, c)
        return np.array([x for x in symbols if x >= 0], "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Make sure that ``codes`` holds every one of ``words``."""
        if self.cached > CACHE_BYTES:
            self.codes, self.cached = dict(self.special_codes), 0
        new = [w for w in words if w not in self.codes]
        codes = self.encode_words(new)
        self.codes.update(zip(new, codes, strict=True))
        self.cached += sum(map(len, new)) + sum(map(len, codes)) + ENTRY_BYTES * len(new)

    def pre_tokens(self, text: str) -> list[str]:
        """The pieces of ``text`` that are encoded on their own; special tokens are pieces too."""
        split = _LATIN if not _OTHER_SCRIPT.search(text) else _WITH_LATER if _LATER.search(text) else PRE_TOKENS
        if not self.split_special.search(text):
            return split.findall(text)
        pieces, at = [], 0
        for match in self.split_special.finditer(text):
            pieces += [*split.findall(text[at:match.start()]), match.group()]
            at = match.end()
        return pieces + split.findall(text[at:])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        split = [self.pre_tokens(text) for text in texts]
        self.learn(set().union(*split))
        codes = self.codes
        return [b"".join(map(codes.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def load_tokenizer(spark: SparkSession, path: str | None = None):
    """Broadcast the vocabulary at ``path`` (default: the 50k one in ``$TOKENIZER_DIR``), a few megabytes at any scale."""
    return spark.sparkContext.broadcast(ByteBpe(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def encode_documents(docs: DataFrame, path: str | None = None, decoded: bool = False) -> DataFrame:
    """``doc_id, token_ids`` of every row of ``docs``.

    ``token_ids`` holds little-endian unsigned 32-bit integers, the layout that
    training jobs map into memory.  Null and empty texts have no tokens.  With
    ``decoded``, ``text`` is what the ids stand for, decoded in the same step.
    """
    tokenizer = load_tokenizer(docs.sparkSession, path)

    def work(batches):
        for batch in batches:
            ids = tokenizer.value.encode([text or "" for text in batch["text"].to_pylist()])
            columns = {"doc_id": batch["doc_id"], "token_ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["text"] = pa.array(map(tokenizer.value.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return map_texts(docs.select("doc_id", "text"), work, "doc_id long, token_ids binary" + ", text string" * decoded)


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, token_ids, text``: the texts that ``token_ids`` stand for (null: empty)."""
    tokenizer = load_tokenizer(encoded.sparkSession, path)

    def work(batches):
        for batch in batches:
            texts = [tokenizer.value.decode(ids or b"") for ids in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["token_ids"], pa.array(texts, pa.string())],
                                             ["doc_id", "token_ids", "text"])

    return map_texts(encoded.select("doc_id", "token_ids"), work, "doc_id long, token_ids binary, text string")
