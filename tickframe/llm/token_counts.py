"""Token counts that follow edits without encoding a text again.

A document is a row of leaves, each with some dozens of pre-tokens, under a
tree of sums of characters and tokens.  An edit re-splits and re-encodes only
the leaves it touches, with as much text around them as the split can depend
on, and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.llm.bpe import ByteBpe, load_tokenizer
from tickframe.llm.storage import map_texts

LEAF = 64
#: Pre-tokens before an edit that may end elsewhere after it (white space looks ahead past its end).
CONTEXT = 3
LONG_NUMBER = re.compile(r"\d{9,}")


class TokenTree:
    """The token count of one text, kept up to date through edits."""

    def __init__(self, bpe: ByteBpe, pieces: list[str]):
        self.bpe, self.encoded_chars = bpe, 0
        self.leaves = [pieces[i:i + LEAF] for i in range(0, len(pieces), LEAF)] or [[]]
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for i in range(len(self.leaves)):
            self._measure(i)
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)

    def _measure(self, leaf: int) -> None:
        pieces, codes = self.leaves[leaf], self.bpe.codes
        self.chars[self.size + leaf] = sum(map(len, pieces))
        self.tokens[self.size + leaf] = sum([len(codes[p]) for p in pieces]) // 4

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(piece for leaf in self.leaves for piece in leaf)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and the position where that leaf starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start, node = start + self.chars[node], node + 1
        return node - self.size, start

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` of the present text by ``new``."""
        first, at = self._leaf_at(start)
        last = self._leaf_at(max(start, end - 1))[0]
        # Enough pre-tokens before the edit, counted from the start of its first leaf.
        before = 0
        while first > 0 and before < CONTEXT + 1:
            first -= 1
            before += len(self.leaves[first])
            at -= self.chars[self.size + first]
        region = "".join(p for leaf in self.leaves[first:last + 1] for p in leaf)
        region = region[:start - at] + new + region[end - at:]
        while True:
            ahead = self.leaves[last + 1] if last + 1 < len(self.leaves) else []
            pieces, length, taken = self.bpe.pre_tokens(region + "".join(ahead)), 0, 0
            while length < len(region):
                length += len(pieces[taken])
                taken += 1
            if length == len(region) and (ahead or last + 1 >= len(self.leaves)):
                break
            # A pre-token crosses the end of the region, or nothing but emptied leaves follows so far.
            last += 1
            region += "".join(ahead)
        self.encoded_chars += len(region)
        self.bpe.learn(set(pieces[:taken]))
        share = -(-taken // (last - first + 1))
        for k, leaf in enumerate(range(first, last + 1)):
            self.leaves[leaf] = pieces[:taken][k * share:(k + 1) * share]
            self._measure(leaf)
        low, high = (self.size + first) // 2, (self.size + last) // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2


def long_number_masks(text: str) -> list[tuple[int, int, str]]:
    """Edits that put ``<number>`` in place of every run of nine or more digits, last one first."""
    return [(m.start(), m.end(), "<number>") for m in LONG_NUMBER.finditer(text)][::-1]


def edited_counts(bpe: ByteBpe, texts: list[str], edits: Iterable[list[tuple[int, int, str]]]) -> list[tuple[int, ...]]:
    """For each text: tokens before, number of edits, tokens after, and characters encoded again."""
    split = [bpe.pre_tokens(text) for text in texts]
    bpe.learn(set().union(*split))
    trees = [TokenTree(bpe, pieces) for pieces in split]
    out = []
    for tree, changes in zip(trees, edits, strict=True):
        bpe.learn({p for leaf in tree.leaves for p in leaf} if changes else set())
        before = tree.total
        for change in changes:
            tree.replace(*change)
        out.append((before, len(changes), tree.total, tree.encoded_chars))
    return out


def token_counts(docs: DataFrame, find_edits=long_number_masks, path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, n_edits, n_tokens_after, n_chars_encoded_again`` of every row of ``docs``.

    ``find_edits`` maps a text to replacements ``(start, end, new text)``, each
    in terms of the text as the ones before left it; by default long numbers
    are masked.  Null and empty texts have no tokens.
    """
    tokenizer = load_tokenizer(docs.sparkSession, path)

    def work(batches):
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            rows = edited_counts(tokenizer.value, texts, map(find_edits, texts))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([r[k] for r in rows], pa.int64()) for k in range(4))],
                ["doc_id", "n_tokens", "n_edits", "n_tokens_after", "n_chars_encoded_again"])

    return map_texts(docs.select("doc_id", "text"), work, "doc_id long, n_tokens long, n_edits long, n_tokens_after long, "
                                                          "n_chars_encoded_again long")
