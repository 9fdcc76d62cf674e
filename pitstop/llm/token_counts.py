"""Exact token counts of texts and of all their prefixes.

For byte-pair encoding, the tokens of a prefix are the tokens of a shorter
prefix plus one: exactly one last token both fits the text and cannot be
merged with what stands before it.  Going through a word once therefore gives
the count at every prefix.  ``count_tokens`` stores, per text, how the count
changes at each character; a running sum answers how many tokens a cut text
has (``tokens_in_prefix``) and how much text fits a budget
(``longest_prefix``) without encoding anything again.

Null and empty texts have no tokens.  Rows are independent: repeated rows and
ids give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.llm.batches import text_slices, texts_of, unknown
from pitstop.llm.word_bpe import WordTokenizer

CACHED_WORDS = 1_000_000


class PrefixCounter:
    """Token counts at every prefix, word by word."""

    def __init__(self, path: str):
        self.tokenizer = WordTokenizer(path)
        spec = self.tokenizer.spec
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.rank = {tuple(m): i for i, m in enumerate(model["merges"])}
        self.parts = {a + b: (a, b, i) for (a, b), i in self.rank.items()}
        # By text: 1 marks a token inside a word, 2 one that ends it.
        self.tokens: dict[str, int] = {}
        for token in model["vocab"].keys() - self.tokenizer.special.keys():
            text = token.removesuffix(self.end)
            self.tokens[text] = self.tokens.get(text, 0) | (1 if text == token else 2)
        self.longest = max(map(len, self.tokens))
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbol = _byte_symbols()
        self.fits: dict[tuple[str, str], bool] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        self.known: dict[str, bytes] = {}
        self.text, self.last, self.count, self.final = "", [""], [0], []

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Pieces that stand at a token's edge while it is built, and the merge that ends each."""
        if (known := self.edges[side].get(token)) is None:
            known, piece, until = [(token, float("inf"))], token, 0.0
            while piece in self.parts:
                *pair, until = self.parts[piece]
                piece = pair[side]
                known.append((piece, until))
            self.edges[side][token] = known
        return known

    def _stable(self, pair: tuple[str, str]) -> bool:
        """Whether no merge ever joins two neighbouring tokens across their border."""
        stable, rank, right = True, self.rank, self._edge(pair[1], 0)
        for x, x_until in self._edge(pair[0], 1):
            for y, y_until in right:
                r = rank.get((x, y))
                if r is not None and r < x_until and r <= y_until:
                    stable = False
        self.fits[pair] = stable
        return stable

    def _word_counts(self, word: str) -> list[int]:
        """Token count of each prefix of one match of the split pattern.

        ``last`` and ``count`` describe each prefix as the start of a longer
        word, ``final`` counts it as a word of its own, whose last symbol has
        an end mark.  They are kept from the word before as far as both agree.
        """
        if word.isascii() and word.isprintable():
            text, ends = word, None
        else:
            text, ends = "", set()
            for c in word:
                text += "".join([self.symbol[b] for b in c.encode()])
                ends.add(len(text))
        shared = len(commonprefix((text, self.text)))
        self.text = text
        last, count, final = self.last, self.count, self.final
        del last[shared + 1:], count[shared + 1:], final[shared:]
        tokens, fits, stable, end, longest = self.tokens, self.fits, self._stable, self.end, self.longest
        for i in range(shared + 1, len(text) + 1):
            need = 3 if ends is None or i in ends else 1
            if need == 1:
                final.append(0)
            for start in range(max(0, i - longest), i):
                piece = text[start:i]
                kind = tokens.get(piece, 0) & need
                if kind & 2:
                    pair = (last[start], piece + end)
                    if not start or (fits[pair] if pair in fits else stable(pair)):
                        final.append(count[start] + 1)
                        need &= 1
                if kind & 1:
                    pair = (last[start], piece)
                    if not start or (fits[pair] if pair in fits else stable(pair)):
                        last.append(piece)
                        count.append(count[start] + 1)
                        need &= 2
                if not need:
                    break
        return [n for n in final if n]

    def _learn(self, words: set[str]) -> None:
        """Store the steps of new words; in sorted order they share most of the work."""
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
            self.fits.clear()
        parts = {w: self.pattern.findall(w.lower()) for w in words}
        counts = {m: self._word_counts(m) for m in sorted({m for p in parts.values() for m in p})}
        for word, matches in parts.items():
            before, at = 0, []
            for match in matches:
                at += [before + n for n in counts[match]]
                before = at[-1]
            if word in self.tokenizer.special:
                at[-1] = 1
            self.known[word] = bytes([(n - b) & 255 for b, n in zip([0, *at], at)])

    def steps(self, texts: list[str]) -> list[bytes]:
        """Change of the count at each character of the normalised texts, words one space apart."""
        words = [self.tokenizer.words(t) for t in texts]
        if new := unknown(words, self.known):
            self._learn(new if len(self.known) < CACHED_WORDS else set().union(*words))
        return [b"\0".join(map(self.known.__getitem__, w)) for w in words]


def _byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``id_column``, ``n_tokens`` and ``steps`` (one signed byte per character).

    ``tokenizer`` is the path of the tokenizer file, readable on every executor.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in text_slices(batches, "text"):
            steps = counter.steps(texts_of(batch, "text"))
            totals = [int(np.frombuffer(s, dtype=np.int8).sum(dtype=np.int64)) for s in steps]
            yield pa.record_batch([batch.column("id"), pa.array(totals, pa.int64()), pa.array(steps, pa.binary())],
                                  names=["id", "n_tokens", "steps"])

    return rows.mapInArrow(run, f"id {id_type}, n_tokens long, steps binary").withColumnRenamed("id", id_column)


def tokens_in_prefix(steps: bytes, n_chars: int) -> int:
    """Tokens of the first ``n_chars`` characters of the normalised text."""
    return int(np.frombuffer(steps, dtype=np.int8)[:n_chars].sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix of the normalised text with at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(steps, dtype=np.int8), dtype=np.int64)
    fitting = np.flatnonzero(counts <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0
