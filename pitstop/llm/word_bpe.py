"""Reading of a ``tokenizers`` BPE file whose words end in a marked symbol.

Such a tokenizer lower-cases the text, drops white space and encodes each
match of its split pattern alone.  No match crosses white space, so a text's
ids are those of its white-space separated words put together, and each
distinct word needs encoding only once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cached_property

import numpy as np
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase

# Marks that may follow a word's letters; the tokenizer encodes them apart.
MARKS = ".,;:!?#$%&*()"

# Python separates words at these control characters too, the tokenizer does not.
_CONTROL = re.compile("[\x1c-\x1f]")


class WordTokenizer:
    """A tokenizer file with the steps that turn a text into separate words."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            self.spec = json.load(f)
        self.special = {t["content"]: t["id"] for t in self.spec["added_tokens"]}

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def words(self, text: str) -> list[str]:
        """Normalised words in order; a special string is an item of its own."""
        if any(s in text for s in self.special):
            out: list[str] = []
            for i, part in enumerate(self._special_pattern.split(text)):
                out += [part] if i % 2 else self._plain_words(part)
            return out
        return self._plain_words(text)

    def _plain_words(self, text: str) -> list[str]:
        if not text.isascii():
            # The tokenizer lowers each character by itself; Python treats a final capital sigma apart.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        for special in self.special:
            if special in text:  # it was spelled otherwise, so it is ordinary text; capitals tell it apart
                text = text.replace(special, special.upper())
        if _CONTROL.search(text):
            return [w for w in re.split(r"[^\S\x1c-\x1f]+", text) if w]
        return text.split()

    @cached_property
    def _final(self) -> np.ndarray:
        """Whether a token id ends a word."""
        end, vocab = self.spec["model"]["end_of_word_suffix"], self.spec["model"]["vocab"]
        final = np.zeros(max([*vocab.values(), *self.special.values()]) + 1, dtype=bool)
        final[[i for token, i in vocab.items() if token.endswith(end)]] = True
        return final

    @cached_property
    def _uncomposed(self) -> Tokenizer:
        """The tokenizer without its step that joins letters and accents.

        Lower case can part them again: H with a line below is two characters, h with one may be one.
        """
        library = Tokenizer.from_str(json.dumps(self.spec))
        library.normalizer = Lowercase()
        return library

    def _encode_each(self, words: list[str]) -> dict[str, bytes]:
        parted = [w for w in words if not unicodedata.is_normalized("NFC", w)]
        whole = [w for w in words if unicodedata.is_normalized("NFC", w)]
        found = self.library.encode_batch_fast(whole, add_special_tokens=False)
        if parted:
            found += self._uncomposed.encode_batch_fast(parted, add_special_tokens=False)
        return {w: np.array(e.ids, dtype="<u4").tobytes() for w, e in zip(whole + parted, found)}

    def _encode_letters(self, words: list[str]) -> dict[str, bytes]:
        """Encode words of letters only, many in one text: each has exactly one final token."""
        out: dict[str, bytes] = {}
        for i in range(0, len(words), 1000):
            some = words[i:i + 1000]
            ids = np.array(self.library.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = 4 * (np.flatnonzero(self._final[ids]) + 1)
            if len(ends) != len(some):  # the library sees other letters than Python
                out |= self._encode_each(some)
                continue
            data, ends = ids.tobytes(), ends.tolist()
            out.update(zip(some, [data[a:b] for a, b in zip([0, *ends], ends)]))
        return out

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of single words as the library gives them, as little-endian 32-bit integers."""
        stems = {w: w.rstrip(MARKS) for w in words}
        letters = [s for s in set(stems.values()) if s.isalpha()]
        known = self._encode_letters(letters)
        ends = {w[len(s):] for w, s in stems.items() if s in known} - {""}
        known |= self._encode_each([*ends, *(w for w, s in stems.items() if s not in known)])
        return {w: known[s] + known[w[len(s):]] if s != w and s in known and w not in known else known[w]
                for w, s in stems.items()}
