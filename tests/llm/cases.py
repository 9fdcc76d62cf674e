"""Small invented documents that the tests share, and what they should all survive."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

# Names that the operators might use for columns of their own.
CLASHING = ("no_text", "id", "row", "n", "block", "bucket", "carried", "kept", "score", "group", "component_id", "length", "shard")


def invented_texts(seed: int = 3, n: int = 60) -> list[str | None]:
    """Random texts with copies, near copies, shared passages, repeated lines and odd values (made up for the tests)."""
    rng = np.random.default_rng(seed)
    words = [f"{a}{b}" for a in ("ba", "ko", "lé", "mi", "Nu", "ру", "語") for b in ("ra", "to", "si", "n", "")]

    def prose(k: int) -> str:
        return " ".join(rng.choice(words, k))

    passage = prose(70)
    texts: list[str | None] = [prose(int(k)) for k in rng.integers(1, 150, n)]
    texts += [f"{t} {passage} {prose(5)}" for t in texts[:8]]
    texts += texts[:6]
    texts += [f"{t} {prose(1)}" for t in texts[10:20]]
    texts += [" ".join([prose(12)] * 9), "ab" * 400, "a" * 300, "a" * 301, prose(6000)]
    return texts + [None, None, "", "", " \t\n", "x", "one two", "One  TWO", "\x00nul\x1cbyte\x85wide space", "<|endoftext|> a</s>"]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """The texts with ids in mixed order, and columns with names that an operator might want."""
    ids = np.random.default_rng(0).permutation(len(texts)).tolist()
    rows = [(i, t, *[f"{c}{i}" for c in CLASHING]) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHING)).repartition(3)


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return (text or "").encode().split()
