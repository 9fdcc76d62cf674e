"""Text quality scores from attention-based multiple-instance learning.

Labels say whether a document is good, not which of its passages make it so.
Each document is a bag of passages.  Every passage is encoded by the same
layer; gated attention, learned from the document labels, weighs the passages;
the weighted sum of their encodings gives the document's score.

The network is small and is trained on the driver from a sample whose size is
a parameter.  Scoring reads every passage of every whole text in parallel.

A null or empty text is one empty passage and has a score like any other.
Labels that are null are ignored, and with labels of fewer than two kinds all
scores are 0.5.  Rows are scored independently, so repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.llm.batches import text_slices, texts_of
from pitstop.llm.word_hashes import mixed, word_hashes, word_spans

PASSAGE_BYTES = 400
TERM_KINDS = 128  # groups that words are dealt to by their hash


def _byte_kinds() -> np.ndarray:
    """Kind of each byte: one for each group of letters and digits, one for each other ASCII character."""
    kinds = np.zeros(256, dtype=np.int64)
    kinds[ord("a"):ord("z") + 1], kinds[ord("A"):ord("Z") + 1], kinds[ord("0"):ord("9") + 1], kinds[128:] = 1, 2, 3, 4
    others = [b for b in range(9, 127) if not chr(b).isalnum() and (b > 31 or b < 14)]
    kinds[others] = np.arange(5, 5 + len(others))
    return kinds


_KINDS = _byte_kinds()
_N_KINDS = int(_KINDS.max()) + 1
FEATURES = _N_KINDS + 1 + TERM_KINDS


def _foreign_strings(data: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the characters beyond ASCII, and a hash of the six bytes from each, if its text has as many."""
    at = np.flatnonzero(data[:-5] >= 0xC0)
    at = at[owner[at] == owner[at + 5]]
    strings = np.zeros((len(at), 8), dtype=np.uint8)
    for i in range(6):
        strings[:, i] = data[at + i]
    return at, mixed(strings.view("<u8")[:, 0])


def passage_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and the first passage of each text.

    The features are the shares of each kind of byte, of words that repeat the word before, and of
    each group of terms.  Terms are words and, for scripts without spaces, short strings beyond ASCII.
    A text is cut into passages of about equal length, ``PASSAGE_BYTES`` at most.
    """
    data = [t.encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(d) for d in data])
    passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.cumsum(passages) - passages
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = first[text] + place * passages[text] // np.maximum(sizes[text], 1)
    joined, total = np.frombuffer(b"".join(data), dtype=np.uint8), int(passages.sum())
    counts = np.bincount(passage * _N_KINDS + _KINDS[joined], minlength=total * _N_KINDS).reshape(total, _N_KINDS)
    spaced = np.frombuffer(b"".join([d + b" " for d in data]), dtype=np.uint8)
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    starts, ends = word_spans(spaced)
    words, at = word_hashes(spaced, starts, ends), passage[starts - owner[starts]]
    again = np.concatenate([[False], (words[1:] == words[:-1]) & (owner[starts[1:]] == owner[starts[:-1]])])[:len(words)]
    repeated = np.bincount(at, weights=again, minlength=total) / np.maximum(np.bincount(at, minlength=total), 1)
    foreign, strings = _foreign_strings(spaced, owner)
    kinds = (np.concatenate([words, strings]) % np.uint64(TERM_KINDS)).astype(np.int64)
    at = np.concatenate([at, passage[foreign - owner[foreign]]])
    terms = np.bincount(at * TERM_KINDS + kinds, minlength=total * TERM_KINDS).reshape(total, TERM_KINDS)
    shares, terms = (n / np.maximum(n.sum(axis=1, keepdims=True), 1) for n in (counts, terms))
    return np.sqrt(np.column_stack([shares, repeated, terms])), first


def _features_in_slices(texts: list[str], limit: int = 1 << 18) -> tuple[np.ndarray, np.ndarray]:
    """``passage_features`` of many texts, about ``limit`` characters at a time, which bounds the memory in use."""
    part = np.cumsum([len(t) for t in texts]) // limit
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist()]
    found = [passage_features(texts[a:b]) for a, b in zip(starts, [*starts[1:], len(texts)])]
    before = np.cumsum([0, *(len(x) for x, _ in found)])
    return np.concatenate([x for x, _ in found]), np.concatenate([first + n for (_, first), n in zip(found, before)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class AttentionModel:
    """Encoder ``w``, ``b``; attention ``v``, ``u``, ``a``; output ``c``, ``d``; scaling of inputs."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """All layers' values for passages ``x`` of bags that start at ``first``."""
        p = self.weights
        bag = np.repeat(np.arange(len(first)), np.diff([*first, len(x)]))
        h = np.tanh(x @ p["w"] + p["b"])
        tanh, gate = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        logit = (tanh * gate) @ p["a"]
        share = np.exp(logit - np.maximum.reduceat(logit, first)[bag])
        share /= np.add.reduceat(share, first)[bag]
        z = np.add.reduceat(share[:, None] * h, first)
        return {"bag": bag, "h": h, "tanh": tanh, "gate": gate, "share": share, "z": z, "score": _sigmoid(z @ p["c"] + p["d"])}

    def score(self, texts: list[str]) -> np.ndarray:
        x, first = passage_features(texts)
        return self.forward((x - self.mean) / self.scale, first)["score"]


def _gradients(p: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, out: dict[str, np.ndarray],
               error: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the log loss, whose derivative by each bag's logit is ``error``."""
    bag, h, share = out["bag"], out["h"], out["share"]
    to_z = error[:, None] * p["c"]
    to_share = (to_z[bag] * h).sum(axis=1)
    to_logit = share * (to_share - np.add.reduceat(share * to_share, first)[bag])
    to_gated = to_logit[:, None] * p["a"]
    to_tanh = to_gated * out["gate"] * (1 - out["tanh"] ** 2)
    to_gate = to_gated * out["tanh"] * out["gate"] * (1 - out["gate"])
    to_h = share[:, None] * to_z[bag] + to_tanh @ p["v"].T + to_gate @ p["u"].T
    to_in = to_h * (1 - h**2)
    return {"w": x.T @ to_in, "b": to_in.sum(axis=0), "v": h.T @ to_tanh, "u": h.T @ to_gate,
            "a": (out["tanh"] * out["gate"]).T @ to_logit, "c": out["z"].T @ error, "d": error.sum()}


def train_attention(texts: list[str], labels: np.ndarray, width: int = 24, attention: int = 12, epochs: int = 30,
                    batch: int = 64, rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> AttentionModel:
    """Fit the network to document labels (0 or 1) with Adam."""
    rng = np.random.default_rng(seed)
    shapes = {"w": (FEATURES, width), "b": (width,), "v": (width, attention), "u": (width, attention),
              "a": (attention,), "c": (width,), "d": ()}
    weights = {k: rng.normal(0, 1 / np.sqrt(max(1, s[0] if s else 1)), s) if k in "wvuac" else np.zeros(s)
               for k, s in shapes.items()}
    if len(set(labels.tolist())) < 2:
        zero = {k: np.zeros(s) for k, s in shapes.items()}
        return AttentionModel(zero, np.zeros(FEATURES), np.ones(FEATURES))
    x, first = _features_in_slices(texts)
    model = AttentionModel(weights, x.mean(axis=0), x.std(axis=0) + 0.02)
    x = (x - model.mean) / model.scale
    ends = np.array([*first[1:], len(x)])
    m, v, step = {k: 0.0 for k in weights}, {k: 0.0 for k in weights}, 0
    for _ in range(epochs):
        for docs in np.array_split(rng.permutation(len(texts)), -(-len(texts) // batch)):
            rows = np.concatenate([np.arange(first[i], ends[i]) for i in docs])
            starts = np.cumsum([0, *(ends[docs] - first[docs])[:-1]])
            out = model.forward(x[rows], starts)
            grads = _gradients(weights, x[rows], starts, out, (out["score"] - labels[docs]) / len(docs))
            step += 1
            for k, g in grads.items():
                g = g + decay * weights[k]
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                weights[k] = weights[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      label_column: str = "quality", max_rows: int = 4000) -> AttentionModel:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of their ids."""
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    sample = known.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .join(F.broadcast(sample), "id").select("id", "text", "label").toPandas().sort_values("id")
    return train_attention([t or "" for t in rows["text"]], rows["label"].to_numpy(dtype=np.float64))


def score_quality(docs: DataFrame, model: AttentionModel, text_column: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher for better texts) to each row of ``docs``.

    Only the texts go to Python and only the scores come back.
    """
    @F.arrow_udf("double")
    def quality(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = text_slices([pa.record_batch([column], names=["text"])], "text", 1 << 20)
            yield pa.array(np.concatenate([np.zeros(0), *(model.score(texts_of(part, "text")) for part in parts)]))

    # not deterministic for the optimiser, which would otherwise score a text again for each use of its score
    return docs.withColumn("quality_score", quality.asNondeterministic()(F.col(text_column)))
