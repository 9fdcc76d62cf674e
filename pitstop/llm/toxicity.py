"""Toxicity scores from a bidirectional gated recurrent network.

A text is a series of words; each enters the network as a learned vector of
the word and one of the character strings in it, so that spellings and word
forms never seen before still count.  The network reads windows of ``WINDOW``
words in both directions, attention pools its states, and each window gets a
score of its own.  Windows start every ``STEP`` words, so that every passage
lies well inside one of them, and the most toxic one decides about the document,
however long the text is.

Labels belong to documents, not to windows.  Training joins the scores of a
document's windows by a smooth maximum, which tells the network which passages
matter.  It runs in numpy in one task, on a sample whose size is
a parameter; scoring reads every window of every whole text in parallel.

A null or empty text is one empty window and has a score like any other.
Labels that are null are ignored, and with labels of fewer than two kinds all
scores are 0.5.  Rows are scored independently, so repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.llm.batches import text_slices, texts_of
from pitstop.llm.word_hashes import mixed

WINDOW, STEP = 32, 24  # words
LONGEST = 24  # characters; longer words, as in scripts without spaces, are read in parts
TERMS = 1 << 14  # learned vectors that words share, and that strings of characters share
STRINGS = (3, 5, 7)  # lengths of the strings of characters
WIDTH, STATE, ATTENTION = 12, 12, 12
PART, OVERLAP = 1 << 18, 400  # characters of a long text that are read at once, and shared with the next part
_TOGETHER = 2048  # windows read at once
_CHARACTERS = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(LONGEST + 2, _ODD))
_ASCII_WORD = np.array([chr(c).isalnum() for c in range(128)])


def _is_word(codes: np.ndarray) -> np.ndarray:
    """Whether each code point belongs to a word, not to white space or punctuation."""
    other = (codes >= 0xC0) & ~((codes >= 0x2000) & (codes < 0x2070)) & ~((codes >= 0x3000) & (codes < 0x3040))
    return np.where(codes < 128, _ASCII_WORD[codes & 127], other)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of many ranges, one range after the other."""
    first = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - first, lengths)


@dataclass
class Vocabulary:
    """Distinct words: the vector each uses, and those of its strings, whose first is at ``first``."""

    words: np.ndarray
    strings: np.ndarray
    first: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(np.append(self.first, len(self.strings)))

    def scale(self) -> np.ndarray:
        return np.sqrt(self.lengths(), dtype=np.float32)[:, None]

    def part(self, chosen: np.ndarray) -> Vocabulary:
        lengths = self.lengths()[chosen]
        return Vocabulary(self.words[chosen], self.strings[_ranges(self.first[chosen], lengths)], np.cumsum(lengths) - lengths)


def read_words(texts: list[str]) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """The distinct words of some texts, the number of each word in order, and how many words each text has."""
    data = [(t.lower() + " ").encode("utf-32-le", "replace") for t in texts]
    codes = np.frombuffer(b"".join(data), dtype="<u4")
    inside = np.concatenate([[False], _is_word(codes), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    parts = -(-lengths // LONGEST)
    before = LONGEST * _ranges(np.zeros_like(parts), parts)
    starts, lengths = np.repeat(starts, parts) + before, np.minimum(np.repeat(lengths, parts) - before, LONGEST)
    ends = np.cumsum([len(d) // 4 for d in data])
    n_words = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        empty = np.empty(0, dtype=np.int64)
        return Vocabulary(empty, empty, empty), empty, n_words
    first = np.cumsum(lengths) - lengths
    terms = codes[_ranges(starts, lengths)].astype(np.uint64) * _POWERS[_ranges(np.zeros_like(lengths), lengths)]
    hashes, example, number = np.unique(mixed(np.add.reduceat(terms, first)), return_index=True, return_inverse=True)
    # The distinct words with a mark at both ends; a string starts wherever it fits before the word's end.
    size = lengths[example] + 2
    at = np.cumsum(size) - size
    marked = np.ones(int(size.sum()) + max(STRINGS), dtype=np.uint64)
    marked[_ranges(at + 1, size - 2)] = codes[_ranges(starts[example], size - 2)]
    owner, place = np.repeat(np.arange(len(size)), size), _ranges(np.zeros_like(size), size)
    found, owners = [], []
    for n in STRINGS:
        fits = np.flatnonzero(place + n <= size[owner])
        found.append(mixed(sum(marked[fits + k] * _POWERS[k] for k in range(n)) + np.uint64(n)))
        owners.append(owner[fits])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    strings = (np.concatenate(found)[order] % np.uint64(TERMS)).astype(np.int64)
    return Vocabulary((hashes % np.uint64(TERMS)).astype(np.int64), strings, np.searchsorted(owners[order], np.arange(len(size)))), \
        number, n_words


def windows_of(number: np.ndarray, n_words: np.ndarray, empty: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows, filled up with ``empty``, and the first window of each text."""
    count = np.maximum(1, -(-(n_words - WINDOW) // STEP) + 1)
    at = np.repeat(np.cumsum(n_words) - n_words, count)[:, None] + STEP * _ranges(np.zeros_like(count), count)[:, None] + np.arange(WINDOW)
    within = at < np.repeat(np.cumsum(n_words), count)[:, None]
    padded = np.concatenate([number, [empty]])
    return np.where(within, padded[np.minimum(at, len(number))], empty), np.cumsum(count) - count


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _sum_by(rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows that go to each of ``n`` places."""
    order = np.argsort(at, kind="stable")
    starts = np.flatnonzero(np.diff(at[order], prepend=-1))
    out = np.zeros((n, rows.shape[1]), dtype=rows.dtype)
    out[at[order][starts]] = np.add.reduceat(rows[order], starts)
    return out


class RecurrentModel:
    """The network's weights, what it computes forwards, and their gradients.

    Arrays of gates lead with their kind (update, reset, new state) and the direction of reading.
    """

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        shapes = {"words": (TERMS, WIDTH), "strings": (TERMS, WIDTH), "in": (3, 2, 2 * WIDTH, STATE), "in_bias": (3, 2, 1, STATE),
                  "state": (3, 2, STATE, STATE), "attend": (2, STATE, ATTENTION), "attend_bias": (ATTENTION,),
                  "attention": (ATTENTION,), "out": (2, STATE), "out_bias": (1,)}
        scale = {k: 0.1 if s[0] == TERMS else 1 / np.sqrt(s[-2] if len(s) > 2 else s[-1]) for k, s in shapes.items()}
        self.weights = {k: (rng.normal(0, scale[k], s) * ("bias" not in k)).astype(np.float32) for k, s in shapes.items()}

    def _word_inputs(self, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Vector of each word, and what it adds to all gates; the last row keeps a state as it is."""
        p, n = self.weights, len(vocabulary.words)
        x = np.empty((n, 2 * WIDTH), dtype=np.float32)
        x[:, :WIDTH] = p["words"][vocabulary.words]
        if n:
            x[:, WIDTH:] = np.add.reduceat(p["strings"][vocabulary.strings], vocabulary.first) / vocabulary.scale()
        gates = np.zeros((3, 2, n + 1, STATE), dtype=np.float32)
        gates[:, :, :n] = x @ p["in"] + p["in_bias"]
        gates[0, :, n] = 40
        return x, gates

    def _read(self, gates: np.ndarray, windows: np.ndarray, steps: list | None = None) -> dict[str, np.ndarray]:
        """Read windows in both directions and pool the states; ``steps`` collects what the gradients need."""
        p, n = self.weights, len(windows)
        h = np.zeros((2, n, STATE), dtype=np.float32)
        states = np.empty((2, WINDOW, n, STATE), dtype=np.float32)
        a = np.empty((3, 2, n, STATE), dtype=np.float32)
        by_place = np.ascontiguousarray(windows.T)
        for t in range(WINDOW):
            back = WINDOW - 1 - t
            for kind in range(3):
                np.take(gates[kind, 0], by_place[t], axis=0, out=a[kind, 0], mode="clip")
                np.take(gates[kind, 1], by_place[back], axis=0, out=a[kind, 1], mode="clip")
            u = h @ p["state"]
            z, r = _sigmoid(a[:2] + u[:2])
            new = np.tanh(a[2] + r * u[2])
            if steps is not None:
                steps.append((h, z, r, new, u[2]))
            h = new + z * (h - new)
            states[0, t], states[1, back] = h
        hidden = np.tanh(states[0] @ p["attend"][0] + states[1] @ p["attend"][1] + p["attend_bias"])
        logit = np.where(by_place == gates.shape[2] - 1, np.float32(-30), hidden @ p["attention"])
        share = np.exp(logit - logit.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share[:, :, None] * states).sum(axis=1)
        return {"states": states, "hidden": hidden, "share": share, "pooled": pooled,
                "logit": pooled[0] @ p["out"][0] + pooled[1] @ p["out"][1] + p["out_bias"]}

    def logits(self, texts: list[str]) -> np.ndarray:
        """Logarithm of the odds that the most toxic window of each text is toxic."""
        vocabulary, number, n_words = read_words(texts)
        gates = self._word_inputs(vocabulary)[1]
        windows, first = windows_of(number, n_words, len(vocabulary.words))
        logit = np.concatenate([self._read(gates, windows[i:i + _TOGETHER])["logit"] for i in range(0, len(windows), _TOGETHER)])
        return np.maximum.reduceat(logit.astype(np.float64), first)

    def score(self, texts: list[str]) -> np.ndarray:
        """Score of each text.  Long texts are read in parts, some at a time, which bounds the memory in use."""
        places = [(i, a) for i, t in enumerate(texts) for a in range(0, max(1, len(t) - OVERLAP), PART - OVERLAP)]
        together = np.cumsum([min(PART, len(texts[i]) - a) for i, a in places]) // _CHARACTERS
        total = np.full(len(texts), -np.inf)
        for some in np.split(np.arange(len(places)), np.flatnonzero(np.diff(together)) + 1):
            chosen = [places[k] for k in some]
            np.maximum.at(total, [i for i, _ in chosen], self.logits([texts[i][a:a + PART] for i, a in chosen]))
        return _sigmoid(total)

    def gradients(self, vocabulary: Vocabulary, windows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss of some documents, whose windows start at ``first``."""
        p, steps = self.weights, []
        x, gates = self._word_inputs(vocabulary)
        out = self._read(gates, windows, steps)
        document = np.repeat(np.arange(len(first)), np.diff([*first, len(windows)]))
        total = np.logaddexp.reduceat(out["logit"], first)
        to_logit = (((_sigmoid(total) - labels) / len(labels))[document] * np.exp(out["logit"] - total[document])).astype(np.float32)
        states, hidden, share = out["states"], out["hidden"], out["share"]
        to_pooled = to_logit[:, None] * p["out"][:, None]
        to_share = (states * to_pooled[:, None]).sum(axis=(0, 3))
        to_weight = share * (to_share - (share * to_share).sum(axis=0))
        to_hidden = to_weight[:, :, None] * p["attention"] * (1 - hidden**2)
        to_states = share[:, :, None] * to_pooled[:, None] + to_hidden @ p["attend"][:, None].swapaxes(2, 3)
        flat = to_hidden.reshape(-1, ATTENTION)
        grads = {"out": out["pooled"].swapaxes(1, 2) @ to_logit, "out_bias": to_logit.sum(keepdims=True),
                 "attention": to_weight.ravel() @ hidden.reshape(-1, ATTENTION), "attend_bias": flat.sum(axis=0),
                 "attend": states.reshape(2, -1, STATE).swapaxes(1, 2) @ flat, "state": np.zeros_like(p["state"])}
        to_h = np.zeros((2, len(windows), STATE), dtype=np.float32)
        to_gates = np.empty((WINDOW, len(windows), 3, 2, STATE), dtype=np.float32)
        for t in reversed(range(WINDOW)):
            back = WINDOW - 1 - t
            h, z, r, new, u = steps[t]
            to_h[0] += to_states[0, t]
            to_h[1] += to_states[1, back]
            to_new = to_h * (1 - z) * (1 - new**2)
            to_u = np.stack([to_h * (h - new) * z * (1 - z), to_new * u * r * (1 - r), to_new * r])
            for k, g in enumerate((to_u[0], to_u[1], to_new)):
                to_gates[t, :, k, 0], to_gates[back, :, k, 1] = g
            grads["state"] += h.swapaxes(1, 2) @ to_u
            to_h = to_h * z + (to_u @ p["state"].swapaxes(2, 3)).sum(axis=0)
        to_in = _sum_by(to_gates.reshape(-1, 6 * STATE), windows.T.ravel(), len(x) + 1)[:-1].reshape(-1, 3, 2, STATE).transpose(1, 2, 0, 3)
        to_x = (to_in @ p["in"].swapaxes(2, 3)).sum(axis=(0, 1))
        strings = np.repeat(to_x[:, WIDTH:] / vocabulary.scale(), vocabulary.lengths(), axis=0)
        return grads | {"in": x.T @ to_in, "in_bias": to_in.sum(axis=2, keepdims=True), "words": _sum_by(to_x[:, :WIDTH], vocabulary.words, TERMS),
                        "strings": _sum_by(strings, vocabulary.strings, TERMS)}


def train_recurrent(texts: list[str], labels: np.ndarray, steps: int = 270, batch: int = 48, rate: float = 0.01,
                    decay: float = 1e-4, seed: int = 5) -> RecurrentModel:
    """Fit the network to document labels (0 or 1) with Adam, in ``steps`` of ``batch`` documents each."""
    model, rng = RecurrentModel(seed), np.random.default_rng(seed)
    if len(set(labels.tolist())) < 2:
        model.weights["out"][:] = 0
        return model
    vocabulary, number, n_words = read_words(texts)
    windows, first = windows_of(number, n_words, len(vocabulary.words))
    counts = np.diff([*first, len(windows)])
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-steps * batch // len(texts)))])
    m, v = {k: 0.0 for k in model.weights}, {k: 0.0 for k in model.weights}
    for step in range(1, steps + 1):
        docs = order[(step - 1) * batch:step * batch]
        chosen = windows[_ranges(first[docs], counts[docs])]
        used, local = np.unique(np.append(chosen, len(vocabulary.words)), return_inverse=True)
        grads = model.gradients(vocabulary.part(used[:-1]), local[:-1].reshape(chosen.shape), np.cumsum(counts[docs]) - counts[docs], labels[docs])
        for k, g in grads.items():
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
            change = (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8) + decay * model.weights[k]
            model.weights[k] = (model.weights[k] - rate * (1 - step / (steps + 1)) * change).astype(np.float32)
    return model


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       label_column: str = "toxic", max_rows: int = 4000, max_chars: int = 40_000) -> RecurrentModel:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    Documents of more than ``max_chars`` characters are not learned from.  The sample, whose size is thus bounded, goes
    to one task, which returns the weights.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    sample = known.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")) \
        .where(F.length("text") <= max_chars).join(F.broadcast(sample), "id").select("id", "text", F.col("label").cast("double"))

    def train(sampled: pa.Table) -> pa.Table:
        sampled = sampled.sort_by([("id", "ascending"), ("text", "ascending"), ("label", "ascending")])
        model = train_recurrent(sampled.column("text").to_pylist(), sampled.column("label").to_numpy())
        return pa.table({"name": [*model.weights], "weights": [w.tobytes() for w in model.weights.values()]})

    model = train_recurrent([], np.empty(0))
    for name, weights in rows.groupBy().applyInArrow(train, "name string, weights binary").collect():
        model.weights[name] = np.frombuffer(weights, dtype=np.float32).reshape(model.weights[name].shape)
    return model


def score_toxicity(docs: DataFrame, model: RecurrentModel, text_column: str = "text") -> DataFrame:
    """Add ``toxicity_score`` (0 to 1, higher for toxic texts) to each row of ``docs``."""
    rows = docs.drop("toxicity_score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            score = pa.array(model.score(texts_of(batch, text_column)))
            yield pa.record_batch([*batch.columns, score], names=[*batch.schema.names, "toxicity_score"])

    return rows.mapInArrow(run, f"{fields}, toxicity_score double")
