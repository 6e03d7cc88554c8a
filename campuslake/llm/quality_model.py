"""Text quality by a factorisation machine over hashed words, structure and length.

The machine weighs every feature and, through a short vector for each, every pair of features. The sum over
all pairs equals half the difference between the squared sum and the sum of squares of the vectors, so a
text is scored in time linear in its features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from campuslake.llm.decontamination import WordHashes
from campuslake.llm.samples import labelled_sample
from campuslake.llm.storage import add_columns

BUCKETS, FACTORS, BINS = 1024, 8, 10
CAPITALS, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
STOPS, SYMBOLS = b".,;:", b"#*$%&|<>{}[]=_!?~^\\/@+"


def structure(text: bytes, words: list[bytes], hashes: np.ndarray) -> list[float]:
    """Shares and sizes that tell prose from lists, repeats, shouting and debris."""
    n, size = max(1, len(words)), max(1, len(text))
    lines = text.split(b"\n")
    share = lambda chars: (size - len(text.translate(None, chars))) / size if text else 0.0
    runs = hashes[2:] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[:-2] if len(words) > 2 else hashes[:0]
    return [np.log1p(len(words)), np.log1p(len(text)), size / n, len(set(words)) / n, 1 - len(set(lines)) / len(lines), len(lines) / n,
            share(CAPITALS), share(DIGITS), share(STOPS), share(SYMBOLS),
            float((hashes[1:] == hashes[:-1]).mean()) if len(words) > 1 else 0.0,
            1 - len(np.unique(runs)) / len(runs) if len(runs) else 0.0,
            float(np.bincount((hashes >> np.uint64(54)).astype(np.int64), minlength=1).max()) / n if words else 0.0]


def features(texts: list[str | None], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of each text, at unit length, and its structure."""
    counts, shape = np.zeros((len(texts), BUCKETS), np.float32), []
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        words = raw.lower().split()
        own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        if words:
            row = np.sqrt(np.bincount((own >> np.uint64(54)).astype(np.int64), minlength=BUCKETS))
            counts[i] = row / np.linalg.norm(row)
        shape.append(structure(raw, words, own))
    return counts, np.array(shape, np.float32).reshape(len(texts), -1)


@dataclass
class FactorisationMachine:
    """``edges`` cut each structure value into bins; ``linear`` and ``vectors`` hold the weights."""

    edges: np.ndarray
    bias: float
    linear: np.ndarray
    vectors: np.ndarray

    def inputs(self, counts: np.ndarray, shape: np.ndarray) -> np.ndarray:
        bins = np.stack([np.searchsorted(e, shape[:, j], side="right") for j, e in enumerate(self.edges)], 1)
        hot = np.zeros((len(shape), len(self.edges), BINS), np.float32)
        np.put_along_axis(hot, bins[:, :, None], 0.5, 2)
        return np.hstack([counts, hot.reshape(len(shape), -1)])

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.bias + x @ self.linear + 0.5 * ((x @ self.vectors) ** 2 - (x * x) @ self.vectors ** 2).sum(1)

    def score(self, texts: list[str | None], hashes: WordHashes) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(self.inputs(*features(texts, hashes))), -50, 50).astype(np.float64)))


def train(counts: np.ndarray, shape: np.ndarray, y: np.ndarray, steps: int = 250, rate: float = 0.03, decay: float = 2e-4, seed: int = 1) -> FactorisationMachine:
    """Fit by Adam on the logistic loss."""
    rng = np.random.default_rng(seed)
    edges = np.quantile(shape, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T.astype(np.float32)
    model = FactorisationMachine(edges, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))), np.zeros(0), np.zeros(0))
    x = model.inputs(counts, shape)
    square = x * x
    w = [np.zeros(1, np.float32) + model.bias, np.zeros(x.shape[1], np.float32), rng.normal(0, 0.05, (x.shape[1], FACTORS)).astype(np.float32)]
    m, v = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w]
    for t in range(1, steps + 1):
        sums = x @ w[2]
        margin = w[0] + x @ w[1] + 0.5 * (sums ** 2 - square @ w[2] ** 2).sum(1)
        error = ((1 / (1 + np.exp(-np.clip(margin, -50, 50))) - y) / len(y)).astype(np.float32)
        gradient = [error.sum(keepdims=True), x.T @ error + decay * w[1], x.T @ (error[:, None] * sums) - (square.T @ error)[:, None] * w[2] + decay * w[2]]
        for a, g, mi, vi in zip(w, gradient, m, v):
            mi += 0.1 * (g - mi)
            vi += 0.01 * (g * g - vi)
            a -= rate * (mi / (1 - 0.9 ** t)) / (np.sqrt(vi / (1 - 0.99 ** t)) + 1e-8)
    return FactorisationMachine(edges, float(w[0][0]), w[1], w[2])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", rows: int = 5000) -> FactorisationMachine:
    """Machine trained on at most ``rows`` labelled texts; without any it scores every text one half."""
    def start():
        hashes = WordHashes()

        def work(texts):
            counts, shape = features(texts, hashes)
            return {"features": [a.tobytes() + b.tobytes() for a, b in zip(counts.astype(np.float16), shape)]}

        return work

    sample = add_columns(labelled_sample(docs, labels, label, rows, key, text), "text", "features binary", start).select("features", "label")
    found = sorted((bytes(r["features"]), r["label"]) for r in sample.collect())
    if not found:
        found = [(np.zeros(BUCKETS, np.float16).tobytes() + np.zeros(13, np.float32).tobytes(), y) for y in (0, 1)]
    counts = np.stack([np.frombuffer(f[:2 * BUCKETS], np.float16) for f, _ in found]).astype(np.float32)
    shape = np.stack([np.frombuffer(f[2 * BUCKETS:], np.float32) for f, _ in found])
    return train(counts, shape, np.array([y for _, y in found], np.float32))


def score_quality(docs: DataFrame, machine: FactorisationMachine, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the chance, from 0 to 1, that each whole ``text`` is of good quality.

    Null, empty and blank texts are scored by their structure alone. Repeated rows stay; a column already called ``score`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(machine)

    def start():
        hashes = WordHashes()
        return lambda texts: {score: sent.value.score(texts, hashes)}

    return add_columns(docs, text, f"`{score}` double", start)
