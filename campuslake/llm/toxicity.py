"""Toxicity of texts by a support vector machine over a subsequence string kernel.

The kernel compares words by their common subsequences of three characters, gaps allowed and paid for, so
an insult still matches with characters put in, left out or a different ending. An accent is a character of
its own after its letter, other characters than letters are skipped, and letters spelled out with spaces between
them are read as one word.

Labels say that a text is toxic, not where. Each word of a clean text is a negative example, and of a toxic one at least
one word is positive, so insults made only of words that clean texts use too are missed. Training starts from words that only
toxic texts share, and where a text has none, as in a language with few examples, from stems that they share. It picks the
word that speaks most for each text, fits the machine, and picks again. Nyström landmarks give the kernel a few hundred
dimensions to fit in. The fitted weights fold back into one weight for each subsequence, so scoring a word adds up a short
list of numbers. Words that resemble an insult but are at home in clean texts are kept as exceptions.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from campuslake.llm.samples import labelled_sample
from campuslake.llm.storage import add_columns

SPAN, DECAY, LANDMARKS = 6, 0.6, 300
ACCENT, START = 30, 31
GAPS = [(j, k, DECAY ** (k - 2)) for k in range(2, SPAN) for j in range(1, k)]
LONG = 24
HARMLESS = -1.0  # margin of a plainly harmless word
STEM, BINS = 5, 1 << 22
_SPELLED = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")


def _symbols() -> np.ndarray:
    """1 to 26 for Latin letters without their accents, 27 to 29 for other letters, ``ACCENT`` for accents, 0 for the rest."""
    out = np.zeros(0x3000, np.int64)
    for c in range(len(out)):
        if chr(c).isalpha():
            base = unicodedata.normalize("NFD", chr(c).lower())[0]
            out[c] = ord(base) - 96 if "a" <= base <= "z" else 27 + c % 3
        elif unicodedata.combining(chr(c)):
            out[c] = ACCENT
    out[ord("\n")] = START
    return out


SYMBOLS = _symbols()
# the kernel of a word of n symbols with itself, if no subsequence recurs
NORMS = np.sqrt(np.array([max(1e-9, sum(w * w * max(0, n - k) for _, k, w in GAPS)) for n in range(4 * LONG)]))


def words_of(text: str | None) -> list[str]:
    text = (text or "").lower()
    return text.split() + [m.replace(" ", "") for m in _SPELLED.findall(text)]


def _symbols_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all words, each after a ``START``, and the number of the word that each belongs to."""
    points = np.frombuffer(unicodedata.normalize("NFD", "".join(f"\n{w}" for w in words)).encode("utf-32-le", "surrogatepass"), "<u4")
    s = np.where(points < len(SYMBOLS), SYMBOLS[np.minimum(points, len(SYMBOLS) - 1)], 27 + points % 3)
    s = s[s > 0]
    again = np.append([False, False], (s[2:] == s[1:-1]) & (s[2:] == s[:-2]) & (s[2:] != START))[:len(s)]
    s = s[~again]  # of a letter drawn out, two count
    return s, np.cumsum(s == START) - 1


def _subsequences(words: list[str]):
    """For each allowed gap: which words, codes of three symbols, and the weight over the word's norm."""
    s, word = _symbols_of(words)
    norm = NORMS[np.minimum(np.bincount(word, minlength=len(words)), len(NORMS) - 1)]
    for j, k, weight in GAPS:
        n = max(0, len(s) - k)
        same = word[:n] == word[k:]
        yield word[:n][same], (s[:n] * 1024 + s[j:n + j] * 32 + s[k:])[same], weight / norm[word[:n][same]]


def _kernel_map(words: list[str]) -> np.ndarray:
    """Words by subsequences, dense; for a few words."""
    out = np.zeros((len(words), 32 ** 3), np.float32)
    for word, code, weight in _subsequences(words):
        np.add.at(out, (word, code), weight)
    return out


def _pieces(word: str) -> list[str]:
    return [word[i:i + LONG] for i in range(0, max(1, len(word) - LONG // 2), LONG // 2)] if len(word) > LONG else [word]


def _letters(word: str) -> str:
    return "".join(filter(str.isalpha, word))


@dataclass
class Machine:
    """Weights of subsequences, the offset, slope and offset of the score, and words that are harmless whatever they resemble."""

    weights: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0
    exceptions: frozenset[str] = field(default_factory=frozenset)

    def margins(self, words: list[str]) -> np.ndarray:
        """Side of the machine's border for each word; a long one counts by its most toxic stretch."""
        if len(words) > 10_000:
            return np.concatenate([self.margins(words[i:i + 10_000]) for i in range(0, len(words), 10_000)])
        parts = [_pieces(w) for w in words]
        flat = [p for part in parts for p in part]
        total = np.zeros(len(flat))
        for word, code, weight in _subsequences(flat):
            total += np.bincount(word, self.weights[code] * weight, len(flat))
        total += self.offset
        if self.exceptions:
            for i in np.flatnonzero(total > HARMLESS):
                if _letters(flat[i]) in self.exceptions:
                    total[i] = HARMLESS
        sizes = np.array([len(p) for p in parts])
        return np.maximum.reduceat(total, np.cumsum(sizes) - sizes) if words else total

    def score(self, margin):
        return 1 / (1 + np.exp(-np.clip(self.slope * np.asarray(margin) + self.shift, -50, 50)))


def _fit(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss by Newton steps on the examples inside the margin; last weight: offset."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, inside = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(30):
        own = x[inside] * cost[inside, None]
        w = np.linalg.solve(np.eye(x.shape[1]) * 0.05 + own.T @ x[inside], own.T @ y[inside])
        now = y * (x @ w) < 1
        if (now == inside).all():
            break
        inside = now
    return w


def _unlike(chosen: list[int], texts: list[list[str]]) -> list[int]:
    """``chosen`` without near copies of earlier ones, whose words would count as shared."""
    kept: list[tuple[int, set[str]]] = []
    for i in chosen:
        own = set(texts[i])
        if all(len(own & other) < 0.6 * min(len(own), len(other)) for _, other in kept):
            kept.append((i, own))
    return [i for i, _ in kept]


def _stems(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``STEM`` neighbouring symbols, as bins, and the word that each lies in; the first of a word holds its start."""
    s, word = _symbols_of(words)
    n = max(0, len(s) - STEM + 1)
    same = word[:n] == word[STEM - 1:]
    runs = sum(s[j:n + j][same] << (5 * j) for j in range(STEM))
    return (runs * 0x9E3779B1 >> 7) % BINS, word[:n][same]


def _family_evidence(texts: list[list[str]], toxic: list[int], clean: list[int]) -> Callable[[list[str]], np.ndarray]:
    """Evidence of toxicity for words from the runs of letters they share with words of other texts.

    A word may be new while its stem recurs; the evidence is that of its most telling run: how much more often than by
    chance the texts with that run are toxic.
    """
    counts = [np.zeros(BINS, np.int32) for _ in range(2)]
    for count, members in zip(counts, (toxic, clean)):
        for i in members:
            count[np.unique(_stems(texts[i])[0])] += 1
    both = counts[0] + counts[1]
    share = len(toxic) / (len(toxic) + len(clean))
    gain = counts[0] * np.log(np.maximum(counts[0], 0.1) / np.maximum(both, 1) / share)

    def evidence(words: list[str]) -> np.ndarray:
        runs, word = _stems(words)
        best = np.zeros(len(words))
        np.maximum.at(best, word, gain[runs])
        return best

    return evidence


def _exceptions(texts: list[list[str]], toxic: list[int], clean: list[int], machine: Machine) -> frozenset[str]:
    """Words on the toxic side of the machine that sit in clean texts in at least three of four cases."""
    known = list({w for i in clean for w in texts[i]})
    alike = {_letters(w) for w, margin in zip(known, machine.margins(known).tolist()) if margin > HARMLESS / 2}
    own, others = (Counter(w for i in members for w in {_letters(w) for w in texts[i]} & alike) for members in (toxic, clean))
    return frozenset(w for w in alike if others[w] >= 3 * own[w])


def train(texts: list[list[str]], labels: list[int], rounds: int = 4, seed: int = 1) -> Machine:
    """Fit on the distinct words of texts and their labels; a quarter of the texts only sets the score.

    Of a long word each stretch is an example of its own, as in scoring, so an insult counts wherever it stands in one.
    """
    texts = [[p for w in words for p in _pieces(w)] for words in texts]
    rng = np.random.default_rng(seed)
    held = rng.random(len(texts)) < 0.25
    toxic = _unlike([i for i, y in enumerate(labels) if y and texts[i] and not held[i]], texts)
    clean = [i for i, y in enumerate(labels) if not y and not held[i]]
    if not toxic or not clean:
        return Machine(np.zeros(32 ** 3), -1.0, 1.0, -2.0)
    seen, harmless = Counter(w for i in toxic for w in texts[i]), Counter(w for i in clean for w in texts[i])
    # words so often in toxic texts, and never in clean ones, that chance does not explain it
    share = len(toxic) / (len(toxic) + len(clean))
    telling = {w: n for w, n in seen.items() if not harmless[w] and share ** n * len(seen) < 0.1}
    odds = {w: (n + 0.1) / len(toxic) / ((harmless[w] + 1) / len(clean)) for w, n in seen.items()}
    calm = [w for w, _ in harmless.most_common()]
    chosen = {i: max(texts[i], key=odds.__getitem__) for i in toxic}
    # texts without a telling word, as in languages with few examples, are judged by the stems that they share
    dark = [i for i in toxic if telling.keys().isdisjoint(texts[i])]
    known = list(seen)
    if dark:
        stems = dict(zip(known, _family_evidence(texts, dark, clean)(known).tolist()))
        for i in dark:
            chosen[i] = max(texts[i], key=lambda w: (stems[w] - (100 if harmless[w] else 0), odds[w]))
        least = np.log(len(known)) + 2
        telling |= {w: seen[w] for i in dark for w in texts[i] if not harmless[w] and stems[w] > least}
    chosen = list(chosen.values())
    marks = [w for w, _ in (Counter(chosen) + Counter(telling)).most_common(LANDMARKS // 2)]
    marks += [w for w in calm[::max(1, len(calm) // LANDMARKS)] if w not in set(marks)][:LANDMARKS - len(marks)]
    basis = _kernel_map(marks)
    values, vectors = np.linalg.eigh(basis @ basis.T)
    good = values > 1e-4 * values[-1]
    whiten = vectors[:, good] / np.sqrt(values[good])
    project = (basis.T @ whiten).astype(np.float32)
    features = lambda words: np.vstack([_kernel_map(words[i:i + 200]) @ project for i in range(0, len(words), 200)])
    hard = calm[:2000] + calm[2000::50]
    for _ in range(rounds):
        positive = list((Counter(chosen) | Counter(telling)).items())
        gapped = [w[:k] + c + w[k:] for w in telling if len(w) > 4 for k, c in ((2, "x"), (3, "z"), (len(w) - 2, "q"))]
        words = [w for w, _ in positive] + gapped + hard
        y = np.array([1.0] * (len(words) - len(hard)) + [-1.0] * len(hard))
        cost = np.array([min(n, 10) for _, n in positive] + [0.2] * (len(words) - len(positive) - len(hard)) + [1] * len(hard), float)
        w = _fit(features(words), y, cost)
        machine = Machine(project @ w[:-1], w[-1])
        order = np.argsort(-machine.margins(calm))[:1000]
        hard = list(dict.fromkeys(hard + [calm[i] for i in order]))
        margin = dict(zip(known, machine.margins(known).tolist()))
        # a word that clean texts use too says nothing
        chosen = [max(texts[i], key=lambda w: margin[w] - (2 if harmless[w] else 0)) for i in toxic]
    machine.exceptions = _exceptions(texts, toxic, clean, machine)
    kept = [i for i in np.flatnonzero(held) if texts[i]]
    if kept and len({labels[i] for i in kept}) == 2:
        x = np.array([machine.margins(texts[i]).max() for i in kept])
        y = np.array([labels[i] for i in kept])
        machine.slope, machine.shift = _calibrate(x, y)
    return machine


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic curve from margins to labels, with a weak pull towards slope 3."""
    w, a = np.array([3.0, 0.0]), np.stack([x, np.ones(len(x))], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -50, 50)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.diag([0.1, 0.01]), a.T @ (y - p) - np.array([0.1, 0.01]) * (w - [3.0, 0.0]))
        w = w + np.clip(step, -2, 2)
    return float(max(w[0], 0.5)), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text", rows: int = 5000) -> Machine:
    """Machine trained on at most ``rows`` labelled texts; without examples of both labels it finds nothing toxic."""
    sample = add_columns(labelled_sample(docs, labels, label, rows, key, text), "text", "words string",
                         lambda: lambda texts: {"words": ["\n".join(sorted(set(words_of(t)))) for t in texts]}).select("words", "label")
    found = sorted((r["words"], r["label"]) for r in sample.collect())
    one: dict[str, str] = {}  # texts share their words; hold each once
    return train([[one.setdefault(w, w) for w in words.split("\n") if w] for words, _ in found], [y for _, y in found])


class Margins(dict):
    """Margins of words seen so far, up to a bounded number."""

    def __init__(self, machine: Machine):
        super().__init__()
        self.machine = machine

    def learn(self, words: set[str]) -> None:
        if len(self) > 500_000:
            self.clear()
        new = [w for w in words if w not in self]
        self.update(zip(new, self.machine.margins(new).tolist()))


def score_toxicity(docs: DataFrame, machine: Machine, text: str = "text", score: str = "score", evidence: str = "evidence") -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 and the word that speaks most for toxicity as ``evidence``.

    Every word of a text counts. Null and blank texts get the score of a plainly harmless word and null as evidence. Columns
    of these names are replaced; repeated rows stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(machine)

    def start():
        margins = Margins(sent.value)

        def work(texts):
            words = [words_of(t) for t in texts]
            margins.learn(set().union(*words))
            worst = [max(w, key=margins.__getitem__) if w else None for w in words]
            return {score: sent.value.score([HARMLESS if w is None else margins[w] for w in worst]), evidence: worst}

        return work

    return add_columns(docs, text, f"`{score}` double, `{evidence}` string", start)
