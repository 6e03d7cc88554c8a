"""Merge tables of byte-pair tokenizers, with a test for borders that merging never crosses.

A token sequence is what merging yields exactly when every pair of neighbours is: merged on its own,
the pair stays two tokens. Encoding and counting both rest on that test.
"""

from __future__ import annotations

import heapq
import json

import numpy as np

NEVER = 1 << 50
IDS = (1 << 20) - 1


class Merges:
    """Vocabulary and merges of a byte-level ``tokenizers`` file, given as its JSON text."""

    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        vocab, merges = model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.end = model.get("end_of_word_suffix") or ""
        self.n = n = max(vocab.values()) + 1
        self.vocab = vocab
        self.made = np.full(n, -1, np.int64)   # rank of the merge that makes a token; -1: a single symbol
        self.left = np.full(n, -1, np.int64)
        self.right = np.full(n, -1, np.int64)
        a = np.array([vocab[x] for x, _ in merges], np.int64)
        b = np.array([vocab[y] for _, y in merges], np.int64)
        made = np.array([vocab[x + y] for x, y in merges], np.int64)
        rank = np.arange(len(merges))
        self.made[made[::-1]], self.left[made[::-1]], self.right[made[::-1]] = rank[::-1], a[::-1], b[::-1]
        codes = a * n + b
        order = np.argsort(codes, kind="stable")
        self._codes, self._ranks = np.append(codes[order], NEVER), np.append(rank[order], NEVER)
        self._packed = np.append((rank[order] << 20) + made[order], NEVER)
        self.rank = dict(zip(codes.tolist(), ((rank << 20) + made).tolist()))  # rank and new token of each pair
        # tokens that merging their own text gives; others are never proposed
        whole = np.flatnonzero(self.made >= 0)
        ok = self.stable(self.left[whole], self.right[whole], 2 * self.made[whole])
        out = set(whole[~ok].tolist())
        self.tokens = {t: i for t, i in vocab.items() if i not in out}
        self.longest = max(len(t.removesuffix(self.end) if self.end else t) for t in vocab)
        self._pairs: dict[int, bool] = {}

    def stable(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int = 2 * NEVER) -> np.ndarray:
        """For pairs of tokens: does merging leave the border between them alone?

        Takes back the merges on both sides, latest first. At each moment the two tokens that touch
        the border are known, and so is the merge that used up one of them next (``limit``, doubled
        rank, odd on the right). A merge across the border with a lower rank would have come first;
        on equal ranks the one further left does.
        """
        ok = np.ones(len(a), bool)
        live, u, v = np.arange(len(a)), a, b
        limit = np.broadcast_to(limit, len(a))
        while live.size:
            at = u * self.n + v
            found = np.searchsorted(self._codes, at)
            across = np.where(self._codes[found] == at, 2 * self._ranks[found], 2 * NEVER)
            bad = across < limit
            ok[live[bad]] = False
            go = ~bad & ((self.made[u] >= 0) | (self.made[v] >= 0))
            live, u, v = live[go], u[go], v[go]
            on_right = self.made[v] >= self.made[u]
            limit = np.where(on_right, 2 * self.made[v] + 1, 2 * self.made[u])
            u, v = np.where(on_right, u, self.right[u]), np.where(on_right, self.left[v], v)
        return ok

    def symbols(self, word: str) -> list[int]:
        ids = [self.vocab[c] for c in word]
        if self.end:
            ids[-1] = self.vocab[word[-1] + self.end]
        return ids

    def merge(self, words: list[str]) -> list[bytes]:
        """Packed ids of ``words`` by merging, lowest rank first and from the left, all words at once."""
        out = {w: np.array(self._merge_long(self.symbols(w)), "<u4").tobytes() for w in words if len(w) > 60}
        short = [w for w in words if len(w) <= 60]
        if short:
            ids = np.array([i for w in short for i in self.symbols(w)], np.int64)
            sizes = np.array([len(w) for w in short])
            ranks = self._ranked(ids[:-1], ids[1:], NEVER)
            ranks = np.append(ranks, NEVER)
            ranks[np.cumsum(sizes) - 1] = NEVER
            while True:
                low = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
                if (low == NEVER).all():
                    break
                word = np.repeat(np.arange(len(sizes)), sizes)
                at = np.flatnonzero((ranks == low[word]) & (ranks < NEVER))
                at = at[np.append(True, word[at[1:]] != word[at[:-1]])]
                ids[at] = ranks[at] & IDS
                last = ranks[at + 1] == NEVER
                ends = last & ((at + 2 == len(ids)) | (word[np.minimum(at + 2, len(ids) - 1)] != word[at]))
                sizes[word[at]] -= 1
                keep = np.ones(len(ids), bool)
                keep[at + 1] = False
                ids, ranks, word, at = ids[keep], ranks[keep], word[keep], at - np.arange(len(at))
                ranks[at] = NEVER
                on = at[~ends]
                ranks[on] = self._ranked(ids[on], ids[on + 1], NEVER)
                on = at[(at > 0) & (word[at - 1] == word[at])]
                ranks[on - 1] = self._ranked(ids[on - 1], ids[on], NEVER)
            packed, end = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
            out |= {w: packed[i:j] for w, i, j in zip(short, [0, *end], end)}
        return [out[w] for w in words]

    def _ranked(self, a: np.ndarray, b: np.ndarray, none: int) -> np.ndarray:
        """Rank and new token of merging each pair, packed; ``none`` where no merge exists."""
        at = a * self.n + b
        found = np.searchsorted(self._codes, at)
        return np.where(self._codes[found] == at, self._packed[found], none)

    def _merge_long(self, ids: list[int]) -> list[int]:
        """One long word with a heap, in time n log n."""
        n, size, rank = self.n, len(ids), self.rank.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank(x * n + y, NEVER), i) for i, (x, y) in enumerate(zip(ids, ids[1:]))]
        heapq.heapify(heap)
        while heap and heap[0][0] < NEVER:
            best, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= size or rank(ids[i] * n + ids[j], NEVER) != best:
                continue
            ids[i], ids[j] = best & IDS, -1
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < size:
                    heapq.heappush(heap, (rank(ids[x] * n + ids[y], NEVER), x))
        return [i for i in ids if i >= 0]

    def pair_stable(self, a: int, b: int) -> bool:
        """:meth:`stable` for one pair, remembered."""
        key = a * self.n + b
        known = self._pairs.get(key)
        if known is None:
            if len(self._pairs) > 300_000:
                self._pairs.clear()
            known = self._pairs[key] = bool(self._one(a, b))
        return known

    def _one(self, u: int, v: int) -> bool:
        limit = 2 * (NEVER >> 20)
        while True:
            if 2 * (self.rank.get(u * self.n + v, NEVER) >> 20) < limit:
                return False
            mu, mv = self._made[u], self._made[v]
            if mv >= mu:
                if mv < 0:
                    return True
                limit, v = 2 * mv + 1, self._left[v]
            else:
                limit, u = 2 * mu, self._right[u]

    def __getattr__(self, name: str):
        """Plain lists of the arrays for :meth:`_one`, made on first use."""
        if name in ("_made", "_left", "_right"):
            setattr(self, name, getattr(self, name[1:]).tolist())
            return self.__dict__[name]
        raise AttributeError(name)
