"""Exact token counts at every prefix of a text, by dynamic programming over each word's prefixes.

For every prefix of a word one token can end it: the one that leaves a border merging never crosses
with the last token of the prefix before it. So the count at each prefix follows from a shorter one,
and a whole table costs no more than one pass. Tokenizers with word ends close every prefix with the
word-end form of its last symbol, as if the text stopped there.

The table of a text is a binary column with one little-endian 16-bit step per code point: the running
sum of the steps is the token count of the text cut there. Counts, cuts at a token budget and checks
against a limit then need no tokenizer. Positions refer to :func:`Counter.normal`, the text as the
tokenizer normalises it (lower case, composed letters).
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from campuslake.llm.bpe import BYTE_CHARS, read_tokenizer
from campuslake.llm.merges import Merges
from campuslake.llm.storage import add_columns

TABLE_BYTES = 80 << 20
LONG_WORD = 200
PAIRS = 1_048_573  # remembered token pairs

# the tokenizer's word pattern for pieces of Latin-1 without white space; any other piece goes to the library's splitter
_LATIN = re.compile("[!-~¡-¬®-ÿ]+")
_LETTER, _DIGIT = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾"
_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_DIGIT}]|[^ {_LETTER}{_DIGIT}]+")
SPACE, APOSTROPHE = b" '"


class Counter:
    """Prefix counts for a ``tokenizers`` BPE file that drops white space, given as its JSON text.

    Steps of pieces between blanks are remembered in two generations of at most about ``table_bytes``
    each, so frequent pieces outlive rare ones.
    """

    def __init__(self, spec: str, table_bytes: int = TABLE_BYTES):
        from tokenizers import Tokenizer

        whole = Tokenizer.from_str(spec)
        self.merges, self.normalizer, self.splitter = Merges(spec), whole.normalizer, whole.pre_tokenizer
        special = sorted((t.content for t in whole.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.specials = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.special = set(special)
        self._index_tokens()
        self.pairs = np.full(PAIRS, -1)
        self.steps: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.used, self.table_bytes = 0, table_bytes

    def _index_tokens(self) -> None:
        """A prefix tree of the tokens' bytes: node 1 is the root, node 0 stands for no token."""
        symbol = {ord(c): b for b, c in BYTE_CHARS.items()}
        nodes, ids = {b"": 1}, []
        for token, i in self.merges.tokens.items():
            inner = token.removesuffix(self.merges.end) if self.merges.end else token
            if not set(inner) <= self.merges.vocab.keys():
                continue  # special tokens
            shown = inner.translate(symbol).encode("latin-1")
            for n in range(1, len(shown) + 1):
                nodes.setdefault(shown[:n], len(nodes) + 1)
            ids.append((nodes[shown], inner != token, i))
        self.next = np.zeros((len(nodes) + 1) * 256, np.int32)
        for prefix, node in nodes.items():
            if prefix:
                self.next[nodes[prefix[:-1]] * 256 + prefix[-1]] = node
        self.next[SPACE::256] = 0  # ends every word
        self.token = np.full((2, len(nodes) + 1), -1)  # inside a word and at its end
        for node, closing, i in ids:
            self.token[int(closing), node] = i

    def normal(self, text: str) -> str:
        """The text whose prefixes are counted."""
        parts = self.specials.split(text) if self.specials else [text]
        return "".join(p if p in self.special else " ".join(map(self.normalizer.normalize_str, self._pieces(p))) for p in parts)

    def word_prefixes(self, word: str) -> list[int]:
        """Token count of each prefix of ``word``, a run of byte symbols, each closed as a word; for long words."""
        get, stable, end, longest = self.merges.tokens.get, self.merges.pair_stable, self.merges.end, self.merges.longest
        last, count, closed = [-1], [0], []
        for i in range(1, len(word) + 1):
            inner = None
            done = None if end else 0
            for j in range(max(0, i - longest), i):
                part = word[j:i]
                if inner is None and (t := get(part)) is not None and (not j or stable(last[j], t)):
                    inner = t, count[j] + 1
                if done is None and (t := get(part + end)) is not None and (not j or stable(last[j], t)):
                    done = count[j] + 1
                if inner and done is not None:
                    break
            last.append(inner[0])
            count.append(inner[1])
            closed.append(done if end else inner[1])
        return closed

    def prefix_steps(self, words: list[str]) -> np.ndarray:
        """Steps between the prefix counts of many words at once, one for each character, in order.

        Prefix ``i`` of a word that starts at byte ``s`` has index ``s + i``; a blank follows each word.
        """
        if not words:
            return np.zeros(0, "<i2")
        data = np.frombuffer((" ".join(words) + " ").encode(), np.uint8)
        stops = np.flatnonzero(data == SPACE)
        starts = np.append(0, stops[:-1] + 1)
        sizes = stops - starts
        begin, at, node = self._candidates(data, np.flatnonzero(np.repeat(sizes <= LONG_WORD, sizes + 1)))
        last, count = np.full(len(data), -1), np.zeros(len(data), np.int64)
        token = self.token[0][node]
        position = (begin - np.repeat(starts, sizes + 1)[begin]).astype(np.uint8)
        order = np.argsort(position, kind="stable")
        order = order[token[order] >= 0]
        ends = np.cumsum(np.bincount(position[order])).tolist() if order.size else []
        b, e, t = begin[order], at[order], token[order]
        for i, j in zip([0, *ends], ends):
            ok = self._fits(last[b[i:j]], t[i:j])
            to = e[i:j][ok]
            last[to], count[to] = t[i:j][ok], count[b[i:j][ok]] + 1
        closed = count
        if self.merges.end:
            closed, token = np.zeros_like(count), self.token[1][node]
            some = np.flatnonzero(token >= 0)
            some = some[self._fits(last[begin[some]], token[some])]
            closed[at[some]] = count[begin[some]] + 1
        for k in np.flatnonzero(sizes > LONG_WORD).tolist():
            closed[starts[k] + 1:stops[k] + 1] = self.word_prefixes(words[k].encode().decode("latin-1").translate(BYTE_CHARS))
        # a contraction of three characters cut short is an apostrophe and a letter
        short = starts[(sizes == 3) & (data[starts] == APOSTROPHE)]
        closed[short[(data[short + 1] >= ord("a")) & (data[short + 1] <= ord("z"))] + 2] = 2
        borders = np.flatnonzero(data & 0xC0 != 0x80)
        return np.diff(closed[borders])[data[borders[:-1]] != SPACE].astype("<i2")

    def _candidates(self, data: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and tree node of every token that starts at ``begin``, all starts a byte further at a time."""
        at, node, found = begin, np.ones(len(begin), np.int64), []
        while True:
            node = self.next[node * 256 + data[at]]
            on = np.flatnonzero(node)
            begin, at, node = begin[on], at[on] + 1, node[on].astype(np.int64)
            found.append((begin, at, node))
            if not on.size:
                return tuple(map(np.concatenate, zip(*found)))

    def _fits(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each token may follow the one before it; -1 stands for a word's start."""
        pairs = before * self.merges.n + token
        held = self.pairs[pairs % PAIRS]
        known, first = held >> 1 == pairs, before < 0
        ok = first | known & (held & 1 == 1)
        new = np.flatnonzero(~(known | first))
        if new.size:
            fresh, back = np.unique(pairs[new], return_inverse=True)
            stable = self.merges.stable(fresh // self.merges.n, fresh % self.merges.n)
            self.pairs[fresh % PAIRS] = 2 * fresh + stable
            ok[new] = stable[back]
        return ok

    def _learn(self, pieces: Iterable[str]) -> None:
        """Remember the steps of new pieces."""
        plain, other = [], []
        for p in pieces:
            (plain if _LATIN.fullmatch(p) else other).append(p)
        words, sizes = _WORDS.findall(" ".join(plain).lower()), list(map(len, plain))
        texts = list(map(self.normalizer.normalize_str, other))
        for text in texts:
            words += [text[i:j] for _, (i, j) in self.splitter.pre_tokenize_str(text)]
            sizes.append(len(text) - text.count(" "))
        packed, ends = self.prefix_steps(words).tobytes(), (2 * np.cumsum(sizes, dtype=np.int64)).tolist()
        new = dict(zip(chain(plain, other), map(packed.__getitem__, map(slice, [0, *ends], ends))))
        for piece, text in zip(other, texts):
            if " " in text:  # other white space within the piece
                steps = np.zeros(len(text), "<i2")
                steps[[c != " " for c in text]] = np.frombuffer(new[piece], "<i2")
                new[piece] = steps.tobytes()
        self.steps |= new
        self.used += 200 * len(new) + 2 * len(packed)

    @staticmethod
    def _pieces(text: str) -> list[str]:
        """What lies between blanks, in lower case if the text is Latin-1, where that keeps every position."""
        text = text.replace("\n", " ")
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text.split(" ")
        return text.lower().split(" ")

    def count(self, texts: list[str | None]) -> tuple[list[bytes], list[int]]:
        """Step tables and totals of texts."""
        parts = [self.specials.split(t) if self.specials and any(s in t for s in self.special) else [t] for t in (t or "" for t in texts)]
        pieces = [[p if p in self.special else self._pieces(p) for p in part if p] for part in parts]
        if self.used > self.table_bytes:
            self.older, self.steps, self.used = self.steps, {}, 0
        new = set(chain.from_iterable(p for part in pieces for p in part if isinstance(p, list))).difference(self.steps)
        again = new & self.older.keys()
        self.steps.update((p, self.older[p]) for p in again)
        self.used += 250 * len(again)
        self._learn(new - again)
        # a special token counts once it is complete; cut short it is counted like its last full part
        steps = [b"".join(b"\0\0".join(map(self.steps.__getitem__, p)) if isinstance(p, list)
                          else bytes(2 * len(p) - 2) + b"\1\0" for p in part) for part in pieces]
        return steps, [int(np.frombuffer(s, "<i2").sum(dtype=np.int64)) for s in steps]


def tokens_at(steps: bytes, length: int) -> int:
    """Token count of the first ``length`` code points."""
    return int(np.frombuffer(steps, "<i2")[:length].sum(dtype=np.int64))


def longest_within(steps: bytes, budget: int) -> int:
    """Length of the longest prefix with at most ``budget`` tokens."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, "<i2"), dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if fits.size else 0


@lru_cache(maxsize=2)
def counter(spec: str) -> Counter:
    return Counter(spec)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", total: str = "n_tokens",
                 steps: str = "token_steps") -> DataFrame:
    """``docs`` with the token count of every whole ``text`` and the table of counts at its prefixes.

    Null and empty texts have no tokens and an empty table. One row out per row in, repeated rows
    included; columns already called ``total`` or ``steps`` are replaced.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def start():
        own = counter(spec.value)

        def work(texts):
            tables, totals = own.count(texts)
            return {steps: tables, total: totals}

        return work

    return add_columns(docs, text, f"`{steps}` binary, `{total}` bigint", start)
