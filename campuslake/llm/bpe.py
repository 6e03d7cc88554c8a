"""Byte-pair encoding and decoding of whole texts: speculate, verify, and merge only where that fails.

Each distinct word is first cut by greedy longest match. One vectorised test then checks every pair
of neighbouring tokens of all new words (:meth:`Merges.stable`); words whose pairs all hold are done,
and the others are merged exactly. Words recur, so their ids are kept in a table of bounded size.

Token ids travel as binary columns of little-endian unsigned 32-bit integers, half the size of an
Arrow list and ready for files. A null text has the ids of an empty one; an empty text has none.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from campuslake.llm.merges import Merges
from campuslake.llm.storage import add_columns

TABLE_BYTES = 80 << 20

# the printable characters that stand for the 256 bytes: those that print as they are, the others from U+0100 on
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: chr(b) for b in _PRINTED} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in set(_PRINTED))}

# the split pattern of byte-level BPE for pieces of Latin-1 without white space; any other piece goes to the library's splitter
_LATIN = re.compile("[!-~¡-¬®-ÿ]+")
_LETTER, _DIGIT = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾"
_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_DIGIT}]+| ?[^ {_LETTER}{_DIGIT}]+")


class Coder:
    """Encoder and decoder for a byte-level ``tokenizers`` file, given as its JSON text."""

    def __init__(self, spec: str, table_bytes: int = TABLE_BYTES):
        import ahocorasick
        from tokenizers import Tokenizer

        self.merges = Merges(spec)
        self.proposer = ahocorasick.Automaton()
        for token, i in self.merges.tokens.items():
            self.proposer.add_word(token, i)
        self.proposer.make_automaton()
        self.splitter = Tokenizer.from_str(spec).pre_tokenizer
        self.special = {t["content"]: t["id"] for t in json.loads(spec)["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.table: dict[str | tuple[str], bytes | None] = {}
        self.used, self.table_bytes = 0, table_bytes
        self.bytes_of = self._token_bytes()

    def _token_bytes(self) -> list[bytes]:
        byte = {c: b for b, c in BYTE_CHARS.items()}
        known = self.merges.vocab | self.special
        out = [b""] * (max(known.values()) + 1)
        for token, i in known.items():
            out[i] = token.encode() if i in self.special.values() or not all(c in byte for c in token) else bytes(byte[c] for c in token)
        return out

    # a single space between two other characters always begins a word, whatever surrounds it
    _space = re.compile(r"(?<=\S) (?=\S)")

    def _keys(self, text: str) -> list:
        """Pieces of ``text``: a string follows a space, a 1-tuple is a piece as it stands."""
        keys = text.split(" ")
        keys[0] = (keys[0],)
        return keys

    def _whole_keys(self, text: str) -> list[tuple[str]]:
        first, *rest = self._space.split(text)
        return [(first,), *((f" {x}",) for x in rest)]

    def _learn(self, keys: Iterable) -> None:
        """Put the ids of new pieces into the table."""
        words: dict = {}
        for key in keys:
            if isinstance(key, str):
                if not key or key[0].isspace() or key[-1].isspace():
                    self.table[key] = None  # white space meets white space: the text is cut another way
                    continue
                if key.isascii() and key.isalpha():
                    words[key] = ("Ġ" + key,)
                    continue
                if _LATIN.fullmatch(key):
                    words[key] = tuple(w if w.isascii() and w[0] != " " else w.encode().decode("latin-1").translate(BYTE_CHARS) for w in _WORDS.findall(f" {key}"))
                    continue
            words[key] = tuple(w for w, _ in self.splitter.pre_tokenize_str(f" {key}" if isinstance(key, str) else key[0]))
        ids = self.encode_words(set(chain.from_iterable(words.values())))
        for key, parts in words.items():
            self.table[key] = got = ids[parts[0]] if len(parts) == 1 else b"".join(map(ids.__getitem__, parts))
            self.used += 200 + len(got) + (len(key) if isinstance(key, str) else 60 + len(key[0]))

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct words: greedy proposals, one test of all pairs, exact merging of what fails."""
        words = list(words)
        found = np.array([x for hit in self.proposer.iter_long("\n".join(words)) for x in hit], np.int64).reshape(-1, 2)
        ids = found[:, 1]
        ends = np.searchsorted(found[:, 0], np.cumsum([len(w) + 1 for w in words]) - 2, side="right")
        inner = np.ones(max(0, len(ids) - 1), bool)
        inner[ends[:-1] - 1] = False
        at = np.flatnonzero(inner)
        codes, back = np.unique(ids[at] * self.merges.n + ids[at + 1], return_inverse=True)
        ok = self.merges.stable(codes // self.merges.n, codes % self.merges.n)[back]
        failed = [words[k] for k in np.unique(np.searchsorted(ends, at[~ok], side="right")).tolist()]
        packed, end = ids.astype("<u4").tobytes(), (4 * ends).tolist()
        return {w: packed[i:j] for w, i, j in zip(words, [0, *end], end)} | dict(zip(failed, self.merges.merge(failed)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text."""
        parts = [self.specials.split(t) if self.specials and any(s in t for s in self.special) else [t] for t in (t or "" for t in texts)]
        keys = {t: self._keys(t) for t in chain.from_iterable(parts) if t and t not in self.special}
        if self.used > self.table_bytes:
            self.table.clear()
            self.used = 0
        self._learn(set(chain.from_iterable(keys.values())).difference(self.table))
        return [b"".join(self._ids(p, keys) for p in part if p) for part in parts]

    def _ids(self, part: str, keys: dict[str, list]) -> bytes:
        if part in self.special:
            return np.array([self.special[part]], "<u4").tobytes()
        try:
            return b"".join(map(self.table.__getitem__, keys[part]))
        except TypeError:
            whole = self._whole_keys(part)
            self._learn(set(whole).difference(self.table))
            return b"".join(map(self.table.__getitem__, whole))

    def decode(self, ids: bytes | None) -> str:
        """Text of packed ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def coder(spec: str) -> Coder:
    return Coder(spec)


def read_tokenizer(path: str) -> str:
    """JSON text of a tokenizer file on the machine that starts the job; tasks get it with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of every whole ``text`` in the binary column ``ids``.

    ``tokenizer`` is the path of a byte-level BPE file. Strings of special tokens inside a text become
    those tokens; nothing is added around a text, cut or padded. One row out per row in, repeated rows
    included; a column already called ``ids`` is replaced.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def start():
        own = coder(spec.value)
        return lambda texts: {ids: own.encode(texts)}

    return add_columns(docs, text, f"`{ids}` binary", start)


def decode(docs: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of the packed ids in ``ids``; special tokens stay, null ids give an empty text."""
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def start():
        own = coder(spec.value)
        return lambda packed: {text: [own.decode(x) for x in packed]}

    return add_columns(docs, ids, f"`{text}` string", start)
