"""Encoding and counting against the tokenizers library, on texts made up from awkward pieces."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from campuslake.llm import bpe, token_counts

BYTE, WORD = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
PIECES = ["a", "b", "the", "ing", "  ", " ", " ", "\n", "\t", "\r\n", "'s", "'re", "don't", "1", "23", "!", "...", "é", "é", "ß", "\xa0", "中", "文", "😀",
          "<|endoftext|>", "<|ENDOFTEXT|>", "\x1c", "\x85", "​", "aaaa", "====", "ำ", "﻿", "\x00", "THE", "İ", "Σ"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    made = ["".join(rng.choices(PIECES, k=rng.randint(0, 25))) for _ in range(3000)]
    return made + [None, "", " ", "a" * 3000, "ab" * 2000, "=" * 1500, "word " * 5000]


def test_ids_and_decoded_texts_equal_the_library(texts):
    coder, library = bpe.Coder(bpe.read_tokenizer(BYTE), table_bytes=20_000), Tokenizer.from_file(BYTE)
    for i in range(0, len(texts), 100):
        part = texts[i:i + 100]
        for text, ids in zip(part, coder.encode(part)):
            expected = library.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == expected, text
            assert coder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_broken_characters_decode_as_in_the_library():
    coder, library = bpe.Coder(bpe.read_tokenizer(BYTE)), Tokenizer.from_file(BYTE)
    rng = random.Random(2)
    for _ in range(200):
        ids = [rng.randrange(50257) for _ in range(20)]
        assert coder.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_counts_equal_the_library_at_every_prefix(texts):
    counter, library = token_counts.Counter(token_counts.read_tokenizer(WORD), table_bytes=20_000), Tokenizer.from_file(WORD)
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    steps, totals = counter.count(texts)
    assert totals == [count(t or "") for t in texts]
    for text, table in list(zip(texts, steps))[:300]:
        if text and "<|" not in text:
            normal = counter.normal(text)
            counts = [count(normal[:i]) for i in range(len(normal) + 1)]
            assert [token_counts.tokens_at(table, i) for i in range(len(normal) + 1)] == counts
            for budget in (0, 1, 5, 1000):
                assert token_counts.longest_within(table, budget) == max(i for i, n in enumerate(counts) if n <= budget)


def test_frames_keep_rows_and_replace_clashing_columns(spark):
    rows = [(1, "one two", "old"), (1, "one two", "old"), (2, None, "old"), (None, "", "old"), (3, "word " * 20000, "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    ids = bpe.encode(docs, BYTE)
    assert dict(ids.dtypes)["token_ids"] == "binary" and ids.count() == 5
    back = bpe.decode(ids, BYTE).collect()
    assert sorted(r.decoded for r in back) == sorted(t or "" for _, t, _ in rows)
    counts = token_counts.count_tokens(docs, WORD).collect()
    assert sorted(r.n_tokens for r in counts) == [0, 0, 2, 2, 20000]
    empty = docs.limit(0)
    assert bpe.encode(empty, BYTE).count() == token_counts.count_tokens(empty, WORD).count() == 0
