"""Token operators against the tokenizers library and exact round trips."""

from __future__ import annotations

import hashlib
import random
import zlib
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadsmith.llm import bpe, packing, rans, token_files
from leadsmith.llm.token_ids import ID, load_tokenizer, tokenizer_json, word_ids

SPACED, WORDS, END = "byte_bpe_50k.json", "word_bpe_49k.json", 2
PARTS = [" ", "  ", "\n", "\t", "\xa0", "\x1d", "\x85", "a", "The", "'s", "don't", "é", "́", "Σ", "ΑΣ", "1", "23", ".", "?!", "漢", "😀"]
PARTS += ["<|endoftext|>", "<|startoftext|>", "İ", "ß", "aaaa", "_x"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    texts = ["", None, " ", "<|endoftext|>", "word " * 3000, "a" * 5000]
    texts += ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@lru_cache
def library(name):
    return load_tokenizer(tokenizer_json(name))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join) | st.text(max_size=20))
def test_word_by_word_ids_equal_the_library(text):
    for name, words in (
        (SPACED, word_ids(tokenizer_json(SPACED), True)),
        (WORDS, word_ids(tokenizer_json(WORDS), False)),
        (WORDS, bpe.merged_words(tokenizer_json(WORDS))),
    ):
        assert np.frombuffer(words.texts([text])[0], ID).tolist() == library(name).encode(text, add_special_tokens=False).ids


def test_token_digests(docs):
    got = {r.doc_id: r[1:] for r in bpe.token_digests(docs, tokenizer_json(WORDS)).collect()}
    for row in docs.collect():
        ids = library(WORDS).encode(row.text or "", add_special_tokens=False).ids
        decoded = library(WORDS).decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded)]
        assert got[row.doc_id] == (len(ids), *digests)


@pytest.mark.parametrize("size", [1, 2, 255, 5000, 700_000])
def test_rans_round_trip(size):
    symbols = np.minimum(np.random.default_rng(size).geometric(0.01, size) - 1, 900)
    freq = rans.scaled_counts(np.bincount(symbols, minlength=901))
    assert freq.sum() == 1 << rans.SCALE_BITS
    states, words = rans.encode(symbols, freq)
    assert (rans.decode(size, states, words, freq, rans.slots(freq)) == symbols).all()


def test_token_files(docs, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 4000)
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 1000)
    got = sorted(tuple(r) for r in token_files.round_trip(docs, tokenizer_json(SPACED), END).collect())
    start, expected = 0, []
    for row in sorted(docs.collect()):
        ids = np.array([*library(SPACED).encode(row.text or "", add_special_tokens=False).ids, END], ID)
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == expected
    assert token_files.round_trip(docs.filter("false"), tokenizer_json(SPACED), END).count() == 0


def test_packing_cuts_one_row_of_ids(docs):
    length = 100
    pieces = packing.pack(docs, tokenizer_json(WORDS), END, length)
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    at, texts = 0, {}
    for row in rows:  # no gap and no overlap
        assert row.sequence_id * length + row.offset == at and row.offset + row.length <= length
        at += row.length
        assert len(texts.get(row.id, b"")) == row.start * ID.itemsize
        texts[row.id] = texts.get(row.id, b"") + bytes(row.ids)
    for row in docs.collect():
        ids = [*library(WORDS).encode(row.text or "", add_special_tokens=False).ids, END]
        assert np.frombuffer(texts[row.doc_id], ID).tolist() == ids
    whole = packing.sequences(pieces, 0, length).collect()
    assert len(whole) == rows[-1].sequence_id + 1
    last = at % length or length
    sizes = {len(r.ids) // 4 for r in whole if r.sequence_id == rows[-1].sequence_id}
    assert sizes == {last if last & (last - 1) == 0 else length}
    assert packing.pack(docs.filter("false"), tokenizer_json(WORDS), END).count() == 0
