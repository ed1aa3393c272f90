"""Byte-pair encoding and decoding by batched merge rounds.

The symbols of many words lie in one flat array. A round finds the rank of each
neighbouring pair by binary search over the sorted pair keys, takes the lowest
rank of every word and merges all its places at once; words without a known
pair left drop out. A worker keeps the ids of frequent words, so the rounds run
on new words only.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import map_batches
from .token_ids import ID, WordIds, byte_letters, load_tokenizer

_LATIN = regex.compile(r"[\x21-\x7e\xa1-\xff]+")
NO_RANK = np.int64(1 << 40)


def merge_table(vocab: dict[str, int], merges: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted pair keys (left id, right id in one integer) with each pair's rank and merged id."""
    pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
    keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
    merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
    order = np.argsort(keys, kind="stable")
    return keys[order], order.astype(np.int64), merged[order]


def merge_rounds(symbols: np.ndarray, word: np.ndarray, keys, ranks, merged) -> tuple[np.ndarray, np.ndarray]:
    """Final symbols and their words, in word order.

    ``symbols`` are the first symbols of all words and ``word`` the word of
    each, ascending.
    """
    if not len(keys):
        return symbols, word

    def look_up(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of the pair that starts at each place."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        known = (keys[found] == pair) & (word[at] == word[after]) & (after > at)
        return np.where(known, ranks[found], NO_RANK), merged[found]

    done_symbols, done_words = [], []
    rank, into = look_up(np.arange(len(symbols)))
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        sizes = np.diff(np.r_[starts, len(symbols)])
        lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        live = lowest < NO_RANK
        if not live.all():
            done_symbols.append(symbols[~live])
            done_words.append(word[~live])
            symbols, word, rank, into, lowest = (x[live] for x in (symbols, word, rank, into, lowest))
            if not len(symbols):
                break
        at = np.flatnonzero(rank == lowest)
        if (np.diff(at) == 1).any():  # a run of one symbol: merge every other place, from the left
            first = np.r_[True, np.diff(at) != 1]
            run_start = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
        symbols[at] = into[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        at = at - np.arange(len(at))  # places after the merged partners have gone
        symbols, word, rank, into = symbols[keep], word[keep], rank[keep], into[keep]
        changed = np.concatenate([at, at[at > 0] - 1])
        rank[changed], into[changed] = look_up(changed)
    symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
    order = np.argsort(word, kind="stable")
    return symbols[order], word[order]


class MergedWords(WordIds):
    """Word ids by merge rounds, for lower-casing byte-level vocabularies with word-end symbols."""

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = load_tokenizer(spec)
        loaded = json.loads(spec)
        model, vocab = loaded["model"], loaded["model"]["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = next(p["pattern"]["Regex"] for p in loaded["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_pieces = regex.compile(pattern).findall
        letters = byte_letters()
        self.byte_of = {ord(letter): byte for byte, letter in letters.items()}
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        self.last = np.array([vocab[letters[b] + self.end] for b in range(256)], np.int64)
        self.table = merge_table(vocab, model["merges"])
        names = {i: t for t, i in (vocab | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.numbers = [str(i) for i in range(len(self.names))]

    def pieces(self, word: str) -> list[bytes]:
        """The word's normalised pieces; outside Latin-1 the tokenizer's own character classes decide."""
        if _LATIN.fullmatch(word):
            return [p.encode() for p in self.find_pieces(word.lower())]
        normal = self.tokenizer.normalizer.normalize_str(word)
        mapped = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        return [bytes(map(self.byte_of.__getitem__, map(ord, piece))) for piece, _ in mapped]

    def encode(self, words: list[str]) -> list[bytes | None]:
        pieces: list[bytes] = []
        owner: list[int] = []
        odd: dict[int, list[str]] = {}
        for i, word in enumerate(words):
            if "<|" in word and len(parts := self.split_special.split(word)) > 1:
                odd[i] = parts
                continue
            found = self.pieces(word)
            pieces += found
            owner += [i] * len(found)
        out = self.merge(pieces, owner, len(words))
        for i, parts in odd.items():
            plain = iter(self.encode(parts[::2]))
            out[i] = b"".join(
                self.special[p].to_bytes(ID.itemsize, "little") if k % 2 else next(plain) for k, p in enumerate(parts)
            )
        return out

    def merge(self, pieces: list[bytes], owner: list[int], n_words: int) -> list[bytes]:
        """Ids of each word from its pieces; a word may have none."""
        if not pieces:
            return [b""] * n_words
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self.inner[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        symbols, piece = merge_rounds(symbols, np.repeat(np.arange(len(pieces)), sizes), *self.table)
        counts = np.bincount(np.array(owner)[piece], minlength=n_words)
        flat, at = symbols.astype(ID).tobytes(), np.r_[0, np.cumsum(counts)] * ID.itemsize
        bounds = at.tolist()
        return [flat[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def id_text(self, ids: list[int]) -> str:
        return " ".join(map(self.numbers.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        """Token names joined by spaces, as a tokenizer without a decoder gives them."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def merged_words(spec: str) -> MergedWords:
    return MergedWords(spec)


def encode_texts(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): token ids of every whole text. Null and empty texts have no ids."""
    return map_batches(
        docs.select(F.col(id_col), F.col(text_col)),
        {id_col: docs.schema[id_col].dataType, "ids": "array<int>"},
        _encode, spec,
    )


def _encode(batch: pa.RecordBatch, spec: str) -> list:
    encoded = merged_words(spec).texts(batch.column(1).to_pylist())
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID.itemsize
    values = pa.array(np.frombuffer(b"".join(encoded), ID).astype(np.int32))
    return [batch.column(0), pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), values)]


def token_digests(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) of every whole text.

    ``ids_sha256`` covers the decimal ids joined by one space, and
    ``decoded_sha256`` the decoded text in UTF-8. Null and empty texts have no
    tokens and the digests of an empty text. Rows that repeat stay.
    """
    return map_batches(
        docs.select(F.col(id_col), F.col(text_col)),
        {
            id_col: docs.schema[id_col].dataType,
            "n_tokens": "bigint",
            "ids_sha256": "string",
            "decoded_sha256": "string",
        },
        _digests, spec,
    )


def _digests(batch: pa.RecordBatch, spec: str) -> list:
    words = merged_words(spec)
    counts, id_digests, text_digests = [], [], []
    for data in words.texts(batch.column(1).to_pylist()):
        ids = np.frombuffer(data, ID).tolist()
        counts.append(len(ids))
        id_digests.append(hashlib.sha256(words.id_text(ids).encode()).hexdigest())
        text_digests.append(hashlib.sha256(words.decode(ids).encode()).hexdigest())
    return [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests), pa.array(text_digests)]
