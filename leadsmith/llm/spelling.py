"""Spelling variants: words one edit apart, grouped under the frequent word they lead to.

Each shard's words are joined by delimiters and indexed by the ranks of their
suffixes (an FM-index). One edit leaves either the first or the second half of a
word as it is, so two searches find all neighbours: one matches the first half
exactly and goes on to the right with one edit, the other matches the second half
and goes on to the left. Each needs the index of one reading direction; the second
is the first over reversed words.

Words that share a half share its first three letters, which choose the shard. A
shard with more than SHARD_WORDS words is dealt into blocks, and each pair of
blocks is searched by a task of its own.

Null and empty texts have no words, and an empty table has no result. A word
without neighbours has form null and is its own root.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_library, store

#: Runs of Latin letters, and the letters that are lower-cased.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Halves of words this long have at least KEY letters.
MIN_LETTERS = 7
KEY = 3
SHARD_WORDS = 16384
QUERY_WORDS = 4096


class SuffixRanks:
    """FM-index of distinct words; ``extend`` appends a symbol to the strings of rank intervals.

    The text is indexed back to front, as backward search prepends symbols.
    Symbol 0 delimits words.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        ends = np.cumsum(lengths + 1)
        text = np.zeros(ends[-1], np.int64)
        word = np.repeat(np.arange(len(lengths)), lengths + 1)
        inside = np.ones(len(text), bool)
        inside[ends - 1] = False
        text[inside] = symbols
        text, word = text[::-1], word[::-1]  # now a delimiter comes before each reversed word
        self.size = len(text)
        rank, step = np.unique(text, return_inverse=True)[1], 1
        while rank.max() < self.size - 1:  # compare twice as many symbols each time
            rank = np.unique(rank * self.size + np.roll(rank, -step), return_inverse=True)[1]
            step *= 2
        start = np.argsort(rank)
        last = text[start - 1]
        places = np.argsort(last, kind="stable")
        self._places = last[places] * self.size + places
        self._last, self._n_symbols = last, int(last.max()) + 1
        self.word_at = word[start]

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = symbol * self.size
        return np.searchsorted(self._places, at + low), np.searchsorted(self._places, at + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, symbol): the letters that may follow each interval's strings.

        Narrow intervals list theirs; wide ones are given all, so none costs more than the alphabet.
        """
        width = high - low
        narrow, wide = (np.flatnonzero(x) for x in (width <= self._n_symbols, width > self._n_symbols))
        width = width[narrow]
        place = np.arange(width.sum()) + np.repeat(low[narrow] - np.cumsum(width) + width, width)
        listed = np.unique(np.repeat(narrow, width) * self._n_symbols + self._last[place])
        every = (wide[:, None] * self._n_symbols + np.arange(self._n_symbols)).ravel()
        interval, symbol = np.divmod(np.concatenate([listed, every]), self._n_symbols)
        return interval[symbol > 0], symbol[symbol > 0]


def _joined(*parts: tuple) -> list[np.ndarray]:
    return [np.concatenate(columns) for columns in zip(*parts, strict=True)]


def _search(index: SuffixRanks, symbols: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
    """(searching words, words found) with one edit behind the exact first half, by symbols read."""
    starts = np.cumsum(lengths) - lengths
    exact = np.arange(len(lengths))
    low, high = index.extend(np.zeros_like(exact), np.full_like(exact, index.size), np.zeros_like(exact))
    edited = [np.empty(0, np.int64)] * 3  # word, low, high: strings one edit from the first i symbols

    def read(words: np.ndarray, i: int) -> np.ndarray:
        """The words' symbols at i; behind their ends, the delimiter."""
        ended = lengths[words] <= i
        return np.where(ended, 0, symbols[np.where(ended, 0, starts[words] + i)])

    for i in range(int(lengths.max()) + 1):
        open_, open_low, open_high = (x[2 * (i + 1) > lengths[exact]] for x in (exact, low, high))
        at, symbol = index.branches(open_low, open_high)
        other = symbol != read(open_[at], i)
        at, symbol = at[other], symbol[other]
        word, (more_low, more_high) = open_[at], index.extend(open_low[at], open_high[at], symbol)
        # A letter more than the word has, then its own. (One equal to its own may as well come after it.)
        edited = _joined(edited, (word, more_low, more_high))
        edited[1:] = index.extend(*edited[1:], read(edited[0], i))
        edited = [x[edited[1] < edited[2]] for x in edited]
        done = lengths[edited[0]] == i
        yield edited[0][done], index.word_at[edited[1][done]]
        # Another letter in place of the word's own, and none. (Of equal letters in a row, the last is left out.)
        other = lengths[word] > i
        left_out = read(open_, i) != read(open_, i + 1)
        edited = _joined(
            [x[~done] for x in edited],
            (word[other], more_low[other], more_high[other]),
            (open_[left_out], open_low[left_out], open_high[left_out]),
        )
        low, high = index.extend(low, high, read(exact, i))
        going = (low < high) & (lengths[exact] > i)
        exact, low, high = exact[going], low[going], high[going]


def near_words(words: list[str], searching: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in searching, in words) of pairs one edit apart whose edit is behind the searching word's first half.

    ``words`` are distinct and none is empty.
    """
    codes = np.frombuffer("".join(words + searching).encode("utf-32-le"), "<u4")
    symbols = np.unique(codes, return_inverse=True)[1] + 1
    lengths = np.array([len(w) for w in words + searching])
    members, split = len(words), int(lengths[: len(words)].sum())
    index = SuffixRanks(symbols[:split], lengths[:members])
    symbols, lengths = symbols[split:], lengths[members:]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    pairs = [np.empty(0, np.int64)]
    for first in range(0, len(lengths), QUERY_WORDS):
        some = lengths[first : first + QUERY_WORDS]
        part = symbols[ends[first] : ends[first + len(some)]]
        pairs += [(who + first) * members + found for who, found in _search(index, part, some)]
    return np.divmod(np.unique(np.concatenate(pairs)), members)


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = 2) -> DataFrame:
    """(word, n) of the words that occur often enough, over all texts."""
    words = F.regexp_extract_all(F.translate(F.col(text_col), UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    words = docs.select(F.explode(words).alias("word")).filter(F.char_length("word") >= min_letters)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def near_pairs(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(word, near): every two words one edit apart, in both orders. ``words`` has distinct words of 7 letters or more."""
    spark = words.sparkSession
    ship_library(spark)
    n_shards = -(-words.count() // shard_words) or 1
    sides = F.array(
        F.struct(F.lit(False).alias("reversed"), F.col("word").alias("text")),
        F.struct(F.lit(True).alias("reversed"), F.reverse("word").alias("text")),
    )
    rows = words.select(F.inline(sides)).withColumn("shard", F.expr(f"pmod(xxhash64(left(text, {KEY})), {n_shards})"))
    sizes = rows.groupBy("reversed", "shard").agg(F.ceil(F.count(F.lit(1)) / shard_words).cast("int").alias("blocks"))
    dealt = rows.join(sizes, ["reversed", "shard"]).withColumn("own", F.expr("cast(pmod(xxhash64(text), blocks) as int)"))
    # Blocks i <= j meet in task (i, j): i is indexed, j searches it.
    met = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "reversed",
        "shard",
        F.least("own", "other").alias("indexed"),
        F.greatest("own", "other").alias("searching"),
        (F.col("own") > F.col("other")).alias("searches"),
        "text",
    )

    def search(group: pa.Table) -> pa.Table:
        texts, searches = group["text"].to_pylist(), group["searches"].to_pylist()
        members = [t for t, s in zip(texts, searches, strict=True) if not s]
        asking = [t for t, s in zip(texts, searches, strict=True) if s] or members
        who, found = near_words(members, asking) if members else ([], [])
        columns = [pa.array(side).take(pa.array(at, pa.int64())) for side, at in ((asking, who), (members, found))]
        flags = pa.repeat(group["reversed"][0], len(who))
        return pa.table([flags, *(c.cast(pa.string()) for c in columns)], names=["reversed", "word", "near"])

    # Searching takes long for few bytes, so adaptive execution, which goes by bytes, isn't to join these tasks.
    keys = ["reversed", "shard", "indexed", "searching"]
    pairs = met.repartition(2 * n_shards, *keys).groupBy(*keys).applyInArrow(search, "reversed boolean, word string, near string")
    word, near = (F.when(F.col("reversed"), F.reverse(c)).otherwise(F.col(c)) for c in ("word", "near"))
    pairs = pairs.select(F.least(word, near).alias("word"), F.greatest(word, near).alias("near")).distinct()
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return pairs.select(F.inline(both))


def variants(
    docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = 2, times: int = 10
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word.

    ``form`` is the most frequent word one edit away, if it occurs at least
    ``times`` (over 1) as often; ties go to the first in code-point order.
    ``root`` is where forms lead in the end.
    """
    if min_letters < 2 * KEY + 1 or times < 2:
        raise ValueError(f"words need {2 * KEY + 1} letters or more, and forms at least twice the occurrences")
    words = store(word_counts(docs, text_col, min_letters, min_count), "words")
    near = near_pairs(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarer"), "near")).alias("best")
    )
    leads = -F.col("best.rarer") >= times * F.col("n")
    found = words.join(best, "word", "left").select(
        "word",
        F.when(leads, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.rarer")).alias("form_n"),
    )
    found = store(found, "word-forms")
    # Each form occurs several times as often, so chains are short; following them doubles the steps each time.
    most = found.agg(F.max("n")).first()[0] or 1
    steps = found.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(math.log(most, times) + 1))):
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = store(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    rows = found.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return rows.select("word", "form", "root", "n", "n_near", "form_n")
