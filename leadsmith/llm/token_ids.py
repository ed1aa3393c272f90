"""Token ids of whole texts, encoded word by word with a bounded cache.

A byte-pair tokenizer never merges across the boundary before a word, so the
ids of a text are the ids of its words in order. Most words of a corpus repeat:
each is encoded once and looked up afterwards, which is several times faster
than encoding texts one by one. Rare forms (runs of white space, special
tokens, marks outside Latin letters) go through the tokenizer as they are, so
the ids always equal those of ``Tokenizer.encode``.

Ids travel as little-endian unsigned 32-bit integers in one ``bytes`` value.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Encoding, Tokenizer, pre_tokenizers

ID = np.dtype("<u4")
CACHED_WORDS = 700_000
#: Latin letters, then marks that the tokenizers keep as one piece.
_WORD = re.compile(r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([!-&(-/:-@\[-`{-~]*)")
#: White space without the four ASCII separators, which str.split drops but tokenizers keep.
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
_UNKNOWN = b"?"
_WORDS_A_CALL = 50
_TEXTS_A_CALL = 40


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` as text; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def load_tokenizer(spec: str) -> Tokenizer:
    """The tokenizer of a JSON text, without truncation and padding."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_letters() -> dict[int, str]:
    """Byte value to the printable character that stands for it in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class WordIds(dict):
    """Word -> ids. The first CACHED_WORDS words stay; later ones are encoded once a batch.

    Subclasses say how a text splits into words and how new words are encoded.
    """

    def __init__(self):
        super().__init__()
        self.missed: list[str] = []

    def __missing__(self, word: str) -> bytes:
        self.missed.append(word)
        return _UNKNOWN

    def split(self, text: str) -> list[str]:
        # str.split also splits at the four ASCII separators.
        return list(filter(None, _SPACE.split(text))) if any(c in text for c in _SEPARATORS) else text.split()

    def encode(self, words: list[str]) -> list[bytes | None]:
        """Ids of different words; None where the word shows that its text must be read as a whole."""
        raise NotImplementedError

    def joined(self, ids: list[bytes]) -> bytes:
        return b"".join(ids)

    def irregular(self, text: str) -> bytes:
        raise NotImplementedError

    def texts(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null is an empty text."""
        looked, missed = [], []
        for text in texts:
            looked.append(list(map(self.__getitem__, self.split(text))) if text else None)
            missed.append(self.missed)
            self.missed = []
        words = list(dict.fromkeys(w for m in missed for w in m))
        new = dict(zip(words, self.encode(words), strict=True))
        out = []
        for text, ids, words in zip(texts, looked, missed, strict=True):
            if words:
                found = map(new.__getitem__, words)
                ids = [next(found) if x is _UNKNOWN else x for x in ids]
            if ids is None:
                out.append(b"")
            else:
                out.append(self.irregular(text) if words and None in ids else self.joined(ids))
        for word, ids in new.items():
            if len(self) >= CACHED_WORDS:
                break
            if ids is not None:
                self[word] = ids
        return out


class PlainWords(WordIds):
    """For tokenizers that lower-case a text and drop its white space."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.letters = byte_letters()
        self.pieces_only = Tokenizer(tokenizer.model)
        self.pieces_only.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.gap = self.letters[0]
        self.gap_id = self.pieces_only.encode(self.gap).ids[0]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    def mapped(self, text: str) -> str:
        return text.encode().decode("latin-1").translate(self.letters)

    def pieces(self, word: str) -> str | None:
        """The word's pieces in byte letters with spaces between; None if the pre-tokenizer must find them."""
        match = _WORD.fullmatch(word)
        return match and f"{self.mapped(match[1].lower())} {match[2]}"

    def other(self, word: str) -> bytes | None:
        return self.whole(word)

    def encodings(self, texts: list[str]) -> Iterator[Encoding]:
        """A few at a time, since the library's results are many times larger than the ids."""
        for i in range(0, len(texts), _TEXTS_A_CALL):
            yield from self.pieces_only.encode_batch_fast(texts[i : i + _TEXTS_A_CALL], add_special_tokens=False)

    def encode(self, words: list[str]) -> list[bytes | None]:
        """Simple words go to the model many at a time, with a gap piece after each."""
        found: list[bytes | None] = [None] * len(words)
        simple, pieces = [], []
        for i, word in enumerate(words):
            piece = self.pieces(word)
            if piece is None:
                found[i] = self.other(word)
            else:
                simple.append(i)
                pieces.append(piece)
        groups = [pieces[i : i + _WORDS_A_CALL] for i in range(0, len(pieces), _WORDS_A_CALL)]
        texts = [f" {self.gap} ".join(g) + f" {self.gap}" for g in groups]
        places = iter(simple)
        for encoding in self.encodings(texts):
            ids = np.array(encoding.ids, ID)
            data, start = ids.tobytes(), 0
            for end in np.flatnonzero(ids == self.gap_id).tolist():
                found[next(places)] = data[ID.itemsize * start : ID.itemsize * end]
                start = end + 1
        return found


class SpacedWords(PlainWords):
    """For tokenizers that join a word with the space before it.

    A word is what stands between single spaces, or a line feed and what
    follows it. A text is read as if a line feed stood before it.
    """

    def split(self, text: str) -> list[str]:
        return ("\n" + text).replace("\n", " \n")[1:].split(" ")

    def pieces(self, word: str) -> str | None:
        match = _WORD.fullmatch(word, word[:1] == "\n")
        if not match:
            return None
        head = f"{self.letters[10]} " if word[0] == "\n" else self.letters[32]
        return f"{head}{self.mapped(match[1])} {match[2]}"

    def other(self, word: str) -> bytes | None:
        body = word[word[:1] == "\n" :]
        if not body or body[0].isspace() or body[-1].isspace():
            return None
        return self.whole(word if word[0] == "\n" else " " + word)

    def joined(self, ids: list[bytes]) -> bytes:
        return b"".join(ids)[ID.itemsize :]

    def irregular(self, text: str) -> bytes:
        first, *rest = _INNER_SPACE.split(text)
        return self.whole(first) + b"".join([self.get(w) or self.whole(" " + w) for w in rest])


@lru_cache(maxsize=2)
def word_ids(spec: str, spaced: bool) -> WordIds:
    """The cache for a tokenizer's JSON text, kept by a Python worker over its tasks."""
    return (SpacedWords if spaced else PlainWords)(load_tokenizer(spec))
