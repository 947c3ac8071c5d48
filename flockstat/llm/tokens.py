"""Token ids of whole texts, with each distinct word encoded only once per worker.

Encoding a text with the tokenizers library costs far more than looking a word up,
and the tokenizers used here never join characters across a single space.  So texts
are cut at such spaces, the pieces are looked up in a memo and only new pieces go
through the library.  The ids are exactly those of the whole text.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

#: Words remembered per worker; when the memo is full it starts anew.
MEMO_WORDS = 1_500_000

#: White space to Python but not to the tokenizers' patterns.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
_PUNCTUATION = ".,;:!?#$%&*|"

#: How byte-level vocabularies write bytes: those that are no printable Latin-1 character move to U+0100 and up, in order.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(sorted(set(range(0x100)) - _PRINTABLE))}
_SPACE_LETTER = chr(_BYTE_LETTERS[0x20])

#: Letters below this are written alike by every Unicode version and have one-letter lower-case forms.
_LATIN_END = "\u0250"

_LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """The tokenizer's JSON, to be sent along with tasks: workers need no local file."""
    with open(path, encoding="utf-8") as handle:
        return handle.read()


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as ``bytes``."""

    def __init__(self, vocabulary: str, memo_words: int = MEMO_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        # Byte-level vocabularies keep a word's leading space; the others drop white space.
        self.keeps_spaces = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.memo_words = memo_words
        self.memo: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = self._cut_keeping_spaces if self.keeps_spaces else self._cut_at_spaces
        pieces = [cut(text) for text in texts]
        fresh = set().union(*pieces).difference(self.memo) if pieces else set()
        if len(self.memo) + len(fresh) > self.memo_words:
            self.memo = {}
            fresh = set().union(*pieces)
        self._remember(fresh)
        return [b"".join(map(self.memo.__getitem__, some)) for some in pieces]

    def _remember(self, words: set[str]) -> None:
        """Encode new words; punctuation after a letter is always a token of its own."""
        joined, parts = [], set()
        for word in words:
            stem = word.rstrip(_PUNCTUATION)
            if stem != word and stem[-1:].lower().isalpha():
                joined.append((word, stem, word[len(stem):]))
                parts.update(joined[-1][1:])
            else:
                parts.add(word)
        rest = []
        for word in parts.difference(self.memo):
            letters = word.removeprefix(" ") if self.keeps_spaces else word.lower()
            if letters.isalpha() and (letters.isascii() or max(letters) < _LATIN_END):  # one run of letters: only the model has work to do
                spelt = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_BYTE_LETTERS)
                if self.keeps_spaces and word[0] == " ":
                    spelt = _SPACE_LETTER + spelt
                self.memo[word] = array("I", [token.id for token in self.tokenizer.model.tokenize(spelt)]).tobytes()
            else:
                rest.append(word)
        for start in range(0, len(rest), 20_000):
            some = rest[start:start + 20_000]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.memo[word] = array("I", found.ids).tobytes()
        for word, stem, marks in joined:
            self.memo[word] = self.memo[stem] + self.memo[marks]

    @staticmethod
    def _cut_at_spaces(text: str) -> list[str]:
        return [text] if any(mark in text for mark in _SEPARATORS) else text.split()

    @staticmethod
    def _cut_keeping_spaces(text: str) -> list[str]:
        if not text.replace("\n", "").isprintable() or any(run in text for run in ("  ", " \n", "\n ", "\n\n")):
            return _LONE_SPACE.split(text)
        # Only single spaces and newlines between words: each goes with the word after it.
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordEncoder:
    """The worker's encoder for a vocabulary, kept between tasks."""
    return WordEncoder(vocabulary)
