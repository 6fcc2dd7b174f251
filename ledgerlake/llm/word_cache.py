"""Encode long texts word by word: each worker keeps the ids of the words it has met."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator

from tokenizers import Tokenizer

WORDS_KEPT = 1_000_000
CHARS_AT_ONCE = 4_000_000


def words_of(text: str) -> list[str]:
    """Cut at each space and before each line feed. The first word is marked with a leading NUL."""
    return ("\0" + text).replace("\n", " \n").split(" ")


def in_parts(texts: Iterable[str], chars: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """Group texts so that each group but one of a single long text has at most ``chars`` characters."""
    part: list[str] = []
    size = 0
    for text in texts:
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


class WordCache(dict):
    """Ids of texts as little-endian unsigned 32-bit integers, from the ids of their words.

    ``encode_word`` gives a word's bytes, or None for a word whose ids depend
    on its neighbours; a text with such a word goes whole to ``encode_text``.
    The cache is emptied when it holds ``WORDS_KEPT`` words.
    """

    def __init__(self, encode_word: Callable[[str], bytes | None], encode_text: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode_word, self.encode_text = encode_word, encode_text

    def __missing__(self, word: str) -> bytes | None:
        found = self[word] = self.encode_word(word)
        return found

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if len(self) > WORDS_KEPT:
            self.clear()
        if "\0" in text:
            return self.encode_text(text)
        try:
            return b"".join(map(self.__getitem__, words_of(text)))
        except TypeError:  # one of the words gave None
            return self.encode_text(text)


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TokenizerWords:
    """Words and texts through a byte-level BPE file of the tokenizers library, without special tokens.

    A word of letters is one unit for such a tokenizer, so it goes to the
    file's merge model directly.  ``spaced`` says that a word's unit begins
    with the space before it; otherwise white space is dropped and letters
    are put in composed lower case.
    """

    LETTERS = byte_letters()

    def __init__(self, path: str, spaced: bool) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model, self.spaced = self.tokenizer.model, spaced
        self.codes = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.letters: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def text(self, text: str) -> bytes:
        return b"".join([self.codes[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def unit(self, unit: str) -> bytes:
        """The ids of a unit of letters, which may begin with a space."""
        if unit in self.letters:
            return self.letters[unit]
        if unit.isascii():
            shown = unit.replace(" ", self.LETTERS[0x20]) if self.spaced else unit.lower()
        else:
            if not self.spaced:
                # A final sigma is lower-cased like any other.
                unit = unicodedata.normalize("NFC", unit).replace("Σ", "σ").lower()
            shown = unit.encode().decode("latin-1").translate(self.LETTERS)
        if len(self.letters) > WORDS_KEPT // 2:
            self.letters.clear()
        found = self.letters[unit] = b"".join([self.codes[t.id] for t in self.model.tokenize(shown)])
        return found

    def word(self, word: str) -> bytes | None:
        if word.isascii():  # most words are letters, with a full stop or a comma at most
            stem = word[:-1] if word.endswith((".", ",")) else word
            if stem.isalpha():
                ids = self.unit(" " + stem if self.spaced else stem)
                return ids if stem is word else ids + self.mark(word[-1])
        first, line = word[:1] == "\0", word[:1] == "\n"
        lead = " " if self.spaced and not first and not line else ""
        body = word[1:] if first or line else word
        if self.spaced and (not body and not first or body[-1:].isspace()):
            return None  # the cut lies inside a run of white space
        stem = body[:-1] if body[-1:] in (".", ",") else body
        if not stem.isalpha() or not stem.lower().isalpha():
            return self.text(body if first else lead + word)
        ids = self.unit(lead + stem)
        if line and self.spaced:
            ids = self.mark("\n") + ids
        return ids if stem == body else ids + self.mark(body[-1])

    def mark(self, char: str) -> bytes:
        if char not in self.marks:
            self.marks[char] = self.text(char)
        return self.marks[char]


def tokenizer_cache(path: str, spaced: bool) -> WordCache:
    source = TokenizerWords(path, spaced)
    return WordCache(source.word, source.text)
