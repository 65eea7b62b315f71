"""Fast, exact token ids of whole texts with the installed tokenizer libraries.

A pre-tokenizer cuts a text into words before any merge, so the ids of a text
are the ids of its words in order. The encoders here look words up in a table
that each Python worker keeps between batches and ask the library only for words it
has not met. Whenever a text holds something the cut rule does not cover (runs
of white space, for one), or a tokenizer cuts in another way, the library gets
the whole text. The ids are those of the library either way. A task gives the
tables' memory back at its end, since its worker goes on to other steps.

Nothing here depends on Spark; the functions run inside Arrow batches.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from weakref import WeakValueDictionary

import pyarrow as pa

ID_BYTES = 4  # ids travel as little-endian unsigned 32-bit integers

# Words kept per worker; about 150 bytes each.
MAX_WORDS = 600_000

# Marks that may close a word. An apostrophe may begin a suffix such as 's, so it is none of them.
CLOSING_MARKS = string.punctuation.replace("'", "")
# Letters up to U+00FF have one lower case letter each and do not combine with their neighbours.
PLAIN_LETTERS = [c for c in range(256) if chr(c).isalpha()]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_tables: WeakValueDictionary = WeakValueDictionary()  # the word tables of this worker


class WordTable(dict):
    """Results by word, made on first use. Of a full table the words used lately stay, at most ``most`` in all."""

    def __init__(self, make: Callable[[str], object], most: int = MAX_WORDS):
        self.make, self.most, self.older = make, most, {}
        _tables[id(self)] = self

    def __missing__(self, word: str):
        made = self[word] = self.older[word] if word in self.older else self.make(word)
        return made

    def of(self, words: list[str]) -> Iterator:
        """The results of a list of words."""
        if len(self) > self.most // 2:
            self.older = dict(self)
            self.clear()
        return map(self.__getitem__, words)


def release_words() -> None:
    """Empty the word tables of this worker and free its unused Arrow memory."""
    for table in list(_tables.values()):
        table.clear()
        table.older = {}
    pa.default_memory_pool().release_unused()


def words_released(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The batch function ``run``, which releases the words at its end."""
    def whole(source: Iterator) -> Iterator:
        try:
            yield from run(source)
        finally:
            release_words()

    return whole


def spaced_words(text: str) -> list[str] | None:
    """Words with the space or line end before them, or None if other white space or runs of it occur."""
    if text[0] == "\n" or text[-1] in " \n" or any(run in text for run in ("  ", "\n\n", " \n", "\n ")):
        return None
    led = text[0] == " "
    words = text[led:].replace("\n", " \n").split(" ")
    if len(text.split()) != len(words):
        return None
    words[1 - led:] = [w if w[0] == "\n" else " " + w for w in words[1 - led:]]
    return words


def without_marks(word: str) -> str:
    """A word without the marks that close it after a letter, which are always cut off before merging."""
    letters = word.rstrip(CLOSING_MARKS)
    return letters if letters[-1:].lower().isalpha() else word


class JsonTokenizer:
    """Ids of a ``tokenizers`` JSON file, without added special tokens, as bytes per text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
        with open(path, encoding="utf-8") as f:
            kinds = json.load(f)
        steps = kinds["pre_tokenizer"] or {}
        steps = steps.get("pretokenizers", [steps])
        first = steps[0] if steps else {}
        # A word keeps the space before it ...
        self.keeps_space = (kinds["normalizer"] is None and first.get("type") == "ByteLevel"
                            and first.get("use_regex") and not first.get("add_prefix_space"))
        # ... or white space only separates words.
        self.drops_space = (first.get("type") == "Split" and first.get("behavior") == "Removed"
                            and first.get("invert") is True and "\\s\\p{L}" in first["pattern"].get("Regex", ""))
        # The characters that stand for bytes in the vocabulary, in the library's own mapping.
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in [32, *PLAIN_LETTERS]}
        self.words = WordTable(self._word)

    def _library(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word; one of letters only is a single piece for the library's merges."""
        letters = word[1:] if self.keeps_space and word[:1] == " " else word
        if not letters.isalpha():
            bare = without_marks(word)
            return self._library(word) if bare == word else self.words[bare] + self.words[word[len(bare):]]
        if not letters.isascii() and max(letters) > "\xff":
            return self._library(word)
        piece = (word if self.keeps_space else word.lower()).translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text (None: empty) as little-endian unsigned 32-bit integers."""
        out = []
        for text in texts:
            words = [] if not text else text.replace("\n", " ").split(" ") if self.drops_space else (
                spaced_words(text) if self.keeps_space else None)
            out.append(self._library(text) if words is None else b"".join(self.words.of(words)))
        return out


class PieceTokenizer:
    """Ids of a sentencepiece model for whole texts, without begin and end tokens, as bytes per text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor(model_file=path)
        # Spaces become "▁". If no piece holds one after another character,
        # no merge crosses the start of a word and words can be encoded alone.
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.by_word = not any("▁" in n.lstrip("▁") for n in names)
        self.words = WordTable(self._library)
        self.lengths = WordTable(lambda word: len(self.pieces.encode(word)))

    def _library(self, text: str) -> bytes:
        return array("I", self.pieces.encode(text)).tobytes()

    def _words(self, text: str | None) -> list[str] | None:
        """The words of a text, or None if it must be encoded whole."""
        words = text.split(" ") if text and self.by_word and "▁" not in text else [""]
        return None if "" in words else words

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text (None: empty) as little-endian unsigned 32-bit integers."""
        return [self._library(text or "") if (words := self._words(text)) is None else b"".join(self.words.of(words))
                for text in texts]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text (None: empty)."""
        return [len(self.pieces.encode(text or "")) if (words := self._words(text)) is None else sum(self.lengths.of(words))
                for text in texts]


@lru_cache(maxsize=4)
def json_tokenizer(path: str) -> JsonTokenizer:
    """One tokenizer and word table per Python worker and file."""
    return JsonTokenizer(path)


@lru_cache(maxsize=4)
def piece_tokenizer(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)
