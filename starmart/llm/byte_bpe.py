"""Byte-level BPE by longest matches and backtracking, in linear time.

Tokens are kept in an Aho-Corasick automaton over bytes mapped to Latin-1. A
piece of text is covered from the left with the longest token that fits beside
the one before it; where none fits, the last token is given up for a shorter
one. Two tokens fit when merging their bytes by rank would leave the border
between them alone. A row of tokens whose neighbours all fit is what the merges
themselves give, so the ids equal those of the usual merge loop.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starmart.llm.arrow_rows import with_columns
from starmart.llm.encoders import WordTable, spaced_words, without_marks

# Cuts a text into the pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 62
# Words, and pairs of neighbours, kept per worker; with their rows of ids about 250 bytes each.
MAX_KEPT = 600_000


class ByteBpe:
    """Encoder and decoder of a rank file with lines of a base64 token and its rank."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token.decode("latin-1"), token)
        self.automaton.make_automaton()
        self.fit, self.shorter = WordTable(self._fits), WordTable(self._shorter)
        self.borders: dict[bytes, tuple[list, list]] = {}
        self.words, self.by_word = WordTable(self._word, MAX_KEPT), pattern == SPLIT_PATTERN

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes the token; None for a byte or a token no merge makes."""
        parts, top = [token[i:i + 1] for i in range(len(token))], self.ranks[token]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= top:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _border(self, token: bytes) -> tuple[list, list]:
        """What stands at the token's left and right end while it is merged, each part with the rank that ends it."""
        if token not in self.borders:
            ends = []
            for side in (0, 1):
                part, until, steps = token, NEVER, []
                while True:
                    steps.append((part, until))
                    halves = self._halves(part)
                    if halves is None:
                        break
                    part, until = halves[side], self.ranks[part]
                ends.append(steps)
            self.borders[token] = (ends[0], ends[1])
        return self.borders[token]

    def _fits(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether merges can give the second token and none crosses its border with the first (empty: no border).

        A merge of the parts at the border happens if its rank comes before
        the merges that take either part away; of equal ranks the left one is first.
        """
        left, right = pair
        if len(right) > 1 and self._halves(right) is None:
            return False
        return not left or not any(
            (rank := self.ranks.get(a + b, NEVER)) < a_until and rank <= b_until and rank < NEVER
            for a, a_until in self._border(left)[1] for b, b_until in self._border(right)[0])

    def _shorter(self, token: bytes) -> bytes | None:
        """The longest other token that the token starts with."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _piece(self, piece: bytes) -> tuple[int, ...]:
        if piece in self.ranks:
            return (self.ranks[piece],)
        text = piece.decode("latin-1")
        row = [token for _, token in self.automaton.iter_long(text)]
        if not all(map(self.fit.__getitem__, zip([b"", *row], row))):
            row = self._backtrack(text)
        return tuple(map(self.ranks.__getitem__, row))

    def _backtrack(self, text: str) -> list[bytes]:
        """The one row of fitting tokens that makes up the text (Latin-1 for bytes)."""
        fit, shorter, longest = self.fit, self.shorter, self.automaton.iter_long
        dead: set[int] = set()  # places from which no way leads to the end
        row, at, token = [b""], 0, next(longest(text))[1]
        while True:
            while token and (at + len(token) in dead or not fit[row[-1], token]):
                token = shorter[token]
            if token:
                row.append(token)
                at += len(token)
                if at == len(text):
                    return row[1:]
                token = next(longest(text, at))[1]
            elif at:
                dead.add(at)
                given_up = row.pop()
                at -= len(given_up)
                token = shorter[given_up]
            else:
                raise ValueError("the rank file lacks single bytes")

    def _pieces(self, text: str) -> list[tuple[int, ...]]:
        return [self._piece(p.encode()) for p in self.pattern.findall(text)]

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of a word; with the pattern of this module words are never split together."""
        bare = without_marks(word)
        if bare != word:
            return self.words[bare] + self.words[word[len(bare):]]
        if word.lstrip(" ").isalpha():  # one piece
            return self._piece(word.encode())
        return tuple(chain.from_iterable(self._pieces(word)))

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Ids of each text (None: empty); strings of special tokens are ordinary text."""
        out = []
        for text in texts:
            if len(self.fit) > MAX_KEPT:
                self.fit.clear()
            words = [] if not text else spaced_words(text) if self.by_word else None
            out.append(list(chain.from_iterable(self._pieces(text) if words is None else self.words.of(words))))
        return out

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of a row of ids."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_bpe(path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """One encoder with its tables per Python worker and file."""
    return ByteBpe(path, pattern)


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", into: str = "ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The rows of ``docs`` with the text replaced by its ids, an array column ``into``.

    A null or empty text gives an empty array. Rows are independent: nulls,
    repeated rows and further columns pass through, and an empty table gives
    an empty result. A column already called ``into`` is replaced.
    """
    kept = docs.drop(into) if into != text else docs
    others = [c for c in kept.columns if c != text]
    made = T.StructType([T.StructField(into, T.ArrayType(T.IntegerType()))])
    schema = T.StructType([kept.schema[c] for c in others] + made.fields)
    return kept.select(text, *others).mapInArrow(
        with_columns(text, made, lambda t: [byte_bpe(ranks, pattern).encode(t)]), schema)


def decode_ids(rows: DataFrame, ranks: str, ids: str = "ids", into: str = "bytes",
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The rows with their ids replaced by the bytes they stand for; null ids give empty bytes."""
    others = [c for c in rows.columns if c not in (ids, into)]
    made = T.StructType([T.StructField(into, T.BinaryType())])
    schema = T.StructType([rows.schema[c] for c in others] + made.fields)
    return rows.select(ids, *others).mapInArrow(
        with_columns(ids, made, lambda v: [[byte_bpe(ranks, pattern).decode(x or []) for x in v]]), schema)
