"""Compact blocks of token ids: patched frame of reference.

A file holds the ids of many documents in a row, cut into blocks of 256. A
block subtracts its smallest id and packs the rest at the number of bits that a
chosen share of its ids needs. The few larger ones keep their low bits in place
and their high bits in an exception list. An index of block starts lets a
reader unpack any range without touching what comes before it.

Layout, little-endian: header; per document its key, a null flag and its number
of ids; per block its start, smallest id, width and number of exceptions; the
packed blocks, each followed by the places and high bits of its exceptions.
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"PFR1"
HEADER = struct.Struct("<4sIQQQ")  # magic, bits' share in thousandths, documents, ids, blocks
BLOCK = 256
GROUP = 1024  # blocks packed or unpacked at once, which bounds the memory of their bits


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits needed for each value (0 for 0)."""
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def pack(ids: np.ndarray, lengths: np.ndarray, keys: np.ndarray, nulls: np.ndarray, share: float = 0.9) -> bytes:
    """A file of the ids of documents with the given numbers of ids, keys and null flags."""
    n_blocks = -(-len(ids) // BLOCK)
    rows = np.full(n_blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    rows[:len(ids)] = ids
    rows = rows.reshape(n_blocks, BLOCK)
    low = rows.min(axis=1) if n_blocks else np.zeros(0, np.uint32)
    starts, widths, counts, body, at = [], [], [], [], 0
    for g in range(0, n_blocks, GROUP):
        rest = rows[g:g + GROUP] - low[g:g + GROUP, None]
        place = min(BLOCK - 1, int(share * BLOCK))
        width = _bits(np.partition(rest, place, axis=1)[:, place])
        over = rest >> width[:, None].astype(np.uint32)
        packed: list[bytes] = [b""] * len(rest)
        for w in np.unique(width[width > 0]):
            which = np.flatnonzero(width == w)
            bits = np.unpackbits(rest[which].astype("<u4").view("u1"), axis=1, bitorder="little").reshape(-1, 32)[:, :w]
            flat = np.packbits(bits.reshape(len(which), -1), axis=1, bitorder="little")
            for i, b in zip(which, flat):
                packed[i] = b.tobytes()
        for block, high in zip(packed, over):
            where = np.flatnonzero(high)
            block += where.astype("<u2").tobytes() + high[where].astype("<u4").tobytes()
            starts.append(at)
            counts.append(len(where))
            body.append(block)
            at += len(block)
        widths.append(width)
    return b"".join([
        HEADER.pack(MAGIC, round(share * 1000), len(lengths), len(ids), n_blocks),
        keys.astype("<i8").tobytes(), nulls.astype("u1").tobytes(), lengths.astype("<u4").tobytes(),
        np.array(starts, "<u8").tobytes(), low.astype("<u4").tobytes(),
        np.concatenate(widths).tobytes() if widths else b"", np.array(counts, "<u2").tobytes(), *body])


class PackedIds:
    """Reader of one file; ``ids(start, stop)`` unpacks only the blocks of that range."""

    def __init__(self, data: bytes):
        magic, _, docs, self.n_ids, blocks = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a file of packed token ids")
        self.data, self.at = data + bytes(8), HEADER.size
        # The eight bytes from each byte of the file on, as one number.
        self.eights = np.ndarray(len(data) + 1, "<u8", self.data, strides=(1,))
        self.keys = self._take("<i8", docs)
        self.nulls = self._take("u1", docs).astype(bool)
        self.lengths = self._take("<u4", docs).astype(np.int64)
        self.starts = self._take("<u8", blocks).astype(np.int64)
        self.low = self._take("<u4", blocks)
        self.widths = self._take("u1", blocks)
        self.counts = self._take("<u2", blocks)

    def _take(self, kind: str, n: int) -> np.ndarray:
        values = np.frombuffer(self.data, kind, n, self.at)
        self.at += values.nbytes
        return values

    def ids(self, start: int, stop: int) -> np.ndarray:
        first, last = start // BLOCK, -(-stop // BLOCK)
        out = np.zeros((max(0, last - first), BLOCK), np.uint32)
        for g in range(first, last, GROUP):
            width = self.widths[g:min(g + GROUP, last), None].astype(np.int64)
            bit = width * np.arange(BLOCK)
            # An id of up to 32 bits lies within the eight bytes from the one where it starts.
            held = self.eights[self.at + self.starts[g:g + len(width), None] + (bit >> 3)] >> (bit & 7).astype(np.uint64)
            out[g - first:g - first + len(width)] = held & ((1 << width) - 1).astype(np.uint64)
        for i in first + np.flatnonzero(self.counts[first:last]):
            n, at = int(self.counts[i]), self.at + int(self.starts[i]) + BLOCK * int(self.widths[i]) // 8
            where = np.frombuffer(self.data, "<u2", n, at)
            out[i - first, where] |= np.frombuffer(self.data, "<u4", n, at + 2 * n) << np.uint32(self.widths[i])
        out += self.low[first:last, None]
        return out.reshape(-1)[start - first * BLOCK:stop - first * BLOCK]
