"""Sorted runs of suffixes, front-coded, and their merge with a loser tree.

A run stores each suffix as the number of bytes it shares with the one before
and the bytes that follow. The merge keeps those numbers: of two suffixes that
share different amounts with the last winner, the one that shares more comes
first, and only suffixes that share equally much are compared, from that byte on.
"""

from __future__ import annotations

from collections.abc import Iterator


def shared_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Number of leading bytes that are equal, given that the first ``start`` are."""
    low, high = start, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low if a[low] != b[low] else low + 1


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared bytes and rest of each suffix of a sorted list."""
    shared, last = [], b""
    for s in suffixes:
        shared.append(shared_prefix(last, s))
        last = s
    return shared, [s[n:] for s, n in zip(suffixes, shared)]


class _Run:
    """The next suffix of a run and what it shares with the last winner of the merge."""

    __slots__ = ("shared", "rests", "items", "at", "suffix", "common")

    def __init__(self, shared, rests, items):
        self.shared, self.rests, self.items, self.at, self.suffix = shared, rests, items, -1, b""
        self.step()

    def step(self) -> None:
        self.at += 1
        if self.at < len(self.rests):
            self.common = self.shared[self.at]
            self.suffix = self.suffix[:self.common] + self.rests[self.at]
        else:
            self.suffix = None


def _play(a: _Run | None, b: _Run | None) -> tuple[_Run | None, _Run | None]:
    """Winner (the smaller suffix) and loser; the loser then knows what it shares with the winner."""
    if a is None or a.suffix is None:
        return b, a
    if b is None or b.suffix is None:
        return a, b
    if a.common != b.common:
        return (a, b) if a.common > b.common else (b, a)
    n = shared_prefix(a.suffix, b.suffix, a.common)
    winner, loser = (a, b) if a.suffix[n:n + 1] <= b.suffix[n:n + 1] else (b, a)
    loser.common = n
    return winner, loser


def merge_runs(runs: list[tuple[list[int], list[bytes], list]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge runs of (shared, rests, items): the bytes shared with the suffix before, the suffix and its item."""
    players: list[_Run | None] = [_Run(*r) for r in runs]
    size = 1
    while size < len(players):
        size *= 2
    players += [None] * (size - len(players))
    place = {id(p): size + i for i, p in enumerate(players) if p}
    losers: list[_Run | None] = [None] * size
    level, base = players, size
    while len(level) > 1:
        base //= 2
        played = [_play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[base:2 * base] = [p[1] for p in played]
        level = [p[0] for p in played]
    winner = level[0] if level else None
    while winner is not None and winner.suffix is not None:
        yield winner.common, winner.suffix, winner.items[winner.at]
        node = place[id(winner)] // 2
        winner.step()
        while node:
            winner, losers[node] = _play(winner, losers[node])
            node //= 2
