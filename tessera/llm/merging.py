"""Merging sorted runs of byte strings without comparing a known prefix again."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

#: (string, length of the prefix that it shares with the string before it, what goes with it)
Entry = tuple[bytes, int, object]


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known to be equal."""
    end = min(len(a), len(b))
    while known < end:
        x, y = a[known : known + 64], b[known : known + 64]
        if x != y:
            size = min(len(x), len(y))
            differ = int.from_bytes(x[:size]) ^ int.from_bytes(y[:size])
            return known + size - (differ.bit_length() + 7) // 8
        known += len(x)
    return end


def front_coded(strings: Sequence[bytes]) -> tuple[list[int], bytes, list[int]]:
    """Sorted strings as shared prefix lengths, the joined rests, and the rests' lengths."""
    shared = [0] * len(strings)
    for i in range(1, len(strings)):
        shared[i] = shared_prefix(strings[i - 1], strings[i])
    rests = [s[n:] for s, n in zip(strings, shared)]
    return shared, b"".join(rests), [len(r) for r in rests]


def decoded(shared: Sequence[int], rests: bytes, lengths: Sequence[int], values: Sequence) -> Iterator[Entry]:
    """The entries of a front-coded run."""
    before, at = b"", 0
    for n, length, value in zip(shared, lengths, values):
        before = before[:n] + rests[at : at + length]
        at += length
        yield before, n, value


def merged(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """All entries in order, from a tree of losers.

    Every waiting string knows how much it shares with the last one given out.
    Of two, the one that shares more comes first, without a look at the
    strings; if both share the same, they are compared from there on, and the
    loser remembers what it shares with the winner.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads: list[Entry | None] = [next(r, None) for r in runs] + [None] * (size - len(runs))
    shares = [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        x, y = heads[a], heads[b]
        if y is None or x is None:
            return (a, b) if y is None else (b, a)
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        same = shared_prefix(x[0], y[0], shares[a])
        first, second = (a, b) if x[0][same : same + 1] <= y[0][same : same + 1] else (b, a)
        shares[second] = same
        return first, second

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while heads[best] is not None:
        string, _, value = heads[best]
        yield string, shares[best], value
        heads[best] = next(runs[best], None)
        shares[best] = heads[best][1] if heads[best] else 0
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
