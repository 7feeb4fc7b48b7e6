"""Suffix arrays in numpy, for finding equal strings of one length among many short pieces of text."""

from __future__ import annotations

import functools

import numpy as np


def words_at(data: np.ndarray, order: str = ">") -> np.ndarray:
    """The eight bytes from each position on as one number (of that byte order), zeros past the end."""
    padded, out = np.concatenate([data, np.zeros(16, np.uint8)]), np.empty(len(data), np.uint64)
    for k in range(min(8, len(data))):
        part = out[k::8]
        part[:] = np.frombuffer(padded, f"{order}u8", len(part), k)
    return out


#: Positions that are walked one after another; longer pieces are walked from several places at once.
STRETCH = 1024


def suffix_array(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The positions of the text in the order of what follows them within their piece; equal ones in text
    order. ends: where the piece of each position stops.

    Larsson and Sadakane's refinement: positions are sorted by a short prefix, and then only groups
    that are still equal are sorted again, by the rank of what follows that prefix, which doubles it.
    """
    n, known = len(data), 7
    left = ends - np.arange(n)
    short = np.minimum(left, known).astype(np.uint64)
    # Seven bytes, none from beyond the piece, and how many they are.
    key = (words_at(data) >> np.uint64(8) * (np.uint64(8) - short) << np.uint64(8) * (np.uint64(8) - short)) | short
    order = np.argsort(key)
    first = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
    rank = np.empty(n, np.int64)
    starts = np.flatnonzero(first)
    rank[order] = np.repeat(starts, np.diff(starts, append=n))
    while len(place := np.flatnonzero(~(first & np.concatenate([first[1:], [True]])))):
        at = order[place]
        over = known >= left.max()  # what is equal now is equal to its end
        then = at + known
        follow = at if over else np.where(then < ends[at], rank[np.minimum(then, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + follow
        sort = np.argsort(key)
        at, key = at[sort], key[sort]
        order[place] = at
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first[place] = new
        starts = np.flatnonzero(new)
        rank[at] = np.repeat(place[starts], np.diff(starts, append=len(at)))
        known *= 2
    return order


def common_prefixes(data: np.ndarray, bounds: np.ndarray, ends: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes each position, in the array's order, has in common with the one before it, up to `most`.

    Kasai's method: a position's common prefix is at most one byte shorter than that of the position
    before it in the text. All pieces (from bounds[k] to bounds[k + 1]) are walked side by side, long ones in
    stretches, whose first position is compared from its start.
    """
    place = np.empty(len(data), np.int64)
    place[order] = np.arange(len(data))
    before = order[np.maximum(place - 1, 0)]
    before[order[:1]] = -1
    common = np.zeros(len(data), np.int64)
    stretches = -(-np.diff(bounds) // STRETCH)
    first = np.cumsum(stretches) - stretches
    at = np.repeat(bounds[:-1], stretches) + STRETCH * (np.arange(stretches.sum()) - np.repeat(first, stretches))
    held, stop = np.zeros(len(at), np.int64), np.minimum(at + STRETCH, np.repeat(bounds[1:], stretches))
    while len(at):
        on = at < stop
        at, held, stop = at[on], held[on], stop[on]
        other = before[at]
        held[other < 0] = 0
        grow = np.flatnonzero(other >= 0)
        while len(grow):
            a, b = at[grow] + held[grow], other[grow] + held[grow]
            more = (held[grow] < most) & (a < ends[at[grow]]) & (b < ends[other[grow]])
            more[more] = data[a[more]] == data[b[more]]
            grow = grow[more]
            held[grow] += 1
        common[place[at]] = held
        at, held = at + 1, np.maximum(held - 1, 0)
    return common


class Shard:
    """The distinct strings of one length in a few pieces of text, sorted, each with the least owner."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, owners: np.ndarray, length: int):
        sizes = np.diff(bounds)
        ends = np.repeat(bounds[1:], sizes)
        order = suffix_array(data, ends)
        common = common_prefixes(data, bounds, ends, order, length)
        full = np.flatnonzero(order + length <= ends[order])  # enough bytes left in the piece
        self.at = order[full]
        changed = np.cumsum(common < length)[full]
        new = np.concatenate([[True], changed[1:] != changed[:-1]]) if len(full) else np.empty(0, bool)
        self.group = np.cumsum(new) - 1
        firsts = np.flatnonzero(new)
        self.least = np.minimum.reduceat(np.repeat(owners, sizes)[self.at], firsts) if len(firsts) else np.empty(0, np.int64)
        self.data, self.firsts, self.length = data, self.at[firsts], length

    @functools.cached_property
    def strings(self) -> np.ndarray:
        if not len(self.firsts):
            return np.empty(0, f"S{self.length}")
        return np.lib.stride_tricks.sliding_window_view(self.data, self.length)[self.firsts].view(f"S{self.length}").ravel()

    def merge(self, other: Shard) -> None:
        """Give strings that both shards have the least owner of both, found by binary search."""
        if len(self.strings) and len(other.strings):
            place = np.minimum(np.searchsorted(other.strings, self.strings), len(other.strings) - 1)
            both = np.flatnonzero(other.strings[place] == self.strings)
            least = np.minimum(self.least[both], other.least[place[both]])
            self.least[both] = other.least[place[both]] = least


def least_owners(data: np.ndarray, bounds: np.ndarray, owners: np.ndarray, length: int, shard: int) -> np.ndarray:
    """For each position that a string of the length begins at within its piece, the least owner of a
    piece that has the same string; elsewhere the largest integer. Each shard of about `shard` bytes gets
    a suffix array of its own, and shards are merged two by two."""
    out = np.full(len(data), np.iinfo(np.int64).max)
    shards, start = [], 0
    while start < len(owners):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + shard, "right")) - 1)
        low, high = bounds[start], bounds[end]
        shards.append((low, Shard(data[low:high], bounds[start : end + 1] - low, owners[start:end], length)))
        start = end
    # Every string ends with its least owner once each pair has met, as minima only fall: forth and back.
    for k, (_, one) in enumerate(shards):
        for _, other in shards[:k]:
            one.merge(other)
    for k, (_, one) in enumerate(shards):
        for _, other in shards[k + 1 :]:
            one.merge(other)
    for low, one in shards:
        out[low + one.at] = one.least[one.group]
    return out
