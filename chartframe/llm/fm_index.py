"""A compressed full-text index over numbered words, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Ranks of symbols in a sequence, one bit vector per bit of the symbols.

    Each level keeps its bits packed, with running counts of ones per 64 bits. Symbols are
    sorted by the level's bit from one level to the next, zeros first.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> bit) & 1
            words = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed = np.packbits(ones.astype(np.uint8), bitorder="little")
            words.view(np.uint8)[: len(packed)] = packed
            counts = np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)]
            self.levels.append((bit, words, counts, len(ones) - int(counts[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def ranks(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each symbol occurs before the places ``low`` and before ``high``."""
        at, n = np.concatenate([low, high, np.zeros_like(low)]), len(low)
        wanted = np.tile(symbols, 3)
        for bit, words, counts, zeros in self.levels:
            block, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = counts[block] + np.bitwise_count(words[block] & ((np.uint64(1) << rest) - np.uint64(1)))
            at = np.where((wanted >> bit) & 1, zeros + ones, at - ones)
        start = at[2 * n :]  # where the symbol's own run begins on the last level
        return at[:n] - start, at[n : 2 * n] - start


class FMIndex:
    """Backward search over texts, restricted to texts that rank below the one that asks.

    ``symbols`` holds the texts one after the other, each followed by a 0; other symbols
    start at 1. ``owners`` gives each place the rank of its text. Suffixes are sorted by
    their first ``depth`` symbols at least, so patterns may have that length.
    """

    def __init__(self, symbols: np.ndarray, owners: np.ndarray, depth: int) -> None:
        n, n_symbols = len(symbols), int(symbols.max(initial=0)) + 1
        order, ranks, sorted_by = np.argsort(symbols, kind="stable"), symbols.astype(np.int64), 1
        while sorted_by < depth:
            following = np.zeros(n, np.int64)
            following[: max(0, n - sorted_by)] = ranks[sorted_by:] + 1
            keys = ranks * (n + n_symbols + 1) + following
            order = np.argsort(keys, kind="stable")
            new = np.r_[0, np.cumsum(np.diff(keys[order]) != 0)] if n else np.zeros(0, np.int64)
            ranks = np.empty(n, np.int64)
            ranks[order] = new
            sorted_by *= 2
            if n and new[-1] == n - 1:
                break
        self.tree = WaveletTree(symbols[order - 1], n_symbols)
        self.first = np.r_[0, np.cumsum(np.bincount(symbols, minlength=n_symbols))]
        # smallest owner of every run of 1, 2, 4, .. neighbouring suffixes
        self.smallest = [owners[order].astype(np.int32)]
        while 2 ** len(self.smallest) <= n:
            last, half = self.smallest[-1], 2 ** (len(self.smallest) - 1)
            self.smallest.append(np.minimum(last[:-half], last[half:]))

    def smallest_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest owner among the suffixes from ``low`` to before ``high``."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.smallest[k][low[at]], self.smallest[k][high[at] - 2**k])
        return found

    def extend(
        self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray, owner: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Put a symbol before each pattern; the last result tells where it still occurs
        in a text that ranks below ``owner``."""
        before_low, before_high = self.tree.ranks(symbols, low, high)
        low, high = self.first[symbols] + before_low, self.first[symbols] + before_high
        found = high > low
        found[found] = self.smallest_owner(low[found], high[found]) < owner[found]
        return low, high, found
