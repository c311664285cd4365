"""Many words at once into pieces: a lattice of all pieces in them, and the merges along it.

A word's lattice has an edge for each of its substrings that is a piece. Merging starts
from single characters; the best-scored edge that spans two neighbouring symbols joins
them, until none is left. Both steps run over whole arrays of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartframe.llm.piece_table import PieceTable

#: Stands between two words: no character, so no piece spans it.
GAP = 0x110000
CODE_BITS = 21
#: Characters folded together; bounds the memory of a lattice.
FOLDED = 1 << 18
PLACE = (1 << 20) - 1


class WordLattice:
    """The piece table as steps from each beginning of a piece to the next longer one."""

    def __init__(self, table: PieceTable) -> None:
        begun = {"": 0}
        steps = []
        for piece in table.ids:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in begun:
                    steps.append(begun[piece[: end - 1]] << CODE_BITS | ord(piece[end - 1]))
                    begun[piece[:end]] = len(begun)
        self.steps = np.array(steps, np.int64)
        self.ids = np.full(len(begun), -1, np.int32)
        self.ranks = np.zeros(len(begun), np.int64)
        places = [begun[piece] for piece in table.ids]
        self.ids[places] = list(table.ids.values())
        # equal scores share a rank; 0 is no piece
        self.ranks[places] = np.unique([table.scores[piece] for piece in table.ids], return_inverse=True)[1] + 1
        self.longest, self.first_byte = table.longest, table.first_byte

    def edges(self, codes: np.ndarray) -> np.ndarray:
        """For each length and place the substring's number among the beginnings, 0 if it is none."""
        found = np.zeros((self.longest + 2, len(codes)), np.int32)
        known = pa.array(self.steps)
        at, begun = np.arange(len(codes) - self.longest), np.int64(0)
        for length in range(1, self.longest + 1):
            step = pc.index_in(pa.array(begun << CODE_BITS | codes[at + length - 1]), value_set=known).fill_null(-1).to_numpy()
            at, begun = at[step >= 0], step[step >= 0].astype(np.int64) + 1
            found[length, at] = begun
        return found

    def fold(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word."""
        sizes = np.array([len(w) for w in words])
        first = np.cumsum(sizes + 1) - sizes
        text = " " + " ".join(words) + " " * (self.longest + 1)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        codes[first - 1] = codes[first[-1] + sizes[-1] :] = GAP
        edges = self.edges(codes)
        size = np.ones(len(codes), np.int64)
        before = np.arange(-1, len(codes))

        def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            """Rank of the edge over two neighbours, above their place: of equal ranks the first wins."""
            length = np.minimum(size[left] + size[right], self.longest + 1)
            rank = self.ranks[edges[length, left]]
            return np.where(rank > 0, rank << 20 | PLACE - left, 0)

        every = np.arange(len(codes) - 1)
        best = np.append(joined(every, every + 1), 0)
        open_words = first
        while True:
            merge = np.maximum.reduceat(best, open_words)
            open_words, merge = open_words[merge > 0], merge[merge > 0]
            if not len(merge):
                break
            left = PLACE - (merge & PLACE)
            right = left + size[left]
            size[left] += size[right]
            size[right] = best[right] = 0
            after = left + size[left]
            before[after] = left
            best[left] = joined(left, after)
            best[before[left]] = joined(before[left], left)
        place = np.flatnonzero((size > 0) & (codes != GAP))
        ids = self.ids[edges[size[place], place]]
        # a character without a piece becomes its bytes
        strange = codes[place[ids < 0]]
        times = np.ones(len(place), np.int64)
        times[ids < 0] = 1 + (strange > 0x7F) + (strange > 0x7FF) + (strange > 0xFFFF)
        total = np.append(0, np.cumsum(times))
        ids = np.repeat(ids, times)
        spelled = "".join(map(chr, strange)).encode("utf-8", "surrogatepass")
        ids[ids < 0] = self.first_byte + np.frombuffer(spelled, np.uint8).astype(np.int32)
        return ids, np.diff(total[np.searchsorted(place, np.append(first, len(codes)))])
