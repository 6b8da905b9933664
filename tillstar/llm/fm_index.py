"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorized batch queries."""

import numpy as np

from tillstar.llm.batches import lengths_to_offsets, run_start_mask


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end in a unique 0 sentinel.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    order = np.arange(len(text))
    rank = text.astype(np.int64)
    base = max(len(text), int(rank.max()) + 1)
    tied = np.arange(len(text))
    prefix_len = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * base + rank.take(suffixes + prefix_len, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_len = 2 * prefix_len
    return order


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, in the matrix layout of Claude and Navarro (2012).

    Levels start at the least significant bit, so the leaves are in symbol order. Descending from position ``i`` with
    symbol ``c`` therefore returns the number of smaller symbols plus the rank of ``c`` before ``i``.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << level)) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map ``positions`` to leaf positions, following ``symbols`` if given and the stored symbols otherwise."""
        for level, bits in enumerate(self._levels):
            ranks = bits.rank(positions)
            branch_bits = bits[positions] if symbols is None else symbols >> level & 1
            positions = np.where(branch_bits, bits.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """An index of positive symbols that stores their Burrows-Wheeler transform in a wavelet tree.

    The suffix array is sampled every ``spacing`` text positions. Neither the text nor the full array is stored.
    """

    def __init__(self, symbols: np.ndarray, spacing: int = 16) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % spacing == 0
        self._rows, self._largest = len(text), text.max()
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the occurrence count of each phrase ``symbols[start:start + length]``.

        Backward search narrows all row ranges together, one symbol per step, starting from the end of each phrase.
        """
        symbols = np.where(symbols <= self._largest, symbols, 0)
        row_ranges = np.array([[0], [self._rows]]).repeat(len(starts), axis=1)
        active, suffix_len = np.flatnonzero(lengths), 0
        while len(active):
            suffix_len += 1
            symbol = symbols[starts[active] + lengths[active] - suffix_len]
            row_ranges[:, active[symbol == 0]] = 0
            active = active[symbol > 0]
            symbol = symbol[symbol > 0]
            row_ranges[:, active] = self._transform.descend(
                row_ranges[:, active], symbol
            )
            active = active[
                (row_ranges[0, active] < row_ranges[1, active])
                & (lengths[active] > suffix_len)
            ]
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF-mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled[rows]
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._transform.descend(rows[~is_sampled])
            active = active[~is_sampled]
            steps = steps + 1
        return positions
