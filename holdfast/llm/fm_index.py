"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorized queries."""

import numpy as np

from holdfast.llm.words import sizes_to_offsets

SUFFIX_SAMPLE_INTERVAL = 16


class _BitVector:
    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """Answers rank queries with one bit vector per level, using the wavelet matrix layout.

    Levels partition by least significant bit first, so the symbols are sorted after the last level.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.smaller = sizes_to_offsets(np.bincount(symbols))
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & 1 << level != 0
            left = symbols.compress(~bits)
            self._levels.append((_BitVector(bits), len(left)))
            symbols = np.concatenate((left, symbols.compress(bits)))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for level, (bits, n_zeros) in enumerate(self._levels):
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols >> level & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions - self.smaller[symbols]

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping of each position: the count of smaller symbols plus its rank."""
        for bits, n_zeros in self._levels:
            n_ones = bits.rank(positions)
            positions = np.where(
                bits.at(positions), n_zeros + n_ones, positions - n_ones
            )
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end with a unique 0 sentinel."""
    size = len(text)
    symbol_bits = max(1, int(text.max()).bit_length())
    prefix_len = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]
    suffixes = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        order = np.argsort(keys)
        keys, starts = keys[order], suffixes[tied[order]]
        suffixes[tied] = starts
        is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        ranks[starts] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_len]
        prefix_len *= 2
    return suffixes


class FmIndex:
    """Finds phrases in a text of positive symbols without storing the text or full suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self._is_sampled = _BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[end - length:end]``.

        Phrases must use only symbols from the indexed text. Returns the first row and the size of
        each phrase's suffix array range.
        """
        symbol_offsets = self._preceding.smaller
        low = symbol_offsets[symbols[ends - 1]]
        high = symbol_offsets[symbols[ends - 1] + 1]
        active = np.arange(len(ends))
        for n_matched in range(1, lengths.max(initial=0)):
            active = active[
                (low[active] < high[active]) & (lengths[active] > n_matched)
            ]
            symbol = symbols[ends[active] - n_matched - 1]
            low[active] = symbol_offsets[symbol] + self._preceding.rank(
                symbol, low[active]
            )
            high[active] = symbol_offsets[symbol] + self._preceding.rank(
                symbol, high[active]
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._is_sampled.at(rows)
            sample_indices = self._is_sampled.rank(rows[is_sampled])
            positions[pending[is_sampled]] = self._samples[sample_indices] + steps
            rows = self._preceding.sorted_place(rows[~is_sampled])
            pending = pending[~is_sampled]
        return positions
