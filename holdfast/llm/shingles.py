"""Word-shingle sets as sorted 64-bit hashes, and signatures that similar sets must share."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from holdfast.llm.words import WHITE_SPACE, split_lower_case_words


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective finaliser of the SplitMix64 generator."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size (``words``) and minimum Jaccard similarity (``percent``) for texts to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity a percentage above 0"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set. A non-empty text shorter than a shingle forms one shingle."""
        words = split_lower_case_words(texts, WHITE_SPACE)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words.distinct()), np.uint64)[
            words.codes
        ]
        hashes_by_length = [word_hashes[:0], _splitmix64(word_hashes)]
        for offset in range(1, self.words):
            hashes_by_length.append(
                _splitmix64(hashes_by_length[-1][:-1] + word_hashes[offset:])
            )
        for start, stop in pairwise(words.bounds.tolist()):
            length = min(self.words, stop - start)
            shingles = np.sort(hashes_by_length[length][start : stop - length + 1])
            yield np.concatenate(
                (shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
            )

    def required_overlap(self, size: int, other_size: int) -> int:
        """Return the minimum number of shingles that matching sets of these sizes share."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def partner_sizes(self, size: int) -> tuple[int, int]:
        """Return the minimum and maximum size of a set that can match one of this size."""
        return -(-size * self.percent // 100), size * 100 // self.percent

    def _most_differences(self, total_size: int) -> int:
        return total_size * (100 - self.percent) // (100 + self.percent)

    def shared_signatures(self, size_class: int) -> int:
        """Return the minimum number of signatures matching sets share in the larger one's size class."""
        return self._most_differences(2 * 2**size_class) // 6 + 4

    def signatures(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a non-empty set's signatures for each power-of-two size class it can match in.

        The hash range is split into more partitions than matching sets can have differences, so
        they agree on the remaining partitions (Deng et al., 2015). A signature is the hash of one
        whole partition. It covers several shingles from across the text, so unrelated texts do not
        share it regardless of corpus size. By prefix filtering, the largest partitions suffice.
        """
        size, (_, max_match_size) = len(shingles), self.partner_sizes(len(shingles))
        prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(shingles)))
        for size_class in range(
            (size - 1).bit_length(), (max_match_size - 1).bit_length() + 1
        ):
            min_shared = self.shared_signatures(size_class)
            n_partitions = self._most_differences(2 * 2**size_class) + min_shared
            range_starts = np.arange(n_partitions, dtype=np.uint64) * (
                2**64 // n_partitions
            )
            offsets = np.append(np.searchsorted(shingles, range_starts), size)
            n_signatures = (
                self._most_differences(size + min(max_match_size, 2**size_class))
                + min_shared
            )
            partitions = np.argsort(offsets[:-1] - offsets[1:], kind="stable")[
                :n_signatures
            ]
            partition_sums = (
                prefix_sums[offsets[partitions + 1]] - prefix_sums[offsets[partitions]]
            )
            yield size_class, (
                partition_sums + range_starts[partitions] + size_class
            ).view(np.int64)
