"""Extract word-level k-mers from a block of texts as NumPy arrays."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from walletlake.llm.arrays import HASH_MULTIPLIER, changes, mix64


@dataclass(frozen=True)
class Kmers:
    """All k-mers in input order, each with its source `text` index, the `position` of its first word, and its `hash`.

    `word_ids` holds the block's dictionary-encoded words, and `starts` holds each k-mer's offset into `word_ids`.
    """

    k: int
    text: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    word_ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, k: int, seed: int = 0) -> "Kmers":
        """Extract the k-mers of `texts`, splitting words on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        parent_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        words = tokens.flatten().filter(is_word).dictionary_encode()
        vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_ids = words.indices.to_numpy()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary, repeat(seed)), np.uint64
        )[word_ids]

        n_windows = max(len(word_ids) - k + 1, 0)
        window_hashes = np.zeros(n_windows, np.uint64)
        for offset in range(k):
            window_hashes *= HASH_MULTIPLIER
            window_hashes += word_hashes[offset : offset + n_windows]
        starts = np.flatnonzero(parent_indices[:n_windows] == parent_indices[k - 1 :])
        text_indices = parent_indices[starts]
        positions = (
            starts
            - np.searchsorted(parent_indices, np.arange(len(texts)))[text_indices]
        )
        return cls(
            k, text_indices, positions, mix64(window_hashes[starts]), word_ids, starts
        )

    def sorted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return indices that group equal k-mers, a mask of k-mer changes, and a mask of k-mer or text changes.

        Equal k-mers stay in input order. Neighbours are compared word by word, so hash collisions never merge runs.
        """
        # Packing half of each hash and its index into one sort key is much faster than a stable argsort.
        sorted_keys = np.sort(
            self.hash << 32 | np.arange(len(self.hash), dtype=np.uint64)
        )
        order = (sorted_keys & 0xFFFFFFFF).view(np.int64)
        is_run_start = changes(sorted_keys >> 32)
        hash_matches = np.flatnonzero(~is_run_start)
        current = self.starts[order[hash_matches]]
        previous = self.starts[order[hash_matches - 1]]
        for offset in range(self.k):
            is_run_start[
                hash_matches[
                    self.word_ids[current + offset] != self.word_ids[previous + offset]
                ]
            ] = True
        return order, is_run_start, is_run_start | changes(self.text[order])
