"""Shingle sets and MinHash sketches for batches of texts.

One-permutation hashing (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum hash in each
equal-width bin. Optimal densification (Shrivastava, 2017) fills each empty bin from the first non-empty bin in its own
random probe sequence. Two sketches then match in any bin with probability equal to the sets' Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starmart.llm.workers import lengths_to_offsets, run_indices, mix64

_PROBE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class ShingleSets:
    """Concatenated shingle sets for a batch of texts. Each set is a sorted run of distinct 64-bit shingle hashes."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build word shingle sets, splitting on ASCII whitespace and lowercasing A-Z.

        A text with at least one word but fewer than ``shingle_words`` still produces one shingle.
        """
        word_hashes, n_words = _hash_words(texts)
        n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
        starts = run_indices(lengths_to_offsets(n_words)[:-1], n_shingles)
        widths = np.repeat(np.minimum(n_words, shingle_words), n_shingles)
        hashes = np.zeros(len(starts), np.uint64)
        for shift in range(shingle_words):
            updated_hashes = mix64(
                hashes + word_hashes.take(starts + shift, mode="clip")
            )
            np.copyto(hashes, updated_hashes, where=shift < widths)

        offsets = lengths_to_offsets(n_shingles)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = np.ones(len(hashes), bool)
        is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
        is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
        return cls(
            hashes[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest for each set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:stop])
            for start, stop in pairwise(self.offsets.tolist())
        ]

    def sketches(self, n_bins: int) -> np.ndarray:
        """Return a MinHash sketch of ``n_bins`` hashes for each set. An empty set has an all-zero sketch."""
        n_sets = len(self.sizes)
        bins = (((self.hashes >> 32) * np.uint64(n_bins)) >> 32).astype(np.int64)
        flat_bins = np.repeat(np.arange(n_sets) * n_bins, self.sizes) + bins
        min_indices = np.flatnonzero(np.diff(flat_bins, prepend=-1))
        sketches = np.zeros((n_sets, n_bins), np.uint64)
        is_filled = np.zeros((n_sets, n_bins), bool)
        sketches.ravel()[flat_bins[min_indices]] = self.hashes[min_indices]
        is_filled.ravel()[flat_bins[min_indices]] = True
        _densify(sketches, is_filled)
        return sketches

    def buckets(self, n_bands: int, band_rows: int) -> np.ndarray:
        """Return an LSH bucket key for each set and band, hashing the band index with its part of the sketch."""
        bands = self.sketches(n_bands * band_rows).reshape(-1, band_rows, n_bands)
        keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
        for row in range(band_rows):
            keys = mix64(keys + bands[:, row])
        return keys


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and the word count of each text. Each distinct word is hashed once."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[word_ids]
    return hashes[word_ids[is_word]], np.diff(
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    )


def _densify(sketches: np.ndarray, is_filled: np.ndarray) -> None:
    """Fill empty bins in place. Each probe depends on the bin index and attempt number, never on the set."""
    rows, bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    n_attempts = 0
    while len(rows):
        attempts = n_attempts + np.arange(
            1, min(256, _PROBE_BATCH_SIZE // len(rows)) + 2
        )
        probe_bins = mix64(
            ((bins[:, None] << 32) + attempts).astype(np.uint64)
        ) % np.uint64(sketches.shape[1])
        is_hit = is_filled[rows[:, None], probe_bins]
        done = is_hit.any(axis=1)
        sketches[rows[done], bins[done]] = sketches[
            rows[done], probe_bins[done, is_hit[done].argmax(axis=1)]
        ]
        rows = rows[~done]
        bins = bins[~done]
        n_attempts = attempts[-1]
