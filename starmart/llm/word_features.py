"""Text classification features: lowercased words, and their prefixes as approximate stems."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.workers import to_binary_array, bytes_and_offsets, lengths_to_offsets

STEM_LENGTHS = range(3, 8)

_NON_ASCII_SYMBOL = r"[^\x00-\x7F\pL\pN\pM]"
_SYMBOLS_TO_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class WordFeatures:
    """Dictionary-encoded words for a batch of texts, where a word is a run of letters and digits.

    ``words`` is a flat array of indices into the distinct words, and ``offsets`` marks the boundaries between texts.
    ``names`` has one array per feature type, holding the feature name (or null) for each distinct word.
    """

    words: np.ndarray
    offsets: np.ndarray
    names: list[pa.Array]

    @classmethod
    def of(cls, texts: pa.Array) -> WordFeatures:
        data, offsets = bytes_and_offsets(
            pc.replace_substring_regex(texts, _NON_ASCII_SYMBOL, " ")
        )
        cleaned = np.frombuffer(data.tobytes().translate(_SYMBOLS_TO_SPACES), np.uint8)
        word_lists = pc.ascii_split_whitespace(
            to_binary_array(cleaned, offsets).view(pa.large_string())
        )
        encoded = word_lists.flatten().dictionary_encode()
        distinct = pc.utf8_lower(encoded.dictionary).cast(pa.string())
        word_ids = encoded.indices.to_numpy()
        lengths = pc.utf8_length(distinct).to_numpy()
        stems = [
            pc.if_else(
                lengths > n,
                pc.binary_join_element_wise(
                    pc.utf8_slice_codeunits(distinct, 0, n), "*", ""
                ),
                None,
            )
            for n in STEM_LENGTHS
        ]
        is_word = (lengths > 0)[word_ids]
        return cls(
            word_ids[is_word],
            lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
            [distinct, *stems],
        )

    def all_names(self) -> pa.Array:
        return pa.concat_arrays(self.names).unique().drop_null()

    def places(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word position within the text and feature index of every vocabulary match."""
        indices = (
            pc.index_in(pa.concat_arrays(self.names), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        features_by_word = indices.reshape(len(self.names), -1)
        positions = np.flatnonzero((features_by_word >= 0).any(axis=0)[self.words])
        rows = np.searchsorted(self.offsets, positions, side="right") - 1
        features = features_by_word[:, self.words[positions]]
        match_idx = np.nonzero(features >= 0)[1]
        return (
            rows[match_idx],
            (positions - self.offsets[rows])[match_idx],
            features[features >= 0],
        )

    def presence(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (text index, feature index) pairs for the features present in each text."""
        rows, _, features = self.places(vocabulary)
        return distinct_pairs(rows, features)


def distinct_pairs(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort (row, feature) pairs."""
    keys = np.sort((rows.astype(np.int64) << 32) | features)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> 32, keys & 0xFFFFFFFF
