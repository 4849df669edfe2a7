"""Tokenization by pre-token, producing exactly the same token ids as encoding the full text.

A pre-token is a word with its leading whitespace. Most tokenizers never merge a word with the following space or
newline, so a text's ids are the concatenated ids of its pre-tokens, and each distinct pre-token is encoded only once.
This property is checked when the tokenizer is loaded. If it does not hold, each text is treated as one pre-token.
"""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from starmart.llm.key_index import KeyIndex, encode_keys
from starmart.llm.workers import (
    to_binary_array,
    bytes_and_offsets,
    lengths_to_offsets,
    run_indices,
)

# This byte never occurs in valid UTF-8. It marks a text's first pre-token, which tokenizers may treat differently.
_START_MARKER = b"\xff"

# Non-ASCII whitespace, plus the symbol SentencePiece uses to represent a space.
_UNICODE_SPACES = "\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u3000▁" + "".join(
    map(chr, range(0x2000, 0x200B))
)

_PROBE_WORDS = (
    "Word",
    "it's",
    "1",
    "2.",
    " spaced",
    "\nline",
    "(é)",
    "語",
    "\u0301x",
    "",
)


@dataclass(frozen=True)
class TokenizerFile:
    """A Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> TokenizerFile:
        """Read the file from ``directory`` (default: ``$TOKENIZER_DIR``). Executors receive it by broadcast."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(path.suffix, path.read_bytes())


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens for a batch of texts.

    ``occurrences`` holds indices into ``distinct``, and ``firsts`` holds each text's start offset in ``occurrences``.
    """

    distinct: pa.Array
    occurrences: np.ndarray
    firsts: np.ndarray

    def sum_per_text(self, pre_token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            pre_token_values[self.occurrences], self.firsts, dtype=np.int64
        )


class Encoder:
    """A tokenizer wrapper that encodes without special tokens, truncation or padding."""

    def __init__(self, file: TokenizerFile):
        load = _load_json_tokenizer if file.suffix == ".json" else _load_sentencepiece
        self._encode, separators = load(file.content)
        # If the tokenizer treats the start of a text specially, prefix later pre-tokens with an anchor word.
        candidates = [
            (anchor, [sep for sep in separators if self._agrees(anchor, sep)])
            for anchor in ("", "a")
        ]
        self._anchor, self.separators = max(
            candidates, key=lambda candidate: len(candidate[1])
        )

    def split(self, texts: pa.Array) -> PreTokens:
        """Split non-null texts before each separator that follows a word."""
        marker, empty = (
            pa.scalar(value, pa.large_binary()) for value in (_START_MARKER, b"")
        )
        data, offsets = bytes_and_offsets(
            pc.binary_join_element_wise(marker, texts.cast(pa.large_binary()), empty)
        )
        is_boundary = data == ord(_START_MARKER)
        for separator in self.separators:
            is_boundary |= data == ord(separator)
        boundaries = np.flatnonzero(is_boundary)
        boundaries = boundaries[
            (data[boundaries] == ord(_START_MARKER))
            | _is_preceded_by_word(data, boundaries)
        ]
        encoded = to_binary_array(
            data, np.append(boundaries, len(data))
        ).dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets[:-1]),
        )

    def encode(self, pre_tokens: pa.Array) -> list[list[int]]:
        """Return the token ids for each pre-token."""
        raw = pre_tokens.to_numpy(zero_copy_only=False)
        texts = [
            x[1:].decode() if x.startswith(_START_MARKER) else self._anchor + x.decode()
            for x in raw
        ]
        anchor_ids, *encoded = self._encode([self._anchor, *texts])
        if not anchor_ids:
            return encoded
        return [
            ids if x.startswith(_START_MARKER) else ids[len(anchor_ids) :]
            for x, ids in zip(raw, encoded)
        ]

    def _agrees(self, anchor: str, separator: str) -> bool:
        first, *rest = _PROBE_WORDS
        texts = [
            separator.join(_PROBE_WORDS),
            anchor,
            first,
            *(anchor + separator + word for word in rest),
        ]
        full_text_ids, anchor_ids, first_ids, *rest_ids = self._encode(texts)
        return full_text_ids == first_ids + [
            x for ids in rest_ids for x in ids[len(anchor_ids) :]
        ]


class CachedEncoder:
    """An encoder that caches token ids by pre-token. The cache uses about 60 bytes per entry and resets when full."""

    def __init__(self, file: TokenizerFile, capacity: int = 1 << 21):
        self.encoder = Encoder(file)
        self._capacity = capacity
        self._start_afresh(capacity)

    def lengths(self, pre_tokens: pa.Array, keys: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token, given distinct pre-tokens and their cache keys."""
        return self._places(pre_tokens, keys)[1]

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and the offsets that delimit each text."""
        pre_tokens = self.encoder.split(texts)
        starts, lengths = self._places(
            pre_tokens.distinct, encode_keys(pre_tokens.distinct)
        )
        indices = run_indices(
            starts[pre_tokens.occurrences], lengths[pre_tokens.occurrences]
        )
        return np.frombuffer(self._ids, np.uint32)[indices], lengths_to_offsets(
            pre_tokens.sum_per_text(lengths)
        )

    def _start_afresh(self, capacity: int) -> None:
        self._index, self._ids, self._offsets = (
            KeyIndex(capacity),
            array("I"),
            np.zeros(capacity + 1, np.int64),
        )

    def _places(
        self, pre_tokens: pa.Array, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if (
            self._index.size + len(keys) > self._capacity
            or len(self._ids) > 6 * self._capacity
        ):
            self._start_afresh(max(self._capacity, len(keys)))
        entries = self._index.find(keys)
        misses = np.flatnonzero(entries < 0)
        entries[misses] = self._index.add(keys[misses])
        # The tokenizer libraries return large objects, so encode a few thousand at a time to bound memory use.
        for batch in np.array_split(misses, len(misses) // 4096 + 1):
            encoded = self.encoder.encode(pre_tokens.take(batch))
            self._offsets[entries[batch] + 1] = (
                len(self._ids) + np.fromiter(map(len, encoded), np.int64).cumsum()
            )
            self._ids.extend(chain.from_iterable(encoded))
        starts = self._offsets[entries]
        return starts, self._offsets[entries + 1] - starts


def _load_json_tokenizer(content: bytes):
    """Return a batch encode function and the separators on which the tokenizer itself splits words."""
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def splits_on(separator: str) -> bool:
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if tokenizer.pre_tokenizer is None or any(
            x.rstrip or separator in x.content.lstrip() for x in added_tokens
        ):
            return False
        splits = (
            tokenizer.pre_tokenizer.pre_tokenize_str(f"{last_char}{separator}b")
            for last_char in "a1."
        )
        return all(
            not any(start == 0 and end > 1 for _, (start, end) in split)
            for split in splits
        )

    return encode, [separator for separator in " \n" if splits_on(separator)]


def _load_sentencepiece(content: bytes):
    """Return a batch encode function and the separators that never follow a word within a vocabulary piece."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = "\t".join(processor.id_to_piece(list(range(len(processor))))).replace(
        "▁", " "
    )

    def encode(texts: list[str]) -> list[list[int]]:
        return processor.encode(texts, num_threads=1)

    return encode, [
        separator for separator in " \n" if not re.search(rf"\S{separator}", pieces)
    ]


def _is_preceded_by_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions not preceded by whitespace, a control character or the start marker."""
    prev_bytes = data[positions - 1]
    follows_word = (
        (prev_bytes > ord(" "))
        & (prev_bytes != 0x7F)
        & (prev_bytes != ord(_START_MARKER))
    )
    multibyte = np.flatnonzero(follows_word & (prev_bytes >= 0x80))
    suffixes = sum(
        data.take(positions[multibyte] - 1 - i, mode="clip").astype(np.int32) << 8 * i
        for i in range(3)
    )
    space_codes = [int.from_bytes(space.encode()) for space in _UNICODE_SPACES]
    follows_word[multibyte] = ~(
        np.isin(suffixes, space_codes) | np.isin(suffixes & 0xFFFF, space_codes)
    )
    return follows_word
