"""Vectorized tokenization and hashing of a batch slice of texts, without creating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugewell.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_runs,
    lengths_to_run_ids,
    value_counts,
)
from gaugewell.llm.batches import SLICE_ROW_BITS, byte_view

# Bits available for a hash when it is packed with a text's row index into a 64-bit sort key.
HASH_BITS = 64 - SLICE_ROW_BITS

_BLOCK = 8
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(_BLOCK + 1)], np.uint64)


def build_translation_table(allowed_chars: str) -> bytes:
    """Build a ``bytes.translate`` table that maps every ASCII character not in ``allowed_chars`` to a space."""
    return bytes(
        code if code > 127 or chr(code) in allowed_chars else ord(" ")
        for code in range(256)
    )


_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_PUNCTUATION_TO_SPACE = build_translation_table(string.ascii_letters + string.digits)


class WordSpans(NamedTuple):
    """The words of multiple texts as spans of ``data``. Text i has words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        hashes = self.block_hashes(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > _BLOCK)
        tail_blocks = (self.lengths[long_words] - 1) // _BLOCK
        word_ids = np.repeat(long_words, tail_blocks)
        byte_offsets = concat_ranges(1, tail_blocks) * _BLOCK
        tail_hashes = self.block_hashes(
            self.starts[word_ids] + byte_offsets, self.lengths[word_ids] - byte_offsets
        )
        hashes[long_words] += reduce_runs(
            np.add, tail_hashes, lengths_to_offsets(tail_blocks), np.uint64
        )
        return hashes

    def block_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each span's length and first eight bytes."""
        strided_view = np.ndarray(
            len(self.data) - _BLOCK + 1, "<u8", self.data, strides=(1,)
        )
        blocks = strided_view[starts] & _LOW_BYTES[np.minimum(lengths, _BLOCK)]
        return mix64(blocks + lengths.astype(np.uint64) * GOLDEN_GAMMA)


class HashCounts(NamedTuple):
    """The distinct hashes in each text and their occurrence counts, sorted by text and then by hash."""

    texts: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def _tokenize(texts: pa.Array, translation_table: bytes) -> WordSpans:
    data, text_offsets = byte_view(
        pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    )
    data = data.tobytes().translate(translation_table) + b" " * _BLOCK
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2].copy()
    return WordSpans(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_offsets)
    )


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, without normalization."""
    return _tokenize(texts, _WHITESPACE_TO_SPACE)


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII characters other than Unicode letters and marks with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " ")


def split_terms(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase tokens of letters and ASCII digits."""
    return _tokenize(normalize_text(texts), _PUNCTUATION_TO_SPACE)


def hash_shingles(words: WordSpans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word shingle, in order, and the shingle count per text.

    A text with fewer than ``width`` words has a single shingle of all its words. A text with no words has none.
    """
    word_counts = words.counts
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return (
        mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]),
        shingle_counts,
    )


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate each hash to its top ``HASH_BITS`` bits, matching ``count_hashes``."""
    return (hashes >> SLICE_ROW_BITS).view(np.int64)


def count_hashes(hashes: np.ndarray, lengths: np.ndarray) -> HashCounts:
    """Count the occurrences of each hash in each text of a batch slice, using a single sort.

    ``lengths`` holds the number of hashes per text.
    """
    keys, counts = value_counts(
        lengths_to_run_ids(lengths).view(np.uint64) << HASH_BITS
        | hashes >> SLICE_ROW_BITS
    )
    return HashCounts(
        (keys >> HASH_BITS).view(np.int64),
        (keys & (1 << HASH_BITS) - 1).view(np.int64),
        counts,
    )
