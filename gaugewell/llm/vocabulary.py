"""A byte-level BPE vocabulary that is loaded once and broadcast to the executors."""

import base64
import json
import os
from array import array
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession

from gaugewell.llm.arrays import lengths_to_offsets
from gaugewell.llm.batches import pack_binary_runs, byte_view
from gaugewell.llm.splitter import PreTokenizer

# Byte-level BPE pre-tokens: contractions, and runs of letters, digits, other symbols or whitespace.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# NumPy dtype of the token ids stored in binary columns.
ID_TYPE = np.dtype("<u4")
# Batch slices of this size contain enough duplicate words for ``Vocabulary.encode_texts`` to skip most of them.
ENCODING_SLICE_BYTES = 4 * 1024 * 1024

_ANY_TEXT = r"[\s\S]+"
_PIECE_CACHE_SIZE = 1 << 17
# tiktoken's regex engine fails on whitespace runs that are much longer than this.
_LONGEST_JOINED_WORD = 10_000
# UTF-8 bytes that cannot start whitespace; the four excluded bytes start U+0085, U+00A0, U+1680, U+20xx and U+3000.
_IS_VISIBLE_LEAD_BYTE = np.array(
    [code > 0x20 and code not in (0xC2, 0xE1, 0xE2, 0xE3) for code in range(256)]
)
# Bytes that map to themselves in a tokenizer's JSON file; the others are written as U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """Maps token bytes to ranks, which also serve as token ids. ``pattern`` must match every character of a text."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = BYTE_LEVEL_PATTERN,
    ):
        self.size = max(ranks.values()) + 1
        self._splitter = PreTokenizer(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        # Broadcast each object separately so that a worker loads only the ones it uses.
        broadcast = spark.sparkContext.broadcast
        self._tokens = broadcast(
            pa.array(
                [id_to_token.get(rank, b"") for rank in range(self.size)],
                pa.large_binary(),
            )
        )
        self._merger, self._encoder = (
            broadcast(
                tiktoken.Encoding(
                    "own",
                    pat_str=split_pattern,
                    mergeable_ranks=ranks,
                    special_tokens={},
                )
            )
            for split_pattern in (_ANY_TEXT, pattern)
        )

    @classmethod
    def from_rank_file(
        cls, spark: SparkSession, path: str, pattern: str = BYTE_LEVEL_PATTERN
    ) -> Self:
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        return cls(spark, ranks, pattern)

    @classmethod
    def from_tokenizer_json(cls, spark: SparkSession, path: str) -> Self:
        """Load a byte-level BPE file in the ``tokenizers`` format. Special tokens are treated as ordinary text."""
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        if not _is_plain_byte_level(tokenizer):
            raise ValueError(
                f"{path} is not a plain byte-level BPE tokenizer with its ids in order of merging"
            )
        unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        to_byte = dict(enumerate(unprintable, 0x100))
        special_ids = {token["id"] for token in tokenizer["added_tokens"]}
        tokens = tokenizer["model"]["vocab"].items()
        return cls(
            spark,
            {
                text.translate(to_byte).encode("latin-1"): rank
                for text, rank in tokens
                if rank not in special_ids
            },
        )

    def pre_tokens(self, text: str, start: int = 0) -> list[str]:
        """Split ``text`` into pre-tokens from character offset ``start``. Tokens never cross pre-token boundaries."""
        return self._splitter.split(text, start)

    def piece_encoder(self) -> Callable[[Iterable[str]], bytes]:
        """Return a function that encodes pre-tokens to token ids, backed by a bounded LRU cache."""
        merge = self._merger.value.encode_ordinary

        @lru_cache(_PIECE_CACHE_SIZE)
        def encode_piece(piece: str) -> bytes:
            return array("I", merge(piece)).tobytes()

        return lambda pieces: b"".join(map(encode_piece, pieces))

    def byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's start offset in the decoded bytes of ``ids``, followed by the final end offset."""
        return lengths_to_offsets(np.diff(byte_view(self._tokens.value)[1])[ids])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each binary list of ids to its concatenated token bytes. Out-of-range ids raise an error."""
        ids, offsets = byte_view(id_lists)
        data, token_offsets = byte_view(self._tokens.value.take(ids.view(ID_TYPE)))
        return pack_binary_runs(data, token_offsets[offsets // ID_TYPE.itemsize])

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` and return the concatenated token ids with the offsets that delimit each text.

        A space before a visible character always starts a pre-token. Splitting there and encoding each distinct
        word once produces the same ids several times faster.
        """
        if self._splitter.pattern != BYTE_LEVEL_PATTERN:
            raise ValueError(
                "only the byte-level pattern is known to split before every word"
            )
        data, text_offsets = byte_view(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_boundary[
            spaces[_IS_VISIBLE_LEAD_BYTE[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_binary_runs(data, boundaries).dictionary_encode()
        ids, word_offsets = byte_view(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Words that start a pre-token are safe to concatenate, so they are encoded in one call."""
        data, offsets = byte_view(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        batchable = (
            (lengths > 1)
            & (lengths <= _LONGEST_JOINED_WORD)
            & (data[starts] == ord(" "))
        )
        batchable &= _IS_VISIBLE_LEAD_BYTE[data.take(starts + 1, mode="clip")]
        batch_bytes, batch_offsets = byte_view(words.filter(batchable))
        ids = self._encoder.value.encode_to_numpy(
            batch_bytes.tobytes().decode(), disallowed_special=()
        )
        batched_ids = pack_binary_runs(
            ids, np.searchsorted(self.byte_offsets(ids), batch_offsets)
        )
        encode = self.piece_encoder()
        unbatched_ids = [
            encode(self.pre_tokens(word.decode()))
            for word in words.filter(~batchable).to_pylist()
        ]
        indices = (
            np.where(
                batchable,
                np.cumsum(batchable),
                len(batched_ids) + np.cumsum(~batchable),
            )
            - 1
        )
        return pa.concat_arrays(
            [batched_ids, pa.array(unbatched_ids, pa.binary())]
        ).take(indices)


def _is_plain_byte_level(tokenizer: Mapping) -> bool:
    """Return whether the tokenizer is fully defined by its ranks and the byte-level pattern."""
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or tokenizer["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"][left + right] for left, right in merges]
    return (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in tokenizer["added_tokens"])
        and merged_ids == sorted(merged_ids)
    )
