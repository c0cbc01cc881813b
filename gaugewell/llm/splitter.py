"""Pre-tokenization that reproduces the split points of tiktoken, which does not expose its pre-tokens.

The ``regex`` module and tiktoken each bundle their own Unicode version, so a recently assigned character can be a
letter in one and unassigned in the other. For splitting, it is replaced with a placeholder that both classify alike.
"""

import re
import sys
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import regex
import tiktoken

# Character classes that grow between Unicode versions, each mapped to a long-established member.
_CLASS_REPRESENTATIVES = {r"\p{L}": "あ", r"\p{N}": "½"}
_NONCHARACTER = chr(0xFDD0)
_SURROGATES = slice(0xD800, 0xE000)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _compile_char_class(code_points: np.ndarray) -> re.Pattern:
    """Compile a pattern matching the sorted code points. A bounding range comes first to skip most text quickly."""
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    return re.compile(f"[{chr(code_points[0])}-{chr(code_points[-1])}](?<=[{ranges}])")


def _find_char_class_mismatches() -> Iterator[tuple[re.Pattern, str]]:
    """Yield (pattern, placeholder) pairs for the characters that ``regex`` and tiktoken classify differently."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = np.delete(code_points, _SURROGATES).tobytes().decode("utf-32-le")
    byte_ranks = {bytes([code]): code for code in range(256)}
    regex_classes, tiktoken_classes = np.full(
        (2, len(code_points)), ord(_NONCHARACTER), np.uint16
    )
    for char_class, representative in _CLASS_REPRESENTATIVES.items():
        # The encoder acts as a filter because it skips characters that its pattern does not match.
        encoder = tiktoken.Encoding(
            "sieve", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_classes[
            _code_points(encoder.decode(encoder.encode_ordinary(all_chars)))
        ] = ord(representative)
        regex_classes[
            _code_points("".join(regex.findall(f"{char_class}+", all_chars)))
        ] = ord(representative)
    mismatches = np.flatnonzero(regex_classes != tiktoken_classes)
    for placeholder in np.unique(tiktoken_classes[mismatches]):
        yield _compile_char_class(
            mismatches[tiktoken_classes[mismatches] == placeholder]
        ), chr(placeholder)


class PreTokenizer:
    """Splits text into pre-tokens using ``pattern``, which must match every character of the text."""

    def __init__(self, pattern: str):
        self.pattern = pattern
        self._pieces = regex.compile(pattern)
        self._stand_ins = list(_find_char_class_mismatches())

    def split(self, text: str, start: int = 0) -> list[str]:
        """Split ``text`` into pre-tokens, beginning at character offset ``start``."""
        normalized = text
        if not text.isascii():
            for mismatch_pattern, placeholder in self._stand_ins:
                normalized = mismatch_pattern.sub(placeholder, normalized)
        pieces = self._pieces.findall(normalized, start)
        if normalized == text:
            return pieces
        return [
            text[begin:end]
            for begin, end in pairwise(accumulate(map(len, pieces), initial=start))
        ]
