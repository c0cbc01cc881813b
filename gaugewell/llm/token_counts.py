"""Token counts per section or field, consistent with tokenizing the whole document.

Encoding each part separately miscounts tokens at the boundaries. Instead, each document is encoded once and its
tokens' character spans are joined to the spans of its parts. The join runs within one task, so no tokens are shuffled.
"""

from collections.abc import Callable, Iterable, Sequence
from enum import Enum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat_ws, length

from gaugewell.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    reduce_runs,
    lengths_to_run_ids,
)
from gaugewell.llm.batches import Columns, byte_view, map_slices, sanitize_text
from gaugewell.llm.vocabulary import ENCODING_SLICE_BYTES, Vocabulary

# Matches the first sentence, then the rest of each line. Both include trailing whitespace.
LEAD_AND_PARAGRAPHS = r"(?P<lead>\A[^.!?\n]*[.!?]*\s*)|(?P<paragraph>[^\n]+\s*)"

_COUNTS_SCHEMA = (
    "section_number int, section string, start bigint, end bigint, n_tokens bigint, n_crossing bigint, "
    "doc_tokens bigint, doc_unattributed bigint"
)


class AllocationRule(Enum):
    """How to allocate a token that overlaps several parts. ``MOST`` breaks ties by choosing the earlier part."""

    FIRST = "first"
    LAST = "last"
    MOST = "most characters"


class _Spans(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray


# Maps a batch to a list of (name, start, end) character spans for each text.
_Layout = Callable[[pa.RecordBatch], Iterable[list[tuple[str, int, int]]]]


def _token_spans(texts: pa.Array, vocabulary: Vocabulary) -> tuple[_Spans, np.ndarray]:
    """Return each token's character span in the concatenated texts, and the token count per text.

    A span includes every character that has at least one byte in the token.
    """
    ids, offsets = vocabulary.encode_texts(texts)
    cumulative_chars = np.cumsum(byte_view(texts)[0] & 0xC0 != 0x80, dtype=np.int32)
    byte_offsets = vocabulary.byte_offsets(ids)
    return _Spans(
        cumulative_chars[byte_offsets[:-1]] - 1, cumulative_chars[byte_offsets[1:] - 1]
    ), np.diff(offsets)


def _allocate_tokens(
    tokens: _Spans, parts: _Spans, rule: AllocationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Join two sorted interval lists and count each part's contained tokens and allocated boundary-crossing tokens."""
    overlap_start = np.searchsorted(tokens.ends, parts.starts, "right")
    overlap_end = np.where(
        parts.starts < parts.ends,
        np.searchsorted(tokens.starts, parts.ends),
        overlap_start,
    )
    contained_start = np.searchsorted(tokens.starts, parts.starts).clip(
        overlap_start, overlap_end
    )
    contained_end = np.searchsorted(tokens.ends, parts.ends, "right").clip(
        contained_start, overlap_end
    )

    n_leading = contained_start - overlap_start
    n_trailing = overlap_end - contained_end
    token = np.concatenate(
        [
            concat_ranges(overlap_start, n_leading),
            concat_ranges(contained_end, n_trailing),
        ]
    )
    part = np.concatenate(
        [lengths_to_run_ids(n_leading), lengths_to_run_ids(n_trailing)]
    )
    overlap = np.minimum(tokens.ends[token], parts.ends[part]) - np.maximum(
        tokens.starts[token], parts.starts[part]
    )
    sort_key = {
        AllocationRule.FIRST: part,
        AllocationRule.LAST: -part,
        AllocationRule.MOST: -overlap,
    }[rule]
    order = np.lexsort((part, sort_key, token))
    assigned_parts = part[order[np.unique(token[order], return_index=True)[1]]]
    return contained_end - contained_start, np.bincount(
        assigned_parts, minlength=len(parts.starts)
    )


def _count_tokens_per_part(
    df: DataFrame, layout: _Layout, vocabulary: Vocabulary, rule: AllocationRule
) -> DataFrame:
    def count_tokens(batch: pa.RecordBatch) -> Columns:
        layouts = [parts or [(None, 0, 0)] for parts in layout(batch)]
        names, starts, ends = zip(*(part for parts in layouts for part in parts))
        n_parts = np.array([len(parts) for parts in layouts])
        doc_idx = lengths_to_run_ids(n_parts)
        offsets = lengths_to_offsets(pc.utf8_length(batch["text"]).to_numpy())[doc_idx]
        tokens, totals = _token_spans(batch["text"], vocabulary)
        contained, crossing = _allocate_tokens(
            tokens, _Spans(*(np.array([starts, ends]) + offsets).astype(np.int32)), rule
        )
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "section_number": concat_ranges(0, n_parts),
            "section": names,
            "start": starts,
            "end": ends,
            "n_tokens": contained + crossing,
            "n_crossing": crossing,
            "doc_tokens": totals[doc_idx],
            "doc_unattributed": (
                totals
                - reduce_runs(np.add, contained + crossing, lengths_to_offsets(n_parts))
            )[doc_idx],
        }

    return map_slices(
        df,
        count_tokens,
        f"{df.select('doc_id').schema.toDDL()}, {_COUNTS_SCHEMA}",
        ENCODING_SLICE_BYTES,
    )


def tokens_per_section(
    documents: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = LEAD_AND_PARAGRAPHS,
    rule: AllocationRule = AllocationRule.MOST,
) -> DataFrame:
    """Return one row of token counts per non-empty match of ``pattern``; ``section`` is the matched group's name.

    ``start`` and ``end`` are code point offsets. ``n_tokens`` includes the ``n_crossing`` tokens that cross the
    section's boundary and are allocated to it by ``rule``. A document's ``doc_tokens`` equals the sum of its
    ``n_tokens`` plus ``doc_unattributed``, the number of tokens that overlap no section.

    A document without sections, such as a null or empty one, produces one row with a null ``section`` and no tokens.
    Duplicate rows and null ids are counted normally. Other columns are ignored, and empty input produces no rows.
    """
    section_regex = regex.compile(pattern)

    def find_sections(batch: pa.RecordBatch) -> Iterable[list[tuple[str, int, int]]]:
        for text in batch["text"].to_pylist():
            yield [
                (match.lastgroup or "section", *match.span())
                for match in section_regex.finditer(text)
                if match[0]
            ]

    return _count_tokens_per_part(
        documents.select("doc_id", sanitize_text().alias("text")),
        find_sections,
        vocabulary,
        rule,
    )


def tokens_per_field(
    records: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AllocationRule = AllocationRule.MOST,
) -> DataFrame:
    """Count tokens like ``tokens_per_section``, over the string columns ``fields`` concatenated with ``separator``.

    Each field produces one row, and null fields are treated as empty. Separator-only tokens are unattributed.
    """
    values = [sanitize_text(field) for field in fields]
    lengths = array(*map(length, values))
    documents = records.select(
        "doc_id", concat_ws(separator, *values).alias("text"), lengths.alias("lengths")
    )

    def compute_field_spans(
        batch: pa.RecordBatch,
    ) -> Iterable[list[tuple[str, int, int]]]:
        field_lengths = batch["lengths"].flatten().to_numpy().reshape(-1, len(fields))
        ends = np.cumsum(field_lengths + len(separator), axis=1) - len(separator)
        return (
            list(zip(fields, *spans))
            for spans in zip((ends - field_lengths).tolist(), ends.tolist())
        )

    return _count_tokens_per_part(documents, compute_field_spans, vocabulary, rule)
