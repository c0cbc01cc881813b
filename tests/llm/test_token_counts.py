"""Test token attribution against a brute-force reference that compares every token with every section."""

from collections import Counter
from itertools import accumulate, pairwise

import pytest
import regex

from gaugewell.llm.token_counts import (
    LEAD_AND_PARAGRAPHS,
    AllocationRule,
    tokens_per_field,
    tokens_per_section,
)
from tests.llm.texts import make_df, make_edge_case_documents


def count_tokens_by_section(
    text: str, pattern: str, rule: AllocationRule, encoder
) -> list[tuple]:
    sections = [
        match.span() for match in regex.finditer(pattern, text) if match[0]
    ] or [(0, 0)]
    byte_to_char = [
        index for index, character in enumerate(text) for _ in character.encode()
    ]
    token_lengths = [
        len(token)
        for token in encoder.decode_tokens_bytes(encoder.encode_ordinary(text))
    ]
    counts, crossing_counts = Counter(), Counter()
    for start, end in pairwise(accumulate(token_lengths, initial=0)):
        start, end = byte_to_char[start], byte_to_char[end - 1] + 1
        overlaps = {
            (a, b): min(b, end) - max(a, start)
            for a, b in sections
            if max(a, start) < min(b, end)
        }
        if overlaps:
            by_position = {
                AllocationRule.FIRST: min(overlaps),
                AllocationRule.LAST: max(overlaps),
            }
            assigned_section = by_position.get(rule, max(overlaps, key=overlaps.get))
            counts[assigned_section] += 1
            crossing_counts[assigned_section] += (
                overlaps[assigned_section] < end - start
            )
    return [
        (
            *span,
            counts[span],
            crossing_counts[span],
            len(token_lengths),
            len(token_lengths) - counts.total(),
        )
        for span in sections
    ]


@pytest.mark.parametrize("rule", AllocationRule)
@pytest.mark.parametrize("pattern", [LEAD_AND_PARAGRAPHS, r"[^ e]{1,2}"])
def test_each_token_is_assigned_to_at_most_one_section(
    spark, vocabulary, whole_text_encoder, pattern, rule
):
    rows = [
        *make_edge_case_documents(),
        (1, "First one. Second one.\n\n\nThird paragraph\n  indented\n"),
    ]
    rows = [
        row
        for row in rows
        if pattern == LEAD_AND_PARAGRAPHS or len(row[1] or "") < 1000
    ]
    counts = tokens_per_section(
        make_df(spark, rows).coalesce(1), vocabulary, pattern, rule
    )
    expected = [
        (doc_id, *stats)
        for doc_id, text in rows
        for stats in count_tokens_by_section(
            text or "", pattern, rule, whole_text_encoder
        )
    ]
    assert Counter(
        map(tuple, counts.drop("section", "section_number").collect())
    ) == Counter(expected)


def test_sections_are_named_by_capture_group(spark, vocabulary):
    counts = tokens_per_section(
        make_df(spark, [(1, "Hello. The world\nends"), (2, None)]), vocabulary
    )
    assert [
        tuple(row)
        for row in counts.select(
            "section_number", "section", "n_tokens", "n_crossing"
        ).collect()
    ] == [
        (0, "lead", 2, 0),
        (1, "paragraph", 3, 1),
        (2, "paragraph", 1, 0),
        (0, None, 0, 0),
    ]


@pytest.mark.parametrize(
    ("separator", "rule", "tokens", "unattributed"),
    [
        ("", AllocationRule.FIRST, [1, 0, 0], 0),
        ("", AllocationRule.MOST, [0, 0, 1], 0),
        ("\n", AllocationRule.MOST, [1, 0, 1], 2),
    ],
)
def test_tokens_of_concatenated_text_are_allocated_to_fields(
    spark, vocabulary, separator, rule, tokens, unattributed
):
    records = make_df(
        spark,
        [(1, "in", None, "formation")],
        "doc_id bigint, title string, text string, lengths string",
    )
    counts = tokens_per_field(
        records, vocabulary, ["title", "text", "lengths"], separator, rule
    ).collect()
    assert [row.n_tokens for row in counts] == tokens and counts[
        0
    ].doc_unattributed == unattributed


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert tokens_per_section(make_df(spark, []), vocabulary).isEmpty()
