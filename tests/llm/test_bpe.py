"""Tests that chunked and per-word BPE encoding match whole-text encoding."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugewell.llm import bpe
from gaugewell.llm.vocabulary import ID_TYPE, Vocabulary, tokenizer_file
from tests.llm.texts import make_df, make_edge_case_documents

# Fragments whose pre-tokenization depends on the surrounding text or on the Unicode version.
FRAGMENTS = (
    *"'ls \n\té1!🙂\u00a0€\U000323b0\U00011de0",
    "'ll",
    "re",
    "  ",
    "\n\n",
    "word",
    "234",
)


def make_edge_case_rows() -> list[tuple[int, str]]:
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 80))))
        for doc_id in range(150)
    ]
    return [
        *rows,
        rows[5],
        (None, rows[6][1]),
        (None, rows[6][1]),
        (7, "a b c d e f " + "x" * 100 + " g h i j k l"),
    ]


def encode_with_spark(spark, rows, vocabulary, **chunk_options) -> Counter:
    result_df = bpe.encode_documents(make_df(spark, rows), vocabulary, **chunk_options)
    result_df = result_df.withColumn("decoded", bpe.decode("ids", vocabulary))
    return Counter(
        (doc_id, tuple(np.frombuffer(ids, ID_TYPE)), bytes(text))
        for doc_id, ids, text in result_df.collect()
    )


def encode_with_reference(rows, encoder: tiktoken.Encoding) -> Counter:
    return Counter(
        (doc_id, tuple(encoder.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_edge_case_texts_match_reference_and_round_trip(
    spark, vocabulary, whole_text_encoder
):
    assert encode_with_spark(
        spark, make_edge_case_documents(), vocabulary
    ) == encode_with_reference(make_edge_case_documents(), whole_text_encoder)


@pytest.mark.parametrize(
    ("chunk_chars", "overlap"), [(1, 1), (7, 4), (16, 16), (25, 12)]
)
def test_chunk_size_does_not_change_token_ids(
    spark, vocabulary, whole_text_encoder, chunk_chars, overlap
):
    rows = make_edge_case_rows()
    result = encode_with_spark(
        spark, rows, vocabulary, chunk_chars=chunk_chars, overlap=overlap
    )
    assert result == encode_with_reference(rows, whole_text_encoder)


def test_pretokenization_matches_reference_across_code_points(
    spark, vocabulary, whole_text_encoder
):
    """A contraction is one token after a letter or digit, and two after any other symbol."""
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    rows = [
        (
            doc_id,
            "".join(f"{chr(code_point)}'s" for code_point in code_points[doc_id::50]),
        )
        for doc_id in range(50)
    ]
    assert encode_with_spark(spark, rows, vocabulary) == encode_with_reference(
        rows, whole_text_encoder
    )


def test_chunks_with_misaligned_token_boundaries_are_encoded_together(spark, ranks):
    digit_group_pattern = r"\p{N}{1,3}|[^\p{N}]+"
    rows = [
        (1, "x" + "1234567890" * 20),
        (2, "ab 12 cd 34 ef 56 gh " + "9876543210" * 9 + " tail"),
    ]
    encoder = tiktoken.Encoding(
        "threes", pat_str=digit_group_pattern, mergeable_ranks=ranks, special_tokens={}
    )
    result = encode_with_spark(
        spark,
        rows,
        Vocabulary(spark, ranks, digit_group_pattern),
        chunk_chars=14,
        overlap=12,
    )
    assert result == encode_with_reference(rows, encoder)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_deduplicated_word_encoding_matches_reference(
    vocabulary, whole_text_encoder, texts
):
    ids, offsets = vocabulary.encode_texts(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        *map(whole_text_encoder.encode_ordinary, texts)
    ]


def test_decode_preserves_incomplete_utf8_sequences(spark, vocabulary, ranks):
    ids_df = make_df(
        spark, [(np.array([ranks[b"\xc3"]], ID_TYPE).tobytes(),), (None,)], "ids binary"
    )
    assert [
        row[0] for row in ids_df.select(bpe.decode("ids", vocabulary)).collect()
    ] == [b"\xc3", b""]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert not encode_with_spark(spark, [], vocabulary)


def test_rejects_non_byte_level_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_tokenizer_json(spark, tokenizer_file("word_bpe_49k.json"))
