"""Tests that sequence packing preserves every token, leaves little unused space and groups documents by BM25 score."""

import math
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gaugewell.llm.packing import BUCKETS, assemble_sequences, pack_documents
from gaugewell.llm.vocabulary import ID_TYPE, Vocabulary, tokenizer_file
from gaugewell.llm.words import truncate_hashes, split_terms
from tests.compare import assert_same_rows
from tests.llm.texts import make_df, make_edge_case_documents, generate_text

EOS_TOKEN_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def pack(spark):
    vocabulary = Vocabulary.from_tokenizer_json(spark, tokenizer_file(TOKENIZER_FILE))
    return lambda documents_df, sequence_length, **options: pack_documents(
        documents_df, vocabulary, sequence_length, EOS_TOKEN_ID, **options
    )


def make_topic_rows() -> list[tuple[int, str]]:
    topics = ("ba be bi", "ko ku ka", "ra ri ro", "su sa so", "ti te tu")
    return [
        (doc_id, generate_text(doc_id, 15 + doc_id % 11, topics[doc_id % 5]))
        for doc_id in range(60)
    ]


def test_packs_every_token_exactly_once_without_gaps(spark, pack):
    rows = [*make_edge_case_documents(), *make_topic_rows()]
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    expected = Counter()
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    actual, sequences = Counter(), defaultdict(list)
    for piece in (
        pack(make_df(spark, rows), 256, shard_bytes=20_000).orderBy("offset").collect()
    ):
        ids = np.frombuffer(piece.ids, ID_TYPE).tolist()
        assert len(ids) == piece.length > 0
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id].append(piece)
    assert actual == expected
    for sequence_id, pieces in sequences.items():
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert offsets == [piece.offset for piece in pieces]
        assert total_length == 256 or (
            total_length < 256 and sequence_id + 1 not in sequences
        )


def test_selects_unused_documents_with_highest_bm25_score_for_seed_document(
    spark, pack
):
    term_counts = {doc_id: Counter(text.split()) for doc_id, text in make_topic_rows()}
    terms = sorted(set().union(*term_counts.values()))
    bucket_by_term = dict(
        zip(terms, truncate_hashes(split_terms(pa.array(terms)).hashes()) % BUCKETS)
    )
    bucket_counts = Counter(
        bucket_by_term[term] for counts in term_counts.values() for term in counts
    )
    doc_freq = {term: bucket_counts[bucket_by_term[term]] for term in bucket_by_term}
    avg_doc_length = sum(counts.total() for counts in term_counts.values()) / len(
        term_counts
    )

    def bm25(seed_id: int, candidate_id: int) -> float:
        length_norm = 1.2 * (
            0.25 + 0.75 * term_counts[candidate_id].total() / avg_doc_length
        )
        idf = {
            term: math.log(
                (len(term_counts) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in term_counts[seed_id]
        }
        return sum(
            max(idf.get(term, 0), 0) * 2.2 * tf / (tf + length_norm)
            for term, tf in term_counts[candidate_id].items()
        )

    unused_ids, topic_matches = set(term_counts), []
    for piece in (
        pack(make_df(spark, make_topic_rows()), 200)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        if piece.offset == 0:
            seed_id = piece.doc_id
        else:
            best_score = max(bm25(seed_id, candidate_id) for candidate_id in unused_ids)
            assert (
                piece.relevance
                == pytest.approx(best_score, rel=2e-3)
                == bm25(seed_id, piece.doc_id)
            )
            topic_matches.append(seed_id % 5 == piece.doc_id % 5)
        unused_ids.discard(piece.doc_id)
    assert np.mean(topic_matches) > 0.8


def test_duplicate_documents_are_distributed_across_shards(spark, pack):
    pieces_df = pack(
        make_df(spark, [(doc_id, generate_text(0, 40)) for doc_id in range(1500)]),
        128,
        shard_bytes=25_000,
    )
    docs_per_shard = Counter(
        piece.sequence_id >> 32 for piece in pieces_df.filter("start = 0").collect()
    )
    assert docs_per_shard.total() == 1500 and max(docs_per_shard.values()) < 90


def test_partitioning_does_not_change_the_result(spark, pack):
    documents_df = make_df(spark, make_topic_rows())
    assert_same_rows(
        *(
            pack(documents_df.repartition(num_partitions), 64, shard_bytes=5000)
            for num_partitions in (1, 5)
        )
    )


def test_sequences_are_assembled_in_piece_order(spark, pack, whole_text_encoder):
    (sequence,) = assemble_sequences(
        pack(make_df(spark, [(2, "second"), (1, "first")]), 16)
    ).collect()
    assert (
        whole_text_encoder.decode(np.frombuffer(sequence.ids, ID_TYPE))
        == "first!second!"
    )
    assert (sequence.doc_ids, sequence.offsets) == ([1, 2], [0, 2])


def test_empty_input_returns_no_pieces(spark, pack):
    assert pack(make_df(spark, []), 16).isEmpty()
