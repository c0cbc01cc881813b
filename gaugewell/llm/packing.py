"""Packing related documents into training sequences by lexical retrieval (Staniszewski et al., AAAI 2025).

The first pass over the corpus computes BM25 statistics and the size of every topic. The second tokenises each document
and assigns it, by topic, to one of many equally sized shards. Each shard is then packed using its own inverted index.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from gaugewell.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_runs,
    lengths_to_run_ids,
)
from gaugewell.llm.batches import (
    Columns,
    pack_binary_runs,
    byte_view,
    map_batches,
    map_slices,
    iter_slices,
    sanitize_text,
)
from gaugewell.llm.vocabulary import ENCODING_SLICE_BYTES, ID_TYPE, Vocabulary
from gaugewell.llm.words import HashCounts, split_terms, count_hashes

SHARD_BYTES = 2 * 1024 * 1024
# Number of hash buckets for counting terms and topics. Bounds the statistics at 12 MB for any corpus.
BUCKETS = 1 << 20

# Standard BM25 parameters for term frequency saturation and length normalisation.
_BM25_K1 = 1.2
_BM25_B = 0.75
# Per-document overhead added to the text size, which limits the number of tiny documents in a shard.
_DOCUMENT_BYTES = 256
_TOPIC_WORD_LENGTH_CAP = 12


class _TextFeatures(NamedTuple):
    """Term counts for a batch of texts, plus each text's word count, topic bucket and size in bytes with overhead."""

    terms: HashCounts
    lengths: np.ndarray
    topics: np.ndarray
    loads: np.ndarray


class _Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int
    relevance: float


class InvertedIndex:
    """BM25 posting lists for one shard, built from each document's distinct terms and their weights."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray):
        keys = np.sort(
            terms.astype(np.uint64) << 32 | np.arange(len(terms), dtype=np.uint64)
        )
        term_order = (keys & 0xFFFFFFFF).view(np.int64)
        list_starts = np.flatnonzero(np.diff((keys >> 32).view(np.int64), prepend=-1))
        list_lengths = np.diff(list_starts, append=len(terms))
        list_ids = np.empty(len(terms), np.int64)
        list_ids[term_order] = lengths_to_run_ids(list_lengths)
        # Skip query terms that occur in only one document, since they cannot match any other.
        shared = np.flatnonzero(list_lengths[list_ids] > 1)
        self._offsets = np.searchsorted(shared, offsets).tolist()
        self._starts = list_starts[list_ids[shared]]
        self._lengths = list_lengths[list_ids[shared]]
        self._documents = lengths_to_run_ids(np.diff(offsets))[term_order]
        self._weights = weights[term_order].astype(np.float64)

    def scores(self, query_idx: int) -> np.ndarray:
        """Score the other documents against a query made of all terms of the document at ``query_idx``."""
        query_terms = slice(self._offsets[query_idx], self._offsets[query_idx + 1])
        postings = concat_ranges(self._starts[query_terms], self._lengths[query_terms])
        return np.bincount(
            self._documents[postings], self._weights[postings], len(self._offsets) - 1
        )


def _extract_text_features(texts: pa.Array) -> _TextFeatures:
    """Extract the features used for BM25 weighting and shard assignment.

    The topic is a MinHash weighted towards long words: the more of them two texts share, the likelier it is to match.
    """
    words = split_terms(texts)
    hashes = words.hashes()
    weighted_hashes = hashes / np.minimum(words.lengths, _TOPIC_WORD_LENGTH_CAP) ** 2
    topics = (
        mix64(
            reduce_runs(np.minimum, weighted_hashes, words.offsets, np.float64).view(
                np.uint64
            )
        )
        % BUCKETS
    )
    doc_bytes = pc.binary_length(texts).to_numpy().astype(np.int64) + _DOCUMENT_BYTES
    return _TextFeatures(
        count_hashes(hashes, words.counts),
        words.counts,
        topics.view(np.int64),
        doc_bytes,
    )


def _allocate_counters() -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a zeroed array and four views of it: documents per term, bytes per topic, document count, word count."""
    counters = np.zeros(2 * BUCKETS + 2, np.int64)
    return counters, np.split(counters, [BUCKETS, 2 * BUCKETS, 2 * BUCKETS + 1])


def _accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counters, (doc_freq, topic_bytes, n_docs, n_words) = _allocate_counters()
    for texts in (batch["text"] for batch in batches):
        for features in (
            _extract_text_features(texts[rows]) for rows in iter_slices(texts)
        ):
            np.add.at(doc_freq, features.terms.hashes & BUCKETS - 1, 1)
            np.add.at(topic_bytes, features.topics, features.loads)
            n_docs += len(features.lengths)
            n_words += features.lengths.sum()
    nonzero_idx = np.flatnonzero(counters)
    yield {"counter": nonzero_idx, "amount": counters[nonzero_idx]}


def _compute_corpus_statistics(
    texts: DataFrame,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the inverse document frequencies, the mean word count and the cumulative byte offsets of the topics."""
    partial_counts = map_batches(
        texts.select("text"), _accumulate_counts, "counter int, amount bigint"
    )
    totals = (
        partial_counts.groupBy("counter").agg(F.sum("amount").alias("amount")).toArrow()
    )
    counters, (doc_freq, topic_bytes, n_docs, n_words) = _allocate_counters()
    counters[totals["counter"].to_numpy()] = totals["amount"].to_numpy()
    odds = (n_docs - doc_freq + 0.5) / (doc_freq + 0.5)
    return (
        np.log(odds.clip(1)).astype(np.float32),
        max(n_words.item(), 1) / max(n_docs.item(), 1),
        lengths_to_offsets(topic_bytes),
    )


def _fill_windows(
    doc_lengths: list[int], index: InvertedIndex, window: int
) -> Iterator[_Piece]:
    """Greedily fill each window with the unused documents that score highest against its seed document.

    A document that overflows a window becomes the seed of the next one.
    """
    used_mask = np.zeros(len(doc_lengths))
    position = seed_idx = 0
    scores = None
    for _ in doc_lengths:
        if position % window == 0:
            scores = used_mask
        elif scores is None:
            scores = index.scores(seed_idx) + used_mask
        doc_idx = int(scores.argmax())
        relevance = scores[doc_idx]
        scores[doc_idx] = used_mask[doc_idx] = -np.inf
        start = 0
        while start < doc_lengths[doc_idx]:
            sequence_idx, offset = divmod(position, window)
            if offset == 0:
                seed_idx, scores = doc_idx, None
            length = min(doc_lengths[doc_idx] - start, window - offset)
            yield _Piece(doc_idx, start, length, sequence_idx, offset, relevance)
            start = start + length
            position = position + length


def _pack_shard(
    shard: pa.Table, window: int, eos_id: int, id_dtype: np.dtype
) -> pa.Table:
    batch = (
        shard.sort_by([("doc_id", "ascending"), ("draw", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    terms, term_offsets = byte_view(batch["terms"])
    index = InvertedIndex(
        terms.view(np.uint32),
        byte_view(batch["weights"])[0].view(np.float16),
        term_offsets // 4,
    )
    ids, id_offsets = byte_view(batch["ids"])
    id_offsets //= id_dtype.itemsize
    ids = np.insert(ids.view(id_dtype).astype(ID_TYPE), id_offsets[1:], eos_id)
    doc_lengths = np.diff(id_offsets) + 1
    pieces = _Piece(
        *map(np.array, zip(*sorted(_fill_windows(doc_lengths.tolist(), index, window))))
    )
    return pa.table(
        {
            "doc_id": batch["doc_id"].take(pieces.document),
            "start": pieces.start,
            "length": pieces.length,
            "ids": pack_binary_runs(ids, lengths_to_offsets(pieces.length)),
            "doc_tokens": doc_lengths[pieces.document],
            "sequence_id": (batch["shard"][0].as_py() << 32) + pieces.sequence,
            "offset": pieces.offset,
            "relevance": pa.array(
                pieces.relevance, pa.float64(), mask=pieces.offset == 0
            ),
        }
    )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    window: int,
    eos_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack each text's token ids, followed by ``eos_id``, into sequences of ``window`` tokens.

    Returns one row per piece. A piece holds ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at
    ``start``, as little-endian unsigned 32-bit ``ids``. It is placed at ``offset`` in ``sequence_id``. The piece at
    offset 0 is the seed; the others carry their BM25 ``relevance`` to it. Only the last sequence of a shard can be
    short. Retrieval is limited to the seed's shard of about ``shard_bytes`` of text. A larger topic, such as a big
    group of duplicates, is split across several shards.

    A null or empty text is encoded as just ``eos_id``. Duplicate rows and null ids are packed like any other row, and
    ties go to the smaller id. Other columns are ignored, empty input gives empty output, and the result does not
    depend on partitioning.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be positive")
    texts = documents.select(
        "doc_id",
        sanitize_text().alias("text"),
        xxhash64("doc_id", "text").alias("draw"),
    )
    broadcast_stats = documents.sparkSession.sparkContext.broadcast(
        _compute_corpus_statistics(texts)
    )
    id_dtype = np.min_scalar_type(vocabulary.size - 1)

    def build_index_entries(batch: pa.RecordBatch) -> pa.RecordBatch:
        idf, mean_length, topic_offsets = broadcast_stats.value
        features = _extract_text_features(batch["text"])
        term_idf = idf[features.terms.hashes & BUCKETS - 1]
        nonzero_idx = np.flatnonzero(term_idf)
        text_idx, terms, term_freq = (column[nonzero_idx] for column in features.terms)
        length_norm = _BM25_K1 * (
            1 - _BM25_B + _BM25_B * features.lengths / mean_length
        )
        weights = (
            term_idf[nonzero_idx]
            * term_freq
            * (_BM25_K1 + 1)
            / (term_freq + length_norm[text_idx])
        )
        offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
        start = topic_offsets[features.topics]
        end = topic_offsets[features.topics + 1]
        return pa.record_batch(
            {
                "shard": (start + batch["draw"].to_numpy() % np.maximum(end - start, 1))
                // shard_bytes,
                "terms": pack_binary_runs(terms.astype(np.uint32), offsets),
                "weights": pack_binary_runs(weights.astype(np.float16), offsets),
            }
        )

    def tokenize_and_index(batch: pa.RecordBatch) -> Columns:
        entries = pa.concat_batches(
            [build_index_entries(batch[rows]) for rows in iter_slices(batch["text"])]
        )
        ids, offsets = vocabulary.encode_texts(batch["text"])
        doc_columns = {
            "doc_id": batch["doc_id"],
            "draw": batch["draw"],
            "ids": pack_binary_runs(ids.astype(id_dtype), offsets),
        }
        return doc_columns | dict(zip(entries.column_names, entries.columns))

    doc_id_ddl = texts.select("doc_id").schema.toNullable().toDDL()
    tokenized_schema = f"{doc_id_ddl}, draw bigint, ids binary, shard bigint, terms binary, weights binary"
    packed_schema = (
        f"{doc_id_ddl}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, "
        "relevance double"
    )
    shards = map_slices(
        texts, tokenize_and_index, tokenized_schema, ENCODING_SLICE_BYTES
    ).groupBy("shard")
    return shards.applyInArrow(
        lambda shard: _pack_shard(shard, window, eos_id, id_dtype), packed_schema
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
