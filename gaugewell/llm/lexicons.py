"""Lexicons of words and word stems: matching their terms in texts, and mining new terms from labelled texts.

A term is the hash of a lowercased word or of its first few bytes (a stem). Its lowest bit is 1 for a stem.
A *sample* is a DataFrame of distinct rows with a ``text`` and its ``label``, from 0 for clean to 1 for toxic.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    least,
    log,
    row_number,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gaugewell.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    reduce_runs,
    lengths_to_run_ids,
    value_counts,
)
from gaugewell.llm.batches import SLICE_ROW_BITS, Columns, map_slices
from gaugewell.llm.steps import materialize_and_clean_shuffle
from gaugewell.llm.words import WordSpans, truncate_hashes, split_terms
from gaugewell.sources.storage import create_small_df

MAX_CANDIDATES = 20_000

_STEM_BYTES = (4, 6)
_PREFILTER_MASK = (1 << 18) - 1
_COUNTING_SLICE_BYTES = 2 * 1024 * 1024
# Minimum number and fraction of toxic texts among the texts that contain a mined term.
_MIN_TOXIC_TEXTS = 3
_MIN_PRECISION = 0.7
# Minimum ratio of a term's distinct contexts (adjacent words) to the toxic texts that contain it.
_MIN_CONTEXT_DIVERSITY = 0.25
# A term must reach this log-likelihood ratio, or rank in the top k terms of at least two toxic texts.
_EVIDENCE_THRESHOLD = 8
_TOP_K_TERMS = 2


class TermHits(NamedTuple):
    """Occurrence counts per (text, term) pair, sorted by text, plus the word count of every text."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    def per_text(self, lexicon: np.ndarray) -> np.ndarray:
        """Count the occurrences of lexicon terms in each text."""
        return np.bincount(
            self.texts, self.counts * np.isin(self.terms, lexicon), len(self.n_words)
        )


class MinedLexicons(NamedTuple):
    """The ``words`` and ``stems`` that indicate toxicity, and the suspected terms ``refuted`` by the labels."""

    words: np.ndarray
    stems: np.ndarray
    refuted: np.ndarray


def build_lexicon(words: str) -> np.ndarray:
    """Return the terms for case-insensitive, whole-word matching of ``words``."""
    return np.unique(truncate_hashes(split_terms(pa.array([words])).hashes()) & ~1)


def _extract_terms(
    words: WordSpans, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all word and stem terms, and the index of each term's source word."""
    term_groups = [(truncate_hashes(hashes) & ~1, np.arange(len(hashes)))]
    for size in _STEM_BYTES:
        eligible = np.flatnonzero(words.lengths >= size)
        term_groups.append(
            (
                truncate_hashes(
                    words.block_hashes(words.starts[eligible], np.array([size]))
                )
                | 1,
                eligible,
            )
        )
    terms, word_idx = map(np.concatenate, zip(*term_groups))
    return terms, word_idx


def _find_occurrences(
    words: WordSpans, hashes: np.ndarray, lexicon: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term and word index of each occurrence of a lexicon term."""
    terms, word_idx = _extract_terms(words, hashes)
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[lexicon & _PREFILTER_MASK] = True
    candidates = np.flatnonzero(prefilter[terms & _PREFILTER_MASK])
    matches = candidates[np.isin(terms[candidates], lexicon)]
    return (
        np.searchsorted(words.offsets, word_idx[matches], "right") - 1,
        terms[matches],
        word_idx[matches],
    )


def find_terms(texts: pa.Array, lexicon: np.ndarray) -> TermHits:
    """Find all lexicon hits in a batch of full texts."""
    words = split_terms(texts)
    text_idx, terms, _ = _find_occurrences(words, words.hashes(), lexicon)
    pairs, counts = np.unique(np.stack([text_idx, terms]), axis=1, return_counts=True)
    return TermHits(*pairs, counts, words.counts)


def collect_hits(sample: DataFrame, lexicon: np.ndarray) -> tuple[TermHits, np.ndarray]:
    """Collect the lexicon hits and labels of a bounded sample to the driver, in deterministic order."""

    def find_batch_hits(batch: pa.RecordBatch) -> Columns:
        hits = find_terms(batch["text"], lexicon)
        offsets = np.searchsorted(hits.texts, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, getattr(hits, name))
            for name in ("terms", "counts")
        }
        return {
            "key": batch["key"],
            "label": batch["label"],
            "n_words": hits.n_words,
            **list_columns,
        }

    schema = "key bigint, label double, n_words bigint, terms array<bigint>, counts array<bigint>"
    table = (
        map_slices(_with_hash_key(sample), find_batch_hits, schema)
        .toArrow()
        .sort_by("key")
    )
    terms, counts = (table[name].combine_chunks() for name in ("terms", "counts"))
    columns = (
        terms.value_parent_indices(),
        terms.flatten(),
        counts.flatten(),
        table["n_words"],
    )
    return (
        TermHits(*(column.to_numpy() for column in columns)),
        table["label"].to_numpy(),
    )


def _with_hash_key(sample: DataFrame) -> DataFrame:
    return sample.select("text", "label", xxhash64("text", "label").alias("key"))


def _find_candidate_terms(sample: DataFrame) -> np.ndarray:
    """Return the terms that occur mostly in toxic texts, limited to the top ``MAX_CANDIDATES`` by toxic count."""

    def count_terms(batch: pa.RecordBatch) -> Columns:
        words = split_terms(batch["text"])
        terms, word_idx = _extract_terms(words, words.hashes())
        pairs, _ = value_counts(
            terms.view(np.uint64) << SLICE_ROW_BITS
            | lengths_to_run_ids(words.counts).view(np.uint64)[word_idx]
        )
        terms, doc_freq = value_counts(truncate_hashes(pairs))
        labels = batch["label"].to_numpy()[
            (pairs & (1 << SLICE_ROW_BITS) - 1).view(np.int64)
        ]
        return {
            "term": terms,
            "texts": doc_freq,
            "toxic": reduce_runs(
                np.add, labels, lengths_to_offsets(doc_freq), np.float64
            ),
        }

    totals = (
        map_slices(
            sample,
            count_terms,
            "term bigint, texts bigint, toxic double",
            _COUNTING_SLICE_BYTES,
        )
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.round(F.sum("toxic"), 1).alias("toxic"))
        .filter(
            (col("toxic") >= _MIN_TOXIC_TEXTS)
            & (col("toxic") >= _MIN_PRECISION * col("texts"))
        )
    )
    return np.array(
        [
            row.term
            for row in totals.orderBy(desc("toxic"), "term").take(MAX_CANDIDATES)
        ],
        np.int64,
    )


def _find_term_contexts(sample: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """Return one row per text and matched term. ``context`` hashes the words around the term's first occurrence."""

    def extract_contexts(batch: pa.RecordBatch) -> Columns:
        words = split_terms(batch["text"])
        hashes = words.hashes()
        text_idx, terms, word_idx = _find_occurrences(words, hashes, lexicon)
        (text_idx, terms), first = np.unique(
            np.stack([text_idx, terms]), axis=1, return_index=True
        )
        prev_hash = hashes.take(word_idx[first] - 1, mode="clip") * (
            word_idx[first] > words.offsets[text_idx]
        )
        next_hash = hashes.take(word_idx[first] + 1, mode="clip") * (
            word_idx[first] + 1 < words.offsets[text_idx + 1]
        )
        context = truncate_hashes(prev_hash * GOLDEN_GAMMA + next_hash)
        return {
            "key": batch["key"].take(text_idx),
            "label": batch["label"].take(text_idx),
            "term": terms,
            "context": context,
        }

    return map_slices(
        _with_hash_key(sample),
        extract_contexts,
        "key bigint, label double, term bigint, context bigint",
    )


def _log_likelihood_ratio(n_toxic: Column, n_clean: Column, base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's precision (its fraction of toxic texts) against the base rate.

    The result is null unless the precision reaches ``_MIN_PRECISION`` and exceeds the base rate.
    """
    precision = try_divide(n_toxic, n_toxic + n_clean)
    llr = n_toxic * log(precision / base_rate) + zeroifnull(
        n_clean * log((1 - precision) / (1 - base_rate))
    )
    return when((precision >= _MIN_PRECISION) & (precision > base_rate), llr)


def mine_lexicons(sample: DataFrame, seed_terms: np.ndarray) -> MinedLexicons:
    """Mine the terms that predict toxicity in a sample, and find the ``seed_terms`` that occur mostly in clean texts.

    Every rare word in a heavily duplicated toxic text correlates with toxicity. Such spurious terms always have the
    same adjacent words, so a term's toxic count is capped at its number of distinct contexts in toxic texts.
    """
    occurrences = materialize_and_clean_shuffle(
        _find_term_contexts(
            sample, np.union1d(_find_candidate_terms(sample), seed_terms)
        )
    )
    base_rate = sample.agg((zeroifnull(F.sum("label")) + 1) / (count("*") + 2)).first()[
        0
    ]
    is_toxic = col("label") >= 0.5
    contexts = occurrences.groupBy(
        "term", when(is_toxic, col("context")).alias("context")
    ).agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    n_toxic, n_clean = (F.round(F.sum(name), 1) for name in ("toxic", "clean"))
    n_toxic_capped = least(n_toxic, count("context"))
    is_eligible = (n_toxic_capped >= _MIN_TOXIC_TEXTS) & (
        n_toxic_capped >= _MIN_CONTEXT_DIVERSITY * n_toxic
    )
    evidence = when(
        is_eligible, _log_likelihood_ratio(n_toxic_capped, n_clean, base_rate)
    ).alias("evidence")
    term_stats = (
        contexts.groupBy("term")
        .agg(evidence, (n_clean > n_toxic).alias("mostly_clean"))
        .collect()
    )

    scored_terms = [
        {"term": row.term, "evidence": row.evidence}
        for row in term_stats
        if row.evidence is not None
    ]
    rank_window = Window.partitionBy("key", col("term") % 2).orderBy(
        desc("evidence"), desc("term")
    )
    term_selection = (
        occurrences.filter(is_toxic)
        .join(
            broadcast(
                create_small_df(
                    sample.sparkSession, scored_terms, "term bigint, evidence double"
                )
            ),
            "term",
        )
        .withColumn("among_strongest", row_number().over(rank_window) <= _TOP_K_TERMS)
        .groupBy("term")
        .agg(
            (
                (count_if("among_strongest") > 1)
                | (F.max("evidence") >= _EVIDENCE_THRESHOLD)
            ).alias("chosen")
        )
    )
    selected = np.array(
        sorted(row.term for row in term_selection.filter("chosen").collect()), np.int64
    )
    refuted = np.intersect1d(
        np.array([row.term for row in term_stats if row.mostly_clean], np.int64),
        seed_terms,
    )
    return MinedLexicons(
        selected[selected % 2 == 0], selected[selected % 2 == 1], refuted
    )
