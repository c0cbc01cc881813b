"""Language identification with one Bloom filter of character n-grams per language, stored bit-sliced.

Row r of the table holds bit r of every language's filter. Three lookups and two ANDs therefore give the bitmask of
all languages that contain an n-gram, regardless of the number of languages.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    explode,
    expr,
    get,
    lit,
    shiftleft,
    shiftright,
    struct,
)

from gaugewell.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    reduce_runs,
    value_counts,
)
from gaugewell.llm.batches import (
    Columns,
    apply_to_slices,
    byte_view,
    map_batches,
    iter_slices,
    sanitize_text,
)
from gaugewell.llm.words import build_translation_table, normalize_text
from gaugewell.sources.storage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Each Bloom filter probe uses a separate bit field of the n-gram's 64-bit hash.
_NUM_PROBES = 3
_PROBE_BITS = 21
_SPACE = ord(" ")
_LETTERS_ONLY = build_translation_table(string.ascii_letters)
_PREDICTION_SCHEMA = "lang_pred string, score double"


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram hash per letter, and each text's offset into those hashes.

    An n-gram covers the letter, the preceding character and the next two characters within the same word.
    """
    padded = pc.binary_join_element_wise(
        "", normalize_text(texts).cast(pa.string()), " "
    )
    letters = byte_view(padded)[0].tobytes().translate(_LETTERS_ONLY).decode() + "  "
    code_points = np.frombuffer(letters.encode("utf-32-le"), "<u4")
    letter_idx = np.flatnonzero(code_points != _SPACE)
    bigrams = np.ndarray(
        len(code_points) - 1, "<u8", code_points, strides=(code_points.itemsize,)
    )
    next_bigrams = np.where(
        code_points[letter_idx + 1] == _SPACE, 0, bigrams[letter_idx + 1]
    )
    text_starts = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    return mix64(
        bigrams[letter_idx - 1] * GOLDEN_GAMMA + next_bigrams
    ), np.searchsorted(letter_idx, text_starts)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters: bit b of ``slices[s, r]`` is bit r of the filter for language ``8 * s + b``."""

    languages: tuple[str, ...]
    slices: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        return np.array(
            [
                (self.slices[i // 8] >> i % 8 & 1).mean() ** _NUM_PROBES
                for i in range(len(self.languages))
            ]
        )

    def _popcounts(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the n-grams that match each language's filter, per language and text."""
        row_mask = self.slices.shape[1] - 1
        probes = [
            (ngrams >> probe * _PROBE_BITS & row_mask).view(np.int64)
            for probe in range(_NUM_PROBES)
        ]
        masks = [
            reduce(np.bitwise_and, (table[rows] for rows in probes))
            for table in self.slices
        ]
        hits_by_language = (
            masks[i // 8] >> i % 8 & 1 for i in range(len(self.languages))
        )
        return np.array(
            [reduce_runs(np.add, hits, offsets, np.int32) for hits in hits_by_language]
        )

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred``, the language matching the most n-grams of the full text, and its ``score``.

        The score is the fraction of matching n-grams, corrected for false positives. Ties go to the first language.
        Null texts and texts without letters get ``und`` with score 0, as does every text if no language was trained.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        fp_rates = self.false_positive_rates()[:, None]

        def predict_batch(texts: pa.Array) -> pa.Array:
            ngrams, offsets = _hash_ngrams(texts)
            hit_rates = self._popcounts(ngrams, offsets) / np.diff(offsets).clip(1)
            adjusted = (hit_rates - fp_rates) / (1 - fp_rates).clip(1e-9)
            has_letter = pc.match_substring_regex(texts, r"\pL")
            language = pc.if_else(
                has_letter,
                pa.array(self.languages).take(adjusted.argmax(axis=0)),
                UNDETERMINED,
            )
            score = pc.if_else(has_letter, adjusted.max(axis=0).clip(0, 1), 0.0)
            return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])

        return apply_to_slices(sanitize_text(text), predict_batch, _PREDICTION_SCHEMA)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = map(
                np.concatenate,
                zip(
                    *(
                        value_counts(_hash_ngrams(texts[rows])[0])
                        for rows in iter_slices(texts)
                    )
                ),
            )
            ngrams, inverse = np.unique(ngrams.view(np.int64), return_inverse=True)
            totals = np.bincount(inverse, counts).astype(np.int64)
            yield {
                "lang": pa.repeat(language, len(ngrams)),
                "ngram": ngrams,
                "count": totals,
            }


def train_filters(
    documents: DataFrame,
    min_share: float = 1e-5,
    min_ratio: float = 0.25,
    row_bits: int = 20,
) -> LanguageBloomFilters:
    """Train the filters on the full ``text`` of every row with a non-null ``lang``.

    An n-gram is added to a language's filter only if it makes up at least ``min_share`` of that language's n-grams,
    so filters do not saturate as the corpus grows. Its relative frequency must also be at least ``min_ratio`` times
    that in any other language, which excludes foreign quotations and boilerplate. The table uses ``2 ** row_bits``
    bytes per eight languages.

    Duplicate rows are counted each time. Texts without letters contribute nothing, and other columns are ignored.
    """
    if not 1 <= row_bits <= _PROBE_BITS:
        raise ValueError(f"row_bits must lie between 1 and {_PROBE_BITS}")
    labelled = documents.select("lang", sanitize_text().alias("text")).filter(
        col("lang").isNotNull()
    )
    counts = map_batches(
        labelled, _count_ngrams, "lang string, ngram bigint, count bigint"
    )
    counts = materialize(
        counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    )
    totals = dict(
        counts.groupBy("lang")
        .agg(F.sum("count"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    slices = np.zeros(((len(totals) + 7) // 8, 1 << row_bits), np.uint8)
    if totals:
        filter_bytes = _compute_filter_bytes(
            counts, totals, min_share, min_ratio, row_bits
        ).toArrow()
        slices.reshape(-1)[filter_bytes["cell"].to_numpy()] = filter_bytes[
            "bits"
        ].to_numpy()
    return LanguageBloomFilters(tuple(totals), slices)


def _compute_filter_bytes(
    counts: DataFrame,
    totals: dict[str, int],
    min_share: float,
    min_ratio: float,
    row_bits: int,
) -> DataFrame:
    """Return the non-zero bytes of the filter table, keyed by flat index."""
    language_idx = (array_position(lit(list(totals)), col("lang")) - 1).cast("int")
    share = col("count") / get(lit(list(totals.values())), language_idx)
    selected_ngrams = (
        counts.select("ngram", language_idx.alias("number"), share.alias("share"))
        .filter(col("share") >= min_share)
        .withColumn("highest", F.max("share").over(Window.partitionBy("ngram")))
        .filter(col("share") >= min_ratio * col("highest"))
    )
    rows = [
        shiftright("ngram", probe * _PROBE_BITS).bitwiseAND((1 << row_bits) - 1)
        for probe in range(_NUM_PROBES)
    ]
    flat_idx = (shiftleft(shiftright("number", 3), row_bits) + col("row")).cast("int")
    return (
        selected_ngrams.select("number", explode(array(*rows)).alias("row"))
        .groupBy(flat_idx.alias("cell"))
        .agg(bit_or(expr("shiftleft(1, number % 8)")).alias("bits"))
    )


def identify_languages(
    documents: DataFrame, filters: LanguageBloomFilters
) -> DataFrame:
    """Return each ``doc_id`` with ``lang_pred`` and ``score`` from ``LanguageBloomFilters.predict``, without a shuffle.

    Produces one output row per input row, including duplicates and null ids. Other columns are ignored.
    """
    return documents.select("doc_id", filters.predict().alias("prediction")).select(
        "doc_id", "prediction.*"
    )
