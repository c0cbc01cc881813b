"""Rule-based quality filtering: each rule is evaluated once, and failures are stored as a bitmask in a ledger table.

A policy is a mask over those bits. Changing the policy or running a rule ablation therefore reads only a few integers
per document and never rescans the texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from gaugewell.llm.arrays import mix64, concat_ranges, reduce_runs, lengths_to_run_ids
from gaugewell.llm.batches import apply_to_slices, byte_view, sanitize_text
from gaugewell.llm.words import WordSpans, hash_shingles, split_words

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)

_WINDOW_WORDS = 3
_WHITESPACE = b" \t\n\v\f\r"
_CONTINUATION_BYTES = range(0x80, 0xC0)
# Byte values counted by each measurement. A non-ASCII character is counted once, by its leading byte.
_COUNTED_BYTES = {
    "word_chars": set(range(256)).difference(_WHITESPACE, _CONTINUATION_BYTES),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": range(ord("A"), ord("Z") + 1),
    "n_digits": range(ord("0"), ord("9") + 1),
}
_COUNTING_TABLES = {
    name: bytes(byte in byte_values for byte in range(256))
    for name, byte_values in _COUNTED_BYTES.items()
}


@dataclass(frozen=True)
class Rule:
    """A SQL predicate over the measurements. Stored ledgers identify a rule by its ``bit``, so never reuse one."""

    bit: int
    name: str
    fails_when: str

    def __post_init__(self):
        if not 0 <= self.bit < 63:
            raise ValueError(f"the bit of rule {self.name} must lie between 0 and 62")

    @property
    def mask(self) -> int:
        return 1 << self.bit


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``required`` rule, or more than ``tolerated`` of the ``advisory`` rules."""

    version: str
    required: tuple[Rule, ...]
    advisory: tuple[Rule, ...] = ()
    tolerated: int = 0

    @property
    def rules(self) -> tuple[Rule, ...]:
        return self.required + self.advisory

    def keeps(self, failure_bits: Column) -> Column:
        n_warnings = bit_count(failure_bits.bitwiseAND(rules_to_bitmask(self.advisory)))
        return (failure_bits.bitwiseAND(rules_to_bitmask(self.required)) == 0) & (
            n_warnings <= self.tolerated
        )


TOO_SHORT = Rule(0, "too_short", "n_words < 50")
REPEATED_PHRASES = Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words")
SYMBOL_HEAVY = Rule(2, "symbol_heavy", "10 * n_symbols > n_words")
ABNORMAL_WORD_LENGTH = Rule(
    3, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
)
REPEATED_LINES = Rule(4, "repeated_lines", "100 * n_dup_lines > 30 * n_lines")
UPPERCASE_HEAVY = Rule(5, "shouting", "100 * n_capitals > 40 * word_chars")
DIGIT_HEAVY = Rule(6, "digit_heavy", "100 * n_digits > 25 * word_chars")
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    SYMBOL_HEAVY,
    ABNORMAL_WORD_LENGTH,
    REPEATED_LINES,
    UPPERCASE_HEAVY,
    DIGIT_HEAVY,
)

BASE_POLICY = Policy("base-1", (TOO_SHORT, REPEATED_PHRASES))
STRICT_POLICY = Policy("strict-1", RULES)
PROSE_POLICY = Policy(
    "prose-1",
    required=(TOO_SHORT, REPEATED_PHRASES, SYMBOL_HEAVY, UPPERCASE_HEAVY),
    advisory=(ABNORMAL_WORD_LENGTH, REPEATED_LINES, DIGIT_HEAVY),
    tolerated=1,
)


def rules_to_bitmask(rules: Sequence[Rule]) -> int:
    return sum({rule.mask for rule in rules})


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    """Count, per text, the words covered by a word trigram that occurs more than once in that text."""
    trigrams, n_trigrams = hash_shingles(words, _WINDOW_WORDS)
    trigram_ids = (
        pa.array(trigrams + mix64(lengths_to_run_ids(n_trigrams).view(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeat_starts = concat_ranges(words.offsets[:-1], n_trigrams)[
        np.bincount(trigram_ids)[trigram_ids] > 1
    ]
    covered = np.zeros(len(words.starts), bool)
    for shift in range(_WINDOW_WORDS):
        covered[repeat_starts + shift] = True
    return reduce_runs(np.add, covered, words.offsets)


def _count_lines(text: bytes) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _measure_texts(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    counts = {"n_words": words.counts, "n_repeat_words": _count_repeated_words(words)}
    counts["n_lines"], counts["n_dup_lines"] = zip(
        *map(_count_lines, texts.cast(pa.binary()).to_pylist())
    )
    data, offsets = byte_view(texts)
    for name, table in _COUNTING_TABLES.items():
        counts[name] = reduce_runs(
            np.add, np.frombuffer(data.tobytes().translate(table), np.uint8), offsets
        )
    return pa.StructArray.from_arrays(
        [counts[name] for name in MEASUREMENTS], MEASUREMENTS
    )


def build_ledger(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each ``doc_id`` with the ``MEASUREMENTS`` of its full text, ``failure_bits`` and ``evaluated_bits``.

    Words are split on ASCII whitespace and lines on line feeds. Word trigrams are compared by 64-bit hash.
    Runs in a single pass with no shuffle.

    Produces one output row per input row, including duplicates and null ids. A null text is treated as empty, so all
    its measurements are zero. A rule whose predicate is null does not fail. Other columns are ignored, and empty input
    gives empty output.
    """
    if len({rule.bit for rule in rules}) < len(rules):
        raise ValueError("two rules share a bit")
    measurements = apply_to_slices(
        sanitize_text(),
        _measure_texts,
        ", ".join(f"{name} bigint" for name in MEASUREMENTS),
    )
    failures = (when(expr(rule.fails_when), rule.mask).otherwise(0) for rule in rules)
    return (
        documents.select("doc_id", measurements.alias("measured"))
        .select("doc_id", "measured.*")
        .withColumn(
            "failure_bits",
            reduce(
                lambda acc, bit: acc.bitwiseOR(bit), failures, lit(0).cast("bigint")
            ),
        )
        .withColumn("evaluated_bits", lit(rules_to_bitmask(rules)).cast("bigint"))
    )


def write_ledger(
    documents: DataFrame, path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write the ledger as Parquet to a new directory and return a DataFrame that reads it back."""
    ledger = build_ledger(documents, rules)
    ledger.write.parquet(path)
    return documents.sparkSession.read.schema(ledger.schema).parquet(path)


def _failure_bits_for(policies: Sequence[Policy]) -> Column:
    """Return a ``failure_bits`` expression that raises if the ledger was built without one of the policies' rules.

    Without this check, every document in a stale ledger would silently pass the missing rule.
    """
    rule_mask = rules_to_bitmask([rule for policy in policies for rule in policy.rules])
    all_evaluated = col("evaluated_bits").bitwiseAND(rule_mask) == rule_mask
    return when(all_evaluated, col("failure_bits")).otherwise(
        raise_error("the ledger lacks a rule of the policy")
    )


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the ``policy`` version and its ``kept`` flag to the ledger, replacing any columns with those names."""
    return ledger.withColumns(
        {
            "policy": lit(policy.version),
            "kept": policy.keeps(_failure_bits_for([policy])),
        }
    )


def compute_rule_ablations(ledger: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """Measure the effect of each rule. Returns one row per ``policy`` and ``rule``, or no rows for an empty ledger.

    ``n_failed`` counts the documents that fail the rule and ``n_kept`` those that the policy keeps. Removing the rule
    would keep another ``n_regained`` documents with ``words_regained`` words. ``implied_bits`` and
    ``accompanying_bits`` are the bitwise AND and OR of the failure bits of the documents that fail the rule; both are
    null if there are none.
    """
    bits = col("bits")
    pattern_counts = ledger.groupBy(_failure_bits_for(policies).alias("bits")).agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            (bits.bitwiseAND(rule.mask) != 0).alias("failed"),
            policy.keeps(bits).alias("kept"),
            (policy.keeps(bits.bitwiseAND(~rule.mask)) & ~policy.keeps(bits)).alias(
                "regained"
            ),
        )
        for policy in policies
        for rule in policy.rules
    ]

    def sum_if(value_col: str, condition_col: str) -> Column:
        return F.sum(when(col(condition_col), col(value_col)).otherwise(0))

    return (
        pattern_counts.select("*", inline(array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("documents", "failed").alias("n_failed"),
            sum_if("documents", "kept").alias("n_kept"),
            sum_if("documents", "regained").alias("n_regained"),
            sum_if("words", "regained").alias("words_regained"),
            bit_and(when(col("failed"), bits)).alias("implied_bits"),
            bit_or(when(col("failed"), bits)).alias("accompanying_bits"),
        )
    )
