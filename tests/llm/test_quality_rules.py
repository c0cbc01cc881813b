"""Test the rule ledger against a pure-Python reference, and policies and ablations against hand-computed cases."""

import re
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from gaugewell.llm import quality_rules as rules
from tests.llm.texts import make_df, make_edge_case_documents, generate_text

LEDGER_SCHEMA = (
    "doc_id bigint, n_words bigint, failure_bits bigint, evaluated_bits bigint"
)


def compute_text_stats(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols, capitals, digits = (
        len(re.findall(pattern, text)) for pattern in ("[#*$%&|<>]", "[A-Z]", "[0-9]")
    )
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        duplicate_lines,
        len(repeated_positions),
        len(lines),
        capitals,
        digits,
    )


def test_measurements_match_python_reference(spark):
    rows = [
        *make_edge_case_documents(),
        (1, "a b c x a b c"),
        (2, "a b c"),
        (3, "a b"),
        (4, "A b c a b c <#>"),
        (5, "a b"),
    ]
    ledger = rules.build_ledger(make_df(spark, rows).coalesce(1)).select(
        "doc_id", *rules.MEASUREMENTS
    )
    assert Counter(map(tuple, ledger.collect())) == Counter(
        (doc_id, *compute_text_stats(text or "")) for doc_id, text in rows
    )


def test_rules_set_failure_bits_and_policies_filter_on_them(spark, tmp_path):
    texts = [
        generate_text(1, 50),
        generate_text(1, 49),
        f"{generate_text(2, 30)} " * 2,
        generate_text(3, 60).upper(),
        generate_text(4, 60) + "\nyes" * 3,
    ]
    ledger = rules.write_ledger(
        make_df(spark, enumerate(texts)), str(tmp_path / "ledger")
    ).orderBy("doc_id")
    failed_rules = (
        rules.TOO_SHORT,
        rules.REPEATED_PHRASES,
        rules.UPPERCASE_HEAVY,
        rules.REPEATED_LINES,
    )
    assert [row.failure_bits for row in ledger.collect()] == [
        0,
        *(rule.mask for rule in failed_rules),
    ]
    for policy, expected_ids in (
        (rules.BASE_POLICY, [0, 3, 4]),
        (rules.PROSE_POLICY, [0, 4]),
        (rules.STRICT_POLICY, [0]),
    ):
        assert [
            row.doc_id
            for row in rules.apply_policy(ledger, policy).collect()
            if row.kept
        ] == expected_ids


def test_ablation_recovers_documents_rejected_only_by_ablated_rule(spark):
    first, second, third = (rules.Rule(bit, f"r{bit}", "false") for bit in range(3))
    ledger = make_df(
        spark,
        [(1, 10, 0b000, 7), (2, 20, 0b001, 7), (3, 30, 0b001, 7), (4, 40, 0b011, 7)],
        LEDGER_SCHEMA,
    )
    report = rules.compute_rule_ablations(
        ledger, [rules.Policy("p", (first, second, third))]
    ).drop("policy")
    assert sorted(map(tuple, report.collect())) == [
        ("r0", 3, 1, 2, 50, 0b001, 0b011),
        ("r1", 1, 1, 0, 0, 0b011, 0b011),
        ("r2", 0, 1, 0, 0, None, None),
    ]


def test_apply_policy_raises_when_ledger_is_missing_rules(spark):
    ledger = rules.build_ledger(
        make_df(spark, [(1, generate_text(1, 60))]), rules.BASE_POLICY.rules
    )
    with pytest.raises(SparkRuntimeException, match="lacks a rule"):
        rules.apply_policy(ledger, rules.PROSE_POLICY).collect()


def test_empty_input_returns_empty_ledger(spark):
    ledger = rules.build_ledger(make_df(spark, []))
    assert (
        rules.apply_policy(ledger).isEmpty()
        and rules.compute_rule_ablations(ledger, [rules.PROSE_POLICY]).isEmpty()
    )
