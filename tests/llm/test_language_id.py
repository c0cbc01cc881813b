"""Tests for language identification filters on held-out texts in synthetic languages."""

from collections import Counter

import numpy as np
import pytest

from gaugewell.llm.language_id import UNDETERMINED, identify_languages, train_filters
from tests.llm.texts import make_df, make_edge_case_documents, generate_text

LABELLED_DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
# Syllables for ten synthetic languages, enough that a filter row needs more than one byte.
LANGUAGES = {
    "aa": "ka lo mi nu pe ra so ti ve zu",
    "bb": "ka lo mi ban dor fen gul hir",
    "cc": "sch ein ung keit über straß",
    "dd": "eau oux ré çon ième tion",
    "ee": "ción ña llo rra ez qué",
    "ff": "ня жи ще дро вок ый",
    "gg": "θα ψη λος μα κο ευ",
    "hh": "山 川 海 空 雨 風 花",
    "ii": "yk sää tö kki llä nen",
    "jj": "wy cz rz ów ść prz",
}


def texts(first_seed: int, num_words: int) -> list[tuple[int, str, str]]:
    languages = list(LANGUAGES) * 12
    return [
        (seed, generate_text(seed, num_words, LANGUAGES[lang]), lang)
        for seed, lang in enumerate(languages, first_seed)
    ]


def predict_languages(spark, rows, filters) -> list:
    return identify_languages(make_df(spark, rows), filters).collect()


@pytest.fixture(scope="module")
def filters(spark):
    """Train language filters on texts that each include a few words of the first language."""
    rows = [
        (doc_id, f"{text} {generate_text(doc_id, 5)}", lang)
        for doc_id, text, lang in texts(0, 200)
    ]
    return train_filters(
        make_df(
            spark,
            [*rows, (1, None, "zz"), (2, "unlabelled", None), (3, "123", "zz")],
            LABELLED_DOCUMENT_SCHEMA,
        )
    )


def test_identifies_language_of_short_held_out_texts(spark, filters):
    rows = [
        (doc_id, text.title().replace(" ", ", "), lang)
        for doc_id, text, lang in texts(1000, 8)
    ]
    assert [row.lang_pred for row in predict_languages(spark, rows, filters)] == [
        lang for _, _, lang in rows
    ]
    assert filters.languages == tuple(LANGUAGES)


def test_prediction_uses_full_text(spark, filters):
    (row,) = predict_languages(
        spark,
        [
            (
                1,
                f"{generate_text(1, 40_000)} {generate_text(2, 90_000, LANGUAGES['cc'])}",
            )
        ],
        filters,
    )
    assert row.lang_pred == "cc"


def test_only_texts_without_letters_are_undetermined(spark, filters):
    predictions = predict_languages(spark, make_edge_case_documents(), filters)
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in make_edge_case_documents()
    )
    assert (
        Counter((row.doc_id, row.lang_pred == UNDETERMINED) for row in predictions)
        == expected
    )
    assert all(0 <= row.score <= (row.lang_pred != UNDETERMINED) for row in predictions)


def test_false_positives_in_undersized_filters_do_not_inflate_scores(spark):
    undersized_filters = train_filters(
        make_df(spark, texts(0, 200), LABELLED_DOCUMENT_SCHEMA), row_bits=11
    )
    unseen_language_rows = [
        (seed, generate_text(seed, 400, " ".join("אבגדהוזחטיכלמנסעפצקרשת")))
        for seed in range(5)
    ]
    assert undersized_filters.false_positive_rates().max() > 0.3
    assert (
        np.mean(
            [
                row.score
                for row in predict_languages(
                    spark, unseen_language_rows, undersized_filters
                )
            ]
        )
        < 0.15
    )


def test_ties_resolve_to_alphabetically_first_language(spark):
    identical_filters = train_filters(
        make_df(
            spark,
            [(1, generate_text(1, 300), "yy"), (2, generate_text(1, 300), "xx")],
            LABELLED_DOCUMENT_SCHEMA,
        )
    )
    assert (
        predict_languages(spark, [(1, generate_text(2, 20))], identical_filters)[
            0
        ].lang_pred
        == "xx"
    )


def test_empty_training_set_predicts_undetermined(spark, filters):
    untrained_filters = train_filters(make_df(spark, [], LABELLED_DOCUMENT_SCHEMA))
    assert [
        tuple(row) for row in predict_languages(spark, [(1, "text")], untrained_filters)
    ] == [(1, UNDETERMINED, 0.0)]
    assert not predict_languages(spark, [], filters)
