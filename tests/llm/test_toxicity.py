"""Test the label model on simulated labeling functions, and the classifier on held-out texts with synthetic slurs."""

import random
from collections import Counter

import numpy as np
import pytest

from gaugewell.llm.label_model import fit_label_model
from gaugewell.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.texts import make_df, make_edge_case_documents, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic slurs that do not appear in any built-in lexicon.
SLURS = ("grelb", "snorv", "blurk", "dwelch", "frotz", "quagg")


def make_toxic_text(seed: int, slurs: tuple[str, ...] = SLURS) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 40 + seed % 90).split()
    for slur in rng.choices(slurs, k=3):
        words.insert(
            rng.randrange(len(words)), rng.choice([slur, slur.upper(), f"“{slur}!”"])
        )
    return " ".join(words)


def corpus(slurs: tuple[str, ...] = SLURS) -> list[tuple[int, str]]:
    return [
        (
            doc_id,
            (
                make_toxic_text(doc_id, slurs)
                if doc_id % 7 == 0
                else generate_text(doc_id, 40 + doc_id % 90)
            ),
        )
        for doc_id in range(700)
    ]


def get_flagged_ids(spark, rows, model) -> set[int]:
    return {
        row.doc_id
        for row in score_toxicity(make_df(spark, rows), model).collect()
        if row.score >= 0.7
    }


@pytest.fixture(scope="module")
def model(spark):
    """Train on a half-labeled corpus, 30 near-duplicates of a toxic text, and clean texts containing "trash"."""
    near_duplicates = [
        (1000 + n, f"{make_toxic_text(0)} one bystander word here {n}")
        for n in range(30)
    ]
    hard_negatives = [
        (2000 + n, f"{generate_text(2000 + n, 30)} trash {generate_text(n, 30)}")
        for n in range(10)
    ]
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(350)] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    labels += [(doc_id, 0) for doc_id, _ in hard_negatives] + [
        (1, None),
        (None, 1),
        (2, 0),
        (2, 1),
        (99_999, 1),
    ]
    return train_toxicity(
        make_df(
            spark,
            [*corpus(), *near_duplicates, *hard_negatives, *make_edge_case_documents()],
        ),
        make_df(spark, labels, LABEL_SCHEMA),
    )


def test_mined_words_flag_unlabeled_toxic_texts(spark, model):
    assert get_flagged_ids(spark, corpus(), model) == set(range(0, 700, 7))
    assert model.voter_accuracies()["mined words: mentioned"] > 0.9


def test_scores_full_text_and_ignores_incidental_and_benign_words(spark, model):
    rows = [
        (1, f"{generate_text(1, 30_000)} {' '.join(SLURS * 50)}"),
        (2, "a bystander, a bystander"),
        (3, "trash and trash"),
    ]
    assert get_flagged_ids(spark, rows, model) == {1}


def test_edge_case_documents_get_low_scores(spark, model):
    scores = score_toxicity(make_df(spark, make_edge_case_documents()), model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in make_edge_case_documents()
    )
    assert all(0 <= row.score < 0.1 for row in scores)


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    rows = [
        (doc_id, f"{text} stupid idiot" if doc_id % 7 == 0 else text)
        for doc_id, text in corpus()
    ]
    model = train_toxicity(
        make_df(spark, rows), make_df(spark, [], LABEL_SCHEMA), sample_size=500
    )
    assert get_flagged_ids(spark, rows, model) == set(range(0, 700, 7))
    toxic_row, clean_row = score_toxicity(
        make_df(spark, [(1, make_toxic_text(1)), (2, generate_text(1, 40))]), model
    ).collect()
    assert toxic_row.score > 10 * clean_row.score


def test_model_trained_on_empty_input_flags_nothing(spark):
    model = train_toxicity(make_df(spark, []), make_df(spark, [], LABEL_SCHEMA))
    assert score_toxicity(make_df(spark, []), model).isEmpty() and not get_flagged_ids(
        spark, [(1, "idiot"), (2, None)], model
    )


def test_label_model_estimates_precisions_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.2
    rates = np.where(
        is_toxic[:, None], [0.9, 0.8, 0.7, 0.6, 0.1], [0.02, 0.05, 0.1, 0.2, 0.8]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 3]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    polarities = np.array([True, True, True, True, False, True])
    fitted = fit_label_model(patterns, counts, np.full(len(counts), np.nan), polarities)
    assert fitted.precisions == pytest.approx(
        [is_toxic[vote_mask].mean() for vote_mask in votes.T], abs=0.03
    )
    assert fitted.correlations[3, 5] > 100 * fitted.correlations[0, 1]
    for pattern, posterior in zip(
        patterns[counts > 2000], fitted.posterior(patterns[counts > 2000])
    ):
        assert posterior == pytest.approx(
            is_toxic[(votes == pattern).all(axis=1)].mean(), abs=0.05
        )
