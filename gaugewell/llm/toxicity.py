"""A toxicity classifier trained by weak supervision.

Lexicon and pattern voters (labeling functions) run on every document. A label model estimates each voter's accuracy
from their agreement and any available labels. Its posteriors are used to mine more terms and train a linear classifier.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    shiftrightunsigned,
    when,
    xxhash64,
)

from gaugewell.llm.batches import (
    apply_to_slices,
    pack_binary_runs,
    byte_view,
    sanitize_text,
)
from gaugewell.llm.label_model import LabelModel, fit_label_model, logistic
from gaugewell.llm.lexicons import (
    TermHits,
    collect_hits,
    find_terms,
    build_lexicon,
    mine_lexicons,
)
from gaugewell.llm.steps import materialize_and_clean_shuffle
from gaugewell.llm.voters import ABUSIVE_WORDS, VoterEnsemble

SAMPLE_SIZE = 50_000

_GRADIENT_STEPS = 500
# L2 penalties. Terms are regularized more than lexicons, so a term needs more evidence to deviate from its lexicon.
_LEXICON_PENALTY = 0.05
_TERM_PENALTY = 0.5


def _lexicon_features(hits: TermHits, lexicons: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build the feature matrix: an intercept, plus each lexicon's hit indicator, log count and log density."""
    hit_counts = np.column_stack(
        [hits.per_text(lexicon) for lexicon in lexicons.values()]
    )
    hit_percent = 100 * hit_counts / hits.n_words.clip(1)[:, None]
    return np.column_stack(
        [
            np.ones(len(hit_counts)),
            hit_counts > 0,
            np.log1p(hit_counts),
            np.log1p(hit_percent),
        ]
    )


@dataclass(frozen=True)
class LinearClassifier:
    """Logistic regression on hit features for ``lexicons`` and the presence of each of their sorted ``terms``."""

    lexicons: Mapping[str, np.ndarray]
    terms: np.ndarray
    lexicon_weights: np.ndarray
    term_weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        hits = find_terms(texts, self.terms)
        term_logits = np.bincount(
            hits.texts,
            self.term_weights[np.searchsorted(self.terms, hits.terms)],
            len(texts),
        )
        lexicon_logits = (
            _lexicon_features(hits, self.lexicons) * self.lexicon_weights
        ).sum(axis=1)
        return pa.array(logistic(lexicon_logits + term_logits))


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity ``classifier``, with the voter ensemble (``panel``) and ``label_model`` used to train it."""

    panel: VoterEnsemble
    label_model: LabelModel
    classifier: LinearClassifier

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text scores as having no known terms."""
        return apply_to_slices(
            sanitize_text(text), self.classifier.probabilities, "double"
        )

    def voter_accuracies(self) -> dict[str, float]:
        """Return each voter's estimated accuracy on the texts it votes on, or 0.5 if it always abstained."""
        estimates = zip(
            self.panel.sides().items(), self.label_model.precisions.tolist()
        )
        return {
            name: precision if votes_toxic else 1 - precision
            for (name, votes_toxic), precision in estimates
        }


def _fit_classifier(
    lexicons: Mapping[str, np.ndarray], hits: TermHits, targets: np.ndarray
) -> LinearClassifier:
    """Minimize cross-entropy against soft targets with RMSProp. Texts with no hits collapse into one weighted row."""
    terms = np.unique(np.concatenate(list(lexicons.values())))
    term_idx = np.searchsorted(terms, hits.terms)
    hit_texts, row_idx = np.unique(hits.texts, return_inverse=True)
    features = _lexicon_features(
        hits._replace(texts=row_idx, n_words=np.append(hits.n_words[hit_texts], 0)),
        lexicons,
    )
    # A pseudocount of one non-toxic text keeps the intercept defined when every text has a hit or the input is empty.
    n_texts = np.append(np.ones(len(hit_texts)), len(targets) - len(hit_texts) + 1)
    n_toxic = np.append(targets[hit_texts], np.delete(targets, hit_texts).sum())

    penalties = np.repeat(
        [0, _LEXICON_PENALTY, _TERM_PENALTY], [1, features.shape[1] - 1, len(terms)]
    )
    weights = np.zeros(len(penalties))
    squared_gradients = np.ones(len(penalties))
    lexicon_weights, term_weights = np.split(weights, [features.shape[1]])
    for _ in range(_GRADIENT_STEPS):
        errors = (
            n_texts
            * logistic(
                features @ lexicon_weights
                + np.bincount(row_idx, term_weights[term_idx], len(n_texts))
            )
            - n_toxic
        )
        gradient = (
            np.concatenate(
                [errors @ features, np.bincount(term_idx, errors[row_idx], len(terms))]
            )
            + penalties * weights
        )
        squared_gradients = 0.99 * squared_gradients + gradient**2
        weights -= gradient / np.sqrt(squared_gradients + 1)
    return LinearClassifier(lexicons, terms, lexicon_weights, term_weights)


def _sample_majority_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` ids by hash and return the majority label for each. Ties count as toxic."""
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()
    majority_labels = binary_labels.groupBy("doc_id").agg(
        F.round(avg("toxic")).alias("label")
    )
    return materialize_and_clean_shuffle(
        majority_labels.orderBy(xxhash64("doc_id")).limit(limit)
    )


def _sample_distinct_texts(texts: DataFrame, size: int) -> DataFrame:
    """Sample up to roughly ``size`` distinct texts from the labeled rows, and as many from the unlabeled rows."""
    n_labeled, n_total = texts.agg(count("label"), count("*")).first()
    sample_rate = when(isnull("label"), size / max(n_total - n_labeled, 1)).otherwise(
        size / max(n_labeled, 1)
    )
    hash_fraction = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    return materialize_and_clean_shuffle(
        texts.filter(hash_fraction < sample_rate).distinct()
    )


def _fit_to_votes(texts: DataFrame, ensemble: VoterEnsemble) -> LabelModel:
    """Fit a label model to the votes on all texts. Only counts per vote combination are collected to the driver."""
    polarities = np.array(list(ensemble.sides().values()))
    row_bytes = (len(polarities) + 7) // 8

    def pack_votes(batch: pa.Array) -> pa.Array:
        return pack_binary_runs(
            np.packbits(ensemble.votes(batch), axis=1).ravel(),
            np.arange(len(batch) + 1) * row_bytes,
        )

    votes_df = texts.select(
        apply_to_slices(col("text"), pack_votes, "binary").alias("votes"), "label"
    )
    vote_counts = votes_df.groupBy("votes", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    packed = byte_view(vote_counts["votes"].combine_chunks())[0].reshape(-1, row_bytes)
    votes = np.unpackbits(packed, axis=1, count=len(polarities)).astype(bool)
    return fit_label_model(
        votes,
        vote_counts["count"].to_numpy(),
        vote_counts["label"].to_numpy(),
        polarities,
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    abusive_words: Mapping[str, str] = ABUSIVE_WORDS,
) -> ToxicityModel:
    """Train a model on the ``text`` of ``documents``; ``labels`` holds a ``toxic`` flag for some ``doc_id`` values.

    The label model is fitted to the votes on all documents. Lexicon mining and classifier training use a sample of
    up to roughly ``sample_size`` labeled texts and as many unlabeled ones. ``abusive_words`` provides the seed
    lexicons as space-separated words; a word that occurs mostly in texts labeled non-toxic is dropped.

    Null labels and labels for unknown or null ids are ignored. Conflicts are resolved by majority vote, with ties
    counted as toxic. Without labels, supervision comes only from the seed lexicons and patterns. Duplicate texts are
    sampled once. Other columns are ignored, and a model trained on no documents scores nothing as toxic.
    """
    known_labels = broadcast(_sample_majority_labels(labels, sample_size))
    texts = (
        documents.select("doc_id", sanitize_text().alias("text"))
        .join(known_labels, "doc_id", "left")
        .drop("doc_id")
    )
    sample = _sample_distinct_texts(texts, sample_size)
    mined = mine_lexicons(
        sample.filter(col("label").isNotNull()),
        build_lexicon(" ".join(abusive_words.values())),
    )
    lexicons = {
        name: np.setdiff1d(build_lexicon(words), mined.refuted)
        for name, words in abusive_words.items()
    }
    ensemble = VoterEnsemble(
        lexicons | {"mined words": mined.words, "mined stems": mined.stems}
    )
    label_model = _fit_to_votes(texts, ensemble)

    posterior = apply_to_slices(
        col("text"),
        lambda batch: pa.array(label_model.posterior(ensemble.votes(batch))),
        "double",
    )
    pseudo_labeled = materialize_and_clean_shuffle(
        sample.withColumn("label", coalesce("label", posterior))
    )
    inferred = mine_lexicons(pseudo_labeled, build_lexicon(""))
    lexicons = {
        **ensemble.lexicons,
        "inferred words": inferred.words,
        "inferred stems": inferred.stems,
    }
    hits, targets = collect_hits(
        pseudo_labeled, np.concatenate(list(lexicons.values()))
    )
    return ToxicityModel(
        ensemble, label_model, _fit_classifier(lexicons, hits, targets)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with the toxicity ``score`` of its full text, without a shuffle.

    Each input row produces one output row, including duplicates and null ids or texts. Other columns are ignored.
    """
    return documents.select("doc_id", model.score().alias("score"))
