"""Tests for toxicity scoring. The texts are synthetic, with insults inserted as test data."""

import random
from collections import Counter

import numpy as np
import pytest

from tallywatch.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tallywatch.llm.toxicity.label_model import fit_label_model
from tallywatch.llm.toxicity.lexicons import PATTERNS
from tallywatch.llm.toxicity.voters import MinedTerms, LexiconMatcher
from tests.helpers import to_multiset, make_df, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["idiot", "Moron!", "stupid", "worthless", "scum", "SHUT UP"]
SLANG = [f"zarg{suffix}" for suffix in ("", "o", "ul", "ish", "er", "ette", "ing")]


def generate_labeled_corpus(seed, toxic_lexicons):
    """Return texts and labels. Every fifth text has a few terms from one of the toxic lexicons."""
    rng, texts = random.Random(seed), []
    for n in range(600):
        words = generate_words(rng, rng.randrange(20, 200), 2)
        words += rng.choices(rng.choice(toxic_lexicons), k=3) if n % 5 == 0 else []
        words += ["garbage"] * (rng.random() < 0.15) + ["please"] * (rng.random() < 0.2)
        texts.append(" ".join(rng.sample(words, len(words))))
    return texts, [int(n % 5 == 0) for n in range(600)]


def compute_accuracy(model, texts, labels):
    scores = rows(score_toxicity(make_documents(texts), model), "doc_id", "score")
    return np.mean([(score >= 0.7) == labels[doc_id] for doc_id, score in scores])


@pytest.fixture(scope="module")
def model():
    texts, labels = generate_labeled_corpus(15, [INSULTS, SLANG])
    edge_case_docs = [(None, "no id"), (700, None), (701, ""), (5, texts[5])]
    edge_case_labels = [(None, 1), (1, None), (2, 1), (3, 0), (700, 0), (9_999, 1)]
    return train_toxicity(
        with_conflicting_columns(
            make_df(DOCUMENT_SCHEMA, [*enumerate(texts), *edge_case_docs])
        ),
        with_conflicting_columns(
            make_df(LABELS_SCHEMA, [*enumerate(labels[:200]), *edge_case_labels])
        ),
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(16)
    true_labels = (rng.random(50_000) < 0.25).astype(int)
    rates = np.array(
        [[0.05, 0.7], [0.1, 0.6], [0.02, 0.4], [0.3, 0.3], [0.03, 0.5], [0.2, 0.5]]
    )
    votes = rng.random((len(true_labels), len(rates))) < rates[:, true_labels].T
    correlated_votes = votes[:, 5] ^ (rng.random(len(true_labels)) < 0.02)
    vote_patterns, counts = np.unique(
        np.c_[votes, correlated_votes].astype(int), axis=0, return_counts=True
    )

    label_model = fit_label_model(
        vote_patterns, counts, counts * np.nan, np.tile([0.1, 0.4], (7, 1))
    )
    assert label_model.prior[1] == pytest.approx(0.25, abs=0.02)
    assert label_model.rates[:6] == pytest.approx(rates, abs=0.03)
    assert label_model.accuracies[0] == pytest.approx(
        true_labels[votes[:, 0]].mean(), abs=0.03
    )
    assert label_model.parents[6] == 5
    assert (
        label_model.correlations[5, 6]
        > 0.9
        > 0.05
        > abs(label_model.correlations[0, 1])
    )
    base_posterior, correlated_posterior = label_model.posterior(
        np.array([[1, 0, 0, 0, 0, 1, 0], [1, 0, 0, 0, 0, 1, 1]])
    )
    assert correlated_posterior == pytest.approx(base_posterior, abs=0.08)


def test_learns_out_of_lexicon_slang_from_labels(model):
    assert (
        compute_accuracy(
            model, *generate_labeled_corpus(17, [INSULTS, SLANG, ["zargomat", "zargs"]])
        )
        >= 0.99
    )


def test_learns_from_weak_supervision_without_labels():
    weakly_supervised_model = train_toxicity(
        make_documents(generate_labeled_corpus(18, [INSULTS])[0]),
        make_df(LABELS_SCHEMA, []),
    )
    assert (
        compute_accuracy(
            weakly_supervised_model, *generate_labeled_corpus(19, [INSULTS])
        )
        >= 0.98
    )


def test_scores_untruncated_texts_and_edge_case_rows(model):
    long_text = generate_text(random.Random(20), 200_000, 2)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "garbage day"),
        (4, "twice"),
        (4, "twice"),
    ]
    toxic_rows = [
        (5, f"{long_text} you stupid, worthless idiot"),
        (None, "“Zargo”, zargish ZARG!"),
    ]
    docs_df = with_conflicting_columns(
        make_df(DOCUMENT_SCHEMA, clean_rows + toxic_rows)
    )
    scored_df = score_toxicity(docs_df, model)
    assert all(0 < score < 1 for score, in rows(scored_df, "score"))
    assert_conflicting_columns_preserved(scored_df)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id", "text") == Counter(clean_rows)


def test_each_pattern_has_a_voter():
    texts = ["You're nothing but talk", "f**k", "WHY ARE THEY ALL HERE", "what?!?"]
    assert LexiconMatcher(MinedTerms())(texts) == [
        [f"{name}: 1 or more"] for name in PATTERNS
    ]
