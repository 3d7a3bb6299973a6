"""Tests for mixing: posteriors against naive Bayes, rates against dense projected descent."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, get_physical_plan, to_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, read_input_rows, generate_text
from thermotide.llm import queries
from thermotide.llm.domains import fit_domain_model, with_posteriors
from thermotide.llm.mixing import fit_mixture, mix_documents, with_sampling_rates

LABELLED_SCHEMA = "doc_id long, text string, domain string"
POSTERIORS_SCHEMA = "doc_id long, n_tokens long, posteriors array<double>"

SYLLABLES_BY_DOMAIN = {"news": "ka lo mi", "code": "zx qw vb", "law": "ter um is"}
ROWS = [
    (
        doc_id,
        generate_text(doc_id, 20 + doc_id % 50, SYLLABLES_BY_DOMAIN[domain]),
        domain,
    )
    for doc_id, domain in enumerate(["news"] * 2800 + ["code"] * 800 + ["law"] * 400)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, text, domain)
        for text in (None, "")
        for domain in ("news", "verse", None)
    ]
    training_df = create_df(spark, ROWS + edge_case_rows, LABELLED_SCHEMA)
    return fit_domain_model(
        training_df, [*SYLLABLES_BY_DOMAIN, "verse"], sample_rows=400
    )


def fit_sampling_rates(spark, token_counts, posteriors, weights, **options):
    posteriors_df = create_df(
        spark,
        zip(range(len(token_counts)), token_counts.tolist(), posteriors.tolist()),
        POSTERIORS_SCHEMA,
    )
    mixture = fit_mixture(posteriors_df, weights, **options)
    rates_df = with_sampling_rates(posteriors_df, mixture, ["doc_id"]).select(
        "doc_id", "rate"
    )
    return mixture, np.array([rate for _, rate in to_sorted_tuples(rates_df)])


def test_posteriors_identify_domain_and_are_soft_for_mixed_texts(spark, model):
    assert model.domains == ("code", "law", "news")
    texts = [
        generate_text(5000, 80, SYLLABLES_BY_DOMAIN["law"]),
        "ka zx lo qw",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = create_df(
        spark,
        [(doc_id, text, None) for doc_id, text in enumerate(texts)],
        LABELLED_SCHEMA,
    )
    actual = to_sorted_tuples(
        with_posteriors(docs_df, model).select("doc_id", "n_tokens", "posteriors")
    )
    assert [n_tokens for _, n_tokens, _ in actual[:7]] == [80, 4, 0, 0, 0, 1, 2]
    assert [sum(posteriors) for *_, posteriors in actual] == pytest.approx(
        [1] * len(texts)
    )
    assert actual[0][2][1] > 0.999
    assert min(actual[1][2][0], actual[1][2][2]) > 0.1
    assert actual[2][2] == pytest.approx(np.exp(model.log_priors))


def test_rates_match_dense_projected_descent_and_meet_targets(spark):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(0, 500, 300)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 300)
    mixture, rates = fit_sampling_rates(
        spark, token_counts, posteriors, [2, 3, 5], epochs=2, tolerance=1e-3
    )
    targets = 2 * token_counts.sum() * np.array([0.2, 0.3, 0.5])
    previous = expected = np.full(300, 2.0)
    domain_tokens = posteriors.T * token_counts
    for step in mixture.steps:
        lookahead = expected + step.momentum * (expected - previous)
        gradient = posteriors @ (
            (domain_tokens @ lookahead - targets) / domain_tokens.sum(axis=1)
        )
        previous = expected
        expected = (lookahead - gradient).clip(0)
    assert rates == pytest.approx(expected, abs=1e-6) and (rates == 0).any()
    assert domain_tokens @ rates == pytest.approx(targets, rel=0.01)


def test_infeasible_targets_are_approximated_with_warning(spark, caplog):
    posteriors = np.array([[0.9, 0.1], [0.4, 0.6]])
    _, rates = fit_sampling_rates(
        spark, np.array([10, 10]), posteriors, [0, 1], max_steps=10
    )
    assert rates[0] == 0 < rates[1] and "The mix holds" in caplog.text


def test_mixed_corpus_matches_target_shares_regardless_of_partitioning(spark, model):
    docs_df = create_df(spark, ROWS, LABELLED_SCHEMA)
    for name in ("rate", "copies", "posteriors", "row", "key", "a.b"):
        docs_df = docs_df.withColumn(name, F.lit("mine"))
    weights = {"news": 0.25, "law": 0.75, "verse": 3.0}
    mixed_df = mix_documents(docs_df, model, weights)
    assert mixed_df.columns == docs_df.columns
    rows = to_sorted_tuples(mixed_df)
    token_shares = Counter()
    assert set(rows) <= set(to_sorted_tuples(docs_df))
    for _, text, domain, *_ in rows:
        token_shares[domain] += len(text.split()) / sum(
            20 + doc_id % 50 for doc_id in range(len(ROWS))
        )
    assert [token_shares[name] for name in SYLLABLES_BY_DOMAIN] == pytest.approx(
        [0.25, 0, 0.75], abs=0.03
    )
    assert (
        to_sorted_tuples(mix_documents(docs_df.repartition(5), model, weights)) == rows
    )


def test_redistributes_weight_of_nearly_absent_domain(spark, caplog):
    posteriors = np.array([[1 - 1e-12, 1e-12]] * 50 + [[0.8, 0.2]])
    _, rates = fit_sampling_rates(
        spark, np.array([1000] * 50 + [1]), posteriors, [1, 1]
    )
    assert rates == pytest.approx(1, abs=0.01)
    assert "Domain 1 is absent" in caplog.text


@pytest.mark.parametrize(
    "rare", [10_000, 10], ids=["one in a hundred", "one in 100,000"]
)
def test_rare_domains_reach_their_full_targets(spark, caplog, rare):
    token_counts = np.array([10**6 - 3 * rare, rare, rare, rare])
    weights = [0.4, 0.2, 0.2, 0.2]
    _, rates = fit_sampling_rates(spark, token_counts, np.eye(4), weights)
    assert rates * token_counts / 10**6 == pytest.approx(weights, abs=1e-4)
    assert not caplog.text


def test_upsamples_domain_from_one_to_twenty_percent(spark, model):
    docs_df = create_df(spark, ROWS[:2800] + ROWS[-28:], LABELLED_SCHEMA)
    token_counts = Counter()
    for _, text, domain in to_sorted_tuples(
        mix_documents(docs_df, model, {"news": 0.8, "law": 0.2})
    ):
        token_counts[domain] += len(text.split())
    assert token_counts["law"] / token_counts.total() == pytest.approx(0.2, abs=0.01)


def test_meets_feasible_target_when_domain_is_never_top_prediction(spark):
    token_counts = np.array([900, 100])
    posteriors = np.array([[1.0, 0.0], [0.6, 0.4]])
    _, rates = fit_sampling_rates(
        spark, token_counts, posteriors, [0.8, 0.2], tolerance=1e-3
    )
    assert (rates * token_counts) @ posteriors == pytest.approx([800, 200], abs=1)


def test_rows_without_tokens_or_domains_are_unchanged(spark, model):
    blank_df = create_df(
        spark, [(None, None, None), (1, "", "law"), (1, "", "law")], LABELLED_SCHEMA
    )
    assert to_sorted_tuples(
        mix_documents(blank_df, model, {"law": 1})
    ) == to_sorted_tuples(blank_df)
    docs_df = create_df(spark, ROWS[:5], LABELLED_SCHEMA)
    assert (
        to_sorted_tuples(
            mix_documents(docs_df, fit_domain_model(blank_df, ["law"]), {"law": 1})
        )
        == ROWS[:5]
    )
    assert (
        mix_documents(create_df(spark, [], LABELLED_SCHEMA), model, {"law": 1}).count()
        == 0
    )


def test_sample_documents_meet_language_weights_without_python_udfs(spark, medium_dir):
    lang_by_doc_id = {
        row["doc_id"]: row["lang"] for row in read_input_rows(medium_dir, "documents")
    }
    rates_df = queries.mixing_rates(spark, medium_dir)
    rows, shares = rates_df.collect(), Counter()
    assert len(rows) == len(lang_by_doc_id) and "Python" not in get_physical_plan(
        rates_df
    )
    for row in rows:
        shares[lang_by_doc_id[row.doc_id]] += row.rate * row.n_tokens
        assert abs(row.copies - row.rate) < 1
    shares = {
        lang: n_tokens / sum(row.n_tokens for row in rows)
        for lang, n_tokens in shares.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.01)
