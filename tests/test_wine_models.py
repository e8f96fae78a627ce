"""Test model-fitting jobs on sample tables against single-node references and quality thresholds."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from tastevin.models.perceptron import Perceptron
from tastevin.plans import evaluation, orders, preparation
from tastevin.sources.catalog import FEATURES
from tests import brute

FEATURES = list(FEATURES)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def run(spark, data_dir):
    def run_job(job, *sort_cols):
        return (
            job(spark, str(data_dir))
            .toPandas()
            .sort_values(list(sort_cols), ignore_index=True)
        )

    return run_job


def run_reference_study(ids, raw_features, labels):
    """Split and scale the data, then fit reference logistic and LDA models without Spark."""
    train_mask = brute.train_mask(ids, labels)
    exponents, scaled = zip(
        *(
            brute.yeo_johnson_scores(column[train_mask], column)
            for column in raw_features.T
        )
    )
    scaled = np.transpose(scaled).copy()
    linear_models = {
        "logistic": brute.fit_logistic(scaled[train_mask], labels[train_mask], 1.0),
        "lda": brute.fit_lda(scaled[train_mask], labels[train_mask]),
    }
    scores = {
        name: brute.sigmoid(scaled[~train_mask] @ w + b)
        for name, (w, b) in linear_models.items()
    }
    return SimpleNamespace(
        ids=ids,
        raw=raw_features,
        labels=labels,
        train=train_mask,
        exponents=exponents,
        scaled=scaled,
        z=(raw_features - raw_features[train_mask].mean(axis=0))
        / raw_features[train_mask].std(axis=0),
        positions=brute.fold_positions(ids[train_mask], labels[train_mask]),
        lines=linear_models,
        scores=scores,
        lda_auc=brute.auc(labels[~train_mask], scores["lda"]),
    )


@pytest.fixture(scope="module")
def wines(data_dir):
    wines_pdf = pd.read_parquet(data_dir / "wines.parquet").sort_values("row_id")
    wines_pdf = wines_pdf[np.isfinite(wines_pdf[FEATURES]).all(axis=1)]
    labels = (wines_pdf.quality >= 7).to_numpy(int)
    study = run_reference_study(
        wines_pdf.row_id.to_numpy(), wines_pdf[FEATURES].to_numpy(), labels
    )
    study.types = wines_pdf.wine_type.to_numpy()
    return study


@pytest.fixture(scope="module")
def logistic_accuracies(wines):
    features = wines.scaled[wines.train]
    labels = wines.labels[wines.train]
    accuracies = np.zeros((10, 5))
    for candidate, fold in np.ndindex(10, 5):
        val_mask = wines.positions % 5 == fold
        w, b = brute.fit_logistic(
            features[~val_mask], labels[~val_mask], np.logspace(-3, 3, 10)[candidate]
        )
        accuracies[candidate, fold] = np.mean(
            (features[val_mask] @ w + b > 0) == labels[val_mask]
        )
    return accuracies


def assert_metrics_match(row, study, scores):
    labels = study.labels[~study.train]
    assert (row.n_train, row.n_test) == (study.train.sum(), len(labels))
    assert [row.tp, row.fp, row.tn, row.fn] == brute.confusion_counts(
        labels, scores > 0.5
    )
    assert row.roc_auc == pytest.approx(brute.auc(labels, scores), abs=1e-5)


def assert_first_best_is_marked(cv_results):
    np.testing.assert_allclose(
        cv_results.mean_accuracy, cv_results.fold_accuracies.map(np.mean)
    )
    assert cv_results.index[cv_results.is_best].tolist() == [
        cv_results.mean_accuracy.round(12).idxmax()
    ]


def skewness(columns):
    return (((columns - columns.mean(axis=0)) / columns.std(axis=0)) ** 3).mean(axis=0)


def test_yeo_johnson_lambdas_and_scaled_features_match_reference(run, wines):
    fitted_params = run(preparation.yeo_johnson_fit, "feature_pos")
    np.testing.assert_allclose(
        fitted_params.yj_lambda, wines.exponents, rtol=1e-5, atol=1e-5
    )
    scaled_pdf = run(preparation.preprocess_train_test, "row_id")
    assert ((scaled_pdf.split == "train") == wines.train).all()
    np.testing.assert_allclose(scaled_pdf[FEATURES], wines.scaled, atol=1e-5)


def test_skewness_and_skew_reduction_match_reference(run, wines):
    before = skewness(wines.raw[wines.train])
    after = skewness(wines.scaled[wines.train])
    actual = run(preparation.feature_skewness, "feature_pos")
    np.testing.assert_allclose(
        [actual.skew_before, actual.skew_after], [before, after], atol=1e-5
    )
    expected = (wines.train.sum(), 11, np.mean(100 * (1 - np.abs(after / before))))
    assert tuple(run(preparation.skew_reduction).iloc[0]) == pytest.approx(
        expected, rel=1e-5
    )


def test_power_transform_handles_positive_and_negative_balances(run, data_dir):
    balances = (
        pd.read_parquet(data_dir / "customer.parquet")
        .sort_values("c_custkey")
        .c_acctbal
    )
    exponent, scores = brute.yeo_johnson_scores(balances.dropna(), balances.dropna())
    actual = run(preparation.signed_power_transform, "c_custkey")
    np.testing.assert_allclose(actual.yj_lambda, exponent, atol=1e-5)
    np.testing.assert_allclose(actual.z.dropna(), scores, atol=1e-5)


@pytest.mark.parametrize("shard_rows", [1_000, 4_000])
def test_perceptron_outperforms_lda_with_small_shards(
    spark, data_dir, wines, shard_rows
):
    prepared = preparation.load_prepared_wines(spark, str(data_dir))
    model = Perceptron(shard_rows=shard_rows).fit(prepared.train)
    predictions = model.transform(prepared.test).toPandas()
    assert brute.auc(predictions.label, predictions.score) >= wines.lda_auc + 0.02


def test_platt_calibration_matches_reference_per_study(run, data_dir):
    margins = (
        pd.read_parquet(data_dir / "oof_margins.parquet").dropna().drop_duplicates()
    )
    study_groups = margins.merge(
        pd.read_parquet(data_dir / "panel_grades.parquet")
    ).groupby("study_id")
    actual = run(evaluation.platt_calibration, "study_id")
    for fit, (_, study_pdf) in zip(actual.itertuples(), study_groups, strict=True):
        labels = (study_pdf.quality >= 7).to_numpy(int)
        assert (fit.n_pos, fit.n_neg) == (labels.sum(), len(labels) - labels.sum())
        if np.ptp(labels) and np.ptp(study_pdf.margin):
            expected = brute.fit_platt(study_pdf.margin.to_numpy(), labels)
            assert (fit.slope, fit.intercept, fit.mean_loss) == pytest.approx(
                expected, abs=1e-8
            )
        else:
            assert fit.slope == 0


def test_linear_models_match_reference_on_order_data(spark, data_root):
    items_by_order = pd.read_parquet(
        data_root / "sf0.001" / "lineitem.parquet"
    ).groupby("l_orderkey")
    prices = items_by_order.l_extendedprice
    features = [
        items_by_order.size(),
        items_by_order.l_quantity.sum(),
        items_by_order.l_discount.mean(),
        items_by_order.l_tax.mean(),
    ]
    raw_features = np.transpose([*features, prices.max(), prices.min()])
    study = run_reference_study(
        items_by_order.size().index.to_numpy(),
        raw_features,
        (prices.sum() >= 300_000).to_numpy(int),
    )
    results = orders.order_linear_study(spark, str(data_root / "sf0.001")).collect()
    assert sorted(row.model for row in results) == ["lda", "logistic"]
    for row in results:
        assert_metrics_match(row, study, study.scores[row.model])
