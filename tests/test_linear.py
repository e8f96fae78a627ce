import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import expr

from tastevin.models.linear import Discriminant, Logistic, fit_discriminants_by_group
from tests import brute
from tests.support import make_labelled_points, make_training_set

SEVEN_POINTS = [(0, 0), (1, 0), (0, 1), (1, 2), (2, 2), (3, 1), (3, 3)], [
    0,
    0,
    0,
    0,
    1,
    1,
    1,
]


def make_logistic_data(n_rows=600, seed=1):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n_rows, 4)) * [1, 10, 0.1, 1] + [0, 50, 0, -2]
    return points, (
        rng.random(n_rows) < brute.sigmoid(points @ [1, 0.1, 5, 0] - 6)
    ).astype(int)


def test_logistic_and_lda_match_known_values(spark):
    train = make_training_set(spark, *SEVEN_POINTS)
    logistic = Logistic().fit(train)
    lda = Discriminant().fit(train)
    expected = [1.168399, 0.458302, -2.700712]
    assert [*logistic.coefs, logistic.intercept] == pytest.approx(expected, 1e-5)
    assert [*lda.coefs, lda.intercept] == pytest.approx(
        [6.304348, 0.652174, -11.166305], 1e-5
    )
    scored = lda.transform(make_labelled_points(spark, [(1.5, 1.5)], [0])[0]).first()
    assert (scored.prediction, scored.score) == pytest.approx((0, 0.324861), 1e-5)


def test_logistic_matches_mllib(spark):
    train = make_training_set(spark, *make_logistic_data())
    vectors_df = VectorAssembler(
        inputCols=train.features, outputCol="features"
    ).transform(train.rows)
    mllib = LogisticRegression(
        regParam=1 / (0.3 * train.size), standardization=False, tol=1e-12
    )
    expected = mllib.fit(vectors_df)
    model = Logistic(0.3).fit(train)
    assert model.coefs == pytest.approx(expected.coefficients.toArray(), abs=1e-5)
    assert model.intercept == pytest.approx(expected.intercept, abs=1e-4)


@pytest.mark.parametrize("c", [1e-3, 1e6])
def test_logistic_converges_on_separable_data_with_outlier(spark, c):
    points = np.append(np.linspace(-1, 1, 50), 300)[:, None]
    labels = (points[:, 0] > 0.5).astype(int)
    model = Logistic(c).fit(make_training_set(spark, points, labels))
    residuals = brute.sigmoid(points @ model.coefs + model.intercept) - labels
    assert model.converged
    assert c * residuals @ points == pytest.approx(-np.array(model.coefs), rel=1e-5)
    assert residuals.sum() == pytest.approx(0, abs=1e-6)


def test_cross_validation_matches_per_fold_fits(spark):
    points, labels = make_logistic_data()
    folds = brute.fold_positions(range(len(labels)), labels) % 4
    c_values = [0.001, 0.1, 100]
    cv_results = Logistic.cross_validate(
        [Logistic(c) for c in c_values], make_training_set(spark, points, labels), 4
    )
    assert cv_results["converged"].all()
    for (candidate, fold), accuracy in np.ndenumerate(cv_results["accuracy"]):
        val_mask = folds == fold
        weights, intercept = brute.fit_logistic(
            points[~val_mask], labels[~val_mask], c_values[candidate]
        )
        assert accuracy == np.mean(
            (points[val_mask] @ weights + intercept > 0) == labels[val_mask]
        )


def test_discriminant_handles_constant_and_collinear_features(spark):
    points, labels = make_logistic_data()
    points = np.column_stack(
        [points, np.full(len(points), 0.1), points[:, 0] - 2 * points[:, 3]]
    )
    model = Discriminant().fit(make_training_set(spark, points, labels))
    weights, intercept = brute.fit_lda(points, labels)
    assert [*model.coefs, model.intercept] == pytest.approx(
        [*weights, intercept], abs=1e-8
    )
    assert model.coefs[4] == 0


def test_fit_discriminants_by_group_skips_degenerate_groups(spark, scattered):
    points, labels = make_logistic_data()
    labels[:6] = [0, 1, 1, 1, 1, 1]
    df, features = make_labelled_points(spark, points, labels)
    case_prefix = (
        "CASE WHEN row_id < 2 THEN 'two rows' WHEN row_id < 6 THEN 'one class'"
    )
    df = df.withColumn(
        "kind", expr(f"{case_prefix} WHEN row_id < 100 THEN 'small' END")
    )
    actual = {
        row.kind: row.coefs
        for row in fit_discriminants_by_group(df, features, ["kind"]).collect()
    }
    assert actual == {
        "small": pytest.approx(brute.fit_lda(points[6:100], labels[6:100])[0]),
        None: pytest.approx(brute.fit_lda(points[100:], labels[100:])[0]),
    }
