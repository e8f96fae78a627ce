import numpy as np
import pytest

from tastevin.models.preprocess import Preprocessor, mean_skew_reduction
from tastevin.runtime import create_small_table
from tests import brute
from tests.support import INF, NAN, assert_rows_equal, make_labelled_points

RANDOM = np.random.default_rng(3)
N_ROWS = 240
COLUMNS = {
    "long right tail": RANDOM.lognormal(1, 1, N_ROWS),
    "long left tail": 1e5 - RANDOM.lognormal(8, 0.7, N_ROWS),
    "narrow": 0.99 + RANDOM.gamma(6, 0.001, N_ROWS),
    "narrow with a wild reading": np.append(
        0.99 + RANDOM.gamma(6, 0.001, N_ROWS - 1), 1e9
    ),
    "narrow with a negative reading": np.append(
        0.99 + RANDOM.gamma(6, 0.001, N_ROWS - 1), -0.02
    ),
    "all negative": -RANDOM.lognormal(2, 1, N_ROWS),
    "both signs": RANDOM.uniform(-1000, 10_000, N_ROWS),
    "mostly negative": RANDOM.normal(-3, 2, N_ROWS) ** 3,
    "around zero": RANDOM.standard_t(3, N_ROWS),
    "tiny": RANDOM.exponential(1e-6, N_ROWS),
    "huge": RANDOM.lognormal(60, 20, N_ROWS),
    "mostly zeros": np.append(np.zeros(N_ROWS - 2), [1, 2]),
    "two values": np.arange(N_ROWS) % 4 // 3 * 3 + 2.0,
}


def fit_and_transform(spark, columns, **options):
    df, features = make_labelled_points(
        spark, np.transpose(columns), np.zeros(len(columns[0]))
    )
    preprocessor = Preprocessor.fit(df, features, **options)
    scaled_pdf = preprocessor.transform(df).toPandas().sort_values("row_id")
    return preprocessor, df, scaled_pdf[features].to_numpy(float).T


@pytest.fixture(scope="module")
def fitted(spark):
    preprocessor, _, scores = fit_and_transform(spark, list(COLUMNS.values()))
    return dict(zip(COLUMNS, zip(preprocessor.scalings, scores)))


@pytest.mark.parametrize("shape", COLUMNS)
def test_matches_high_precision_yeo_johnson_reference(fitted, shape):
    values, (scaling, scores) = COLUMNS[shape], fitted[shape]
    exponent, expected = brute.yeo_johnson_scores(values, values)
    assert scaling.exponent == pytest.approx(exponent, rel=1e-5, abs=1e-5)
    assert scores == pytest.approx(expected, rel=1e-5, abs=1e-5)
    assert (scores.mean(), scores.std()) == pytest.approx((0, 1), abs=1e-7)
    assert (np.diff(scores[np.argsort(values)]) >= 0).all()


def test_fit_is_identical_after_repartitioning(spark, scattered, fitted):
    df, features = make_labelled_points(
        spark, np.transpose(list(COLUMNS.values())), np.zeros(N_ROWS)
    )
    refitted = Preprocessor.fit(df.repartition(11, "x0"), features)
    assert list(refitted.scalings) == [scaling for scaling, _ in fitted.values()]


def test_fit_is_accurate_with_many_values_per_bin(spark):
    values = np.random.default_rng(5).gamma(2, 3, 30_000).round(2) - 1
    preprocessor, _, (scores,) = fit_and_transform(spark, [values])
    exponent, expected = brute.yeo_johnson_scores(values, values)
    assert preprocessor.scalings[0].exponent == pytest.approx(exponent, abs=1e-5)
    np.testing.assert_allclose(scores, expected, atol=1e-5)


@pytest.mark.parametrize(
    ("values", "exponent", "skews", "reduction"),
    [
        ([1, 3, 4], 1.3867, (-0.38180, -0.30572), 19.93),
        ([2, 2, 5], -3.1005, (0.70711, 0.70711), 0.0),
        ([1, 2, 3, 4, 100], -0.7179, (1.49754, 0.48326), 67.73),
        ([-5, -1, 0, 2, 30], 0.4919, (1.37515, -0.05981), 95.65),
    ],
)
def test_exponent_and_skewness_match_known_values(
    spark, values, exponent, skews, reduction
):
    preprocessor, df, _ = fit_and_transform(spark, [values])
    skewness_df = preprocessor.skewness(df)
    assert preprocessor.scalings[0].exponent == pytest.approx(exponent, abs=1e-4)
    assert_rows_equal(skewness_df, [(0, "x0", *skews)], 1e-5)
    assert mean_skew_reduction(skewness_df).first() == pytest.approx(
        (1, reduction), abs=0.005
    )


@pytest.mark.parametrize("power", [True, False])
def test_constant_and_missing_values(spark, power):
    columns = [[0.1] * 6, [NAN] * 6, [1, 3, NAN, INF, -INF, NAN]]
    preprocessor, df, scores = fit_and_transform(spark, columns, power=power)
    assert [scaling.exponent for scaling in preprocessor.scalings[:2]] == [1, 1]
    np.testing.assert_allclose(
        scores, [[0] * 6, [NAN] * 6, [-1, 1, NAN, NAN, NAN, NAN]]
    )
    expected = [(0, "x0", None, None), (1, "x1", None, None), (2, "x2", 0.0, 0.0)]
    assert_rows_equal(preprocessor.skewness(df), expected)


def test_skew_reduction_uses_fallback_baseline_for_zero_skewness(spark):
    rows = [(0.0, 0.02), (-2.0, 1.0), (None, None)]
    skewness_df = create_small_table(
        spark, rows, "skew_before double, skew_after double"
    )
    assert_rows_equal(mean_skew_reduction(skewness_df), [(2, (-100 + 50) / 2)])


def test_values_far_outside_training_range_stay_finite_and_ordered(spark):
    preprocessor, _, _ = fit_and_transform(spark, [COLUMNS["narrow"]])
    outliers_df, _ = make_labelled_points(
        spark, [[-1e300], [-1], [0], [0.995], [1e300]], [0] * 5
    )
    scores = [row.x0 for row in preprocessor.transform(outliers_df).collect()]
    assert np.isfinite(np.square(scores)).all() and scores == sorted(scores)


def test_parquet_round_trip_with_special_characters_in_column_name(spark, tmp_path):
    col_name = "Açúcar g/L (dry. `wt`)"
    df = create_small_table(spark, [(1,), (2,), (9,)], "x int").toDF(col_name)
    preprocessor = Preprocessor.fit(df, [col_name])
    preprocessor.to_table(spark).write.parquet(str(tmp_path / "saved"))
    restored = Preprocessor.from_table(spark.read.parquet(str(tmp_path / "saved")))
    assert restored == preprocessor
    scores = [row[col_name] for row in restored.transform(df).collect()]
    assert sum(scores) == pytest.approx(0, abs=1e-9)
