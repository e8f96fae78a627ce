import numpy as np
import pytest

from tastevin.models.calibration import fit_sigmoids
from tastevin.runtime import create_small_table
from tests import brute

RANDOM = np.random.default_rng(8)
MARGINS = RANDOM.normal(size=20_000)
LABELS = (RANDOM.random(20_000) < brute.sigmoid(2.5 * MARGINS - 1)).astype(int)
STUDIES = {
    "plain": (MARGINS, LABELS),
    "reversed": (-MARGINS[:900], LABELS[:900]),
    "microscopic": (MARGINS[:900] * 1e-200, LABELS[:900]),
    "astronomic": (MARGINS[:900] * 1e200, LABELS[:900]),
    "far from zero": (MARGINS[:900] + 1e4, LABELS[:900]),
    "wild outlier": (np.append(MARGINS[:900], 1e7), np.append(LABELS[:900], 1)),
    "separable": (MARGINS, (MARGINS > 0.7).astype(int)),
    "two rows": (np.array([-1.0, 3.0]), np.array([0, 1])),
    None: (MARGINS[:50], LABELS[:50]),
}
DEGENERATE_STUDIES = {
    "one class": (MARGINS[:8], np.ones(8, int)),
    "equal margins": (np.full(8, -0.3), np.arange(8) // 5),
}


@pytest.fixture(scope="module")
def fits(spark):
    rows = [
        (name, float(margin), int(label))
        for name, study in (STUDIES | DEGENERATE_STUDIES).items()
        for margin, label in zip(*study)
    ]
    margins_df = create_small_table(
        spark, rows, "study string, margin double, label int"
    )
    return {row.study: row for row in fit_sigmoids(margins_df, ["study"]).collect()}


@pytest.mark.parametrize("name", STUDIES)
def test_matches_reference_platt_scaling(fits, name):
    (margins, labels), fit = STUDIES[name], fits[name]
    assert (fit.n_pos, fit.n_neg) == (labels.sum(), len(labels) - labels.sum())
    expected = pytest.approx(brute.fit_platt(margins, labels), rel=1e-7, abs=0)
    assert (fit.slope, fit.intercept, fit.mean_loss) == expected


@pytest.mark.parametrize(
    ("name", "mean_target"),
    [("one class", 9 / 10), ("equal margins", (5 / 7 + 3 * 4 / 5) / 8)],
)
def test_degenerate_input_predicts_mean_target(fits, name, mean_target):
    assert fits[name].slope == 0
    assert brute.sigmoid(fits[name].intercept) == pytest.approx(mean_target)
