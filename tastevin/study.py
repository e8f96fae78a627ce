"""End-to-end classification study on a labelled table: profile, prepare, tune, test and compare."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tastevin.functions.numeric import quoted
from tastevin.functions.text import settings_text
from tastevin.models.knn import WEIGHTS, NearestNeighbors, NeighborModel
from tastevin.models.linear import Discriminant, LinearModel, Logistic
from tastevin.models.perceptron import NetworkModel, Perceptron
from tastevin.models.preprocess import Preprocessor, mean_skew_reduction
from tastevin.models.search import Search, grid, log_uniform_draws
from tastevin.models.svm import KernelMachine, KernelModel
from tastevin.models.training import TrainingSet
from tastevin.operators import comparison, metrics, profile, roc
from tastevin.operators.boxplot import BoxPlots
from tastevin.operators.prepare import (
    filter_complete_rows,
    filter_incomplete_rows,
    union_tables,
    with_feature_names,
)
from tastevin.operators.sampling import SEED, Split, split_rows, with_fold_position
from tastevin.runtime import run_concurrently, materialize, create_small_table
from tastevin.sources.outputs import Outputs

log = logging.getLogger(__name__)

Classifier = Logistic | Discriminant | KernelMachine | NearestNeighbors | Perceptron
Model = LinearModel | KernelModel | NeighborModel | NetworkModel
# Maps the column that identifies a saved model's type to its model class.
_MODEL_TYPES_BY_COLUMN = {
    "coefs": LinearModel,
    "landmarks": KernelModel,
    "point": NeighborModel,
    "widths": NetworkModel,
}

TEST_FRACTION = 0.25
# Columns that a study uses alongside the features, so they cannot be feature names.
RESERVED_COLUMNS = {
    "row_id",
    "label",
    "split",
    "position",
    "margin",
    "prediction",
    "score",
}
# Test metrics reported for every model, in output order.
TEST_METRIC_COLUMNS = ("n_train", "n_test", *metrics.CONFUSION_CELLS, *metrics.METRICS)


@dataclass(frozen=True)
class FitResult:
    """A fitted model, its hyperparameters, and the search that selected them."""

    model: Model
    settings: Classifier
    search: Search | None = None


@dataclass(frozen=True)
class TuningConfig:
    """Hyperparameter candidates and the number of cross-validation folds for one classifier."""

    candidates: Sequence[Classifier]
    n_folds: int = 5

    def search(self, train: TrainingSet) -> Search:
        """Cross-validate all candidates."""
        return Search.run(self.candidates, train, self.n_folds)

    def fit(self, train: TrainingSet) -> FitResult:
        """Fit the best candidate on all training rows, skipping the search if there is only one."""
        search = self.search(train) if len(self.candidates) > 1 else None
        best = search.best if search else self.candidates[0]
        log.info("Fitting %s to %d rows", best, train.size)
        return FitResult(best.fit(train), best, search)


# The five default classifiers and their search spaces: 329 cross-validation fits in total.
DEFAULT_TUNING_CONFIGS = {
    "logistic": TuningConfig(
        grid(Logistic, c=[10 ** (-3 + 2 * step / 3) for step in range(10)]), 5
    ),
    "lda": TuningConfig([Discriminant()]),
    "svm": TuningConfig(
        log_uniform_draws(KernelMachine, 15, c=(0.01, 1000), gamma=(0.0001, 10)), 3
    ),
    "knn": TuningConfig(
        grid(
            NearestNeighbors,
            metric=["euclidean", "manhattan"],
            n_neighbors=range(3, 20, 2),
            weights=WEIGHTS,
        ),
        5,
    ),
    "nn": TuningConfig(
        grid(
            Perceptron,
            alpha=[0.0001, 0.001, 0.01],
            hidden_layer_sizes=[(50, 25), (100, 50), (100, 50, 25)],
            learning_rate_init=[0.001, 0.01],
        ),
        3,
    ),
}


@dataclass(frozen=True)
class PreparedData:
    """A train/test split, the preprocessor fitted on its training set, and that set scaled."""

    raw: Split
    preprocessor: Preprocessor
    train: TrainingSet

    @cached_property
    def scaled(self) -> Split:
        """The train/test split after scaling."""
        return replace(self.raw, rows=self.preprocessor.transform(self.raw.rows))

    @property
    def test(self) -> DataFrame:
        """The scaled test rows."""
        return self.scaled.test

    def skewness(self) -> DataFrame:
        """Return each feature's skewness on the training set before and after scaling."""
        return self.preprocessor.skewness(self.raw.train)

    def skew_reduction(self) -> DataFrame:
        """Return a single row with the mean reduction in skewness from scaling."""
        return mean_skew_reduction(self.skewness()).selectExpr(
            f"{self.train.size}L n_train", "*"
        )

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        """Compute metrics for each ``model`` from its test set predictions."""
        size_exprs = (
            f"{self.train.size}L AS n_train",
            f"{sum(self.raw.test_sizes)}L AS n_test",
        )
        metrics_df = metrics.evaluate(predictions, ["model"]).selectExpr(
            "*", *size_exprs
        )
        return metrics_df.select("model", *TEST_METRIC_COLUMNS)

    def predict(self, models: Mapping[str, Model]) -> DataFrame:
        """Score the test set with each model and union the predictions."""
        cols = ("row_id", "label", "prediction", "score")
        scored = {
            name: model.transform(self.test).select(*cols)
            for name, model in models.items()
        }
        return union_tables(scored, "model")


@dataclass(frozen=True)
class Study:
    """Fitted models by name, with one ranked row of test metrics per model in ``results``."""

    prepared: PreparedData
    fitted: dict[str, FitResult]
    results: DataFrame


def prepare_data(
    rows: DataFrame,
    features: Sequence[str],
    power: bool = True,
    for_folds: bool = False,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> PreparedData:
    """Split complete rows into train and test sets, and scale both using training statistics only.

    Scaling happens once, before any cross-validation. With ``for_folds``, the training rows are
    assigned fold positions and materialized eagerly, so all later passes reuse that copy. ``rows``
    is scanned several times; persist it first if it is expensive to compute.
    """
    if reserved := RESERVED_COLUMNS.intersection(name.lower() for name in features):
        raise ValueError(
            f"Rename the features {sorted(reserved)}: a study uses those names itself"
        )
    raw = split_rows(filter_complete_rows(rows, features), test_share, seed)
    train = raw.train
    if for_folds:
        projected_df = train.select("row_id", "label", *map(quoted, features))
        train = materialize(with_fold_position(projected_df, raw.train_sizes, seed))
    preprocessor = Preprocessor.fit(train, features, power)
    scaled = TrainingSet(
        preprocessor.transform(train), features, raw.train_sizes, seed, for_folds
    )
    return PreparedData(raw, preprocessor, scaled)


def build_preparation_tables(
    rows: DataFrame, prepared: PreparedData, outputs: Outputs
) -> dict[str, DataFrame]:
    """Return the incomplete rows, split summary and fitted preprocessor, keyed by output name."""
    return {
        "incomplete_rows": filter_incomplete_rows(rows, prepared.train.features),
        "split_summary": prepared.raw.summary(),
        "preprocessor": outputs.stamped(prepared.preprocessor.to_table(outputs.spark)),
    }


def write_data_profile(
    rows: DataFrame,
    features: Sequence[str],
    outputs: Outputs,
    titles: Sequence[str] | None = None,
) -> DataFrame:
    """Write a per-class profile of all rows, using ``titles`` as feature display names.

    Returns per-class statistics for each feature, with ``top_rank`` set for the five features
    whose class means differ most.
    """
    with_titles = partial(with_feature_names, names=titles or features)

    def write_statistics() -> DataFrame:
        contrast_df = with_titles(profile.class_contrast(rows, features)).drop(
            "n_0", "n_1"
        )
        ranked_df = profile.rank_by_size(contrast_df, "mean_diff").selectExpr(
            *contrast_df.columns,
            "if(rank <= 5 AND mean_diff IS NOT NULL, rank, NULL) AS top_rank",
        )
        profile_df = outputs.table("feature_profile", ranked_df)
        outputs.report("class_statistics", profile_df.drop("top_rank"), "feature_pos")
        return profile_df

    def write_box_plots() -> None:
        box_plots = BoxPlots.of(rows, features)
        stats = with_titles(box_plots.stats())
        outliers = with_titles(box_plots.outliers())
        outputs.tables({"box_stats": stats, "box_outliers": outliers})

    def write_balance() -> None:
        balance_df = outputs.table("class_balance", profile.class_balance(rows))
        outputs.table("class_distribution", profile.class_shares(balance_df))

    return run_concurrently(
        outputs.spark, [write_statistics, write_box_plots, write_balance]
    )[0]


def run_study(
    rows: DataFrame,
    features: Sequence[str],
    outputs: Outputs,
    configs: Mapping[str, TuningConfig] = DEFAULT_TUNING_CONFIGS,
    titles: Sequence[str] | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> Study:
    """Tune, refit and evaluate each classifier, and write all outputs.

    ``rows`` must have ``row_id`` and ``label`` columns. Classifiers train concurrently, so cores
    stay busy while any one of them is between passes. The test set is never used for fitting or
    tuning, only for the final evaluation and ranking.
    """
    spark = outputs.spark
    needs_cv = any(len(config.candidates) > 1 for config in configs.values())
    prepared = prepare_data(
        rows, features, for_folds=needs_cv, test_share=test_share, seed=seed
    )
    scored = {}

    def fit_and_save(name: str) -> FitResult:
        result = configs[name].fit(prepared.train)
        _save_model(name, result, outputs, titles or features)
        scored_df = prepared.predict({name: result.model})
        # Score eagerly to use the cores left idle by models that are still training.
        scored[name] = (
            materialize(scored_df) if len(scored) < len(configs) - 1 else scored_df
        )
        return result

    steps = [partial(fit_and_save, name) for name in configs]
    steps.append(
        partial(outputs.tables, build_preparation_tables(rows, prepared, outputs))
    )
    fitted = dict(zip(configs, run_concurrently(spark, steps)))

    predictions = outputs.table(
        "predictions", reduce(DataFrame.union, map(scored.get, configs))
    )

    def write_results() -> DataFrame:
        metrics_df = prepared.evaluate(predictions).join(
            _build_params_table(outputs, fitted), "model"
        )
        results_df = outputs.table("results", comparison.rank_models(metrics_df))
        outputs.table(
            "confusion_matrices", metrics.confusion_cells(results_df, ["model"])
        )
        return results_df

    def write_roc_curves() -> None:
        outputs.table("roc_curves", roc.exact_roc_curve(predictions, ["model"]))

    return Study(
        prepared, fitted, run_concurrently(spark, [write_results, write_roc_curves])[0]
    )


def write_model_comparison(study: Study, outputs: Outputs) -> DataFrame:
    """Write the model comparison report and summary tables, and return the ranked results."""
    results = study.results
    summary_tables = {
        "best_model": comparison.get_best_models(results),
        "error_tendencies": metrics.error_tendency(results, ["model"]),
        "family_verdict": comparison.family_verdict(results),
        "skew_reduction": study.prepared.skew_reduction(),
    }
    report = partial(
        outputs.report, "comparison", comparison.format_comparison(results), "rank"
    )
    run_concurrently(outputs.spark, [report, partial(outputs.tables, summary_tables)])
    params = expr(settings_text("model", "params")).alias("params")
    return results.select(
        "model", "model_pos", "family", "rank", params, *TEST_METRIC_COLUMNS
    )


def score_with_best_model(rows: DataFrame, study_dir: str) -> DataFrame:
    """Score raw rows with a completed study's best model, and add its ``model`` and ``params``."""
    results_path = Outputs.finished(rows.sparkSession, study_dir).path("results")
    best_df = rows.sparkSession.read.parquet(results_path).filter("rank = 1")
    model_name, params = best_df.selectExpr(
        "model", settings_text("model", "params")
    ).first()
    scored_df = score_with_saved_model(rows, study_dir, model_name)
    return scored_df.withColumns({"model": lit(model_name), "params": lit(params)})


def score_with_saved_model(
    rows: DataFrame, study_dir: str, model_name: str
) -> DataFrame:
    """Score raw rows with the preprocessor and the named model saved in ``study_dir``.

    Fails if the latest run did not complete, or if an artifact is left over from an earlier run.
    """
    outputs = Outputs.finished(rows.sparkSession, study_dir)
    preprocessor = Preprocessor.from_table(outputs.read_stamped("preprocessor"))
    model_df = outputs.read_stamped(f"{model_name}_model")
    (model_cls,) = (
        cls for col, cls in _MODEL_TYPES_BY_COLUMN.items() if col in model_df.columns
    )
    return model_cls.from_table(model_df).transform(preprocessor.transform(rows))


def _save_model(
    name: str, fitted: FitResult, outputs: Outputs, titles: Sequence[str]
) -> None:
    """Write a model, its search results, and any diagnostics specific to its type."""
    spark, model = outputs.spark, fitted.model
    tables = {f"{name}_model": outputs.stamped(model.to_table(spark))}
    reports = []
    if fitted.search:
        tables[f"{name}_search"] = fitted.search.to_table(spark)
    if fitted.search and fitted.search.checks:
        tables[f"{name}_search_checks"] = fitted.search.checks_table(spark)
    if isinstance(model, NetworkModel):
        tables[f"{name}_loss_curve"] = model.loss_curve(spark)
    if isinstance(model, LinearModel):
        importance_df = with_feature_names(model.importance(spark), titles)
        tables[f"{name}_top_coefficients"] = importance_df.filter("rank <= 5")
        coefficients_df = importance_df.select("rank", "feature", "coef", "abs_coef")
        reports.append(
            partial(outputs.report, f"{name}_coefficients", coefficients_df, "rank")
        )
    run_concurrently(spark, [partial(outputs.tables, tables), *reports])


def _build_params_table(outputs: Outputs, fitted: Mapping[str, FitResult]) -> DataFrame:
    rows = [
        (
            name,
            {param: getattr(result.settings, param) for param in result.settings.TUNED},
        )
        for name, result in fitted.items()
    ]
    return create_small_table(
        outputs.spark, rows, f"model string, params {comparison.SETTINGS}"
    )
