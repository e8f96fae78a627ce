"""End-to-end tests for job outputs and entry points."""

import random
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import udf

from tastevin import cli, runtime
from tastevin.plans import evaluation
from tastevin.runtime import create_small_table
from tastevin.sources.catalog import read_table
from tastevin.sources.outputs import Outputs, job_outputs
from tastevin.study import (
    DEFAULT_TUNING_CONFIGS,
    PreparedData,
    TuningConfig,
    run_study,
    score_with_saved_model,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    make_labelled_points,
    read_report,
    make_circles,
    settings,
    collect_sorted,
    write_table,
)


def status(spark, out_dir) -> str:
    return spark.read.parquet(f"{out_dir}/status").first().status


def test_rejects_stale_model_from_previous_run(spark, tmp_path):
    df, features = make_labelled_points(spark, *make_circles(60))
    for name in ("earlier", "later"):
        with job_outputs(spark, "study", str(tmp_path)) as outputs:
            run_study(df, features, outputs, {name: DEFAULT_TUNING_CONFIGS["lda"]})
    df.write.parquet(str(tmp_path / "new"))
    scored_df = cli.run(
        spark, cli.parse(["score", str(tmp_path), str(tmp_path / "new")])
    )
    assert scored_df.first().model == "later"
    with pytest.raises(ValueError, match="left by a different run"):
        score_with_saved_model(df, str(tmp_path), "earlier")


def test_model_is_evaluated_while_another_is_training(spark, tmp_path, monkeypatch):
    class BlockingTuningConfig(TuningConfig):
        def fit(self, train):
            deadline = time.monotonic() + 60
            while not n_scored.value and time.monotonic() < deadline:
                time.sleep(0.1)
            assert n_scored.value
            return super().fit(train)

    def count_scored_row(score):
        n_scored.add(1)
        return score

    def spy_predict(prepared, models, predict=PreparedData.predict):
        return predict(prepared, models).withColumn(
            "score", udf(count_scored_row, "double")("score")
        )

    n_scored = spark.sparkContext.accumulator(0)
    lda_config = DEFAULT_TUNING_CONFIGS["lda"]
    monkeypatch.setattr(PreparedData, "predict", spy_predict)
    with job_outputs(spark, "study", str(tmp_path)) as outputs:
        tuning_configs = {
            "quick": lda_config,
            "patient": BlockingTuningConfig(lda_config.candidates),
        }
        study = run_study(
            *make_labelled_points(spark, *make_circles(60)), outputs, tuning_configs
        )
    assert n_scored.value == sum(row.n_test for row in study.results.collect())


def test_comparison_csv_matches_sorted_report_rows(spark, tmp_path):
    tables = generate_edge_case_tables()
    for name in ("test_predictions", "panel_grades", "study_models"):
        write_table(spark, tmp_path, name, tables[name])
    for _ in range(2):
        report_df = evaluation.comparison_report(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    expected = [
        report_df.columns,
        *(list(map(str, row)) for row in sorted(report_df.collect())),
    ]
    assert read_report(tmp_path / "out" / "comparison") == expected


def test_cli_runs_jobs_and_custom_table_studies(spark, data_root, tmp_path):
    job_args = [
        "class_distribution",
        str(data_root / "sf0.001"),
        "--save",
        str(tmp_path / "classes"),
    ]
    assert cli.run(spark, cli.parse(job_args)).count() == 2

    df, _ = make_labelled_points(spark, *make_circles(200))
    df.toDF("id", "inside", "score", "dist. (m)").write.parquet(str(tmp_path / "rings"))
    study_args = [
        "study",
        str(tmp_path / "rings"),
        "--out",
        str(tmp_path / "out"),
        "--key",
        "id",
    ]
    study_args += [
        "--target",
        "inside",
        "--threshold",
        "1",
        "--features",
        "score",
        "dist. (m)",
    ]
    results_df = cli.run(spark, cli.parse([*study_args, "--models", "lda", "knn"]))
    assert collect_sorted(results_df.select("rank", "model")) == [
        (1, "knn"),
        (2, "lda"),
    ]


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master, conf):
        checkpoint_dirs = []
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    checkpoint_conf = {runtime.CHECKPOINT_SETTING: "hdfs:///checkpoints"}
    assert (
        runtime.get_checkpoint_dir(make_fake_session("yarn", checkpoint_conf))
        == "hdfs:///checkpoints"
    )
    assert Path(runtime.get_checkpoint_dir(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_checkpoint_dir(make_fake_session("yarn", {}))


def test_csv_round_trip_preserves_strings_and_doubles(spark, tmp_path):
    rng = random.Random(3)
    schema = "row_id bigint, text string, number double"
    # Generate random strings from characters that CSV readers treat specially.
    texts = [
        "".join(rng.choices("\",\\ \t\r\n#é'", k=rng.randint(0, 5)))
        for _ in range(4000)
    ]
    rows = [
        (i, text, rng.uniform(-1, 1) * 10.0 ** rng.randint(-320, 308))
        for i, text in enumerate([None, "null", *texts])
    ]
    saved_df = Outputs(spark, str(tmp_path)).csv(
        "texts", create_small_table(spark, rows, schema)
    )
    assert sorted(saved_df.collect()) == rows
