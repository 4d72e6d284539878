import json
import math
import random

import pytest

from starsift.jobs import exports
from starsift.jobs.dashboard import build_dashboard
from starsift.jobs.profile import describe_table
from starsift.operators.confusion import parse_confusion_reports
from starsift.operators.runs import get_artifact_status
from starsift.plans import sql
from starsift.sources.manifests import explode_manifest_models, parse_manifests
from starsift.sources.reports import read_report, write_report
from starsift.sources.run_folders import SavedRuns
from starsift.sources.tables import REVIEW_SCHEMA, read_table
from tests.support import assert_same_rows, query_duckdb, make_df


def prediction(prediction_id, run_id=1, model="logistic_regression", **fields):
    return {
        "prediction_id": prediction_id,
        "run_id": run_id,
        "model_name": model,
        **fields,
    }


def test_report_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate random strings from characters that CSV writers often mishandle.
    rng = random.Random(0)
    fragments = [*',"\\\t\n\r #\0\ufeff', '""', "\r\n", "é😀", "null"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 6))) for _ in range(3_000)
    ]
    rows = [(text, number, text) for number, text in enumerate([*texts, None])]
    report = spark.createDataFrame(rows, "first string, number int, last string")
    write_report(report, str(tmp_path))
    assert_same_rows(
        read_report(spark, str(tmp_path), report.schema).toArrow(), report.toArrow()
    )


def test_export_limits_rows_per_run_and_overwrites_previous_export(spark, tmp_path):
    exports.export_predictions(
        make_df(spark, "saved_predictions", [prediction(1, 9)]), str(tmp_path)
    )
    rows = [prediction(i) for i in range(1_200, 0, -1)] + [prediction(5_000, run_id=2)]
    exported = exports.export_predictions(
        make_df(spark, "saved_predictions", rows), str(tmp_path)
    )
    assert sorted(row.prediction_id for row in exported.collect()) == [
        *range(1, 1_001),
        5_000,
    ]
    files = sorted(tmp_path.glob("*/*.csv"))
    assert [file.parent.name for file in files] == ["run_id=1", "run_id=2"]
    assert files[0].read_text().startswith("prediction_id,review_body,")


def test_manifest_nests_models_and_omits_undefined_metrics(spark, tmp_path):
    rows = [
        prediction(1, label=1, prediction=1, probability="[0.25,0.75]"),
        prediction(2, model="rating_prediction", label=5, prediction=4.5),
    ]
    exports.export_manifests(
        make_df(spark, "saved_predictions", [prediction(1, 9)]), str(tmp_path)
    )
    exports.export_manifests(make_df(spark, "saved_predictions", rows), str(tmp_path))
    (file,) = tmp_path.glob("*/part-*")
    perfect_metrics = dict.fromkeys(("accuracy", "precision", "recall", "f1"), 1.0)
    assert json.loads(file.read_text()) == {
        "run_id": 1,
        "models": {
            "logistic_regression": {
                "type": "binary_classification",
                "test_rows": 1,
                **perfect_metrics,
            },
            "rating_prediction": {
                "type": "regression",
                "test_rows": 1,
                "rmse": 0.5,
                "mae": 0.5,
            },
        },
    }


def test_truncated_manifest_yields_no_rows(spark):
    models = {"a": {"auc": 0.5, "labels": ["}"]}, "b": {"r2": -math.inf}}
    text = json.dumps({"mode": "local", "models": models}, indent=2)
    rows = [
        {"run_id": size, "manifest_json": text[:size]} for size in range(len(text) + 1)
    ]
    parsed = explode_manifest_models(
        parse_manifests(make_df(spark, "run_manifests", rows))
    )
    assert parsed.select("run_id", "model_name", "r2").collect() == [
        (len(text), "a", None),
        (len(text), "b", -math.inf),
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    text = '{"raw_samples": "many", "models": {"a": {"auc": [], "f1": 0.5}}, "mode": "local"}'
    manifests = make_df(spark, "run_manifests", [{"run_id": 1, "manifest_json": text}])
    row = explode_manifest_models(parse_manifests(manifests)).first()
    assert (row.raw_samples, row.auc, row.weighted_f1, row.mode) == (
        None,
        None,
        0.5,
        "local",
    )


def test_manifest_parser_tolerates_invalid_entries_but_rejects_trailing_text(spark):
    valid_json = '{"models": {"note": "hello", "logistic_regression": {"auc": 0.5}, "list": [1]}}'
    suffixes = ["", ',"x":1', ",{}", ',"reached":true}', '],"x":[1']
    rows = [
        {"run_id": i, "manifest_json": valid_json + suffix}
        for i, suffix in enumerate(suffixes)
    ]
    manifests = make_df(spark, "run_manifests", rows)
    models = explode_manifest_models(parse_manifests(manifests)).select(
        "run_id", "model_name", "auc"
    )
    expected = [(0, "note", None), (0, "logistic_regression", 0.5), (0, "list", None)]
    assert models.collect() == expected
    empty_artifacts = make_df(spark, "run_reports", []), make_df(
        spark, "saved_predictions", []
    )
    status = [
        row[1:3]
        for row in sorted(get_artifact_status(manifests, *empty_artifacts).collect())
    ]
    assert status == [("ok", True)] + [("unreadable", False)] * 4


def test_confusion_counts_accept_only_nonnegative_integers_in_any_notation(spark):
    text = (
        "label,prediction,count\n1.0,0.0,37.0\n1,0,3\n1,1,1e1\n0,0,-5\n0,1,2.5\n0,1,7\n"
    )
    report = {"run_id": 1, "file_name": "confusion_matrix.csv", "csv_text": text}
    models = explode_manifest_models(
        parse_manifests(make_df(spark, "run_manifests", []))
    )
    cells = parse_confusion_reports(
        make_df(spark, "run_reports", [report]), models
    ).collect()
    assert [row[-2:] for row in sorted(cells)] == [(0, 0), (7, 100), (40, 80), (10, 20)]


@pytest.fixture(scope="module")
def dashboard(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("dashboard"))
    table_names = ("run_manifests", "run_reports", "saved_predictions")
    for _ in range(2):
        build_dashboard(
            SavedRuns(*(read_table(spark, odd_dir, name) for name in table_names)),
            output_dir,
        )
    return output_dir


@pytest.mark.parametrize(
    ("table", "query"),
    [
        ("scorecards", "model_scorecards"),
        ("confusion_matrices", "confusion_matrix"),
        ("feature_importances", "read_feature_importance"),
    ],
)
def test_dashboard_tables_match_duckdb_after_rerun(
    spark, odd_dir, dashboard, table, query
):
    actual = spark.read.parquet(f"{dashboard}/{table}")
    assert_same_rows(actual.toArrow(), query_duckdb(odd_dir, sql.load_sql(query)))


def test_preview_has_five_rows(spark, tiny_dir, tmp_path):
    describe_table(read_table(spark, tiny_dir, "reviews"), str(tmp_path))
    assert read_report(spark, str(tmp_path), REVIEW_SCHEMA).count() == 5
