"""Tests for model training, saving, reloading and scoring. Inline reviews are synthetic."""

import csv
import json
import math
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, least, lit, spark_partition_id

from starsift import cli
from starsift.catalog import ALL_MODELS, BAYES, CLASSIFIERS, FOREST, LOGISTIC, RATING
from starsift.jobs import training
from starsift.jobs.dashboard import build_dashboard
from starsift.jobs.scoring import score_requests, score_review_table
from starsift.models import scoring
from starsift.models.estimators import repartition_deterministically
from starsift.models.evaluation import predict_with_labels
from starsift.models.features import EmptyTrainingSetError, TrainingSet
from starsift.models.inspection import get_objective_history, get_idf_weights
from starsift.models.training import fit_models
from starsift.operators.prepare import split_reviews
from starsift.operators.runs import get_artifact_status
from starsift.settings import WITHOUT_SAMPLING
from starsift.sources.review_files import read_reviews
from starsift.sources.run_folders import RunFolder, read_run_folders
from starsift.sources.saved_models import load_model
from starsift.sources.tables import read_table
from tests.support import (
    HEADER,
    get_executed_plan,
    make_df,
    pairwise_auc,
    review,
    make_review_ids,
    read_table_rows,
    trains,
    tsv_line,
)

SMALL_BUCKET_CONFIG = replace(WITHOUT_SAMPLING, buckets=64)
SENTIMENT_WORDS_BY_RATING = {
    1: "awful flimsy",
    2: "flimsy",
    3: "passable",
    4: "sturdy",
    5: "great sturdy",
}
STAR_RATINGS = [5, 5, 1, 4, 3, 2, 5] * 30
REVIEWS = [
    review(f"R{i}", n, f"The lid is {SENTIMENT_WORDS_BY_RATING[n]} w{i % 9}")
    for i, n in enumerate(STAR_RATINGS)
]
NULL_ID_REVIEWS = [review(None, 9, " ")] * 2


def read_report_rows(run, report_name):
    (csv_path,) = Path(run.report(report_name)).glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        return list(csv.DictReader(csv_file))


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("source")
    edge_cases = [
        review("R0", None),
        review("R1", 5, None),
        review("R2", "five"),
        *NULL_ID_REVIEWS,
    ]
    (source_dir / "reviews.tsv").write_text(
        "\n".join([HEADER, *map(tsv_line, REVIEWS + edge_cases)])
    )
    return str(source_dir)


@pytest.fixture(scope="module")
def run(tmp_path_factory):
    return RunFolder(str(tmp_path_factory.mktemp("runs") / "first"))


@pytest.fixture(scope="module", autouse=True)
def summary(spark, source, run):
    rows = training.train_all(spark, source, run.path, SMALL_BUCKET_CONFIG).collect()
    return {row.model_name: row for row in rows}


def test_summary_reports_row_counts_and_metrics(spark, run, summary):
    usable_reviews = REVIEWS + NULL_ID_REVIEWS
    for kind in ALL_MODELS:
        row = summary[kind.name]
        eligible_reviews = [
            r for r in usable_reviews if r["star_rating"] != 3 or not kind.is_binary
        ]
        split_counts = Counter(trains(r["review_id"]) for r in eligible_reviews)
        assert row[1:6] == (
            kind.model_type,
            214,
            212,
            split_counts[True],
            split_counts[False],
        )
        assert (row.auc is not None) == kind.is_binary
        assert (
            (row.rmse is None) == (row.weighted_f1 is not None) == (kind in CLASSIFIERS)
        )
    predictions_pdf = spark.read.parquet(run.test_predictions(LOGISTIC)).toPandas()
    assert summary[LOGISTIC.name].auc == pairwise_auc(
        predictions_pdf.label, predictions_pdf.prob_positive
    )
    assert summary[LOGISTIC.name].auc == summary[FOREST.name].auc == 1
    assert [name for name, row in summary.items() if row.is_best] == [FOREST.name]
    assert summary[RATING.name].mae <= summary[RATING.name].rmse


def test_run_writes_reports_before_manifest(run, summary):
    (manifest_file,) = Path(run.manifest).glob("part-*")
    manifest = json.loads(manifest_file.read_text())
    assert (manifest["mode"], manifest["raw_samples"], manifest["seed"]) == (
        "local",
        214,
        42,
    )
    assert manifest["models"][BAYES.name]["labels"] == [
        "positive",
        "negative",
        "neutral",
    ]
    for kind in ALL_MODELS:
        assert Path(manifest["models"][kind.name]["path"], "metadata").exists()
    assert manifest_file == max(
        Path(run.path).rglob("part-*"), key=lambda f: f.stat().st_mtime
    )

    assert len(read_report_rows(run, "model_comparison.csv")) == 4
    assert len(read_report_rows(run, "rf_feature_importance.csv")) == 20
    assert (
        len(read_report_rows(run, "lr_predictions_sample.csv"))
        == summary[LOGISTIC.name].test_rows
    )
    for kind in CLASSIFIERS:
        confusion_cells = read_report_rows(run, kind.confusion_file)
        assert (
            sum(int(cell["count"]) for cell in confusion_cells)
            == summary[kind.name].test_rows
        )


def test_dashboard_matches_run_artifacts(spark, run, summary, tmp_path):
    (dashboard_row,) = build_dashboard(
        read_run_folders(spark, f"{run.path}*"), str(tmp_path)
    ).collect()
    logistic_summary = summary[LOGISTIC.name]
    assert dashboard_row.run_id.endswith(run.path)
    assert (
        dashboard_row.model_count,
        dashboard_row.confusion_files,
        dashboard_row.total_samples,
    ) == (4, 3, 212)
    assert (dashboard_row.logistic_auc, dashboard_row.sample_rows) == (
        logistic_summary.auc,
        logistic_summary.test_rows,
    )
    assert dashboard_row.sample_accuracy_pct == pytest.approx(
        100 * logistic_summary.accuracy
    )
    assert (
        dashboard_row.top_feature
        == read_report_rows(run, "rf_feature_importance.csv")[0]["feature"]
    )


def test_dashboard_loads_all_predictions_for_all_models(spark, run, summary, tmp_path):
    counts_df = (
        read_run_folders(spark, run.path).predictions.groupBy("model_name").count()
    )
    assert dict(counts_df.collect()) == {
        name: row.test_rows for name, row in summary.items()
    }
    rows = REVIEWS + [review(make_review_ids(1, training=False)[0])] * 1_200
    large_run = RunFolder(str(tmp_path))
    result = training.train_model(
        LOGISTIC, make_df(spark, "reviews", rows), [], large_run, SMALL_BUCKET_CONFIG
    )
    assert (
        read_run_folders(spark, large_run.path).predictions.count()
        == result.predictions.count()
    )
    assert result.summary["train_time_sec"] > result.summary["feature_time_sec"] > 0


def test_interrupted_rerun_has_no_manifest_until_retried(
    spark, source, tmp_path, monkeypatch
):
    def read_status():
        artifacts = read_run_folders(spark, str(tmp_path))
        return get_artifact_status(
            artifacts.manifests, artifacts.reports, artifacts.predictions
        ).first()

    manifest_dir = Path(RunFolder(str(tmp_path)).manifest)
    manifest_dir.mkdir(parents=True)
    (manifest_dir / "part-0.txt").write_text('{"models": {}}')
    with pytest.raises(EmptyTrainingSetError):
        training.train_all(
            spark,
            source,
            str(tmp_path),
            replace(SMALL_BUCKET_CONFIG, sample_fraction=1e-9),
        )
    assert read_status().manifest_status == "ok"

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(training, "evaluate", lambda *_: 1 / 0)
        training.train_all(spark, source, str(tmp_path), SMALL_BUCKET_CONFIG)
    assert read_status().manifest_status == "unreadable"

    cli.main(
        [
            "train",
            source,
            str(tmp_path),
            "--sample-fraction=0.5",
            "--seed=7",
            "--balance",
        ]
    )
    assert read_status()[1:5] == ("ok", True, 3, True)
    manifest = json.loads(next(manifest_dir.glob("part-*")).read_text())
    assert (manifest["sample_fraction"], manifest["seed"], manifest["balance"]) == (
        0.5,
        7,
        True,
    )
    assert 70 < manifest["total_samples"] < 140


def test_reloaded_models_reproduce_original_predictions(spark, source, run, tmp_path):
    scored_df = score_review_table(read_reviews(spark, source), run, str(tmp_path))
    predictions_by_key = {
        (row.review_id, row.star_rating): row for row in scored_df.collect()
    }
    for kind, original_col, reloaded_col in [
        (LOGISTIC, "prob_positive", "logistic_prob"),
        (FOREST, "prob_positive", "forest_prob"),
        (BAYES, "predicted_sentiment", "bayes_sentiment"),
        (RATING, "prediction", "predicted_rating"),
    ]:
        for row in spark.read.parquet(run.test_predictions(kind)).collect():
            assert (
                predictions_by_key[row.review_id, row.star_rating][reloaded_col]
                == row[original_col]
            )


def test_models_hash_text_once_and_score_every_review_with_text(spark, odd_dir, run):
    models = {kind: load_model(spark, run.model(kind)) for kind in ALL_MODELS}
    scored_df = scoring.score_reviews(models, read_table(spark, odd_dir, "reviews"))
    predictions_df = scored_df.select(scored_df.columns[-4:])
    assert get_executed_plan(predictions_df).count("split(") == 1
    reviews_with_text = [
        row for row in read_table_rows(odd_dir, "reviews") if row["review_body"]
    ]
    assert len(predictions_df.toPandas().dropna()) == len(reviews_with_text)


def test_each_request_with_text_is_scored_once(spark, odd_dir, run):
    requests_df = read_table(spark, odd_dir, "scoring_requests")
    text_by_request_id = {
        row.request_id: row.review_text
        for row in requests_df.collect()
        if row.review_text
    }
    predictions = score_requests(requests_df, run.model(LOGISTIC)).collect()
    assert sorted(row.request_id for row in predictions) == sorted(text_by_request_id)
    prob_by_text = {}
    for row in predictions:
        text = text_by_request_id[row.request_id]
        assert (row.review_length, row.word_count) == (len(text), len(text.split()))
        assert row.prob_negative + row.prob_positive == pytest.approx(1)
        assert row.sentiment == ("Positive" if row.prob_positive > 0.5 else "Negative")
        assert row.confidence == max(row.prob_negative, row.prob_positive)
        assert (
            prob_by_text.setdefault(text.lower(), row.prob_positive)
            == row.prob_positive
        )


def test_text_scoring_defaults_to_verified_and_50_percent_helpful(
    spark, data_dir, stop_words
):
    splits = split_reviews(read_table(spark, data_dir, "reviews"), SMALL_BUCKET_CONFIG)
    (logistic,) = fit_models(splits, stop_words, SMALL_BUCKET_CONFIG, [LOGISTIC])
    review_df = make_df(
        spark, "reviews", [review(body="poor lid", helpful_votes=1, total_votes=2)]
    )
    text_df = spark.sql("SELECT 'poor\tlid' AS review_text")
    assert (
        scoring.score_texts(logistic.model, text_df).first().prob_positive
        == scoring.score_binary(logistic.model, review_df).first().prob_positive
        != scoring.score_texts(logistic.model, text_df, helpfulness=0.0)
        .first()
        .prob_positive
    )


def test_cli_predicts_and_reports_errors(run, tmp_path, capsys):
    cli.main(["predict", run.path, "great sturdy lid", "awful flimsy lid"])
    stdout = capsys.readouterr().out
    assert stdout.index("Positive") < stdout.index("Negative")
    with pytest.raises(SystemExit, match="No saved model"):
        cli.main(["predict", str(tmp_path), "text"])
    with pytest.raises(SystemExit, match="No review files"):
        cli.main(["train", str(tmp_path), f"{tmp_path}/run"])
    with pytest.raises(SystemExit):
        cli.main(["train", str(tmp_path), f"{tmp_path}/run", "--sample-fraction", "0"])
    assert "(0, 1]" in capsys.readouterr().err


def test_cli_scores_tables_and_runs_named_queries(spark, tiny_dir, run, tmp_path):
    commands = {
        "confidence": [
            "score-requests",
            run.path,
            f"{tiny_dir}/scoring_requests.parquet",
        ],
        "forest_prob": ["score-reviews", run.path, f"{tiny_dir}/reviews.parquet"],
        "review_count": ["query", "rating_distribution", tiny_dir, "--output"],
    }
    for column, command in commands.items():
        cli.main([*command, f"{tmp_path}/{column}"])
        assert spark.read.parquet(f"{tmp_path}/{column}").first()[column] is not None


def test_models_are_independent_of_test_rows_and_partitioning(spark):
    duplicates = [review(make_review_ids(1, training=True)[0], 1, "broken")] * 1_234
    modified_rows = [
        (
            row
            if trains(row["review_id"])
            else {**row, "review_body": "other words", "star_rating": 5}
        )
        for row in reversed(REVIEWS + duplicates)
    ]
    predictions = []
    for rows, num_partitions in ((REVIEWS + duplicates, 1), (modified_rows, 11)):
        splits = split_reviews(
            make_df(spark, "reviews", rows).repartition(num_partitions),
            SMALL_BUCKET_CONFIG,
        )
        models = {
            fitted.kind: fitted.model
            for fitted in fit_models(splits, [], SMALL_BUCKET_CONFIG, ALL_MODELS)
        }
        scored_df = scoring.score_reviews(models, make_df(spark, "reviews", REVIEWS))
        predictions.append([value for row in scored_df.collect() for value in row[-4:]])
    assert predictions[0] == pytest.approx(predictions[1], abs=1e-4)


def test_forest_repartitioning_preserves_duplicates_and_avoids_skew(spark):
    skewed_df = spark.range(60_001).select(
        lit(5).alias("star_rating"),
        array_to_vector(array(least("id", lit(30_000)))).alias("features"),
    )
    repartitioned_df = repartition_deterministically(
        TrainingSet([], skewed_df, {"positive": 60_001})
    )
    partition_sizes = [
        size
        for _, size in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 60_001
        and skewed_df.exceptAll(repartitioned_df).isEmpty()
    )
    assert max(partition_sizes) < 60_001 / 4


@pytest.mark.parametrize("stars", [1, 5])
def test_handles_single_class_training_set(spark, stars):
    rows = [
        review(review_id, stars, f"lid {review_id}")
        for review_id in make_review_ids(4, training=True)
    ]
    rows += [
        review(review_id, 6 - stars) for review_id in make_review_ids(6, training=False)
    ]
    splits = split_reviews(make_df(spark, "reviews", rows), SMALL_BUCKET_CONFIG)
    fitted_models = fit_models(splits, [], SMALL_BUCKET_CONFIG, ALL_MODELS)
    predictions = [
        predict_with_labels(fitted, splits.test).first() for fitted in fitted_models
    ]
    # The training class has multiclass label 1 because the other class is more frequent overall.
    assert [row.prediction for row in predictions] == [stars == 5, stars == 5, 1, stars]
    assert predictions[2].predicted_sentiment == (
        "positive" if stars == 5 else "negative"
    )
    history_df = get_objective_history(
        spark, [fitted_models[0], fitted_models[3]]
    ).select("iteration", "relative_objective")
    assert history_df.collect() == [(0, 1.0), (0, 1.0)]


def test_model_without_test_rows_has_no_metrics(spark, tmp_path):
    train_rows = [row for row in REVIEWS if trains(row["review_id"])]
    reviews_df = make_df(spark, "reviews", train_rows)
    run = RunFolder(str(tmp_path))
    summary = training.train_model(
        LOGISTIC, reviews_df, [], run, SMALL_BUCKET_CONFIG
    ).summary
    assert (summary["test_rows"], summary["auc"], summary["accuracy"]) == (
        0,
        None,
        None,
    )


def test_idf_document_count_includes_reviews_without_tokens(spark):
    ids_and_bodies = zip(
        make_review_ids(3, training=True), ["great great good", "great", "the"]
    )
    rows = [review(review_id, 5, body) for review_id, body in ids_and_bodies]
    splits = split_reviews(make_df(spark, "reviews", rows), WITHOUT_SAMPLING)
    (bayes,) = fit_models(splits, ["the"], WITHOUT_SAMPLING, [BAYES])
    idf_df = get_idf_weights(spark, bayes.model).where(col("bucket").isin(0, 750, 6168))
    expected = [math.log(4), math.log(4 / 3), math.log(2)]
    assert [row.idf for row in idf_df.collect()] == pytest.approx(expected)
