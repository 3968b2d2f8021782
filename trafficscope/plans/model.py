"""Classifier jobs: validation, scaling, training, evaluation and scoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import model as m
from ..operators import retraining
from ..operators.sessions import session_features
from ..session import input_tag, input_version, path_exists, shared_path
from ..sources.schema import TRAFFIC_CLASSES
from ..sources.traffic import load_table, load_traffic_log, table_path, write_table
from . import FORECAST_AS_OF


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "predict_requests")


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the classifier trained on ``data_dir`` is saved (scaler and forest together)."""
    return shared_path(spark, "models", f"traffic_forest-{input_version(spark, table_path(data_dir, 'traffic_log'))}")


def validate_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation verdict for every scoring request."""
    return m.validate_features(_requests(spark, data_dir)).select(
        "request_id", "error_code", "bad_features", "features")


def scale_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised 16-feature vector of every visit, scaler fitted on the whole table."""
    return m.scale_features(load_traffic_log(spark, data_dir)).select("row_seq", "scaled")


# Models loaded in this process, by storage path; replaced whenever a model is saved.
_LOADED: dict[str, PipelineModel] = {}


def _train_and_save(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    model, rows = m.train_classifier(load_traffic_log(spark, data_dir))
    path = model_path(spark, data_dir)
    m.save_model(model, path)
    _LOADED[path] = model
    return model, rows


def trained_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved classifier of ``data_dir`` (loaded once per process), trained first if none."""
    path = model_path(spark, data_dir)
    if path not in _LOADED:
        if not path_exists(spark, path):
            return _train_and_save(spark, data_dir)[0]
        _LOADED[path] = m.load_model(path)
    return _LOADED[path]


def train_traffic_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the 80% split, save scaler and forest, report rows and accuracy per split."""
    model, rows = _train_and_save(spark, data_dir)
    return m.accuracy_by_split(m.predict_traffic(rows, model)).select("split", "rows", "accuracy")


def _test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model = trained_model(spark, data_dir)
    rows = m.log_features(m.labelled_rows(load_traffic_log(spark, data_dir))) \
        .withColumn("split", m.split_column()).where(F.col("split") == "test")
    classes = F.array(*[F.lit(c) for c in TRAFFIC_CLASSES])
    return m.predict_traffic(rows, model).withColumn(
        "actual", F.element_at(classes, F.col("label").cast("int") + 1))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion matrix of the classifier with overall accuracy."""
    return m.confusion_matrix(_test_predictions(spark, data_dir))


def feature_importance_job(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """The six most important features of the classifier."""
    return m.feature_importance(trained_model(spark, data_dir), k)


def predict_traffic_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every visit; the recorded label stays as it is."""
    log = load_traffic_log(spark, data_dir)
    scored = m.predict_traffic(m.log_features(log), trained_model(spark, data_dir))
    return scored.select("row_seq", "traffic_type", "prediction", "confidence", "probabilities")


def score_requests(requests: DataFrame, model: PipelineModel) -> tuple[DataFrame, DataFrame]:
    """(predictions of valid requests, quarantined invalid requests with reasons)."""
    checked = m.validate_features(requests)
    quarantine = checked.where(F.col("error_code").isNotNull()).select("request_id", "error_code", "bad_features")
    valid = m.features_to_columns(checked.where(F.col("error_code").isNull()))
    scored = m.predict_traffic(valid, model).select("request_id", "prediction", "confidence", "probabilities")
    return scored, quarantine


def batch_predict_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate scoring requests, write the quarantine, score the rest, write predictions.

    Returns the predictions as written.
    """
    tag = input_tag(data_dir)
    scored, quarantine = score_requests(_requests(spark, data_dir), trained_model(spark, data_dir))
    write_table(quarantine, shared_path(spark, "tables", f"predict_quarantine-{tag}"))
    target = shared_path(spark, "tables", f"predictions-{tag}")
    write_table(scored, target)
    return spark.read.parquet(target)


def score_with_saved_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved scaler and classifier from storage and score the valid requests."""
    path = model_path(spark, data_dir)
    if path not in _LOADED:
        if path_exists(spark, path):
            _LOADED[path] = m.load_model(path)
        else:
            _train_and_save(spark, data_dir)
    return m.score_with_saved_model(_requests(spark, data_dir), path).select(
        "request_id", "prediction", "confidence", "probabilities")


def classify_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every session of the raw request lines with the saved model and write the session table.

    The two scores that request lines lack come from the readings of their requests. Returns the table as
    written; a rerun replaces it.
    """
    features = session_features(load_table(spark, data_dir, "web_requests"), signals=load_table(spark, data_dir, "request_signals"))
    scored = m.predict_traffic(m.log_features(features), trained_model(spark, data_dir))
    target = shared_path(spark, "tables", f"classified_sessions-{input_tag(data_dir)}")
    write_table(scored.select("ip_address", "session_no", "engagement_score", "bot_score", "prediction", "confidence", "probabilities"), target)
    return spark.read.parquet(target)


def refresh_classifier_job(spark: SparkSession, data_dir: str, as_of: datetime = FORECAST_AS_OF) -> DataFrame:
    """Weekly retraining: the new classifier takes over if it does at least as well as the current one."""
    folder = shared_path(spark, "models", f"in_service-{input_version(spark, table_path(data_dir, 'traffic_log'))}")
    return retraining.refresh_classifier(load_traffic_log(spark, data_dir), folder, as_of)
