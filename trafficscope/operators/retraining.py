"""Retrain the traffic classifier and put the new model into service only if it is as good as the current one."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.releases import SLOTS, pointer, switch
from .filters import ts_literal
from .model import accuracy, fit_classifier, labelled_rows, load_model, log_features, predict_traffic, save_model


def model_in_service(spark, folder: str) -> PipelineModel | None:
    """The classifier that scoring jobs should use; None before the first training."""
    models = (pointer(spark, folder) or {"models": []})["models"]
    return load_model(f"{folder}/slot={models[-1]['slot']}") if models else None


def refresh_classifier(log: DataFrame, folder: str, as_of: datetime, interval: timedelta = timedelta(days=7), **forest) -> DataFrame:
    """Train a candidate on all visits before ``as_of`` and compare it with the model in service.

    The model in service is the one of an earlier run; the first run trains it on the visits up to
    ``interval`` before. Both are judged on the labelled visits from ``as_of`` on, which neither has seen. The
    candidate takes over if its accuracy is at least as high, by one switch after it has been saved;
    otherwise, and also if the run fails, the current model stays. Running again for the same ``as_of``
    compares the same two models. Returns a row for each, with ``in_service`` for the one that is.

    ``forest`` sets the parameters of the forest. Without later visits the accuracies are null and the
    current model stays.
    """
    spark = log.sparkSession
    rows = log_features(labelled_rows(log))

    def trained(end: datetime, taken: list[dict]) -> tuple[dict, PipelineModel]:
        learned = rows.where(F.col("ts") < ts_literal(end))
        model = fit_classifier(learned, **forest)
        slot = next(s for s in range(SLOTS) if s not in {m["slot"] for m in taken})
        save_model(model, f"{folder}/slot={slot}")
        return {"slot": slot, "before": end.timestamp(), "rows": learned.count()}, model

    stored = (pointer(spark, folder) or {"models": []})["models"]
    earlier = [m for m in stored if m["before"] <= (as_of - interval).timestamp()][-1:]
    if earlier:
        model = load_model(f"{folder}/slot={earlier[0]['slot']}")
    else:
        first, model = trained(as_of - interval, stored)
        earlier = [first]
        switch(spark, folder, {"models": earlier})
    candidate, new_model = trained(as_of, [*stored[-1:], *earlier])

    later = rows.where(F.col("ts") >= ts_literal(as_of))
    found = {name: predict_traffic(later, m).agg(F.count(F.lit(1)).alias("n"), accuracy().alias("accuracy")).first()
             for name, m in (("current", model), ("candidate", new_model))}
    better = found["candidate"].accuracy is not None and found["candidate"].accuracy >= found["current"].accuracy
    switch(spark, folder, {"models": [*earlier, candidate] if better else earlier})
    return spark.createDataFrame(
        [(name, kept["rows"], found[name].n, found[name].accuracy, better == (name == "candidate"))
         for name, kept in (("current", earlier[0]), ("candidate", candidate))],
        "model string, training_rows long, test_rows long, accuracy double, in_service boolean")
