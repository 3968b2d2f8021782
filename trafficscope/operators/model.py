"""The traffic classifier: request validation, feature scaling, training and scoring.

The model is a Spark ML ``PipelineModel`` of a ``VectorAssembler`` over the 16 features in
fixed order, a ``StandardScaler`` (mean and sample standard deviation) and a
``RandomForestClassifier``. Scaler and forest are saved and loaded together.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import reuse_per_context
from ..functions.numeric import num_of
from ..functions.text import strip_ws
from ..sources.schema import MODEL_FEATURES, TRAFFIC_CLASSES

# A JSON number too large for a double is re-serialised as one of these quoted words.
_OVERFLOW = ['"Infinity"', '"-Infinity"', '"NaN"']

ERROR_CODES = ["invalid_body", "missing", "not_numeric", "not_finite"]


def _unquote_overflow(text: Column) -> Column:
    return F.when(text.isin(*_OVERFLOW), F.translate(text, '"', "")).otherwise(text)


def _status(text: Column) -> Column:
    """0 valid, 1 missing, 2 not a decimal number, 3 NaN or infinite.

    Spark's cast accepts what a decimal number or ``inf`` / ``nan`` looks like, plus a few
    Java spellings (``1d``, ``2f``, hex floats) that are rejected here.
    """
    value = text.try_cast("double")
    t = F.lower(F.trim(text))
    java_only = t.endswith("d") | (t.endswith("f") & ~t.endswith("inf")) | t.contains("x")
    return (F.when(text.isNull(), 1)
            .when(value.isNull() | java_only, 2)
            .when(F.isnan(value) | (F.abs(value) == F.lit(float("inf"))), 3)
            .otherwise(0))


# --- validation --------------------------------------------------------------------------

def validate_features(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Check each request body's 16 features and say why an invalid request fails.

    Checks, in order: ``invalid_body`` (null or unparseable JSON), ``missing`` (a feature
    absent or JSON null; a body that is valid JSON but not an object misses all of them),
    ``not_numeric`` (neither a JSON number nor text holding a decimal number),
    ``not_finite`` (NaN or infinite). ``bad_features`` lists the features failing the
    first failing check in feature order; ``features`` holds the 16 doubles when valid.
    Extra fields are ignored.
    """
    parts = _validation_parts(body_col)
    # intermediate columns keep each parse and check to one evaluation per row
    rows = (requests.withColumn("_doc", parts["doc"])
            .withColumn("_valid", parts["valid"])
            .withColumn("_checked", parts["checked"])
            .withColumn("_first", parts["first"]))
    keep = [c for c in requests.columns if c != body_col]
    return rows.select(*keep, parts["verdict"])


@reuse_per_context
def _validation_parts(body_col: str) -> dict:
    body = F.col(body_col)
    schema = "struct<" + ",".join(f"`{f}`:string" for f in MODEL_FEATURES) + ">"
    trimmed = F.btrim(body, F.lit(" \t\r\n"))
    # inside brackets, a second value or text after the first one doesn't parse any more
    wrapped = F.concat(F.lit("["), body, F.lit("]"))
    valid_body = F.coalesce(F.try_parse_json(body).isNotNull() & F.try_parse_json(wrapped).isNotNull()
                            & (trimmed != F.lit("null")), F.lit(False))
    is_object = F.coalesce(trimmed.startswith("{"), F.lit(False))
    # one text value per feature, in order; a non-object body has none of them
    raw = F.when(is_object, F.array(*[_unquote_overflow(F.col("_doc")[f]) for f in MODEL_FEATURES])) \
        .otherwise(F.array_repeat(F.lit(None).cast("string"), len(MODEL_FEATURES)))
    # per feature: (status, value) with status 0 ok, 1 missing, 2 not numeric, 3 not finite
    checked = F.transform(raw, lambda x: F.struct(_status(x).alias("status"), x.try_cast("double").alias("value")))
    status = F.transform(F.col("_checked"), lambda c: c["status"])
    first_failure, valid = F.col("_first"), F.col("_valid")
    names = F.array(*[F.lit(f) for f in MODEL_FEATURES])
    failing = F.transform(F.arrays_zip(names.alias("n"), status.alias("s")),
                          lambda z: F.when(z["s"] == first_failure, z["n"]))
    error = F.when(~valid, F.lit("invalid_body"))
    for code, name in enumerate(ERROR_CODES[1:], start=1):
        error = error.when(first_failure == code, F.lit(name))
    bad = F.when(~valid | first_failure.isNull(), F.array().cast("array<string>")) \
        .otherwise(F.array_compact(failing))
    features = F.when(valid & first_failure.isNull(), F.transform(F.col("_checked"), lambda c: c["value"]))
    # The verdict comes out of a one-element generator: a later filter on it (valid vs
    # quarantined) then stays above the checks instead of being pushed below them, where
    # it would repeat the JSON parse once per feature reference.
    verdict = F.struct(error.alias("error_code"), bad.alias("bad_features"), features.alias("features"))
    return {
        "doc": F.from_json(body, schema),
        "valid": valid_body,
        "checked": checked,
        "first": F.array_min(F.filter(status, lambda code: code > 0)),
        "verdict": F.inline(F.array(verdict)),
    }


def features_to_columns(df: DataFrame, features_col: str = "features") -> DataFrame:
    """Spread a 16-element feature array into the named feature columns."""
    return df.select("*", *[F.col(features_col)[i].alias(f) for i, f in enumerate(MODEL_FEATURES)])


def log_features(log: DataFrame) -> DataFrame:
    """The 16 model features of visit rows as doubles, 0 when null, NaN or missing."""
    return log.select("*", *[num_of(log, f).alias(f"_f_{f}") for f in MODEL_FEATURES]) \
        .drop(*[f for f in MODEL_FEATURES if f in log.columns]) \
        .withColumnsRenamed({f"_f_{f}": f for f in MODEL_FEATURES})


# --- scaling -----------------------------------------------------------------------------

def feature_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=MODEL_FEATURES, outputCol="_raw_features")


def feature_scaler() -> StandardScaler:
    """Standardise with mean and sample standard deviation; a constant feature scales to 0."""
    return StandardScaler(inputCol="_raw_features", outputCol="_scaled", withMean=True, withStd=True)


def scale_features(log: DataFrame, scaler: PipelineModel | None = None) -> DataFrame:
    """``scaled`` = the standardised 16 features of each row, fitting a scaler if none is given."""
    rows = log_features(log)
    if scaler is None:
        scaler = Pipeline(stages=[feature_assembler(), feature_scaler()]).fit(rows)
    out = scaler.transform(rows)
    return out.withColumn("scaled", vector_to_array(F.col("_scaled"))).drop("_raw_features", "_scaled")


# --- training ------------------------------------------------------------------------------

def labelled_rows(log: DataFrame, label_col: str = "traffic_type") -> DataFrame:
    """Rows whose trimmed label is one of the three classes, with ``label`` = class index."""
    label = strip_ws(F.col(label_col))
    index = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(TRAFFIC_CLASSES))):
        index = F.when(label == F.lit(name), F.lit(float(i))).otherwise(index)
    return log.withColumn("label", index).where(F.col("label").isNotNull())


def split_column(seed: int = 42, test_percent: int = 20, key: str = "log_id") -> Column:
    """``train`` or ``test`` by a hash of ``key``, so copies of a visit share a side."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(100))
    return F.when(bucket < test_percent, "test").otherwise("train")


#: Training rows are dealt to so many partitions, or more by the number of rows. The forest samples rows by
#: partition, so their number is part of what makes a model repeatable and depends on nothing but the log.
LEAST_PARTITIONS, ROWS_PER_PARTITION = 16, 500_000


def classifier_pipeline(seed: int = 42, num_trees: int = 30, max_depth: int = 8) -> Pipeline:
    forest = RandomForestClassifier(featuresCol="_scaled", labelCol="label", predictionCol="_pred_index",
                                    probabilityCol="_probability", rawPredictionCol="_raw",
                                    numTrees=num_trees, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[feature_assembler(), feature_scaler(), forest])


def fit_classifier(rows: DataFrame, seed: int = 42, num_trees: int = 30, max_depth: int = 8) -> PipelineModel:
    """Fit scaler and forest on all of ``rows``, which carry ``row_seq``, the features and ``label``.

    Both read their input several times (statistics, split candidates, one pass per tree level), so the
    rows are kept for the duration of the fit (memory, spilling to disk) and released afterwards. They are dealt
    out by ``row_seq`` and sorted: the same log gives the same model however it is stored and on any
    cluster. All three classes are declared, also when the log lacks one.
    """
    classes = {"ml_attr": {"name": "label", "type": "nominal", "vals": list(TRAFFIC_CLASSES)}}
    width = max(LEAST_PARTITIONS, rows.count() // ROWS_PER_PARTITION)
    train = (rows.select("row_seq", *MODEL_FEATURES, F.col("label").alias("label", metadata=classes))
             .repartition(width, "row_seq").sortWithinPartitions("row_seq").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return classifier_pipeline(seed, num_trees, max_depth).fit(train)
    finally:
        train.unpersist()


def train_classifier(log: DataFrame, seed: int = 42, num_trees: int = 30, max_depth: int = 8
                     ) -> tuple[PipelineModel, DataFrame]:
    """Fit scaler and forest on the training split; return the model and split-labelled rows."""
    rows = log_features(labelled_rows(log)).withColumn("split", split_column(seed))
    return fit_classifier(rows.where(F.col("split") == "train"), seed, num_trees, max_depth), rows


# --- scoring -------------------------------------------------------------------------------

def predict_traffic(records: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``prediction``, ``confidence`` and ``probabilities`` (class -> p, 4 decimals).

    ``records`` carry the 16 feature columns. The prediction is the first class holding
    the largest rounded probability. Existing columns, such as a recorded label, stay.
    """
    scored = model.transform(records)
    probs = F.transform(vector_to_array(F.col("_probability")), lambda p: F.round(p, 4))
    scored = scored.withColumn("_p", probs)
    best = F.array_max(F.col("_p"))
    classes = F.array(*[F.lit(c) for c in TRAFFIC_CLASSES])
    out = scored.select(
        "*",
        F.element_at(classes, F.array_position(F.col("_p"), best).cast("int")).alias("prediction"),
        best.alias("confidence"),
        F.map_from_arrays(classes, F.col("_p")).alias("probabilities"),
    )
    return out.drop("_raw_features", "_scaled", "_raw", "_probability", "_pred_index", "_p")


def accuracy() -> Column:
    """Aggregate: share of predictions that equal the label."""
    actual = F.element_at(F.array(*[F.lit(c) for c in TRAFFIC_CLASSES]), F.col("label").cast("int") + 1)
    return F.avg((F.col("prediction") == actual).cast("double"))


def accuracy_by_split(predictions: DataFrame) -> DataFrame:
    """Rows and share of correct predictions per split."""
    return predictions.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), accuracy().alias("accuracy"))


def confusion_matrix(predictions: DataFrame, actual_col: str = "actual",
                     predicted_col: str = "prediction") -> DataFrame:
    """All nine actual-by-predicted counts (zeros kept) with overall accuracy on every row.

    Counts are one aggregation over the predictions; at most nine rows meet afterwards.
    """
    counts = predictions.groupBy(F.col(actual_col).alias("actual"), F.col(predicted_col).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = predictions.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
        for a in TRAFFIC_CLASSES for p in TRAFFIC_CLASSES])))
    cells = grid.join(F.broadcast(counts), ["actual", "predicted"], "left") \
        .select("actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    grid_window = Window.partitionBy()  # the nine cells
    right = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).over(grid_window)
    total = F.sum("n").over(grid_window)
    return cells.select("actual", "predicted", "n",
                        F.coalesce(F.try_divide(right.cast("double"), total.cast("double")),
                                   F.lit(0.0)).alias("accuracy"))


def feature_importance(model: PipelineModel, k: int = 6) -> DataFrame:
    """The ``k`` most important features as percentages and relative to the largest."""
    spark = SparkSession.getActiveSession()
    weights = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(i, name, float(w) * 100.0) for i, (name, w) in enumerate(zip(MODEL_FEATURES, weights))]
    table = spark.createDataFrame(rows, "position int, feature string, importance_pct double")
    top = table.orderBy(F.desc("importance_pct"), "position").limit(k)
    ordered = Window.orderBy(F.desc("importance_pct"), "position")
    return top.select(
        F.row_number().over(ordered).cast("int").alias("rank"), "feature", "importance_pct",
        (F.col("importance_pct") / F.max("importance_pct").over(Window.partitionBy()) * F.lit(100.0))
        .alias("relative_pct"))


def save_model(model: PipelineModel, path: str) -> None:
    """Save scaler and forest together, replacing an earlier save."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_with_saved_model(records: DataFrame, path: str) -> DataFrame:
    """Load the saved scaler and forest from ``path`` and score the valid requests.

    ``records`` carry a JSON ``body``; invalid requests get no row (see
    :func:`validate_features` for their reasons).
    """
    model = load_model(path)
    checked = validate_features(records)
    valid = features_to_columns(checked.where(F.col("error_code").isNull()))
    keep = [c for c in records.columns if c != "body"]
    return predict_traffic(valid, model).select(*keep, "prediction", "confidence", "probabilities")
