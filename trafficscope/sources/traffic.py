"""Visit-log sources: read under a declared schema, resolve aliases, clean, write.

The visit log is one flat table in which every row is one visit that already carries
session-level and address-level features. Files may name columns differently
(``client_ip``, ``TrafficType``...); :func:`resolve_columns` maps them to canonical names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import nan_to_null
from ..functions.text import strip_ws
from ..session import input_version, shared_root
from .schema import COLUMN_ALIASES, SCORE_INPUTS, TABLE_SCHEMAS, TRAFFIC_LOG_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def resolve_columns(df: DataFrame, aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Rename the first present alias of each canonical column to its canonical name.

    Matching is case-sensitive. Losing aliases stay as they are.
    """
    aliases = aliases or COLUMN_ALIASES
    renames = {}
    for canonical, names in aliases.items():
        present = next((n for n in names if n in df.columns), None)
        if present is not None and present != canonical:
            renames[present] = canonical
    return df.withColumnsRenamed(renames) if renames else df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast (with ``try_cast``) present columns, null for missing."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.try_cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _source_names(columns: list[str], aliases: dict[str, list[str]]) -> dict[str, str]:
    """canonical name -> the column name that supplies it in a file."""
    mapping = {}
    for canonical, names in aliases.items():
        present = next((n for n in names if n in columns), None)
        if present is not None:
            mapping[canonical] = present
    return mapping


def _exact_case(spark: SparkSession) -> SparkSession:
    """A session beside the caller's that tells ``country`` from ``Country``."""
    own = spark.newSession()
    own.conf.set("spark.sql.caseSensitive", "true")
    return own


def _open(spark: SparkSession, path: str, schema: T.StructType, fmt: str, aliases: dict[str, list[str]],
          options: dict | None = None, present: list[str] | None = None) -> DataFrame:
    """The columns of ``schema`` that the files have, under their canonical names.

    ``present`` are the files' columns, if they are known. Names are told apart by case. Spark reads files
    with names that differ in nothing else only while a session is set to do so, and the caller's isn't
    touched. So such files, which are rare, are copied once to the checkpoint folder by a session of their own.
    """
    options = dict(options or {}) | ({"header": True, "escape": '"'} if fmt == "csv" else {})
    present = present or _exact_case(spark).read.format(fmt).options(**options).load(path).columns
    source = _source_names(present, aliases)
    used = {f.name: source.get(f.name, f.name) for f in schema.fields if source.get(f.name, f.name) in present}
    if len({c.lower() for c in present}) < len(present):
        exact = _exact_case(spark).read.format(fmt).options(**options).load(path)
        view = f"exact_{uuid.uuid4().hex}"
        shared_root(spark)
        exact.select(*[F.col(f"`{column}`").alias(name) for name, column in used.items()]).checkpoint().createGlobalTempView(view)
        df = spark.table(f"global_temp.{view}")
        spark.catalog.dropGlobalTempView(view)  # the plan that was looked up stays
        return df
    reader = spark.read.format(fmt).options(**options)
    if fmt != "csv":
        reader = reader.schema(T.StructType([T.StructField(used[f.name], f.dataType, True) for f in schema.fields if f.name in used]))
    df = reader.load(path)
    return df.select(*[F.col(f"`{column}`").alias(name) for name, column in used.items()])


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               aliases: dict[str, list[str]] | None = None, options: dict | None = None) -> DataFrame:
    """Read a file set under a declared schema, accepting column aliases.

    Parquet (and other self-describing formats) are read with the declared schema, each
    field under the name the files use, and renamed to canonical names. CSV is read with
    a header as text and cast to the declared types, so a cell that does not parse becomes
    null instead of failing the job.
    """
    return conform(_open(spark, path, schema, fmt, aliases if aliases is not None else COLUMN_ALIASES, options), schema)


def read_traffic_log(spark: SparkSession, path: str, fmt: str = "parquet",
                     schema: T.StructType | None = TRAFFIC_LOG_SCHEMA) -> DataFrame:
    """Load a visit export. ``schema=None`` infers types (CSV) or keeps the file's own."""
    if schema is None:
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", True).option("escape", '"').option("inferSchema", True)
        return resolve_columns(reader.load(path))
    return read_table(spark, path, schema, fmt)


#: Column names of the tables met so far, by their path and state.
_COLUMNS: dict[tuple[str, str], list[str]] = {}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder under its declared types.

    Columns of the visit log may have any of their aliases. A column that the files lack stays
    missing, so that jobs can fall back or say so instead of reading nulls.
    """
    path = table_path(data_dir, name)
    key = (spark.sparkContext.applicationId, input_version(spark, path))
    if key not in _COLUMNS:
        _COLUMNS[key] = _exact_case(spark).read.parquet(path).columns
    return _open(spark, path, TABLE_SCHEMAS[name], "parquet", COLUMN_ALIASES if name == "traffic_log" else {}, present=_COLUMNS[key])


def load_traffic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``traffic_log`` table of a data folder under its declared schema."""
    return load_table(spark, data_dir, "traffic_log")


def clean_traffic_log(log: DataFrame) -> DataFrame:
    """Normalise a visit log without dropping rows.

    * ``traffic_type`` loses surrounding white space (tabs and newlines too); case is kept.
    * NaN in every double column becomes null.
    * The score inputs (bot score, request rate, errors, three indicators) become double;
      text that does not parse becomes null, which scores read as 0.
    Every other column passes through unchanged.
    """
    out = []
    for field in log.schema.fields:
        c = F.col(field.name)
        if field.name == "traffic_type":
            c = strip_ws(c)
        elif field.name in SCORE_INPUTS:
            c = nan_to_null(c.try_cast("double"))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        out.append(c.alias(field.name))
    return log.select(*out)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing any previous version (a rerun never appends)."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def ingest_traffic_log(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Read a visit export under its declared schema, clean it and write the clean table.

    Returns the table as read back from ``target``.
    """
    clean = clean_traffic_log(read_traffic_log(spark, source, fmt))
    write_table(clean, target)
    return spark.read.parquet(target)


def dataset_profile(log: DataFrame) -> DataFrame:
    """One row: ``records_count``, ``column_count`` and ``columns`` (names in table order)."""
    names = F.array(*[F.lit(c) for c in log.columns]) if log.columns else F.array().cast("array<string>")
    return log.agg(F.count(F.lit(1)).alias("records_count")).select(
        "records_count",
        F.lit(len(log.columns)).cast("int").alias("column_count"),
        names.alias("columns"),
    )
