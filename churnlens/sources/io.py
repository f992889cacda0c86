"""Readers and writers.

Inputs are read with explicit schemas, so a renamed or retyped column fails
when a job starts instead of giving wrong results. Writers replace
earlier output whole: Spark's overwrite commit publishes a table only when
every task has finished, so a stopped run leaves no half-written table.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input table (Parquet) with its explicit schema.

    A missing column raises an error here; Spark would read it as nulls.
    """
    path, schema = table_path(data_dir, name), schemas.INPUTS[name]
    missing = set(schema.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(schema).parquet(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def input_version(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    """Digest of the names, sizes and change times of the files behind input tables."""
    files = []
    for name in names:
        files_of, path = file_system(spark, table_path(data_dir, name))
        found = files_of.listFiles(path, True)
        while found.hasNext():
            file = found.next()
            files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha1(repr(sorted(files)).encode()).hexdigest()[:16]


def matching_files(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Size and change time of every data file that ``pattern`` matches, also in folders."""
    files, path = file_system(spark, pattern)
    found, todo = {}, list(files.globStatus(path) or [])
    while todo:
        entry = todo.pop()
        name = entry.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if entry.isDirectory():
            todo += list(files.listStatus(entry.getPath()))
        else:
            found[entry.getPath().toString()] = f"{entry.getLen()}:{entry.getModificationTime()}"
    return found


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_profiles")


def read_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "engagement")


def read_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_archetypes")


# CSV interchange -----------------------------------------------------------

# An unquoted empty field is a null and a quoted one an empty text, both ways.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# What the texts of a type look like; Spark's casts also take other forms of them.
_WHOLE = r"^[+-]?\d+$"
_FORMS = {
    "bigint": _WHOLE,
    "int": _WHOLE,
    "double": r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)$|^NaN$",
    "date": r"^[+-]?\d{4,}-\d\d-\d\d$",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV table to a new folder.

    ``single_file`` coalesces to one task and is meant for small summaries
    only; large tables are written as one part file per partition. A null in a table of
    a single column is lost, since CSV has no sign for it.
    """
    if single_file:
        df = df.coalesce(1)
    df.write.options(**CSV_OPTIONS).csv(path)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header of a CSV file, or of the first file of a folder."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path).columns


def _typed(text: str, field: T.StructField) -> Column:
    """The text column ``text`` as the type of ``field``; a value of another type is an error."""
    kind = field.dataType.simpleString()
    if kind == "string":
        return F.col(text).alias(field.name)
    form = _FORMS.get(kind)
    if isinstance(field.dataType, T.DecimalType):  # digits beyond the scale must be zeros
        form = rf"^[+-]?\d*(\.\d{{0,{field.dataType.scale}}}0*)?$"
    value = F.col(text).try_cast(field.dataType)
    fits = value.isNotNull() & (F.col(text).rlike(form) if form else F.lit(True))
    problem = F.concat(F.col("_metadata.file_path"), F.lit(f": column {field.name} holds '"), F.col(text), F.lit(f"', not a value of type {kind}"))
    checked = F.when(fits | F.col(text).isNull(), value).otherwise(F.raise_error(problem).cast(field.dataType))
    return checked.alias(field.name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read a headed CSV file, or a folder of part files, with an explicit schema.

    Columns are found by their header names, in any order; others are ignored. A missing
    column is an error at once. A part file with another header than the first, a row with
    too few or too many fields, and a value that is not of its column's type stop the
    query that reads them; the error names the file.

    Texts may hold line breaks, so a file is read by one task. ``multiline=False`` splits
    large files, where no text has a line break.
    """
    # No file holds this mark, so that empty texts stay apart from missing values.
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multiline, nullValue=uuid.uuid4().hex)
    names = csv_header(spark, path)
    missing = [name for name in schema.names if name not in names]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}; its header has {', '.join(names)}")
    texts = T.StructType([T.StructField(name, T.StringType()) for name in names])
    rows = reader.options(mode="FAILFAST", enforceSchema=False).schema(texts).csv(path)
    return rows.select(*[_typed(f"`{field.name}`", field) for field in schema])


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that one of two tables has more often than the other: ``surplus`` is positive
    when ``left`` has more. No rows: the tables are equal, whatever the order of rows."""
    both = left.withColumn("surplus", F.lit(1)).unionByName(right.withColumn("surplus", F.lit(-1)))
    return both.groupBy(*left.columns).agg(F.sum("surplus").alias("surplus")).where("surplus != 0")


# Parquet tables --------------------------------------------------------------


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table to a new folder; one that exists is an error, never replaced."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the written table; the reload cuts lineage."""
    write_table(df, path, partition_by)
    out = spark.read.parquet(path)
    return out.select(*df.columns)


# JSON document ---------------------------------------------------------------


def metrics_document(metrics: DataFrame, key_col: str = "model") -> DataFrame:
    """One-row frame whose columns are model names holding their metrics."""
    names = [r[0] for r in metrics.select(key_col).distinct().orderBy(key_col).collect()]
    value_cols = [c for c in metrics.columns if c != key_col]
    return (
        metrics.groupBy()
        .pivot(key_col, names)
        .agg(F.first(F.struct(*value_cols)))
    )


def write_metrics_json(metrics: DataFrame, path: str, key_col: str = "model") -> None:
    """Write one JSON document ``{model: {metric: value}}`` (one small file)."""
    metrics_document(metrics, key_col).coalesce(1).write.json(path)


def read_metrics_json(spark: SparkSession, path: str) -> dict:
    row = spark.read.json(path).collect()[0]
    return json.loads(json.dumps(row.asDict(recursive=True)))
