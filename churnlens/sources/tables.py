"""Published tables: found by name, replaced whole or by partition.

Every run writes its rows to a new folder ``<home>/<name>/run=<id>``. A version file in
``<home>/<name>/_versions`` then lists the folders that make up the table from now on:
those of this run, and when it covered only some partitions, the others as they were.
Readers take the newest version. So a stopped run is never seen, a rerun replaces exactly
what it computed, and a table someone is reading stays as it was.

Nothing here deletes data. :func:`unlisted` names the folders that the current version
doesn't use, for whoever decides how long old versions are kept.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import io

_END = "end"  # last line of a version file; without it, the file was not written to its end


def _names(spark: SparkSession, folder: str) -> list[str]:
    files, path = io.file_system(spark, folder)
    return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []


def _version(spark: SparkSession, table: str) -> tuple[T.StructType, list[str]] | None:
    """Schema and folders of the newest complete version."""
    for number in reversed(_names(spark, f"{table}/_versions")):
        files, path = io.file_system(spark, f"{table}/_versions/{number}")
        stream = files.open(path)
        lines = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
        stream.close()
        if lines[-1] == _END:
            return T.StructType.fromJson(json.loads(lines[0])), lines[1:-1]
    return None


def _load(spark: SparkSession, table: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", table).parquet(*[f"{table}/{f}" for f in folders])
    return rows.select(*schema.names)


def publish(df: DataFrame, home: str, name: str, partition_by: str | None = None, only: list | None = None) -> DataFrame:
    """Write ``df`` as the table ``name`` and return the table as it is now.

    ``only`` lists the values of ``partition_by`` that ``df`` covers; the table's other
    partitions stay. Without it the whole table is replaced.
    """
    spark, table, run = df.sparkSession, f"{home}/{name}", f"run=r{uuid.uuid4().hex[:12]}"
    io.write_table(df, f"{table}/{run}", [partition_by] if partition_by else None)
    written = [run]
    if partition_by:
        written = [f"{run}/{part}" for part in _names(spark, f"{table}/{run}") if part.startswith(f"{partition_by}=")]
    replaced = {f"{partition_by}={value}" for value in only or []}
    while True:
        before = _version(spark, table)
        kept = [f for f in before[1] if f.split("/")[-1] not in replaced] if before and only is not None else []
        numbers = _names(spark, f"{table}/_versions")
        number = int(numbers[-1]) + 1 if numbers else 1
        files, path = io.file_system(spark, f"{table}/_versions/{number:09d}")
        try:
            stream = files.create(path, False)
        except Py4JJavaError:
            if not files.exists(path):
                raise
            continue  # another run published in the meantime: build on its version
        stream.write(bytearray("\n".join([df.schema.json(), *kept, *written, _END]).encode()))
        stream.close()
        return _load(spark, table, df.schema, kept + written)


def current(spark: SparkSession, home: str, name: str) -> DataFrame | None:
    """The table as last published, or None."""
    version = _version(spark, f"{home}/{name}")
    return _load(spark, f"{home}/{name}", *version) if version else None


def unlisted(spark: SparkSession, home: str, name: str) -> list[str]:
    """Folders of runs that the current version of a table doesn't use: earlier versions
    and runs that were stopped or are still writing."""
    table = f"{home}/{name}"
    version = _version(spark, table)
    used = {folder.split("/")[0] for folder in version[1]} if version else set()
    return [f"{table}/{run}" for run in _names(spark, table) if run.startswith("run=") and run not in used]
