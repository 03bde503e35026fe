"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.session import shared_checkpoint_dir


#: The folders of the tables that this process saved.
_MADE: set[str] = set()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, not yet in use, in the session's checkpoint folder."""
    return f"{shared_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def saved(table: DataFrame, name: str, *by: str) -> DataFrame:
    """Write a table that several later steps read, in folders for the values of ``by``, and read it back.

    The copy survives the loss of executors, and later steps start from it instead of
    computing it again.
    """
    path = new_folder(table.sparkSession, name)
    _MADE.add(path)
    table.write.partitionBy(*by).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete a table that :func:`saved` wrote, when nothing reads it any more.

    Only folders that this process made are deleted.
    """
    spark = table.sparkSession
    files = table.inputFiles()
    for path in [path for path in _MADE if any(f"/{path.rsplit('/', 1)[-1]}/" in file for file in files)]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _MADE.discard(path)


def written_place() -> Column:
    """A row's place in the order in which Spark wrote the files it is read from."""
    return F.expr("shiftleft(coalesce(try_cast(regexp_extract(_metadata.file_name, 'part-([0-9]+)', 1) AS bigint), 0L), 40)"
                  " + _metadata.row_index")
