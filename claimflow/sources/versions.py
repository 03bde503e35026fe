"""Versioned tables on plain Parquet: write a new version, then publish it.

Parquet cannot be updated in place, so every change to a tracked table (the
registry, the histories, the assignments, the current view) is written as a
whole new version folder ``<base>/v=<n>``.  Only after the data write succeeds
is the version appended to a small log (``<base>/_log``); readers take the
highest logged version, so they never see a half-written one.  Each attempt
writes a folder of its own (the version number plus a random suffix) and never
replaces an existing folder, so a job that dies mid-write leaves only an
unlogged folder that no reader looks at.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from claimflow.session import shared_checkpoint_dir, shared_folder

LOG_SCHEMA = "version long, path string"


class VersionedTable:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        # The version this object last published, so a writer that reads its own
        # table back does not reread the log.
        self._latest: tuple[int, str] | None = None

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(f"{self.base}/_log")
        except AnalysisException:
            return None

    def current_version(self) -> int | None:
        if self._latest is not None:
            return self._latest[0]
        log = self._log()
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def path_of(self, version: int) -> str:
        """Folder of a published version, as logged."""
        if self._latest is not None and self._latest[0] == version:
            return self._latest[1]
        log = self._log()
        hit = None if log is None else (log.filter(F.col("version") == version)
                                        .agg(F.max("path")).first()[0])
        if hit is None:
            raise FileNotFoundError(f"version {version} is not published under {self.base}")
        return hit

    def read(self, version: int | None = None) -> DataFrame:
        """The given version, or the latest published one."""
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no published version under {self.base}")
        return self.spark.read.parquet(self.path_of(v))

    def write_next(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and publish it; returns the version number."""
        v = (self.current_version() or 0) + 1
        path = f"{self.base}/v={v:06d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = self.spark.createDataFrame([(v, path)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(f"{self.base}/_log")
        self._latest = (v, path)
        return v


def job_folder(spark: SparkSession, job: str, root: str) -> str:
    """``<shared folder>/claimflow/<job>/<digest of root>``, the same in every session."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/claimflow/{job}/{digest}"


def output_folder(spark: SparkSession, job: str, root: str, out: str | None) -> str:
    """``out``, or a new folder of this run in the job's own folder."""
    return out or f"{job_folder(spark, job, root)}/{uuid.uuid4().hex}"


def publish_table(spark: SparkSession, job: str, root: str, table: DataFrame,
                  out: str | None = None) -> DataFrame:
    """Write ``table`` as the next version under ``out`` and read it back."""
    versions = VersionedTable(spark, output_folder(spark, job, root, out))
    versions.write_next(table)
    return versions.read()


def publish_changes(spark: SparkSession, job: str, root: str, changes: DataFrame,
                    apply: Callable[[DataFrame], DataFrame], out: str | None = None) -> DataFrame:
    """Write the table that ``apply`` makes of ``changes`` as the next version; returns the changes.

    The changes are computed once, into the shared checkpoint folder.
    """
    shared_checkpoint_dir(spark)
    changes = changes.checkpoint()
    VersionedTable(spark, output_folder(spark, job, root, out)).write_next(apply(changes))
    return changes
