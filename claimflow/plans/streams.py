"""Streaming jobs over an extract folder: each takes ``(spark, root)``.

Their checkpoints and outputs live in the session's shared checkpoint folder,
under a name derived from the source folder, so rerunning a job on the same
source resumes from its checkpoint instead of counting rows twice.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from claimflow.plans.cycle import Sources, StateStore, TrackedState
from claimflow.plans.letters import waiting_letters
from claimflow.plans.sql_fragments import PARSED_CAPTURES, day_first_date
from claimflow.sources.tables import Tables, table_path
from claimflow.sources.versions import job_folder
from claimflow.streaming.last_document import (compact_last_document_result, read_last_document_result,
                                               start_last_document_stream)
from claimflow.streaming.snapshot_cycle import mark_finished, start_snapshot_cycle_stream


def capture_files(spark: SparkSession, root: str) -> tuple[str, str]:
    """Folder and name pattern of the capture table's files, be it one file or a folder of parts."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, "work_queue"))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return (str(path), "*.parquet") if status.isDirectory() else (root, "work_queue.parquet")


def stream_last_document(spark: SparkSession, root: str) -> DataFrame:
    """Greatest last-document date per key over ``work_queue`` read as a stream."""
    base = job_folder(spark, "stream_last_document", root)
    source, pattern = capture_files(spark, root)
    query = start_last_document_stream(spark, source, f"{base}/out", f"{base}/checkpoint",
                                       file_glob=pattern)
    query.awaitTermination()
    compact_last_document_result(spark, f"{base}/out")
    return read_last_document_result(spark, f"{base}/out")


def stream_snapshot_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Daily pass applied to captures as they arrive, in capture order; returns the latest view.

    All captures of an extract are complete, so each is marked as finished first.
    """
    base = job_folder(spark, "stream_snapshot_cycle", root)
    t = Tables(spark, root)
    mark_finished(t.work_queue, f"{base}/finished")
    query = start_snapshot_cycle_stream(
        spark, f"{base}/finished", lambda: Tables(spark, root).work_queue, f"{base}/state", f"{base}/checkpoint",
        TrackedState(t.tracked_accounts, t.queue_history, t.status_history),
        lambda as_of: replace(Sources.from_tables(t), letter_entries=waiting_letters(t, as_of)))
    query.awaitTermination()
    return StateStore(spark, f"{base}/state").view()


# The stream's final result restated as a batch query.
STREAM_LAST_DOCUMENT_SQL = f"""
WITH {PARSED_CAPTURES},
dated AS (SELECT product, claim_no, claim_year, account_no,
                 {day_first_date("last_document_text")} AS d
          FROM wq WHERE valid)
SELECT product, claim_no, claim_year, account_no, max(d) AS last_document_date,
       count(*) AS dated_rows
FROM dated WHERE d IS NOT NULL GROUP BY ALL
"""
