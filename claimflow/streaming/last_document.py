"""Greatest last-document date per account over a stream of capture rows.

The stream keeps, per ``(product, K)``, the greatest readable date and how
many rows carried a readable date.  ``max`` and ``count`` are order-free, so a
late row with an older date changes nothing and any batch split gives the
same final state.

Each micro-batch emits only the keys it changed (update mode).  The batch's
rows are written to a folder of their own attempt,
``<out>/updates/batch=<id>/attempt=<random>``, and only then is the pair
``(batch, attempt)`` appended to ``<out>/commits``.  Nothing is overwritten:
a batch that dies mid-write leaves an uncommitted attempt that readers ignore,
and a replayed batch (same id, same rows) adds an equal attempt.  The current
result is, per key, the row of its latest committed batch; compacting writes it down, so that
reads start from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimflow.functions.dates import parse_day_first
from claimflow.functions.keys import KEY_COLUMNS
from claimflow.operators.captures import valid_rows
from claimflow.operators.relational import union_entries
from claimflow.sources.schemas import SCHEMAS
from claimflow.sources.versions import VersionedTable

PK = ["product", *KEY_COLUMNS]
RESULT_COLUMNS = [*PK, "last_document_date", "dated_rows"]
COMMIT_SCHEMA = "batch long, attempt string"


def document_dates(rows: DataFrame) -> DataFrame:
    """Per key, the greatest readable last-document date and the rows carrying one."""
    dated = valid_rows(rows).withColumn("_d", parse_day_first("last_document_text"))
    return (dated.filter(F.col("_d").isNotNull()).groupBy(*PK)
            .agg(F.max("_d").alias("last_document_date"),
                 F.count(F.lit(1)).alias("dated_rows")))


def start_last_document_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                               file_glob: str | None = None,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Start the stream over the Parquet capture files in the folder ``source``.

    ``file_glob`` restricts the files read (e.g. ``work_queue*.parquet``).
    """
    reader = spark.readStream.schema(SCHEMAS["work_queue"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    agg = document_dates(reader.parquet(source))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = f"a{uuid.uuid4().hex}"  # a letter first, so it never reads back as a number
        (batch.write.mode("errorifexists")
         .parquet(f"{out}/updates/batch={batch_id}/attempt={attempt}"))
        commit = batch.sparkSession.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").json(f"{out}/commits")

    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _commits(spark: SparkSession, out: str) -> DataFrame:
    """One attempt for each finished batch."""
    return spark.read.schema(COMMIT_SCHEMA).json(f"{out}/commits").groupBy("batch").agg(F.max("attempt").alias("attempt"))


def _latest_updates(spark: SparkSession, out: str, results: VersionedTable) -> tuple[DataFrame, int | None]:
    """Each key's latest row with its ``batch``, and the last finished batch."""
    compacted = results.read() if results.current_version() else None
    done = compacted.agg(F.max("batch")).first()[0] if compacted is not None else None
    # Bounded by the batches since the last compaction.
    waiting = [(row["batch"], row["attempt"]) for row in
               _commits(spark, out).filter(F.col("batch") > (-1 if done is None else done)).collect()]
    parts = [spark.read.parquet(f"{out}/updates/batch={batch}/attempt={attempt}").select(
        *RESULT_COLUMNS, F.lit(batch).cast("long").alias("batch")) for batch, attempt in waiting]
    if compacted is not None:
        parts.append(compacted.select(*RESULT_COLUMNS, "batch"))
    latest = union_entries(*parts).groupBy(*PK).agg(
        F.max_by(F.struct("last_document_date", "dated_rows", "batch"), F.col("batch")).alias("_r"))
    return latest.select(*PK, "_r.*"), max((batch for batch, _ in waiting), default=None)


def compact_last_document_result(spark: SparkSession, out: str) -> None:
    """Write each key's latest row as the next version of ``<out>/current``.

    A later read takes that version and the batches since, however many ever ran.  Compacting is
    safe at any time: nothing is deleted, and a version is published only once it is whole.
    """
    results = VersionedTable(spark, f"{out}/current")
    latest, last = _latest_updates(spark, out, results)
    if last is not None:
        results.write_next(latest)


def read_last_document_result(spark: SparkSession, out: str) -> DataFrame:
    """The stream's current result: each key's row from its latest committed batch."""
    latest, _ = _latest_updates(spark, out, VersionedTable(spark, f"{out}/current"))
    return latest.select(*RESULT_COLUMNS)
