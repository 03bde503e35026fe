import os

import pytest

from claimflow.plans import streams
from claimflow.sources.tables import read_table
from claimflow.streaming.last_document import (compact_last_document_result, document_dates, read_last_document_result,
                                               start_last_document_stream)
from tests.compare import assert_same


def test_stream_last_document_matches_sql(spark, medium):
    assert_same(streams.stream_last_document(spark, medium), medium,
                streams.STREAM_LAST_DOCUMENT_SQL)


def test_stream_restart_and_batch_split_equal_batch(spark, odd, scratch):
    # Split the capture table into several files so the stream sees several batches.
    src = os.path.join(scratch, "src")
    wq = read_table(spark, odd, "work_queue")
    wq.repartition(5).write.parquet(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first = start_last_document_stream(spark, src, out, ckpt, max_files_per_trigger=2)
    first.awaitTermination()
    # A restart over the same checkpoint must not count any row again.
    again = start_last_document_stream(spark, src, out, ckpt, max_files_per_trigger=2)
    again.awaitTermination()
    # Compacting between reads changes no result, and a later read needs no earlier batch.
    before = sorted(map(tuple, read_last_document_result(spark, out).collect()))
    compact_last_document_result(spark, out)
    os.rename(os.path.join(out, "updates"), os.path.join(out, "updates-moved"))
    assert before == sorted(map(tuple, read_last_document_result(spark, out).collect()))
    os.rename(os.path.join(out, "updates-moved"), os.path.join(out, "updates"))
    result = read_last_document_result(spark, out)
    expected = document_dates(wq)
    assert result.exceptAll(expected).count() == 0
    assert expected.exceptAll(result).count() == 0
    assert len(os.listdir(os.path.join(out, "updates"))) >= 3


def test_stream_reads_a_table_stored_as_a_folder(spark, odd, scratch):
    rows = read_table(spark, odd, "work_queue")
    rows.repartition(3).write.parquet(os.path.join(scratch, "work_queue.parquet"))
    found = streams.stream_last_document(spark, scratch)
    assert found.exceptAll(document_dates(rows)).count() == 0
    assert found.count() == document_dates(rows).count()
