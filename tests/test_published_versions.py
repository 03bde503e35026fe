"""Jobs that change a table write its next version, and a rerun on that version changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from claimflow.plans import queues
from claimflow.sources.versions import VersionedTable


def with_table(root, scratch, name, path):
    """A folder like ``root`` in which table ``name`` is the one at ``path``."""
    folder = os.path.join(scratch, "next")
    os.mkdir(folder)
    for file in os.listdir(root):
        os.symlink(path if file == f"{name}.parquet" else os.path.join(root, file), os.path.join(folder, file))
    return folder


def test_registration_writes_registry_and_rejects(spark, small, scratch):
    registry = queues.register_new_accounts(spark, small, out=scratch)
    written = VersionedTable(spark, os.path.join(scratch, "registry")).read()
    assert written.filter(F.col("product") == "SOAT-SE").exceptAll(registry).count() == 0
    assert written.select("product").distinct().count() == 2
    assert spark.read.parquet(os.path.join(scratch, "rejects")).count() > 0


def test_unreadable_keys_are_set_aside(spark, small, scratch):
    parsed = queues.parse_snapshot_keys(spark, small, out=scratch)
    bad = spark.read.parquet(os.path.join(scratch, "quarantine")).count()
    assert bad == parsed.filter(~F.col("valid")).count() > 0
