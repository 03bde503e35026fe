"""Reading from and appending to relational databases over JDBC.

Connection options (URL, user, password, driver) always come from the caller;
nothing here stores credentials.  Large tables are read in parallel slices
over a numeric column so no single task pulls the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, options: dict[str, str], table: str,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read ``table`` (a name or a ``(SELECT ...) q`` subquery) over JDBC.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range slices read concurrently.  Filters and column
    selections applied afterwards are pushed into the remote query.
    """
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def append_rows(df: DataFrame, options: dict[str, str], table: str, batch_size: int = 1000) -> None:
    """Append ``df`` to ``table``; each task inserts its rows in ``batch_size`` batches.

    Empty input writes nothing.
    """
    if df.isEmpty():
        return
    (df.write.format("jdbc").options(**options).option("dbtable", table)
     .option("batchsize", str(batch_size)).mode("append").save())
