"""Generic relational building blocks used by every job.

They are thin compositions of DataFrame operators chosen for how they plan at
scale: ``rank() == 1`` windows plan as a ``WindowGroupLimit`` that trims each map
partition before the shuffle (so a key with millions of history rows sends one
row per partition), key-set membership is a semi or anti join rather than
``NOT IN`` (which plans a nested-loop join), and Spark decides by size which
dimensions to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.keys import KEY_COLUMNS


def latest_per_key(df: DataFrame, keys: Sequence[str], seq: str = "seq") -> DataFrame:
    """Rows holding the highest ``seq`` of their key, ties kept."""
    w = Window.partitionBy(*keys).orderBy(F.col(seq).desc())
    return df.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def max_per_key(df: DataFrame, keys: Sequence[str], col: str = "seq",
                alias: str = "max_seq") -> DataFrame:
    """Highest value of ``col`` per key (a partial aggregate, safe under skew)."""
    return df.groupBy(*keys).agg(F.max(col).alias(alias))


def numbered(rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
             name: str, stretch: Column | None = None) -> DataFrame:
    """Number the rows of each key from 1, in ``order_by`` order.

    ``stretch`` cuts a key's rows into stretches that follow each other in that order, such as the
    days of a time.  The rows of a stretch are then counted first: the sums of the counts tell where
    each stretch begins, and rows are sorted within their stretch only.  So a key that holds most
    of the rows is numbered by many tasks.
    """
    if stretch is None:
        return rows.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long"))
    rows = rows.withColumn("_stretch", F.xxhash64(stretch))
    before = Window.partitionBy(*keys).orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    begins = (rows.groupBy(*keys, "_stretch").agg(F.count("*").alias("_n"), F.min(stretch).alias("_first"))
              .select(*keys, "_stretch", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin")))
    within = F.row_number().over(Window.partitionBy(*keys, "_stretch").orderBy(*order_by))
    return (rows.withColumn(name, within).join(begins, [*keys, "_stretch"])
            .withColumn(name, F.col("_begin") + F.col(name)).drop("_begin", "_stretch"))


def next_sequence(existing: DataFrame, new_rows: DataFrame, keys: Sequence[str],
                  order_by: Sequence[Column | str], seq: str = "seq",
                  stretch: Column | None = None) -> DataFrame:
    """Number ``new_rows`` per key after the key's highest existing ``seq``.

    New rows of a key get ``max + 1, max + 2, ...`` in ``order_by`` order; keys
    with no existing row start at 1.  ``stretch`` spreads a large key over tasks
    (see :func:`numbered`).
    """
    maxes = max_per_key(existing, keys, seq, "_max_seq")
    return (numbered(new_rows.drop(seq), keys, order_by, seq, stretch).join(maxes, list(keys), "left")
            .withColumn(seq, F.coalesce(F.col("_max_seq"), F.lit(0)) + F.col(seq))
            .drop("_max_seq"))


def lookup_dimension(facts: DataFrame, dim: DataFrame, on: Sequence[str] | str,
                     how: str = "inner") -> DataFrame:
    """Join facts to a dimension.  Spark broadcasts it if its size in bytes, which adaptive
    execution measures, is under the session's threshold."""
    return facts.join(dim, on, how)


def left_join_present_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``left`` left-joined to ``right`` on ``keys``, with NULL keys spread over all tasks.

    A row whose key has a NULL part can never match, but a shuffle join still sends every such
    row to the one task that owns NULL's hash; when NULL is a common value (say, accounts
    without an invoice) that task holds them all.  A salt column, 0 for full keys and a hash of
    the row's account for the others, spreads them, and ``left`` is read once.
    """
    missing = F.lit(False)
    for k in keys:
        missing = missing | F.col(k).isNull()
    spread = [k for k in KEY_COLUMNS if k in left.columns] or left.columns
    salt = F.when(missing, F.pmod(F.xxhash64(*spread), F.lit(1 << 16)) + 1).otherwise(0)
    salted = left.withColumn("_salt", salt.cast("long"))
    return salted.join(right.withColumn("_salt", F.lit(0).cast("long")), [*keys, "_salt"], "left").drop("_salt")


def fetch_by_keys(source: DataFrame, keys: DataFrame, on: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Rows of ``source`` whose key is in ``keys`` (duplicates in ``keys`` are harmless)."""
    return source.join(keys.select(*on), list(on), "left_semi")


def without_match(left: DataFrame, right: DataFrame, on: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Rows of ``left`` whose key has no row in ``right``."""
    return left.join(right.select(*on), list(on), "left_anti")


def key_difference(a: DataFrame, b: DataFrame, on: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Keys of ``a`` absent from ``b``, keeping repeats in ``a``."""
    return without_match(a, b, on)


def key_intersection(a: DataFrame, b: DataFrame, on: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Keys of ``a`` present in ``b``, keeping repeats in ``a``."""
    return fetch_by_keys(a, b, on)


def union_entries(*frames: DataFrame) -> DataFrame:
    """Append frames by column name; columns missing from one side become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def update_where(target: DataFrame, changes: DataFrame, on: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """Next version of ``target``: rows matching ``changes`` on ``on`` take its ``columns``.

    ``changes`` must hold at most one row per ``on`` value.  Other rows pass
    through unchanged; the row count is kept.
    """
    renamed = changes.select(*on, *[F.col(c).alias(f"_new_{c}") for c in columns],
                             F.lit(True).alias("_hit"))
    joined = target.join(renamed, list(on), "left")
    out = joined
    for c in columns:
        out = out.withColumn(c, F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)))
    return out.select(*target.columns)
