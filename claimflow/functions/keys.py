"""Account-key expressions.

An account is identified by ``K = (claim_no, claim_year, account_no)``.  Upstream
systems write it as text, ``claim/year*account``; non-formalized (NF) accounts
are tracked under the NF claim number plus a fixed offset.  All functions here
return Column expressions, so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ["claim_no", "claim_year", "account_no"]

# Offset added to an NF claim number to keep it apart from formal claim numbers.
NF_OFFSET = 10_000_000

def trim_ws(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


# A key: three integers separated by "/" or "*", white space around each part
# allowed; anything after a third separator is ignored.
_KEY_PATTERN = (r"(?s)^\s*([+-]?[0-9]+)\s*[/*]\s*([+-]?[0-9]+)\s*[/*]\s*([+-]?[0-9]+)"
                r"\s*(?:[/*].*)?$")


def parse_key(text: Column | str) -> Column:
    """Parse key text into a struct ``(claim_no, claim_year, account_no)``.

    The text, split on ``/`` or ``*``, must start with three parts that are
    integers (surrounding white space allowed) fitting their types.  Later
    parts are ignored (``12/2020*1*R`` gives (12, 2020, 1)).  Anything else
    gives NULL, so a bad key never stops a job.

    One anchored pattern does the whole check; Spark compiles a constant
    pattern once per task, so parsing costs three matches per row.
    """
    text = F.col(text) if isinstance(text, str) else text
    claim_no = F.regexp_extract(text, _KEY_PATTERN, 1).try_cast("bigint")
    claim_year = F.regexp_extract(text, _KEY_PATTERN, 2).try_cast("int")
    account_no = F.regexp_extract(text, _KEY_PATTERN, 3).try_cast("int")
    ok = claim_no.isNotNull() & claim_year.isNotNull() & account_no.isNotNull()
    return F.when(ok, F.struct(claim_no.alias("claim_no"),
                               claim_year.alias("claim_year"),
                               account_no.alias("account_no")))


def with_parsed_key(df: DataFrame, text_col: str = "key_text",
                    valid_col: str | None = None) -> DataFrame:
    """Add ``claim_no``, ``claim_year``, ``account_no`` parsed from ``text_col``.

    Invalid keys give NULL parts; ``valid_col`` (if given) flags them.
    """
    parsed = df.withColumn("_key", parse_key(F.col(text_col)))
    cols = [F.col(f"_key.{c}").alias(c) for c in KEY_COLUMNS]
    if valid_col:
        cols.append(F.col("_key").isNotNull().alias(valid_col))
    return parsed.select("*", *cols).drop("_key")


def format_key(claim_no: Column | str = "claim_no", claim_year: Column | str = "claim_year",
               account_no: Column | str = "account_no") -> Column:
    """Build the text form ``claim/year*account``."""
    c = [F.col(x) if isinstance(x, str) else x for x in (claim_no, claim_year, account_no)]
    return F.concat(c[0].cast("string"), F.lit("/"), c[1].cast("string"),
                    F.lit("*"), c[2].cast("string"))


def nf_tracked_claim(nf_claim_no: Column | str = "claim_no") -> Column:
    """NF claim number as tracked: the number plus :data:`NF_OFFSET`."""
    col = F.col(nf_claim_no) if isinstance(nf_claim_no, str) else nf_claim_no
    return col + F.lit(NF_OFFSET)


def nf_source_claim(tracked_claim_no: Column | str = "claim_no") -> Column:
    """Tracked NF claim number back to the NF system's number."""
    col = F.col(tracked_claim_no) if isinstance(tracked_claim_no, str) else tracked_claim_no
    return col - F.lit(NF_OFFSET)


def is_nf(claim_no: Column | str = "claim_no") -> Column:
    """True for tracked NF keys (claim number at or above the offset)."""
    col = F.col(claim_no) if isinstance(claim_no, str) else claim_no
    return col >= F.lit(NF_OFFSET)
