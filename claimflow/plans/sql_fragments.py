"""SQL pieces shared by the standalone statements of the jobs (DuckDB dialect).

``PARSED_CAPTURES`` is a common table expression named ``wq``: every
work_queue row with its key parsed the way :func:`claimflow.functions.keys.parse_key`
parses it, plus ``valid``.
"""

_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
_INT = "regexp_full_match({x}, '[+-]?[0-9]+')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


PARSED_CAPTURES = f"""
wq_parts AS (
  SELECT *, string_split_regex({_trim("key_text")}, '[/*]') AS _parts FROM work_queue),
wq_trim AS (
  SELECT *, {_trim("_parts[1]")} AS _p1, {_trim("_parts[2]")} AS _p2, {_trim("_parts[3]")} AS _p3
  FROM wq_parts),
wq_cast AS (
  SELECT *,
    CASE WHEN len(_parts) >= 3 AND {_INT.format(x="_p1")} AND {_INT.format(x="_p2")}
              AND {_INT.format(x="_p3")} THEN TRY_CAST(_p1 AS BIGINT) END AS _c,
    CASE WHEN len(_parts) >= 3 AND {_INT.format(x="_p1")} AND {_INT.format(x="_p2")}
              AND {_INT.format(x="_p3")} THEN TRY_CAST(_p2 AS INTEGER) END AS _y,
    CASE WHEN len(_parts) >= 3 AND {_INT.format(x="_p1")} AND {_INT.format(x="_p2")}
              AND {_INT.format(x="_p3")} THEN TRY_CAST(_p3 AS INTEGER) END AS _a
  FROM wq_trim),
wq AS (
  SELECT snapshot_id, captured_at, key_text, product, queue_name, role, entered_at, coverage,
         sender, entity_type, status_code, objection, last_document_text, package, package_state,
         CASE WHEN _c IS NOT NULL AND _y IS NOT NULL AND _a IS NOT NULL THEN _c END AS claim_no,
         CASE WHEN _c IS NOT NULL AND _y IS NOT NULL AND _a IS NOT NULL THEN _y END AS claim_year,
         CASE WHEN _c IS NOT NULL AND _y IS NOT NULL AND _a IS NOT NULL THEN _a END AS account_no,
         (_c IS NOT NULL AND _y IS NOT NULL AND _a IS NOT NULL) AS valid
  FROM wq_cast)"""

LATEST_CAPTURE = "(SELECT max(snapshot_id) FROM work_queue)"

# Day-first text to a date: d/M/yyyy around optional white space, real dates only.
DAY_FIRST_DATE = (
    "CASE WHEN regexp_full_match(" + _trim("{x}") + ", '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN TRY_CAST(TRY_STRPTIME(" + _trim("{x}") + ", '%d/%m/%Y') AS DATE) END")


def day_first_date(x: str) -> str:
    return DAY_FIRST_DATE.format(x=x)


def latest_rows(table: str, keys: str = "product, claim_no, claim_year, account_no") -> str:
    """Rows of ``table`` whose seq is the highest of their key (correlated max)."""
    k = [c.strip() for c in keys.split(",")]
    cond = " AND ".join(f"i.{c} = o.{c}" for c in k)
    return f"(SELECT * FROM {table} o WHERE o.seq = (SELECT max(i.seq) FROM {table} i WHERE {cond}))"
