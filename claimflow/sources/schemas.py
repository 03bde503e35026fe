"""Declared schemas of every table the jobs read or write.

Sources are read with these schemas rather than inferred ones, so a drifted
extract fails at the scan instead of producing silently wrong joins.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

L, I, S = LongType(), IntegerType(), StringType()
TS = TimestampNTZType()
MONEY = DecimalType(18, 2)

KEY_FIELDS = [StructField("claim_no", L), StructField("claim_year", I),
              StructField("account_no", I)]


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


def _k(*fields: tuple, prefix: tuple = ()) -> StructType:
    return StructType([StructField(n, t) for n, t in prefix] + KEY_FIELDS
                      + [StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "work_queue": _s(("snapshot_id", L), ("captured_at", TS), ("key_text", S), ("product", S),
                     ("queue_name", S), ("role", S), ("entered_at", TS), ("coverage", I),
                     ("sender", S), ("entity_type", S), ("status_code", S), ("objection", S),
                     ("last_document_text", S), ("package", S), ("package_state", S)),
    "claim_accounts": _k(("claim_state", S), ("status_code", S), ("objection", S),
                         ("invoice_no", S), ("claimant_id", L), ("notice_at", TS),
                         ("client_notice_at", TS), ("filed_at", TS), ("response_at", TS),
                         ("payment_method", I)),
    "account_analyses": _k(("document_at", TS), ("payment_id", L), ("settled_at", TS),
                           prefix=(("analysis_id", L),)),
    "disbursements": _s(("payment_id", L), ("paid_at", TS), ("state", I), ("amount", MONEY),
                        ("document_no", S)),
    "nf_accounts": _k(("status_code", S), ("objection", S), ("invoice_no", S),
                      ("claimant_id", L), ("city_id", I), ("notice_at", TS), ("filed_at", TS),
                      ("paid_at", TS)),
    "tracked_accounts": _k(("actor_id", L), ("recorded_at", TS), ("state", I),
                           prefix=(("product", S),)),
    "queue_history": _k(("seq", L), ("entered_at", TS), ("queue_id", I), ("recorded_at", TS),
                        ("state", I), ("rule_id", S), prefix=(("product", S),)),
    "status_history": _k(("seq", L), ("status_id", I), ("notice_at", TS), ("filed_at", TS),
                         ("last_document_at", TS), ("objection", S), ("analysis_id", L),
                         ("paid_at", TS), ("payment_state", I), ("recorded_at", TS),
                         ("state", I), prefix=(("product", S),)),
    "status_codes": _s(("status_id", I), ("status_code", S), ("description", S)),
    "audit_cases": _k(("claimant_id", L), ("claimant_name", S), ("user_id", L),
                      ("recorded_at", TS), ("state", I), ("item_codes", ArrayType(S)),
                      prefix=(("program", S),)),
    "case_assignments": _k(("user_id", L), ("recorded_at", TS), ("state", I),
                           prefix=(("program", S),)),
    "auditors": _s(("user_id", L), ("given_names", ArrayType(S)), ("family_names", ArrayType(S)),
                   ("email", S)),
    # Workflow side of non-formalized accounts (letters awaiting approval).
    "letter_tasks": _s(("task_id", L), ("instance_id", L), ("claim_text", S), ("account_no", I),
                       ("assignee", S), ("team", S), ("activity", S), ("executed_at", TS)),
    "nf_claims": _s(("claim_no", L), ("claim_year", I), ("victim_id", L), ("victim_name", S)),
    "claimants": _s(("claimant_id", L), ("city_id", L), ("claimant_name", S), ("city_name", S)),
    # Priced lines of a settlement analysis.
    "settlement_lines": _s(("line_id", L), ("analysis_id", L), ("tariff_code", S),
                           ("unit_price", MONEY), ("quantity", I), ("payable", MONEY)),
}

