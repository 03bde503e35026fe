import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimflow.functions.keys import format_key, parse_key
from claimflow.operators.rules import APE_PRODUCT, SOAT_PRODUCT, classify
from claimflow.sources.schemas import SCHEMAS

AS_OF = dt.datetime(2024, 6, 30, 6)
RECENT = dt.datetime(2024, 6, 29, 9)
OLD = dt.datetime(2024, 6, 15, 9)
EARLY = dt.datetime(1999, 12, 31)

# One made-up capture row per rule: (expected rule, queue, role, sender, coverage, entity type,
# status code, objection).  Role text keeps the accents the rules expect.
SOAT_ROWS = [
    ("S01", "RealizaAuditoria", "Coordinador", None, 1, "PJ", None, None),
    ("S02", "AnalisisLiquidacion", "Analista", None, 11, "PJ", None, None),
    ("S03", "AnalisisLiquidacion", "Analista", "conciliacionSE", 1, "PJ", None, None),
    ("S04", "ActualizacionRespuestasCartas", "Analista", "conciliacionSE", 1, "PJ", None, None),
    ("S05", "AnalisisLiquidacion", "Analista", "otro", 2, "PJ", None, None),
    ("S06", "RealizaAuditoria", "Analista", "otro", 3, "PJ", None, None),
    ("S07", "AutorizacionCarta", "Coordinador", None, 1, "PJ", None, None),
    ("S08", "AnalisisLiquidacion", "Analista", "otro", 1, "PJ", "EGRC", None),
    ("S09", "AnalisisLiquidacion", "Auditor Médico", "otro", 1, "PJ", None, None),
    ("S10", "RealizaAuditoria", "Auditor Médico", "otro", 1, "PJ", None, None),
    ("S11", "ActualizacionRespuestasCartas", "Radicador", "otro", 1, "PJ", None, None),
    ("S12", "AnalisisLiquidacion", "Analista", "otro", 1, "PJ", "PEND", None),
    ("S13", "AutorizacionCarta", "Auditor Médico", None, 1, "PJ", None, None),
    ("S14", "AutorizacionCarta", "Jurídico", None, 1, "PJ", None, None),
    ("S15", "RealizaAuditoria", "Auditor Administrativo", None, 1, "PJ", None, None),
    ("S16", "RealizarInvestigacion", "Investigador", None, 1, "PJ", None, None),
    ("S17", "VerificacionSiniestro", "VerificacionCall", None, 1, "PJ", None, None),
    ("S18", "RealizarAjuste", "Coordinador", None, 1, "PJ", None, None),
    ("S19", "RealizaAuditoriaExterna", "Auditor Externo", None, 1, "PJ", None, None),
    ("S20", "RealizarCruceSASS", "CruceSASS", None, 1, "PJ", None, None),
    ("S21", "SupervisorCrearReclamante", "SupervisorCrearReclamante", None, 1, "PJ", None, None),
]
APE_ROWS = [
    ("A01", "RealizaAuditoria", "Coordinador", None, 1, "PJ", None, None),
    ("A02", "RealizaAuditoria", "Coordinador", None, 1, "PN", None, None),
    ("A03", "AnalisisLiquidacion", "Analista", "conciliacionAPE", 1, "PJ", None, None),
    ("A04", "ActualizacionRespuestasCartas", "Analista", "conciliacionAPE", 1, "PJ", None, None),
    ("A05", "AnalisisLiquidacion", "Analista", "otro", 1, "PN", None, None),
    ("A06", "RealizaAuditoria", "Auditor Médico", "otro", 1, "PJ", None, None),
    ("A07", "RealizaAuditoria", "Auditor Médico", "otro", 1, "PN", None, None),
    ("A08", "AutorizacionCarta", "Coordinador", None, 1, "PJ", None, None),
    ("A09", "ActualizacionRespuestasCartas", "Radicador", "otro", 1, "PJ", None, None),
    ("A10", "AnalisisLiquidacion", "Analista", "otro", 1, "PJ", None, None),
    ("A11", "AutorizacionCarta", "Auditor Médico", None, 1, "PJ", None, None),
    ("A12", "AutorizacionCarta", "Jurídico", None, 1, "PJ", None, None),
    ("A13", "AutorizacionCarta", "Jurídico", None, 1, "PN", None, None),
    ("A14", "RealizaAuditoria", "Auditor Administrativo", "otro", 1, "PJ", None, None),
    ("A15", "AutorizacionCarta", "Coordinador", None, 1, "PJ", None, "OB74"),
    ("A16", "AutorizacionCarta", "Coordinador", None, 1, "PN", None, "OB74"),
    ("A17", "AutorizacionCarta", "Auditor Administrativo", None, 1, "PJ", None, None),
    ("A18", "PreRevision", "AudExterna", None, 1, "PJ", None, None),
    ("A19", "PreRevision", "AudExterna", None, 1, "PN", None, None),
    ("A20", "RealizaAuditoriaExterna", "Cualquiera", None, 1, "PJ", None, None),
    ("A21", "RealizarAjuste", "Cualquiera", None, 1, "PJ", None, None),
    ("A22", "Revision", "AudExterna", None, 1, "PJ", None, None),
    ("A23", "SupervisorCrearReclamante", "SupervisorCrearReclamante", None, 1, "PJ", None, None),
]


def _capture(spark, product, rows, entered=RECENT, key_of=lambda i: f"{100 + i}/2024*1"):
    data = [(20240630, AS_OF, key_of(i), product, q, role, entered, cov, sender, ent, status, obj,
             None, None, None)
            for i, (_rule, q, role, sender, cov, ent, status, obj) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["work_queue"])


def _matches(df):
    got = {}
    for r in df.select("claim_no", "rule_id").collect():
        got.setdefault(r["claim_no"] - 100, set()).add(r["rule_id"])
    return got


def test_every_soat_rule_opens_on_its_row(spark):
    got = _matches(classify(_capture(spark, "SOAT-SE", SOAT_ROWS), SOAT_PRODUCT, AS_OF))
    missing = [rule for i, (rule, *_rest) in enumerate(SOAT_ROWS) if rule not in got.get(i, set())]
    assert not missing, (missing, got)


def test_every_ape_rule_opens_on_its_row(spark):
    got = _matches(classify(_capture(spark, "VIDA-APE", APE_ROWS), APE_PRODUCT, AS_OF))
    missing = [rule for i, (rule, *_rest) in enumerate(APE_ROWS) if rule not in got.get(i, set())]
    assert not missing, (missing, got)


def test_roles_match_ignoring_case_and_trailing_spaces(spark):
    rows = [("S15", "RealizaAuditoria", "auditor administrativo  ", None, 1, "PJ", None, None),
            ("S01", "realizaauditoria ", "COORDINADOR", None, 1, "PJ", None, None)]
    got = _matches(classify(_capture(spark, "SOAT-SE", rows), SOAT_PRODUCT, AS_OF))
    assert "S15" in got[0] and "S01" in got[1]


def test_null_entity_type_is_neither_person_nor_entity(spark):
    rows = [("-", "RealizaAuditoria", "Coordinador", None, 1, None, None, None)]
    got = _matches(classify(_capture(spark, "VIDA-APE", rows), APE_PRODUCT, AS_OF))
    assert not ({"A01", "A02"} & got.get(0, set()))


def test_lookback_window_and_unreadable_keys(spark):
    old = _matches(classify(_capture(spark, "VIDA-APE", APE_ROWS, entered=OLD), APE_PRODUCT, AS_OF))
    # Rules without a lookback still open on a 15-day-old row; 7-day rules do not.
    assert "A03" in old[2] and "A15" in old[14]
    assert "A10" not in old.get(9, set()) and "A22" not in old.get(21, set())
    early = classify(_capture(spark, "VIDA-APE", APE_ROWS, entered=EARLY), APE_PRODUCT, AS_OF)
    assert early.count() == 0
    bad = classify(_capture(spark, "VIDA-APE", APE_ROWS, key_of=lambda i: f"{i}/x*1"),
                   APE_PRODUCT, AS_OF)
    assert bad.count() == 0


def test_classify_scans_the_capture_once_without_python(spark):
    plan = classify(_capture(spark, "SOAT-SE", SOAT_ROWS), SOAT_PRODUCT, AS_OF)._jdf \
        .queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") + plan.count("Scan parquet") == 1
    for slow in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert slow not in plan


def _brute_force_key(text):
    """Split on "/" or "*", trim, require three integer parts fitting their types."""
    if text is None:
        return None
    parts = re.split(r"[/*]", text.strip(" \t\n\x0b\f\r"))
    if len(parts) < 3:
        return None
    vals = []
    for p, bits in zip(parts[:3], (63, 31, 31)):
        p = p.strip(" \t\n\x0b\f\r")
        if not re.fullmatch(r"[+-]?[0-9]+", p, flags=re.ASCII):
            return None
        v = int(p)
        if not -(2 ** bits) <= v < 2 ** bits:
            return None
        vals.append(v)
    return tuple(vals)


KEY_TEXT = st.one_of(
    st.text(alphabet="0123456789/* +-x\t\n", max_size=24),
    st.builds(lambda a, b, c, s1, s2, tail: f"{a}{s1}{b}{s2}{c}{tail}",
              st.integers(-10, 10 ** 19), st.integers(-5, 3 * 10 ** 9), st.integers(0, 99),
              st.sampled_from(["/", "*", " / ", "//"]), st.sampled_from(["*", "/", " *"]),
              st.sampled_from(["", "*R", "/", " ", "x", "\n"])))


@settings(max_examples=60, deadline=None)
@given(st.lists(KEY_TEXT, min_size=1, max_size=40))
def test_parse_key_agrees_with_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "key_text string")
    got = [r["k"] for r in df.select(parse_key("key_text").alias("k")).collect()]
    for text, k in zip(texts, got):
        assert (tuple(k) if k is not None else None) == _brute_force_key(text), text


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2 ** 62), st.integers(0, 2 ** 30), st.integers(0, 2 ** 30)),
                min_size=1, max_size=30))
def test_keys_round_trip_through_text(spark, keys):
    df = spark.createDataFrame(keys, "claim_no long, claim_year int, account_no int")
    back = df.select(parse_key(format_key()).alias("k")).select("k.*")
    assert sorted(tuple(r) for r in back.collect()) == sorted(keys)
    assert df.select(F.count(F.lit(1))).first()[0] == len(keys)
