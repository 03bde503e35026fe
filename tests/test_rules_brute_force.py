"""Rule classification against a row-at-a-time evaluation of the rule catalog.

The catalog is restated here as Python predicates in SQL's three-valued logic
(None is unknown; only True matches) and applied to every capture row of the
test extracts; Spark's single-projection classification must give exactly the
same entries, in both open (with lookback) and keep (without) modes.
"""

import datetime as dt

import pytest

from claimflow.operators.rules import APE_PRODUCT, SOAT_PRODUCT, classify
from claimflow.sources.tables import Tables
from tests.test_rules_and_keys import _brute_force_key

AS_OF = dt.datetime(2024, 6, 30, 6)
TODAY = dt.datetime(2024, 6, 30)


def AND(*xs):
    if any(x is False for x in xs):
        return False
    return None if any(x is None for x in xs) else True


def OR(*xs):
    if any(x is True for x in xs):
        return True
    return None if any(x is None for x in xs) else False


def NOT(x):
    return None if x is None else not x


def norm(v):
    return None if v is None else v.rstrip(" ").lower()


def EQ(v, text):
    return None if v is None else norm(v) == text.lower()


def LIKE(v, prefix, suffix):
    if v is None:
        return None
    s, p, q = norm(v), prefix.lower(), suffix.lower()
    return s.startswith(p) and s.endswith(q) and len(s) >= len(p) + len(q)


def IN(v, values):
    return None if v is None else v in values


def soat_rules(r, keep):
    conc = EQ(r["sender"], "conciliacionSE")
    legal = IN(r["coverage"], (11, 12))
    nat_cov = IN(r["coverage"], (2, 3, 6))
    nat = OR(nat_cov, EQ(r["entity_type"], "PN"))
    nat_keep = nat_cov if keep else nat
    def role(name):
        return EQ(r["role"], name)

    def q(name):
        return EQ(r["queue_name"], name)

    med, jur, adm = (LIKE(r["role"], "Auditor M", "dico"), LIKE(r["role"], "Ju", "dico"),
                     LIKE(r["role"], "Auditor", "Administrativo"))
    return [
        ("S01", 1, 2, 2, AND(q("RealizaAuditoria"), role("Coordinador"))),
        ("S02", 20, 3, 2, AND(NOT(q("RealizaAuditoria")), NOT(role("Coordinador")), legal)),
        ("S03", 8, 4, 7, AND(q("AnalisisLiquidacion"), NOT(role("Coordinador")), conc, NOT(legal))),
        ("S04", 6, 5, 7, AND(q("ActualizacionRespuestasCartas"), NOT(role("Coordinador")), conc,
                             NOT(legal))),
        ("S05", 10, 7, 7, AND(q("AnalisisLiquidacion"), nat, NOT(conc), NOT(legal))),
        ("S06", 4, 8, 7, AND(q("RealizaAuditoria"), NOT(role("Coordinador")),
                             NOT(role("Auditor Administrativo")), nat, NOT(conc), NOT(legal))),
        ("S07", 12, 9, 7, AND(q("AutorizacionCarta"), role("Coordinador"), NOT(legal))),
        ("S08", 9, 10, 7, AND(q("AnalisisLiquidacion"), role("Analista"), EQ(r["status_code"], "EGRC"),
                              NOT(conc), NOT(nat_keep), NOT(legal))),
        ("S09", 9, 11, 7, AND(q("AnalisisLiquidacion"), med, NOT(conc), NOT(nat_keep), NOT(legal))),
        ("S10", 3, 12, 7, AND(q("RealizaAuditoria"), med, OR(conc, NOT(nat_keep)), NOT(legal))),
        ("S11", 5, 13, 7, AND(q("ActualizacionRespuestasCartas"), role("Radicador"), NOT(conc),
                              NOT(legal))),
        ("S12", 7, 14, 7, AND(q("AnalisisLiquidacion"), role("Analista"),
                              NOT(EQ(r["status_code"], "EGRC")), NOT(conc), NOT(nat_keep),
                              NOT(legal))),
        ("S13", 11, 15, 7, AND(q("AutorizacionCarta"), med, NOT(legal))),
        ("S14", 13, 16, 7, AND(q("AutorizacionCarta"), jur, NOT(legal))),
        ("S15", 2, 17, 7, AND(q("RealizaAuditoria"), adm, NOT(legal))),
        ("S16", 18, 18, 7, AND(q("RealizarInvestigacion"), role("Investigador"), NOT(legal))),
        ("S17", 19, 19, 7, AND(q("VerificacionSiniestro"), role("VerificacionCall"), NOT(legal))),
        ("S18", 17, 20, 7, AND(q("RealizarAjuste"), role("Coordinador"), NOT(legal))),
        ("S19", 22, 21, 7, AND(q("RealizaAuditoriaExterna"), role("Auditor Externo"), NOT(legal))),
        ("S20", 24, 24, 7, AND(q("RealizarCruceSASS"), role("CruceSASS"), NOT(legal))),
        ("S21", 25, 25, 7, AND(q("SupervisorCrearReclamante"), role("SupervisorCrearReclamante"),
                               NOT(legal))),
    ]


def ape_rules(r, keep):
    conc = EQ(r["sender"], "conciliacionAPE")
    legal = IN(r["coverage"], (11, 12))
    pn = EQ(r["entity_type"], "PN")
    def role(name):
        return EQ(r["role"], name)

    def q(name):
        return EQ(r["queue_name"], name)

    med, jur, adm = (LIKE(r["role"], "Auditor M", "dico"), LIKE(r["role"], "Ju", "dico"),
                     LIKE(r["role"], "Auditor", "Administrativo"))
    conc_rule = AND(conc, NOT(role("Coordinador")), NOT(legal)) if keep else conc
    ob74 = EQ(r["objection"], "OB74")
    return [
        ("A01", 1, 2, 2, AND(q("RealizaAuditoria"), role("Coordinador"), NOT(pn))),
        ("A02", 30, 30, 2, AND(q("RealizaAuditoria"), role("Coordinador"), pn)),
        ("A03", 8, 4, None, AND(q("AnalisisLiquidacion"), conc_rule)),
        ("A04", 6, 5, None, AND(q("ActualizacionRespuestasCartas"), conc_rule)),
        ("A05", 10, 7, 7, AND(q("AnalisisLiquidacion"), role("Analista"), NOT(conc), pn)),
        ("A06", 31, 31, 7, AND(q("RealizaAuditoria"), med, NOT(conc), NOT(pn))),
        ("A07", 4, 8, 7, AND(q("RealizaAuditoria"), med, NOT(conc), pn)),
        ("A08", 12, 9, None, AND(q("AutorizacionCarta"), role("Coordinador"),
                                 OR(NOT(ob74), r["objection"] is None))),
        ("A09", 5, 13, 7, AND(q("ActualizacionRespuestasCartas"), role("Radicador"), NOT(conc))),
        ("A10", 7, 14, 7, AND(q("AnalisisLiquidacion"), role("Analista"), NOT(conc), NOT(pn))),
        ("A11", 11, 15, 7, AND(q("AutorizacionCarta"), med)),
        ("A12", 13, 16, 7, AND(q("AutorizacionCarta"), jur, NOT(pn))),
        ("A13", 26, 26, 7, AND(q("AutorizacionCarta"), jur, pn)),
        ("A14", 2, 17, 7, AND(q("RealizaAuditoria"), role("Auditor Administrativo"), NOT(conc))),
        ("A15", 24, 24, None, AND(q("AutorizacionCarta"), role("Coordinador"), ob74, NOT(pn))),
        ("A16", 25, 25, None, AND(q("AutorizacionCarta"), role("Coordinador"), ob74, pn)),
        ("A17", 27, 27, 7, AND(q("AutorizacionCarta"), adm)),
        ("A18", 28, 28, 7, AND(q("PreRevision"), role("AudExterna"), NOT(pn))),
        ("A19", 29, 29, 7, AND(q("PreRevision"), role("AudExterna"), pn)),
        ("A20", 32, 32, 7, q("RealizaAuditoriaExterna")),
        ("A21", 33, 33, 7, q("RealizarAjuste")),
        ("A22", 35, 35, 7, AND(q("Revision"), role("AudExterna"))),
        ("A23", 36, 36, 7, AND(q("SupervisorCrearReclamante"), role("SupervisorCrearReclamante"),
                               NOT(legal))),
    ]


NEVER_CLOSE = {"S01", "S02", "A01", "A02"}


def brute_force(rows, product, rules_of, keep):
    out = []
    for r in rows:
        key = _brute_force_key(r["key_text"])
        if r["product"] != product or key is None:
            continue
        if not dt.datetime(2000, 1, 1) <= r["entered_at"] <= dt.datetime(2024, 7, 1):
            continue
        for rule_id, queue_id, state, days, cond in rules_of(r, keep):
            if keep and rule_id in NEVER_CLOSE:
                continue
            recent = days is None or r["entered_at"] >= TODAY - dt.timedelta(days=days)
            if cond is True and (keep or recent):
                out.append((*key, r["entered_at"], queue_id, state, rule_id))
    return sorted(out)


@pytest.mark.parametrize("folder", ["odd", "small"])
@pytest.mark.parametrize("mode", ["open", "keep"])
@pytest.mark.parametrize("product, rules_of", [(SOAT_PRODUCT, soat_rules), (APE_PRODUCT, ape_rules)],
                         ids=["soat", "ape"])
def test_classification_equals_row_by_row_rules(spark, request, folder, mode, product, rules_of):
    wq = Tables(spark, request.getfixturevalue(folder)).work_queue
    closing = tuple(r for r in product.rules if r.closes) if mode == "keep" else None
    got = classify(wq, product, AS_OF, mode=mode, rules=closing)
    spark_rows = sorted(tuple(r) for r in got.collect())
    expected = brute_force(wq.collect(), product.name, rules_of, keep=(mode == "keep"))
    assert spark_rows == expected
    assert len(expected) > 0


# Rules whose entries all close when no capture row meets their keep condition.
CLOSE_ON_EMPTY = {"A18", "A19", "A22"}


def _latest_capture(wq):
    top = max(r["snapshot_id"] for r in wq)
    return [r for r in wq if r["snapshot_id"] == top]


def brute_force_open(rows, history, product, rules_of):
    hist = [h for h in history if h["product"] == product]
    known = {(h["claim_no"], h["claim_year"], h["account_no"], h["rule_id"], h["entered_at"])
             for h in hist}
    top = {}
    for h in hist:
        k = (h["claim_no"], h["claim_year"], h["account_no"])
        top[k] = max(top.get(k, 0), h["seq"])
    fresh = sorted({e for e in brute_force(rows, product, rules_of, keep=False)
                    if (*e[:3], e[6], e[3]) not in known},
                   key=lambda e: (e[:3], e[3], e[6]))
    out, seen = [], {}
    for c, y, a, at, q, st, rule in fresh:
        seen[(c, y, a)] = seen.get((c, y, a), 0) + 1
        out.append((product, c, y, a, top.get((c, y, a), 0) + seen[(c, y, a)], at, q, AS_OF, st, rule))
    return sorted(out)


def brute_force_close(rows, history, product, rules_of):
    closing = {r.rule_id for r in product.rules if r.closes}
    hist = [h for h in history if h["product"] == product.name]
    top = {}
    for h in hist:
        k = (h["claim_no"], h["claim_year"], h["account_no"])
        top[k] = max(top.get(k, 0), h["seq"])
    keep = {(*e[:3], e[6]) for e in brute_force(rows, product.name, rules_of, keep=True)}
    present = {k[3] for k in keep}
    out = set()
    for h in hist:
        k = (h["claim_no"], h["claim_year"], h["account_no"])
        if h["seq"] != top[k] or h["state"] == 0 or h["rule_id"] not in closing:
            continue
        if h["rule_id"] not in present and h["rule_id"] not in CLOSE_ON_EMPTY:
            continue
        if (*k, h["rule_id"]) not in keep:
            out.add((product.name, *k, h["seq"], h["entered_at"], h["queue_id"], AS_OF, 0,
                     h["rule_id"]))
    return sorted(out)


@pytest.mark.parametrize("folder", ["odd", "small"])
@pytest.mark.parametrize("product, rules_of", [(SOAT_PRODUCT, soat_rules), (APE_PRODUCT, ape_rules)],
                         ids=["soat", "ape"])
def test_opened_and_closed_entries_equal_row_by_row_versions(spark, request, folder, product,
                                                            rules_of):
    from claimflow.operators.history import close_departed, open_entries

    t = Tables(spark, request.getfixturevalue(folder))
    rows = _latest_capture(t.work_queue.collect())
    history = t.queue_history.collect()
    capture_df = t.work_queue.filter(f"snapshot_id = {rows[0]['snapshot_id']}")

    opened = sorted(tuple(r) for r in open_entries(t.queue_history, capture_df, product,
                                                   AS_OF).collect())
    assert opened == brute_force_open(rows, history, product.name, rules_of)
    closed = sorted(tuple(r) for r in close_departed(t.queue_history, capture_df, product,
                                                     AS_OF).collect())
    assert closed == brute_force_close(rows, history, product, rules_of)
    assert opened or closed
