"""Queue classification rules as data, evaluated in one pass over a capture.

Each rule says which capture rows put an account into a tracked queue: the
queue and state it opens, the condition, the lookback used when opening, and
the *keep* condition under which an open entry stays open.  Conditions follow
SQL's three-valued logic (a NULL test never matches, and neither does its
negation), and text compares the way the source system's collation does:
ignoring case and trailing spaces.

All rules of a product are evaluated in a single projection: every matching
rule contributes a struct to an array that is exploded, so a capture is
scanned once however many rules there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import in_entry_window, within_lookback
from claimflow.functions.keys import KEY_COLUMNS
from claimflow.operators.captures import valid_rows


def ci(col: str) -> Column:
    """Collation-style form of a text column: lower case, trailing spaces dropped."""
    return F.lower(F.rtrim(F.col(col)))


def eq(col: str, value: str) -> Column:
    return ci(col) == F.lit(value.lower())


def ne(col: str, value: str) -> Column:
    return ci(col) != F.lit(value.lower())


def role_match(prefix: str, suffix: str, col: str = "role") -> Column:
    """Role starting with ``prefix`` and ending with ``suffix`` (a ``LIKE 'p%s'`` test)."""
    return ci(col).like(f"{prefix.lower()}%{suffix.lower()}")


class Atoms:
    """Named conditions shared by the rules of one product."""

    def __init__(self, conc_user: str):
        cov = F.col("coverage")
        self.LEGAL = (cov == 11) | (cov == 12)
        self.CONC = eq("sender", conc_user)
        self.NOT_CONC = ne("sender", conc_user)
        self.PN = eq("entity_type", "PN")
        self.NOT_PN = ne("entity_type", "PN")
        self.NAT_COVERAGE = (cov == 2) | (cov == 3) | (cov == 6)
        self.NAT = self.NAT_COVERAGE | self.PN
        self.MED = role_match("Auditor M", "dico")
        self.JUR = role_match("Ju", "dico")
        self.ADM = role_match("Auditor", "Administrativo")

    @staticmethod
    def queue(name: str) -> Column:
        return eq("queue_name", name)

    @staticmethod
    def role(name: str) -> Column:
        return eq("role", name)

    @staticmethod
    def not_role(name: str) -> Column:
        return ne("role", name)


Cond = Callable[[Atoms], Column]


@dataclass(frozen=True)
class Rule:
    """One classification rule.

    ``keep`` defaults to ``condition``; ``days`` is the opening lookback (None
    means unlimited); ``closes`` is False for rules whose entries are never
    closed by absence; ``on_empty`` decides what closing does when no capture
    row meets the keep condition at all: ``"skip"`` leaves entries open,
    ``"close"`` closes them all.
    """

    rule_id: str
    queue_id: int
    state: int
    condition: Cond
    days: int | None = 7
    keep: Cond | None = None
    closes: bool = True
    on_empty: str = "skip"

    def open_condition(self, atoms: Atoms, as_of: dt.datetime | Column) -> Column:
        return self.condition(atoms) & within_lookback("entered_at", self.days, as_of)

    def keep_condition(self, atoms: Atoms) -> Column:
        return (self.keep or self.condition)(atoms)


@dataclass(frozen=True)
class Product:
    """Rules and policy differences of one product."""

    name: str
    conc_user: str
    rules: tuple[Rule, ...]

    def atoms(self) -> Atoms:
        return Atoms(self.conc_user)

    def rule(self, rule_id: str) -> Rule:
        return next(r for r in self.rules if r.rule_id == rule_id)


def _q(name: str, cond: Cond) -> Cond:
    return lambda a: Atoms.queue(name) & cond(a)


# SOAT rules.  "not NAT" in the keep conditions of S08-S10 and S12 leaves out the
# natural-person test, so those entries stay open on more rows than open them.
_S = [
    Rule("S01", 1, 2, _q("RealizaAuditoria", lambda a: a.role("Coordinador")), days=2, closes=False),
    Rule("S02", 20, 3, lambda a: ~Atoms.queue("RealizaAuditoria") & a.not_role("Coordinador") & a.LEGAL,
         days=2, closes=False),
    Rule("S03", 8, 4, _q("AnalisisLiquidacion", lambda a: a.not_role("Coordinador") & a.CONC & ~a.LEGAL)),
    Rule("S04", 6, 5, _q("ActualizacionRespuestasCartas",
                         lambda a: a.not_role("Coordinador") & a.CONC & ~a.LEGAL)),
    Rule("S05", 10, 7, _q("AnalisisLiquidacion", lambda a: a.NAT & a.NOT_CONC & ~a.LEGAL)),
    Rule("S06", 4, 8, _q("RealizaAuditoria",
                         lambda a: a.not_role("Coordinador") & a.not_role("Auditor Administrativo")
                         & a.NAT & a.NOT_CONC & ~a.LEGAL)),
    Rule("S07", 12, 9, _q("AutorizacionCarta", lambda a: a.role("Coordinador") & ~a.LEGAL)),
    Rule("S08", 9, 10, _q("AnalisisLiquidacion",
                          lambda a: a.role("Analista") & eq("status_code", "EGRC") & a.NOT_CONC
                          & ~a.NAT & ~a.LEGAL),
         keep=_q("AnalisisLiquidacion", lambda a: a.role("Analista") & eq("status_code", "EGRC")
                 & a.NOT_CONC & ~a.NAT_COVERAGE & ~a.LEGAL)),
    Rule("S09", 9, 11, _q("AnalisisLiquidacion", lambda a: a.MED & a.NOT_CONC & ~a.NAT & ~a.LEGAL),
         keep=_q("AnalisisLiquidacion", lambda a: a.MED & a.NOT_CONC & ~a.NAT_COVERAGE & ~a.LEGAL)),
    Rule("S10", 3, 12, _q("RealizaAuditoria", lambda a: a.MED & (a.CONC | ~a.NAT) & ~a.LEGAL),
         keep=_q("RealizaAuditoria", lambda a: a.MED & (a.CONC | ~a.NAT_COVERAGE) & ~a.LEGAL)),
    Rule("S11", 5, 13, _q("ActualizacionRespuestasCartas",
                          lambda a: a.role("Radicador") & a.NOT_CONC & ~a.LEGAL)),
    Rule("S12", 7, 14, _q("AnalisisLiquidacion",
                          lambda a: a.role("Analista") & ne("status_code", "EGRC") & a.NOT_CONC
                          & ~a.NAT & ~a.LEGAL),
         keep=_q("AnalisisLiquidacion", lambda a: a.role("Analista") & ne("status_code", "EGRC")
                 & a.NOT_CONC & ~a.NAT_COVERAGE & ~a.LEGAL)),
    Rule("S13", 11, 15, _q("AutorizacionCarta", lambda a: a.MED & ~a.LEGAL)),
    Rule("S14", 13, 16, _q("AutorizacionCarta", lambda a: a.JUR & ~a.LEGAL)),
    Rule("S15", 2, 17, _q("RealizaAuditoria", lambda a: a.ADM & ~a.LEGAL)),
    Rule("S16", 18, 18, _q("RealizarInvestigacion", lambda a: a.role("Investigador") & ~a.LEGAL)),
    Rule("S17", 19, 19, _q("VerificacionSiniestro", lambda a: a.role("VerificacionCall") & ~a.LEGAL)),
    Rule("S18", 17, 20, _q("RealizarAjuste", lambda a: a.role("Coordinador") & ~a.LEGAL)),
    Rule("S19", 22, 21, _q("RealizaAuditoriaExterna", lambda a: a.role("Auditor Externo") & ~a.LEGAL)),
    Rule("S20", 24, 24, _q("RealizarCruceSASS", lambda a: a.role("CruceSASS") & ~a.LEGAL)),
    Rule("S21", 25, 25, _q("SupervisorCrearReclamante",
                           lambda a: a.role("SupervisorCrearReclamante") & ~a.LEGAL)),
]

# Letters of NF accounts awaiting legal approval; found by a workflow join
# (see nf_queue_entries), not from capture rows.
NF_LETTER_RULE = Rule("S22", 21, 6, lambda a: F.lit(False), days=None)

# APE rules.  A03 and A04 open on any row from the reconciliation user but only
# stay open for non-coordinator, non-legal rows.
def _conc_keep(name: str) -> Cond:
    return _q(name, lambda a: a.CONC & a.not_role("Coordinador") & ~a.LEGAL)


_A = [
    Rule("A01", 1, 2, _q("RealizaAuditoria", lambda a: a.role("Coordinador") & a.NOT_PN),
         days=2, closes=False),
    Rule("A02", 30, 30, _q("RealizaAuditoria", lambda a: a.role("Coordinador") & a.PN),
         days=2, closes=False),
    Rule("A03", 8, 4, _q("AnalisisLiquidacion", lambda a: a.CONC), days=None,
         keep=_conc_keep("AnalisisLiquidacion")),
    Rule("A04", 6, 5, _q("ActualizacionRespuestasCartas", lambda a: a.CONC), days=None,
         keep=_conc_keep("ActualizacionRespuestasCartas")),
    Rule("A05", 10, 7, _q("AnalisisLiquidacion", lambda a: a.role("Analista") & a.NOT_CONC & a.PN)),
    Rule("A06", 31, 31, _q("RealizaAuditoria", lambda a: a.MED & a.NOT_CONC & a.NOT_PN)),
    Rule("A07", 4, 8, _q("RealizaAuditoria", lambda a: a.MED & a.NOT_CONC & a.PN)),
    Rule("A08", 12, 9, _q("AutorizacionCarta", lambda a: a.role("Coordinador")
                          & (ne("objection", "OB74") | F.col("objection").isNull())), days=None),
    Rule("A09", 5, 13, _q("ActualizacionRespuestasCartas", lambda a: a.role("Radicador") & a.NOT_CONC)),
    Rule("A10", 7, 14, _q("AnalisisLiquidacion", lambda a: a.role("Analista") & a.NOT_CONC & a.NOT_PN)),
    Rule("A11", 11, 15, _q("AutorizacionCarta", lambda a: a.MED)),
    Rule("A12", 13, 16, _q("AutorizacionCarta", lambda a: a.JUR & a.NOT_PN)),
    Rule("A13", 26, 26, _q("AutorizacionCarta", lambda a: a.JUR & a.PN)),
    Rule("A14", 2, 17, _q("RealizaAuditoria", lambda a: a.role("Auditor Administrativo") & a.NOT_CONC)),
    Rule("A15", 24, 24, _q("AutorizacionCarta", lambda a: a.role("Coordinador") & eq("objection", "OB74")
                           & a.NOT_PN), days=None),
    Rule("A16", 25, 25, _q("AutorizacionCarta", lambda a: a.role("Coordinador") & eq("objection", "OB74")
                           & a.PN), days=None),
    Rule("A17", 27, 27, _q("AutorizacionCarta", lambda a: a.ADM)),
    Rule("A18", 28, 28, _q("PreRevision", lambda a: a.role("AudExterna") & a.NOT_PN), on_empty="close"),
    Rule("A19", 29, 29, _q("PreRevision", lambda a: a.role("AudExterna") & a.PN), on_empty="close"),
    Rule("A20", 32, 32, _q("RealizaAuditoriaExterna", lambda a: F.lit(True))),
    Rule("A21", 33, 33, _q("RealizarAjuste", lambda a: F.lit(True))),
    Rule("A22", 35, 35, _q("Revision", lambda a: a.role("AudExterna")), on_empty="close"),
    Rule("A23", 36, 36, _q("SupervisorCrearReclamante",
                           lambda a: a.role("SupervisorCrearReclamante") & ~a.LEGAL)),
]

SOAT_PRODUCT = Product("SOAT-SE", "conciliacionSE", tuple(_S))
APE_PRODUCT = Product("VIDA-APE", "conciliacionAPE", tuple(_A))
PRODUCT_RULES = {p.name: p for p in (SOAT_PRODUCT, APE_PRODUCT)}

ENTRY_COLUMNS = [*KEY_COLUMNS, "entered_at", "queue_id", "state", "rule_id"]


def classify(rows: DataFrame, product: Product, as_of: dt.datetime | Column, mode: str = "open",
             rules: tuple[Rule, ...] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """``(K, entered_at, queue_id, state, rule_id)`` for each row and matching rule.

    ``mode="open"`` applies each rule's condition and lookback; ``mode="keep"``
    applies the keep condition without lookback.  Rows outside the product's
    valid entry window and rows with unreadable keys produce nothing.

    ``rows`` of several captures carry their run time in the column ``as_of``; the columns ``by``
    are then returned as well, so that each match tells its capture.
    """
    atoms = product.atoms()
    chosen = rules if rules is not None else product.rules
    matches = []
    for r in chosen:
        cond = r.open_condition(atoms, as_of) if mode == "open" else r.keep_condition(atoms)
        matches.append(F.when(cond, F.struct(F.lit(r.rule_id).alias("rule_id"),
                                              F.lit(r.queue_id).alias("queue_id"),
                                              F.lit(r.state).alias("state"))))
    scoped = rows.filter((F.col("product") == product.name) & in_entry_window("entered_at", as_of))
    hits = valid_rows(scoped).select(
        *by, *KEY_COLUMNS, "entered_at",
        F.explode(F.filter(F.array(*matches), lambda m: m.isNotNull())).alias("m"))
    return hits.select(*by, *KEY_COLUMNS, "entered_at", "m.queue_id", "m.state", "m.rule_id")
