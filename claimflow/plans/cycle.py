"""The daily reconciliation pass over one capture, for one product.

Order of steps (each works on the output of the previous one):

1. register unseen capture keys;
2. open entries for every rule match and 3. close entries whose key left its
   rule (looking at the rows that were latest before the run and the rows just
   opened);
4. park keys whose latest entry is closed in "no queue";
5. move reserve-paid accounts to judicial reserve;
6. mark registered keys missing from the capture as orphans;
7. sync registry states with the latest queue;
8. derive status for every due key and append changed status rows;
9. advance last-document dates from the capture;
10. retire settled accounts in no queue;
11. publish the current-state table.

The tables are rewritten several times in one pass, so the plan is cut with
reliable checkpoints (in the session's shared checkpoint folder) after the
queue history and the status history are rebuilt.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.keys import is_nf
from claimflow.operators import captures, history, status
from claimflow.operators.publish import current_view
from claimflow.operators.relational import latest_per_key
from claimflow.operators.replay import replay_captures
from claimflow.operators.rules import NF_LETTER_RULE, PRODUCT_RULES
from claimflow.operators.status import account_status
from claimflow.plans.defaults import ACTOR_ID, APE, AS_OF, SOAT
from claimflow.plans.letters import waiting_letters
from claimflow.plans.status import derive_status
from claimflow.session import shared_checkpoint_dir
from claimflow.sources.tables import Tables
from claimflow.sources.versions import output_folder

#: How long after a capture its pass runs.
RUN_DELAY = dt.timedelta(minutes=30)


@dataclass
class TrackedState:
    """The tracked tables of one product."""

    registry: DataFrame
    queue_history: DataFrame
    status_history: DataFrame

    def of_product(self, product: str) -> "TrackedState":
        return TrackedState(history.of_product(self.registry, product),
                            history.of_product(self.queue_history, product),
                            history.of_product(self.status_history, product))


@dataclass
class Sources:
    """Read-only inputs of a pass."""

    accounts: DataFrame
    analyses: DataFrame
    payments: DataFrame
    nf_accounts: DataFrame | None
    status_codes: DataFrame
    # Rule S22 entries found in the NF letter workflow
    # (:func:`claimflow.operators.letters.nf_queue_entries`); SOAT only.
    letter_entries: DataFrame | None = None
    # Status feed of all accounts per product, if derived beforehand.
    status_feeds: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_tables(cls, t: Tables) -> "Sources":
        return cls(t.claim_accounts, t.account_analyses, t.disbursements, t.nf_accounts,
                   t.status_codes)

    def with_status_feeds(self, spark: SparkSession, products=(SOAT, APE)) -> "Sources":
        """These sources with every product's status feed derived once, for many passes over them."""
        shared_checkpoint_dir(spark)
        feeds = {p: account_status(self.accounts, self.analyses, self.payments,
                                   self.nf_accounts if p == SOAT else None, p == SOAT).checkpoint()
                 for p in products}
        return replace(self, status_feeds=feeds)


def _cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared checkpoint folder and drop its lineage.

    The frame is persisted first so the checkpoint write reads the computed
    rows instead of computing them a second time.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def run_cycle(spark: SparkSession, rows: DataFrame, state: TrackedState, sources: Sources,
              product: str, as_of: dt.datetime,
              actor_id: int = ACTOR_ID) -> tuple[TrackedState, DataFrame]:
    """One reconciliation pass of ``product`` over the capture ``rows``.

    Returns the next tracked state of the product and the published view.
    """
    shared_checkpoint_dir(spark)
    rules = PRODUCT_RULES[product]
    apes = product == APE
    st = state.of_product(product)
    # Keys are parsed once here; every step below reuses the parsed columns.
    rows = captures.parse_capture_keys(rows.filter(F.col("product") == product)).persist(
        StorageLevel.MEMORY_AND_DISK)

    registry, _rejects = history.register_accounts(st.registry, rows, product, actor_id, as_of)
    registry = registry.persist(StorageLevel.MEMORY_AND_DISK)

    # Queue history: open and close against the whole history, then one window
    # finds each key's latest row.  Park, reserve and orphan rows are numbered
    # after that latest row, so every later "latest" is the previous latest rows
    # plus the rows just added: later steps never re-sort the whole history.
    letters = sources.letter_entries if product == SOAT else None
    opened = history.open_entries(st.queue_history, rows, rules, as_of,
                                  extra_entries=letters).persist(StorageLevel.MEMORY_AND_DISK)
    closed = history.close_departed(
        st.queue_history, rows, rules, as_of, opened=opened, extra_keep=letters,
        extra_rules=(NF_LETTER_RULE,) if letters is not None else ())
    qh = _cut(history.apply_queue_updates(st.queue_history.unionByName(opened), closed))
    opened.unpersist()
    base = _cut(history.latest_queue_rows(qh))
    parked = history.park_closed(base, product, as_of)
    reserved = history.move_to_reserve(
        registry, history.latest_queue_rows(base.unionByName(parked)), sources.accounts, rows,
        product, as_of, by_person_type=apes)
    added = parked.unionByName(reserved)
    orphans = history.mark_orphans(registry, qh.unionByName(added), rows, product, as_of,
                                   any_history_blocks=not apes)
    added = _cut(added.unionByName(orphans))
    qh = qh.unionByName(added)
    latest = _cut(history.latest_queue_rows(base.unionByName(added)))

    registry = history.sync_registry_state(registry, latest, product)

    # Status history: derive and append changes, then advance last-document dates.
    derived = derive_status(registry, st.status_history, sources.accounts, sources.analyses,
                            sources.payments, sources.nf_accounts if not apes else None, product,
                            sources.status_feeds.get(product))
    appended = status.load_status(st.status_history, derived, sources.status_codes, product,
                                  as_of, per_analysis=True)
    sh = (st.status_history.select(*status.STATUS_HISTORY_COLUMNS)
          .unionByName(appended.select(*status.STATUS_HISTORY_COLUMNS)))
    moved = history.advance_last_document(sh, rows, product, as_of)
    sh = _cut(history.apply_document_updates(sh, moved))
    sh_latest = _cut(latest_per_key(sh, history.PK))

    new_registry = _cut(history.retire_settled(registry, latest, sh_latest, product))
    registry.unpersist()
    rows.unpersist()
    view = current_view(new_registry, latest, sh_latest, sources.status_codes, product)
    return TrackedState(new_registry, qh, sh), view


def queue_cycle(spark: SparkSession, root: str, product: str, *,
                snapshot_id: int | None = None, as_of: dt.datetime = AS_OF,
                out: str | None = None) -> DataFrame:
    """One pass over the latest capture of the extract folder; returns the published view.

    The product's next registry, histories and view are written under ``out``.
    """
    t = Tables(spark, root)
    rows = captures.capture(t.work_queue, snapshot_id)
    state = TrackedState(t.tracked_accounts, t.queue_history, t.status_history)
    sources = replace(Sources.from_tables(t), letter_entries=waiting_letters(t, as_of))
    store = StateStore(spark, output_folder(spark, "queue_cycle", root, out))
    store.save(*run_cycle(spark, rows, state, sources, product, as_of))
    return store.view()


def capture_runs(work_queue: DataFrame, delay: dt.timedelta = RUN_DELAY) -> list[tuple[int, dt.datetime]]:
    """Every capture's id, in order, with the time its pass runs: ``delay`` after it was taken."""
    taken = work_queue.groupBy("snapshot_id").agg(F.max("captured_at").alias("at")).orderBy("snapshot_id")
    return [(row["snapshot_id"], row["at"] + delay) for row in taken.collect()]


def capture_replay_history(spark: SparkSession, root: str) -> DataFrame:
    """The queue history of both products after a daily pass over each capture of the extract, in order."""
    t = Tables(spark, root)
    runs = capture_runs(t.work_queue)
    sources = replace(Sources.from_tables(t), letter_entries=waiting_letters(t, runs[-1][1]) if runs else None)
    state, _ = replay_products(spark, t.work_queue, runs, TrackedState(t.tracked_accounts, t.queue_history, t.status_history), sources)
    return state.queue_history.select(*history.HISTORY_COLUMNS)


def queue_cycle_soat(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Daily SOAT pass; returns the current-state table it publishes."""
    return queue_cycle(spark, root, SOAT, **kw)


def queue_cycle_ape(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Daily APE pass; returns the current-state table it publishes."""
    return queue_cycle(spark, root, APE, **kw)


class StateStore:
    """The tracked tables and the published view of all products, in versions under one base folder.

    A version is published by one record that names the folders of all its tables and the captures
    applied in it.  A job that dies before it writes that record leaves the previous version
    whole, whichever tables it had written.
    """

    TABLES = ("registry", "queue_history", "status_history")
    RECORD = ("version long, registry string, queue_history string, status_history string, current_view string, "
              "captures array<struct<snapshot_id long, as_of string>>")

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def records(self) -> list[Row]:
        """All published records, the latest first: one for each pass or batch of captures."""
        try:
            published = self.spark.read.schema(self.RECORD).json(f"{self.base}/published")
        except AnalysisException:
            return []
        return published.orderBy(F.col("version").desc()).collect()

    def load(self, record: Row | None = None) -> TrackedState:
        """The tables of a record, by default of the latest."""
        record = record or self.records()[0]
        return TrackedState(*(self.spark.read.parquet(record[name]) for name in self.TABLES))

    def view(self) -> DataFrame:
        """The latest published view."""
        return self.spark.read.parquet(self.records()[0]["current_view"])

    def save(self, state: TrackedState, view: DataFrame, runs: Iterable[tuple[int, dt.datetime]] = ()) -> None:
        """Write every table, all at once, and then publish them together.  ``runs`` are all captures applied in them."""
        version = max((record["version"] for record in self.records()), default=0) + 1
        attempt = f"{self.base}/v={version:06d}-{uuid.uuid4().hex[:12]}"
        frames = {name: getattr(state, name) for name in self.TABLES} | {"current_view": view}
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            list(pool.map(lambda item: item[1].write.parquet(f"{attempt}/{item[0]}"), frames.items()))
        record = (version, *(f"{attempt}/{name}" for name in frames), [(i, at.isoformat()) for i, at in runs])
        self.spark.createDataFrame([record], self.RECORD).coalesce(1).write.mode("append").json(f"{self.base}/published")


def replay_products(spark: SparkSession, work_queue: DataFrame, runs: list[tuple[int, dt.datetime]], state: TrackedState,
           sources: Sources, products=(SOAT, APE), actor_id: int = ACTOR_ID) -> tuple[TrackedState, DataFrame]:
    """The state after a pass over each of the captures ``runs`` (id and run time), in that order, and its view.

    The result is that of :func:`run_products` on one capture after the other, at the cost of about one pass.
    """
    shared_checkpoint_dir(spark)
    times = spark.createDataFrame([(i, at.isoformat(sep=" ")) for i, at in runs], "snapshot_id long, at string").select(
        "snapshot_id", F.col("at").cast("timestamp_ntz").alias("as_of"))
    waiting = work_queue.filter(F.col("snapshot_id").isin([i for i, _ in runs])).join(F.broadcast(times), "snapshot_id")

    def one(product: str) -> tuple[TrackedState, DataFrame]:
        soat = product == SOAT
        own = state.of_product(product)
        rows = captures.parse_capture_keys(waiting.filter(F.col("product") == product)).persist(StorageLevel.MEMORY_AND_DISK)
        nf_accounts = sources.nf_accounts if soat else None
        feed = account_status(sources.accounts, sources.analyses, sources.payments, nf_accounts, soat).filter(~is_nf())
        if nf_accounts is not None:
            feed = feed.unionByName(status.account_status_nf(nf_accounts))
        registry, queues, statuses = replay_captures(
            rows, runs, own.registry, own.queue_history, own.status_history, sources.accounts,
            status.resolve_status_ids(feed, sources.status_codes), sources.letter_entries if soat else None,
            PRODUCT_RULES[product], actor_id, by_person_type=not soat, cut=_cut)
        rows.unpersist()
        return (TrackedState(registry, queues, statuses),
                current_view(registry, queues, statuses, sources.status_codes, product))

    with ThreadPoolExecutor(max_workers=len(products)) as pool:
        results = list(pool.map(one, products))
    return _with_products(state, results, products)


def run_products(spark: SparkSession, rows: DataFrame, state: TrackedState, sources: Sources,
                 as_of: dt.datetime, products=(SOAT, APE)) -> tuple[TrackedState, DataFrame]:
    """Run the pass for each product and recombine their tables and views.

    Products share no rows, so their passes are submitted concurrently from
    separate threads and Spark interleaves their stages.
    """
    with ThreadPoolExecutor(max_workers=len(products)) as pool:
        results = list(pool.map(
            lambda p: run_cycle(spark, rows, state, sources, p, as_of), products))
    return _with_products(state, results, products)


def _with_products(state: TrackedState, results: list[tuple[TrackedState, DataFrame]],
                   products: tuple[str, ...]) -> tuple[TrackedState, DataFrame]:
    """``state`` with the rows of ``products`` replaced by their new tables, and the new views together."""
    registry = state.registry.filter(~F.col("product").isin(*products)).select(
        *history.REGISTRY_COLUMNS)
    qh = state.queue_history.filter(~F.col("product").isin(*products)).select(
        *history.HISTORY_COLUMNS)
    sh = state.status_history.filter(~F.col("product").isin(*products)).select(
        *status.STATUS_HISTORY_COLUMNS)
    view = None
    for nxt, v in results:
        registry = registry.unionByName(nxt.registry.select(*history.REGISTRY_COLUMNS))
        qh = qh.unionByName(nxt.queue_history.select(*history.HISTORY_COLUMNS))
        sh = sh.unionByName(nxt.status_history.select(*status.STATUS_HISTORY_COLUMNS))
        view = v if view is None else view.unionByName(v)
    return TrackedState(registry, qh, sh), view
