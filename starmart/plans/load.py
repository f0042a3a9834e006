"""The loan mart load: raw feeds to staging, seven dimensions and two facts.

``LoanMart.load`` runs one load against a warehouse folder (a ``TableStore``):

1. store the raw feed snapshots (replacing the previous ones);
2. conform both feeds, store unparseable rows in a quarantine table;
3. stage: a full rebuild, or the watermark batch upserted by loan id;
4. build or type-2 merge the seven dimensions;
5. rebuild or upsert ``fact_base`` and ``fact_loan`` (each with its own watermark);
6. run the 23 data tests and store the report (failures do not roll back);
7. append one audit row per mart model with its row count after the write.

A load is full when the warehouse has no staging table or the caller asks for
it. A table the load leaves unchanged (no newer feed rows, no member to close
or open, an empty fact increment) keeps its current version instead of being
rewritten. Every table is replaced atomically, so a load stopped at any point leaves
each table at its old or new complete version. Finished steps are recorded in
the audit log (and, for staging, a small journal) keyed by the run time; running the same load again resumes after the
last finished step instead of redoing (and re-auditing) it.
"""

from __future__ import annotations

import threading
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parsing import ntz
from starmart.operators import conform as conform_ops
from starmart.operators.audit import AuditLog, metrics_frame, utc_now
from starmart.operators.incremental import WATERMARK_FLOOR, high_watermark, upsert_stored
from starmart.operators.scd2 import apply_changes
from starmart.plans import loans, monthly
from starmart.plans.quality import mart_checks
from starmart.sources.store import TableStore

RAW_DB = "raw_sqlsrv_loan_data"
RAW_API = "raw_api_loan_data"
CHECK_REPORT = "data_checks"
RAW_ROW_GROUP = 8 * 1024 * 1024
# The feeds' rows that this load parsed to stage or set aside, and those that it stages.
PARSED = "stg_loans_parsed"
BATCH = "stg_loans_batch"
# Members of the six small dimensions.
MEMBERS = "dim_category_members"
# Customers whose surrogate key is not the one of the key formula.
KEY_EXCEPTIONS = "dim_customer_key_exceptions"
JOURNAL = "load_journal"
# Journal entry that holds a run's load type from before its first step.
STARTED = "load"
# Returned by a model build when the load leaves the stored table as it is.
UNCHANGED = None
# Tables whose newest last_updated is recorded when written (their watermarks).
WATERMARKED = ("stg_loans_union", "fact_base", "fact_loan")
FULL = "Full"
INCREMENTAL = "Incremental"

_JOURNAL_SCHEMA = ("run_key string, model_name string, load_type string, row_count bigint, "
                   "finished_at timestamp_ntz")


# Independent models are built by this many concurrent Spark jobs.
MODEL_THREADS = 4


def run_concurrently(tasks, threads: int = MODEL_THREADS) -> list:
    """Run callables as concurrent Spark jobs; results in task order.

    After an error no further task is started, and the error is raised.
    """
    if threads <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = [pool.submit(task) for task in tasks]
        done, _ = wait(futures, return_when=FIRST_EXCEPTION)
        failed = [f for f in done if f.exception()]
        if failed:
            pool.shutdown(wait=True, cancel_futures=True)
            failed[0].result()
        return [f.result() for f in futures]


class LoadInterrupted(RuntimeError):
    """Raised when a load is told to stop after a given step."""


@dataclass
class LoadResult:
    load_type: str
    audit_rows: list[dict] = field(default_factory=list)
    metrics: list[dict] = field(default_factory=list)


class LoanMart:
    """A loan mart stored under one warehouse folder.

    With ``facts_by_month`` both facts are kept in one part per issue month, and a load
    rewrites only the months that it changes. This pays once the facts are much larger
    than a load's batch; every part has files of its own. Use the same setting for all
    loads of a warehouse.
    """

    def __init__(self, spark: SparkSession, warehouse: str, facts_by_month: bool = False):
        self.facts_by_month = facts_by_month
        self.spark = spark
        self.store = TableStore(spark, warehouse)
        self.audit = AuditLog(self.store)
        self._lock = threading.Lock()

    # -- access --------------------------------------------------------------
    def table(self, name: str) -> DataFrame | None:
        return self.store.read(name)

    def dimensions(self) -> dict[str, DataFrame]:
        return {d.table: self.store.read(d.table) for d in loans.DIMENSIONS}

    def audit_log(self) -> DataFrame:
        return self.audit.read()

    def metrics(self, result: LoadResult) -> DataFrame:
        return metrics_frame(self.spark, result.metrics)

    # -- journal -------------------------------------------------------------
    def _finished(self, run_key: str) -> dict[str, dict]:
        """Steps of run ``run_key`` already done: audited models and staging."""
        done = self.audit.finished(run_key)
        log = self.store.read_log(JOURNAL)
        if log is not None:
            for r in log.where(F.col("run_key") == run_key).collect():
                done[r["model_name"]] = r.asDict()
        return done

    def _journal(self, run_key: str, model: str, load_type: str, rows: int) -> None:
        entry = self.spark.createDataFrame(
            [(run_key, model, load_type, int(rows), utc_now())], _JOURNAL_SCHEMA)
        self.store.append(JOURNAL, entry)

    # -- the load ------------------------------------------------------------
    def _load_type(self, finished: dict, full_refresh: bool | None) -> str:
        if finished:
            return next(iter(finished.values()))["load_type"]
        if full_refresh or not self.store.exists(loans.STAGING):
            return FULL
        return INCREMENTAL

    def load(self, db_raw: DataFrame, api_raw: DataFrame, run_ts: datetime | str, *,
             full_refresh: bool | None = None, null_safe: bool = True,
             propagate_deletes: bool = True, stop_after: str | None = None) -> LoadResult:
        """One whole load: staging, dimensions, facts, checks and audit."""
        run_ts = loans.run_time(run_ts)
        run_key = run_ts.isoformat(sep=" ")
        # A full refresh redoes every step, also those this run time has finished.
        finished = {} if full_refresh else self._finished(run_key)
        result = LoadResult(self._load_type(finished, full_refresh))
        if not finished:
            self._journal(run_key, STARTED, result.load_type, 0)
        self.stage(db_raw, api_raw, run_ts, result=result, finished=finished,
                   stop_after=stop_after)
        self.build_marts(run_ts, result=result, finished=finished, null_safe=null_safe,
                         propagate_deletes=propagate_deletes, stop_after=stop_after)
        # Data tests are reported, never rolled back.
        self.store.replace(CHECK_REPORT, self.check_report())
        return result

    def watermark(self, name: str):
        """Newest last_updated of a stored table: recorded at write time, else scanned."""
        recorded = self.store.stats(name)
        if recorded is not None and "max_last_updated" in recorded:
            return recorded["max_last_updated"] or WATERMARK_FLOOR
        return high_watermark(self.store.read(name))

    def _replace(self, name: str, df: DataFrame, stats: dict | None = None) -> int:
        if self.facts_by_month and name in (loans.FACT_BASE, loans.FACT_LOAN):
            return monthly.write_by_month(self.store, name, df, stats)
        return self.store.replace(name, df, stats)

    def _monthly_upsert(self, name: str, staged: DataFrame, mark: datetime, propagate_deletes: bool, rows_of):
        """A write of the months that the increment changes, given the table's statistics."""
        def write(stats: dict) -> int:
            self.store.replace(f"{name}_batch", loans.fact_batch(staged, mark, propagate_deletes))
            batch = self.store.read(f"{name}_batch")
            # Rows in other months may be newer than those written.
            stats = {key: F.greatest(newest, ntz(mark)) for key, newest in stats.items()}
            return monthly.upsert_by_month(self.store, name, batch, rows_of(loans.fact_base_rows(batch)), stats)
        return write

    def _step(self, result: LoadResult, finished: dict, run_key: str, model: str, build,
              pending: list | None, stop_after: str | None, applied: datetime | None = None) -> None:
        """Build and store one model; ``applied`` is the newest staged row it takes account of."""
        if model in finished:
            with self._lock:
                result.metrics.append({"model_name": model, "load_type": result.load_type,
                                       "row_count": finished[model]["row_count"]})
            return
        built = build()
        if built is UNCHANGED:
            # Nothing to apply: the current version stays, and is what the
            # load reports and audits.
            rows = self.store.row_count(model)
        else:
            stats = loans.watermark_stats(applied) if model in WATERMARKED else None
            rows = built(stats) if callable(built) else self._replace(model, built, stats)
        with self._lock:
            if pending is not None:
                pending.append((model, rows))
            result.metrics.append({"model_name": model, "load_type": result.load_type,
                                   "row_count": rows})
        if pending is None:
            self._journal(run_key, model, result.load_type, rows)
        if stop_after == model:
            raise LoadInterrupted(f"stopped after {model}")

    def parsed_feeds(self) -> DataFrame:
        """All rows of the feeds as last extracted, in the staged layout with their parse errors."""
        return loans.conform_feeds(self.store.read(RAW_DB), self.store.read(RAW_API))

    def stage(self, db_raw: DataFrame, api_raw: DataFrame, run_ts: datetime | str, *,
              full_refresh: bool | None = None, result: LoadResult | None = None,
              finished: dict | None = None, stop_after: str | None = None) -> LoadResult:
        """Raw snapshots, quarantine and the staging table (full or incremental).

        The staging row count is recorded (in the journal), not audited.
        """
        run_ts = loans.run_time(run_ts)
        run_key = run_ts.isoformat(sep=" ")
        if finished is None:
            finished = self._finished(run_key)
        if result is None:
            result = LoadResult(self._load_type(finished, full_refresh))
        full = result.load_type == FULL

        def build_staging():
            # In small row groups, an extract in one large file is parsed by many tasks.
            run_concurrently([lambda: self.store.replace(RAW_DB, db_raw, row_group_bytes=RAW_ROW_GROUP),
                              lambda: self.store.replace(RAW_API, api_raw, row_group_bytes=RAW_ROW_GROUP)])
            parsed = self.parsed_feeds()
            mark = None if full else self.watermark(loans.STAGING)
            self.store.replace(PARSED, parsed if full else loans.new_or_rejected(parsed, mark))
            conformed = self.store.read(PARSED)
            self.store.replace(loans.QUARANTINE, conform_ops.rejected_rows(conformed))
            if full:
                return loans.stage_full(conformed)
            if not self.store.replace(BATCH, loans.staging_batch(conformed, mark)):
                return UNCHANGED
            return upsert_stored(self.store.read(loans.STAGING), self.store.read(BATCH), "loan_id")
        self._step(result, finished, run_key, loans.STAGING, build_staging, None, stop_after)
        return result

    def build_marts(self, run_ts: datetime | str, *, full_refresh: bool | None = None,
                    result: LoadResult | None = None, finished: dict | None = None,
                    null_safe: bool = True, propagate_deletes: bool = True,
                    stop_after: str | None = None) -> LoadResult:
        """The seven dimensions and two facts from the stored staging table, audited."""
        run_ts = loans.run_time(run_ts)
        run_key = run_ts.isoformat(sep=" ")
        if finished is None:
            finished = self._finished(run_key)
        if result is None:
            result = LoadResult(FULL if full_refresh else self._load_type(finished, None))
        load_type = result.load_type
        full = load_type == FULL
        staged = self.store.read(loans.STAGING)
        pending: list[tuple[str, int]] = []

        def flush() -> None:
            # Audit rows of a phase go out in one append, in write order. A
            # model written but not yet audited is simply rebuilt on a rerun.
            if pending:
                result.audit_rows.extend(self.audit.record_many(pending, load_type, run_key))
                pending.clear()

        # Deleted rows that a fact has taken account of are not applied again; a fact
        # that ignores them keeps the mark of its own rows.
        applied = self.watermark(loans.STAGING) if full or propagate_deletes else None

        def step(model, build):
            self._step(result, finished, run_key, model, build, pending, stop_after, applied)

        # One pass over staging finds the members of all six small dimensions.
        if any(d.table not in finished for d in loans.INSERT_ONLY_DIMENSIONS):
            self.store.replace(MEMBERS, loans.category_members(staged))

        def build_dim(dim):
            source = staged if dim is loans.CUSTOMER else loans.members_of(self.store.read(MEMBERS), dim)
            previous = None if full else self.store.read(dim.table)
            if previous is None:
                return loans.build_dimension(source, dim, run_ts)
            # What closes and opens is stored first; the new version follows from it.
            changes = f"{dim.table}_changes"
            if not self.store.replace(changes, loans.dimension_changes(previous, source, dim, run_ts, null_safe)):
                return UNCHANGED
            return apply_changes(previous.select(*dim.columns), self.store.read(changes), run_ts)

        def unchanged_fact(name: str) -> tuple[bool, object]:
            mark = self.watermark(name)
            return loans.fact_batch(staged, mark, propagate_deletes).isEmpty(), mark

        def build_fact_base():
            previous = None if full else self.store.read(loans.FACT_BASE)
            if previous is None:
                return loans.build_fact_base(staged)
            empty, mark = unchanged_fact(loans.FACT_BASE)
            if empty:
                return UNCHANGED
            if self.facts_by_month:
                return self._monthly_upsert(loans.FACT_BASE, staged, mark, propagate_deletes, lambda rows: rows)
            return loans.incremental_fact_base(previous, staged, propagate_deletes, mark)

        # The dimensions and fact_base depend only on staging: built concurrently, unless
        # the load may stop before the facts.
        tasks = [lambda dim=dim: step(dim.table, lambda: build_dim(dim)) for dim in loans.DIMENSIONS]
        base = [lambda: step(loans.FACT_BASE, build_fact_base)]
        try:
            for phase in ([tasks, base] if stop_after else [tasks + base]):
                run_concurrently(phase)
        finally:
            flush()

        def build_fact_loan():
            dims = self.dimensions()
            previous = None if full else self.store.read(loans.FACT_LOAN)
            if previous is None:
                base = self.store.read(loans.FACT_BASE)
                return loans.build_fact_loan(base, dims, self.customer_exceptions(base, dims))
            empty, mark = unchanged_fact(loans.FACT_LOAN)
            if empty:
                return UNCHANGED
            if self.facts_by_month:
                return self._monthly_upsert(loans.FACT_LOAN, staged, mark, propagate_deletes,
                                            lambda rows: self.keyed_facts(rows, dims))
            batch = loans.fact_batch(staged, mark, propagate_deletes)
            return loans.incremental_fact_loan(previous, staged, dims, propagate_deletes, mark,
                                               self.customer_exceptions(loans.live(batch), dims))
        step(loans.FACT_LOAN, build_fact_loan)
        flush()
        return result

    def customer_exceptions(self, facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
        """Members of the facts with a customer key of their own, stored so that joins know how few they are."""
        self.store.replace(KEY_EXCEPTIONS, loans.customer_exceptions(facts, dims))
        return self.store.read(KEY_EXCEPTIONS)

    def keyed_facts(self, base: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
        """The loan fact's rows for rows of the base fact."""
        return loans.with_surrogate_keys(base, dims, self.customer_exceptions(base, dims))

    def add_members(self, staged: DataFrame, run_ts) -> list[tuple[str, int]]:
        """Open versions for members of live staged rows that have no current one; the
        dimensions written, with their row counts. Known members stay as they are."""
        def add(dim: loans.Dimension) -> list[tuple[str, int]]:
            stored = self.store.read(dim.table).select(*dim.columns)
            opened = loans.new_members(stored, staged, dim, run_ts)
            if opened.isEmpty():
                return []
            return [(dim.table, self.store.replace(dim.table, stored.unionByName(opened)))]

        return sum(run_concurrently([lambda d=d: add(d) for d in loans.DIMENSIONS]), [])

    def check_report(self) -> DataFrame:
        return mart_checks(self.dimensions(), self.store.read(loans.FACT_LOAN))

    # -- seeding from existing tables ------------------------------------------
    def adopt(self, staging: DataFrame, dim_customer: DataFrame | None = None,
              audit_log: DataFrame | None = None, run_ts: datetime | str | None = None) -> None:
        """Take over an existing mart: its staging table, customer history and audit log.

        The six other dimensions are rebuilt from the staging table as first
        builds stamped ``run_ts``; both facts are rebuilt as first builds (their
        keys follow each dimension's key rule). Nothing is audited.
        """
        self.store.replace(loans.STAGING, staging, loans.watermark_stats())
        if audit_log is not None:
            self.audit.adopt(audit_log)
        if run_ts is None:
            return
        run_ts = loans.run_time(run_ts)
        staged = self.store.read(loans.STAGING)
        built = {d.table: loans.build_dimension(staged, d, run_ts) for d in loans.DIMENSIONS}
        adopted = dict(built)
        if dim_customer is not None:
            adopted[loans.CUSTOMER.table] = dim_customer.select(*loans.CUSTOMER.columns)
        tasks = [lambda name=name, df=df: self.store.replace(name, df) for name, df in adopted.items()]
        tasks.append(lambda: self._replace(loans.FACT_BASE, loans.build_fact_base(staged),
                                           loans.watermark_stats()))
        run_concurrently(tasks)
        base = self.store.read(loans.FACT_BASE)
        self._replace(loans.FACT_LOAN, loans.build_fact_loan(
            base, built, self.customer_exceptions(base, built)), loans.watermark_stats())
