"""Audit log and load metrics.

The audit log is append-only: one row per model per load with the model name,
``Full`` or ``Incremental``, the table's row count after its write, and the
time. Ids continue from the stored maximum. Stored rows are never rewritten.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.sources.feeds import AUDIT_LOG_SCHEMA
from starmart.sources.store import TableStore

AUDIT_LOG = "audit_log"
AUDIT_COLUMNS = tuple(f.name for f in AUDIT_LOG_SCHEMA.fields)
# Stored rows also carry the key of the load run that wrote them, so a load
# that is run again can tell which of its models are already done.
STORED_SCHEMA = StructType(AUDIT_LOG_SCHEMA.fields + [StructField("run_key", StringType())])


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


class AuditLog:
    """Appends audit rows to ``audit_log`` in a table store (single writer)."""

    def __init__(self, store: TableStore, name: str = AUDIT_LOG):
        self.store = store
        self.name = name
        self._next_id: int | None = None
        self._exists = False

    def read(self) -> DataFrame:
        """The log's rows (id, model_name, load_type, row_count, load_time)."""
        return self.read_stored().select(*AUDIT_COLUMNS)

    def read_stored(self) -> DataFrame:
        return self.store.read_log(self.name, STORED_SCHEMA)

    def ensure(self) -> None:
        """Create the log (empty) if it does not exist yet."""
        if self._exists:
            return
        if self.store.read_log(self.name) is None:
            empty = self.store.spark.createDataFrame([], STORED_SCHEMA)
            self.store.append(self.name, empty)
        self._exists = True

    def adopt(self, rows: DataFrame) -> None:
        """Append rows of an existing audit log (their ids are kept)."""
        stored = rows.select(*AUDIT_COLUMNS, F.lit(None).cast("string").alias("run_key"))
        self.store.append(self.name, stored)
        self._exists = True
        self._next_id = None

    def finished(self, run_key: str) -> dict[str, dict]:
        """Rows written by the run ``run_key``, by model name."""
        rows = self.read_stored().where(F.col("run_key") == run_key).collect()
        return {r["model_name"]: r.asDict() for r in rows}

    def next_id(self) -> int:
        if self._next_id is None:
            top = self.read().agg(F.max("id")).first()[0]
            self._next_id = (top or 0) + 1
        return self._next_id

    def record_many(self, entries: list[tuple[str, int]], load_type: str,
                    run_key: str | None = None) -> list[dict]:
        """Append one row per (model_name, row_count), ids in the given order."""
        self.ensure()
        now = utc_now()
        rows = []
        for model_name, row_count in entries:
            rows.append({"id": self.next_id(), "model_name": model_name, "load_type": load_type,
                         "row_count": int(row_count), "load_time": now})
            self._next_id += 1
        df = self.store.spark.createDataFrame([{**r, "run_key": run_key} for r in rows],
                                              STORED_SCHEMA)
        self.store.append(self.name, df)
        return rows

    def record(self, model_name: str, load_type: str, row_count: int,
               load_time: datetime | None = None, run_key: str | None = None) -> dict:
        """Append one row and return it (without the run key)."""
        self.ensure()
        row = {"id": self.next_id(), "model_name": model_name, "load_type": load_type,
               "row_count": int(row_count), "load_time": load_time or utc_now()}
        df = self.store.spark.createDataFrame([{**row, "run_key": run_key}], STORED_SCHEMA)
        self.store.append(self.name, df)
        self._next_id += 1
        return row


def metrics_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Load metrics (model_name, load_type, row_count) as a DataFrame."""
    return spark.createDataFrame(
        [(r["model_name"], r["load_type"], int(r["row_count"])) for r in rows],
        "model_name string, load_type string, row_count bigint")
