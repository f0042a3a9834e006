"""A folder of Parquet tables with atomic replacement and append-only logs.

Parquet has neither MERGE nor DELETE, and overwriting a folder that the plan is
reading loses the data. Each replaced table is therefore a series of immutable
version folders::

    <root>/<table>/v00000001/part-*.parquet + _SUCCESS
    <root>/<table>/v00000002/...

A writer always writes a new version; Spark's commit writes ``_SUCCESS`` last,
and readers take the newest version that has it. A reader therefore sees the
old complete table or the new complete one, never a mix, and a failed write
leaves the previous version readable. A job may read its own previous version
while writing the next one.

A table may also be kept in parts (``replace_parts``). Its versions then hold no
rows but a list of parts, each with the folder its rows are in; a new version
writes only the parts that change and names the old folders of all others::

    <root>/<table>/parts-<id>/part=2024-05/part-*.parquet
    <root>/<table>/v00000003/_parts.json + _SUCCESS

Append-only tables (the audit log, the load journal) are a single folder that
each append adds one committed file to.

File listing goes through Hadoop's FileSystem API, so the same code works on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_VERSION = re.compile(r"^v(\d{8})$")
# Surrogate keys are hexadecimal text, which Spark's default codec hardly shrinks.
CODEC = "zstd"


def _jsonable(value):
    if isinstance(value, datetime):
        return {"timestamp": value.isoformat(sep=" ")}
    return value


class TableStore:
    """Versioned Parquet tables under one root folder (one writer at a time)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        root_path = jvm.org.apache.hadoop.fs.Path(self.root)
        self._fs = root_path.getFileSystem(self._conf)

    # -- paths ---------------------------------------------------------------
    def _path(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join((self.root,) + parts))

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        base = self._path(name)
        if not self._fs.exists(base):
            return []
        found = []
        for status in self._fs.listStatus(base):
            match = _VERSION.match(status.getPath().getName())
            if match and status.isDirectory():
                done = self._fs.exists(self._path(name, status.getPath().getName(), "_SUCCESS"))
                found.append((int(match.group(1)), done))
        return sorted(found)

    def current_version(self, name: str) -> int | None:
        done = [v for v, ok in self._versions(name) if ok]
        return done[-1] if done else None

    def version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:08d}"

    def current_path(self, name: str) -> str | None:
        version = self.current_version(name)
        return None if version is None else self.version_path(name, version)

    # -- reading -------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """The newest complete version of a replaced table, or None."""
        if version is None:
            version = self.current_version(name)
            if version is None:
                return None
        parts = self.parts(name, version)
        if parts is None:
            return self.spark.read.parquet(self.version_path(name, version))
        return self._read_parts(name, parts.values())

    def parts(self, name: str, version: int | None = None) -> dict[str, dict] | None:
        """Folder, row count and schema of each part of a table kept in parts, else None."""
        version = self.current_version(name) if version is None else version
        if version is None:
            return None
        path = self._path(name, f"v{version:08d}", "_parts.json")
        return json.loads(self._read_text(path)) if self._fs.exists(path) else None

    def read_parts(self, name: str, keys: set[str]) -> DataFrame:
        """The current rows of some parts; keys that the table lacks have none."""
        parts = self.parts(name)
        schema = self.read(name).schema
        wanted = [p for key, p in parts.items() if key in keys]
        return self._read_parts(name, wanted) if wanted else self.spark.createDataFrame([], schema)

    def _read_parts(self, name: str, parts) -> DataFrame:
        parts = list(parts)
        folders = [f"{self.table_dir(name)}/{p['folder']}" for p in parts if p["folder"]]
        schema = StructType.fromJson(parts[0]["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read_log(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """All committed rows of an append-only table, or None if it is missing."""
        path = self._path(name)
        if not self._fs.exists(path) or not self._fs.exists(self._path(name, "_SUCCESS")):
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.table_dir(name))

    # -- writing -------------------------------------------------------------
    def replace(self, name: str, df: DataFrame, stats: dict[str, Column] | None = None,
                row_group_bytes: int | None = None) -> int:
        """Write ``df`` as the next version of ``name``; return its row count.

        The count (and any ``stats``, aggregate expressions such as the newest
        timestamp) is observed while writing, so the table is not read twice;
        stats are kept in a small file inside the version (see ``stat``). If
        the write fails, the partial version folder this call made is removed
        and the previous version stays current. Each row group of a file is read by
        one task; ``row_group_bytes`` sets their size.
        """
        existing = self._versions(name)
        version = (existing[-1][0] + 1) if existing else 1
        target = self.version_path(name, version)
        observation = Observation(f"rows_{name}_{version}_{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        metrics += [expr.alias(key) for key, expr in (stats or {}).items()]
        observed = df.observe(observation, *metrics)
        try:
            writer = observed.write.mode("errorifexists").option("compression", CODEC)
            if row_group_bytes:
                writer = writer.option("parquet.block.size", row_group_bytes)
            writer.parquet(target)
        except Exception:
            self._fs.delete(self._path(name, f"v{version:08d}"), True)
            raise
        values = observation.get
        recorded = {"rows": int(values["rows"])}
        recorded.update({k: _jsonable(values[k]) for k in (stats or {})})
        try:
            self._write_text(name, version, "_stats.json", json.dumps(recorded))
        except Exception as error:
            # The version is committed; without stats, readers compute instead.
            logging.getLogger(__name__).warning("no stats for %s v%d: %s", name, version, error)
        return int(values["rows"])

    def replace_parts(self, name: str, rows: DataFrame, part: Column, touched: set[str] | None = None,
                      stats: dict[str, Column] | None = None) -> int:
        """Write the next version of a table kept in parts; return its row count.

        ``part`` gives each row's part as text. ``rows`` are all rows of the parts in
        ``touched`` (None: of the whole table); the other parts keep their stored files.
        Readers see the old list of parts or the new one, whole. If the write fails, the
        folder this call made is removed.
        """
        existing = self._versions(name)
        version = (existing[-1][0] + 1) if existing else 1
        kept = {} if touched is None else {k: p for k, p in self.parts(name).items() if k not in touched}
        folder = f"parts-{uuid.uuid4().hex[:12]}"
        observation = Observation(f"parts_{name}_{version}_{uuid.uuid4().hex[:8]}")
        # Rebalanced by part, a small part is one file and a large one is split.
        dealt = rows.withColumn("part", part).hint("rebalance", "part")
        observed = dealt.observe(observation, F.count(F.lit(1)).alias("rows"),
                                 *[expr.alias(key) for key, expr in (stats or {}).items()])
        target = f"{self.table_dir(name)}/{folder}"
        try:
            observed.write.partitionBy("part").mode("errorifexists").option("compression", CODEC).parquet(target)
            values = observation.get
            counts = []
            if values["rows"]:
                stored = self.spark.read.schema(StructType([*rows.schema.fields, StructField("part", StringType())]))
                counts = stored.parquet(target).groupBy("part").count().collect()  # from file footers
        except Exception:
            self._fs.delete(self._path(name, folder), True)
            raise
        schema = rows.schema.jsonValue()
        parts = kept | {r["part"]: {"folder": f"{folder}/part={r['part']}", "rows": r["count"], "schema": schema}
                        for r in counts}
        total = sum(p["rows"] for p in parts.values())
        # A table without rows keeps a part without a folder, for its schema.
        parts = parts or {"": {"folder": None, "rows": 0, "schema": schema}}
        recorded = {"rows": total} | {k: _jsonable(values[k]) for k in (stats or {})}
        self._write_text(name, version, "_parts.json", json.dumps(parts))
        self._write_text(name, version, "_stats.json", json.dumps(recorded))
        self._write_text(name, version, "_SUCCESS", "")
        return total

    def row_count(self, name: str) -> int:
        """Rows of the current version: recorded at write time, else counted."""
        recorded = self.stats(name)
        if recorded is not None and "rows" in recorded:
            return int(recorded["rows"])
        return self.read(name).count()

    def stats(self, name: str) -> dict | None:
        """Statistics recorded when the current version was written, or None.

        Timestamps come back as datetimes. A version written without stats
        gives None; callers then compute what they need from the table.
        """
        version = self.current_version(name)
        if version is None:
            return None
        path = self._path(name, f"v{version:08d}", "_stats.json")
        if not self._fs.exists(path):
            return None
        try:
            recorded = json.loads(self._read_text(path))
        except ValueError:
            return None  # an incomplete stats file: compute instead
        return {k: (datetime.fromisoformat(v["timestamp"])
                    if isinstance(v, dict) and "timestamp" in v else v)
                for k, v in recorded.items()}

    def _write_text(self, name: str, version: int, file_name: str, text: str) -> None:
        stream = self._fs.create(self._path(name, f"v{version:08d}", file_name), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def _read_text(self, path) -> str:
        stream = self._fs.open(path)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            reader.close()

    def append(self, name: str, df: DataFrame) -> int:
        """Append ``df`` to an append-only table as one committed file."""
        observation = Observation(f"append_{name}_{uuid.uuid4().hex[:8]}")
        observed = df.coalesce(1).observe(observation, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("append").parquet(self.table_dir(name))
        return int(observation.get["rows"])
