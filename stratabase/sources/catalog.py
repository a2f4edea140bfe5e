"""Layer namespaces, table writes, publishing and the run log.

A warehouse is a folder. Every load run writes its tables into folders of its
own, ``<root>/tables/<layer>/<table>/run_id=<run_id>``, so a failure part-way
never touches what readers see. Only after every table of a refresh is written
is the run appended to the list of published runs (``<root>/published``), in a
single file. The catalog views ``<layer>.<table>`` look up the newest run in
that list each time they are read, so all of them switch in that one step.
Readers see either the previous refresh or the new one in full; rerunning
writes fresh folders, so nothing is duplicated. Failed runs leave their
unpublished folders behind for inspection.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratabase.schemas import RUN_LOG_DDL, struct

LAYERS = ("bronze", "silver", "gold")


def create_layers(spark: SparkSession, root: str, layers: Iterable[str] = LAYERS) -> None:
    """Create one catalog namespace per layer, located under the warehouse root."""
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root.rstrip('/')}/{layer}'")


def _drop(spark: SparkSession, name: str) -> None:
    """Drop the table or view of that name, if there is one. Files stay where they are."""
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {name}")


def define_table(spark: SparkSession, name: str, ddl: str, path: str) -> None:
    """Declare ``name`` with a fixed schema over the files at ``path``, in place of any older definition."""
    _drop(spark, name)
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{path}'")


def audit_column(df: DataFrame, loaded_at: dt.datetime, name: str = "dwh_create_date") -> DataFrame:
    """Stamp every row with the run's single load timestamp."""
    return df.withColumn(name, F.lit(loaded_at.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz"))


def write_counted(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> int:
    """Overwrite ``path`` with ``df`` and return the rows written, counted during the write."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "zstd")
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return int(obs.get["rows"])


def full_refresh(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` with ``df`` in full, so a rerun never duplicates rows.

    Paths come from ``Warehouse.table_path``: each run has its own folder, so
    replacing a table never touches the copy that readers currently see.
    """
    return write_counted(df, path)


def now() -> dt.datetime:
    """Wall-clock time with microsecond precision, read once per use."""
    return dt.datetime.now().replace(tzinfo=None)


def read_journal(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A table to which finished work is appended; it is empty before anything was."""
    try:
        return spark.read.schema(struct(ddl)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], struct(ddl))


PUBLISHED_DDL = "run_id STRING, published_at TIMESTAMP_NTZ"


@dataclass
class Warehouse:
    """Folder layout and run bookkeeping of one warehouse."""

    spark: SparkSession
    root: str
    run_id: str = field(default_factory=lambda: "run-" + dt.datetime.now().strftime("%Y%m%dT%H%M%S")
                        + "-" + uuid.uuid4().hex[:8])
    log_rows: list[dict] = field(default_factory=list)
    _unwritten: list[dict] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")

    def table_path(self, layer: str, table: str, run_id: str | None = None) -> str:
        return f"{self.root}/tables/{layer}/{table}/run_id={run_id or self.run_id}"

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/run_log"

    @property
    def published_path(self) -> str:
        return f"{self.root}/published"

    def step(self, layer: str, table: str, work: Callable[[], tuple[int | None, int]]) -> int:
        """Run one table step, time it and record its run-log row; re-raise a failure.

        ``work`` returns (rows_read, rows_written). Rows of successful steps are
        appended to the run log by ``flush_log`` (the load jobs call it once per
        layer); a failed step is written at once, together with any rows
        still pending, before the error is re-raised.
        """
        started = now()
        t0 = time.monotonic()
        try:
            rows_read, rows_written = work()
        except Exception as exc:
            self._log(layer, table, None, None, started, t0, "failed", str(exc))
            self.flush_log()
            raise
        self._log(layer, table, rows_read, rows_written, started, t0, "ok", None)
        return rows_written

    def _log(self, layer, table, rows_read, rows_written, started, t0, status, error) -> None:
        ended = started + dt.timedelta(seconds=time.monotonic() - t0)
        row = {"run_id": self.run_id, "layer": layer, "table_name": table,
               "rows_read": rows_read, "rows_written": rows_written,
               "started_at": started, "ended_at": ended,
               "duration_seconds": int((ended - started).total_seconds()),
               "status": status, "error_message": error}
        self.log_rows.append(row)
        self._unwritten.append(row)

    def flush_log(self) -> None:
        """Append the pending run-log rows to the persistent run log in one write."""
        if not self._unwritten:
            return
        rows, self._unwritten = self._unwritten, []
        (self.spark.createDataFrame(rows, struct(RUN_LOG_DDL))
         .coalesce(1).write.mode("append").parquet(self.run_log_path))

    def run_log(self, run_id: str | None = None) -> DataFrame:
        """The persistent run log, optionally for one run."""
        self.flush_log()
        log = self.spark.read.schema(struct(RUN_LOG_DDL)).parquet(self.run_log_path)
        return log if run_id is None else log.where(F.col("run_id") == run_id)

    def define(self, layer: str, declared: Mapping[str, str]) -> None:
        """Declare this run's tables of a layer under their names, replacing what older loads declared."""
        create_layers(self.spark, self.root, [layer])
        for name, ddl in declared.items():
            define_table(self.spark, f"{layer}.{name}", ddl, self.table_path(layer, name))

    def publish(self, tables: Mapping[str, Iterable[str]]) -> None:
        """Make this run the one that all catalog views show, in a single step."""
        row = [(self.run_id, now())]
        (self.spark.createDataFrame(row, struct(PUBLISHED_DDL))
         .coalesce(1).write.mode("append").parquet(self.published_path))
        self.attach(tables)

    def attach(self, tables: Mapping[str, Iterable[str]]) -> None:
        """Create the views ``<layer>.<table>``, which follow the list of published runs.

        A view's text is the same after every run, so a session needs this only
        once. A query over several views that must not see a switch in between
        takes its tables from ``published`` instead.
        """
        create_layers(self.spark, self.root, tables.keys())
        newest = f"SELECT max_by(run_id, struct(published_at, run_id)) FROM parquet.`{self.published_path}`"
        for layer, names in tables.items():
            for name in names:
                columns = ", ".join(f"`{c}`" for c in self.read(layer, name).columns)
                if self.spark.catalog.tableExists(f"{layer}.{name}"):
                    if self.spark.catalog.getTable(f"{layer}.{name}").tableType != "VIEW":
                        _drop(self.spark, f"{layer}.{name}")
                self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT {columns} FROM "
                               f"parquet.`{self.root}/tables/{layer}/{name}` WHERE run_id = ({newest})")

    def published(self, tables: Mapping[str, Iterable[str]]) -> dict[str, DataFrame]:
        """The named tables as the newest published run left them, all of the same run; empty before the first."""
        run_id = self.latest_published()
        return {} if run_id is None else {
            f"{layer}.{name}": self.read(layer, name, run_id) for layer, names in tables.items() for name in names}

    def latest_published(self) -> str | None:
        """Run id of the most recently published refresh, if any."""
        runs = read_journal(self.spark, self.published_path, PUBLISHED_DDL)
        last = runs.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).first()
        return None if last is None else last["run_id"]

    def superseded_runs(self) -> list[str]:
        """Run ids of all logged runs but the newest published one.

        Their tables are no longer shown but still exist, with everything that later runs left out.
        """
        latest = self.latest_published()
        return sorted(r.run_id for r in self.run_log().select("run_id").distinct().collect() if r.run_id != latest)

    def read(self, layer: str, table: str, run_id: str | None = None) -> DataFrame:
        return self.spark.read.parquet(self.table_path(layer, table, run_id))
