"""Reporting outputs: the plain-text position report and SQL views."""

import logging
import re
import threading
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.functions.times import utc_day
from spotbook.operators.checkpoints import checkpoint
from spotbook.operators.history import latest_headers, latest_position_values
from spotbook.operators.positions import (
    FX_COLUMNS,
    read_spot_positions,
    join_fx_positions,
)
from spotbook.operators.reports import build_report_lines
from spotbook.sources.tables import (
    BY_NAME,
    FX_POSITIONS,
    HISTORY_TABLES,
    POSITIONS,
    VALUATION_HEADERS,
    TableSource,
)
from spotbook.sources.warehouse import Snapshot, Warehouse

logger = logging.getLogger(__name__)

POSITIONS_VIEW = "v_fx_spot_positions"
LATEST_VALUATIONS_VIEW = "v_fx_spot_latest_valuations"


def write_report(source: TableSource, path: str) -> DataFrame:
    """Write every investor's latest valuation as text to a new folder, and return the lines.

    In filename order, each investor's lines are contiguous and end with the summary. The sort uses
    range partitioning, so a very large portfolio can span several files.
    """
    positions = join_fx_positions(source.read(POSITIONS), source.read(FX_POSITIONS))
    report = checkpoint(build_report_lines(*_read_latest_history(source), positions))
    sorted_report = report.orderBy("investor_id", F.asc_nulls_last("position_id"))
    sorted_report.select(F.concat_ws("\t", "investor_id", "line")).write.text(path)
    return report


def sort_answers(answers: DataFrame) -> DataFrame:
    """Sort answers by investor name, with each investor's total after their positions."""
    return answers.orderBy("investor_name", F.asc_nulls_last("position_id"), "subject")


def write_answers(answers: DataFrame, path: str) -> None:
    """Write answers as text to a new folder, prefixing each line with the investor's name."""
    sort_answers(answers).select(F.concat_ws("\t", "investor_name", "line")).write.text(
        path
    )


def register_positions_view(
    source: TableSource, name: str = POSITIONS_VIEW
) -> DataFrame:
    """Register and return a denormalized temporary view of the spot positions."""
    view = read_spot_positions(source).selectExpr(
        "position_id AS id", "investor_id", "symbol", "position_date", *FX_COLUMNS
    )
    view.createOrReplaceTempView(name)
    return view


def register_latest_valuations_view(
    source: TableSource, name: str = LATEST_VALUATIONS_VIEW
) -> DataFrame:
    """Register and return a temporary view of each spot position's latest valuation."""
    view = latest_position_values(
        *_read_latest_history(source), read_spot_positions(source)
    )
    view.createOrReplaceTempView(name)
    return view


class LiveViews:
    """Keep the position and valuation views up to date in a long-running session.

    Each view is registered once, over an internal view that every query resolves again and that
    is swapped atomically on refresh, so no query sees a partial valuation. Commits through this
    ``Warehouse`` object are visible immediately. Commits from other applications are visible after
    ``refresh``, which runs automatically at the ``check_every`` interval if one is given.
    ``suffix`` is appended to both view names.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        suffix: str = "",
        check_every: timedelta | None = None,
    ):
        self.positions = POSITIONS_VIEW + suffix
        self.valuations = LATEST_VALUATIONS_VIEW + suffix
        self._warehouse, self._shown = warehouse, None
        self._lock = threading.Lock()
        self._closed = threading.Event()
        self.refresh()
        for name in (self.positions, self.valuations):
            warehouse.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM _{name}"
            )
        warehouse.listeners.append(self.refresh)
        if check_every:
            threading.Thread(
                target=self._keep_checking, args=[check_every], daemon=True
            ).start()

    def refresh(self) -> None:
        """Switch the views to the latest snapshot if any of their source tables has changed."""
        with self._lock:
            snapshot = self._warehouse.snapshot()
            tables = (POSITIONS, FX_POSITIONS, *HISTORY_TABLES)
            table_states = [
                (snapshot.is_split(table), snapshot.folders(table)) for table in tables
            ]
            if table_states != self._shown:
                register_latest_valuations_view(snapshot, f"_{self.valuations}")
                register_positions_view(snapshot, f"_{self.positions}")
                self._shown = table_states

    def close(self) -> None:
        """Stop refreshing the views, leaving them at their current version."""
        self._closed.set()
        self._warehouse.listeners.remove(self.refresh)

    def _keep_checking(self, interval: timedelta) -> None:
        while not self._closed.wait(interval.total_seconds()):
            try:
                self.refresh()
            except (Py4JJavaError, PySparkException):
                logger.warning(
                    "The views keep their version until the next check", exc_info=True
                )


def run_sql(snapshot: Snapshot, statement: str) -> DataFrame:
    """Run SQL against a warehouse snapshot, registering the tables and views it references."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    for name in tokens & BY_NAME.keys():
        snapshot.read(BY_NAME[name]).createOrReplaceTempView(name)
    if POSITIONS_VIEW in tokens:
        register_positions_view(snapshot)
    if LATEST_VALUATIONS_VIEW in tokens:
        register_latest_valuations_view(snapshot)
    return snapshot.warehouse.spark.sql(statement)


def _read_latest_history(source: TableSource) -> list[DataFrame]:
    """Read the history tables, pruning a snapshot to days with an investor's latest valuation."""
    if not isinstance(source, Snapshot):
        return [source.read(table) for table in HISTORY_TABLES]
    latest = latest_headers(source.read(VALUATION_HEADERS))
    days = latest.agg(F.collect_set(utc_day("valuation_date"))).first()[0]
    return [source.read(table, days) for table in HISTORY_TABLES]
