"""Position version history (SCD Type 2) for point-in-time queries of the book."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.functions.times import timestamp_literal
from spotbook.operators.requests import POSITION_TERMS
from spotbook.operators.series import with_running_totals


def position_versions(originals: DataFrame, amendments: DataFrame) -> DataFrame:
    """Build version 1 from each position's original terms, plus one per amendment that changes them.

    Amendments are applied in ``valid_from``, ``request_id`` order. They are numbered in blocks and
    self-joined on adjacent sequence numbers, so a frequently amended position is not a hot key.
    """
    terms = F.struct(*POSITION_TERMS).alias("terms")
    initial_versions = originals.select(
        "position_id", "investor_id", terms, F.lit(0).alias("step")
    )
    updates = amendments.select(
        "position_id", "investor_id", terms, "request_id", "valid_from"
    )

    numbered_updates = _number_amendments(updates)
    previous_terms = initial_versions.unionByName(
        numbered_updates.select(*initial_versions.columns)
    )
    previous_terms = previous_terms.selectExpr(
        "position_id", "step + 1 AS step", "terms AS before"
    )
    changes = numbered_updates.join(previous_terms, ["position_id", "step"]).filter(
        "NOT terms <=> before"
    )

    amended_versions = _number_amendments(changes.select(*updates.columns))
    end_times = amended_versions.selectExpr(
        "position_id", "step - 1 AS step", "valid_from AS valid_to"
    )
    versions = initial_versions.unionByName(amended_versions, allowMissingColumns=True)
    return versions.join(end_times, ["position_id", "step"], "left").selectExpr(
        "position_id",
        "int(step + 1) AS version",
        "investor_id",
        "request_id",
        "terms.*",
        "valid_from",
        "valid_to",
    )


def get_positions_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each position that was valid at ``as_of``."""
    has_started = F.isnull("valid_from") | (
        F.col("valid_from") <= timestamp_literal(as_of)
    )
    return versions.filter(
        has_started
        & (F.isnull("valid_to") | (F.col("valid_to") > timestamp_literal(as_of)))
    )


def _number_amendments(amendments: DataFrame) -> DataFrame:
    with_increment = amendments.withColumn("one", F.lit(1))
    order_cols = ["valid_from", "request_id"]
    return with_running_totals(
        with_increment, ["position_id"], order_cols, {"step": "one"}
    )
