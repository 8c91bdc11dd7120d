"""Validation of delivered archives and workbooks before they replace the open year and the register."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorefold.operators.relational import union_all
from scorefold.plans.report import Report
from scorefold.session import run_concurrently_by_name, run_concurrently
from scorefold.sources.packed_files import UnpackResult


class DeliveryError(RuntimeError):
    """Raised when a delivery has unusable files, or would leave the open year or the register empty."""


def delivery_faults(report: Report) -> str:
    """Unpack the delivery into scratch space and return its validation errors, or an empty string if it is valid."""
    archives, (networks, spells) = run_concurrently(
        report.spark, lambda: report.delivered, lambda: report.register_edition
    )
    rejected = {
        "unusable archives": archives.rejected,
        "unusable workbooks": networks.rejected.union(spells.rejected)
        .select("workbook_id")
        .distinct(),
    }
    required = {
        "feed row of the open year": archives.rows.filter(
            F.col("ach_date") > report.scheme.cutoff
        ),
        "network": networks.rows,
        "membership": spells.rows,
    }

    def run_check(name: str) -> str:
        if name in required:
            return f"no {name}" if required[name].isEmpty() else ""
        count = rejected[name].count()
        return f"{name}: {count}" if count else ""

    return "; ".join(
        filter(
            None,
            run_concurrently_by_name(
                report.spark, run_check, rejected | required
            ).values(),
        )
    )


def _build_file_statuses(
    kind: str, files: DataFrame, results: Sequence[UnpackResult]
) -> DataFrame:
    key = f"{kind}_id"
    row_counts = (
        union_all(result.rows.select(key) for result in results).groupBy(key).count()
    )
    reasons = union_all(result.rejected for result in results).groupBy(key)
    reasons = reasons.agg(
        F.array_join(F.sort_array(F.collect_set("reason")), "; ").alias("reason")
    )
    return (
        files.select(key)
        .join(reasons, key, "left")
        .join(row_counts, key, "left")
        .select(
            F.lit(kind).alias("file_kind"),
            F.col(key).alias("file_id"),
            F.isnull("reason").alias("accepted"),
            "reason",
            F.zeroifnull("count").alias("rows_given"),
        )
    )


def validate_delivered_files(report: Report) -> DataFrame:
    """Return the acceptance status, rejection reasons and row count of each delivered file."""
    archives = _build_file_statuses(
        "archive", report.read("feed_archives"), [report.delivered]
    )
    return archives.union(
        _build_file_statuses(
            "workbook", report.read("register_workbooks"), report.register_edition
        )
    )
