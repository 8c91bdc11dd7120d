"""Jobs that maintain and analyse the history of networks and their members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorefold.config import DEFAULT_SETTINGS, Settings
from scorefold.operators import integrity, register
from scorefold.plans.loading import store_sheet
from scorefold.plans.report import Report
from scorefold.sources.deliveries import MEMBERSHIP_SHEET, NETWORK_SHEET
from scorefold.sources.incremental import KeyedTable
from scorefold.sources.workbooks import read_xlsx_sheets


def merge_membership_register(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the delivered register edition into ``membership_register``, tagging each row with its change type.

    The table is seeded with the current spells. Spells missing from a later edition are retained.
    """
    report = Report.on_inputs(spark, input_dir, settings)
    current_spells = register.deduplicate_spells(
        report.read("practice_spells")
    ).withColumn("change_kind", F.lit("retained"))
    table = KeyedTable(
        report.warehouse,
        "membership_register",
        current_spells.schema,
        register.SPELL_KEY,
    )
    if not table.exists():
        table.replace(current_spells)
    delivered_spells = store_sheet(report, "membership_sheet", MEMBERSHIP_SHEET)
    table.replace(
        register.merge_spells(
            table.read(), register.deduplicate_spells(delivered_spells)
        )
    )
    return table.read()


def network_register_changes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the networks that the delivered register edition adds, drops, renames, moves or closes.

    The monthly update loads the edition as is, so use this diff to detect a missing workbook.
    """
    report = Report.open(spark, input_dir, settings)
    [(delivered_networks, _)] = read_xlsx_sheets(
        report.read("register_workbooks"), NETWORK_SHEET
    )
    return register.diff_networks(report.read("care_networks"), delivered_networks)


def lookup_integrity(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List integrity violations in the register, patient lists and area lookup that drop or duplicate counts and payouts."""
    report = Report.open(spark, input_dir, settings)
    return integrity.check_lookup_integrity(
        networks=report.read("care_networks"),
        spells=report.read("practice_spells"),
        members=report.members,
        patient_lists=report.read("patient_lists"),
        areas=report.read("area_lookup"),
        as_of=report.as_of,
    )


def membership_overlaps(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the practices that belong to two networks at the same time, and so may be double-counted."""
    return register.find_membership_overlaps(
        Report.open(spark, input_dir, settings).read("practice_spells")
    )


def panel_by_historic_membership(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate practice counts by network, using point-in-time membership rather than current membership."""
    report = Report.open(spark, input_dir, settings)
    return register.build_historic_panel(
        report.measures, report.read("practice_spells"), report.scheme.periods
    )


def network_families(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group networks that have ever shared a practice into families, whose totals stay comparable over time."""
    report = Report.open(spark, input_dir, settings)
    return register.find_network_families(
        report.read("care_networks"), report.read("practice_spells")
    )


def network_successors(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve each closed network to its final successor by following the chain of mergers."""
    report = Report.open(spark, input_dir, settings)
    return register.find_network_successors(
        report.read("care_networks"), report.read("practice_spells")
    )
