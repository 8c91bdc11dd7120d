"""Jobs that load extracts, archives, workbooks and lookups into warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorefold.config import DEFAULT_SETTINGS, Settings
from scorefold.functions.parsing import displayed_number
from scorefold.operators.feed import ingest_single_period, parse_amount
from scorefold.operators.profiles import (
    profile_columns,
    profile_columns_by_file,
    profile_table,
)
from scorefold.operators.relational import union_all
from scorefold.plans.report import Report
from scorefold.schemas import (
    EXTRACT_HEADERS,
    MEMBERSHIP_SHEET,
    NETWORK_SHEET,
    RAW_FEED_SCHEMA,
    REPORT_LOOKUPS,
)
from scorefold.session import run_concurrently_by_name, run_concurrently
from scorefold.sources import deliveries
from scorefold.sources.archives import read_zipped_csv_all_columns
from scorefold.sources.cells import cast_to_inferred_types
from scorefold.sources.csv_files import (
    CsvFiles,
    read_csv_inferred,
    read_csv_with_schema,
)
from scorefold.sources.folders import join_path, stage
from scorefold.sources.headings import SOURCE_FILE_COLUMN
from scorefold.sources.inputs import Inputs
from scorefold.sources.warehouse import FeedTable, Warehouse
from scorefold.sources.workbooks import (
    SheetSpec,
    read_xlsx_all_columns,
    read_xlsx_sheets,
)

# Source specs, by table name, for the two deliveries (register workbooks and feed archives).
DELIVERED_TABLES = {
    "networks": {"workbooks": "register_workbooks", "sheet": NETWORK_SHEET},
    "members": {"workbooks": "register_workbooks", "sheet": MEMBERSHIP_SHEET},
    "extracts": {"archives": "feed_archives"},
}


def load_feed(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append the raw extract, filtered to the scheme's codes and periods, to the feed table and return the table."""
    report = Report.on_inputs(spark, input_dir, settings)
    return FeedTable(report.warehouse, report.scheme).append(report.feed)


def load_single_period(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    period: int | None = 20231031,
) -> DataFrame:
    """Append one period of the raw extract to ``period_feed``, including indicators outside the scheme.

    If ``period`` is None, all rows are loaded.
    """
    report = Report.on_inputs(spark, input_dir, settings)
    period_df = ingest_single_period(report.read("submission_feed"), period)
    return FeedTable(report.warehouse, report.scheme, "period_feed").append(period_df)


def checked_delivery(report: Report) -> DataFrame:
    """Record invalid archives in ``rejected_archives``, then return the feed rows from the delivered archives."""
    report.store("rejected_archives", report.delivered.rejected)
    return report.delivered.rows


def import_feed_archives(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the delivered archives into ``delivered_feed``, tagging each row with its source archive."""
    report = Report.on_inputs(spark, input_dir, settings)
    table = FeedTable(
        report.warehouse,
        report.scheme,
        "delivered_feed",
        deliveries.DELIVERED_FEED_SCHEMA,
    )
    return table.append(checked_delivery(report))


def trial_load_archives(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    max_records: int = 100,
) -> DataFrame:
    """Dry-run a delivery: return what the first ``max_records`` of each archive would load, without storing it."""
    report = Report.on_inputs(spark, input_dir, settings)
    return deliveries.read_delivered_feed(
        report.read("feed_archives"), report.scheme, max_records
    ).rows


def store_raw_extract(report: Report) -> FeedTable:
    """Initialise the feed table from the raw extract, unless the table exists or the input folder has no extract."""
    table = FeedTable(report.warehouse, report.scheme)
    if not table.exists():
        try:
            extract = report.feed
        except FileNotFoundError:
            return table
        table.create(extract)
    return table


def stored_feed(report: Report) -> FeedTable:
    """Get or create the feed table, seeded from the raw extract or, if there is none, the archives' closed years."""
    table = store_raw_extract(report)
    if not table.exists():
        table.create(
            report.delivered.rows.filter(F.col("ach_date") <= report.scheme.cutoff)
        )
    return table


def refresh_feed(report: Report) -> DataFrame:
    """Overwrite the open year of the feed table from the delivered archives, and return the table."""
    table, delivered = run_concurrently(
        report.spark, partial(stored_feed, report), partial(checked_delivery, report)
    )
    return table.refresh_after_cutoff(delivered)


def refresh_current_year(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Overwrite the open fiscal year of the feed table from the delivered archives, leaving closed years unchanged.

    This picks up late-arriving and corrected submissions. The job is idempotent.
    """
    return refresh_feed(Report.on_inputs(spark, input_dir, settings))


def append_extract(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append the delivered archives to the feed table without merging, and return row counts before and after."""
    report = Report.on_inputs(spark, input_dir, settings)
    table, delivered = run_concurrently(
        spark, partial(stored_feed, report), partial(checked_delivery, report)
    )
    keys = ["ach_date", "ind_code"]
    counts_before = stage(
        table.read().groupBy(*keys).agg(F.count("*").alias("rows_before"))
    )
    counts_after = (
        table.append(delivered)
        .groupBy(*keys)
        .agg(F.count("*").alias("rows_after"), F.sum("amount").alias("amount_after"))
    )
    counts = counts_after.join(counts_before, keys, "left").fillna({"rows_before": 0})
    return counts.select(*keys, "rows_before", "rows_after", "amount_after")


def store_sheet(report: Report, name: str, sheet: SheetSpec) -> DataFrame:
    """Store one sheet of the delivered workbooks as ``name``, and list the rejected files in ``{name}_rejected``."""
    [(sheet_df, rejected_df)] = read_xlsx_sheets(
        report.read("register_workbooks"), sheet
    )
    return report.warehouse.replace_all(
        {name: sheet_df, f"{name}_rejected": rejected_df}
    )[name]


def import_network_sheet(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the networks listed in the delivered register workbooks, plain or zipped."""
    return store_sheet(
        Report.on_inputs(spark, input_dir, settings),
        "network_sheet",
        deliveries.NETWORK_SHEET,
    )


def import_membership_sheet(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the membership spells listed in the delivered register workbooks, plain or zipped."""
    return store_sheet(
        Report.on_inputs(spark, input_dir, settings),
        "membership_sheet",
        deliveries.MEMBERSHIP_SHEET,
    )


def store_lookups(report: Report, names: Sequence[str]) -> dict[str, DataFrame]:
    """Copy input tables to the warehouse under the same names."""

    def store_lookup(name: str) -> DataFrame:
        return report.store(name, report.read(name))

    return run_concurrently_by_name(report.spark, store_lookup, names)


def store_hierarchy(report: Report) -> dict[str, DataFrame]:
    """Store the hierarchy and the populations as of the latest period of the report's feed."""
    tables = {
        "organisation": report.organisation,
        "unit_population": report.unit_population,
    }
    return report.warehouse.replace_all(tables)


def load_supporting_tables(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the nine lookups, the hierarchy and the populations, and return column, row and null counts for each."""
    report = Report.on_inputs(spark, input_dir, settings)
    stored_tables = store_lookups(report, [*REPORT_LOOKUPS, "local_returns"])
    stored_tables |= store_hierarchy(report.on_stored_lookups())
    return union_all(profile_table(df, name) for name, df in stored_tables.items())


def build_organisation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the region-to-practice hierarchy as of the latest period of the feed."""
    report = Report.open(spark, input_dir, settings)
    return report.store("organisation", report.organisation)


def build_unit_population(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the registered population of the current members of every open network."""
    report = Report.open(spark, input_dir, settings)
    return report.store("unit_population", report.unit_population)


def clean_formatted_numbers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse the counts and targets in local returns, which were exported as spreadsheet-formatted text."""
    local_returns = Report.on_inputs(spark, input_dir, settings).read("local_returns")
    source_cols = {
        "num": "num_text",
        "den": "den_text",
        "pca": "pca_text",
        "target_rate": "target_text",
    }
    parsed_cols = (
        displayed_number(F.col(source_col)).alias(name)
        for name, source_col in source_cols.items()
    )
    return local_returns.select("return_id", "gp_cd", "ind_cd", *parsed_cols)


def read_csv_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of unzipped CSV extracts into the feed schema, regardless of each file's column order."""
    return parse_amount(
        read_csv_with_schema(spark, path, RAW_FEED_SCHEMA, EXTRACT_HEADERS)
    )


def load_untyped_lookups(warehouse: Warehouse, paths: Mapping[str, str]) -> DataFrame:
    """Load CSV lookups into named tables using schema inference, and profile the stored columns."""

    def load_lookup(name: str) -> DataFrame:
        return profile_columns(
            warehouse.replace(name, read_csv_inferred(warehouse.spark, paths[name])),
            name,
        )

    return union_all(
        run_concurrently_by_name(warehouse.spark, load_lookup, paths).values()
    )


def _read_source_as_strings(inputs: Inputs, source: Mapping[str, str]) -> DataFrame:
    match source:
        case {"workbooks": files, "sheet": sheet}:
            return read_xlsx_all_columns(
                inputs.packed_files(files, "workbook_id"), sheet
            ).rows
        case {"archives": files}:
            return read_zipped_csv_all_columns(
                inputs.packed_files(files, "archive_id")
            ).rows
        case {"csv": files}:
            raw_df = CsvFiles(
                inputs.spark, join_path(inputs.folder, files)
            ).all_columns()
            return raw_df.withColumn(SOURCE_FILE_COLUMN, F.xxhash64(SOURCE_FILE_COLUMN))
    raise ValueError(
        f"{dict(source)} must name csv, archives, or workbooks and a sheet"
    )


def import_named_tables(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    tables: Mapping[str, Mapping[str, str]] = DELIVERED_TABLES,
) -> DataFrame:
    """Load CSV files (plain or zipped) or workbook sheets into named tables, and profile their columns per file.

    Each table's schema is the union of its files' columns, matched by name, with inferred types that fit all values.
    The first column, ``_source_file``, is the ID of the row's source file or a hash of its path.

    Args:
        tables: Maps each table name to the location of its files in the input folder: ``{"csv": ...}``,
            ``{"archives": ...}`` or ``{"workbooks": ..., "sheet": ...}``.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, settings.output_dir)

    def load_table(name: str) -> DataFrame:
        raw_df = _read_source_as_strings(inputs, tables[name])
        return profile_columns_by_file(
            warehouse.replace(name, cast_to_inferred_types(raw_df, raw_df.columns[1:])),
            name,
        )

    return union_all(run_concurrently_by_name(spark, load_table, tables).values())
