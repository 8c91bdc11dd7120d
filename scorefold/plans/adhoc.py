"""Ad hoc SQL queries and scripts over the report tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Reversible, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from scorefold.config import DEFAULT_SETTINGS, Settings
from scorefold.operators import dimensions, periods
from scorefold.plans.report import Report
from scorefold.schemas import REPORT_LOOKUPS
from scorefold.sources.folders import stage

# Each practice's latest four denominators and their mean.
RECENT_DENOMINATORS_SQL = """
WITH recent AS (
    SELECT gp_cd, ncd_cd,
           max(den) FILTER (WHERE m_past = 0) AS den0,
           max(den) FILTER (WHERE m_past = -1) AS den1,
           max(den) FILTER (WHERE m_past = -2) AS den2,
           max(den) FILTER (WHERE m_past = -3) AS den3
    FROM unit_measures JOIN period_calendar USING (ach_date)
    WHERE m_past >= -3
    GROUP BY gp_cd, ncd_cd
)
SELECT *, safe_avg(den0, den1, den2, den3) AS mean_den FROM recent
"""

# Each network's latest rate, with the national rate, projection rule, and counts of mapped labels and local returns.
NETWORK_REVIEW_SQL = """
CREATE TEMPORARY TABLE latest_rates AS
SELECT pcn_cd, ind_cd, p_ind_ach, m_fy
FROM group_achievement JOIN period_calendar USING (ach_date)
WHERE m_past = 0;

CREATE OR REPLACE TABLE network_review AS
WITH label_counts AS (
    SELECT info.pcg_cd AS ind_cd, count(*) AS labels
    FROM measure_map JOIN scheme_info AS info ON ind_code = ncd_cd
    GROUP BY ALL
), return_counts AS (
    SELECT pcn_cd, ind_cd, sum(sent) AS sent
    FROM (SELECT gp_cd, ind_cd, count(*) AS sent FROM local_returns GROUP BY ALL)
    JOIN (SELECT DISTINCT pcn_cd, gp_cd FROM organisation) USING (gp_cd)
    GROUP BY ALL
)
SELECT pcn_cd, ind_cd, p_ind_ach, nm0 AS national_rate, rule_cd,
       coalesce(labels, 0) AS mapped_labels, coalesce(sent, 0) AS return_count
FROM latest_rates
LEFT JOIN benchmark_lags USING (ind_cd)
LEFT JOIN projection_rules USING (ind_cd, m_fy)
LEFT JOIN label_counts USING (ind_cd)
LEFT JOIN return_counts USING (pcn_cd, ind_cd);
"""

# Spark inlines SQL UDFs into the query plan, so calling one adds no overhead.
_CREATE_SAFE_AVG_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION safe_avg(w DOUBLE, x DOUBLE, y DOUBLE, z DOUBLE) RETURNS DOUBLE
RETURN try_divide(
    zeroifnull(w) + zeroifnull(x) + zeroifnull(y) + zeroifnull(z),
    nvl2(w, 1, 0) + nvl2(x, 1, 0) + nvl2(y, 1, 0) + nvl2(z, 1, 0)
)
"""

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
# A statement ends at the first semicolon outside quotes and comments.
_STATEMENT_PATTERN = re.compile(
    rf"""(?:\s|;|{_COMMENT_PATTERN})*+((?:'(?:\\.|[^'])*'|"(?:\\.|[^"])*"|`[^`]*`|{_COMMENT_PATTERN}|[^;])*)""",
    re.DOTALL,
)
_CREATE_TABLE_PATTERN = re.compile(
    r"CREATE\s+(?:OR\s+REPLACE\s+)?(?P<temporary>TEMP(?:ORARY)?\s+)?TABLE\s+(?P<name>\w+)\s+AS\b(?P<query>.*)",
    re.DOTALL | re.IGNORECASE,
)


def _create_child_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's config and ``safe_avg``. Its temporary views and functions are isolated."""
    child = spark.newSession()
    for key, value in spark.conf.getAll.items() - child.conf.getAll.items():
        child.conf.set(key, value)
    child.sql(_CREATE_SAFE_AVG_SQL)
    return child


def _register_temp_view(session: SparkSession, name: str, df: DataFrame) -> None:
    """Register a DataFrame from any session as a temporary view in ``session``."""
    global_view = f"passed_{uuid.uuid4().hex}"
    df.createGlobalTempView(global_view)
    session.table(
        f"{session.conf.get('spark.sql.globalTempDatabase')}.{global_view}"
    ).createOrReplaceTempView(name)
    session.catalog.dropGlobalTempView(global_view)


def _find_referenced_names(text: str, names: Reversible[str]) -> list[str]:
    """Return the names found in ``text`` in reverse order, because building a later report step stages earlier ones."""
    tokens = set(re.findall(r"\w+", text.lower()))
    return [name for name in reversed(names) if name in tokens]


def sql_over_tables(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL query over the given tables. It can call ``safe_avg``, which averages four values and ignores nulls.

    The query runs in an isolated session, so the caller's temporary views are neither visible nor overwritten.
    """
    session = _create_child_session(spark)
    for name, df in tables.items():
        _register_temp_view(session, name, df)
    return session.sql(query)


def get_table_builders(report: Report) -> dict[str, Callable[[], DataFrame]]:
    """Map the name of each report table and warehouse table to a function that builds its DataFrame."""
    performance = cache(report.performance)
    start_month = report.scheme.fiscal_start_month
    return {
        **{
            name: partial(report.warehouse.read, name)
            for name in report.warehouse.names()
        },
        **{
            name: partial(report.read, name)
            for name in (*REPORT_LOOKUPS, "local_returns", "scheme_years")
        },
        "feed": lambda: report.feed,
        "clean_submissions": lambda: report.clean,
        "unit_measures": lambda: report.measures,
        "period_calendar": lambda: periods.build_period_calendar(
            report.measures, start_month
        ),
        "organisation": lambda: report.organisation,
        "unit_population": lambda: report.unit_population,
        "group_panel": report.panel,
        "benchmark_lags": lambda: performance().benchmark_lags,
        "group_achievement": lambda: performance().group_achievement,
        "audit_imputation": lambda: performance().audit_imputation,
        "audit_projection": lambda: performance().audit_projection,
        "fact_performance": lambda: performance().fact,
        "fact_gpdata": lambda: report.fact_unit_data,
        "fact_data_quality": lambda: report.fact_data_quality,
        "dim_dates": lambda: dimensions.dim_dates(
            report.contributions(report.listed_grid()), start_month
        ),
        "dim_organisation": lambda: dimensions.dim_organisation(report.organisation),
        "dim_gpmapping": lambda: dimensions.dim_unit_mapping(report.organisation),
        "dim_scheme_info": lambda: dimensions.dim_scheme_info(
            report.read("scheme_info")
        ),
        "dim_system_suppliers": lambda: report.read("system_suppliers"),
    }


def sql_over_report_tables(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    query: str = RECENT_DENOMINATORS_SQL,
) -> DataFrame:
    """Run a SQL query over the report tables, building only those whose names appear in the query."""
    builders = get_table_builders(Report.open(spark, input_dir, settings))
    return sql_over_tables(
        spark,
        query,
        {name: builders[name]() for name in _find_referenced_names(query, builders)},
    )


def run_sql_script(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    script: str | Sequence[str] = NETWORK_REVIEW_SQL,
) -> DataFrame:
    """Run SQL statements in order over the report and warehouse tables, returning the last one's result or new table.

    ``CREATE TABLE name AS ...`` overwrites a warehouse table, and ``CREATE TEMPORARY TABLE name AS ...`` creates a table
    scoped to the script. Other statements are passed to Spark unchanged. Execution stops at the first failure.
    """
    report = Report.open(spark, input_dir, settings)
    session = _create_child_session(spark)
    scripts = [script] if isinstance(script, str) else script
    statements = [
        statement
        for text in scripts
        for statement in _STATEMENT_PATTERN.findall(text)
        if statement
    ]
    if not statements:
        raise ValueError("the script has no statement")

    pending_builders = get_table_builders(report)
    for statement in statements:
        ctas_match = _CREATE_TABLE_PATTERN.fullmatch(statement)
        query = ctas_match["query"] if ctas_match else statement
        for name in _find_referenced_names(query, pending_builders):
            _register_temp_view(session, name, pending_builders.pop(name)())
        result = session.sql(query)
        if ctas_match:
            # Stage first, so a query can read the table it overwrites and a failure leaves the old version intact.
            name = ctas_match["name"].lower()
            result = stage(result)
            if not ctas_match["temporary"]:
                result = report.store(name, result)
            pending_builders.pop(name, None)
            _register_temp_view(session, name, result)
    return result
