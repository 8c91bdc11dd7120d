"""Schemas for the input tables and the stored feed."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(column_names: str, **column_types: DataType) -> StructType:
    """Build a schema from space-separated column names. Columns default to ``StringType``."""
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in column_names.split()
        ]
    )


def _build_delivery_schema(id_column: str) -> StructType:
    column_types = {
        id_column: _LONG,
        "received_at": TimestampNTZType(),
        "file_bytes": BinaryType(),
    }
    return _build_schema(
        f"{id_column} file_name received_at file_bytes", **column_types
    )


INPUT_SCHEMAS = {
    "submission_feed": _build_schema(
        "quality_service org_name org_code ach_date ind_code field_name raw_value "
        "default_values_used submit_user_id submit_date submit_time last_submission",
        ach_date=_INT,
    ),
    "feed_archives": _build_delivery_schema("archive_id"),
    "register_workbooks": _build_delivery_schema("workbook_id"),
    "care_networks": _build_schema(
        "pcn_cd pcn_nm subicb_cd subicb_nm open_date close_date",
        open_date=_INT,
        close_date=_INT,
    ),
    "practice_spells": _build_schema(
        "gp_cd gp_nm pcn_cd start_rel end_rel", start_rel=_INT, end_rel=_INT
    ),
    "patient_lists": _build_schema("extract_date gp_cd sex age_band pats", pats=_LONG),
    "area_lookup": _build_schema("subicb_cd subicb_nm icb_cd icb_nm reg_cd reg_nm"),
    "system_suppliers": _build_schema(
        "gp_cd supplier_nm product_nm live_since remark", live_since=_INT
    ),
    "local_returns": _build_schema(
        "return_id gp_cd ind_cd period_text num_text den_text pca_text target_text staff_text rooms_text",
        return_id=_LONG,
    ),
    "measure_map": _build_schema("pcg_cd ind_code measure_type fix_type measure_label"),
    "scheme_info": _build_schema(
        "ncd_cd pcg_cd ind_cat ind_area ind_desc ind_type ind_lt ind_ut ind_dir pts pt_val "
        "budget_2324 ncd_mapped_2223 pcn_mapped_2223",
        ind_lt=_DOUBLE,
        ind_ut=_DOUBLE,
        pts=_LONG,
        pt_val=_DOUBLE,
    ),
    "projection_rules": _build_schema(
        "ind_cd rule_cd m_fy c_growth", m_fy=_INT, c_growth=_DOUBLE
    ),
    "scheme_years": _build_schema(
        "fy pcg_cd ind_lt ind_ut pts pt_val",
        ind_lt=_DOUBLE,
        ind_ut=_DOUBLE,
        pts=_LONG,
        pt_val=_DOUBLE,
    ),
}

# Lookup tables that the monthly update persists and builds the report from.
REPORT_LOOKUPS = (
    "care_networks",
    "practice_spells",
    "patient_lists",
    "area_lookup",
    "measure_map",
    "scheme_info",
    "projection_rules",
    "system_suppliers",
)

# Zero-based positions of the required columns in the four lookups that third parties publish with extra columns.
PUBLISHED_POSITIONS = {
    "care_networks": (0, 1, 2, 3, 4, 5),
    "practice_spells": (0, 1, 4, 8, 9),
    "patient_lists": (1, 5, 7, 8, 9),
    "area_lookup": (2, 3, 5, 6, 8, 9),
}

RAW_FEED_SCHEMA = INPUT_SCHEMAS["submission_feed"]

# The stored feed replaces the raw string value with a numeric amount.
FEED_SCHEMA = StructType(
    [
        StructField("amount", _DOUBLE) if field.name == "raw_value" else field
        for field in RAW_FEED_SCHEMA
    ]
)

# Maps each raw feed column to its header in a CSV extract.
EXTRACT_HEADERS = {name: name.upper() for name in RAW_FEED_SCHEMA.names} | {
    "org_name": "NAME",
    "raw_value": "VALUE",
}

# Sheet names in the register workbook, and the header of each required column on the network sheet.
MEMBERSHIP_SHEET = "PCN Core Partner Details"
NETWORK_SHEET = "PCNDetails"
NETWORK_HEADERS = {
    "pcn_cd": "PCN Code",
    "pcn_nm": "PCN Name",
    "subicb_cd": "Current Sub ICB Loc Code",
    "subicb_nm": "Sub ICB Location",
    "open_date": "Open Date",
    "close_date": "Close Date",
}

# Alternative lowercase headers used in some delivered lookups, mapped to their column names.
HEADER_ALIASES = {
    "care_networks": {header.lower(): name for name, header in NETWORK_HEADERS.items()},
    "measure_map": {"measure": "measure_label", "fix": "fix_type"},
    "projection_rules": {"rule": "rule_cd"},
}

# Numerator, denominator and adjustments (cases excluded from the denominator). These are uppercase in the measure map.
MEASURES = ("num", "den", "pca")

UNIT_KEY = ("ach_date", "gp_cd", "ncd_cd")
GROUP_KEY = ("ach_date", "pcn_cd", "ind_cd")
NATIONAL_KEY = ("ach_date", "ind_cd")
