"""Schemas and readers for the two monthly deliveries: feed archives and network register workbooks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from scorefold import schemas
from scorefold.config import Scheme
from scorefold.operators.feed import is_allowlisted, parse_amount
from scorefold.sources.archives import read_zipped_csv
from scorefold.sources.folders import stage
from scorefold.sources.packed_files import UnpackResult
from scorefold.sources.workbooks import SheetSpec

DELIVERED_FEED_SCHEMA = StructType(
    [StructField("archive_id", LongType()), *schemas.FEED_SCHEMA]
)

NETWORK_SHEET = SheetSpec(
    schemas.NETWORK_SHEET,
    schemas.INPUT_SCHEMAS["care_networks"],
    schemas.NETWORK_HEADERS,
)
# This sheet has duplicate headers, so its columns are selected by position.
MEMBERSHIP_SHEET = SheetSpec(
    schemas.MEMBERSHIP_SHEET,
    schemas.INPUT_SCHEMAS["practice_spells"],
    dict(
        zip(
            schemas.INPUT_SCHEMAS["practice_spells"].names,
            schemas.PUBLISHED_POSITIONS["practice_spells"],
        )
    ),
)


def read_delivered_feed(
    archives: DataFrame,
    scheme: Scheme,
    max_records: int | None = None,
    keep: Callable[[DataFrame], DataFrame] = stage,
) -> UnpackResult:
    """Read feed rows from the archives, with their ``archive_id``. ``max_records`` is applied before filtering."""
    raw_df, rejected_df = read_zipped_csv(
        archives,
        schemas.RAW_FEED_SCHEMA,
        schemas.EXTRACT_HEADERS,
        max_records,
        where=is_allowlisted(scheme),
        keep=keep,
    )
    return UnpackResult(parse_amount(raw_df), rejected_df)
