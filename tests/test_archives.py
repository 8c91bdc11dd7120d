"""Tests for reading CSV from ZIP archives. The corrupt files are synthetic."""

import csv
import io
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorefold.sources.archives import read_zipped_csv_all_columns, read_zipped_csv
from scorefold.sources.csv_records import parse_block, iter_record_blocks
from tests.support.files import make_delivery_row, make_input_df, make_zip
from tests.support.plans import get_plan_text
from tests.support.rows import assert_same_rows

SCHEMA = StructType().add("number", "integer").add("note", "string")
HEADERS = {"number": "N", "note": "NOTE"}


@pytest.fixture
def archives(spark):
    """Return a factory that builds an archives DataFrame from ZIP bytes or the CSV text of a single member."""

    def make_archives_df(*files):
        contents = (
            make_zip({"a.csv": file}) if isinstance(file, str) else file
            for file in files
        )
        return make_input_df(
            spark,
            "feed_archives",
            [make_delivery_row(*file) for file in enumerate(contents)],
        )

    return make_archives_df


def test_matches_columns_by_header_and_preserves_text(archives):
    archives_df = archives(
        '\N{BYTE ORDER MARK}"NOTE",OTHER,N\r\n"a,""b""\r\nc\nd",x,1\r\n\r\n padded\\ ,x,2',
        "\nN,NOTE\n3,NULL\n4.5,n/a\n,null\n",
        make_zip(
            {"z.csv": "N,NOTE\n5,first member\n", "a.csv": "N,NOTE\n6,second member\n"}
        ),
        "N,NOTE",
    )
    expected = [
        (0, 1, 'a,"b"\r\nc\nd'),
        (0, 2, " padded\\ "),
        (1, 3, None),
        (1, None, None),
        (1, None, "null"),
    ]
    df, rejected_df = read_zipped_csv(archives_df, SCHEMA, HEADERS)
    assert_same_rows(df, [*expected, (2, 5, "first member")])
    assert rejected_df.isEmpty()
    assert "Exchange" not in get_plan_text(df) and "Arrow" not in get_plan_text(
        df
    ) + get_plan_text(rejected_df)


def test_short_and_long_records_are_kept(archives):
    long_note = "x" * 200_000
    df, _ = read_zipped_csv(
        archives(f"N,NOTE\n1\n2,two,surplus\n3,{long_note}\n"), SCHEMA, HEADERS
    )
    assert_same_rows(df, [(0, 1, None), (0, 2, "two"), (0, 3, long_note)])


@pytest.mark.parametrize("block_bytes", [64, 10**6])
def test_invalid_archive_is_rejected_with_reason_and_no_rows(archives, block_bytes):
    csv_bytes = b"N,NOTE\n" + b"1,fine\n" * 10_000
    archives_df = archives(
        make_zip({"a.csv": csv_bytes})[:-10],
        make_zip({"a.csv": csv_bytes + b"2,last\n"}, zipfile.ZIP_STORED).replace(
            b"last", b"lost"
        ),
        make_zip({"a.csv": csv_bytes + b"2,\xff\n"}),
        make_zip({}),
        b"",
        "N,NOTE\r1,old line ends\r",
        "N,note\n1,x\n",
        "",
        "N,NOTE\n7,sound\n",
    )
    df, rejected_df = read_zipped_csv(
        archives_df, SCHEMA, HEADERS, block_bytes=block_bytes
    )
    assert_same_rows(df, [(8, 7, "sound")])
    reasons_df = rejected_df.select("archive_id", F.substring_index("reason", ":", 1))
    assert_same_rows(
        reasons_df, enumerate(["unreadable"] * 6 + ["missing headings"] * 2)
    )


def test_max_records_counts_records_not_lines(archives):
    archives_df = archives('N,NOTE\n\n1,"two\nlines"\n\n2,b\n3,c\n', "N,NOTE\n9,only\n")
    df, _ = read_zipped_csv(archives_df, SCHEMA, HEADERS, max_records=2)
    assert_same_rows(df, [(0, 1, 1, "two\nlines"), (0, 2, 2, "b"), (1, 1, 9, "only")])


def test_large_archive_is_parsed_across_partitions(archives, many_partitions):
    text = "N,NOTE\r\n" + "".join(
        f'{number},"é\r\n{number}"\r\n' for number in range(5_000)
    )
    df, _ = read_zipped_csv(archives(text), SCHEMA, HEADERS, block_bytes=1_000)
    assert_same_rows(df, [(0, number, f"é\r\n{number}") for number in range(5_000)])
    assert (
        max(count for _, count in df.groupBy(F.spark_partition_id()).count().collect())
        < 1_500
    )


@pytest.mark.parametrize("block_bytes", [8, 10**6])
def test_merges_columns_from_archives_with_different_headers(archives, block_bytes):
    df, _ = read_zipped_csv_all_columns(
        archives("A,,A\n1,lost,2\n3\n", "B,A\n4,5\n", "C\n", "", b""), block_bytes
    )
    assert df.columns == ["_source_file", "A", "A.1", "B", "C"]
    assert_same_rows(
        df,
        [
            (0, "1", "2", None, None),
            (0, "3", None, None, None),
            (1, "5", None, "4", None),
        ],
    )


@settings(max_examples=2_000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(['"', '""', ",", "\n", "\r\n", "a", "é", " "]), max_size=30
    ),
    st.integers(1, 20),
)
def test_splitting_into_blocks_preserves_records(tokens, block_bytes):
    text = "".join(tokens)
    expected = [
        (*record, None)[:2]
        for record in csv.reader(io.StringIO(text, newline=""))
        if record
    ]
    blocks = iter_record_blocks((bytes([byte]) for byte in text.encode()), block_bytes)
    parsed = [
        row
        for block in blocks
        for row in parse_block(block, 2, {"A": 0, "B": 1}).to_pylist()
    ]
    assert [(row["A"], row["B"]) for row in parsed] == expected
