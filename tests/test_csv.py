"""Tests for reading CSV files and writing CSV exports."""

import csv
import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorefold.operators.relational import create_small_df
from scorefold.plans.loading import (
    import_named_tables,
    load_untyped_lookups,
    read_csv_extracts,
)
from scorefold.sources import csv_splits
from scorefold.sources.csv_files import (
    CsvFiles,
    read_csv_inferred,
    read_csv_with_schema,
)
from scorefold.sources.exports import export_csv
from tests.support.files import make_extract_csv, make_feed_row
from tests.support.rows import assert_same_rows

SCHEMA = StructType().add("n", "integer").add("note", "string")


@pytest.fixture
def folder(tmp_path):
    """Return a factory that writes each string to a CSV file and returns the directory path."""

    def write_csv_files(*contents):
        (tmp_path / "csv").mkdir()
        for i, text in enumerate(contents):
            (tmp_path / "csv" / f"file {i}.csv").write_bytes(text.encode())
        return str(tmp_path / "csv")

    return write_csv_files


def read_exported_records(warehouse, export_name):
    """Yield the records of each exported part file, parsed independently of Spark with the ``csv`` module."""
    for path in Path(warehouse.export_path(export_name)).glob("part-*"):
        assert path.suffix == ".csv"
        with path.open(encoding="utf-8", newline="") as file:
            yield list(csv.reader(file))


def test_reads_files_with_different_column_order_and_line_endings(spark, folder):
    path = folder(
        'n,note\n1,"a\r\nb"\n\n2,NULL\n3\nx, padded\\\n',
        '\N{BYTE ORDER MARK}note,extra,n\r\n"c\r\nd\ne ""f""",x,4\r\nn/a,,5',
        "note,n\n",
        "",
    )
    expected = [
        (1, "a\r\nb"),
        (2, None),
        (3, None),
        (None, " padded\\"),
        (4, 'c\r\nd\ne "f"'),
        (5, None),
    ]
    assert_same_rows(read_csv_with_schema(spark, path, SCHEMA), expected)


def test_missing_header_error_includes_file_name(spark, folder):
    with pytest.raises(PythonException, match=r"1\.csv: missing headings: note"):
        read_csv_with_schema(
            spark, folder("n,note\n1,a\n", "n,NOTE\n2,b\n"), SCHEMA
        ).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_is_split_on_record_boundaries(
    spark, folder, configure, many_partitions, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    rng = random.Random(1)
    tokens = ['"', ",", "\\", " ", "\n", "\n\n", "\r\n", "\r", "é"]
    notes = [
        "".join(rng.choices(tokens, k=rng.randint(1, 20))) for _ in range(2_000)
    ] + ['"\n' * 20_000, "last"]
    rows = [{"n": str(number), "note": note} for number, note in enumerate(notes)]
    large_csv = (
        "\N{BYTE ORDER MARK}"
        + line_end
        + make_extract_csv(rows, ("n", "note"), line_end)
        + f"{line_end}short"
    )
    files = CsvFiles(
        spark, folder(large_csv, "note,n\nsmall,x\n"), large_file_bytes=100
    )

    df = files.by_heading({"n": "n", "note": "note"})
    assert_same_rows(
        df, [*(row.values() for row in rows), ("short", None), ("x", "small")]
    )
    assert (
        max(count for _, count in df.groupBy(F.spark_partition_id()).count().collect())
        < 1_000
    )


@pytest.mark.parametrize("large_file_bytes", [1, 10**6], ids=["split", "whole"])
def test_split_and_whole_file_reads_return_same_rows(
    spark, folder, configure, large_file_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": "7"})
    path = folder(
        "a,b\r\n1,Y\n2,Y\n3,Y\n",
        "a,b\n4,Y\r\n5,Y\r\n6,Y\r\n",
        'a,b\n7,5" x\n8,Y\n9,6" x\n',
    )
    Path(path, "packed.csv.gz").write_bytes(gzip.compress(b"b,a\n\xff,0"))
    expected = [
        *((number, "Y") for number in "1234568"),
        ("7", '5" x'),
        ("9", '6" x'),
        ("0", "�"),
    ]
    assert_same_rows(
        CsvFiles(spark, path, large_file_bytes).by_heading({"a": "a", "b": "b"}),
        expected,
    )


@pytest.mark.parametrize("large_file_bytes", [1, 10**6], ids=["split", "whole"])
def test_malformed_quoting_matches_stdlib_csv_reader(
    spark, folder, configure, large_file_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": "150"})
    rng = random.Random(2)
    text = (
        "".join(rng.choices(['"', '""', ",", "\n", "\r\n", "a", "é"], k=3_000))
        + '\n"\n' * 301
    )
    expected = [
        (*record, None)[:2]
        for record in csv.reader(io.StringIO(text, newline=""))
        if record
    ]
    files = CsvFiles(spark, folder(f"a,b\n{text}"), large_file_bytes)
    assert_same_rows(files.by_heading({"a": "a", "b": "b"}), expected)


def test_large_file_text_is_compressed_when_staged(
    spark, folder, configure, monkeypatch
):
    configure({"spark.sql.files.minPartitionNum": "1"})
    staged_dfs, original_stage = [], csv_splits.stage

    def stage_spy(df):
        staged_dfs.append(original_stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(csv_splits, "stage", stage_spy)
    rows = [
        {"n": str(number), "note": 'a "long" note,\nin many lines ' * 20}
        for number in range(3_000)
    ]
    text = make_extract_csv(rows, ("n", "note"), "\n")
    files = CsvFiles(spark, folder(text), large_file_bytes=100)
    assert_same_rows(
        files.by_heading({"n": "n", "note": "note"}), [row.values() for row in rows]
    )
    assert staged_dfs[0].agg(F.sum(F.length("text"))).first()[0] < len(text) / 5


def test_csv_extracts_are_cast_to_feed_schema(spark, folder):
    path = folder(
        make_extract_csv(
            [
                make_feed_row(raw_value="Y"),
                make_feed_row(ach_date="soon", raw_value="*", ind_code="other"),
            ]
        )
    )
    df = read_csv_extracts(spark, path).select("ach_date", "ind_code", "amount")
    assert_same_rows(df, [(20231031, "NCD123", 1.0), (None, "other", None)])


def test_schema_is_inferred_from_all_rows(spark, folder):
    path = folder(
        "whole,no. of beds,huge,padded,absent\n-1,1,1234567890123456789,1,\n007,NULL,1,2,n/a\n",
        "absent,padded,huge,no. of beds,whole\n, 3,1,2.5,n/a\n",
    )
    df = read_csv_inferred(spark, path)
    assert [type_name for _, type_name in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
    ]
    expected = [
        (-1, 1.0, 1.234567890123456789e18, "1", None),
        (7, None, 1.0, "2", None),
        (None, 2.5, 1.0, " 3", None),
    ]
    assert_same_rows(df, expected)


def test_untyped_lookup_is_stored_and_profiled(warehouse, folder):
    profile_df = load_untyped_lookups(
        warehouse, {"beds": folder("ward,beds\nA,2\nB,\nC,3\n")}
    )
    assert_same_rows(
        profile_df,
        [("beds", "ward", "string", 0, None), ("beds", "beds", "bigint", 1, 5.0)],
    )
    assert_same_rows(warehouse.read("beds"), [("A", 2), ("B", None), ("C", 3)])


def test_imports_csv_directory_as_named_table(
    spark, folder, tmp_path, settings, warehouse
):
    folder("ward,beds\nA,2\n", "floor,ward\n1.5,B\n", "unused\n")
    import_named_tables(
        spark, str(tmp_path), settings, tables={"wards": {"csv": "csv"}}
    )
    assert_same_rows(
        warehouse.read("wards").drop("_source_file"),
        [("A", 2, None, None), ("B", None, 1.5, None)],
    )


@pytest.mark.parametrize("text", ['a,"b"', 'a,"b"\n'])
def test_export_format(spark, warehouse, text):
    rows = [(text, True, 0.1 + 0.2), (" x ", False, None), ("", None, -1.0)]
    export_csv(
        warehouse,
        "sample",
        create_small_df(spark, rows, "note string, flag boolean, rate double").coalesce(
            1
        ),
    )
    (file,) = Path(warehouse.export_path("sample")).glob("*.csv")
    escaped = text.replace('"', '""')
    assert (
        file.read_bytes().decode()
        == f'NOTE,FLAG,RATE\r\n"{escaped}",TRUE,{0.1 + 0.2}\r\n x ,FALSE,\r\n,,-1.0\r\n'
    )


@pytest.mark.parametrize(
    "line_feeds", [[], ["\n", "\r\n"]], ids=["no line feeds", "line feeds"]
)
def test_free_text_round_trips_through_multi_file_export(spark, warehouse, line_feeds):
    rng, tokens = random.Random(1), [
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "\r",
        "#",
        "é",
        "\N{PILL}",
        "NULL",
        *line_feeds,
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(1, 40))) for _ in range(2))
        for _ in range(40_000)
    ]
    df = warehouse.replace(
        "notes", create_small_df(spark, rows, "a string, b string").repartition(2)
    )

    assert_same_rows(export_csv(warehouse, "notes", df, records_per_file=19_000), rows)
    files = list(read_exported_records(warehouse, "notes"))
    assert [file[0] for file in files] == [["A", "B"]] * 4
    assert_same_rows([record for file in files for record in file[1:]], rows)


def test_every_exported_file_has_header_with_empty_partitions(spark, warehouse):
    df = (
        spark.range(0, 4, 1, 4).filter("id = 3").withColumn("note", F.lit("two\nlines"))
    )
    export_csv(warehouse, "notes", df)
    assert sorted(read_exported_records(warehouse, "notes")) == [
        [["ID", "NOTE"]],
        [["ID", "NOTE"], ["3", "two\nlines"]],
    ]


def test_empty_export_overwrites_previous_export(spark, warehouse):
    export_csv(warehouse, "numbers", warehouse.replace("numbers", spark.range(100)))
    assert export_csv(
        warehouse, "numbers", warehouse.replace("numbers", spark.range(0))
    ).isEmpty()
    assert list(read_exported_records(warehouse, "numbers")) == [[["ID"]]]
