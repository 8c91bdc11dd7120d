"""Test the archive and workbook ingestion jobs against the same files decoded without Spark."""

import re

import pytest

from scorefold.plans import loading, register, restatement
from scorefold.streaming import jobs as streams
from tests.support.dataset import (
    index_by_key,
    open_extract_reader,
    expected_payout_changes,
    read_sheet_rows,
)
from tests.support.rows import assert_same_rows, to_sorted_rows

EXPECTED_SQL_BY_LOADER = {
    loading.import_feed_archives: "SELECT * EXCLUDE (record_no) FROM delivered",
    loading.trial_load_archives: "SELECT * FROM delivered WHERE record_no <= 100",
    loading.refresh_current_year: "SELECT * FROM refreshed_feed",
    loading.import_network_sheet: "SELECT * FROM network_sheet",
    loading.import_membership_sheet: "SELECT * FROM membership_sheet",
    loading.append_extract: """
        SELECT ach_date, ind_code, count(*) - count(archive_id) AS rows_before, count(*) AS rows_after,
               sum(amount) AS amount_after
        FROM (SELECT * FROM load_feed UNION ALL BY NAME SELECT * FROM delivered)
        GROUP BY ALL
    """,
    restatement.upsert_latest_submissions: """
        SELECT DISTINCT ON (ach_date, org_code, ind_code, field_name)
               ach_date, org_code, ind_code, field_name, amount,
               if(moment::VARCHAR = submit_date || ' ' || submit_time, moment, NULL) AS submitted_at,
               if(archive_id IS NULL, 'feed', 'archive') AS origin
        FROM (SELECT *, TRY_CAST(submit_date || ' ' || submit_time AS TIMESTAMP) AS moment
              FROM (SELECT * FROM load_feed UNION ALL BY NAME SELECT * FROM delivered))
        WHERE field_name IS NOT NULL
        ORDER BY submitted_at DESC NULLS LAST, origin, amount DESC NULLS LAST
    """,
    register.merge_membership_register: """
        SELECT gp_cd, pcn_cd, start_rel,
               last(spell.gp_nm ORDER BY incoming) AS gp_nm, last(spell.end_rel ORDER BY incoming) AS end_rel,
               CASE WHEN bool_and(incoming) THEN 'inserted' WHEN NOT bool_or(incoming) THEN 'retained'
                    WHEN count(DISTINCT (spell.gp_nm, spell.end_rel)) = 1 THEN 'unchanged' ELSE 'updated'
               END AS change_kind
        FROM (SELECT DISTINCT ON (gp_cd, pcn_cd, start_rel, incoming) *, workbook_id IS NOT NULL AS incoming
              FROM (SELECT * FROM practice_spells UNION ALL BY NAME SELECT * FROM membership_sheet)
              ORDER BY end_rel DESC NULLS FIRST, gp_nm DESC NULLS LAST) AS spell
        GROUP BY gp_cd, pcn_cd, start_rel
    """,
    register.network_register_changes: """
        SELECT DISTINCT pcn_cd, change_kind, old_value, new_value
        FROM (SELECT pcn_cd,
                     CASE WHEN old.pcn_cd IS NULL THEN 'added' WHEN new.pcn_cd IS NULL THEN 'dropped' END AS gap,
                     unnest([coalesce(gap, 'renamed'), 'moved', 'close_date_changed']) AS change_kind,
                     unnest([old.pcn_nm, old.subicb_cd, old.close_date::VARCHAR]) AS old_value,
                     unnest([new.pcn_nm, new.subicb_cd, new.close_date::VARCHAR]) AS new_value
              FROM care_networks AS old FULL JOIN network_sheet AS new USING (pcn_cd))
        WHERE pcn_cd IS NOT NULL AND coalesce(change_kind = gap, old_value IS DISTINCT FROM new_value)
    """,
    streams.stream_archive_refresh: """
        SELECT ach_date, org_code, ind_code, count(*) AS row_count, sum(amount) AS amount_total
        FROM (SELECT * FROM load_feed WHERE ach_date <= 20230331
              UNION ALL BY NAME
              SELECT * FROM delivered JOIN (SELECT * EXCLUDE (file_bytes) FROM feed_archives) USING (archive_id)
              WHERE ach_date > 20230331
              QUALIFY rank() OVER (PARTITION BY file_name ORDER BY received_at DESC, archive_id DESC) = 1)
        GROUP BY ALL
    """,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_LOADER, ids=lambda job: job.__name__)
def test_job_matches_decoded_files(dataset, outcomes, job):
    expected = dataset.sql(EXPECTED_SQL_BY_LOADER[job])
    assert len(expected) > 0
    assert_same_rows(outcomes[job].result(), expected)


def read_sheet_records(file, sheet):
    header_row, *rows = read_sheet_rows(file, sheet) or [{}]
    headers = list(header_row.values())
    columns = [
        f"{name}.{headers[:i].count(name)}".removesuffix(".0")
        for i, name in enumerate(headers)
    ]
    records = [
        {name: row.get(letter) for letter, name in zip(header_row, columns)}
        for row in rows
    ]
    return [record for record in records if any(record.values())]


def profile_columns_by_file(table, records_by_file):
    for column in {
        name
        for records in records_by_file.values()
        for record in records
        for name in record
    }:
        values_by_file = {
            file_id: [
                record[column]
                for record in records
                if record.get(column) not in (None, "", "NULL", "n/a")
            ]
            for file_id, records in records_by_file.items()
            if records
        }
        patterns = {
            "bigint": r"-?\d{1,18}",
            "double": r"-?\d+(\.\d+)?",
            "string": "(?s).*",
        }
        distinct_values = set().union(*values_by_file.values())
        matching_types = (
            dtype
            for dtype, pattern in patterns.items()
            if all(re.fullmatch(pattern, value) for value in distinct_values)
        )
        dtype = next(matching_types) if distinct_values else "double"
        for file_id, values in values_by_file.items():
            total = (
                float(sum(map(len if dtype == "string" else float, values)))
                if values
                else None
            )
            yield table, file_id, column, dtype, len(records_by_file[file_id]), len(
                records_by_file[file_id]
            ) - len(values), total


def test_named_tables_are_profiled_per_file(spark, dataset):
    extracts = {
        file["archive_id"]: list(open_extract_reader(file["file_bytes"]))
        for file in dataset.rows("feed_archives")
    }
    expected = list(profile_columns_by_file("extracts", extracts))
    for table in ("networks", "members"):
        sheet, workbooks = loading.DELIVERED_TABLES[table]["sheet"], dataset.rows(
            "register_workbooks"
        )
        expected += profile_columns_by_file(
            table,
            {
                file["workbook_id"]: read_sheet_records(file, sheet)
                for file in workbooks
            },
        )
    assert_same_rows(loading.import_named_tables(spark, dataset.path), expected)


def test_restatement_diff(spark, dataset):
    old = index_by_key(dataset.expected("unit_measures"))
    new = index_by_key(dataset.after_refresh("unit_measures"))
    change_kinds = {
        key: "changed" for key in old.keys() & new.keys() if old[key] != new[key]
    }
    change_kinds |= dict.fromkeys(new.keys() - old.keys(), "added") | dict.fromkeys(
        old.keys() - new.keys(), "removed"
    )
    null_measures = (None, None, None)
    expected = [
        (*key, kind, *old.get(key, null_measures), *new.get(key, null_measures))
        for key, kind in change_kinds.items()
    ]
    assert set(change_kinds.values()) == {"added", "removed", "changed"}
    assert_same_rows(restatement.restatement_diff(spark, dataset.path), expected)


def test_restatement_payout_impact(spark, dataset):
    changes = expected_payout_changes(
        dataset.expected("fact_performance"), dataset.after_refresh("fact_performance")
    )
    expected = [row for row in changes if row[0] > 20230331]
    assert_same_rows(
        restatement.restatement_payout_impact(spark, dataset.path), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        loading.refresh_current_year,
        loading.load_supporting_tables,
        restatement.upsert_latest_submissions,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, awkward, settings, job):
    first_run = to_sorted_rows(job(spark, awkward.path, settings))
    assert_same_rows(job(spark, awkward.path, settings), first_run)


def test_membership_merge_is_idempotent(spark, awkward, settings):
    first_run, second_run = (
        to_sorted_rows(
            register.merge_membership_register(spark, awkward.path, settings)
        )
        for _ in range(2)
    )
    assert {row[-1] for row in first_run} == {
        "inserted",
        "updated",
        "unchanged",
        "retained",
    }
    assert second_run == [
        (*spell, kind if kind == "retained" else "unchanged")
        for *spell, kind in first_run
    ]


def test_reloading_feed_appends_duplicate_rows(spark, awkward, settings):
    first_run = to_sorted_rows(loading.load_feed(spark, awkward.path, settings))
    assert_same_rows(loading.load_feed(spark, awkward.path, settings), first_run * 2)


def test_loads_all_rows_when_period_is_none(spark, awkward):
    loaded_df = loading.load_single_period(spark, awkward.path, period=None)
    assert_same_rows(
        loaded_df,
        awkward.expected("converted_feed").select(", ".join(loaded_df.columns)),
    )


def test_rejected_files_are_stored_with_a_reason(spark, awkward, settings, warehouse):
    loading.import_feed_archives(spark, awkward.path, settings)
    loading.import_network_sheet(spark, awkward.path, settings)
    truncated_zip_reason = "unreadable: File is not a zip file"
    assert to_sorted_rows(warehouse.read("rejected_archives")) == [
        (7, "file_3.zip", truncated_zip_reason),
        (8, "file_8.zip", "missing headings: QUALITY_SERVICE"),
        (9, "file_9.zip", "unreadable: the archive has no member"),
    ]
    assert to_sorted_rows(warehouse.read("network_sheet_rejected")) == [
        (3, "register_3.zip", truncated_zip_reason)
    ]
