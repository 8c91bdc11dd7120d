"""Test detection and classification of labels missing from the measure map. The misspellings are synthetic."""

from pyspark.sql import functions as F

from scorefold.operators import labels
from scorefold.operators.feed import parse_amount
from scorefold.plans import feed_audit
from scorefold.plans.report import Report
from tests.support.files import make_feed_row, make_input_df
from tests.support.rows import assert_same_rows


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def find_nearest_labels_for_unmatched(dataset):
    unmatched = dataset.sql(
        "SELECT ind_code, field_name, count(*), count(DISTINCT org_code) FROM load_feed "
        "ANTI JOIN (SELECT ind_code, measure_label AS field_name FROM measure_map) USING (ind_code, field_name) "
        "WHERE field_name IS NOT NULL GROUP BY ALL"
    )
    for code, label, *counts in unmatched.fetchall():
        candidates = [
            entry["measure_label"]
            for entry in dataset.rows("measure_map")
            if entry["ind_code"] == code
        ]
        distance, nearest = min(
            (edit_distance(label, candidate), candidate) for candidate in candidates
        )
        yield code, label, *counts, nearest, distance


def test_nearest_label_minimizes_code_point_edit_distance(spark, dataset):
    assert_same_rows(
        feed_audit.unmapped_labels(spark, dataset.path),
        find_nearest_labels_for_unmatched(dataset),
    )


def test_nearest_label_breaks_ties_by_sort_order_and_is_null_for_unmapped_code(spark):
    feed_df = make_input_df(
        spark,
        "submission_feed",
        [make_feed_row(field_name="\N{PILL}a"), make_feed_row(ind_code="NCD003")],
    )
    measure_map_rows = [
        {"ind_code": "NCD123", "measure_label": label}
        for label in ("ba", "Za", "\N{SYRINGE}a")
    ]
    result_df = labels.find_unmapped_labels(
        feed_df, make_input_df(spark, "measure_map", measure_map_rows)
    )
    assert_same_rows(
        result_df,
        [("NCD123", "\N{PILL}a", 1, 1, "Za", 1), ("NCD003", "den", 1, 1, None, None)],
    )


def test_misspelt_labels_get_type_of_intended_label(spark, sample):
    known_types = {
        (entry["ind_code"], entry["measure_label"]): entry["fix_type"]
        or entry["measure_type"]
        for entry in sample.rows("measure_map")
        if entry["measure_type"] != labels.UNKNOWN_TYPE
    }
    expected_types = {
        (code, label): known_types[code, nearest]
        for code, label, _, _, nearest, distance in find_nearest_labels_for_unmatched(
            sample
        )
        if distance == 1 and (code, nearest) in known_types
    }
    suggested_types = {
        row[:2]: row.suggested_type
        for row in feed_audit.suggest_measure_types(spark, sample.path).collect()
    }
    assert len(expected_types) > 50
    assert sum(
        suggested_types[key] == expected_types[key] for key in expected_types
    ) >= 0.95 * len(expected_types)
    assert not known_types.keys() & suggested_types.keys()


def test_type_suggestions_generalize_to_held_out_indicator(spark, sample, settings):
    report = Report.open(spark, sample.path, settings)
    measure_map_df = report.read("measure_map")
    is_held_out = F.col("ind_code") == "NCD005"
    masked_df = measure_map_df.withColumn(
        "measure_type", F.when(is_held_out, "UKN").otherwise(F.col("measure_type"))
    )
    suggested_df = labels.suggest_measure_types(report.feed, masked_df).filter(
        is_held_out & (F.col("label_status") == "unknown")
    )
    expected_df = measure_map_df.filter(
        is_held_out & F.col("measure_type").isin("NUM", "DEN")
    ).select("measure_label", "measure_type")
    assert (
        set()
        < set(expected_df.collect())
        <= set(suggested_df.select("field_name", "suggested_type").collect())
    )


def test_type_is_inferred_from_values_when_label_text_is_uninformative(spark):
    raw_values = {"aaa": "900", "bbb": "Y", "xxx": "1000", "yyy": "N", "zzz": "*"}
    feed_df = make_input_df(
        spark,
        "submission_feed",
        [
            make_feed_row(field_name=label, raw_value=raw_values[label])
            for label in raw_values
        ],
    )
    measure_map_rows = [
        (None, "NCD123", "DEN", None, "aaa"),
        (None, "NCD123", "EXC", "PCA", "bbb"),
    ]
    suggested_df = labels.suggest_measure_types(
        parse_amount(feed_df), make_input_df(spark, "measure_map", measure_map_rows)
    )
    assert_same_rows(
        suggested_df.select("field_name", "suggested_type"),
        [("xxx", "DEN"), ("yyy", "PCA"), ("zzz", None)],
    )
