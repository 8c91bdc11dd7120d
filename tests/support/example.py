"""A synthetic scheme with one indicator and four networks, small enough to verify by hand.

A submits in all four periods and B misses August. C has a practice that never submits, and D has no practice.
"""

from tests.support.files import SIMPLE_MEASURE_MAP, make_feed_row

PERIODS = (20230731, 20230831, 20230930, 20231031)


def make_submissions(practice, counts, periods=PERIODS):
    """Build feed rows from one (numerator, denominator) pair per period. None marks a missing pair or value."""
    return [
        make_feed_row(
            org_code=practice, ach_date=period, field_name=label, raw_value=str(value)
        )
        for period, pair in zip(periods, counts, strict=True)
        for label, value in zip(("num", "den"), pair or ())
        if value is not None
    ]


EXAMPLE_INPUTS = {
    "submission_feed": [
        *make_submissions("PA", [(100, 200), (104, 200), (110, 200), (118, 200)]),
        *make_submissions("PB", [(70, 100), None, (72, 100), (75, 100)]),
    ],
    "care_networks": [{"pcn_cd": code, "subicb_cd": "S"} for code in "ABCD"],
    "practice_spells": [
        {"gp_cd": f"P{code}", "pcn_cd": code, "start_rel": 20200401} for code in "ABC"
    ],
    "patient_lists": [
        {"gp_cd": "PA", "pats": 30_000},
        {"gp_cd": "PB", "pats": 10_000},
        {"gp_cd": "PC", "pats": 20_000},
    ],
    "area_lookup": [("S", "Sub-area", "I", "Area", "R", "Region")],
    "measure_map": SIMPLE_MEASURE_MAP,
    "scheme_info": [
        {
            "ncd_cd": "NCD123",
            "pcg_cd": "X",
            "ind_lt": 0.65,
            "ind_ut": 0.8,
            "pts": 22,
            "pt_val": 198.0,
        }
    ],
    "projection_rules": [("X", "W_GROWTH", 7, None)],
}
