"""Generate a small input dataset with many edge cases. All data is synthetic, including malformed text and files."""

import random

from scorefold import Scheme
from scorefold.schemas import EXTRACT_HEADERS
from tests.support.files import (
    make_delivery_row,
    make_extract_zip,
    make_feed_row,
    make_register_workbook,
    write_inputs,
    make_zip,
)

_INDICATOR_CODES = ["NCD003", "NCD004", "NCD005", "NCD112", "NCD120", "NCD123"]
_LABELS = {
    "met": ("NUM", None),
    "met, late": ("NUM", None),
    "eligible": ("DEN", None),
    "Inscope bookings": ("DEN", None),
    "refused": ("PCA", "EXC"),
    "moved away": ("UKN", "PCA"),
    "too young": ("EXC", None),
}
_EDGE_CASE_LABELS = [
    None,
    "Met",
    "met ",
    "eligble",
    "éligible",
    "e\N{COMBINING ACUTE ACCENT}ligible",
    "m\N{PILL}t",
]
_EDGE_CASE_VALUES = [
    None,
    "",
    "0",
    "0",
    "Y",
    "N",
    "y",
    " 12 ",
    "7.5",
    "-1",
    "1,204",
    "3E0",
    "12d",
    "NaN",
    "1e999",
    "4\n",
]
_EDGE_CASE_DATES = [
    None,
    "2023-02-30",
    "01/06/2023",
    "2023-6-1",
    "2023-06-01 ",
    "2021-01-01",
]
_EDGE_CASE_TIMES = [None, "99:99:99", "24:00:00", "9:00:00"]
_NAMES = [
    "Hill",
    " Hill ",
    'The "Old" Mill, Upper',
    "Café",
    "two\nlines",
    "two\r\nlines",
    "back\\",
    "NULL",
    "",
    None,
]
_DAYS = [
    20190401,
    20220430,
    20220501,
    20221231,
    20230101,
    20231031,
    20231101,
    20231130,
    20231201,
]

_PRACTICES = [f"P{number:02d}" for number in range(40)]
_NETWORKS = [f"N{number:02d}" for number in range(16)]


class _FuzzRandom(random.Random):
    def odd(self, default, alternatives, probability=0.1):
        """Return a random alternative with the given probability, otherwise the default."""
        return self.choice(alternatives) if self.random() < probability else default


def _generate_submission(rng, period, practice, ind_code):
    eligible = rng.choice([4, 8, 10, 40])
    values = {"met": rng.randint(eligible // 3, eligible), "eligible": eligible}
    values |= {
        label: rng.randint(0, 2)
        for label in rng.sample(list(_LABELS), 2)
        if label not in values
    }
    submit_date = f"2023-{rng.randint(10, 11)}-0{rng.randint(1, 2)}"
    user_id = rng.choice(["cro-processor", "user1"])
    for label, value in values.items():
        submit_time = (
            f"{rng.randint(0, 23):02d}:{rng.choice(['00', '30'])}:0{rng.randint(0, 1)}"
        )
        row = make_feed_row(
            org_code=rng.odd(practice, [practice.lower(), f"{practice} "], 0.02),
            org_name=rng.choice(_NAMES),
            ach_date=rng.odd(period, [None, 202309, 20230231, 20240229], 0.02),
            ind_code=rng.odd(ind_code, [None, ind_code.lower(), "LCL201"], 0.02),
            field_name=rng.odd(label, _EDGE_CASE_LABELS, 0.05),
            raw_value=rng.odd(str(value), _EDGE_CASE_VALUES),
            submit_user_id=rng.odd(
                user_id, [None, "CRO-PROCESSOR", f"user-{practice}"]
            ),
            submit_date=rng.odd(submit_date, _EDGE_CASE_DATES),
            submit_time=rng.odd(submit_time, _EDGE_CASE_TIMES),
            last_submission=rng.odd("Y", ["N", "y", None], 0.15),
        )
        yield from [row] * rng.odd(1, [2, 3], 0.05)
        if rng.random() < 0.05:
            yield row | {
                "submit_user_id": "cro-processor",
                "last_submission": None,
                "raw_value": "2",
            }


def _generate_feed(rng, periods):
    """Generate skewed feed rows: about a third of the submissions come from the first practice."""
    keys = [
        (period, code)
        for period in periods
        for code in _INDICATOR_CODES
        if (period, code) != (20230930, "NCD004")
    ]
    skewed_practices = _PRACTICES[:1] * 17 + _PRACTICES[:35]
    return [
        row
        for period, code in keys
        for practice in skewed_practices
        if rng.random() < 0.7
        for row in _generate_submission(rng, period, practice, code)
    ]


def _generate_register(rng):
    """Generate networks and skewed membership spells: about a third are in the first network and none in the last."""
    networks = [
        (
            code,
            rng.choice(_NAMES),
            rng.choice(["S1", "S2", "S3", "S9", None]),
            rng.choice(_NAMES),
            None,
            close_date,
        )
        for code, close_date in zip(
            _NETWORKS,
            [None, 20220430, 20221231, 20231031, 20231130, 20230231] + [None] * 10,
        )
    ]
    spells = [
        (
            practice,
            rng.choice(_NAMES),
            rng.odd(_NETWORKS[0], [*_NETWORKS[:-1], "N99"], 0.67),
            rng.odd(20190401, [None, *_DAYS], 0.4),
            rng.odd(None, _DAYS, 0.3),
        )
        for practice in _PRACTICES[:30] + _PRACTICES[33:]
        for _ in range(rng.randint(1, 3))
    ]
    merger_spells = [
        ("P01", "Hill", "N01", 20190401, 20220430),
        ("P01", "Hill", "N02", 20220501, 20221231),
    ]
    return networks, [
        *spells,
        *rng.sample(spells, 6),
        *merger_spells,
        ("P01", "Hill", "N07", 20230101, None),
    ]


def _generate_archives(rng, feed):
    restated_rows = [
        row
        for row in feed
        if (row["ach_date"] or 0) > 20230228 and row["ach_date"] != 20230531
    ]
    restated_rows = [
        row | {"raw_value": rng.odd(row["raw_value"], ["5", "n/a"])}
        for row in restated_rows
    ]
    restated_rows += _generate_feed(rng, [20231130])
    columns = [*EXTRACT_HEADERS, "NOTE"]
    archives = [
        make_extract_zip(
            restated_rows[part::4],
            columns=rng.sample(columns, len(columns)),
            line_end=rng.choice(["\n", "\r\n"]),
        )
        for part in range(4)
    ]
    return [
        *(
            make_delivery_row(archive_id, content, hour=5)
            for archive_id, content in enumerate(archives)
        ),
        make_delivery_row(
            4, make_extract_zip(restated_rows[:40]), "file_0.zip", hour=5
        ),
        make_delivery_row(
            5, make_extract_zip(restated_rows[-40:]), "file_1.zip", hour=6
        ),
        make_delivery_row(6, archives[3], "file_2.zip", hour=4),
        make_delivery_row(7, archives[3][:-30], "file_3.zip", hour=9),
        make_delivery_row(8, make_extract_zip(restated_rows, columns=columns[1:])),
        make_delivery_row(9, make_zip({})),
    ]


def _generate_workbooks(rng, networks, spells):
    networks = [
        *networks[:-2],
        networks[7],
        (None, "No code", "S1", None, "soon", None),
    ]
    spells = [
        (gp_cd, rng.odd(name, _NAMES), *unchanged, rng.odd(end, _DAYS))
        for gp_cd, name, *unchanged, end in spells[5:]
    ]
    spells += [
        ("P31", "New", "N08", "20230401", None),
        (None, "No code", "N08", 20230401, None),
        ("P32", *[None] * 4),
    ]
    zipped_workbook = make_zip(
        {
            "note.txt": "see workbook",
            "register.xlsx": make_register_workbook(networks[8:], spells[30:]),
        }
    )
    return [
        make_delivery_row(
            1, make_register_workbook(networks[:8], spells[:30]), "register_1.xlsx"
        ),
        make_delivery_row(2, zipped_workbook, "register_2.zip"),
        make_delivery_row(3, zipped_workbook[:100], "register_3.zip"),
    ]


def _generate_practice_lookups(rng):
    extract_dates = ["2023-10-01", "2023-11-01"]
    suppliers = ["Äsk", "ÄSK ", "Unknown", " ", "", None]
    formatted_numbers = [
        " 12,345 ",
        "72.50%",
        "-1,000.5",
        "123,5",
        "-",
        "n/a",
        "",
        "5\n",
        "1.",
        None,
    ]
    return {
        "patient_lists": [
            (
                rng.choice(extract_dates),
                rng.choice(_PRACTICES),
                "ALL",
                None,
                rng.odd(list_size, [0, None], 0.3),
            )
            for list_size in range(100, 150)
        ],
        "system_suppliers": [
            (
                rng.odd(rng.choice(_PRACTICES), [None]),
                rng.choice(suppliers),
                "x",
                None,
                remark,
            )
            for remark in _NAMES * 5
        ],
        "local_returns": [
            (row_id, "P01", "A", "20231031", text, text, None, text, "1.5", "2")
            for row_id, text in enumerate(formatted_numbers)
        ],
    }


def _generate_fixed_lookups(rng):
    """Generate the static lookup tables.

    One submitted code is not in the scheme, one indicator has equal thresholds, and one label maps to two types.
    """
    measure_map = [
        (None, code, *types, label)
        for code in _INDICATOR_CODES
        for label, types in _LABELS.items()
    ]
    measure_map += [
        measure_map[0],
        (None, "NCD003", "PCA", None, "met"),
        (None, "NCD003", "NUM", None, "unused"),
    ]
    indicators = [
        ("NCD003", "A", 0.5, 0.75, "1,000"),
        ("NCD004", "B", 0.6, 0.6, "0"),
        ("NCD120", "C", 0.1, 0.9, "n/a"),
    ]
    columns = ("ncd_cd", "pcg_cd", "ind_lt", "ind_ut", "budget_2324")
    return {
        "measure_map": measure_map,
        "scheme_info": [
            dict(zip(columns, values), pts=20, pt_val=12.5) for values in indicators
        ],
        "projection_rules": [
            (code, rule, month, rng.odd(1.2, [None]))
            for code, rule in (("A", "C_GROWTH"), ("B", "W_GROWTH"), ("C", "W_GROWTH"))
            for month in range(6, 13)
        ],
        "area_lookup": [
            *[("S1", "One", "I1", "Area 1", "R1", "Region")] * 2,
            ("S2", "Two", "I1", "Area 1", "R1", "Region"),
            ("S2", "TWO", "I1", "Area 1", "R1", "Region"),
            ("S3", "Three", "I2", "Area 2", "R1", "Region"),
            ("S3", "Three", None, None, None, None),
        ],
    }


def write_edge_case_inputs(input_dir, seed=1):
    rng = _FuzzRandom(seed)
    feed = _generate_feed(
        rng,
        [
            period
            for period in Scheme().periods[2:19]
            if period not in (20221130, 20230731)
        ],
    )
    feed.append(make_feed_row(ach_date=20231130, last_submission="N"))
    networks, spells = _generate_register(rng)
    write_inputs(
        input_dir,
        submission_feed=feed,
        feed_archives=_generate_archives(rng, feed),
        register_workbooks=_generate_workbooks(rng, networks, spells),
        care_networks=networks,
        practice_spells=spells,
        **_generate_practice_lookups(rng),
        **_generate_fixed_lookups(rng),
    )
    return input_dir
