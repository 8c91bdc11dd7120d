"""Tests for license scanning on a synthetic file tree, and for sparse cosine similarity against a dense reference."""

import math
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from scorefold.llm.license_templates import (
    LICENSE_KEYWORDS,
    ALL_RIGHTS_RESERVED,
    UNRECOGNISED_LICENSE,
    load_full_texts,
    build_standard_templates,
)
from scorefold.llm.licenses import scan_licenses, compute_template_similarities
from scorefold.operators.relational import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_sentence,
    collect_records,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, path string, text string"
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def longest_license_text(license_id):
    templates = (
        template for template in build_standard_templates() if template[0] == license_id
    )
    excerpts = (
        " ".join(text.split())
        for name, text in templates
        if text != load_full_texts().get(name)
    )
    return max(excerpts, key=len)


def make_licensed_source(license_id, comment_prefix):
    lines = [
        "Copyright 2031 Example Authors. All rights reserved.",
        "",
        *textwrap.wrap(longest_license_text(license_id)),
    ]
    return (
        "".join(f"{comment_prefix} {line}\n" for line in lines)
        + "value = compute(1, 2)\n" * 200
    )


# Maps each file path to its text and its expected license, origin and license path.
FILE_TREE_CASES = {
    "a/LICENSE": (
        f"MIT License\n\nCopyright Example\n\n{longest_license_text('MIT')}",
        "MIT",
        "own",
        "a/LICENSE",
    ),
    "a/main.py": ("print(1)", "MIT", "inherited", "a/LICENSE"),
    "a/src/deep/er/x.c": (None, "MIT", "inherited", "a/LICENSE"),
    "a/src/license.py": ("", "MIT", "inherited", "a/LICENSE"),
    "a/src/y.java": (
        make_licensed_source("Apache-2.0", " *"),
        "Apache-2.0",
        "own",
        "a/src/y.java",
    ),
    "a/src/z.go": (
        make_licensed_source("BSD-3-Clause", "//"),
        "BSD-3-Clause",
        "own",
        "a/src/z.go",
    ),
    "a/src/w.go": (
        make_licensed_source("BSD-2-Clause", "//"),
        "BSD-2-Clause",
        "own",
        "a/src/w.go",
    ),
    "a/src/v.py": (
        make_licensed_source("LGPL-2.1", "#"),
        "LGPL-2.1",
        "own",
        "a/src/v.py",
    ),
    "a/vendor/COPYING": (
        longest_license_text("GPL-2.0"),
        "GPL-2.0",
        "own",
        "a/vendor/COPYING",
    ),
    "a/vendor//lib/q.c": ("int q;", "GPL-2.0", "inherited", "a/vendor/COPYING"),
    "a/vendor2/q.c": ("int q;", "MIT", "inherited", "a/LICENSE"),
    "a/closed/LICENSE.txt": (
        "Ask us first.",
        UNRECOGNISED_LICENSE,
        "own",
        "a/closed/LICENSE.txt",
    ),
    "a/closed/k.c": (
        "int k;",
        UNRECOGNISED_LICENSE,
        "inherited",
        "a/closed/LICENSE.txt",
    ),
    "tie/LICENSE": ("ISC License", "ISC", "own", "tie/LICENSE"),
    "tie/COPYING": ("MIT Licence", "MIT", "own", "tie/COPYING"),
    "tie/t.c": ("int t;", "ISC", "inherited", "tie/LICENSE"),
    "b/end.txt": (
        generate_sentence(1, 200_000) + " Licensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "own",
        "b/end.txt",
    ),
    "b/tag.rs": (
        "// SPDX-License-Identifier: GPL-3.0\nfn main() {}",
        "GPL-3.0",
        "own",
        "b/tag.rs",
    ),
    "b/mine.txt": (
        generate_sentence(2) + "\nAll rights reserved.",
        ALL_RIGHTS_RESERVED,
        "own",
        "b/mine.txt",
    ),
    "b/story.txt": ("She lost her driving license under the sofa.", None, "none", None),
    "b/other.txt": ("Released under the Frobnitz License.", None, "none", None),
    None: ("Plain text.", None, "none", None),
}


def test_resolves_own_and_inherited_licenses(spark, many_partitions):
    rows = [(None, path, text) for path, (text, *_) in FILE_TREE_CASES.items()]
    rows += [
        rows[0],
        rows[1],
        *((7, f"odd/{i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    records = collect_records(
        scan_licenses(
            with_conflicting_columns(
                create_small_df(spark, rows, SCHEMA), "license", "file", "lowered"
            )
        )
    )
    assert Counter(row["path"] for row in records) == Counter(
        path for _, path, _ in rows
    )
    actual = {
        row["path"]: (row["license"], row["origin"], row["license_path"])
        for row in records
    }
    assert actual == {
        path: (
            FILE_TREE_CASES[path][1:]
            if path in FILE_TREE_CASES
            else (None, "none", None)
        )
        for _, path, _ in rows
    }


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system has no licence files"
)
def test_system_license_files_match_on_full_text(spark):
    license_ids = {
        "Apache-2.0": "Apache-2.0",
        "BSD": "BSD-3-Clause",
        "LGPL-2.1": "LGPL-2.1",
        "MPL-2.0": "MPL-2.0",
    }
    license_ids |= {
        name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    rows = []
    for name in license_ids:
        text = (SYSTEM_LICENSES / name).read_text()
        terms = text.partition("END OF TERMS AND CONDITIONS")[0]
        tree = {
            "LICENSE": text,
            "cut/COPYING": terms,
            "cut/main.c": "int m;",
            "docs/terms.txt": terms,
        }
        rows += [(None, f"{name}/{path}", content) for path, content in tree.items()]
    records = collect_records(scan_licenses(create_small_df(spark, rows, SCHEMA)))
    assert {row["path"]: row["license"] for row in records} == {
        path: license_ids[path.split("/")[0]] for _, path, _ in rows
    }
    assert min(row["similarity"] for row in records) > 0.8


def test_detects_notices_in_surrounding_text(spark):
    # These notices and copyright holders are fictional.
    notices = {
        "Copyright (c) 2020 Acme Inc, licensed under the MIT License.": "MIT",
        "All rights reserved. Acme Inc wrote this tool in 2020 and offers it under the ISC License to you.": "ISC",
        "# Widget parser by Acme Inc and friends, released under the Apache\n# License, Version 2.0 in May 2020 at the "
        "yearly widget fair": "Apache-2.0",
        "Photos by Acme Studio from the summer fair, licensed under CC BY-NC-SA 4.0 since 2020.": "CC-BY-NC-SA-4.0",
        "Copyright (c) 2020 Acme Widget Holdings Inc and its many partners, all rights reserved.": ALL_RIGHTS_RESERVED,
        "Copyright (c) 2020 Acme Inc, this work is licensed under the Frobnitz License.": None,
        "Acme Widget Holdings Inc shipped its old parser under the Apache License, Version 1.1 back in 2001.": None,
        "Our lawyers spent a week comparing the MIT License against several alternatives.": None,
    }
    records = collect_records(
        scan_licenses(
            create_small_df(
                spark,
                [(doc_id, None, text) for doc_id, text in enumerate(notices)],
                SCHEMA,
            )
        )
    )
    assert {row["doc_id"]: row["license"] for row in records} == dict(
        enumerate(notices.values())
    )


def test_root_license_applies_to_all_files_with_non_null_path(spark):
    rows = [
        (1, "LICENSE", "The Unlicense"),
        (2, "top.c", ""),
        (3, "/x/y.c", ""),
        (4, None, ""),
    ]
    records = collect_records(scan_licenses(create_small_df(spark, rows, SCHEMA)))
    assert {row["doc_id"]: row["license"] for row in records} == {
        1: "Unlicense",
        2: "Unlicense",
        3: "Unlicense",
        4: None,
    }


def test_empty_input(spark):
    assert not collect_records(scan_licenses(create_small_df(spark, [], SCHEMA)))


def test_every_template_contains_license_keyword():
    assert all(
        any(keyword in text.lower() for keyword in LICENSE_KEYWORDS)
        for _, text in build_standard_templates()
    )


def test_rejects_template_without_license_keyword(spark):
    with pytest.raises(ValueError, match="Beerware"):
        scan_licenses(
            create_small_df(spark, [], SCHEMA),
            templates=[("Beerware", "You can buy me a beer in return.")],
        )


def test_sparse_cosine_similarity_matches_dense(spark):
    templates = [
        ("A", "use it freely use it"),
        ("B", "never use it"),
        ("C", "share alike"),
    ]
    passages = ["use it", "never ever share it", "share alike", "nothing common"]

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def tfidf_vector(text):
        weights = {
            term: (1 + math.log(count))
            * (
                1
                + math.log(
                    4
                    / (
                        1
                        + sum(
                            term in count_terms(template_text)
                            for _, template_text in templates
                        )
                    )
                )
            )
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    dense = {
        (i, name): sum(
            weight * tfidf_vector(template_text).get(term, 0)
            for term, weight in tfidf_vector(passage).items()
        )
        for i, passage in enumerate(passages)
        for name, template_text in templates
    }
    passages_df = create_small_df(
        spark, list(enumerate(passages)), "number int, passage string"
    )
    records = collect_records(
        compute_template_similarities(passages_df, ["number"], templates)
    )
    sparse = {(row["number"], row["license"]): row["similarity"] for row in records}
    assert sparse == pytest.approx(
        {pair: cosine for pair, cosine in dense.items() if cosine}
    )
