"""Tests for text metrics against SQL and brute-force references, and for line cleaning on synthetic noisy pages."""

import random
import re
from collections import Counter

from scorefold.llm import jobs
from scorefold.llm.definitions import TEXT_METRICS_SQL
from scorefold.llm.quality_rules import apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_sentence,
    collect_records,
    with_conflicting_columns,
    split_words,
)
from tests.support.plans import get_plan_text
from tests.support.rows import assert_same_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

LINE_CASES = {
    "": None,
    " \r": None,
    "Yes.": None,
    "He said “stop!”": None,
    "これは文です。そしてこれも": None,
    "It costs $5 & tax. More": None,
    f"The privacy policy was discussed. {generate_sentence(0)}": None,
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Shoes > Boots": "navigation",
    " Skip to content.": "navigation",
    "© 2031 Example Ltd.": "boilerplate",
    "This site USES COOKIES.": "boilerplate",
    "a heading without an end": "punctuation",
    "www.example.org": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win### big$$$ today.": "punctuation",
}


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def test_line_rules(spark):
    (row,) = collect_records(
        apply_quality_rules(make_documents_df(spark, ["\n".join(LINE_CASES)]))
    )
    assert dict(zip(LINE_CASES, row["line_faults"])) == LINE_CASES


def test_metrics_for_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b# ", "a\n"], k=rng.randint(7, 90)))
        for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        f"{generate_sentence(1, 50_000)}\n" * 2,
        "line.\n" * 50_000,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "words", "lines", "Kept"
    )
    rows = collect_records(apply_quality_rules(docs_df.union(docs_df)))
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert [row[name] for name in METRIC_COLUMNS] == measures(row["text"])
        assert row["kept"] is (not row["base_failed"] and row["lost_share"] <= 0.3)
        assert row["words"] == row["odd.name"] == "extra" and "Kept" not in row
    assert not collect_records(apply_quality_rules(docs_df.limit(0)))


def test_rejects_document_when_removed_fraction_exceeds_threshold(spark):
    body = generate_sentence(1, 200)[:699] + "."
    texts = [
        body,
        f"Home | News | Sport\n{body}\n\nClick here.",
        f"{body}\n{'x' * 300}",
        f"{body}\n{'x' * 301}",
    ]
    rows = collect_by_id(apply_quality_rules(make_documents_df(spark, texts)))
    assert [rows[doc_id]["kept"] for doc_id in range(4)] == [True, True, True, False]
    assert [rows[doc_id]["clean_text"] for doc_id in range(3)] == [
        body,
        f"{body}\n",
        body,
    ]
    assert rows[1]["line_faults"] == ["navigation", None, None, "boilerplate"]


def test_job_matches_sql_and_labels(spark, corpus_dir, corpus):
    result_df = jobs.check_quality_rules(spark, corpus_dir)
    assert not re.search("Exchange|Python|Arrow", get_plan_text(result_df))
    assert_same_rows(
        result_df.select("doc_id", *METRIC_COLUMNS), corpus.sql(TEXT_METRICS_SQL)
    )
    rows, labels = (
        collect_by_id(result_df),
        corpus.sql("SELECT doc_id, quality FROM labels").fetchall(),
    )
    label_matches = [
        rows[doc_id]["kept"] == quality
        for doc_id, quality in labels
        if not rows[doc_id]["base_failed"]
    ]
    assert sum(label_matches) > 0.97 * len(label_matches)
