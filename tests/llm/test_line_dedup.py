"""Tests for suffix array construction and line deduplication against brute-force references."""

import random
from os.path import commonprefix

import pytest

import corpus_pipeline
from scorefold.llm import jobs
from scorefold.llm.line_dedup import remove_repeated_lines
from scorefold.llm.suffix_array import build_suffix_array
from scorefold.operators.relational import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_sentence,
    collect_records,
    with_conflicting_columns,
    split_words,
)
from tests.support.rows import assert_same_rows


def brute_force_line_dedup(texts, min_lines=3, min_chars=100):
    """Deduplicate lines by checking every run of non-blank lines against all runs that start earlier."""
    seen = set()
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        line_numbers, duplicate_indices = [
            line_no for line_no, line in enumerate(lines) if split_words(line)
        ], set()
        for start in range(len(line_numbers)):
            for stop in range(start + 1, len(line_numbers) + 1):
                run = tuple(lines[line_no] for line_no in line_numbers[start:stop])
                if run in seen and (
                    len(run) >= min_lines or len("".join(run)) >= min_chars
                ):
                    duplicate_indices.update(range(start, stop))
                seen.add(run)
        removed = {
            line_no
            for i in duplicate_indices
            for line_no in range(
                line_numbers[i], line_numbers[i + (i + 1 in duplicate_indices)] + 1
            )
        }
        yield doc_id, text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        ), len(removed)


def test_suffix_array_order_and_lcp(spark, many_partitions):
    rng = random.Random(0)
    base = rng.choices(range(3), k=27)
    sequences = [
        [7] * 21,
        [1, 2] * 9,
        base,
        base,
        [*base, 0],
        [*base[:22], 9],
        [*base[3:14], 8, *base[15:]],
        [5],
    ]
    sequences += [rng.choices(range(2), k=rng.randint(1, 17)) for _ in range(25)]
    rows = [
        (100 * i + offset, 100 * i + len(sequence), symbol)
        for i, sequence in enumerate(sequences)
        for offset, symbol in enumerate(sequence)
    ]
    sorted_suffixes = [
        ([], None),
        *sorted(
            (sequences[start // 100][start % 100 :], start) for start, _, _ in rows
        ),
    ]
    expected = [
        (
            rank,
            sorted_suffixes[rank][1],
            len(commonprefix([sorted_suffixes[rank - 1][0], sorted_suffixes[rank][0]])),
        )
        for rank in range(1, len(sorted_suffixes))
    ]
    result_df = build_suffix_array(
        create_small_df(spark, rows, "start long, stop long, symbol long")
    )
    assert_same_rows(result_df.select("place", "start", "lcp"), expected)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 100), (5, 12)])
def test_random_corpora_match_brute_force(spark, many_partitions, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "a ", "", " ", "longer", "a much longer line"]
    texts = [
        "\n".join(rng.choices([*lines, str(i)], k=rng.randint(1, 16)))
        for i in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, *texts[:5], "z\n" * 14]
    result_df = remove_repeated_lines(
        make_documents_df(spark, texts).repartition(3),
        min_lines=min_lines,
        min_chars=min_chars,
    )
    assert_same_rows(
        result_df.drop("removed_spans"),
        brute_force_line_dedup(dict(enumerate(texts)), min_lines, min_chars),
    )


def test_handles_duplicate_ids_null_ids_and_long_text(spark):
    passage = generate_sentence(1)
    long_text = "\n".join(map(str, range(60_000)))
    rows = [
        (1, f"x\ny\nz\n{passage}"),
        (1, f"x\ny\nz\n{passage}"),
        (2, "start\nx\n\ny\nz\nend\nx\ny"),
        (3, f"{long_text}\n{passage}"),
        (4, passage),
        (4, "another text under this id"),
        (None, f"{passage}\nlast"),
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string"),
        "spans",
        "lines",
        "removed_lines",
    )
    result_df = remove_repeated_lines(docs_df)
    expected = [
        (*rows[0], 0),
        (*rows[0], 0),
        (2, "start\nend\nx\ny", 4),
        (3, long_text, 1),
        (4, "", 1),
        (*rows[5], 0),
    ]
    assert_same_rows(
        result_df.select("doc_id", "text", "removed_lines"),
        [*expected, (None, "last", 1)],
    )
    second_doc = collect_by_id(result_df)[2]
    assert (second_doc["removed_spans"], second_doc["spans"]) == (
        [{"first": 1, "last": 4}],
        "extra",
    )


def test_empty_input(spark):
    assert not collect_records(remove_repeated_lines(make_documents_df(spark, [])))


def test_job_matches_brute_force(spark, corpus_dir, corpus_texts):
    result_df = jobs.deduplicate_lines(spark, corpus_dir)
    assert_same_rows(
        result_df.drop("removed_spans"),
        brute_force_line_dedup(corpus_texts, min_lines=1),
    )


def test_stage_and_job_remove_short_repeated_lines(spark, tmp_path):
    # These pages are synthetic test data.
    texts = [
        "one\nShare this\nTop",
        "Share this\ntwo",
        "three\nShare this\nTop",
        "four\nagain\nagain",
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    docs_df = create_small_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = list(enumerate([texts[0], "two", "three", "four\nagain"]))
    assert_same_rows(
        corpus_pipeline.line_dedup(spark, docs_df, str(tmp_path)).select(
            "doc_id", "text"
        ),
        expected,
    )
    assert_same_rows(
        jobs.deduplicate_lines(spark, str(tmp_path)).select("doc_id", "text"), expected
    )
