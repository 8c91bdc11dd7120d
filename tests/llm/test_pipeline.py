"""Tests for each pipeline stage on the generated corpus, with injected duplicate, low-quality and edge-case rows."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from scorefold.llm import jobs
from scorefold.operators.relational import create_small_df
from scorefold.sources.folders import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_sentence,
    collect_records,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(
    spark, corpus_dir, corpus, tokenizer_dir
):
    lines = corpus.sql(
        """SELECT DISTINCT unnest(string_split(text, chr(10))) AS line
           FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND lang = 'en' ORDER BY md5(line)"""
    ).fetchall()
    body, shared_passage, menu_body, quoting_body = (
        " ".join(line for (line,) in lines[start : start + 30])
        for start in range(0, 120, 30)
    )
    injected_texts = {
        "original": body,
        "copy": body,
        "near copy": f"{body} Indeed.",
        "with menu": f"Home | News | Sport\n{menu_body}\n{shared_passage}",
        "quoting": f"{quoting_body}\n{shared_passage}",
        "menu only": " | ".join(generate_sentence(1).split()),
        "stammer": " ".join(
            word for word in generate_sentence(2, 40).split() for _ in range(4)
        ),
        "null": None,
    }
    ids = {name: 10**6 + i for i, name in enumerate(injected_texts)}
    rows = [
        (ids[name], text, None, None, text and len(text))
        for name, text in injected_texts.items()
    ]
    docs_df = (
        jobs.read_table(spark, corpus_dir, "documents")
        .filter("doc_id < 60")
        .union(create_small_df(spark, rows, SCHEMA))
    )

    stage_outputs = {}
    for name, step in corpus_pipeline.STAGES:
        docs_df = stage(step(spark, docs_df, corpus_dir))
        rows_by_id = collect_by_id(docs_df)
        stage_outputs[name] = {
            case: rows_by_id[doc_id]
            for case, doc_id in ids.items()
            if doc_id in rows_by_id
        }
        if name != "packing":
            assert docs_df.dtypes == create_small_df(spark, [], SCHEMA).dtypes
            assert all(
                row["n_chars"] == len(row["text"]) for row in rows_by_id.values()
            )

    assert set(injected_texts) - set(stage_outputs["quality_rules"]) == {
        "menu only",
        "null",
    }
    assert set(stage_outputs["quality_rules"]) - set(
        stage_outputs["quality_classifier"]
    ) == {"stammer"}
    texts = {case: row["text"] for case, row in stage_outputs["line_dedup"].items()}
    assert (texts["original"], texts["copy"]) == (body, "")
    assert (texts["with menu"], texts["quoting"]) == (
        f"{menu_body}\n{shared_passage}",
        quoting_body,
    )
    assert set(stage_outputs["simhash_dedup"]) - {"copy"} == {
        "original",
        "with menu",
        "quoting",
    }
    assert set(stage_outputs["packing"]) == set(stage_outputs["simhash_dedup"])
    tokens = (
        Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
        .encode(quoting_body, add_special_tokens=False)
        .ids
    )
    chunks = collect_records(
        docs_df.filter(docs_df.doc_id == ids["quoting"]).orderBy("start")
    )
    assert np.frombuffer(
        b"".join(chunk["ids"] for chunk in chunks), "<u4"
    ).tolist() == [*tokens, 2]


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, corpus_dir, name, step):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_sentence(1, 50_000)])
    ]
    rows += [rows[-1], (None, generate_sentence(2), "en", "web", 3)]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA),
        "kept",
        "score",
        "identity",
        "ids",
        "start",
    )
    records = collect_records(step(spark, docs_df, corpus_dir))
    ids = [row["doc_id"] for row in records]
    last_id = len(EDGE_CASE_TEXTS)
    assert name == "packing" or all(
        list(row) == corpus_pipeline.DOCUMENT_COLUMNS for row in records
    )
    if name == "quality_rules":
        assert sorted(ids, key=str) == [last_id, last_id, None]
    elif name == "quality_classifier":
        assert ids.count(last_id) in (0, 2) and ids.count(0) == ids.count(1)
    elif name == "simhash_dedup":
        assert sorted(ids, key=str) == sorted(
            [0, *range(3, last_id + 1), None], key=str
        )
    else:
        assert set(ids) == {*range(last_id + 1), None}


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_small_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_small_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert not collect_records(corpus_pipeline.run(spark, str(tmp_path)))
