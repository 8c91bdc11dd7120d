"""Jobs that each apply one corpus operator to a full table in the input directory."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorefold.llm.byte_pairs import BytePairCodec, encode_texts, read_ranks
from scorefold.llm.embedding_dedup import deduplicate_embeddings
from scorefold.llm.language_id import identify_languages, train_language_model
from scorefold.llm.licenses import scan_licenses
from scorefold.llm.line_dedup import remove_repeated_lines
from scorefold.llm.packing import split_into_chunks, pack_chunks
from scorefold.llm.quality_classifier import (
    FactorisationMachine,
    score_quality,
    train_quality_model,
)
from scorefold.llm.quality_rules import apply_quality_rules
from scorefold.llm.simhash import deduplicate_by_simhash
from scorefold.llm.tokenizing import tokenize
from scorefold.llm.url_filter import filter_urls, split_url
from scorefold.operators.relational import join_skewed_lookup
from scorefold.sources.folders import join_path

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the input directory."""
    return spark.read.parquet(join_path(input_dir, f"{name}.parquet"))


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def encode_documents(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    codec = BytePairCodec(
        read_ranks(_tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    )
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, codec, round_trip=True).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scan_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect the declared or inherited licence of each row (``doc_id``, ``path``, ``text``) in the ``files`` table."""
    return scan_licenses(read_table(spark, input_dir, "files"))


def judge_urls(
    spark: SparkSession, input_dir: str, *, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Allow or block each page based on the URL rules or its host's reputation.

    A page takes the quality label, if any, of the document whose id ends its URL path, as in ``/en/825.html``.
    """
    pages = read_table(spark, input_dir, "pages")
    doc_id = F.regexp_extract(
        split_url(F.col("url"))["path"], r"/(\d+)(?:\.\w+|/)?\z", 1
    ).try_cast("long")
    labels = read_table(spark, input_dir, "labels").select(
        "doc_id", (F.col("quality") == 0).alias("bad")
    )
    return filter_urls(
        pages,
        join_skewed_lookup(
            pages.select("url", doc_id.alias("doc_id")), labels, ["doc_id"], "inner"
        ),
        rules,
    )


def check_quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quality metrics for each document and evaluate it by how much text the line rules remove."""
    evaluated = apply_quality_rules(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    removed_lines = F.size(F.array_compact("line_faults")).cast("long")
    return evaluated.withColumn("removed_lines", removed_lines).drop(
        "text", "clean_text", "line_faults"
    )


def group_near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles are within a Hamming distance of 2."""
    return deduplicate_by_simhash(
        read_table(spark, input_dir, "documents"), shingle_words=3, max_distance=2
    )


def deduplicate_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep only the first occurrence of each line, however short, and return the documents and the removed spans."""
    return remove_repeated_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text"), min_lines=1
    )


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split their ``ids`` into chunks of up to 4,096 tokens, each with a checksum."""
    path = _tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    chunks = split_into_chunks(
        tokenize(
            docs.select("doc_id", "text"), path, end_id=END_OF_DOCUMENT_ID, by_word=True
        )
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def pack_documents(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, and return the position of each chunk."""
    return pack_chunks(
        build_token_chunks(
            read_table(spark, input_dir, "documents"), tokenizer_dir
        ).drop("ids")
    )


def group_near_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95, and count each one's links."""
    return deduplicate_embeddings(
        read_table(spark, input_dir, "embeddings"), threshold=0.95
    )


def predict_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a language identifier on 80% of the documents and predict for all of them, flagging the held-out 20%."""
    docs = read_table(spark, input_dir, "documents")
    is_held_out = _in_fold(0, 5)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def build_quality_model(spark: SparkSession, input_dir: str) -> FactorisationMachine:
    """Train the quality classifier on the labels of two thirds of the documents."""
    labels = read_table(spark, input_dir, "labels").filter(~_in_fold(1, 3))
    return train_quality_model(
        read_table(spark, input_dir, "documents"), labels, metadata=["n_chars"]
    )


def predict_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for quality, flagging the third whose labels were held out."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text", "n_chars")
    scored = score_quality(docs, build_quality_model(spark, input_dir))
    return scored.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "score", "predicted"
    )
