"""Pipeline from raw documents to packed training sequences: clean, classify, deduplicate lines and documents, and pack.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All but the last return the
``documents`` schema and drop any extra columns. Null languages, sources and lengths pass through, ``n_chars`` is
recomputed when the text changes, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorefold.llm import jobs
from scorefold.llm.line_dedup import remove_repeated_lines
from scorefold.llm.packing import pack_chunks
from scorefold.llm.quality_classifier import score_quality
from scorefold.llm.quality_rules import apply_quality_rules
from scorefold.llm.simhash import deduplicate_by_simhash
from scorefold.sources.folders import stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _replace_text(docs: DataFrame, new_text: Column, is_changed: Column) -> DataFrame:
    n_chars = F.when(is_changed, F.length(new_text)).otherwise(F.col("n_chars"))
    return docs.withColumns({"text": new_text, "n_chars": n_chars}).select(
        DOCUMENT_COLUMNS
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules, including documents with null or empty text."""
    valid_df = apply_quality_rules(docs.select(DOCUMENT_COLUMNS)).filter("kept")
    return _replace_text(valid_df, F.col("clean_text"), F.col("lost_share") > 0)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.5. Null text is scored as empty, and duplicate rows get the same result.

    The model is trained on the unfiltered input documents, because the quality rules remove most negative examples.
    """
    scored_df = score_quality(
        docs.select(DOCUMENT_COLUMNS), jobs.build_quality_model(spark, sf_dir)
    )
    return scored_df.filter(F.col("predicted") == 1).select(DOCUMENT_COLUMNS)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each line, however short. Rows are retained even if text is null or emptied."""
    deduped_df = remove_repeated_lines(docs.select(DOCUMENT_COLUMNS), min_lines=1)
    return _replace_text(deduped_df, F.col("text"), F.col("removed_lines") > 0)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each cluster of near-duplicates.

    Texts that are null or contain no words form a single cluster. Exact duplicate rows are also deduplicated.
    """
    # Surrogate key that sorts like doc_id, but is never null and distinguishes rows that differ in any column.
    row_key = F.struct(
        F.col("doc_id").isNull(), F.zeroifnull("doc_id"), F.xxhash64(*DOCUMENT_COLUMNS)
    )
    keyed_df = docs.select(*DOCUMENT_COLUMNS, row_key.alias("identity"))
    clusters_df = deduplicate_by_simhash(
        keyed_df.select(F.col("identity").alias("doc_id"), "text"),
        shingle_words=3,
        max_distance=2,
    )
    retained_keys_df = clusters_df.filter("kept").select(
        F.col("doc_id").alias("identity")
    )
    row_num = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    keyed_df = keyed_df.join(retained_keys_df, "identity", "left_semi").withColumn(
        "copy_no", row_num
    )
    return keyed_df.filter(F.col("copy_no") == 1).select(DOCUMENT_COLUMNS)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and assign its chunks, with their ``ids``, to sequences for ``assemble_sequences`` to build.

    Null or empty text yields only the EOS token, long text is split into chunks, and duplicate rows are all packed.
    """
    return pack_chunks(jobs.build_token_chunks(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materialising each result to shared storage and reading it back."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
