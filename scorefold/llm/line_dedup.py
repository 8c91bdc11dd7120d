"""Deduplicate runs of consecutive lines using a suffix array over the line ids of the whole corpus.

Suffixes that start with the same lines are adjacent in the array and form an interval in which the longest common
prefix (LCP) is at least that number of lines. The minimum LCP in an interval is the length of the maximal run shared by
all its suffixes. The earliest occurrence of the run is kept and the others are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorefold.llm.frames import (
    hash128_columns,
    with_columns_evaluated_once,
    has_word,
    stash_input_columns,
    restore_input_columns,
)
from scorefold.llm.suffix_array import build_suffix_array
from scorefold.operators.order_statistics import with_running_total
from scorefold.operators.relational import join_skewed_lookup
from scorefold.sources.folders import stage, temporary_stages

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def _document_key() -> dict[str, Column]:
    """Return the composite key that identifies and orders documents, even when ids are null or duplicated."""
    return {
        "doc_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        "text_hash": F.xxhash64("text"),
    }


def _build_line_sequences(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Group non-unique lines into input sequences for the suffix array, with positions in corpus order.

    A duplicate run cannot contain a unique line, so each unique line ends a sequence. ``needs`` is the minimum number
    of lines for a run starting at this line to qualify for removal. Sequences with no qualifying run are dropped.
    """
    keyed_docs = docs.select(
        "text", *(column.alias(name) for name, column in _document_key().items())
    )
    lines = keyed_docs.select(
        *_DOCUMENT_KEY_COLUMNS,
        F.posexplode(F.filter(F.split("text", "\n"), has_word)).alias(
            "line_no", "line"
        ),
    )
    hash_columns = hash128_columns(F.col("line"))
    with temporary_stages(docs.sparkSession) as stage_temporary:
        lines = stage_temporary(
            lines.withColumns({**hash_columns, "chars": F.length("line")}).drop("line")
        )
        duplicate_hashes = (
            lines.groupBy(*hash_columns).count().filter(F.col("count") > 1)
        )
        line_ids = stage_temporary(
            duplicate_hashes.select(
                *hash_columns, F.monotonically_increasing_id().alias("symbol")
            )
        )
        lines = (
            join_skewed_lookup(lines, line_ids, list(hash_columns), "inner")
            .drop(*hash_columns)
            .repartitionByRange(*_DOCUMENT_KEY_COLUMNS)
            .distinct()
        )

        line_no = F.col("line_no")
        row_number = F.row_number().over(
            Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy(line_no)
        )
        sequence_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS, "sequence")
        qualifying_lengths = (
            F.when(
                F.sum("chars").over(
                    sequence_window.orderBy(line_no).rowsBetween(0, run_length - 1)
                )
                >= min_chars,
                run_length,
            )
            for run_length in range(1, min_lines)
        )
        lines = lines.withColumn("sequence", line_no - row_number).withColumns(
            {
                "needs": F.coalesce(*qualifying_lengths, F.lit(min_lines)),
                "rest": F.max(line_no).over(sequence_window) - line_no + 1,
            }
        )
        lines = lines.withColumn(
            "has_run", F.bool_or(F.col("needs") <= F.col("rest")).over(sequence_window)
        ).filter("has_run")
        lines = lines.sortWithinPartitions(*_DOCUMENT_KEY_COLUMNS, line_no).withColumn(
            "start", F.monotonically_increasing_id()
        )
        return stage(
            lines.withColumn("stop", F.col("start") + F.col("rest")).drop(
                "sequence", "chars", "has_run"
            )
        )


def _deduplicate_sequences(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines of each sequence's first occurrence, and the duplicates, which the suffix array does not need."""
    hash_columns = hash128_columns(F.struct("symbol", "rest"))
    sequences = lines.groupBy(*_DOCUMENT_KEY_COLUMNS, "stop").agg(
        F.min("line_no").alias("line_no"),
        F.max("rest").alias("n_lines"),
        *(F.bit_xor(column).alias(name) for name, column in hash_columns.items()),
    )
    first_occurrences = stage(
        sequences.groupBy(*hash_columns).agg(F.min("stop").alias("stop")).select("stop")
    )
    duplicates = sequences.join(first_occurrences, "stop", "left_anti").select(
        *_DOCUMENT_KEY_COLUMNS, "line_no", "n_lines"
    )
    return stage(lines.join(first_occurrences, "stop", "left_semi")), duplicates


def find_duplicate_runs(
    docs: DataFrame, *, min_lines: int = 3, min_chars: int = 100
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``line_no`` and ``n_lines`` for every occurrence of a run after the first.

    ``line_no`` is the run's first line, counting only non-blank lines. Results may overlap. LCP intervals are computed
    at each depth up to ``min_lines``. Longer runs shared by only some suffixes of an interval need no separate
    intervals, because the runs starting at their subsequent lines cover them.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    lines, duplicate_sequences = _deduplicate_sequences(
        _build_line_sequences(docs, min_lines, min_chars)
    )
    suffixes = build_suffix_array(lines).join(
        lines.filter(F.col("needs") <= F.col("rest")), "start"
    )
    depth, lcp = F.col("depth"), F.col("lcp")
    interval_suffixes = suffixes.withColumn(
        "depth", F.explode(F.sequence("needs", F.least("rest", F.lit(min_lines))))
    )
    interval_suffixes = stage(
        interval_suffixes.withColumn("opens", (lcp < depth).cast("long")).drop(
            "symbol", "stop", "needs", "rest"
        )
    )
    interval_suffixes = stage(
        with_running_total(
            interval_suffixes,
            interval_suffixes,
            "interval",
            "opens",
            ["depth"],
            ["place"],
        )
    )
    runs = interval_suffixes.groupBy("depth", "interval").agg(
        F.min("start").alias("earliest"),
        F.min(F.when(lcp >= depth, lcp)).cast("int").alias("n_lines"),
    )
    occurrences = join_skewed_lookup(
        interval_suffixes,
        runs.filter(F.col("n_lines").isNotNull()),
        ["depth", "interval"],
        "inner",
    )
    return (
        occurrences.filter(F.col("start") > F.col("earliest"))
        .select(duplicate_sequences.columns)
        .union(duplicate_sequences)
    )


def _merge_duplicate_spans(duplicates: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent duplicate runs into sorted ``spans`` of ``first`` and ``last`` line."""
    first_line = F.col("line_no")
    last_line = F.col("line_no") + F.col("n_lines") - 1
    document_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy(first_line)
    previous_max_end = F.max(last_line).over(
        document_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    duplicates = duplicates.withColumn(
        "opening",
        F.when(
            previous_max_end.isNull() | (previous_max_end + 1 < first_line), first_line
        ),
    )
    spans = duplicates.withColumn("first", F.max("opening").over(document_window))
    spans = spans.groupBy(*_DOCUMENT_KEY_COLUMNS, "first").agg(
        F.max(last_line).alias("last")
    )
    return spans.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")
    )


def remove_repeated_lines(
    docs: DataFrame, *, min_lines: int = 3, min_chars: int = 100
) -> DataFrame:
    """Remove duplicate runs of lines from each ``text``, keeping the first occurrence in ``doc_id`` order.

    A run must have at least ``min_lines`` lines or ``min_chars`` characters, so short lines that repeat by chance are
    kept. Lines are matched exactly. Blank lines are ignored when matching and removed only inside a removed span. Adds
    ``removed_spans``, the zero-based ``first`` and ``last`` original line of each span, and ``removed_lines``.

    All rows are preserved, even if no text remains. Null, empty and unaffected texts are unchanged. Rows with the same
    id and text are treated as one document and get the same result. Different texts with the same id are ordered by
    hash, and null ids sort last. Empty input produces empty output. Other columns pass through unless their names
    collide with an output column.
    """
    spans = _merge_duplicate_spans(
        find_duplicate_runs(docs, min_lines=min_lines, min_chars=min_chars)
    )
    text = F.col("text")
    lines = F.col("lines")
    removed_spans = F.col("removed")
    # Each partition has few spans, so use a shuffle hash join to avoid sorting the texts.
    df = stash_input_columns(docs, text=text, **_document_key()).join(
        spans.hint("shuffle_hash"), _DOCUMENT_KEY_COLUMNS, "left"
    )
    df = with_columns_evaluated_once(
        df, lines=F.when(F.col("spans").isNotNull(), F.split(text, "\n"))
    )
    df = with_columns_evaluated_once(
        df,
        numbers=F.array_compact(
            F.transform(lines, lambda line, index: F.when(has_word(line), index))
        ),
    )

    def to_original_line_numbers(span: Column) -> Column:
        return F.struct(
            *(F.get("numbers", span[bound]).alias(bound) for bound in ("first", "last"))
        )

    df = with_columns_evaluated_once(
        df, removed=F.transform("spans", to_original_line_numbers)
    )
    previous_ends = F.array_prepend(removed_spans["last"], -1)
    next_starts = F.array_append(removed_spans["first"], F.size(lines))
    df = with_columns_evaluated_once(
        df,
        rest=F.flatten(
            F.zip_with(
                previous_ends,
                next_starts,
                lambda a, b: F.slice(lines, a + 2, b - a - 1),
            )
        ),
    )
    return restore_input_columns(
        df,
        text=F.coalesce(F.array_join("rest", "\n"), text),
        removed_lines=F.zeroifnull(F.array_size(lines) - F.array_size("rest")).cast(
            "long"
        ),
        removed_spans=F.coalesce(removed_spans, F.array()),
    )
