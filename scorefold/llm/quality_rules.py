"""Line-level text cleaning: remove lines that fail a quality rule, then reject documents that lose too much text.

All logic uses row-level built-in functions, so there is no shuffle and no risk of key skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorefold.llm.frames import (
    with_columns_evaluated_once,
    has_word,
    stash_input_columns,
    restore_input_columns,
)

_NON_SPACE_WHITESPACE = "\t\n\x0b\x0c\r"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISE_PATTERN = r"[#*$%&|<>!?^~=]"
# Matches everything except symbols, noise characters and menu separators.
_NON_MARK_PATTERN = r"[^#*$%&|<>!?^~=»›·•]++"
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|\z)|[。！？]"""
_MENU_SEPARATOR_PATTERN = r"\s[|>»›·•](?:\s|\z)"


@dataclass(frozen=True)
class QualityRules:
    """Phrase lists and thresholds for the line-level and document-level quality checks.

    Attributes:
        menu_phrases: A line equal to one of these phrases (case-insensitive) is flagged as ``navigation``.
        menu_item_chars: A line with two or more separators is also ``navigation`` if its average item length is at
            most this value.
        boilerplate_phrases: A short line containing one of these (case-insensitive) is flagged as ``boilerplate``.
        boilerplate_chars: Maximum length of a short line. Longer prose may legitimately mention a privacy policy.
        max_noise_share: A line is flagged as ``punctuation`` if it has no sentence terminator, or if it has at least
            three symbols, exclamation marks or question marks and they exceed this fraction of its characters.
        max_lost_share: A document is rejected if its failed lines exceed this fraction of its total line characters.
        min_words: Minimum word count of a document, checked before cleaning.
        repeat_window: Size of the word n-grams used to detect repetition within a document.
        max_repeat_percent: Maximum percentage of a document's words in repeated n-grams, checked before cleaning.
    """

    menu_phrases: Sequence[str] = (
        "home",
        "menu",
        "log in",
        "sign in",
        "sign up",
        "next page",
        "previous page",
        "back to top",
        "skip to content",
    )
    menu_item_chars: int = 30
    boilerplate_phrases: Sequence[str] = (
        "all rights reserved",
        "©",
        "privacy policy",
        "cookie policy",
        "use cookies",
        "uses cookies",
        "terms of use",
        "terms of service",
        "enable javascript",
        "our newsletter",
        "click here",
        "lorem ipsum",
    )
    boilerplate_chars: int = 200
    max_noise_share: float = 0.1
    max_lost_share: float = 0.3
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def _line_features(rules: QualityRules, line: Column) -> Column:
    """Extract the features used by the line rules.

    Prose has few ``marks`` and few ``short`` lines, so most rules scan very little text.
    """
    char_count = F.length(line)
    return F.struct(
        char_count.alias("chars"),
        has_word(line).alias("has_word"),
        F.regexp_replace(line, _NON_MARK_PATTERN, "").alias("marks"),
        F.when(char_count <= rules.boilerplate_chars, F.lower(line)).alias("short"),
    )


def _first_failed_line_rule(
    rules: QualityRules, line: Column, features: Column
) -> Column:
    """Return the first rule a line fails: ``navigation``, ``boilerplate`` or ``punctuation``. Blank lines pass."""
    char_count, marks, short_line = (
        features[name] for name in ("chars", "marks", "short")
    )
    separator_count = F.when(
        marks != "", F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN))
    )
    is_menu = separator_count >= F.greatest(
        F.lit(2), char_count / rules.menu_item_chars - 1
    )
    is_noisy = F.regexp_count(marks, F.lit(_NOISE_PATTERN)) > F.greatest(
        F.lit(2), char_count * rules.max_noise_share
    )
    return (
        F.when(~features["has_word"], F.lit(None))
        .when(
            is_menu | F.btrim(short_line, F.lit(" \t\r.!")).isin(*rules.menu_phrases),
            "navigation",
        )
        .when(
            reduce(
                or_, map(short_line.contains, rules.boilerplate_phrases), F.lit(False)
            ),
            "boilerplate",
        )
        .when(is_noisy | ~line.rlike(_SENTENCE_END_PATTERN), "punctuation")
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Normalising to a single delimiter first avoids a regex split."""
    for whitespace_char in _NON_SPACE_WHITESPACE:
        text = F.replace(text, F.lit(whitespace_char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _with_repeated_word_count(df: DataFrame, ngram_size: int) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by an n-gram that occurs more than once.

    Equal n-grams match at any four positions, so a hash of four sampled words rules out the many documents with no
    repeats. The full n-grams are sorted only for the remaining documents.
    """
    words, ngrams = F.col("words"), F.col("windows")
    ngram_count = F.size(words) - ngram_size + 1
    starts = F.when(ngram_count > 1, F.sequence(F.lit(1), ngram_count))

    def hash_ngram(start: Column) -> Column:
        sampled_hashes = (
            F.get("word_hashes", start + ((ngram_size - 1) * i // 3 - 1))
            for i in range(4)
        )
        return reduce(
            lambda acc, word_hash: F.shiftleft(acc, 1).bitwiseXOR(word_hash),
            sampled_hashes,
        )

    ngram_hashes = F.transform(starts, hash_ngram)
    ngram_structs = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", F.slice(words, start, ngram_size)).alias("text"),
            start.alias("at"),
        ),
    )
    df = with_columns_evaluated_once(
        df, word_hashes=F.transform(words, lambda word: F.xxhash64(word))
    )
    df = with_columns_evaluated_once(
        df,
        windows=F.when(
            F.array_size(F.array_distinct(ngram_hashes)) < ngram_count,
            F.sort_array(ngram_structs),
        ),
    )

    def is_duplicate(ngram: Column, index: Column) -> Column:
        return ngram["text"].isin(
            F.get(ngrams, index - 1)["text"], F.get(ngrams, index + 1)["text"]
        )

    df = with_columns_evaluated_once(
        df, repeats=F.sort_array(F.filter(ngrams, is_duplicate)["at"])
    )
    covered_counts = F.transform(
        "repeats",
        lambda start, index: F.least(
            F.get("repeats", index + 1) - start, F.lit(ngram_size)
        ),
    )
    return with_columns_evaluated_once(
        df, n_repeat_words=F.coalesce(_array_sum(covered_counts), F.lit(0))
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each full ``text``, remove its failed lines and flag whether to keep it.

    Columns added from the original text: ``n_words`` (split on ASCII whitespace), ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``. Columns added by cleaning: ``clean_text``, ``line_faults``
    (one entry per line, null if it passes), ``lost_share`` and the ``kept`` flag. A document exactly at a threshold
    is kept.

    Null text is treated as empty: all its counts are 0 and it is rejected. A text of n words takes O(n log n) time.
    Rows are evaluated independently, including duplicates, and empty input gives empty output. Other columns pass
    through unchanged, including nulls, unless their names collide with an output column.
    """
    text, lines, features, failed_rules = map(
        F.col, ("text", "lines", "features", "faults")
    )
    df = with_columns_evaluated_once(
        stash_input_columns(docs, text=F.coalesce(text, F.lit(""))),
        words=_split_words(text),
    )
    word_chars = F.length(F.concat_ws("", "words")).cast("long")
    df = with_columns_evaluated_once(
        df, n_words=F.size("words").cast("long"), word_chars=word_chars
    )
    df = with_columns_evaluated_once(
        _with_repeated_word_count(df, rules.repeat_window), lines=F.split(text, "\n")
    )
    df = with_columns_evaluated_once(
        df, features=F.transform(lines, partial(_line_features, rules))
    )
    df = with_columns_evaluated_once(
        df, faults=F.zip_with(lines, features, partial(_first_failed_line_rule, rules))
    )
    removed_chars = F.zip_with(
        features["chars"],
        failed_rules,
        lambda char_count, failed_rule: F.nvl2(failed_rule, char_count, F.lit(0)),
    )
    df = with_columns_evaluated_once(
        df,
        worded=F.filter(lines, lambda _, index: F.get(features, index)["has_word"]),
        clean=F.filter(lines, lambda _, index: F.get(failed_rules, index).isNull()),
        lost_share=_array_sum(removed_chars)
        / F.greatest(_array_sum(features["chars"]), F.lit(1)),
    )

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    lost_share = F.col("lost_share")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return restore_input_columns(
        df,
        n_words=n_words,
        word_chars=F.col("word_chars"),
        n_symbols=F.regexp_count(
            F.concat_ws("", features["marks"]), F.lit(_SYMBOL_PATTERN)
        ).cast("long"),
        n_dup_lines=(F.size("worded") - F.size(F.array_distinct("worded"))).cast(
            "long"
        ),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (lost_share <= rules.max_lost_share),
        lost_share=lost_share,
        line_faults=failed_rules,
        clean_text=F.array_join("clean", "\n"),
    )
