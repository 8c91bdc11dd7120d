"""Detect each file's licence from its own text, falling back to the licence file in the nearest ancestor folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorefold.llm.frames import hash128_columns, with_columns_evaluated_once
from scorefold.llm.license_templates import (
    BARE_LICENSE_NAMES,
    LICENSE_KEYWORDS,
    ALL_RIGHTS_RESERVED,
    UNRECOGNISED_LICENSE,
    build_standard_templates,
)
from scorefold.operators.relational import join_skewed_lookup, create_small_df
from scorefold.sources.folders import stage

_LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:-[\w.-]*)?(?:\.(?:txt|md|rst|lesser))?\z"
_UNCOMMENTED_LINE_PATTERN = r"(?m)^(?![ \t]*+(?:#|//|/?\*|--|;|%|<!--)).++"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK_PATTERN = r"\n|(?<=[.!?;])\s"
_WRAPPED_SENTENCE_BREAK_PATTERN = rf"{_PARAGRAPH_BREAK_PATTERN}|(?<=[.!?;])\s"
_TOKEN_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"
_MAX_TEMPLATE_CHARS = 5_000_000
# Sliding window sizes in words, ranging from the shortest to the longest standard licence notice.
_WINDOW_SIZES = range(2, 14)


def _contains_keyword(cues: Sequence[str], lowered: Column) -> Column:
    return reduce(or_, map(lowered.contains, cues), F.lit(False))


def _extract_passages(lowered: Column, cues: Sequence[str]) -> Column:
    """Extract candidate licence passages from anywhere in the text. A lower ``scope`` means a broader passage."""
    passages_by_scope = (
        F.array(lowered),
        F.split(F.regexp_replace(lowered, _UNCOMMENTED_LINE_PATTERN, ""), r"\n\r?\n"),
        F.split(lowered, _PARAGRAPH_BREAK_PATTERN),
        F.split(lowered, _SENTENCE_BREAK_PATTERN),
    )

    def filter_and_tag_passages(scope: int, passages: Column) -> Column:
        candidates = F.array_distinct(
            F.filter(passages, partial(_contains_keyword, cues))
        )
        return F.transform(
            candidates,
            lambda passage: F.struct(
                F.lit(scope).alias("scope"), passage.alias("passage")
            ),
        )

    return F.concat(
        *(
            filter_and_tag_passages(scope, passages)
            for scope, passages in enumerate(passages_by_scope)
        )
    )


def _explode_keyword_windows(
    sentences: DataFrame, keys: Sequence[str], cues: Sequence[str]
) -> DataFrame:
    """Explode each ``passage`` into the sliding word windows that contain a keyword."""
    words = F.filter(
        F.split("passage", r"\s+"), lambda word: word.rlike(_TOKEN_PATTERN)
    )
    longest_windows = F.transform(
        "words",
        lambda _, index: F.array_join(
            F.slice("words", index + 1, max(_WINDOW_SIZES)), " "
        ),
    )
    spans = with_columns_evaluated_once(sentences, words=words)
    spans = spans.select(
        *keys,
        F.explode(F.filter(longest_windows, partial(_contains_keyword, cues))).alias(
            "span"
        ),
    )
    spans = spans.withColumn(
        "length", F.explode(F.lit(list(_WINDOW_SIZES)))
    ).withColumn("words", F.split("span", " "))
    window_text = F.array_join(F.slice("words", 1, F.col("length")), " ").alias(
        "passage"
    )
    windows = spans.filter(F.col("length") <= F.size("words")).select(
        *keys, window_text
    )
    return windows.filter(_contains_keyword(cues, F.col("passage")))


def _compute_term_frequencies(passages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram per ``passage``, partitioned by passage."""
    normalised_text = F.regexp_replace(
        F.replace(F.lower("passage"), F.lit("licence"), F.lit("license")),
        r"(?<=\d)\.0\b",
        "",
    )
    tokenised = with_columns_evaluated_once(
        passages.repartition(*keys),
        tokens=F.regexp_extract_all(normalised_text, F.lit(_TOKEN_PATTERN), 0),
    )
    bigrams = F.transform(
        "tokens",
        lambda token, index: F.concat(token, F.lit(" "), F.get("tokens", index + 1)),
    )
    terms = tokenised.select(
        *keys, F.explode(F.concat("tokens", F.array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def compute_template_similarities(
    passages: DataFrame, keys: Sequence[str], templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the TF-IDF cosine similarity between each ``passage`` and every template it shares a term with.

    Each result includes the template's ``license`` and a ``covered`` flag, which is true if the passage contains every
    word of the template. IDF is computed over the templates only, so scores do not depend on the corpus. The templates
    are broadcast as an inverted index, which is why their total size is limited.
    """
    if sum(len(template_text) for _, template_text in templates) > _MAX_TEMPLATE_CHARS:
        raise ValueError(f"templates must not exceed {_MAX_TEMPLATE_CHARS} characters")
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    templates_df = create_small_df(
        passages.sparkSession,
        template_rows,
        "template int, license string, passage string",
    )
    idf = 1 + F.log((1 + len(templates)) / (1 + F.zeroifnull("templates")))
    tf_idf = F.col("tf") * idf
    sum_of_squares = F.sum(tf_idf * tf_idf).alias("squares")
    unigram_count = F.count_if(~F.col("term").contains(" "))

    template_terms = _compute_term_frequencies(templates_df, ["template", "license"])
    template_terms = template_terms.withColumn(
        "templates", F.count("*").over(Window.partitionBy("term"))
    )
    template_terms = template_terms.join(
        F.broadcast(
            template_terms.groupBy("template").agg(
                sum_of_squares, unigram_count.alias("words")
            )
        ),
        "template",
    )
    inverted_index = stage(
        template_terms.withColumn("template_weight", tf_idf / F.sqrt("squares"))
    )

    passage_terms = _compute_term_frequencies(passages, keys)
    passage_terms = passage_terms.join(
        F.broadcast(inverted_index.select("term", "templates").distinct()),
        "term",
        "left",
    )
    # Out-of-vocabulary terms only affect the passage's norm, so aggregate them into one row before any sort.
    passage_terms = passage_terms.groupBy(
        *keys, F.when(F.isnotnull("templates"), F.col("term")).alias("term")
    ).agg(sum_of_squares)
    normalised_weight = F.sqrt(
        F.col("squares") / F.sum("squares").over(Window.partitionBy(*keys))
    )
    shared_terms = passage_terms.select(
        *keys, "term", normalised_weight.alias("weight")
    ).join(F.broadcast(inverted_index), "term")
    cosine_similarity = F.round(
        F.sum(F.col("weight") * F.col("template_weight")), 9
    ).alias("similarity")
    return shared_terms.groupBy(*keys, "template", "license").agg(
        cosine_similarity, (unigram_count == F.max("words")).alias("covered")
    )


def _best_match_agg(*precedence: Column) -> Column:
    """Build an aggregate that selects the best ``license`` and its ``similarity``. Grants outrank "all rights reserved"."""
    sort_keys = (
        F.col("license") == UNRECOGNISED_LICENSE,
        F.col("license") == ALL_RIGHTS_RESERVED,
        *precedence,
        -F.col("similarity"),
    )
    return F.min(F.struct(*sort_keys, "license", "similarity", "path")).alias("best")


def _match_passages(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the licences matched by each file's passages. Passages are deduplicated so that each is scored only once."""
    hash_columns = hash128_columns(F.col("passage"))
    passages = files.select("file", "path", F.inline("passages")).withColumns(
        hash_columns
    )
    keys = list(hash_columns)
    scores = compute_template_similarities(
        passages.select(*keys, "passage").distinct(), keys, templates
    )
    matches = scores.filter(F.col("similarity") >= min_similarity).groupBy(
        *keys, "license"
    )
    matches = matches.agg(F.max("similarity").alias("similarity"))
    return join_skewed_lookup(passages.drop("passage"), matches, keys, "inner").drop(
        *keys
    )


def _match_windows(
    files: DataFrame,
    templates: Sequence[tuple[str, str]],
    cues: Sequence[str],
    min_similarity: float,
) -> DataFrame:
    """Return the licences matched by sliding windows over each file's sentences.

    A window may omit the word that distinguishes two licences, so it must contain every word of one of the licence's
    templates. Bare licence names are excluded, since a sentence may mention a licence without granting it.
    """
    templates = [
        (name, template_text)
        for name, template_text in templates
        if template_text not in BARE_LICENSE_NAMES
    ]
    hash_columns = hash128_columns(F.col("passage"))
    sentences = files.select(
        "file", "path", F.explode("sentences").alias("passage")
    ).withColumns(hash_columns)
    keys = list(hash_columns)
    distinct_sentences = stage(sentences.select(*keys, "passage").distinct())
    # Prefilter the sentences: a window can only cover a template if its sentence does.
    candidate_sentences = compute_template_similarities(
        distinct_sentences, keys, templates
    ).filter("covered")
    windows = _explode_keyword_windows(
        distinct_sentences.join(candidate_sentences, keys, "left_semi"), keys, cues
    ).distinct()
    scores = compute_template_similarities(
        windows.withColumn("window", F.xxhash64("passage")),
        [*keys, "window"],
        templates,
    )
    matches = scores.groupBy(*keys, "window", "license").agg(
        F.max("similarity").alias("similarity"), F.bool_or("covered").alias("covered")
    )
    matches = matches.filter(
        F.col("covered") & (F.col("similarity") >= min_similarity)
    ).groupBy(*keys, "license")
    matches = matches.agg(F.max("similarity").alias("similarity"))
    return join_skewed_lookup(sentences.drop("passage"), matches, keys, "inner").drop(
        *keys
    )


def _detect_file_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]],
    cues: Sequence[str],
    min_similarity: float,
) -> DataFrame:
    """Return the best match per file. Windows rank last, so they are skipped if a passage already grants a licence."""
    matches = stage(_match_passages(files, templates, min_similarity))
    unresolved_files = files.filter(F.size("sentences") > 0).join(
        matches.filter(F.col("license") != ALL_RIGHTS_RESERVED), "file", "anti"
    )
    matches = matches.unionByName(
        _match_windows(unresolved_files, templates, cues, min_similarity),
        allowMissingColumns=True,
    )
    best_matches = matches.groupBy("file").agg(
        _best_match_agg(F.isnull("scope"), F.col("scope"))
    )
    return best_matches.select("file", "best.license", "best.similarity")


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the ``best`` licence file for each ``folder``, from the folder itself or its nearest ancestor with one."""
    folder_licenses = (
        files.filter("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(_best_match_agg())
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), F.size("folder")),
        lambda depth: F.slice("folder", 1, depth),
    )
    ancestors = (
        files.select("folder")
        .dropna()
        .distinct()
        .withColumn("ancestor", F.explode(prefixes))
    )
    nearest_license = F.max_by("best", F.size("ancestor")).alias("best")
    return (
        join_skewed_lookup(ancestors, folder_licenses, ["ancestor"], "inner")
        .groupBy("folder")
        .agg(nearest_license)
    )


def scan_licenses(
    files: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] | None = None,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the ``license``, ``origin``, ``similarity`` and ``license_path`` for each ``doc_id``, ``path`` and ``text``.

    The full text and each comment block, paragraph, sentence and window of 2 to 13 words are compared with the
    templates if they contain a keyword. The broadest matching passage is used, with ties broken by highest similarity,
    then alphabetically by licence and path. Matched files have origin ``own``. Other files take the licence of the
    nearest licence file (``LICENSE``, ``COPYING``, etc.) in their folder or an ancestor, with origin ``inherited``.
    If there is no such file, they get nulls and origin ``none``.
    A licence file that matches no template is ``NOASSERTION`` and still overrides licence files in ancestor folders.

    Null and empty texts match no licence, and files with a null path do not inherit one. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input produces empty output.

    Args:
        templates: Pairs of licence name and template text. Defaults to ``build_standard_templates()``.
        cues: Lower-case keywords, matched as substrings. Only passages containing at least one are compared. A template
            with no keyword could never match and is rejected. Include an empty string to compare every passage.
    """
    templates = build_standard_templates() if templates is None else templates
    if unmatchable_licenses := {
        name
        for name, template_text in templates
        if not any(cue in template_text.lower() for cue in cues)
    }:
        raise ValueError(
            f"no cue is in a template of {', '.join(sorted(unmatchable_licenses))}"
        )
    path = F.col("path")
    lowered = F.col("lowered")
    is_license_file = F.col("is_license_file")
    files = files.select(
        "doc_id",
        "path",
        "text",
        path.rlike(_LICENSE_FILE_PATTERN).alias("is_license_file"),
    )
    sentences = F.array_distinct(
        F.filter(
            F.split(lowered, _WRAPPED_SENTENCE_BREAK_PATTERN),
            partial(_contains_keyword, cues),
        )
    )
    files = with_columns_evaluated_once(files, lowered=F.lower("text")).select(
        F.monotonically_increasing_id().alias("file"),
        "doc_id",
        "path",
        "is_license_file",
        F.regexp_extract_all(path, F.lit("(?<![^/])([^/]++)/")).alias("folder"),
        F.when(
            _contains_keyword(cues, lowered), _extract_passages(lowered, cues)
        ).alias("passages"),
        F.when(_contains_keyword(cues, lowered), sentences).alias("sentences"),
    )
    files = stage(files)
    own_licenses = _detect_file_licenses(files, templates, cues, min_similarity)
    files = files.drop("passages", "sentences").join(own_licenses, "file", "left")
    files = stage(
        files.withColumn(
            "license",
            F.coalesce("license", F.when(is_license_file, UNRECOGNISED_LICENSE)),
        )
    )

    has_own_license = F.col("license").isNotNull()
    inherited = F.col("best")
    return join_skewed_lookup(
        files, _resolve_inherited_licenses(files), ["folder"]
    ).select(
        "doc_id",
        "path",
        F.coalesce("license", inherited["license"]).alias("license"),
        F.when(has_own_license, "own")
        .when(inherited.isNotNull(), "inherited")
        .otherwise("none")
        .alias("origin"),
        F.when(has_own_license, F.col("similarity"))
        .otherwise(inherited["similarity"])
        .alias("similarity"),
        F.when(has_own_license, path)
        .otherwise(inherited["path"])
        .alias("license_path"),
    )
