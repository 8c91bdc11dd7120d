"""Synthetic inputs and brute-force reference implementations shared by the corpus tests."""

import random
import re

from pyspark.sql import functions as F

from scorefold.operators.relational import create_small_df
from tests.support.plans import collect_with_plan_check

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul ΟΔΟΣ straße e\u0301 \u0301x",
    "no\u00a0break\u2003space\u2028line\x85next\x1cfile\ufeffmark",
    "漢字のテキスト。🙂👩‍👩‍👧 ١٢٣ Ⅷ ½",
    "it's we'll THEY'RE 'twas  two   three    \n\n\n x ",
    "nul\x00byte \x01 a\x01 <|endoftext|> x<|startoftext|>y",
    "a\r\nb\r\na\r\n",
    "a" * 5_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_sentence(seed, num_words=60, alphabet="abcdefghijklmnop"):
    """Generate a single-line sentence of random words, capitalised and ending in a full stop."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 7)))
            for _ in range(num_words)
        ).capitalize()
        + "."
    )


def make_documents_df(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_small_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's intermediate or output columns, and one that needs quoting."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*names, "input 0 doc_id", "odd.name")
        ),
    )


def collect_records(df):
    return collect_with_plan_check(df).to_pylist()


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in collect_records(df)}


def connected_component_labels(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
