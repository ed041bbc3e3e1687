"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakeload.session import create_small_df

SYLLABLES = [
    prefix + suffix
    for prefix in ("b", "d", "k", "l", "m", "r", "s", "th")
    for suffix in ("a", "en", "i", "or", "u")
]
_rng = random.Random(0)
VOCABULARY = [
    "".join(_rng.choices(SYLLABLES, k=1 + (rank > 20) + (rank > 300)))
    for rank in range(3000)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n\n\n",
    "one",
    "One two",
    "ÉTÉ été \u212a K",
    "no\u00a0break here\x1c\x85 at all",
    "\U0001f600 \ufeff \x00",
    "12 34 !?",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "size",
    "serial",
    "lines",
    "starts",
    "measures",
    "verdict",
    "label",
    "root",
    "a.b `c",
]


def generate_text(seed, num_words=200, per_line=12):
    """Generate ``num_words`` words with a Zipf-like frequency distribution, as in natural language."""
    words = random.Random(seed).choices(
        VOCABULARY, [1 / (rank + 9) for rank in range(len(VOCABULARY))], k=num_words
    )
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_corpus_df(spark, rows):
    """Build a documents DataFrame from (doc_id, text) tuples or from plain texts, which are numbered from 0."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_small_df(spark, rows_with_ids, "doc_id bigint, text string")


def with_conflicting_columns(df, *extra_names):
    """Add columns with conflicting names to ``df``. They are maps, which can be neither hashed nor sorted."""
    return df.withColumns(
        {
            name: F.create_map(F.lit(name), F.lit(1))
            for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]
        }
    )


def kept_clashes(row):
    return all(row[name] == {name: 1} for name in CONFLICTING_COLUMN_NAMES)


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
