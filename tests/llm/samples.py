"""Sample corpora and test helpers. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq

from basingrid.sources.tables import table_path
from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "a",
    "Two Words",
    "ÄÖÜ straße   no break \x1c\x85 \x00 nul",
    "﻿😀 emoji 😀😀 and 中文 text\n\n😀 emoji",
    "same\nsame\n\n\n \n \nsame\r\nother",
    "one two three four five six seven eight " * 2,
    "la " * 9,
    "x" * 70_000,
    "it's  they'll   123,456 <|endoftext|>\n\n\n",
]

_SYLLABLES = "ba co di fu ga he ji ko lu ma ne pi ro su ta ve".split()


def generate_text(n_words, seed=0):
    """Generate random pseudo-words with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    rows = [
        (doc_id, text, "en", "web", text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, [(*row[:4], row[4] or 0) for row in rows], DOCUMENTS_SCHEMA)


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def read_stored_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
