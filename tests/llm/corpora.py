"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re
import string

SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "key found spans rest count first number target draw text_hash size block shard anchor piece "
    "start features label page rate lane row _rank _lookup_host"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return words_of((text or "").translate(_LOWER))


def generate_text(seed, n_words, vocabulary=5000):
    """Generate random words, some containing two-byte UTF-8 characters."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('abcé')}w{rng.randrange(vocabulary)}" for _ in range(n_words)
    )


def make_near_duplicate(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows(first_id=1000):
    """Return edge-case document rows.

    Covers nulls in each column, empty, blank and very long texts, and duplicate rows and ids.
    """
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ÄB c \U0001f600\x0bd",
        "x" * 3000,
        generate_text("long", 30_000),
    ]
    duplicate_row = (first_id + 50, generate_text("twice", 60), "odd")
    return [
        *((first_id + i, text, "odd") for i, text in enumerate(texts)),
        duplicate_row,
        duplicate_row,
        (first_id + 51, generate_text("shared id", 60), None),
        (first_id + 51, generate_text("same id", 60), "odd"),
        (None, generate_text("no id", 60), "odd"),
        (None, None, None),
    ]


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text, source)`` rows, or from texts numbered by index."""
    rows = [
        row if isinstance(row, tuple) else (i, row, "web") for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'own' AS {name}" for name in CONFLICTING_COLUMNS))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
