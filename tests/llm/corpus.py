"""Synthetic test data and pure-Python reference implementations for the corpus operators."""

import random
import re
from itertools import product

from leadgrid.sources.literals import create_dataframe

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ré", "or", "in", "be", "dü", "za")
VOCABULARY = [
    "".join(syllables)
    for length in (1, 2, 3)
    for syllables in product(SYLLABLES, repeat=length)
]
FREQUENCIES = [1 / (rank + 5) for rank in range(len(VOCABULARY))]

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "node",
    "version",
    "count",
    "label",
    "key",
    "ids",
    "score",
    "kept",
    "offset",
    "n_words",
)


def words(seed, count):
    return random.Random(seed).choices(VOCABULARY, FREQUENCIES, k=count)


def generate_text(seed, count):
    return " ".join(words(seed, count))


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with out-of-vocabulary words."""
    tokens, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{seed}x{i}"
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "  Two\t\tWORDS \r\n",
    "é ́ İ ΟΔΟΣ ﬁ no break 日本語のテキスト 🙂 \x00 <|endoftext|> it's 1234",
    "x" * 5_000,
    "again " * 300,
    generate_text("long", 30_000),
]


def make_documents_df(spark, texts, ids=None):
    """Build a DataFrame with ``doc_id``, ``text`` and extra columns that test for name collisions."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, *CONFLICTING_COLUMNS)
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    return create_dataframe(
        spark,
        rows,
        "doc_id long, text string, "
        + ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS),
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(tokens, size):
    return (
        {tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))}
        if tokens
        else set()
    )


def is_similar(a, b):
    return bool(a) and 100 * len(a & b) >= 80 * len(a | b)


def label_connected_components(n_nodes, edges):
    """Label each node with the smallest node ID in its connected component."""
    component_ids = list(range(n_nodes))
    for a, b in edges:
        merged = {component_ids[a], component_ids[b]}
        if len(merged) > 1:
            component_ids = [
                min(merged) if label in merged else label for label in component_ids
            ]
    return component_ids
