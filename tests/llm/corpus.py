"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from trailmill.schemas import literal_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "th er in on an re ed st nd wh ou ea ing ly".split(),
    "bb": "sch ein ung keit ü ö ß ver ge be ach tz".split(),
    "cc": "ción ado os ñ ll rr que ez ja ó í mente".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two",
    "one two",
    "a b c\x1cd\x85e f\x00g",
    "ÉCOLE école Kelvin İstanbul ΟΔΟΣ é ́x",
    "😀 😀 😀 😀 汉字没有空格",
    "12345 !!! ...",
    "same line\nsame line\n\n \nsame line\r\nsame line",
]


def prose(seed, words, lang="aa"):
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(f"{lang} {seed}")
    lengths = rng.choices([1, 2, 3, 4], [4, 3, 2, 1], k=words)
    suffixes = rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1], k=words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) + suffix
        for length, suffix in zip(lengths, suffixes)
    )


def replace_random_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"edit{rng.randrange(30)}"
    return " ".join(words)


def create_texts_df(spark, texts):
    """Create a ``(doc_id, text)`` DataFrame with sequential ids starting at 0."""
    return literal_table(spark, list(enumerate(texts)), "doc_id bigint, text string")


def index_by_id(df, key_col="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def connected_components(nodes, edges):
    """Map each node to the minimum node id in its connected component."""
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
