"""Synthetic corpora and reference implementations shared by the corpus tests."""

import random

import pyarrow.parquet as pq

from karmalens.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

_SYLLABLES = "ka lo mi ne ru sa ti vo ül é an or".split()
_COMMON_WORDS = "the of and to in is that it".split()


def documents(spark, rows):
    """Create a documents DataFrame from texts (with IDs from 0) or tuples of the leading columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_local_df(spark, padded_rows, DOCUMENTS_SCHEMA)


def generate_words(seed, num_words):
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(num_words)
    ]


def generate_text(seed, num_words):
    """Generate synthetic text in nine-word sentences."""
    words = generate_words(seed, num_words)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def read_sample_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return [*zip(*table.to_pydict().values())]


def edit_distance_last_row(pattern, text, free_start):
    """Return the last row of the edit distance matrix; ``free_start`` lets a match begin anywhere."""
    row = [0 if free_start else j for j in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def connected_component_ids(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels
