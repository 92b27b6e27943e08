"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from coursemart.session import create_small_df

_LETTERS = "abcdefghijklmnopqrstuvwxyzéß"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row hash digest block salt node root size words place score keep kept bucket document ids".split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "One"),
    (9005, "one\n"),
    (9006, "Été\u00a0chaud \x00 𝔘nicode ▁mark\u2028end"),
    (9007, "été\u00a0chaud \x00 𝔘nicode ▁mark\u2028end"),
    (9008, "a row that is there twice over"),
    (9008, "a row that is there twice over"),
    (9009, "one id with this text"),
    (9009, "and the same id with quite another"),
    (None, "a text that has no id at all"),
    (None, None),
    (-(2**63), "x" * 70_000),
    (2**63 - 1, "x" * 69_999 + "y"),
]


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    df = create_small_df(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_LETTERS, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[generate_text(rng.random(), 1)], [], [words[i]] * 2]
        )
    return " ".join(words)


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_similar_pairs(sets, percent=80):
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if set_a
        and (100 + percent) * len(set_a & set_b) >= percent * (len(set_a) + len(set_b))
    ]


def find_connected_components(n_nodes, edges):
    """Return the connected component of each node, as a set of nodes."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def sort_rows(rows):
    """Sort rows in the same order as `collect_sorted_tuples`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
