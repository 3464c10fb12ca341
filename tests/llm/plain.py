"""Plain-Python reference implementations and synthetic text for testing the corpus operators."""

import random
import re
import string
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

import pyarrow.parquet as pq

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "É é É x 😀😀 \x1f \x00 end\x85",
    "a\r\nb\n\n",
    "ß" * 3000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` of its words replaced by random words."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


def components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component by checking all pairs."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in combinations(list(component_by_node), 2):
        if component_by_node[a] is not component_by_node[b] and has_edge(a, b):
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)


def create_documents_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def table(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
