"""Helpers for small test corpora. All words, pages and labels in these tests are synthetic."""

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq

from demandloom.literals import create_local_df

SYLLABLES = {
    "north": "ka kro sk vyk ström ky rok".split(),
    "south": "la lu mi ña ció ela mu".split(),
    "east": "ши жо ба ту ры зэ ке".split(),
}


class TextGenerator(random.Random):
    """Seeded generator of random words, texts and edits."""

    def words(self, count, language="north"):
        syllables = SYLLABLES[language]
        return [
            "".join(self.choices(syllables, k=self.randint(1, 4))) for _ in range(count)
        ]

    def text(self, count, language="north"):
        return " ".join(self.words(count, language))

    def edited(self, text, n_edits):
        words = text.split(" ")
        for index in self.sample(range(len(words)), n_edits):
            words[index] = self.text(1) + "x"
        return " ".join(words)


def documents(spark, rows, *extra_cols, partitions=3):
    """Build a (doc_id, text) DataFrame, adding ``extra_cols`` to test column name collisions."""
    schema = ", ".join(
        ["doc_id long, text string", *(f"`{name}` string" for name in extra_cols)]
    )
    df = create_local_df(spark, [(*row, *extra_cols) for row in rows], schema)
    return df.coalesce(partitions)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def rank(doc_id):
    """Return a sort key that orders document ids with nulls last."""
    return float("inf") if doc_id is None else doc_id


def jaccard(a, b):
    return len(a & b) / len(a | b) if a and b else 0.0


def components(nodes, edges):
    """Map each node to its connected component using breadth-first search."""
    adjacency = defaultdict(set)
    component_by_node = {}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    for node in nodes:
        component, frontier = set(), set() if node in component_by_node else {node}
        while frontier:
            component |= frontier
            frontier = {dst for src in frontier for dst in adjacency[src]} - component
        component_by_node |= dict.fromkeys(component, component)
    return component_by_node
