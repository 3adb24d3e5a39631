"""Sample documents and test helpers. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    key node windows result prediction row number order part before words count score spans n_removed digest
    passage start rule host slot offset odd.name
""".split()


def make_random_text(seed: int, n_words: int, alphabet: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c"),
    (4, "one"),
    (5, "Two WORDS"),
    (
        6,
        "Zażółć GĘŚLĄ jaźń 😀 naïve\xa0café \N{EM SPACE} 中文 <|endoftext|> it's  \n  done ",
    ),
    (7, make_random_text(7, 30_000)),
    (8, "again " * 3000),
    (9, make_random_text(9, 40)),
    (9, make_random_text(9, 40)),
    (9, make_random_text(10, 40)),
    (None, make_random_text(11, 40)),
    (None, None),
    (-5, "nul\x00inside"),
    (2**63 - 1, make_random_text(9, 40)),
]


def documents(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in rows.columns
        ),
    )


def to_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.select(*(columns or "*")).collect()))


def reference_component_ids(ids: list, has_edge) -> list:
    """Return the smallest non-null id in each row's connected component, using brute-force breadth-first search."""
    component_ids, visited = {}, set()
    for root in range(len(ids)):
        if root not in visited:
            component = [root]
            visited.add(root)
            for node in component:
                neighbors = [
                    other
                    for other in range(len(ids))
                    if other not in visited and has_edge(node, other)
                ]
                visited.update(neighbors)
                component.extend(neighbors)
            min_id = min(
                (ids[node] for node in component if ids[node] is not None), default=None
            )
            component_ids.update(dict.fromkeys(component, min_id))
    return [component_ids[node] for node in range(len(ids))]
