"""Small synthetic corpora and single-machine reference implementations for several operators."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "a",
    "one two three four",
    "  Outer  spaces \n\n and\tblank\r\nlines  ",
    "no\N{NO-BREAK SPACE}break \N{EM SPACE} wide\N{LINE SEPARATOR}line \x85 next\x1c x",
    "É é ß İ 梦の中 \N{SEEDLING}\N{SEEDLING} e\N{COMBINING ACUTE ACCENT} \0 nul",
    "it's they're 'quoted' 12 345.6 a1b2 <|endoftext|> <s> <0x41> #*$%&|<>",
    "x" * 50_000,
    " ".join(f"w{n % 7_001}" for n in range(40_000)),
]


def generate_text(
    seed, n_words, syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "po")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark, texts, ids=None):
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(df, *names):
    """Add the named string columns, plus some whose names need quoting or resemble internal columns."""
    return df.withColumns(
        {
            name: lit("mine")
            for name in (*names, "_working0", "a.b", "c`d", "count", "_salt")
        }
    )


def words(text):
    return WORD.findall(text or "")


def reference_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(
                components[components[a]], components[components[b]]
            )
    return components
