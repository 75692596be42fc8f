"""Small test corpora and DataFrame helpers. All texts are synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go lu ma ne pi ro su ta vé".split()
VOCABULARY = [
    a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", "n", "s", "rt")
]
WEIGHTS = [1 / rank for rank in range(5, len(VOCABULARY) + 5)]
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "fields digest row node component count id_hash text_hash answers queue grade side "
    "ids spans kept n_tokens score scores block shard"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with Zipf-like word frequencies."""
    return " ".join(random.Random(seed).choices(VOCABULARY, WEIGHTS, k=n_words))


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER if lower else {})
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "  Two   words \n\n",
    "Ünïcode É İ ΣΑΣ ß 漢字 😀 𓀀 é ́x no break line\x1csep \x00nul",
    "<s> </s> <unk> <|endoftext|> ~ a~b ~~ it's",
    "a" * 3001,
    generate_text(1, 30_000),
]
# The edge-case texts, plus a duplicate row, a duplicate id with different texts, and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, generate_text(2, 40)),
    (100, generate_text(2, 40)),
    (101, generate_text(3, 40)),
    (101, generate_text(4, 40)),
    (None, generate_text(5, 40)),
    (None, None),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, source)`` tuples; ``source`` is optional."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, "with.dot")}
    )


def assert_extra_columns_preserved(df: DataFrame, *output_cols: str) -> None:
    """Assert that column names are unique and extra columns, except ``output_cols``, are intact."""
    assert len(set(df.columns)) == len(df.columns)
    extra_cols = [
        f"`{name}`"
        for name in (*CONFLICTING_COLUMNS, "with.dot")
        if name not in output_cols
    ]
    assert {value for row in df.select(extra_cols).collect() for value in row} == {
        "mine"
    }


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison that counts duplicates."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))
