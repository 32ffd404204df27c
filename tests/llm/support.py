"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from legwork.sources.schemas import Layout
from tests.support import make_arrow_table, make_df

DOCUMENTS = Layout(
    "documents",
    {"doc_id": "bigint", "text": "string", "source": "string", "lang": "string"},
)

# Column names that the operators use internally, plus some that need quoting.
CLASHING_NAMES = (
    "row cell offset total amount lot content stratum fraction part first ids start end kind digest file node count"
    " bucket leader component size target weight block guess document lines tokens leaf found kept a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "ÀÉ ß İ 日本語 😀",
    "a\x00b\x1c\r\n\r\n",
    "z" * 70_000,
]

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, source, lang)`` tuples. Trailing fields may be omitted."""
    return make_df(spark, DOCUMENTS, list(rows))


def write_documents(data_dir: Path, rows: Iterable[tuple]) -> str:
    """Write the ``documents`` table as Parquet and return the dataset directory."""
    pq.write_table(
        make_arrow_table(DOCUMENTS, list(rows)),
        data_dir / "documents.parquet",
        row_group_size=50,
    )
    return str(data_dir)


def read_document_rows(data_dir: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=DOCUMENTS.columns
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def query_documents(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the ``documents`` table and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return sorted(connection.sql(sql).fetchall())


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(create_map(lit(name), lit(1)).alias(name) for name in CLASHING_NAMES)
    )


def assert_clashing_columns_kept(df: DataFrame) -> None:
    row = df.first()
    assert all(row[name] == {name: 1} for name in CLASHING_NAMES)


def reference_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: node for node in node_ids}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components


def count_row_occurrences(df: DataFrame, columns: Sequence[str]) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
