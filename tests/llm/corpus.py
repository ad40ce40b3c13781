"""Builders for small test corpora. All texts, ids and notices are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# Column names that the operators use internally, added to inputs to check that name collisions are harmless.
CONFLICTING_COLUMN_NAMES = """
    id row words count size data spans id_hash row_hash site lines found component host vector score _salt
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "...",
    "É É é",
    "İKK ſ",
    "a\x00b",
    "比特币 🚀 🚀",
    "\n\n\n",
]


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples of leading column values. The remaining schema columns are null."""
    schema = SCHEMAS[name]
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column_name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(
            column_name, pa.array(["extra"] * len(table), pa.string())
        )
    return table


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, "documents", list(enumerate(texts)))


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all four tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(corpus_dir: str, name: str, n_columns: int = 2) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{corpus_dir}/{name}.parquet", columns=SCHEMAS[name].names[:n_columns]
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
