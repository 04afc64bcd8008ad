"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hubscape.llm.definitions import get_sql_definition

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "doc",
    "tie",
    "row",
    "key",
    "first",
    "node",
    "group",
    "size",
    "offset",
    "counts",
    "weight",
    "a.b",
)


def make_df(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a DataFrame from tuples and a DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a sample table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(name: str, **view_paths: str) -> list[dict]:
    """Run the SQL definition ``name`` in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for view, path in view_paths.items():
            connection.read_parquet(path).create_view(view)
        return connection.sql(get_sql_definition(name)).to_arrow_table().to_pylist()


def with_clashing_columns(df, *extra_names: str):
    """Add a constant string column for each internal column name and each of ``extra_names``."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)),
    )


def clashing_columns_preserved(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def random_text(
    seed, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a single line of random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with newly generated ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)
