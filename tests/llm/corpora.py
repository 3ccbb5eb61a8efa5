"""Small test corpora for the training-data operators. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfscope.llm.corpus import SCHEMAS
from shelfscope.llm.scratch import store_result
from tests.helpers import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ÉCOLE école\u00a0ÉCOLE \u2003 straße",
    "日本語のテキスト、空白なし。" * 3,
    "\U0001f600 \U0001fae0\U0001fae0 \x00 \ufffd \x1c\x85",
    "<s> </s> <unk> <0x41> ▁marks▁ a  <|endoftext|> b\n\n <|endoftext|>",
    "it's   spaced \r\n\r\n out 1234567 ",
]


def prose(n_words: int, seed: int) -> str:
    """Generate random text; different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghilmnoprstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def make_file_backed_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Build a file-backed DataFrame to mimic real input; ``schema`` is a DDL string or a corpus table name."""
    return store_result(
        make_dataframe(spark, SCHEMAS.get(schema, schema), rows).repartition(3),
        "test-input",
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame with one document per text and sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", f"site{doc_id % 3}", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return make_file_backed_df(spark, "documents", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("clash") for name in names})


def with_duplicates_and_nulls(docs: DataFrame) -> DataFrame:
    """Return each row twice, plus one copy with null ``text`` and one with null ``doc_id``."""
    return (
        docs.union(docs)
        .union(docs.withColumn("text", lit(None)))
        .union(docs.withColumn("doc_id", lit(None)))
    )


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read a column of an input table into a dict keyed by ID (the first column)."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs Python on executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
