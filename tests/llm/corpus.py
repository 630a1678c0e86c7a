"""Helpers for building small test corpora. All texts, including insults, are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_ID, _TEXT = pa.int64(), pa.string()
COLUMNS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "labels": {"doc_id": _ID, "toxic": pa.int32()},
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
}

SYLLABLES = {
    "north": "sk vor hel dra gnu ytt fjo rk bæ ulv".split(),
    "south": "ma li ço pe ta nu ri sa zo qui".split(),
    "east": "ша ко ми жу ра не ло ть вы де".split(),
}
INSULTS = ["blockhead", "dimwit", "nitwit", "numbskull", "oaf"]

# Names the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "result",
    "count",
    "size",
    "salt",
    "node",
    "words",
    "draw",
    "a.b",
]


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build the named corpus table in Arrow, filling missing columns with nulls."""
    columns = COLUMNS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def create_table_df(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_table_df(spark, "documents", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def preserves_conflicting_columns(rows: Sequence[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by the first column with nulls last."""
    arrow_table = df.toArrow()
    return arrow_table.take(
        pa.compute.array_sort_indices(arrow_table.column(0))
    ).to_pylist()


def generate_text(rng: random.Random, num_words: int, language: str = "south") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_near_duplicates(
    rng: random.Random, count: int, num_words: int
) -> list[str]:
    """Return variants of a base text, each with a unique last word. The base text is excluded."""
    base_text = generate_text(rng, num_words)
    return [f"{base_text} end{i}" for i in range(count)]


def insert_insults(rng: random.Random, text: str) -> str:
    words = text.split()
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def plain_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(
        pattern, (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every corpus table to Parquet. Omitted tables are written empty."""
    for name in COLUMNS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
