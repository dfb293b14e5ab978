"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' intermediate and output columns, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key values score Shard slot size origin lot copies rate identity fingerprint locator document digest "
    "count pool start length _metadata _slice _salt odd.name"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an ber co dé en fa gi ho in jo ka lu me no or pa qui re so ta".split()


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int = 120) -> str:
    """Generate ``length`` random pseudo-words, grouped into sentences."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, length, 9)
    )


def low_quality_text(seed: int) -> str:
    """Generate deliberately low-quality text: symbol noise, all-caps exclamations or a single repeated word."""
    tokens = prose(seed).split()
    return [
        "### ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * 100),
    ][seed % 3]


LONG_TEXT = prose(0, 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two\tWords",
    "ÉCOLE İ ß 日本語 　 😀\x00",
    LONG_TEXT,
]


def document_table(
    texts: list, ids: list | None = None, sources: list | None = None
) -> pa.Table:
    num_rows = len(texts)
    char_counts = [text and len(text) or 0 for text in texts]
    columns = [
        ids or list(range(num_rows)),
        texts,
        [None] * num_rows,
        sources or ["web"] * num_rows,
        char_counts,
    ]
    return pa.table(columns, schema=DOCUMENT_SCHEMA)


def documents(
    spark: SparkSession,
    texts: list,
    ids: list | None = None,
    sources: list | None = None,
) -> DataFrame:
    return spark.createDataFrame(document_table(texts, ids, sources))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, plus map and variant columns, which Spark can neither hash nor sort."""
    unorderable_columns = {
        "tags": F.create_map(F.lit("a"), F.lit(1)),
        "extra": F.parse_json(F.lit('{"a": [1]}')),
    }
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")) | unorderable_columns
    )


def write_tables(output_dir: Path, **tables: pa.Table) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dictionaries, optionally sorted by ``sort_columns`` with nulls last."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InPandas|InArrow", physical_plan(df)))
