"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = "ka ri mo ten sul va pe dor lin ba shu ne".split()
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row version key word bits text_key group identity first place seats leader block digest"
    " words template label part chat new count toxic held_out shard _salt odd.name"
).split()


def random_words(seed, length):
    """Generate synthetic words with almost no n-gram overlap between seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(length)]


def random_text(seed, length):
    return " ".join(random_words(seed, length))


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text) pairs, or from plain texts numbered from 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    return spark.createDataFrame(
        pa.table(columns), "doc_id long, text string"
    ).coalesce(2)


def with_conflicting_columns(df, *extra):
    """Add columns whose names may collide with an operator's internal columns."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra))
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.toArrow().to_pylist()}
