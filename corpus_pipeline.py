"""Build a training mix from raw documents: detoxify, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. Every stage except the last preserves its input columns.
Null and empty texts pass the filters, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallymart.llm.decontamination import drop_contaminated
from tallymart.llm.jaccard import drop_near_duplicates
from tallymart.llm.mixing import mix_sources
from tallymart.llm.queries import read_table, train_toxicity_model
from tallymart.llm.secret_scan import REDACTION_MARKER, redact_secrets
from tallymart.llm.toxicity import drop_toxic
from tallymart.sources.scratch import materialize


def detoxify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose normalized text has a toxicity probability above 0.5.

    Duplicate rows get the same result.
    """
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group, and all rows with a null ID."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains at least half of a benchmark item.

    Duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and recompute ``n_chars`` where it appears. Keeps all rows."""
    n_chars = when(col("text").contains(REDACTION_MARKER), length("text")).otherwise(
        col("n_chars")
    )
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle rows, weighting each source by the square root of its size.

    A null source is treated as a separate source.
    """
    return mix_sources(docs)


STAGES = [
    ("toxicity", detoxify),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
