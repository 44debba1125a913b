"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, what the step before it kept, and the folder of
input tables; all but the last return the columns of ``documents``. ``run`` writes every step's result under
the shared checkpoint folder and reads it back, so a lost executor never repeats an earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import exact_dedup, jobs, packing, pii, simhash, toxicity
from streamlens.llm.common import written
from streamlens.session import ship_package_by_value
from streamlens.sources.tables import read_table

ship_package_by_value()


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that score below one half; the classifier learns from the ``labels`` table."""
    model = jobs.toxicity_model(spark, docs, tables_dir)
    return docs.where(toxicity.toxicity(F.col("text"), model, docs) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by placeholders and count the characters again."""
    redacted = docs.withColumn("text", pii.redacted(F.col("text")))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of 2,048 tokens."""
    return packing.pack(docs, jobs.read_tokenizer(jobs.WORD_TOKENIZER), jobs.END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    result = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        result = written(stage(spark, result, tables_dir), name.replace(" ", "-"))
    return result
