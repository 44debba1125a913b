"""The corpus operators over the ``documents`` table, one function per job.

Each takes a session and the folder of Parquet tables. Results carry digests rather than texts, so two runs
can be compared cheaply; the operators themselves return the texts, spans and ids.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import byte_bpe, collocations, exact_dedup, licenses, packing, pii, secret_scan, simhash, suffix_dedup, toxicity
from streamlens.sources.tables import read_table

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
#: Added after each packed text.
END_ID = 1


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(name: str) -> str:
    with open(tokenizer_file(name), encoding="utf-8") as file:
        return file.read()


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each text without the 50-byte strings that earlier documents hold."""
    cut = suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of each text and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def byte_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level token ids of each text, and the text decoded from them, as digests."""
    ranks = byte_bpe.read_ranks(tokenizer_file(BYTE_RANKS))
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in each text; the digest covers mail, IP, card and phone spans."""
    listed = ("email", "ip", "card", "phone")
    found = pii.personal_data(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("pii", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in listed]
    base = F.filter("pii", lambda s: s["kind"].isin(*listed))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("pii")).alias("spans"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each text names, exactly or with few edits.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the exact places of the four short
    names; ``labels`` and ``score``, the closest match's share of unchanged letters, cover all notices.
    """
    short = [notice for _, notice, _ in licenses.NOTICES[:4]]
    found = licenses.license_notices(read_table(spark, tables_dir, "documents"))
    base = F.filter("matches", lambda m: (m["edits"] == 0) & m["notice"].isin(*short))
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda m: m["label"]))), ",")
    likeness = F.transform("matches", lambda m: 1 - m["edits"] / F.length(m["notice"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda m: m["first_word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda m: m["first_word"])).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text's tokens packed into sequences of 2,048."""
    packed = packing.pack(read_table(spark, tables_dir, "documents"), read_tokenizer(WORD_TOKENIZER), END_ID)

    @F.pandas_udf("long")
    def checksum(ids: pd.Series, length: pd.Series) -> pd.Series:
        unpacked = (np.frombuffer(i, f"<u{len(i) // n}").astype("<u4") for i, n in zip(ids, length))
        return pd.Series([zlib.crc32(i.tobytes()) for i in unpacked], dtype="int64")

    return packed.select(
        "doc_id", "start", "length", checksum("ids", "length").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def is_held_out(doc_id: Column) -> Column:
    """One in five documents, by a checksum of the id, whose labels are never learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.Classifier:
    """A classifier learned from the ``labels`` table without the held-out documents."""
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out(F.col("doc_id")))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    learned = docs.select("doc_id", "text").where(~is_held_out(F.col("doc_id")))
    return toxicity.train(learned, labels.where("toxic = 1").select("doc_id"), prior)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every text, and whether it reaches one half."""
    docs = read_table(spark, tables_dir, "documents")
    score = toxicity.toxicity(F.col("text"), toxicity_model(spark, docs, tables_dir), docs)
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts, of which the largest id stays."""
    found = exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words of each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in each text; the digest covers those with a known shape.

    The character models learn from all documents: secrets of a known shape against all other strings.
    """
    docs = read_table(spark, tables_dir, "documents")
    found = secret_scan.secrets(docs, secret_scan.train(docs))
    shaped = secret_scan.KINDS[:3]
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in shaped]
    base = F.filter("secrets", lambda s: s["kind"].isin(*shaped))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
