"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema, including any extra columns. No stage drops a document because of a null id or null or
empty text, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.llm.staging import store
from tallyhouse.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tallyhouse.llm.tokenization import WordTokenizer, encode_documents
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.sources.store import open_store
from tallyhouse.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit on all labels in ``sf_dir`` and drop documents at or above their language's threshold."""
    return ToxicityModel.fit(docs, read_table(spark, sf_dir, LABELS)).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for redacted documents."""
    ledger = open_store(spark, None, "secret-ledger")
    return redact_secrets(
        docs, ledger, derived={"n_chars": lambda t: F.length(t).cast("long")}
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return encode_documents(
        docs, WordTokenizer.load(spark), keep=["doc_id", "lang", "source"]
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
