"""Entry points for the corpus jobs. Each takes a SparkSession and a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    decontamination,
    embedding_duplicates,
    language_id,
    language_model,
    near_duplicates,
    secret_scan,
    sharding,
    tokenization,
    toxicity,
    url_filter,
)
from tallyhouse.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tallyhouse.llm.url_filter import ALLOW, BLOCK
from tallyhouse.session import work_folder
from tallyhouse.sources.store import open_store
from tallyhouse.sources.tables import local_table, read_table

# Default URL policy, as (host, path prefix, action) rules.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: str | None = None,
    redirects: str | None = None,
) -> DataFrame:
    """Allow or block each crawled URL by its matching rule, falling back to its aliases' rules.

    `rules` is an optional path to a Parquet table (host, path, action) that replaces the default
    policy. `redirects` is an optional path to a Parquet table (url, target) of the HTTP redirects
    recorded by the crawler.
    """
    default_rules = local_table(spark, URL_RULES, url_filter.RULE_COLUMNS)
    return url_filter.classify_urls(
        read_table(spark, data_dir, PAGES),
        spark.read.parquet(rules) if rules else default_rules,
        spark.read.parquet(redirects) if redirects else None,
    )


def near_duplicate_clusters(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag one to keep per cluster."""
    config = near_duplicates.SimilarityConfig(threshold, shingle_words)
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, DOCUMENTS), config
    )


def trigram_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score every document with a trigram model fitted on an 80% training split.

    If `target` is set, the model is saved to that new directory.
    """
    docs = read_table(spark, data_dir, DOCUMENTS)
    model_dir = target or work_folder(spark, "trigram-model")
    held_out = _is_held_out(folds=5, fold=1)
    vocabulary = language_model.build_vocabulary(docs.where(~held_out), model_dir)
    encoded = vocabulary.encode(docs, ["doc_id", held_out])
    model = language_model.TrigramModel.fit(
        encoded.where("NOT held_out"), vocabulary, model_dir
    )
    return model.score(encoded).withColumn(
        "perplexity", F.expr("pow(10, -score / n_tokens)")
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    threshold: float = embedding_duplicates.COSINE_THRESHOLD,
    sample_rows: int = embedding_duplicates.SAMPLE_ROWS,
) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity and flag one to keep per cluster."""
    embeddings = read_table(spark, data_dir, EMBEDDINGS)
    return embedding_duplicates.find_similar_vectors(embeddings, threshold, sample_rows)


def secret_findings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count and locate the secrets in every document.

    Scan state is persisted at `target`, so later runs scan only new texts and changed rules.
    `base_sha256` is a digest of the spans matched by the three base rules, for comparing scans.
    """
    scan_store = open_store(spark, target, "secret-ledger")
    findings = secret_scan.find_secrets(
        read_table(spark, data_dir, DOCUMENTS), scan_store
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return findings.select(
        "doc_id",
        *(
            F.size(_filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(_filter_spans(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and a digest of each form.

    `tokenizer` is the vocabulary file path, defaulting to word_bpe_49k.json in $TOKENIZER_DIR.
    """
    docs = read_table(spark, data_dir, DOCUMENTS)
    word_tokenizer = tokenization.WordTokenizer.load(spark, tokenizer)
    return tokenization.encode_documents(docs, word_tokenizer, with_ids=False)


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = 24, target: str | None = None
) -> DataFrame:
    """Range-partition the documents by id into shards of roughly equal size in bytes.

    If `target` is set, the shards are also written to that new directory. `law` names the
    balancing metric, and `grown_shard` is null because adding a shard would move every boundary.
    """
    docs = read_table(spark, data_dir, DOCUMENTS)
    plan = sharding.plan_shards(docs, shards)
    if target:
        sharding.write_shards(docs, plan, target)
    return plan.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    threshold: float = decontamination.CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """List each document that contains a benchmark item, with the item and containment score."""
    return decontamination.find_contamination(
        read_table(spark, data_dir, DOCUMENTS),
        read_table(spark, data_dir, BENCHMARK),
        threshold,
    )


def language_predictions(
    spark: SparkSession, data_dir: str, sample_bytes: int = language_id.SAMPLE_BYTES
) -> DataFrame:
    """Predict every document's language with a model fitted on an 80% training split.

    Training samples about `sample_bytes` of text per language.
    """
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = _is_held_out(folds=5, fold=0)
    model = language_id.LanguageIdentifier.fit(
        docs.where(~held_out), sample_bytes=sample_bytes
    )
    return model.identify(docs, ["doc_id", held_out])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model fitted on all labels that are not held out.

    `predicted` uses the default threshold for all documents, while `rejected` uses the threshold
    for each document's language.
    """
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = _is_held_out(folds=4, fold=2)
    labels = read_table(spark, data_dir, LABELS).where(~held_out)
    scored = toxicity.ToxicityModel.fit(docs, labels).score(docs, ["doc_id", held_out])
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", "held_out", "score", predicted, "threshold", "rejected"
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document is in the evaluation fold. Null ids are never held out."""
    checksum = F.crc32(F.col("doc_id").cast("string"))
    return (checksum % folds).eqNullSafe(fold).alias("held_out")


def _filter_spans(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
