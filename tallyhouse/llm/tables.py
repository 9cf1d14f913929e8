"""Table definitions for a corpus directory."""

from __future__ import annotations

from tallyhouse.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "The texts of the corpus.",
)
LABELS = Table(
    "labels", "doc_id BIGINT, quality INT, toxic INT", "Judgements on some documents."
)
BENCHMARK = Table(
    "benchmark", "item_id BIGINT, text STRING", "Test items to keep out of training."
)
PAGES = Table("pages", "page_id BIGINT, url STRING, html STRING", "Crawled web pages.")
EMBEDDINGS = Table(
    "embeddings",
    "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "Vectors with a class label.",
)
