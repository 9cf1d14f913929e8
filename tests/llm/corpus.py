"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import DOCUMENTS
from tests.builders import make_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed".split(),
    "de": "sch ung ich ein keit ä ge ver".split(),
    "fr": "eau é oi que ment ç ou elle".split(),
}

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key document row node root digest signature score threshold rejected words size shard slot "
    "blob place path cuts spans hash item tokens host rule scope content weight kept_0 group"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with new words."""
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def generate_texts_with_rare_insults(count: int, insults: int) -> list[str]:
    """Generate short texts that alternate between non-toxic and toxic.

    Odd-indexed texts end in one of `insults` synthetic insults. Even-indexed texts end in an
    equally rare benign word.
    """
    stems = "kindly", "grumbo"
    return [
        f"{generate_text(n // 2, 4)} {stems[n % 2]}{n // 2 % insults}"
        for n in range(count)
    ]


def make_document_rows(
    texts: Sequence[str | None],
    ids: Iterable | None = None,
    langs: Iterable | None = None,
) -> list[dict]:
    records = zip(
        ids or range(len(texts)), texts, langs or ["en"] * len(texts), strict=True
    )
    return [
        {"doc_id": doc_id, "text": text, "lang": lang, "n_chars": len(text or "")}
        for doc_id, text, lang in records
    ]


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Iterable
) -> DataFrame:
    return make_dataframe(
        spark, DOCUMENTS, make_document_rows(texts, **columns)
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    component_ids = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(component_ids[endpoint] for endpoint in edge)
        if low != high:
            component_ids = {
                node: low if root == high else root
                for node, root in component_ids.items()
            }
    return component_ids
