"""An exact prefix filter that splits oversized groups of texts sharing only boilerplate.

Shingles are sorted by ascending document frequency. Those before the first shingle that two texts
share occur in only one of the two; their weight, relative to the rest of that text, is its ``lead``.
Similarity is at most 1 / (1 + lead_a + lead_b), so a similar pair must have overlapping prefixes.
This is the positional filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008), adapted to weighted shingles. The cost per shingle is constant, regardless of
how many texts share it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.probminhash import WeightedSets
from tallyhouse.llm.staging import store, stored_briefly
from tallyhouse.llm.tasks import Columns, map_slices
from tallyhouse.operators.joins import lookup_join

_ROUNDING_TOLERANCE = 1e-6


def possible_links(texts: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """Return edges that transitively connect every pair of texts that could reach ``threshold``.

    ``texts`` must be materialized, with a unique ``node`` column and a ``text`` column.
    """
    max_lead = 1 / threshold - 1 + _ROUNDING_TOLERANCE

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = WeightedSets.of_shingles(batch["text"], shingle_words)
        nodes = np.repeat(batch["node"].to_numpy(), shingle_sets.elements.lengths)
        return nodes, shingle_sets.elements.values.view(np.int64), shingle_sets.weights

    schema = "node long, shingle long, weight double"
    shingles = map_slices(texts.select("node", "text"), extract_shingles, schema)
    node_window = Window.partitionBy("node")
    frequency_window = node_window.orderBy(F.asc_nulls_first("count"), "shingle")
    prefix_weight = F.sum("weight").over(frequency_window) - F.col("weight")
    with stored_briefly(
        shingles.groupBy("shingle").count().where("count > 1"), "shared"
    ) as shared_shingles:
        prefixes = store(
            lookup_join(shingles, shared_shingles, "shingle", row_id="node", how="left")
            .withColumn(
                "lead",
                prefix_weight / (F.sum("weight").over(node_window) - prefix_weight),
            )
            .where(F.col("count").isNotNull() & (F.col("lead") <= max_lead))
            .select("shingle", "node", "lead"),
            "prefixes",
        )
    min_leads = prefixes.groupBy("shingle").agg(
        F.min(F.struct("lead", "node")).alias("earliest")
    )
    return store(
        lookup_join(prefixes, min_leads, "shingle", row_id="node")
        .where(F.col("lead") + F.col("earliest.lead") <= max_lead)
        .select("node", F.col("earliest.node").alias("root"))
        .distinct(),
        "possible-links",
    )
