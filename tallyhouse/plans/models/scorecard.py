"""Logistic scorecards: fitted with Spark ML, applied as plain column expressions.

Features have low cardinality, so one pass aggregates any number of training rows into a small
table of weighted samples, and the optimizer iterates over that table only.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.session import materialize
from tallyhouse.sources.tables import local_table

# Number of buckets for hashing categorical features, which bounds the model size.
HASH_BUCKETS = 2**18

# L2 regularization strength. It matters only when training data is scarce.
PRIOR_PRECISION = 4.0

_LOG_STEPS = 4
# Spark scans a constant map linearly, so the coefficients are sharded across many small maps.
_LOOKUP_PAGES = 512


@dataclass(frozen=True)
class Features:
    """Named inputs. Numeric ones should be discrete, like flags or `log_scale`; null counts as 0."""

    numeric: Mapping[str, Column]
    categorical: Mapping[str, Column]

    def number(self, name: str) -> Column:
        return zero_if_null(self.numeric[name].cast("double"))

    def bucket(self, name: str) -> Column:
        category = self.categorical[name].cast("string")
        return F.when(
            category.isNotNull(),
            F.pmod(F.xxhash64(F.lit(name), category), HASH_BUCKETS),
        )


@dataclass(frozen=True)
class Scorecard:
    """A linear log-odds model: an intercept and a coefficient per numeric feature and hash bucket.

    Categories not seen in training contribute nothing.
    """

    base: float
    slopes: dict[str, float]
    points: dict[str, float]

    def probability(self, features: Features) -> Column:
        """Return the predicted probability of the positive class; never null."""
        log_odds = F.lit(self.base)
        for name, slope in self.slopes.items():
            log_odds += features.number(name) * slope
        shards = [{} for _ in range(_LOOKUP_PAGES)]
        for bucket, points in self.points.items():
            shards[int(bucket) % _LOOKUP_PAGES][bucket] = points
        lookup = F.from_json(F.lit(json.dumps(shards)), "array<map<string, double>>")
        for bucket in map(features.bucket, features.categorical):
            shard = F.get(lookup, (bucket % _LOOKUP_PAGES).cast("int"))
            log_odds += zero_if_null(F.try_element_at(shard, bucket.cast("string")))
        return 1 / (1 + F.exp(-log_odds))

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1)

    @classmethod
    def from_json(cls, text: str) -> Scorecard:
        return cls(**json.loads(text))


def log_scale(value: Column) -> Column:
    """Return ``log1p`` of a non-negative value, rounded to the nearest 0.25."""
    return F.rint(F.log1p(value) * _LOG_STEPS) / _LOG_STEPS


def fit_scorecard(df: DataFrame, label: Column, features: Features) -> Scorecard:
    """Fit a logistic regression on all rows where the boolean ``label`` is not null."""
    buckets = F.array_compact(F.array(*map(features.bucket, features.categorical)))
    grouped = df.where(label.isNotNull()).groupBy(
        label.cast("double").alias("label"),
        *(features.number(name).alias(name) for name in features.numeric),
        buckets.cast("array<string>").alias("buckets"),
    )
    weighted = grouped.agg(F.count("*").cast("double").alias("weight"))
    samples = materialize(weighted.hint("rebalance"), "cases")
    vocabulary = sorted(
        bucket
        for (bucket,) in samples.select(F.explode("buckets")).distinct().collect()
    )

    # A half-weight empty sample per class keeps the fit defined for single-class or empty input.
    pseudo_samples = [(0.0, 0.5, []), (1.0, 0.5, [])]
    schema = "label double, weight double, buckets array<string>"
    samples = samples.unionByName(
        local_table(df.sparkSession, pseudo_samples, schema), True
    ).fillna(0)
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary or ["none"], "buckets", "levels"
    )
    assembler = VectorAssembler(
        inputCols=[*features.numeric, "levels"], outputCol="features"
    )
    total_weight = samples.agg(F.sum("weight")).first()[0]
    model = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_PRECISION / total_weight,
        standardization=False,
        tol=1e-5,
    ).fit(assembler.transform(vectorizer.transform(samples)))

    coefficients = model.coefficients.toArray().tolist()
    points = dict(zip(vocabulary, coefficients[len(features.numeric) :]))
    return Scorecard(model.intercept, dict(zip(features.numeric, coefficients)), points)
