"""Predict a query's duration and failure risk from features available at its start time.

Both models are regularized regressions on statement fingerprint tokens, the node and a time-of-day
bucket. Examples with identical features are first aggregated into one weighted row, so the
optimizer iterates over distinct feature sets instead of the full log.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    concat,
    count,
    expr,
    flatten,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    transform,
    xxhash64,
)

from spanloom.conventions import QUERY_FINISHED
from spanloom.functions.spans import duration_ms, is_terminal_event, statement
from spanloom.functions.text import fingerprint
from spanloom.functions.times import DAY_US, HOUR_US, epoch_us, floor_div
from spanloom.operators.linking import (
    EVENT_TIME_MICROS_COL,
    join_end_event,
    get_query_spans,
)
from spanloom.sources.scratch import stage, stage_with_metrics

# Size of the hashed feature space. Each term is hashed twice, so full collisions are very rare.
N_HASHED_FEATURES = 2**20
DAY_PART_US = 6 * HOUR_US

# Regularization strength as an equivalent number of examples. An observed duration is much more
# informative than a single success, so it needs a weaker prior.
PRIOR_EXAMPLES = {"duration": 0.2, "failure": 4.0}

_QUERY_START_COLUMNS = ["trace_id", "span_id", "statement", "hostname", "start_time_us"]


@dataclass(frozen=True)
class QueryModel:
    """A fitted regression (None for constant labels) and the label range (None if no labels)."""

    fitted: PipelineModel | None
    least: float | None
    greatest: float | None

    def estimate(self, queries: DataFrame) -> DataFrame:
        """Add an ``estimate`` column predicted from each query's statement, host and start time."""
        if self.fitted is None:
            return queries.withColumn("estimate", lit(self.least).cast("double"))
        scored = self.fitted.transform(queries.withColumn("terms", _hashed_terms()))
        is_classifier = "probability" in scored.columns
        prediction = (
            vector_to_array(col("probability"))[1]
            if is_classifier
            else col("prediction")
        )
        clipped = F.least(F.greatest(prediction, lit(self.least)), lit(self.greatest))
        return scored.select(*queries.columns, clipped.alias("estimate"))


def fit_duration(examples: DataFrame) -> QueryModel:
    """Fit a linear regression that predicts the logarithm of ``actual_ms``."""
    aggregated = examples.groupBy(_hashed_terms().alias("terms")).agg(
        avg(F.log("actual_ms")).alias("label"), count("*").alias("count")
    )
    return _fit_query_model(
        aggregated, LinearRegression(solver="l-bfgs", maxIter=200, tol=1e-6), "duration"
    )


def fit_failure_risk(examples: DataFrame) -> QueryModel:
    """Fit a logistic regression that predicts the probability of ``failed``."""
    aggregated = examples.groupBy(
        _hashed_terms().alias("terms"), expr("double(failed) AS label")
    ).count()
    return _fit_query_model(
        aggregated, LogisticRegression(maxIter=50, tol=1e-4), "failure"
    )


def predict_query_duration(log: DataFrame, train_before: datetime) -> DataFrame:
    """Train on queries that start before ``train_before`` and predict durations for the rest."""
    examples = (
        get_query_spans(log)
        .withColumns({"statement": statement(), "actual_ms": duration_ms()})
        .filter("statement <> '' AND actual_ms > 0")
    )
    is_train = col("start_time_us") < epoch_us(train_before)
    predictions = fit_duration(examples.filter(is_train)).estimate(
        examples.filter(~is_train)
    )
    return predictions.selectExpr(
        "trace_id", "span_id", "actual_ms", "exp(estimate) AS predicted_ms"
    )


def predict_query_failure(
    log: DataFrame, query_log: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on ended queries that start before ``train_before``; predict ``risk`` for the rest."""
    queries = (
        get_query_spans(log)
        .filter("query_id <> ''")
        .withColumn("statement", statement())
        .select(*_QUERY_START_COLUMNS, "query_id")
    )
    examples = stage(
        join_end_event(
            queries,
            query_log.filter(is_terminal_event()),
            ["type"],
            EVENT_TIME_MICROS_COL,
        )
        .filter("type IS NOT NULL")
        .select(*_QUERY_START_COLUMNS, (col("type") > QUERY_FINISHED).alias("failed"))
    )
    is_train = col("start_time_us") < epoch_us(train_before)
    predictions = fit_failure_risk(examples.filter(is_train)).estimate(
        examples.filter(~is_train)
    )
    return predictions.selectExpr("trace_id", "span_id", "failed", "estimate AS risk")


def _hashed_terms() -> Column:
    words = regexp_extract_all(
        fingerprint("statement"), lit(r"[\p{L}_][\p{L}\p{N}_]*"), 0
    )
    day_part = floor_div(col("start_time_us") % DAY_US, DAY_PART_US)
    context = array(concat(lit("host:"), "hostname"), concat(lit("part:"), day_part))

    def hash_term(term: Column) -> Column:
        hashes = (xxhash64(term, lit(seed)) for seed in range(2))
        return array(*(pmod(value, lit(N_HASHED_FEATURES)) for value in hashes))

    hashed = flatten(transform(array_union(words, context), hash_term))
    return sort_array(hashed).cast("array<string>")


def _fit_query_model(
    aggregated: DataFrame, estimator: Estimator, target: str
) -> QueryModel:
    """Fit on rows of ``terms``, ``label`` and ``count``; skip training if labels are constant."""
    aggregated, label_stats = stage_with_metrics(
        aggregated, count=F.sum("count"), least=F.min("label"), greatest=F.max("label")
    )
    if label_stats["least"] == label_stats["greatest"]:
        return QueryModel(None, label_stats["least"], label_stats["greatest"])
    # The vocabulary fits every feature. Indexing the observed ones just keeps the optimizer fast.
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=N_HASHED_FEATURES
    )
    reg_param = PRIOR_EXAMPLES[target] / label_stats["count"]
    estimator.setParams(weightCol="count", standardization=False, regParam=reg_param)
    model = Pipeline(stages=[vectorizer, estimator]).fit(aggregated)
    return QueryModel(model, label_stats["least"], label_stats["greatest"])
