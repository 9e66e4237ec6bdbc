"""Which funds end up rescinding, and which open bills will be paid late.

Both are logistic regressions in a Spark ML pipeline (assemble, standardise,
fit).  The fitted pipeline scores rows in parallel; the positive-class
probability is read with ``vector_to_array`` so scoring stays JVM-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.predicates import flag_filter
from fundlens.models.features import BILL_FEATURES, FUND_FEATURES, bill_features, fund_payment_features
from fundlens.rules import DEFAULT_RULES, Rules
from fundlens.sources.catalog import Catalog
from fundlens.sources.storage import stored


def logistic_pipeline(features: list[str], label: str, reg: float = 0.01, iterations: int = 50) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, maxIter=iterations),
        ]
    )


def positive_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn("p", vector_to_array(F.col("probability"))[1])


def finished_funds(features: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Funds whose end is known: ``rescinded`` is 1 when rescinding or rescinded, 0 when the ball was held."""
    gone = F.col("status").isin(list(rules.excluded_fund_statuses))
    return features.where(gone | (F.col("status") == rules.completed_fund_status)).withColumn("rescinded", gone.cast("double"))


def rescission_risk(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score live funds by the risk that they end up rescinded.

    Live funds are active and have neither held their ball nor begun to rescind.  The
    model learns from finished funds only, so no fund is scored by its own label.
    """
    features = stored(fund_payment_features(cat, rules), "rescission_risk")
    model = logistic_pipeline(FUND_FEATURES, "rescinded").fit(finished_funds(features, rules))
    ended = F.col("status").isin([*rules.excluded_fund_statuses, rules.completed_fund_status])
    live = features.where(flag_filter("is_active", True) & ~F.coalesce(ended, F.lit(False)))
    return positive_probability(model, live).select(
        "fund_id",
        "franchise_id",
        F.col("p").alias("rescission_risk"),
        "late_ratio",
        "gone_ratio",
        (F.col("p") >= 0.5).alias("at_risk"),
    )


def late_settlement(cat: Catalog, as_of: _dt.datetime | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Predict, for each unsettled active bill, whether it will be settled late.

    A bill already past due at ``as_of`` is late for certain.  The others are scored by a
    model of all bills that were due before ``as_of``.
    """
    rows = stored(bill_features(cat, as_of, rules), "late_settlement")
    model = logistic_pipeline(BILL_FEATURES, "late").fit(rows.where(F.col("late").isNotNull()))
    open_bills = rows.where(flag_filter("is_active", True) & F.col("settled_at").isNull())
    probability = F.coalesce("late", "p")
    return positive_probability(model, open_bills).select(
        "bill_id",
        "fund_id",
        "member_id",
        "original_due_at",
        probability.alias("late_probability"),
        (probability >= 0.5).alias("predicted_late"),
    )
