"""Mid-month early warning for providers at risk of ending the month in the red band."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, explode, expr, lit, log1p, when

from tandemhours.functions.clock import (
    day_of,
    start_of_day,
    from_minute_index,
    month_of,
)
from tandemhours.insights.timeline import (
    build_client_minute_masks,
    compute_supervision_coverage,
)
from tandemhours.rules import DEFAULT_RULES, Rules
from tandemhours.workspace import materialize

EARLY_DAYS = 15

# Total weight of the prior, in real training examples. The prior is a synthetic grid of early
# percentages and direct hours. It fully determines the fit when there is no history, and its
# influence shrinks as history grows.
PRIOR_EXAMPLES = 6
_PRIOR_PERCENTS = [0.0, 2.0, 5.0, 10.0, 25.0]
_PRIOR_HOURS = [5, 20, 80]

_FEATURES = {
    "level": "log1p(early_percent)",
    "exposure": "log1p(early_minutes / 60)",
    # Interaction term: a percentage is more informative when it is based on more hours.
    "weighted_level": "log1p(early_percent) * log1p(early_minutes / 60)",
}


def predict_red_month_risk(
    entries: DataFrame, month: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each provider's mid-month supervised percentage and probability of a red month.

    A logistic regression trained on earlier months predicts the full-month outcome from the first
    half. To avoid data leakage, labelled entries that end after the first half of ``month`` are
    excluded.
    """
    month_start = month.replace(day=1)
    is_before_cutoff = col("service_end_time") < start_of_day(
        month_start + timedelta(days=EARLY_DAYS)
    )
    monthly_features = materialize(
        _build_monthly_features(entries.filter(is_before_cutoff))
    )
    history = monthly_features.filter(col("month_start") < month_start).withColumn(
        "label", (col("final_percent") <= rules.red_up_to).cast("double")
    )
    return monthly_features.filter(col("month_start") == month_start).select(
        "provider_contact_id",
        "early_percent",
        (1 / (1 + exp(-_fit_log_odds(history, rules)))).alias("red_probability"),
    )


def _build_monthly_features(entries: DataFrame) -> DataFrame:
    """Compute first-half features and the final outcome per provider and month in a single pass."""
    is_early = (
        day_of("service_end_time") < month_of(from_minute_index("block")) + EARLY_DAYS
    )
    views = when(is_early, lit(["early", "final"])).otherwise(lit(["final"]))
    minute_masks = build_client_minute_masks(entries).withColumn("view", explode(views))
    coverage = compute_supervision_coverage(minute_masks, per=["view"])
    return (
        coverage.groupBy("month_start", "provider_contact_id")
        .agg(
            expr("max(IF(view = 'early', supervised_percent, NULL)) AS early_percent"),
            expr("max(IF(view = 'early', direct_minutes, NULL)) AS early_minutes"),
            expr("max(IF(view = 'final', supervised_percent, NULL)) AS final_percent"),
        )
        .filter("early_percent IS NOT NULL")
        .withColumns({name: expr(formula) for name, formula in _FEATURES.items()})
    )


def _build_prior_examples(spark: SparkSession, rules: Rules) -> DataFrame:
    """Build weighted synthetic training examples that encode the prior.

    The label is 0.5 at the red band threshold and decreases as the early percentage rises.
    """
    log_odds = 2 * (log1p(lit(rules.red_up_to)) - col("level"))
    return (
        spark.range(1, numPartitions=1)
        .withColumn("early_percent", explode(lit(_PRIOR_PERCENTS)))
        .withColumn(
            "early_minutes", explode(lit([60 * hours for hours in _PRIOR_HOURS]))
        )
        .withColumns({name: expr(formula) for name, formula in _FEATURES.items()})
        .select(
            *_FEATURES,
            (1 / (1 + exp(-log_odds))).alias("label"),
            lit(PRIOR_EXAMPLES / (len(_PRIOR_PERCENTS) * len(_PRIOR_HOURS))).alias(
                "weight"
            ),
        )
    )


def _fit_log_odds(history: DataFrame, rules: Rules) -> Column:
    observed = history.select(*_FEATURES, "label", lit(1.0).alias("weight"))
    training = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(observed.union(_build_prior_examples(history.sparkSession, rules)))
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=0.01, tol=1e-4
    ).fit(training)
    # Round for determinism: the last digits depend on the order in which task results are summed.
    terms = (
        round(float(coefficient), 5) * col(name)
        for name, coefficient in zip(_FEATURES, model.coefficients, strict=True)
    )
    return sum(terms, lit(round(model.intercept, 5)))
