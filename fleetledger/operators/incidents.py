"""A cost incident classifier, adopted only if the residual rule is shown to be insufficient.

The rule in ``anomalies.score_daily_costs`` can't score a series' first and last days, lets one outlier
mask another by inflating the standard deviation, and considers total cost but not waste. The impact is
measured on a holdout set of the most recent days, against manually confirmed incidents.
Additional baselines are an IQR fence on the team's prior cost and waste, and
alerting every day, which scores well when incidents are common.

The classifier is a logistic regression on how a day differs from the team's prior days, so each alert can
report its top contributing feature. Without confirmed incidents it is neither trained nor adopted.
"""

from dataclasses import dataclass
from statistics import median_low

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetledger.functions.measures import is_true, coalesce_zero
from fleetledger.operators.anomalies import Z_SCORE_THRESHOLD
from fleetledger.operators.summaries import create_small_df
from fleetledger.session import materialize

HOLDOUT_FRACTION = 0.25
# Minimum number of prior days with cost needed to establish a team's baseline.
MIN_HISTORY_DAYS = 3
# Tukey's outer fence ("far out"): this many interquartile ranges above the upper quartile.
IQR_MULTIPLIER = 3.0
# The rule is considered insufficient if its recall is below SUFFICIENT_RECALL on at least MIN_INCIDENTS incidents.
MIN_INCIDENTS, SUFFICIENT_RECALL = 5, 0.8
# The classifier must also beat every baseline's F1 score by this margin to justify its complexity.
MIN_F1_GAIN = 0.05
# Standard deviation floor, so that a few near-identical days don't make every later day an outlier.
_MIN_LOG_DEVIATION = 0.25


@dataclass(frozen=True)
class DetectionResult:
    """The flagged days, the single-row evaluation that determined adoption, and the model weights."""

    anomalies: DataFrame
    evaluation: DataFrame
    weights: DataFrame


def _prior_days_window() -> WindowSpec:
    return (
        Window.partitionBy("team")
        .orderBy("day_index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _build_features() -> dict[str, Column]:
    """Build features comparing each day with the team's prior days, among days with positive cost."""
    prior_days = _prior_days_window()

    def log_z_score(value: Column) -> Column:
        log_value = F.log1p(value)
        stddev = F.greatest(
            F.stddev_samp(log_value).over(prior_days), F.lit(_MIN_LOG_DEVIATION)
        )
        return (log_value - F.avg(log_value).over(prior_days)) / stddev

    def log_ratio_to_mean(value: Column) -> Column:
        return F.log1p(value / (1 + F.avg(value).over(prior_days)))

    cost = F.col("cost_krw")
    gpu_hours = F.col("allocated_gpu_hours")
    n_jobs = F.col("n_jobs")
    waste = F.greatest("waste_cost_krw", F.lit(0.0))
    return {
        "cost_above_mean": log_ratio_to_mean(cost),
        "waste_above_mean": log_ratio_to_mean(waste),
        "unusual_cost": log_z_score(cost),
        "unusual_waste": log_z_score(waste),
        "more_jobs": log_z_score(n_jobs),
        "larger_jobs": log_z_score(gpu_hours / n_jobs),
        "one_outsized_job": log_z_score(F.col("largest_job_gpu_hours")),
        "more_failed_work": log_z_score(F.col("failed_gpu_hours")),
        "dearer_gpus": log_z_score(cost / gpu_hours),
    }


def _is_iqr_outlier(column: str, window: WindowSpec) -> Column:
    quartiles = F.percentile(column, [0.25, 0.75]).over(window)
    return is_true(
        F.col(column) > quartiles[1] + IQR_MULTIPLIER * (quartiles[1] - quartiles[0])
    )


def aggregate_ticket_labels(tickets: DataFrame) -> DataFrame:
    """Aggregate tickets into an ``incident`` label per ``team`` and ``day_index``; null while review is open.

    A single confirmation takes precedence over any dismissals.
    """
    status = F.col("review_status")
    label = F.when(F.bool_or(status == "confirmed"), True).when(
        F.bool_and(is_true(status == "dismissed")), False
    )
    return (
        tickets.dropna(subset=["team", "day_index"])
        .groupBy("team", "day_index")
        .agg(label.alias("incident"))
    )


def _label_days(
    scored_days: DataFrame, features: dict[str, Column], tickets: DataFrame
) -> DataFrame:
    series_length = F.col("series_end") - F.col("series_start") + 1
    has_history = F.count("*").over(_prior_days_window()) >= MIN_HISTORY_DAYS
    days = scored_days.filter(F.col("cost_krw") > 0).withColumns(
        {
            **features,
            "has_history": has_history,
            "held_out": F.col("day_index")
            > F.col("series_end") - F.floor(series_length * HOLDOUT_FRACTION),
            "cost_far_out": _is_iqr_outlier("cost_krw", Window.partitionBy("team")),
            "rule_flagged": is_true(F.abs("z_score") > Z_SCORE_THRESHOLD),
            "fence_flagged": has_history
            & (
                _is_iqr_outlier("cost_krw", _prior_days_window())
                | _is_iqr_outlier("waste_cost_krw", _prior_days_window())
            ),
        }
    )
    labeled = days.join(
        aggregate_ticket_labels(tickets).withColumn("has_ticket", F.lit(True)),
        ["team", "day_index"],
        "left",
    )
    return labeled.withColumn(
        "incident", F.when(F.col("has_ticket"), F.col("incident")).otherwise(False)
    )


def _fit_classifier(
    days: DataFrame, feature_names: list[str]
) -> tuple[dict[str, float], float]:
    """Fit the model and return its feature weights and intercept. Unless both classes are present, it never alerts."""
    training_set = days.filter(
        F.col("has_history") & ~F.col("held_out") & F.col("incident").isNotNull()
    ).select(
        array_to_vector(F.array(*feature_names)).alias("features"),
        F.col("incident").cast("double").alias("label"),
    )
    if not training_set.agg(F.min("label") < F.max("label")).first()[0]:
        return dict.fromkeys(feature_names, 0.0), float("-inf")
    model = LogisticRegression(regParam=0.001, maxIter=15, tol=1e-4).fit(training_set)
    return (
        dict(zip(feature_names, model.coefficients.toArray().tolist())),
        model.intercept,
    )


def _select_alert_threshold(scored: DataFrame) -> float:
    """Return the probability threshold, in 1% steps, that maximizes training F1. Ties resolve to the low median."""
    training_set = scored.filter(
        F.col("has_history") & ~F.col("held_out") & F.col("incident").isNotNull()
    )
    bins = (
        training_set.groupBy(F.floor(F.col("probability") * 100))
        .agg(F.count("*"), F.count_if("incident"))
        .collect()
    )
    n_incidents = sum(positives for _, _, positives in bins)
    scores = {}
    for threshold in range(1, 100):
        n_alerts, true_positives = (
            sum(row[column] for row in bins if row[0] >= threshold) for column in (1, 2)
        )
        scores[threshold] = true_positives / max(n_alerts + n_incidents, 1)
    return (
        median_low(
            threshold
            for threshold, score in scores.items()
            if score == max(scores.values())
        )
        / 100
    )


def _evaluate(predictions: DataFrame) -> DataFrame:
    incident = F.col("incident")
    rule_flag = F.col("rule_flagged")
    fence_flag = F.col("fence_flagged")
    baselines = {
        "rule": rule_flag,
        "fence": fence_flag,
        "both_rules": rule_flag | fence_flag,
        "every_day": F.lit(True),
    }
    detectors = baselines | {"combined": rule_flag | F.col("learned_flagged")}
    metrics = [
        F.count("*").alias("held_out_days"),
        F.count_if(incident).alias("incidents"),
    ]
    for name, alert in detectors.items():
        true_positives = F.count_if(alert & incident)
        metrics += [
            F.try_divide(true_positives, F.count_if(incident)).alias(f"{name}_recall"),
            F.try_divide(true_positives, F.count_if(alert)).alias(f"{name}_precision"),
            coalesce_zero(
                F.try_divide(
                    2 * true_positives, F.count_if(alert) + F.count_if(incident)
                )
            ).alias(f"{name}_f1"),
        ]
    rule_insufficient = (F.col("incidents") >= MIN_INCIDENTS) & is_true(
        F.col("rule_recall") < SUFFICIENT_RECALL
    )
    adopted = rule_insufficient & (
        F.col("combined_f1")
        >= F.greatest(*[f"{name}_f1" for name in baselines]) + MIN_F1_GAIN
    )
    holdout_set = predictions.filter(F.col("held_out") & incident.isNotNull())
    return holdout_set.agg(*metrics).withColumns(
        {"rule_limits_shown": rule_insufficient, "adopted": adopted}
    )


def detect_incidents(scored_days: DataFrame, tickets: DataFrame) -> DetectionResult:
    """Flag team-days with positive cost using both detectors. The classifier affects ``alert`` only if adopted.

    ``scored_days`` is the output of ``score_daily_costs`` by ``team``, with ``waste_cost_krw``, ``n_jobs``, and
    ``allocated_``, ``failed_`` and ``largest_job_gpu_hours``. ``tickets`` has ``team``, ``day_index`` and
    ``review_status``. Days without a ticket are labeled negative; days under open review are excluded from
    training and evaluation.
    """
    features = _build_features()
    labeled_days = materialize(
        _label_days(scored_days, features, tickets).hint("rebalance", "team")
    )
    weights, intercept = _fit_classifier(labeled_days, list(features))
    contributions = {name: F.col(name) * weight for name, weight in weights.items()}
    probability = F.when(
        F.col("has_history"), 1 / (1 + F.exp(-intercept - sum(contributions.values())))
    )
    scored = labeled_days.withColumn("probability", probability)
    predictions = scored.withColumn(
        "learned_flagged",
        is_true(F.col("probability") >= _select_alert_threshold(scored)),
    )
    evaluation = materialize(_evaluate(predictions))

    rule_flag = F.col("rule_flagged")
    model_flag = F.col("learned_flagged")
    named_contributions = [
        F.struct(value.alias("part"), F.lit(name).alias("name"))
        for name, value in contributions.items()
    ]
    rule_miss_reason = (
        F.when(F.col("z_score").isNull(), "day_not_scored")
        .when(F.col("cost_far_out"), "hidden_by_other_outliers")
        .otherwise("total_cost_looks_ordinary")
    )
    anomalies = predictions.filter(rule_flag | model_flag).select(
        "team",
        "day_index",
        "cost_krw",
        "waste_cost_krw",
        "z_score",
        rule_flag,
        "fence_flagged",
        "probability",
        model_flag,
        F.when(model_flag, F.greatest(*named_contributions)["name"]).alias(
            "main_signal"
        ),
        F.when(~rule_flag, rule_miss_reason).alias("rule_blind_spot"),
        "held_out",
        evaluation.select("adopted").scalar().alias("learned_adopted"),
    )
    return DetectionResult(
        anomalies.withColumn("alert", rule_flag | F.col("learned_adopted")),
        evaluation,
        create_small_df(
            labeled_days.sparkSession,
            list(weights.items()),
            "signal string, weight double",
        ),
    )
