"""Predicting how long a task will run from what is known when it is submitted.

A ``cut`` in trace seconds separates the past from the present: tasks that ended before it are history,
and tasks that start at or after it are predicted. No later end time reaches a prediction.
"""

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.clock import DAY, DAYS_PER_WEEK, HOUR
from fleetledger.functions.measures import coalesce_zero
from fleetledger.operators.intervals import duration, is_completed
from fleetledger.operators.joins import HotKeySampler, lookup_join
from fleetledger.operators.quantiles import exact_quantiles
from fleetledger.session import materialize

MIN_GROUP_TASKS = 5
# An input value's effect is halved when this many tasks have it, and fades further when it is rarer.
SHRINKAGE_TASKS = 10.0
FEATURE_HASH_BUCKETS = 512
_OWNER_COLUMNS = ["team", "user_name"]


def tasks_completed_before(tasks: DataFrame, cut: float) -> DataFrame:
    """The tasks that completed before ``cut``, with their ``actual_hours``."""
    return tasks.filter(is_completed() & (F.col("end_time") < cut)).withColumn(
        "actual_hours", duration() / HOUR
    )


def tasks_started_from(tasks: DataFrame, cut: float) -> DataFrame:
    """The tasks that start from ``cut`` on, with their ``actual_hours`` if they completed."""
    return tasks.filter(F.col("start_time") >= cut).withColumn(
        "actual_hours", F.when(is_completed(), duration() / HOUR)
    )


def log_error(predicted: Column) -> Column:
    """The mean factor, as a logarithm, by which predictions miss ``actual_hours``."""
    return F.avg(F.abs(F.log(predicted / F.col("actual_hours"))))


def predict_median_runtimes(
    tasks: DataFrame, cut: float, min_tasks: int = MIN_GROUP_TASKS
) -> DataFrame:
    """Predict from the exact median of the narrowest history group with enough tasks, named in ``basis``.

    ``tasks`` needs a never-null ``team``. The groups are the team's tasks in the role, the role, and all.
    """
    team = F.col("team")
    role = F.col("task_name")
    anything = F.lit(None).cast("string")
    scopes = [(team, role), (anything, role), (anything, anything)]
    groups = F.inline(
        F.array(
            *[
                F.struct(who.alias("team"), what.alias("task_name"))
                for who, what in scopes
            ]
        )
    )
    grouped = tasks_completed_before(tasks, cut).select(groups, "actual_hours")
    medians = exact_quantiles(
        grouped, ["team", "task_name"], "actual_hours", {"median": 0.5}
    )
    medians = materialize(
        medians.filter((F.col("n_values") >= min_tasks) | role.isNull())
    )

    by_team_role = medians.filter(team.isNotNull()).select(
        team, role, F.col("median").alias("team_role")
    )
    by_role = medians.filter(team.isNull() & role.isNotNull()).select(
        role, F.col("median").alias("role")
    )
    submitted = tasks_started_from(tasks, cut).select(
        "job_name", role, team, "actual_hours"
    )
    known = lookup_join(submitted, by_team_role, ["team", "task_name"], "left")
    known = lookup_join(
        known, by_role, ["task_name"], "left", HotKeySampler(submitted, ["task_name"])
    )
    basis = (
        F.when(F.col("team_role").isNotNull(), "team_role")
        .when(F.col("role").isNotNull(), "role")
        .otherwise("all")
    )
    predicted = F.coalesce(
        "team_role", "role", medians.filter(role.isNull()).select("median").scalar()
    )
    return known.select(
        "job_name",
        role,
        basis.alias("basis"),
        predicted.alias("predicted_hours"),
        "actual_hours",
    )


def _categorical_features() -> dict[str, Column]:
    """What the regression sees of a task, all as categories. Sizes fall into classes that double in width."""
    names = {name: F.col(name) for name in ("task_name", "gpu_type", "workload")}
    sizes = {
        name: F.ceil(F.log2(name))
        for name in ("inst_num", "plan_gpu", "plan_cpu", "plan_mem")
    }
    calendar = {
        "time_of_day": F.floor(F.pmod("start_time", F.lit(DAY)) / (6 * HOUR)),
        "day_of_week": F.pmod(F.floor(F.col("start_time") / DAY), F.lit(DAYS_PER_WEEK)),
    }
    return names | sizes | calendar


def _shrunk_mean_residual(residual_sum: Column, n_tasks: Column) -> Column:
    return coalesce_zero(residual_sum / (n_tasks + SHRINKAGE_TASKS))


@dataclass(frozen=True)
class RuntimeModel:
    """Log run time as a sum of effects, so that each input multiplies the run time by a factor of its own.

    A task's traits get theirs from a ridge regression over a fixed number of hashed slots. Teams and users
    are too many for that: theirs are shrunken means of what the traits leave unexplained, kept in tables.
    A value that was never seen has no effect, and without any history every task is given one hour.
    """

    intercept: float
    trait_effects: dict[str, Column]
    teams: DataFrame
    users: DataFrame

    @classmethod
    def fit(cls, history: DataFrame) -> "RuntimeModel":
        """Learn, in two passes, from ``history_before`` of tasks with ``team``, ``user_name`` and ``workload``."""
        intercept, trait_effects = _fit_feature_effects(history)
        residual = F.log("actual_hours") - intercept - sum(trait_effects.values())
        by_user = history.withColumn("residual", residual).groupBy(*_OWNER_COLUMNS)
        users = materialize(
            by_user.agg(
                F.count("*").alias("user_tasks"),
                F.sum("residual").alias("user_residual"),
            )
        )
        team_effect = _shrunk_mean_residual(
            F.sum("user_residual"), F.sum("user_tasks")
        ).alias("team_effect")
        return cls(
            intercept, trait_effects, users.groupBy("team").agg(team_effect), users
        )

    def _with_effects(self, tasks: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        known = lookup_join(tasks, self.teams, ["team"], "left")
        known = lookup_join(
            known,
            self.users,
            _OWNER_COLUMNS,
            "left",
            HotKeySampler(tasks, _OWNER_COLUMNS),
        )
        team = coalesce_zero("team_effect")
        n_tasks = F.col("user_tasks")
        user = _shrunk_mean_residual(F.col("user_residual") - n_tasks * team, n_tasks)
        return known, self.trait_effects | {"team": team, "user_name": user}

    def predict(self, tasks: DataFrame) -> DataFrame:
        """Add ``predicted_hours``, the typical run time: half of such tasks run longer."""
        known, effects = self._with_effects(tasks)
        return known.select(
            *tasks.columns,
            F.exp(self.intercept + sum(effects.values())).alias("predicted_hours")
        )

    def log_spread(self, history: DataFrame) -> float:
        """The standard deviation of log run times around their predictions."""
        miss = F.log(F.col("actual_hours") / F.col("predicted_hours"))
        return self.predict(history).agg(coalesce_zero(F.stddev_pop(miss))).first()[0]

    def importances(self, history: DataFrame) -> DataFrame:
        """Per input, how far it moves the log predictions across ``history``, and its share of all inputs."""
        known, effects = self._with_effects(history)
        spreads = known.agg(
            *[
                coalesce_zero(F.stddev_pop(effect)).alias(name)
                for name, effect in effects.items()
            ]
        )
        by_input = spreads.withColumn("all", sum(map(F.col, effects))).unpivot(
            "all", None, "feature", "effect_spread"
        )
        return by_input.withColumn(
            "importance", coalesce_zero(F.try_divide("effect_spread", "all"))
        ).drop("all")


def _fit_feature_effects(history: DataFrame) -> tuple[float, dict[str, Column]]:
    """The regression's intercept, and each trait's effect as an expression on a task."""
    slots = {
        name: F.pmod(F.hash(F.lit(name), value), F.lit(FEATURE_HASH_BUCKETS))
        for name, value in _categorical_features().items()
    }
    n_tasks = history.count()
    if n_tasks == 0:
        return 0.0, dict.fromkeys(slots, F.lit(0.0))
    # Tasks with the same traits make one weighted example, so the regression's input grows slowly.
    alike = history.groupBy(*[slot.alias(name) for name, slot in slots.items()])
    examples = alike.agg(
        F.avg(F.log("actual_hours")).alias("label"), F.count("*").alias("n_tasks")
    )
    encoder = CountVectorizerModel.from_vocabulary(
        [str(slot) for slot in range(FEATURE_HASH_BUCKETS)], "slots", "features"
    )
    ridge = LinearRegression(
        weightCol="n_tasks", regParam=SHRINKAGE_TASKS / n_tasks, standardization=False
    )
    # A trace of L1 selects the solver that copes with unused slots.
    ridge.setElasticNetParam(0.01)
    model = ridge.fit(
        encoder.transform(
            examples.withColumn("slots", F.array(*slots).cast("array<string>"))
        )
    )
    weights = F.lit(model.coefficients.toArray())
    return model.intercept, {name: weights[slot] for name, slot in slots.items()}


def compare_with_median(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """The ``log_error`` of the predictions, beside that of giving every task the median of ``history``."""
    median = (
        exact_quantiles(history, [], "actual_hours", {"median": 0.5})
        .select("median")
        .scalar()
    )
    errors = predictions.withColumn("median_hours", median).agg(
        F.count("actual_hours").alias("n_scored"),
        log_error(F.col("predicted_hours")).alias("learned"),
        log_error(F.col("median_hours")).alias("median"),
    )
    return errors.unpivot("n_scored", None, "model_name", "log_error")
