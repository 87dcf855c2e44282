"""Manually maintained cost assumptions. A missing value raises an error instead of defaulting to zero."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetledger.errors import AssumptionError

CONFIDENCE_LEVELS = ("low", "medium", "high")
DEFAULT_BUDGET_SETTING = "daily_budget_krw"
TEAM_BUDGET_PREFIX = "daily_budget_krw:"
OWNERSHIP_ASSUMPTIONS = (
    "electricity_price_krw_per_kwh",
    "pue",
    "idle_power_ratio",
    "years",
    "maintenance_rate_annual",
    "gpus_per_engineer",
    "engineer_cost_annual_krw",
    "rack_space_krw_per_month",
    "network_capex_ratio",
)
_FORMULA_SETTINGS = (
    "usd_krw",
    "residual_value_ratio",
    DEFAULT_BUDGET_SETTING,
    *OWNERSHIP_ASSUMPTIONS,
)


@dataclass(frozen=True)
class Assumptions:
    """The ``cost_settings`` table, with the rows used in formulas indexed by setting name."""

    table: DataFrame
    settings: dict[str, Row]

    @classmethod
    def read(cls, settings: DataFrame) -> "Assumptions":
        """Collect only the formula settings to the driver. The rest, such as team budgets, are unbounded in number."""
        formula_settings = settings.filter(
            F.col("setting_name").isin(*_FORMULA_SETTINGS)
        )
        return cls(
            settings, {row.setting_name: row for row in formula_settings.collect()}
        )

    def __getitem__(self, name: str) -> float:
        if name not in self.settings or self.settings[name].amount is None:
            raise AssumptionError(f"cost_settings has no amount for {name!r}")
        return self.settings[name].amount

    def uncertain(self) -> DataFrame:
        """Return each ``setting_name`` that is flagged for sensitivity analysis or has low confidence."""
        return self.table.filter(
            F.col("sensitivity") | (F.col("confidence") == "low")
        ).select("setting_name")

    def require_documented(self, names: Iterable[str]) -> None:
        """Raise ``AssumptionError`` if any named assumption is missing, or lacks a source or valid confidence level."""
        errors = []
        for name in names:
            row = self.settings.get(name)
            if row is None or row.amount is None:
                errors.append(f"{name} is missing")
            elif not (row.source_note or "").strip():
                errors.append(f"{name} has no source")
            elif row.confidence not in CONFIDENCE_LEVELS:
                errors.append(f"{name} has no confidence level")
        if errors:
            raise AssumptionError("; ".join(errors))


def team_budgets(settings: DataFrame) -> DataFrame:
    """Return ``team`` and ``budget_krw`` for each team that has its own daily budget."""
    name = F.col("setting_name")
    team = F.substr(name, F.lit(len(TEAM_BUDGET_PREFIX) + 1)).alias("team")
    return settings.filter(name.startswith(TEAM_BUDGET_PREFIX)).select(
        team, F.col("amount").alias("budget_krw")
    )
