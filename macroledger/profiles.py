"""Profiles define the measures and table schema for each type of indicator."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroledger.functions.dates import (
    CALENDAR_PARTS,
    calendar_parts,
    days_between,
    weekdays_between,
    whole_months_between,
)
from macroledger.operators.measures import (
    Measure,
    flag_month_end,
    pct_change,
    rolling_mean,
    rolling_sum,
)


@dataclass(frozen=True)
class Profile:
    """A transform specification. It is declarative so that all profiles can be applied in one pass over the data.

    `periods_between` counts the observations expected strictly between two dates. If it is None,
    gap detection is skipped for the profile's series.
    """

    value_column: str
    measures: Mapping[str, Measure] = field(default_factory=dict)
    calendar: tuple[str, ...] = ("anio", "mes")
    periods_between: Callable[[Column, Column], Column] | None = None

    @property
    def history_rows(self) -> int:
        """The number of lookback rows needed to compute all measures for a new row."""
        return max((measure.before for measure in self.measures.values()), default=0)

    @property
    def schema(self) -> str:
        """The DDL schema string for `columns`."""
        return ", ".join(
            [
                "fecha date",
                *(f"{name} {CALENDAR_PARTS[name][0]}" for name in self.calendar),
                f"{self.value_column} double",
                *(f"{name} {measure.dtype}" for name, measure in self.measures.items()),
            ]
        )

    def columns(self) -> list[Column | str]:
        """Return the profile's output columns, to be selected from enriched rows."""
        value = F.col("valor").alias(self.value_column)
        return ["fecha", *calendar_parts(self.calendar), value, *self.measures]


_DAILY_CHANGE = pct_change(rows=1, places=4)
_WITH_MONTH_NAME = ("anio", "mes", "mes_nombre")

MONTHLY_RATE = Profile(
    value_column="variacion_mensual",
    measures={"variacion_anual": rolling_sum(rows=12, places=2)},
    calendar=_WITH_MONTH_NAME,
    periods_between=whole_months_between,
)
DAILY_UNIT = Profile(
    value_column="valor_uf",
    measures={"variacion_diaria_pct": _DAILY_CHANGE, "es_fin_de_mes": flag_month_end()},
    periods_between=days_between,
)
DAILY_PRICE = Profile(
    value_column="valor_dolar",
    measures={
        "variacion_diaria_pct": _DAILY_CHANGE,
        "promedio_30d": rolling_mean(rows=30, places=2),
    },
    periods_between=weekdays_between,
)
MONTHLY_INDEX = Profile(
    value_column="indice_imacec",
    measures={"variacion_anual_pct": pct_change(rows=12, places=2)},
    calendar=_WITH_MONTH_NAME,
    periods_between=whole_months_between,
)

BUILT_IN_PROFILES = MappingProxyType(
    {
        "monthly_rate": MONTHLY_RATE,
        "daily_unit": DAILY_UNIT,
        "daily_price": DAILY_PRICE,
        "monthly_index": MONTHLY_INDEX,
    }
)

# Multi-indicator DataFrames always include all of these measures, null where a profile does not define one.
STANDARD_MEASURES = MappingProxyType(
    {
        name: measure
        for profile in BUILT_IN_PROFILES.values()
        for name, measure in profile.measures.items()
    }
)


def get_custom_profiles(profiles: Mapping[str, Profile]) -> dict[str, Profile]:
    """Return the profiles with user-defined measures, which, unlike the built-in ones, may raise."""
    built_in = BUILT_IN_PROFILES.values()
    return {
        name: profile
        for name, profile in profiles.items()
        if profile.measures and profile not in built_in
    }
