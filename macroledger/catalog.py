"""Indicator catalog: the source series, enrichment profile and target table of each indicator."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.profiles import BUILT_IN_PROFILES, Profile
from macroledger.settings import DOLAR, IMACEC, IPC, UF
from macroledger.sources.inputs import read_input

# The catalog is configuration embedded in query plans as literals, so its size is validated on read.
MAX_INDICATORS = 10_000


@dataclass(frozen=True)
class Indicator:
    """A catalog entry. It is loaded only if it has both a profile and a target table."""

    name: str
    serie_id: str | None = None
    profile_name: str | None = None
    table_name: str | None = None


@dataclass(frozen=True)
class Catalog:
    """The configured indicators and the profiles they can reference."""

    indicators: tuple[Indicator, ...]
    known_profiles: Mapping[str, Profile]

    @classmethod
    def of(cls, *indicators: Indicator) -> "Catalog":
        """Create a catalog with the built-in profiles."""
        return cls(indicators, BUILT_IN_PROFILES)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Catalog":
        """Read the catalog from a data directory."""
        rows = read_input(spark, data_dir, "series_catalog").take(MAX_INDICATORS + 1)
        if len(rows) > MAX_INDICATORS:
            raise ValueError(f"a catalog may list at most {MAX_INDICATORS} indicators")
        return cls.of(
            *sorted(
                (Indicator(*row) for row in rows), key=lambda indicator: indicator.name
            )
        )

    def with_profile(
        self, indicator: str, profile_name: str, profile: Profile
    ) -> "Catalog":
        """Return a copy of the catalog with a custom profile assigned to `indicator`."""
        if indicator not in (entry.name for entry in self.indicators):
            raise KeyError(f"the catalog does not list {indicator!r}")
        if self.known_profiles.get(profile_name, profile) is not profile:
            raise ValueError(f"another profile is already named {profile_name!r}")
        entries = (
            replace(e, profile_name=profile_name) if e.name == indicator else e
            for e in self.indicators
        )
        return Catalog(tuple(entries), {**self.known_profiles, profile_name: profile})

    @property
    def codes(self) -> dict[str, list[str]]:
        """Indicator names keyed by source series code."""
        codes: dict[str, list[str]] = {}
        for entry in self.indicators:
            if entry.serie_id is not None:
                codes.setdefault(entry.serie_id, []).append(entry.name)
        return codes

    @property
    def profiles(self) -> dict[str, Profile]:
        """Profiles keyed by indicator name, for indicators that reference a known profile."""
        known = self.known_profiles
        return {
            e.name: known[e.profile_name]
            for e in self.indicators
            if e.profile_name in known
        }

    @property
    def tables(self) -> dict[str, str]:
        """Target tables keyed by indicator name, for indicators that have one."""
        return {
            e.name: e.table_name for e in self.indicators if e.table_name is not None
        }

    @property
    def loadable(self) -> dict[str, Profile]:
        """Profiles keyed by indicator name, for indicators with a known profile and a target table."""
        tables = self.tables
        return {
            name: profile for name, profile in self.profiles.items() if name in tables
        }

    @property
    def unroutable(self) -> list[str]:
        """Names of indicators with a known profile but no target table."""
        return sorted(self.profiles.keys() - self.tables.keys())

    @property
    def complete(self) -> list[str]:
        """Names of indicators that specify both a profile (known or not) and a target table."""
        return [
            e.name
            for e in self.indicators
            if None not in (e.profile_name, e.table_name)
        ]

    def code_of_indicator(self) -> Column:
        """Look up the source series code for a row's `indicador`; null if it is not in the catalog."""
        return lookup_literal({entry.name: entry.serie_id for entry in self.indicators})

    def indicators_of_code(self) -> Column:
        """Look up the indicators for a row's `serie_id` by exact match; null if it is not in the catalog."""
        return lookup_literal(self.codes, "serie_id", "array<string>")

    def listed(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `serie_id` is in the catalog."""
        return df.where(F.col("serie_id").isin(*self.codes))

    def label(self, df: DataFrame) -> DataFrame:
        """Add `indicador` by `serie_id`, emitting one row per matching indicator and dropping unmatched rows."""
        return df.withColumn("indicador", F.explode(self.indicators_of_code()))

    def skip_reason(self) -> Column:
        """Return the reason a row's indicator is skipped, or null if it is loadable."""
        name = F.col("indicador")
        return (
            F.when(
                ~name.isin(*(entry.name for entry in self.indicators)), "not_in_catalog"
            )
            .when(~name.isin(*self.profiles), "no_transform")
            .when(~name.isin(*self.tables), "no_table")
        )


# The dashboard's four tables, for operations that do not read a source and so need no series codes.
DASHBOARD_CATALOG = Catalog.of(
    Indicator(IPC, profile_name="monthly_rate", table_name="ipc_mensual"),
    Indicator(UF, profile_name="daily_unit", table_name="uf_diario"),
    Indicator(DOLAR, profile_name="daily_price", table_name="dolar_diario"),
    Indicator(IMACEC, profile_name="monthly_index", table_name="imacec_mensual"),
)


def lookup_literal(
    mapping: Mapping[str, object], key_col: str = "indicador", dtype: str = "string"
) -> Column:
    """Look up `key_col` in a small map literal, returning null for missing keys."""
    lookup_map = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(lookup_map.cast(f"map<string,{dtype}>"), F.col(key_col))
