"""Test the transform stage against hand-computed results on small series and against pandas on generated series."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroledger.catalog import DASHBOARD_CATALOG
from macroledger.plans.etl.transform import TransformStage, enrich_indicator
from macroledger.profiles import (
    BUILT_IN_PROFILES,
    DAILY_PRICE,
    DAILY_UNIT,
    MONTHLY_INDEX,
    MONTHLY_RATE,
)
from tests.support import (
    arrow_table,
    day,
    make_date_range,
    download,
    months,
    collect_sorted_rows,
)


def enriched(spark, profile, points, *columns):
    observations_df = spark.createDataFrame(
        arrow_table("observations", download("A", "x", "2030-01-01", points))
    )
    result_df = enrich_indicator(observations_df, "x", profile)
    return [
        row[2:] if len(columns) > 1 else row[2]
        for row in collect_sorted_rows(
            result_df, "fecha", profile.value_column, *columns
        )
    ]


def test_rolling_annual_sum_requires_twelve_rows(spark):
    points = [(month, 0.5) for month in months(2023, 13)]
    assert enriched(spark, MONTHLY_RATE, points, "variacion_anual") == [None] * 11 + [
        6,
        6,
    ]


def test_extreme_value_is_summed_without_affecting_later_window_frames(spark):
    points = zip(months(2022, 14), [1e300] + [1.0] * 13)
    assert enriched(spark, MONTHLY_RATE, points, "variacion_anual")[-3:] == [
        1e300,
        12,
        12,
    ]
    points = zip(make_date_range("2024-01-01", 32), [3e22, -3e22] + [3.0] * 30)
    assert enriched(spark, DAILY_PRICE, points, "promedio_30d")[-3:] == [
        2.8,
        pytest.approx(-1e21),
        3,
    ]


def test_annual_change_uses_row_based_lag_across_missing_months(spark):
    points = [(month, 100.0 + i) for i, month in enumerate(months(2023, 14)) if i != 5]
    assert enriched(spark, MONTHLY_INDEX, points, "variacion_anual_pct") == [
        None
    ] * 12 + [13]


def test_last_row_of_each_month_is_flagged_including_partial_months(spark):
    dates = map(
        day, ["2024-01-30", "2024-01-31", "2024-01-31", "2024-02-05", "2025-02-01"]
    )
    points = zip(dates, [100, 101, 0, 102, 103])
    assert enriched(
        spark, DAILY_UNIT, points, "variacion_diaria_pct", "es_fin_de_mes"
    ) == [
        (None, False),
        (-100, False),
        (None, True),
        (0.9901, True),
        (0.9804, True),
    ]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 10**7), min_size=31, max_size=70), st.randoms())
def test_daily_measures_match_pandas_in_any_input_order(spark, numerators, rng):
    values = pd.Series(numerators) / 8
    points = list(zip(make_date_range("2024-01-01", len(values)), values))
    rng.shuffle(points)
    actual = np.array(
        enriched(spark, DAILY_PRICE, points, "variacion_diaria_pct", "promedio_30d"),
        dtype=float,
    )
    pct_changes = (values / values.shift() - 1) * 100
    rolling_means = values.rolling(30).sum() / 30
    np.testing.assert_array_equal(
        actual, np.column_stack([np.round(pct_changes, 4), np.round(rolling_means, 2)])
    )


def test_profiles_report_required_history_rows():
    history_rows = {
        name: profile.history_rows for name, profile in BUILT_IN_PROFILES.items()
    }
    assert history_rows == {
        "monthly_rate": 11,
        "daily_unit": 1,
        "daily_price": 29,
        "monthly_index": 12,
    }


@pytest.fixture
def stage(spark):
    valid_point = (day("2024-03-05"), 1.0)
    downloaded_at = "2024-03-05 00:00"
    rows = [
        *download(
            "same day",
            "uf_diario",
            downloaded_at,
            [valid_point, (day("2024-03-04"), None)],
        ),
        *download(
            "future",
            "uf_diario",
            downloaded_at,
            [valid_point, (day("2024-03-06"), None)],
        ),
        *download(
            "undated", "dolar_observado", downloaded_at, [valid_point, (None, 1.0)]
        ),
        *download("unknown", "UF_diario", downloaded_at, [valid_point]),
    ]
    return TransformStage(
        spark.createDataFrame(arrow_table("observations", rows)),
        DASHBOARD_CATALOG.profiles,
    )


def test_invalid_date_rejects_only_its_own_download(stage):
    assert collect_sorted_rows(stage.rows(), "entity", "valor") == [("same day", 1.0)]
    assert collect_sorted_rows(stage.left_out(), "entity", "status") == [
        ("future", "rejected"),
        ("undated", "rejected"),
        ("unknown", "no_transform"),
    ]


def test_each_indicator_is_written_with_its_own_schema(spark, stage, folder):
    stage.deliver(folder)
    results = {
        name: spark.read.parquet(f"{folder.path}/indicador={name}")
        for name in stage.profiles
    }
    assert {name: df.columns[5:] for name, df in results.items()} == {
        "ipc_variacion_mensual": ["mes_nombre", "variacion_mensual", "variacion_anual"],
        "uf_diario": ["valor_uf", "variacion_diaria_pct", "es_fin_de_mes"],
        "dolar_observado": ["valor_dolar", "variacion_diaria_pct", "promedio_30d"],
        "imacec_mensual": ["mes_nombre", "indice_imacec", "variacion_anual_pct"],
    }
    assert results["uf_diario"].count() == 1
