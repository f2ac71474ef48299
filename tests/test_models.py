"""Test model fits, estimates and forecasts against brute-force results or held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from macroledger.expected import build_query
from macroledger.operators.smoothing import exponential_mean
from macroledger.plans.analytics.activity import imacec_trend
from macroledger.plans.analytics.currency import exchange_pass_through
from macroledger.plans.analytics.forecasts import imacec_forecast, inflation_forecast
from macroledger.plans.analytics.peers import cluster_economies
from macroledger.plans.audits.anomalies import value_anomaly_scores
from macroledger.plans.audits.volumes import (
    approx_change_quantiles,
    approx_refetch_overlap,
)
from macroledger.settings import DOLAR, IMACEC, IPC
from tests.support import (
    at,
    make_date_range,
    deliver,
    download,
    make_monthly_downloads,
    pivot_monthly_values,
    months,
    query_duckdb,
    collect_sorted_rows,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("decay", [0.94, 0.1])
def test_exponential_mean_matches_pandas_across_long_run_of_zeros(spark, decay):
    values = np.random.default_rng(1).exponential(size=13_000)
    values[1870:2000] = 0
    df = spark.createDataFrame(
        pd.DataFrame(
            {
                "key": "a",
                "fecha": make_date_range("1980-01-01", len(values)),
                "x": values,
            }
        )
    )
    smoothed = collect_sorted_rows(
        exponential_mean(df, ["key"], F.col("x"), decay, "mean"), "fecha", "mean"
    )
    expected = pd.Series(values).ewm(alpha=1 - decay, adjust=False).mean()
    np.testing.assert_allclose([mean for _, mean in smoothed], expected, rtol=1e-11)


def test_trend_minimizes_hodrick_prescott_objective(spark, data_dir):
    imacec = pivot_monthly_values(data_dir, IMACEC)
    imacec = imacec.where(imacec > 0).dropna(thresh=12)
    result = imacec_trend(spark, data_dir).toPandas().sort_values("fecha")
    assert set(result.entity) == set(imacec.index)
    for entity, group in result.groupby("entity"):
        values = imacec.loc[entity]
        values = values.loc[values.first_valid_index() : values.last_valid_index()]
        identity = np.eye(len(values))
        design_matrix = np.vstack(
            [identity[values.notna()], 360 * np.diff(identity, 2, axis=0)]
        )
        expected_trend = np.linalg.lstsq(
            design_matrix, np.append(values.dropna(), np.zeros(len(values) - 2))
        )[0]
        assert list(group.fecha) == list(values.index)
        np.testing.assert_array_equal(group.indice_imacec, values)
        np.testing.assert_allclose(group.trend, expected_trend, rtol=1e-9)


def test_trend_preserves_linear_series_across_multi_century_gap(spark, tmp_path):
    dates = months(1800, 2700)
    points = [(dates[i], 100 + i / 4) for i in [0, *range(2680, 2700)]]
    result = imacec_trend(
        spark,
        deliver(tmp_path, observations=download("A", IMACEC, "2025-01-01", points)),
    )
    np.testing.assert_allclose(
        result.toPandas().sort_values("fecha").trend,
        100 + np.arange(2700) / 4,
        rtol=1e-9,
    )


def test_pass_through_matches_least_squares_fit(spark, data_dir):
    ipc = pivot_monthly_values(data_dir, IPC)
    dolar = pivot_monthly_values(data_dir, DOLAR)
    dolar = dolar.where(dolar > 0).reindex(ipc.index)
    fx_changes = (dolar / dolar.shift(axis=1) - 1) * 100
    expected = {}
    for entity, rates in ipc.iterrows():
        samples = pd.DataFrame(
            {
                "one": 1.0,
                "move": fx_changes.loc[entity].shift(),
                "last": rates.shift(),
                "y": rates,
            }
        )
        samples = samples.dropna()
        if len(samples) >= 12:
            fit, _, rank, _ = np.linalg.lstsq(samples.iloc[:, :3], samples.y)
            coefficients = [
                pytest.approx(x, rel=1e-9, abs=1e-9) if rank == 3 else None for x in fit
            ]
            expected[entity] = [len(samples), *coefficients]
    assert expected
    assert {
        entity: rest
        for entity, *rest in collect_sorted_rows(exchange_pass_through(spark, data_dir))
    } == expected


def test_pass_through_is_null_for_rank_deficient_fit(spark, tmp_path):
    rates = np.arange(24) % 5 / 10
    rows = [
        *make_monthly_downloads(
            IPC, {"pegged": rates, "collinear": rates, "flat": [0.3] * 24}
        ),
        *make_monthly_downloads(
            DOLAR,
            {
                "pegged": [7.0] * 24,
                "collinear": np.cumprod(1 + rates / 50),
                "flat": rates + 1,
            },
        ),
    ]
    result = exchange_pass_through(spark, deliver(tmp_path, observations=rows))
    assert collect_sorted_rows(result.drop("entity")) == [(22, None, None, None)] * 3


def assert_converged_clusters(result):
    points = result[["mean_rate", "sd_rate"]]
    points = points / points.std(ddof=0).replace(0, 1)
    centroids = points.groupby(result.cluster_id).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), result.cluster_id]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.6 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_k_means_clustering_converges(spark, data_dir):
    rates = pivot_monthly_values(data_dir, IPC).dropna(thresh=24)
    result = cluster_economies(spark, data_dir).toPandas().sort_values("entity")
    assert list(result.entity) == list(rates.index)
    np.testing.assert_allclose(
        result[["mean_rate", "sd_rate"]], rates.agg(["mean", "std"], axis=1)
    )
    assert_converged_clusters(result)


def test_four_distinct_points_form_four_clusters_despite_duplicates(spark, tmp_path):
    levels = {
        **{f"copy{i}": 0.0 for i in range(40)},
        "near": 0.001,
        "far": 1.0,
        "remote": 1000.0,
    }
    rows = make_monthly_downloads(
        IPC, {entity: [level] * 24 for entity, level in levels.items()}
    )
    assert_converged_clusters(
        cluster_economies(spark, deliver(tmp_path, observations=rows)).toPandas()
    )


def test_clustering_handles_extreme_rates(spark, tmp_path):
    rows = make_monthly_downloads(
        IPC, {"absurd": [1e308, -1e308] * 12, "calm": [0.1] * 24}
    )
    (outlier_cluster,), (stable_cluster,) = collect_sorted_rows(
        cluster_economies(spark, deliver(tmp_path, observations=rows)), "cluster_id"
    )
    assert outlier_cluster != stable_cluster


def test_inflation_forecast_covers_months_with_full_year_of_history(spark, data_dir):
    rates = pivot_monthly_values(data_dir, IPC).T
    is_eligible = (rates.rolling(13).count() == 13).loc[months(2024, 12)].stack()
    expected = [
        (e, m, rates.at[m, e], rates.shift().at[m, e])
        for m, e in is_eligible.index[is_eligible]
    ]
    result = collect_sorted_rows(inflation_forecast(spark, data_dir))
    assert [row[:4] for row in result] == sorted(expected)
    assert np.isfinite([row[4] for row in result]).all()


def test_activity_forecast_covers_entities_with_three_full_years_of_history(
    spark, data_dir
):
    imacec = pivot_monthly_values(data_dir, IMACEC)
    imacec = imacec.where(imacec > 0).dropna(subset=months(2021, 36)).astype(object)
    imacec = imacec.where(imacec.notna(), None)
    expected = [
        (e, m, series[m], series[date(2023, 12, 1)])
        for e, series in imacec.iterrows()
        for m in months(2024, 12)
    ]
    result = collect_sorted_rows(imacec_forecast(spark, data_dir))
    assert [row[:4] for row in result] == expected
    assert all(0 < row[4] < np.inf for row in result)


def test_forecasts_outperform_naive_baseline_on_holdout_year(spark, medium_dir):
    rates = inflation_forecast(spark, medium_dir).toPandas()
    assert len(rates) >= 250
    assert (rates.predicted - rates.actual).abs().mean() <= 0.85 * (
        rates.naive - rates.actual
    ).abs().mean()
    imacec = imacec_forecast(spark, medium_dir).toPandas().dropna()
    assert len(imacec) >= 200
    assert (imacec.predicted / imacec.actual - 1).abs().mean() <= 0.6 * (
        imacec.naive / imacec.actual - 1
    ).abs().mean()


def test_activity_forecast_is_robust_to_decimal_shift_errors(spark, tmp_path):
    values = 100 + 10 * np.sin(np.arange(48) * np.pi / 6)
    values[[14, 35]] *= [0.1, 100]
    data_dir = deliver(
        tmp_path, observations=make_monthly_downloads(IMACEC, {"A": values})
    )
    result = imacec_forecast(spark, data_dir).toPandas()
    np.testing.assert_allclose(result.predicted, result.actual)


@pytest.mark.parametrize(
    ("forecast", "altered_from"),
    [(inflation_forecast, "2024-06-01"), (imacec_forecast, "2024-01-01")],
)
def test_forecasts_do_not_leak_future_data(
    spark, small_dir, tmp_path, forecast, altered_from
):
    altered_sql = f"SELECT * REPLACE (IF(fecha >= '{altered_from}', valor * 3, valor) AS valor) FROM observations"
    original_predictions, altered_predictions = (
        collect_sorted_rows(
            forecast(spark, input_dir).where("fecha <= '2024-06-01'"),
            "entity",
            "fecha",
            "predicted",
        )
        for input_dir in (
            small_dir,
            deliver(tmp_path, observations=query_duckdb(small_dir, altered_sql)),
        )
    )
    assert original_predictions == altered_predictions != []


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    changes_sql = f"""
        SELECT indicador, year(fecha), list(change ORDER BY change) FROM (
            SELECT *, (valor / nullif(lag(valor) OVER w, 0) - 1) * 100 AS change
            FROM ({build_query("current_values")}) WINDOW w AS (PARTITION BY entity, indicador ORDER BY fecha)
        ) WHERE indicador IN ('uf_diario', 'dolar_observado') AND change IS NOT NULL GROUP BY ALL"""
    pairs = zip(
        collect_sorted_rows(approx_change_quantiles(spark, data_dir)),
        collect_sorted_rows(query_duckdb(data_dir, changes_sql)),
        strict=True,
    )
    for estimated, (*key, sorted_changes) in pairs:
        assert estimated[:3] == (*key, len(sorted_changes))
        for quantile, value in zip((0.01, 0.5, 0.99), estimated[3:]):
            ranks = np.flatnonzero(np.array(sorted_changes) == value) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_changes)).min()
                <= 0.001 * len(sorted_changes) + 1
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts_sql = """
        SELECT DISTINCT indicador, date_trunc('month', descargado_en)::DATE AS downloaded, count(*) OVER this AS n,
            count(DISTINCT (entity, fecha)) OVER this AS points, count(DISTINCT (entity, fecha)) OVER so_far AS total
        FROM observations WHERE fecha IS NOT NULL
        WINDOW this AS (PARTITION BY indicador, downloaded), so_far AS (PARTITION BY indicador ORDER BY downloaded)"""
    estimates = collect_sorted_rows(approx_refetch_overlap(spark, data_dir))
    for estimated, exact in zip(
        estimates,
        collect_sorted_rows(query_duckdb(data_dir, exact_counts_sql)),
        strict=True,
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_anomaly_scores_distinguish_injected_errors_from_shocks(spark, tmp_path):
    # Synthetic random walks with deliberately corrupted values.
    rng = np.random.default_rng(5)
    dates = make_date_range("2023-09-23", 300)
    rows = []
    expected_verdicts = {}
    for entity, volatility in {"pegged": 0, "calm": 0.002, "wild": 0.01}.items():
        values = 800 * np.exp(np.cumsum(rng.normal(scale=volatility, size=300)))
        values[200:] *= 1.5
        values[[120, 150, 230, 260, 299]] *= [10, 0.01, 0, 1.4, 1.4]
        rows += download(entity, DOLAR, "2024-01-01", zip(dates, values[:100]))
        rows += download(entity, DOLAR, "2024-08-01", zip(dates, values))
        verdicts = dict.fromkeys([120, 150, 230, 260], "error") | {
            200: "shock",
            201: "shock",
            299: "unconfirmed",
        }
        expected_verdicts |= {
            (entity, dates[i]): verdict for i, verdict in verdicts.items()
        }
    rates = rng.normal(0.2, 0.3, size=48).round(1)
    rates[30] = 12
    rows += download("rates", IPC, "2023-01-01", zip(months(2021, 24), rates))
    rows += make_monthly_downloads(IPC, {"rates": rates, "lonely": [1.0]})
    rows += download("calm", DOLAR, "2024-08-01", [(None, 1.0)])
    expected_verdicts |= {
        ("rates", months(2021, 48)[30]): "error",
        ("lonely", months(2021, 1)[0]): "no_history",
    }

    result = value_anomaly_scores(spark, deliver(tmp_path, observations=rows))
    scores = collect_sorted_rows(result, "entity", "fecha", "verdict", "error_score")
    assert len(scores) == 3 * 200 + 24 + 1
    assert {
        (entity, fecha): verdict
        for entity, fecha, verdict, _ in scores
        if verdict != "normal"
    } == expected_verdicts
    scores_with_history = [
        (verdict, score) for *_, verdict, score in scores if verdict != "no_history"
    ]
    assert all(
        0 <= score <= 1 and (score >= 0.5) == (verdict == "error")
        for verdict, score in scores_with_history
    )


def test_detects_error_in_latest_value_without_later_observations(spark, tmp_path):
    # Synthetic series, most with a deliberately corrupted last value.
    rng, rows = np.random.default_rng(6), []
    prices = 900 * np.exp(np.cumsum(rng.normal(scale=0.005, size=60)))
    rates = rng.normal(0.3, 0.2, size=60).round(1)
    latest_values = {
        "shock": prices[-1] * 1.15,
        "inflated": prices[-1] * 5000,
        "flipped": -prices[-1],
        "rate": 30.0,
    }
    for entity, value in latest_values.items():
        indicator, history = (IPC, rates) if entity == "rate" else (DOLAR, prices)
        rows += download(
            entity, indicator, "2024-02-01", zip(months(2019, 60), history)
        )
        rows += download(
            entity, indicator, "2024-03-01", zip(months(2019, 61), [*history, value])
        )
    scores = dict(
        collect_sorted_rows(
            value_anomaly_scores(spark, deliver(tmp_path, observations=rows)),
            "entity",
            "error_score",
        )
    )
    assert scores["shock"] < 0.01
    assert min(scores["inflated"], scores["flipped"], scores["rate"]) > 0.95


def test_fully_corrupted_download_does_not_shift_baseline(spark, tmp_path):
    dates = make_date_range("2024-01-01", 40)
    rows = download("A", DOLAR, "2024-03-01", [(fecha, 80.0) for fecha in dates[:10]])
    rows += download("A", DOLAR, "2024-03-02", [(fecha, 8000.0) for fecha in dates])
    scores_df = value_anomaly_scores(spark, deliver(tmp_path, observations=rows))
    assert collect_sorted_rows(scores_df, "expected", "verdict") == [(80, "error")] * 40


def test_error_in_single_download_is_scored_against_correct_value(spark, tmp_path):
    dates = make_date_range("2024-01-01", 30)
    correct_points = [(fecha, 80.0) for fecha in dates]
    rows = download("A", DOLAR, "2024-02-01", correct_points) + download(
        "A", DOLAR, "2024-02-03", correct_points
    )
    rows += download("A", DOLAR, "2024-02-02", [(dates[-1], 800.0)])
    scores_df = value_anomaly_scores(
        spark, deliver(tmp_path, observations=rows), since=at("2024-02-02")
    )
    assert collect_sorted_rows(scores_df, "valor", "expected", "verdict") == [
        (800, 80, "error")
    ]
