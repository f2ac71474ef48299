"""Exchange-rate risk and pass-through to inflation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.functions.dates import calendar_parts
from macroledger.functions.numbers import percent_change
from macroledger.operators.latest import (
    date_window,
    month_window,
    current_values,
    monthly_panel,
    lag_months,
    with_month_number,
)
from macroledger.operators.smoothing import exponential_mean
from macroledger.operators.windows import so_far
from macroledger.settings import DOLAR, IPC
from macroledger.sources.inputs import read_observations

VOLATILITY_DECAY = 0.94
MIN_MONTHS = 12

# Two regressors count as collinear when one minus their squared correlation is within floating-point error.
_COLLINEARITY_TOLERANCE = 1e-13


def _with_daily_change(rates_df: DataFrame) -> DataFrame:
    change = percent_change(F.col("valor"), F.lag("valor").over(date_window("entity")))
    return rates_df.where(F.col("valor") > 0).withColumn("change_pct", change)


def compute_yearly_risk(rates_df: DataFrame) -> DataFrame:
    """Compute daily volatility and maximum drawdown per year. Expects one rate per entity and date."""
    running_max = F.max("valor").over(so_far(date_window("entity", "anio")))
    return (
        _with_daily_change(rates_df)
        .select("*", *calendar_parts(["anio"]))
        .withColumn("drawdown", (1 - F.col("valor") / running_max) * 100)
        .groupBy("entity", "anio")
        .agg(
            F.count("change_pct").alias("n_changes"),
            F.stddev_samp("change_pct").alias("volatility_pct"),
            F.max("drawdown").alias("max_drawdown_pct"),
        )
    )


def compute_ewma_volatility(
    rates_df: DataFrame, decay: float = VOLATILITY_DECAY
) -> DataFrame:
    """Compute the square root of the EWMA of squared daily changes. Expects one rate per entity and date."""
    change = F.col("change_pct")
    changes_df = (
        _with_daily_change(rates_df)
        .where(change.isNotNull())
        .select("entity", "fecha", change)
    )
    variance_df = exponential_mean(
        changes_df, ["entity"], change * change, decay, "variance"
    )
    return variance_df.select(
        "entity", "fecha", change, F.sqrt("variance").alias("volatility_pct")
    )


def align_inflation_with_fx_changes(observations_df: DataFrame) -> DataFrame:
    """Return inflation (`ipc`) and the month-over-month percent FX change (`move`) per entity and month."""
    rate = F.when(F.col("dolar") > 0, F.col("dolar"))
    panel_df = with_month_number(
        monthly_panel(observations_df, {"ipc": IPC, "dolar": DOLAR})
    )
    return panel_df.withColumn(
        "move", percent_change(rate, lag_months(rate, 1, month_window("entity")))
    )


def _varies(column: str) -> Column:
    return F.min(column) != F.max(column)


def compute_lagged_correlations(
    observations_df: DataFrame, max_lag: int = 6
) -> DataFrame:
    """Compute each entity's correlation between inflation and FX changes lagged by 0 to `max_lag` months."""
    lagged_fx_changes = F.array(
        *(lag_months("move", lag, month_window("entity")) for lag in range(max_lag + 1))
    )
    correlation = F.try_divide(
        F.covar_pop("ipc", "move"), F.stddev_pop("ipc") * F.stddev_pop("move")
    )
    return (
        align_inflation_with_fx_changes(observations_df)
        .withColumn("moves", lagged_fx_changes)
        .select("entity", "ipc", F.posexplode("moves").alias("lag_months", "move"))
        .dropna(subset=["ipc", "move"])
        .groupBy("entity", "lag_months")
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(_varies("ipc") & _varies("move"), correlation).alias("correlation"),
        )
        .where(F.col("n_pairs") >= MIN_MONTHS)
    )


def pass_through(observations_df: DataFrame) -> DataFrame:
    """Fit a per-entity OLS regression of inflation on the previous month's FX change and inflation.

    With two regressors the normal equations have a closed-form solution, so one aggregation fits all entities.
    """
    window = month_window("entity")
    samples_df = align_inflation_with_fx_changes(observations_df).select(
        "entity",
        F.col("ipc").alias("y"),
        lag_months("move", 1, window).alias("x1"),
        lag_months("ipc", 1, window).alias("x2"),
    )
    var1 = F.var_pop("x1")
    var2 = F.var_pop("x2")
    cov12 = F.covar_pop("x1", "x2")
    cov1y = F.covar_pop("x1", "y")
    cov2y = F.covar_pop("x2", "y")
    determinant = var1 * var2 - cov12 * cov12
    divisor = F.when(
        _varies("x1")
        & _varies("x2")
        & (determinant > _COLLINEARITY_TOLERANCE * var1 * var2),
        determinant,
    )
    slope1 = (cov1y * var2 - cov2y * cov12) / divisor
    slope2 = (cov2y * var1 - cov1y * cov12) / divisor
    return (
        samples_df.dropna()
        .groupBy("entity")
        .agg(
            F.count("*").alias("n_months"),
            (F.avg("y") - slope1 * F.avg("x1") - slope2 * F.avg("x2")).alias(
                "intercept"
            ),
            slope1.alias("pass_through"),
            slope2.alias("persistence"),
        )
        .where(F.col("n_months") >= MIN_MONTHS)
    )


def dolar_yearly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility and maximum drawdown of each exchange rate per year."""
    return compute_yearly_risk(
        current_values(read_observations(spark, data_dir, DOLAR))
    )


def dolar_smoothed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily exponentially weighted volatility of each exchange rate over its full history."""
    return compute_ewma_volatility(
        current_values(read_observations(spark, data_dir, DOLAR))
    )


def dolar_inflation_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each entity's inflation with FX changes lagged by zero to six months."""
    return compute_lagged_correlations(read_observations(spark, data_dir))


def exchange_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entity's exchange-rate pass-through to the following month's inflation."""
    return pass_through(read_observations(spark, data_dir))
