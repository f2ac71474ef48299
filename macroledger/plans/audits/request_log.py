"""Request log audits: consecutive failures, fetched date ranges and source latency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroledger.functions.dates import utc_day
from macroledger.operators.windows import Windows, apply_over_groups, so_far
from macroledger.settings import REQUEST_TIMEOUT_SECONDS
from macroledger.sources.fetching import with_default_range
from macroledger.sources.files import materialize
from macroledger.sources.inputs import read_input
from macroledger.sources.responses import FAILED_STATUSES, get_response_statuses

REQUEST_SERIES_KEYS = ("entity", "serie_id")
REQUEST_ORDER = ("requested_at", "request_id")
LATENCY_THRESHOLDS_SECONDS = (1, 5, REQUEST_TIMEOUT_SECONDS)


def _get_successful_requests(payloads: DataFrame) -> DataFrame:
    """Return the IDs of requests with a well-formed response, including slow or empty responses."""
    return (
        get_response_statuses(payloads)
        .where(~F.col("status").isin(*FAILED_STATUSES))
        .select("request_id")
    )


def find_failure_streaks(
    requests: DataFrame, payloads: DataFrame, min_length: int = 2
) -> DataFrame:
    """Find streaks of at least `min_length` consecutive failed requests per series, flagging those still `ongoing`."""
    successes = materialize(_get_successful_requests(payloads)).withColumn(
        "success", F.lit(1)
    )

    def aggregate_streaks(df: DataFrame, windows: Windows) -> DataFrame:
        outcomes = df.join(successes, "request_id", "left").fillna({"success": 0})
        # The count of prior successes identifies a streak: its failures and the success that ends it all share it.
        with_counts = windows.running_total(outcomes, "successes", F.col("success"))
        failed = F.col("success") == 0
        first_request = F.min(F.struct(*REQUEST_ORDER))
        return with_counts.groupBy(
            *REQUEST_SERIES_KEYS,
            (F.col("successes") - F.col("success")).alias("streak"),
        ).agg(
            first_request["request_id"].alias("first_request_id"),
            first_request["requested_at"].alias("first_at"),
            F.max(F.when(failed, F.col("requested_at"))).alias("last_at"),
            F.count_if(failed).alias("n_failed"),
            F.bool_and(failed).alias("ongoing"),
        )

    streaks = apply_over_groups(
        requests.select(*REQUEST_SERIES_KEYS, *REQUEST_ORDER),
        REQUEST_SERIES_KEYS,
        REQUEST_ORDER,
        aggregate_streaks,
    )
    return streaks.where(F.col("n_failed") >= min_length).select(
        "first_request_id",
        *REQUEST_SERIES_KEYS,
        "first_at",
        "last_at",
        "n_failed",
        "ongoing",
    )


def merge_covered_ranges(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Merge the overlapping or adjacent date ranges of each series' successful requests."""
    # The merge needs only one row per start date, which bounds each window partition by the number of calendar days.
    date_ranges = (
        with_default_range(requests)
        .where(F.col("date_start") <= F.col("date_end"))
        .join(_get_successful_requests(payloads), "request_id", "left_semi")
        .groupBy(*REQUEST_SERIES_KEYS, "date_start")
        .agg(F.max("date_end").alias("date_end"), F.count("*").alias("n_requests"))
    )
    series_window = Window.partitionBy(*REQUEST_SERIES_KEYS).orderBy("date_start")
    after_gap = (
        F.datediff(
            "date_start", F.max("date_end").over(so_far(series_window, until=-1))
        )
        > 1
    )
    return (
        date_ranges.withColumn("after_gap", after_gap)
        .withColumn("stretch", F.count_if("after_gap").over(so_far(series_window)))
        .groupBy(*REQUEST_SERIES_KEYS, "stretch")
        .agg(
            F.min("date_start").alias("covered_from"),
            F.max("date_end").alias("covered_to"),
            F.sum("n_requests").alias("n_requests"),
        )
        .drop("stretch")
    )


def summarize_response_times(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Compute response counts within each threshold, and mean and max latency, per series code and UTC request day.

    Unlike percentiles, counts against fixed thresholds are exact and additive across days.
    """
    responses = payloads.select("request_id", "descargado_en").distinct()
    latency = (F.unix_micros("descargado_en") - F.unix_micros("requested_at")) / 1e6
    return (
        requests.join(responses, "request_id", "left")
        .groupBy("serie_id", utc_day("requested_at").alias("request_day"))
        .agg(
            F.count("*").alias("n_requests"),
            F.count("descargado_en").alias("n_answered"),
            *(
                F.count_if(latency <= limit).alias(f"n_within_{limit}s")
                for limit in LATENCY_THRESHOLDS_SECONDS
            ),
            F.avg(latency).alias("mean_seconds"),
            F.max(latency).alias("max_seconds"),
        )
    )


def fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily source latency, for detecting slowdowns and tuning the timeout."""
    return summarize_response_times(
        read_input(spark, data_dir, "fetch_requests"),
        read_input(spark, data_dir, "payloads"),
    )


def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series with consecutive download failures, which can go unnoticed because failed series are skipped."""
    return find_failure_streaks(
        read_input(spark, data_dir, "fetch_requests"),
        read_input(spark, data_dir, "payloads"),
    )


def fetched_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date ranges fetched for each series, for planning backfills."""
    return merge_covered_ranges(
        read_input(spark, data_dir, "fetch_requests"),
        read_input(spark, data_dir, "payloads"),
    )
