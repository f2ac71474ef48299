"""Parse the source's JSON responses into a status and the observations under ``Series.Obs``.

Parsing is row-wise, so it works on both batch and streaming DataFrames.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroledger.functions.parsing import (
    parse_nested_json_array,
    parse_dates,
    parse_values,
    prevent_filter_pushdown,
    quote_numbers,
)
from macroledger.session import repartition_small_input

ELEMENT_SCHEMA = "struct<indexDateString: string, value: string>"
OBSERVATION_COLUMNS = (
    "request_id",
    "pos",
    "entity",
    "fecha",
    "valor",
    "serie_id",
    "descargado_en",
)

FIRST_ERROR_STATUS = 400
STATUSES = ("ok", "no_data", "bad_body", "http_error")
FAILED_STATUSES = ("bad_body", "http_error")


def classify_responses(
    payloads_df: DataFrame, element_schema: str = ELEMENT_SCHEMA
) -> DataFrame:
    """Replace `http_status` and `body` with the response's `status`, parsed `elements` and element count `n_obs`.

    The status is 'http_error', 'bad_body' (no complete JSON object with an array or a null at
    ``Series.Obs``), 'no_data' (that array is empty or null) or 'ok'.
    """
    body, elements = F.col("body"), F.col("elements")
    is_http_success = F.coalesce(
        F.col("http_status") < FIRST_ERROR_STATUS, F.lit(False)
    )
    parsed_elements = parse_nested_json_array(body, "Series", "Obs", element_schema)
    status = (
        F.when(~is_http_success, "http_error")
        .when(elements.isNull(), "bad_body")
        .when(F.array_size(elements) == 0, "no_data")
        .otherwise("ok")
    )
    return (
        payloads_df.withColumn(
            "elements",
            prevent_filter_pushdown(F.when(is_http_success, parsed_elements)),
        )
        .withColumns({"status": status, "n_obs": F.array_size(elements).cast("bigint")})
        .drop("http_status", "body")
    )


def classify_without_elements(payloads_df: DataFrame) -> DataFrame:
    """Classify responses like `classify_responses`, counting the elements without parsing their fields."""
    return classify_responses(payloads_df, element_schema="struct<>").drop("elements")


def get_response_statuses(payloads_df: DataFrame) -> DataFrame:
    """Return one row per response with its status. Deduplication runs after parsing, when the rows are small."""
    return classify_without_elements(repartition_small_input(payloads_df)).distinct()


def _parse_point(element: Column, pos: Column) -> Column:
    parsed_date = parse_dates(element["indexDateString"])
    parsed_value = parse_values(element["value"])
    return F.struct(
        pos.alias("pos"), parsed_date.alias("fecha"), parsed_value.alias("valor")
    )


def is_valid_in_range(
    point: Column, date_start: date | None = None, date_end: date | None = None
) -> Column:
    """Return whether a point has a non-null date and value and falls within the inclusive date range."""
    condition = point["fecha"].isNotNull() & point["valor"].isNotNull()
    if date_start:
        condition &= point["fecha"] >= date_start
    if date_end:
        condition &= point["fecha"] <= date_end
    return condition


def with_points(
    responses_df: DataFrame,
    date_start: date | None = None,
    date_end: date | None = None,
) -> DataFrame:
    """Replace `elements` with an array of valid, in-range `points`, so response-level checks need no shuffle."""
    points = F.filter(
        F.transform("elements", _parse_point),
        lambda point: is_valid_in_range(point, date_start, date_end),
    )
    return responses_df.withColumn("points", prevent_filter_pushdown(points)).drop(
        "elements"
    )


def parse_responses(
    payloads_df: DataFrame, date_start: date | None = None, date_end: date | None = None
) -> DataFrame:
    """Parse each response's status and valid, in-range `points`, deduplicating afterwards to avoid shuffling bodies.

    In a stream, duplicates can arrive arbitrarily late, so there is no watermark and state retains every request ID.
    """
    return with_points(
        classify_responses(payloads_df), date_start, date_end
    ).dropDuplicates(["request_id"])


def explode_observations(responses_df: DataFrame) -> DataFrame:
    """Explode `points` into one row per observation, keeping the response's provenance columns."""
    return responses_df.select("*", F.inline("points")).select(*OBSERVATION_COLUMNS)


def find_invalid_elements(payloads_df: DataFrame) -> DataFrame:
    """Return one row per element with an invalid date or value, with the rejection reason and the raw text."""
    is_bad_date = F.col("point.fecha").isNull()
    is_bad_value = F.col("point.valor").isNull()
    reason = (
        F.when(is_bad_date & is_bad_value, "bad_both")
        .when(is_bad_date, "bad_date")
        .otherwise("bad_value")
    )
    return (
        classify_responses(
            payloads_df.withColumn(
                "body", quote_numbers(F.col("body"), "indexDateString", "value")
            )
        )
        .select("*", F.posexplode("elements").alias("position", "element"))
        .withColumn(
            "point",
            prevent_filter_pushdown(_parse_point(F.col("element"), F.col("position"))),
        )
        .where(is_bad_date | is_bad_value)
        .select(
            "request_id",
            "point.pos",
            "entity",
            "serie_id",
            reason.alias("reason"),
            F.when(is_bad_date, F.col("element.indexDateString")).alias("date_text"),
            F.when(is_bad_value, F.col("element.value")).alias("value_text"),
        )
        .distinct()
    )
