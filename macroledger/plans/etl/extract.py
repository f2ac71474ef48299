"""Extract stage: fetch responses for requests and parse them into typed observations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macroledger.catalog import Catalog
from macroledger.session import repartition_small_input
from macroledger.settings import HISTORY_START, today
from macroledger.sources.fetching import (
    LANDED_SCHEMA,
    fetch_to_landing,
    make_replay_source,
)
from macroledger.sources.files import keeps_files, materialize, resolve_work_folder
from macroledger.sources.inputs import read_input
from macroledger.sources.responses import (
    explode_observations,
    find_invalid_elements,
    parse_responses,
    get_response_statuses,
)
from macroledger.sources.tables import Table


def extract_observations(
    payloads: DataFrame, date_start: date | None = None, date_end: date | None = None
) -> DataFrame:
    """Extract the valid observations from each distinct response within an inclusive date range."""
    return explode_observations(
        parse_responses(
            repartition_small_input(payloads, "request_id"), date_start, date_end
        )
    )


@keeps_files
def fetch_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per request to the landing table, with its response body or failure reason.

    Recorded payloads are replayed instead of calling the remote service.
    """
    source = make_replay_source(read_input(spark, data_dir, "payloads"))
    landing_table = Table(
        resolve_work_folder(spark, output_dir) / "landed", LANDED_SCHEMA
    )
    return fetch_to_landing(
        read_input(spark, data_dir, "fetch_requests"), source, landing_table
    ).drop("descargado_en")


def payload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every response as failed, malformed, empty or usable, and count its elements."""
    return get_response_statuses(read_input(spark, data_dir, "payloads"))


def extract_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all responses into typed observations, dropping failed responses and invalid elements."""
    return extract_observations(read_input(spark, data_dir, "payloads"))


def rejected_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response elements dropped during extraction, with the invalid text and rejection reason."""
    return find_invalid_elements(
        repartition_small_input(read_input(spark, data_dir, "payloads"), "request_id")
    )


@keeps_files
def extract_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_start: date = HISTORY_START,
    date_end: date | None = None,
) -> DataFrame:
    """Extract every catalog series over a date range (until today by default) and label it with its indicator.

    The `responses` table in the job's folder records the `status` of each response, including failed ones.
    """
    payloads = repartition_small_input(
        read_input(spark, data_dir, "payloads"), "request_id"
    )
    parsed_df = parse_responses(payloads, date_start, date_end or today())
    responses = materialize(
        parsed_df, resolve_work_folder(spark, output_dir) / "responses"
    )
    return Catalog.read(spark, data_dir).label(explode_observations(responses))
