"""Indicator names, key columns and date settings shared by all jobs."""

import os
from datetime import UTC, date, datetime, time

# Indicators referenced by name in reports and analyses.
IPC = "ipc_variacion_mensual"
IPC_INDEX = "ipc_indice"
UF = "uf_diario"
DOLAR = "dolar_observado"
IMACEC = "imacec_mensual"
UNEMPLOYMENT = "desempleo_trimestral"
DAILY_INDICATORS = (UF, DOLAR)

# A series is one indicator for one economy, a point is one date in a series, and a download is one fetch of a series.
SERIES_KEYS = ("entity", "indicador")
POINT_KEYS = (*SERIES_KEYS, "fecha")
DOWNLOAD_KEYS = (*SERIES_KEYS, "descargado_en")

# Break ties on duplicate dates by value, so results are deterministic regardless of input order.
ROW_ORDER = ("fecha", "valor")

HISTORY_START = date(2015, 1, 1)
INITIAL_LOAD_START = date(2020, 1, 1)

# Set this environment variable to an ISO date to override the current date and reproduce a past run.
TODAY_ENV_VAR = "MACROLEDGER_TODAY"

RUN_DAY_OF_MONTH = 5
REQUEST_TIMEOUT_SECONDS = 30


def now() -> datetime:
    """Return the current UTC time, or 23:59:59 UTC on the override date if one is set."""
    date_override = os.environ.get(TODAY_ENV_VAR)
    return (
        datetime.combine(date.fromisoformat(date_override), time(23, 59, 59), UTC)
        if date_override
        else datetime.now(UTC)
    )


def today() -> date:
    """Return the date of `now()`, the default end of every job's date range."""
    return now().date()
