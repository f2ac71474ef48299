"""Stateful streaming operators and the map-side deduplication that precedes them.

Spark shuffles every row of a key to the task that holds its state. Each operator here therefore first
deduplicates rows within their input partition, so hot keys are reduced before the shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from macroledger.functions.dates import calendar_parts, month_from_number
from macroledger.operators.latest import drop_invalid
from macroledger.settings import POINT_KEYS, SERIES_KEYS

# Binary layout of a packed point: date in epoch days, download time in epoch microseconds, and value.
POINT_TYPE = np.dtype([("day", "<i4"), ("downloaded", "<i8"), ("valor", "<f8")])

# Approximate number of rows a task deduplicates at a time.
ROWS_IN_MEMORY = 200_000

# A packed decade and its state each take up to 73 kB. By default, Spark sends Python 10,000 of each per Arrow batch.
PACKED_ROW_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}


def _last_n_per_key_mask(*sorted_keys: np.ndarray, count: int = 1) -> np.ndarray:
    """Return a boolean mask selecting the last `count` rows of each key."""
    mask = np.ones(len(sorted_keys[0]), dtype=bool)
    mask[:-count] = np.any([key[count:] != key[:-count] for key in sorted_keys], axis=0)
    return mask


def _select_valid_points(observations: DataFrame) -> DataFrame:
    return drop_invalid(observations).select(*POINT_KEYS, "valor", "descargado_en")


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine Arrow batches into tables of about `ROWS_IN_MEMORY` rows, regardless of the input batch size."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= ROWS_IN_MEMORY:
            chunk = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            n_rows = 0
            yield chunk
    if n_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _deduplicate_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield each chunk's latest row per (series, date), sorted by that key, along with each row's series id."""
    for rows in _iter_chunks(batches):
        entity, indicator = (
            rows[name].chunk(0).dictionary_encode().indices.to_numpy()
            for name in SERIES_KEYS
        )
        series_ids = entity.astype(np.int64) << 32 | indicator
        days = rows["fecha"].cast(pa.int32()).to_numpy()
        order = np.lexsort(
            (rows["valor"], rows["descargado_en"].cast(pa.int64()), days, series_ids)
        )
        order = order[_last_n_per_key_mask(series_ids[order], days[order])]
        yield rows.take(order), series_ids[order]


def deduplicate_within_partitions(
    observations: DataFrame, last_dates: int | None = None
) -> DataFrame:
    """Drop invalid rows and rows superseded by a newer download in the same chunk of a partition.

    If `last_dates` is set, keep only that many of the latest dates per series in each chunk.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, series_ids in _deduplicate_chunks(batches):
            yield from (
                rows.filter(_last_n_per_key_mask(series_ids, count=last_dates))
                if last_dates
                else rows
            ).to_batches()

    points = _select_valid_points(observations)
    return points.mapInArrow(deduplicate, points.schema)


def _pack_decades(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each chunk and pack its points into one binary value per series and decade for the shuffle."""
    for rows, series_ids in _deduplicate_chunks(batches):
        fields = [
            rows["fecha"].cast(pa.int32()),
            rows["descargado_en"].cast(pa.int64()),
            rows["valor"],
        ]
        points = np.rec.fromarrays(fields, dtype=POINT_TYPE)
        decades = _month_numbers(points["day"]) // 120
        group_ends = np.flatnonzero(_last_n_per_key_mask(series_ids, decades))
        packed = pa.array(
            [part.tobytes() for part in np.split(points, group_ends[:-1] + 1)]
        )
        keys = (
            rows.select(list(SERIES_KEYS))
            .take(group_ends)
            .append_column("decade", pa.array(decades[group_ends]))
        )
        yield from keys.append_column("points", packed).to_batches()


def _month_numbers(days: np.ndarray) -> np.ndarray:
    return days.astype("datetime64[D]").astype("datetime64[M]").astype(np.int32)


def _update_months(
    key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    points = np.frombuffer(state.get[0] if state.exists else b"", POINT_TYPE)
    affected_months = []
    for frame in frames:
        new_points = np.frombuffer(b"".join(frame["points"]), POINT_TYPE)
        affected_months = np.union1d(affected_months, _month_numbers(new_points["day"]))
        points = np.concatenate([points, new_points])
        points = points[
            np.lexsort((points["valor"], points["downloaded"], points["day"]))
        ]
        points = points[_last_n_per_key_mask(points["day"])]
    state.update((points.tobytes(),))

    months, offsets, day_counts = np.unique(
        _month_numbers(points["day"]), return_index=True, return_counts=True
    )
    values = points["valor"]
    is_affected = np.isin(months, affected_months)
    statistics = {
        "month": months,
        "n_days": day_counts,
        "promedio": np.add.reduceat(values, offsets) / day_counts,
        "minimo": np.minimum.reduceat(values, offsets),
        "maximo": np.maximum.reduceat(values, offsets),
    }
    yield pd.DataFrame(
        dict(zip(SERIES_KEYS, key))
        | {name: column[is_affected] for name, column in statistics.items()}
    )


def month_statistics(observations: DataFrame) -> DataFrame:
    """Compute the count, mean, min and max of the current values for each series and month affected by a batch.

    A revision may replace a min or max, so the state stores the individual values, one entry per series and decade.
    Run the stream with `PACKED_ROW_SETTINGS` to limit how many entries Python holds in memory at a time.
    """
    packed = _select_valid_points(observations).mapInArrow(
        _pack_decades, "entity string, indicador string, decade int, points binary"
    )
    updates = packed.groupBy(*SERIES_KEYS, "decade").applyInPandasWithState(
        _update_months,
        "entity string, indicador string, month int, n_days bigint, promedio double, minimo double, maximo double",
        "points binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    calendar_columns = calendar_parts(day=month_from_number(F.col("month")))
    return updates.select(
        *SERIES_KEYS, *calendar_columns, "n_days", "promedio", "minimo", "maximo"
    )
