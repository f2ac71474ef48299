"""Tests that Python memory usage in streaming jobs stays bounded regardless of input size."""

import pyarrow as pa

from macroledger.settings import UF
from macroledger.streaming import live_tables, stateful
from tests.support import (
    arrow_table,
    assert_matches_reference_sql,
    make_date_range,
    deliver,
    download,
)


def test_large_partition_is_deduplicated_in_bounded_chunks():
    points = [(fecha, 1.0) for fecha in make_date_range("1990-01-01", 10_000)]
    (base_batch,) = arrow_table(
        "observations", download("A", UF, "2024-01-01", points)
    ).to_batches()
    batches = (
        base_batch.set_column(0, "entity", pa.repeat(f"entity {i}", 10_000))
        for i in range(65)
    )
    chunk_sizes = [chunk.num_rows for chunk, _ in stateful._deduplicate_chunks(batches)]
    assert sum(chunk_sizes) == 650_000
    assert max(chunk_sizes) <= 200_000


def test_monthly_stream_limits_arrow_batch_size(spark, tmp_path, folder, monkeypatch):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.num_rows > 500:
                raise ValueError(f"a batch of {batch.num_rows} rows")
            yield batch

    def compute_stats_with_size_check(df):
        return stateful.month_statistics(df.mapInArrow(check_batch_sizes, df.schema))

    monkeypatch.setattr(live_tables, "month_statistics", compute_stats_with_size_check)
    points = [
        (fecha, float(fecha.day)) for fecha in make_date_range("2017-01-01", 2_000)
    ]
    data_dir = deliver(
        tmp_path / "data", observations=download("A", UF, "2024-01-01", points)
    )
    assert_matches_reference_sql(
        live_tables.stream_monthly_stats(spark, data_dir, folder.path),
        "stream_monthly_stats",
        data_dir,
    )
