"""Test that anomaly scoring shuffles a series' history once and joins only dates with values to score."""

import re

from macroledger.plans.audits.anomalies import value_anomaly_scores
from macroledger.settings import UF
from tests.support import (
    at,
    configured,
    make_date_range,
    deliver,
    download,
    collect_sorted_rows,
)

HISTORY = [
    (fecha, 100.0 + i) for i, fecha in enumerate(make_date_range("2022-01-01", 500))
]


def test_unchanged_history_is_shuffled_once(spark, tmp_path, capsys):
    revised_point = (HISTORY[-1][0], 1.0)
    rows = download("A", UF, "2024-01-01", HISTORY) + download(
        "A", UF, "2024-02-01", [HISTORY[-2], revised_point]
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        scores_df = value_anomaly_scores(spark, deliver(tmp_path, observations=rows))
        assert [(row.fecha, row.valor) for row in scores_df.collect()] == [
            revised_point
        ]
    scores_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", capsys.readouterr().out
    )
    assert len(HISTORY) <= sum(map(float, shuffle_row_counts)) < len(HISTORY) + 20


def test_reverted_revision_is_scored(spark, tmp_path):
    fecha, valor = HISTORY[250]
    rows = download("A", UF, "2024-01-01", HISTORY) + download(
        "A", UF, "2024-02-01", [(fecha, 1.0)]
    )
    rows += download("A", UF, "2024-03-01", HISTORY[249:252])
    scores_df = value_anomaly_scores(
        spark, deliver(tmp_path, observations=rows), since=at("2024-02-01")
    )
    assert collect_sorted_rows(scores_df, "fecha", "valor", "known", "verdict") == [
        (fecha, 1.0, valor, "error")
    ]
