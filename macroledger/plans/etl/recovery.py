"""Recovery test: inject a failure between two table loads, restart the run, and report row counts at each step."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.plans.etl.load import TableHook, open_seeded_warehouse
from macroledger.plans.etl.runs import RunResult, run_pipeline
from macroledger.sources.files import keeps_files
from macroledger.sources.inputs import read_input
from macroledger.sources.warehouse import Loads, Warehouse, load_position


class InjectedFailure(Exception):
    """Raised deliberately to interrupt a run during a recovery test."""


def fail_once_at(table_name: str) -> TableHook:
    """Return a hook that fails only the first run to reach the given table's position in the load order."""
    has_failed = False

    def hook(name: str) -> None:
        nonlocal has_failed
        if not has_failed and load_position(name) >= load_position(table_name):
            has_failed = True
            raise InjectedFailure(f"planned stop before loading {name}")

    return hook


def count_rows_by_state(warehouse: Warehouse, states: dict[str, Loads]) -> DataFrame:
    """Return the row count at each state of an append-only warehouse, and the latest date, per table and entity.

    Every load is read once, and counts towards the state in which it first appears and all later ones.
    """
    step_dfs, previous_state = [], {}
    for step, state in enumerate(states.values()):
        new_loads = {
            name: loads[len(previous_state.get(name, ())) :]
            for name, loads in state.items()
        }
        step_dfs.append(
            warehouse.read(new_loads).select(
                "table_name", "entity", "fecha", F.lit(step).alias("step")
            )
        )
        previous_state = state
    cumulative_counts = [
        F.count_if(F.col("step") <= step).alias(name)
        for step, name in enumerate(states)
    ]
    combined_df = reduce(DataFrame.unionByName, step_dfs)
    return combined_df.groupBy("table_name", "entity").agg(
        *cumulative_counts, F.max("fecha").alias("last_date")
    )


@keeps_files
def resume_failed_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_end: date | None = None,
    stop_at: str = "dolar_diario",
) -> DataFrame:
    """Fail a run before it loads the `stop_at` table, restart it, and count each table's rows at every step."""
    warehouse = open_seeded_warehouse(spark, data_dir, output_dir)
    payloads = read_input(spark, data_dir, "payloads")
    failure_hook = fail_once_at(stop_at)

    def attempt_run() -> RunResult:
        return run_pipeline(
            payloads, warehouse, date_end=date_end, before_table=failure_hook
        )

    states = {"rows_before": warehouse.loads()}
    first_result = attempt_run()
    if not isinstance(first_result.failure, InjectedFailure):
        first_result.or_raise()
    states["rows_after_stop"] = warehouse.loads()
    attempt_run().or_raise()
    states["rows_after_restart"] = warehouse.loads()
    return count_rows_by_state(warehouse, states)
