"""Dashboard views. Each is defined once in Spark SQL and either evaluated directly or published.

Definitions reference their inputs through placeholders in braces: `stored`, `as_of` or another view's name.
"""

from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame

from macroledger.sources.warehouse import Warehouse

# In dependency order: each view is listed after the views it reads.
VIEWS = (
    "vw_valores",
    "vw_resumen_mensual",
    "vw_ultimos_13_meses",
    "vw_uf_anual",
    "vw_ipc_acumulado_anual",
    "vw_dolar_mensual",
    "vw_uf_mensual",
    "vw_kpis_actuales",
)

_UTC_TODAY = "date_from_unix_date(int(unix_seconds(current_timestamp()) DIV 86400))"


def _render_view_sql(view: str, as_of: date | None) -> str:
    template = (
        files(__package__).joinpath("views", f"{view}.sql").read_text(encoding="utf-8")
    )
    return template.replace(
        "{as_of}", f"DATE '{as_of.isoformat()}'" if as_of else _UTC_TODAY
    )


def report(view: str, stored: DataFrame, as_of: date | None = None) -> DataFrame:
    """Evaluate a view over a DataFrame with `entity`, `indicador`, `fecha` and `valor`. `as_of` defaults to today."""
    query = _render_view_sql(view, as_of)
    dependencies = {
        name: report(name, stored, as_of) for name in VIEWS if f"{{{name}}}" in query
    }
    return stored.sparkSession.sql(query, stored=stored, **dependencies)


def publish(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Create or replace all views in the warehouse's database. They are not materialized and reflect later loads.

    If `as_of` is omitted, the 13-month view uses the current date at query time.
    """
    if not warehouse.database:
        raise ValueError("views need a warehouse with a database")
    warehouse.create()
    qualified_names = {view: f"{warehouse.database}.{view}" for view in VIEWS}
    for view, qualified_name in qualified_names.items():
        query = _render_view_sql(view, as_of).format(
            stored=f"({warehouse.values_sql()})", **qualified_names
        )
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS\n{query}")
