"""Maintain marts incrementally, without re-aggregating their full history.

Changes arrive as whole orders, so every measure, even the distinct order count, can be updated by
subtracting the old rows of those orders and adding the new ones. To support this, each mart stores
the sums and counts behind its averages in hidden columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.models.enriched import ORDER_ENRICHED
from martwright.models.layouts import publish, with_layout_columns
from martwright.models.marts import Mart
from martwright.models.measures import TOTAL_ORDERS, Aggregate, Measure, to_agg_columns
from martwright.operators.frames import union_by_name
from martwright.operators.keyed import KeySet
from martwright.storage.scratch import ScratchDir
from martwright.storage.table import DELETED_COLUMN
from martwright.storage.warehouse import Warehouse

# Commit metadata key for the enriched table version that a mart's totals reflect.
ENRICHED_VERSION_KEY = "enriched_version"

_LINE_COUNT = Measure("__lines", Aggregate.COUNT, "*")


def bring_in_step(warehouse: Warehouse, mart: Mart) -> None:
    """Fully recompute a mart unless it already reflects the enriched table's current version."""
    enriched = warehouse.intermediate(ORDER_ENRICHED)
    table = warehouse.mart(mart.name)
    version = enriched.version().number
    if table.note(ENRICHED_VERSION_KEY) != version:
        mart_df = _finalize_measures(
            mart, _aggregate_totals(mart, enriched.in_small_tasks().read(version))
        )
        publish(table, mart_df, table.version().layout, {ENRICHED_VERSION_KEY: version})


def correct(
    warehouse: Warehouse, mart: Mart, old_rows: DataFrame, new_rows: DataFrame
) -> None:
    """Update a mart for the last enriched table write, in which `new_rows` replaced `old_rows`."""
    table = warehouse.mart(mart.name)
    measure_names = [m.name for m in _get_additive_measures(mart)]
    lines_df = union_by_name([old_rows, new_rows.withColumn("is_new", F.lit(True))])
    delta_df = _aggregate_totals(mart, lines_df, "is_new").selectExpr(
        *mart.keys, *(f"if(is_new, {n}, -{n}) AS {n}" for n in measure_names)
    )
    sum_exprs = [F.sum(name).alias(name) for name in measure_names]
    metadata = {
        ENRICHED_VERSION_KEY: warehouse.intermediate(ORDER_ENRICHED).version().number
    }
    with ScratchDir(warehouse.spark) as scratch:
        existing_df = table.read(
            hidden=True, keys=KeySet(mart.lines(lines_df), mart.keys, scratch)
        )
        totals_df = (
            union_by_name([existing_df.select(*mart.keys, *measure_names), delta_df])
            .groupBy(*mart.keys)
            .agg(*sum_exprs)
        )
        updates_df = _finalize_measures(mart, totals_df).withColumn(
            DELETED_COLUMN, F.col(_LINE_COUNT.name) == 0
        )
        table.upsert(
            with_layout_columns(updates_df, table.version().layout),
            mart.keys,
            notes=metadata,
        )


def _get_additive_measures(mart: Mart) -> list[Measure]:
    """Return the exact counts and sums from which all of the mart's measures are derived."""
    additive_measures = [_LINE_COUNT]
    for measure in mart.measures:
        if measure.aggregate is Aggregate.MEAN:
            # Use decimals so that subtracting a value exactly cancels its earlier addition.
            decimal_expr = f"CAST({measure.of} AS decimal(34, 14))"
            additive_measures.append(
                Measure(f"__{measure.name}_sum", Aggregate.SUM, decimal_expr)
            )
        else:
            additive_measures.append(measure)
        if measure.aggregate is not Aggregate.COUNT:
            additive_measures.append(
                Measure(f"__{measure.name}_count", Aggregate.COUNT, measure.of)
            )
    return additive_measures


def _aggregate_totals(
    mart: Mart, enriched_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate the additive measures per key. `enriched_df` should be read directly from files.

    Distinct orders are counted in a separate scan. Counting them in the same aggregation as the
    sums would shuffle every partial sum once per order.
    """
    keys = [*mart.keys, *extra_keys]
    measures = _get_additive_measures(mart)
    grouped = mart.lines(enriched_df).groupBy(*keys)
    sums_df = grouped.agg(*to_agg_columns(*(m for m in measures if m != TOTAL_ORDERS)))
    if TOTAL_ORDERS not in measures:
        return sums_df
    combined_df = union_by_name([sums_df, grouped.agg(TOTAL_ORDERS.column())])
    return combined_df.groupBy(*keys).agg(
        *(F.max(m.name).alias(m.name) for m in measures)
    )


def _finalize_measures(mart: Mart, totals_df: DataFrame) -> DataFrame:
    """Return the mart's columns, derived from its totals, followed by the hidden totals."""
    expr_templates = {
        Aggregate.COUNT: "{0}",
        Aggregate.SUM: "if(__{0}_count > 0, {0}, NULL) AS {0}",
        Aggregate.MEAN: "try_divide(double(__{0}_sum), __{0}_count) AS {0}",
    }
    measure_exprs = [
        expr_templates[measure.aggregate].format(measure.name)
        for measure in mart.measures
    ]
    hidden_columns = [
        m.name for m in _get_additive_measures(mart) if m not in mart.measures
    ]
    return totals_df.selectExpr(*mart.keys, *measure_exprs, *hidden_columns)
