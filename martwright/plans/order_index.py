"""Index from customer, product and seller IDs to the orders that reference them.

Used to find the orders affected by a change without scanning the enriched table. The index is
append-only: a stale entry only causes an unnecessary rebuild of its order.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.models.enriched import ORDER_ENRICHED
from martwright.operators.frames import union_by_name
from martwright.operators.keyed import KeySet
from martwright.plans.mart_totals import ENRICHED_VERSION_KEY
from martwright.storage.scratch import ScratchDir
from martwright.storage.split import choose_bucketing
from martwright.storage.warehouse import Warehouse

ORDER_INDEX = "order_index"
ENTITY_KEYS = ("customer_id", "product_id", "seller_id")


def bring_in_step(warehouse: Warehouse) -> None:
    """Rebuild the index from the full enriched table, unless it is already up to date."""
    enriched = warehouse.intermediate(ORDER_ENRICHED)
    index = warehouse.intermediate(ORDER_INDEX)
    version = enriched.version()
    if index.note(ENRICHED_VERSION_KEY) == version.number:
        index.bucket("id")
    else:
        entries_df = _build_index_entries(
            enriched.in_small_tasks().read(version.number)
        )
        metadata = {ENRICHED_VERSION_KEY: version.number}
        index.replace(
            entries_df,
            split=choose_bucketing(warehouse.spark, "id", version.size, None),
            notes=metadata,
        )


def extend(warehouse: Warehouse, old_rows: DataFrame, new_rows: DataFrame) -> None:
    """Index the enriched table's latest write, which replaced `old_rows` with `new_rows`."""
    metadata = {
        ENRICHED_VERSION_KEY: warehouse.intermediate(ORDER_ENRICHED).version().number
    }
    lines_df = union_by_name([old_rows.withColumn("is_old", F.lit(True)), new_rows])
    key_counts_df = lines_df.groupBy("order_id", *ENTITY_KEYS).agg(
        F.count("is_old").alias("known")
    )
    new_entries_df = _build_index_entries(key_counts_df.filter("known = 0"))
    warehouse.intermediate(ORDER_INDEX).append(
        new_entries_df, gather=False, notes=metadata
    )


def lookup_order_ids(
    warehouse: Warehouse, changes: Mapping[str, DataFrame], scratch: ScratchDir
) -> DataFrame:
    """Return the `order_id`s affected by `changes`, which is keyed by a subset of `ENTITY_KEYS`."""
    ids_df = union_by_name(
        df.unpivot([], entity_key, "entity", "id") for entity_key, df in changes.items()
    )
    keys = KeySet(ids_df, ["entity", "id"], scratch)
    return warehouse.intermediate(ORDER_INDEX).read(keys=keys).select("order_id")


def _build_index_entries(enriched_df: DataFrame) -> DataFrame:
    """Return one index entry per order line and entity.

    Duplicates are kept: they compress well, and deduplicating would require a shuffle.
    """
    entries_df = enriched_df.unpivot("order_id", list(ENTITY_KEYS), "entity", "id")
    return entries_df.filter("id IS NOT NULL")
