"""Place fulfilment centres near demand using k-means weighted by merchandise value."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from martwright.learning.centres import Centroid, nearest_centroid
from martwright.models.enriched import enrich_orders
from martwright.models.geolocation import build_location_extension
from martwright.models.measures import MERCHANDISE_VALUE
from martwright.models.staging import Staging
from martwright.operators.frames import create_literal_df
from martwright.storage.scratch import ScratchDir

SITE_SCHEMA = "site int, lat double, lng double, prefixes bigint, gross_merchandise_value decimal(38, 9)"


def demand_points(staging: Staging, locations: DataFrame) -> DataFrame:
    """Return (prefix, lat, lng, weight) per geocoded customer zip prefix with positive GMV."""
    locations = locations.withColumn("prefix", F.col("zip_code_prefix"))
    return (
        enrich_orders(staging, [build_location_extension("customer", locations)])
        .groupBy(
            "prefix",
            F.col("customer_lat").alias("lat"),
            F.col("customer_lng").alias("lng"),
        )
        .agg(MERCHANDISE_VALUE.named("weight").column())
        .filter("prefix IS NOT NULL AND weight > 0")
    )


def place_sites(
    points: DataFrame, max_sites: int = 5, max_iterations: int = 10
) -> DataFrame:
    """Return up to `max_sites` sites with the count and total weight of their assigned points.

    Distance is Euclidean in degrees. Each iteration is one aggregation returning a row per site.
    """
    spark = points.sparkSession
    with ScratchDir(spark) as scratch:
        points = scratch.materialize(points)
        sites = _init_sites(points, max_sites)
        demand = _aggregate_demand_by_site(points, sites) if sites else {}
        for _ in range(max_iterations):
            updated_sites = [
                (
                    (demand[site_id].lat, demand[site_id].lng)
                    if site_id in demand
                    else site
                )
                for site_id, site in enumerate(sites, start=1)
            ]
            if updated_sites == sites:
                # Converged: further iterations cannot change the sites.
                break
            sites, demand = updated_sites, _aggregate_demand_by_site(
                points, updated_sites
            )
    totals = {site_id: (row.points, row.weight) for site_id, row in demand.items()}
    rows = [
        (site_id, *site, *totals.get(site_id, (0, 0)))
        for site_id, site in enumerate(sites, 1)
    ]
    return create_literal_df(spark, rows, SITE_SCHEMA)


def _init_sites(points: DataFrame, max_sites: int) -> list[Centroid]:
    """Seed with the highest-weight point, then greedily by largest weighted squared distance."""
    seeds: dict[str, Centroid] = {}
    for _ in range(max_sites):
        score = F.col("weight")
        if seeds:
            score *= _nearest_site(list(seeds.values()))["squared_distance"]
        candidates = points.filter(~F.col("prefix").isin(list(seeds)))
        best = candidates.orderBy(score.desc(), "prefix").first()
        if best is None:
            break
        seeds[best.prefix] = (best.lat, best.lng)
    return list(seeds.values())


def _aggregate_demand_by_site(
    points: DataFrame, sites: list[Centroid]
) -> dict[int, Row]:
    """Return the point count, total weight and weighted centroid of each non-empty site."""
    demand = points.groupBy(_nearest_site(sites)["number"].alias("site")).agg(
        F.count("*").alias("points"),
        F.sum("weight").alias("weight"),
        *(
            F.expr(f"sum({axis} * weight) / sum(weight) AS {axis}")
            for axis in ("lat", "lng")
        ),
    )
    return {row.site: row for row in demand.collect()}


def _nearest_site(sites: list[Centroid]) -> Column:
    return nearest_centroid(["lat", "lng"], sites)
