"""Serve dashboard charts as JSON documents built from the index and accounting output tables."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidwright.functions.times import HOUR
from bidwright.plans.accounting import accounting_job
from bidwright.session import run_in_parallel
from bidwright.sources.inputs import Locations, resolve_locations
from bidwright.storage.scratch import resolve_output_folder
from bidwright.storage.tables import ExpiringTable, SnapshotTable, store
from bidwright.streaming.product_index import INDEX, product_index_job
from bidwright.streaming.runner import AUTO, RunMode

POINT_SCHEMA = "chart string, pid string, code string, time_ms bigint, value double"


def dashboard_serving_job(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    mode: RunMode = AUTO,
) -> DataFrame:
    """Run the `index` and `accounting` stages, then refresh `charts` from their output tables."""
    output_dir = resolve_output_folder(spark, out_dir)
    mode = mode.writing_to(out_dir)
    if mode.every:
        raise ValueError(
            "schedule this job, or keep product_index_job running and schedule serve_dashboard"
        )
    run_in_parallel(
        spark,
        partial(product_index_job, spark, data, f"{output_dir}/index", mode),
        partial(accounting_job, spark, data, f"{output_dir}/accounting"),
    )
    paths = {
        name: f"{output_dir}/accounting/{name}"
        for name in ("revenueflow", "dashboardmap")
    }
    return serve_dashboard(
        spark,
        {"product_index": f"{output_dir}/index/product_index", **paths},
        f"{output_dir}/charts",
    )


def serve_dashboard(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    ttl_seconds: int = HOUR,
) -> DataFrame:
    """Write charts from the `revenueflow`, `dashboardmap` and `product_index` inputs and return their data points.

    `revenue` is a single JSON document; `maps` and `scores` have one per product. Time series are sorted
    oldest first, and each refresh overwrites all documents. Document size is bounded regardless of traffic:
    one point per hour, state or unexpired second.
    """
    paths = resolve_locations(data)
    output_dir = resolve_output_folder(spark, out_dir)
    hourly_revenue = SnapshotTable(
        spark, paths["revenueflow"], "ts timestamp, cost double"
    ).read()
    state_counts = SnapshotTable(
        spark, paths["dashboardmap"], "pid string, state string, cnt bigint"
    ).read()
    code_counts = state_counts.groupBy("pid", F.upper("state").alias("code")).agg(
        F.sum("cnt").alias("value")
    )
    product_index = ExpiringTable(
        spark, paths["product_index"], INDEX, ttl_seconds
    ).read()
    time_ms = F.unix_millis("ts").alias("time")
    documents = {
        "revenue": hourly_revenue.agg(
            _listed(time_ms, F.col("cost").alias("revenue")).alias("revenue")
        ),
        "maps": code_counts.groupBy("pid").agg(
            _listed("code", "value").alias("statecount")
        ),
        "scores": product_index.groupBy("pid").agg(
            _listed(time_ms, "score").alias("pidscore")
        ),
    }
    write_tasks = [
        partial(store, df, f"{output_dir}/{name}", "json")
        for name, df in documents.items()
    ]
    revenue, maps, scores = run_in_parallel(spark, *write_tasks)
    points = [
        revenue.selectExpr("'revenue' AS chart", "inline(revenue) AS (time_ms, value)"),
        maps.selectExpr("'map' AS chart", "pid", "inline(statecount) AS (code, value)"),
        scores.selectExpr(
            "'score' AS chart", "pid", "inline(pidscore) AS (time_ms, value)"
        ),
    ]
    return reduce(
        DataFrame.union,
        (chart.to(StructType.fromDDL(POINT_SCHEMA)) for chart in points),
    )


def _listed(*fields: Column | str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))
