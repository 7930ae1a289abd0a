"""Jobs that put measured values in place of fixed numbers and compare tenants by them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.registry import PLACEHOLDER_VALUES
from ledgerlens.operators import catalog
from ledgerlens.operators.ledger import ledger_rows
from ledgerlens.operators.metrics import period_deltas, registry_metric_values
from ledgerlens.plans import engagement, marketing, metrics
from ledgerlens.sources.tables import read_table


def _long(frame: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per tenant and metric; ``columns`` maps metric ids to the columns that measure them."""
    return frame.select("tenant_id", F.inline(F.array(*[
        F.struct(F.lit(metric).alias("metric_id"), F.col(column).cast("double").alias("value"))
        for metric, column in columns.items()])))


def measured_placeholder_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metrics that the registry fills with fixed numbers, measured per tenant; null where nothing measures them."""
    tenants = ledger_rows(read_table(spark, root, "payments")).groupBy("tenant_id").agg(
        F.trunc(F.max("date"), "MM").alias("month_start"))

    def latest(frame: DataFrame) -> DataFrame:
        return frame.join(tenants, ["tenant_id", "month_start"], "left_semi")

    passed = F.create_map(*map(F.lit, ("mql", "lead_to_mql_conversion", "sql", "mql_to_sql_conversion", "closed_won",
                                       "sql_to_closed_won")))
    same = lambda *names: {name: name for name in names}
    measured = reduce(DataFrame.unionByName, [
        marketing.lead_funnel(spark, root).where("stage <> 'lead'").select(
            "tenant_id", passed[F.col("stage")].alias("metric_id"), F.col("pct_of_previous").alias("value")),
        _long(engagement.time_to_value(spark, root), {"time_to_value": "mean_days_to_value"}),
        _long(engagement.feature_adoption(spark, root).groupBy("tenant_id").agg(F.max("adoption_rate").alias("highest")),
              {"feature_adoption_rate": "highest"}),
        _long(engagement.session_metrics(spark, root), same("average_session_duration", "sessions_per_user", "bounce_rate")),
        _long(marketing.survey_scores(spark, root), {"net_promoter_score": "nps", "csat": "csat"}),
        _long(marketing.support_response_times(spark, root), same("average_response_time", "average_resolution_time")),
        _long(latest(marketing.lead_velocity(spark, root)), {"lead_velocity_rate": "growth_pct"}),
        _long(latest(marketing.marketing_efficiency(spark, root)),
              {"marketing_roi": "roi", "cost_per_lead": "cost_per_lead", "cost_per_acquisition": "cac"}),
    ])
    wanted = tenants.select("tenant_id", F.explode(F.array(*map(F.lit, PLACEHOLDER_VALUES))).alias("metric_id"))
    return wanted.join(measured, ["tenant_id", "metric_id"], "left").withColumn(
        "basis", F.when(F.col("value").isNull(), "unavailable").otherwise("measured"))


def measured_metric_cards(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard cards of each tenant's shown metrics, with measured values in place of the registry's fixed numbers."""
    payments = read_table(spark, root, "payments")
    values = registry_metric_values(payments, measured=measured_placeholder_metrics(spark, root))
    shown = catalog.tenant_metric_selection(read_table(spark, root, "accounts"))
    return catalog.metric_cards(values.join(shown, ["tenant_id", "metric_id"], "left_semi"), period_deltas(payments))


def vertical_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's measured metrics beside the median and rank among the tenants of its vertical."""
    accounts = read_table(spark, root, "accounts").where("vertical IS NOT NULL").select("tenant_id", "vertical")
    values = metrics.registry_metric_values(spark, root).where("basis = 'measured'").join(accounts, "tenant_id")
    peers = Window.partitionBy("vertical", "metric_id")
    return values.select(
        "tenant_id", "metric_id", "vertical", "value", F.count("*").over(peers).alias("peers"),
        F.median("value").over(peers).alias("peer_median"),
        F.rank().over(peers.orderBy(F.desc("value"))).cast("bigint").alias("rank"))
