"""Customer analytics: RFM scoring, cohort retention, loyalty tier history and refund matching."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    lag,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_date,
    trunc,
    try_element_at,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import days_until, micros, micros_between, sale_date
from tillhouse.functions.measures import safe_divide
from tillhouse.functions.text import normalize_text
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.latest import get_first_per_key, get_latest_records
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.reuse import materialize
from tillhouse.operators.sequences import as_of_join
from tillhouse.periods import TODAY, TRADING_DAYS, Period
from tillhouse.schemas import CUSTOMERS, LOADED_AT, SALES
from tillhouse.sources.raw import RawData

REFUND_WINDOW = timedelta(days=30)

# Loyalty tiers in ascending order.
TIERS = ("bronze", "silver", "gold", "platinum")

# Maps each score column to the SQL expression it ranks by. Higher values are better.
_RFM_SCORE_EXPRS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "spend",
}


def filter_purchases(sales_df: DataFrame, period: Period) -> DataFrame:
    """Return sales in the period with a non-null customer ID and a positive amount."""
    has_customer = col("customer_id").isNotNull()
    return sales_df.filter(
        has_customer & (col("total_amount") > 0) & period.contains("transaction_date")
    )


def compute_rfm_metrics(sales_df: DataFrame, period: Period) -> DataFrame:
    """Compute days since last purchase, distinct purchase days and total spend per customer."""
    return (
        filter_purchases(sales_df, period)
        .groupBy("customer_id")
        .agg(
            days_until(period.day_after, F.max("transaction_date")).alias(
                "recency_days"
            ),
            count_distinct(sale_date()).alias("frequency"),
            F.sum("total_amount").alias("spend"),
        )
    )


def compute_rfm_scores(metrics_df: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the fraction of customers with a strictly worse value.

    Only distinct values are ranked, so a heavily skewed value contributes just one row.
    """
    metric_exprs = {
        name: expr(sql_expr).cast("decimal(22,2)")
        for name, sql_expr in _RFM_SCORE_EXPRS.items()
    }
    unpivoted_df = metrics_df.withColumns(metric_exprs).unpivot(
        [], list(metric_exprs), "score_name", "value"
    )
    cumulative_df = with_running_totals(
        unpivoted_df.groupBy("score_name", "value").count(),
        keys=["score_name"],
        order=["value"],
        amounts={"customers": col("count")},
    )
    score = expr("1 + 5 * (running_customers - count) DIV total_customers").cast("int")
    scored_df = metrics_df
    for name, metric_expr in metric_exprs.items():
        lookup_df = cumulative_df.filter(col("score_name") == name).select(
            "value", score.alias(name)
        )
        scored_df = skew_aware_join(
            scored_df.withColumn("value", metric_expr), lookup_df, ["value"], "inner"
        ).drop("value")
    return scored_df


def compute_cohort_retention(sales_df: DataFrame, period: Period) -> DataFrame:
    """Compute weekly active customers, revenue and retention by first-purchase week."""

    def truncate_to_week(date_col: Column) -> Column:
        return trunc(date_col, "week")

    def weeks_since_cohort(week_col: Column) -> Column:
        return (datediff(week_col, "cohort_week") / 7).cast("int")

    # Aggregation limits each customer, and then each cohort, to one row per week of the period.
    weekly_df = (
        filter_purchases(sales_df, period)
        .groupBy("customer_id", truncate_to_week(sale_date()).alias("week"))
        .agg(F.sum("total_amount").alias("amount"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", weeks_since_cohort(col("week")).alias("age"))
        .agg(
            struct(count("*").alias("buyers"), F.sum("amount").alias("amount")).alias(
                "sums"
            )
        )
    )
    cohorts_df = weekly_df.groupBy("cohort_week").agg(
        map_from_entries(collect_list(struct("age", "sums"))).alias("weeks")
    )
    week_offsets = sequence(
        lit(0), weeks_since_cohort(truncate_to_week(lit(period.last)))
    )
    week_totals = try_element_at("weeks", col("weeks_since"))
    return (
        cohorts_df.withColumn("weeks_since", explode(week_offsets))
        .select(
            "cohort_week",
            "weeks_since",
            col("weeks")[0]["buyers"].alias("cohort_size"),
            zeroifnull(week_totals["buyers"]).alias("active_customers"),
            zeroifnull(week_totals["amount"]).cast("decimal(20,2)").alias("revenue"),
        )
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
    )


def join_tier_as_of_sale(
    sales_df: DataFrame,
    customer_staging_df: DataFrame,
    sales_staging_df: DataFrame | None = None,
) -> DataFrame:
    """Join each sale to the latest tier loaded as of the sale time, and to the current tier.

    Pass the staging rows behind ``sales_df`` as ``sales_staging_df`` to avoid deduplicating twice.
    """
    tier_history_df = customer_staging_df.select(
        "customer_id", LOADED_AT, "loyalty_tier"
    )
    current_tiers_df = get_latest_records(tier_history_df, "customer_id").drop(
        LOADED_AT
    )
    sales_df = sales_df.select(
        "transaction_id", "customer_id", "transaction_date", "total_amount"
    )
    matched_df = as_of_join(
        sales_df,
        tier_history_df.distinct(),
        [CUSTOMERS.key],
        SALES.changed_at,
        LOADED_AT,
        moments=sales_staging_df,
    )
    return skew_aware_join(matched_df, current_tiers_df, ["customer_id"]).select(
        *sales_df.columns,
        col("match.loyalty_tier").alias("tier_at_sale"),
        col("match")[LOADED_AT].alias("tier_loaded_at"),
        col("loyalty_tier").alias("current_tier"),
    )


def count_tier_transitions(customer_staging_df: DataFrame) -> DataFrame:
    """Count new customers and month-end tier changes per month, using normalized tier names.

    A customer's first ``move`` is ``joined``, attributed to the registration month, if they
    registered in or after the month of the table's earliest load; otherwise it is
    ``opening_balance``. Later transitions are ``rose``, ``fell``, ``tier_lost`` and
    ``tier_found``. Missing or unrecognized tiers are treated as null.
    """
    load_month = trunc(to_date(LOADED_AT), "month")
    month_end_df = get_first_per_key(
        customer_staging_df.withColumn("month", load_month),
        ["customer_id", "month"],
        [desc(LOADED_AT)],
    )
    tier = normalize_text("loyalty_tier")
    # Each customer has at most one row per month, which bounds the window partition size.
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    registration_month = trunc(to_date("registration_date"), "month")
    is_new_customer = col("is_first") & (
        registration_month >= customer_staging_df.agg(F.min(load_month)).scalar()
    )

    def get_tier_rank(col_name: str) -> Column:
        return array_position(lit(list(TIERS)), col(col_name)).cast("int")

    rank_delta = get_tier_rank("to_tier") - get_tier_rank("from_tier")
    transition_type = (
        when(is_new_customer, "joined")
        .when(col("is_first"), "opening_balance")
        .when(col("to_tier").isNull(), "tier_lost")
        .when(col("from_tier").isNull(), "tier_found")
        .when(rank_delta > 0, "rose")
        .otherwise("fell")
    )
    return (
        month_end_df.withColumn("to_tier", when(tier.isin(*TIERS), tier))
        .withColumn("from_tier", lag("to_tier").over(customer_window))
        .withColumn("is_first", lag("month").over(customer_window).isNull())
        .filter("is_first OR from_tier IS DISTINCT FROM to_tier")
        .withColumns(
            {
                "move": transition_type,
                "month": least("month", when(is_new_customer, registration_month)),
            }
        )
        .groupBy("month", "move", "from_tier", "to_tier")
        .agg(count("*").alias("customers"))
        .withColumn("steps_up", rank_delta)
    )


def match_refunds(
    sales_df: DataFrame, refund_window: timedelta = REFUND_WINDOW
) -> DataFrame:
    """Match each refund to the latest prior purchase with the same customer, product and store."""
    join_keys = ["customer_id", "product_id", "store_id"]
    sales_df = sales_df.select(
        *join_keys, "transaction_id", "transaction_date", "total_amount"
    )
    refunds_df = materialize(sales_df.filter(col("total_amount") < 0), "refunds")
    # Refunds are rare, so a semi join on their keys filters out most purchases before sorting.
    refund_keys_df = refunds_df.select(*join_keys).distinct()
    purchases_df = (
        skew_aware_join(
            sales_df.filter(col("total_amount") > 0),
            refund_keys_df,
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys, "transaction_date")
        .agg(F.min(struct("transaction_id", "total_amount")).alias("first"))
        .select(*join_keys, "transaction_date", "first.*")
    )
    matched_df = as_of_join(
        refunds_df,
        purchases_df,
        join_keys,
        "transaction_date",
        "transaction_date",
        strictly_before=True,
    )
    elapsed_micros = micros_between("match.transaction_date", "transaction_date")
    purchase = when(elapsed_micros <= micros(refund_window), col("match"))
    return matched_df.select(
        col("transaction_id").alias("refund_id"),
        col("total_amount").alias("refund_amount"),
        purchase["transaction_id"].alias("purchase_id"),
        purchase["total_amount"].alias("purchase_amount"),
        datediff("transaction_date", purchase["transaction_date"]).alias(
            "days_to_refund"
        ),
        (col("total_amount") + purchase["total_amount"] < 0).alias("exceeds_purchase"),
    )


def customer_rfm(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Assign each purchasing customer quintile scores (1 to 5) for recency, frequency and spend."""
    metrics_df = compute_rfm_metrics(
        RawData(spark, data_dir).sales, Period.through(today - timedelta(1))
    )
    return compute_rfm_scores(materialize(metrics_df, "habits"))


def cohort_retention(
    spark: SparkSession, data_dir: str, period: Period = TRADING_DAYS
) -> DataFrame:
    """Report retention by week for weekly cohorts of first-time buyers."""
    return compute_cohort_retention(RawData(spark, data_dir).sales, period)


def sales_tier_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sale with the customer's point-in-time and current loyalty tiers."""
    raw = RawData(spark, data_dir)
    return join_tier_as_of_sale(raw.sales, raw.staging(CUSTOMERS), raw.staging(SALES))


def loyalty_tier_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts of new customers and loyalty tier upgrades and downgrades."""
    return count_tier_transitions(RawData(spark, data_dir).staging(CUSTOMERS))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each refund with its most likely original purchase, to identify unmatched refunds."""
    return match_refunds(RawData(spark, data_dir).sales)
