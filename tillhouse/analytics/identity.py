"""Identity resolution: link duplicate customer records to aggregate spend per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tillhouse.functions.text import extract_digits, normalize_text
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.reuse import materialize
from tillhouse.sources.raw import RawData

# An email or phone shared by more customers than this is treated as a checkout placeholder.
MAX_CUSTOMERS_PER_CONTACT = 20


def resolve_identities(
    customers_df: DataFrame, max_customers_per_contact: int = MAX_CUSTOMERS_PER_CONTACT
) -> DataFrame:
    """Assign each customer a ``person_id``: the minimum customer ID in its connected component.

    Customers that share an email or phone are linked to the minimum ID in that group rather than
    pairwise.
    """
    normalized_df = customers_df.select(
        "customer_id",
        normalize_text("email").alias("email"),
        extract_digits("phone").alias("phone"),
    )
    normalized_df = materialize(normalized_df, "contacts")
    contacts_df = normalized_df.unpivot(
        "customer_id", ["email", "phone"], "kind", "value"
    )
    contacts_df = contacts_df.filter(col("value") != "")
    shared_contacts_df = (
        contacts_df.groupBy("kind", "value")
        .agg(count("*").alias("holders"), F.min("customer_id").alias("first_holder"))
        .filter(col("holders").between(2, max_customers_per_contact))
    )
    edges_df = skew_aware_join(
        contacts_df, shared_contacts_df, ["kind", "value"], "inner"
    )
    components_df = connected_components(edges_df, "customer_id", "first_holder").toDF(
        "customer_id", "root"
    )
    return normalized_df.join(components_df, "customer_id", "left").select(
        "customer_id", coalesce("root", "customer_id").alias("person_id")
    )


def add_person_totals(identities_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Add the record count and total spend per ``person_id`` to each customer row."""
    spend_df = sales_df.groupBy("customer_id").agg(F.sum("total_amount").alias("spend"))
    totals_df = (
        identities_df.join(spend_df, "customer_id", "left")
        .groupBy("person_id")
        .agg(
            count("*").alias("record_count"),
            F.sum("spend").cast("decimal(20,2)").alias("person_spend"),
        )
    )
    return skew_aware_join(identities_df, totals_df, ["person_id"], "inner").select(
        "customer_id", "person_id", "record_count", "person_spend"
    )


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's resolved person ID, with that person's record count and spend."""
    raw = RawData(spark, data_dir)
    return add_person_totals(resolve_identities(raw.customers), raw.sales)
