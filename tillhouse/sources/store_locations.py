"""The store dimension, enriched with locations from a manually maintained CSV file."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, from_csv, inline, posexplode, split

from tillhouse.operators.latest import get_first_per_key
from tillhouse.schemas import to_ddl
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import RawData

LOCATION_COLUMNS = {
    "store_id": "bigint",
    "city": "string",
    "state": "string",
    "zip_code": "string",
    "latitude": "double",
    "longitude": "double",
}
_HEADER = ",".join(LOCATION_COLUMNS)
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "broken"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a small text file as one row per line, with 1-based line numbers."""
    lines = posexplode(split("value", r"\r?\n")).alias("position", "line_text")
    text_df = spark.read.text(path, wholetext=True)
    return text_df.select(lines).select(
        (col("position") + 1).alias("line_no"), "line_text"
    )


def parse_locations(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines into typed columns with a ``valid`` flag, skipping empty and header lines."""

    def is_finite_or_null(name: str) -> Column:
        return col(name).isNull() | (F.abs(name) < math.inf)

    record = from_csv(
        "line_text", f"{to_ddl(LOCATION_COLUMNS)}, broken string", _CSV_OPTIONS
    )
    is_valid = (
        col("broken").isNull()
        & col("store_id").isNotNull()
        & is_finite_or_null("latitude")
        & is_finite_or_null("longitude")
    )
    return (
        lines_df.filter(~col("line_text").isin("", _HEADER))
        .select("*", inline(array(record)))
        .withColumn("valid", is_valid)
        .drop("broken")
    )


def store_dimension(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    csv_file: str | None = None,
) -> DataFrame:
    """Rebuild the store dimension using each store's last valid line; quarantine invalid lines.

    Lines are read from ``csv_file`` if given, otherwise from the raw table.
    """
    raw = RawData(spark, data_dir)
    lake = Lake(spark, lake_root)
    lines_df = (
        read_lines(spark, csv_file) if csv_file else raw.table("store_location_lines")
    )
    lines_df = parse_locations(lines_df)
    invalid_df = lines_df.filter(~col("valid")).select("line_no", "line_text")
    lake.publish(invalid_df, "quarantine", "store_locations")
    locations_df = get_first_per_key(
        lines_df.filter("valid"), ["store_id"], [desc("line_no")]
    )
    stores_df = raw.stores.join(
        locations_df.select(*LOCATION_COLUMNS), "store_id", "left"
    )
    return lake.publish(stores_df, "marts", "dim_stores")
