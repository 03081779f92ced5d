"""Postal-code reference data: CSV source, dimension load and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from khata.functions import blank_to_null, strip_ws
from khata.sources.tables import source_order

POSTAL_COLUMNS = ("pincode", "office_name", "district", "statename", "latitude", "longitude")


def read_postal_csv(spark: SparkSession, path: str) -> DataFrame:
    """The postal reference CSV with every column as text (codes keep leading zeros)."""
    schema = ", ".join(f"{c} string" for c in POSTAL_COLUMNS)
    return spark.read.csv(path, header=True, schema=schema)


def title_words(c) -> Column:
    """Lower case with the first letter of each word upper case, where a word
    starts after any character that is not a letter ('tamil nadu' -> 'Tamil Nadu')."""
    chars = F.split(F.lower(strip_ws(c)), "")
    titled = F.transform(
        chars,
        lambda ch, i: F.when((i == 0) | ~F.coalesce(F.get(chars, i - 1), F.lit(" ")).rlike(r"\p{L}"), F.upper(ch))
        .otherwise(ch),
    )
    return blank_to_null(F.array_join(titled, ""))


def _coordinate(c) -> Column:
    t = strip_ws(c)
    return F.when(F.upper(t) != "NA", t.try_cast("double"))


def pincode_load(postal: DataFrame) -> DataFrame:
    """Postal-code dimension: the first row of each trimmed code in file order,
    title-cased district and state, unreadable coordinates as NULL."""
    src = postal.select("*", source_order(postal).alias("_o"))
    typed = src.select(
        strip_ws("pincode").alias("pincode"),
        title_words("district").alias("district"),
        title_words("statename").alias("state"),
        _coordinate("latitude").alias("latitude"),
        _coordinate("longitude").alias("longitude"),
        "_o",
    )
    cols = ["district", "state", "latitude", "longitude"]
    return (
        typed.groupBy("pincode")
        .agg(F.min_by(F.struct(*cols), "_o").alias("v"))
        .select("pincode", *[F.col("v")[c].alias(c) for c in cols])
    )


def pincode_completeness(pincodes: DataFrame) -> DataFrame:
    """Codes per state (NULL state its own row) and NULL counts per column."""
    return pincodes.groupBy("state").agg(
        F.count(F.lit(1)).alias("codes"),
        F.count_if(F.col("district").isNull()).alias("null_district"),
        F.count_if(F.col("latitude").isNull()).alias("null_latitude"),
        F.count_if(F.col("longitude").isNull()).alias("null_longitude"),
    )


def nearest_pincodes(pincodes: DataFrame, lat: float, lon: float, k: int = 10) -> DataFrame:
    """The ``k`` codes closest to a point by straight-line distance in degrees, ties by code."""
    d = F.sqrt((F.col("latitude") - F.lit(lat)) ** 2 + (F.col("longitude") - F.lit(lon)) ** 2)
    return (
        pincodes.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("pincode", "district", "state", d.alias("distance"))
        .orderBy("distance", "pincode")
        .limit(k)
    )


def customer_geography(customers: DataFrame, pincodes: DataFrame) -> DataFrame:
    """District and state of each customer that has a postal code."""
    c = customers.filter(F.col("pincode").isNotNull()).select("customer_id", "pincode")
    p = pincodes.select(F.col("pincode").alias("_code"), "district", "state")
    return c.join(p, strip_ws(c["pincode"]) == p["_code"], "left").select("customer_id", "pincode", "district", "state")
