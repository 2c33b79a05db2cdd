"""Geocoding of school addresses by joining against a gazetteer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from chalkline.functions.text import normalize_text
from chalkline.operators.edit_distance import find_similar_texts
from chalkline.operators.joins import salted_join, skew_safe_join
from chalkline.operators.lineage import materialize
from chalkline.operators.ranking import top_k_per_group
from chalkline.sources.tables import read_table
from chalkline.sources.warehouse import Warehouse

ADDRESS_LOOKUP = "staging.address_geocode"


def get_best_geocode_candidates(gazetteer: DataFrame) -> DataFrame:
    """Return the candidate count and best candidate per normalized address, ignoring places without coordinates.

    ``preference`` is the sort key: importance descending with nulls last, then place id.
    """
    preference_sql = "struct(importance IS NULL AS unranked, 0D - importance AS rank, place_id) AS preference"
    best_candidate = expr(
        f"min(struct({preference_sql}, place_id, latitude, longitude)) AS best"
    )
    return (
        gazetteer.dropna(subset=["latitude", "longitude"])
        .groupBy(normalize_text("address").alias("normalized_address"))
        .agg(count("*").alias("candidates"), best_candidate)
        .select("normalized_address", "candidates", "best.*")
    )


def geocode(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add the coordinates of the best match for each ``address``. Unmatched rows are kept with null coordinates."""
    return with_coordinates(df, get_address_coordinates(gazetteer))


def get_address_coordinates(gazetteer: DataFrame) -> DataFrame:
    """Return the coordinates of each normalized address. Materialize the result when geocoding several DataFrames."""
    return get_best_geocode_candidates(gazetteer).select(
        "normalized_address", "latitude", "longitude"
    )


def with_coordinates(df: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Geocode ``df`` using a precomputed ``get_address_coordinates`` lookup."""
    normalized = df.withColumn("normalized_address", normalize_text("address"))
    return salted_join(normalized, coordinates, ["normalized_address"], "left").drop(
        "normalized_address"
    )


def build_address_lookup(schools: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return one row per distinct school address, with its best gazetteer match if any."""
    addresses = (
        schools.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(count("*").alias("school_rows"))
    )
    normalized = addresses.withColumn("normalized_address", normalize_text("address"))
    return skew_safe_join(
        normalized,
        get_best_geocode_candidates(gazetteer),
        ["normalized_address"],
        "left",
    ).selectExpr(
        "address",
        "school_rows",
        "coalesce(candidates, 0) AS candidates",
        "place_id",
        "latitude",
        "longitude",
    )


def fuzzy_match_addresses(schools: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """For each address with no exact match, find the best match within edit distance 2 in the same postal code."""
    school_addresses = schools.select(
        normalize_text("address").alias("normalized_address")
    ).distinct()
    addresses = materialize(
        school_addresses.join(
            get_best_geocode_candidates(gazetteer), "normalized_address", "full"
        )
    )
    places = addresses.filter("place_id IS NOT NULL")
    unmatched = addresses.filter(
        "place_id IS NULL AND normalized_address != ''"
    ).select("normalized_address")

    pairs = find_similar_texts(_with_postal_code(unmatched), _with_postal_code(places))
    pairs = skew_safe_join(
        pairs, places.withColumnRenamed("normalized_address", "entry"), ["entry"]
    )
    best_matches = top_k_per_group(
        pairs, ["query"], ["distance", "preference"]
    ).selectExpr(
        "query AS normalized_address",
        "place_id",
        "distance AS edit_distance",
        "latitude",
        "longitude",
    )
    return unmatched.join(best_matches, "normalized_address", "left")


def address_geocode(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a coordinate lookup table of all distinct school addresses, including unmatched ones."""
    lookup = build_address_lookup(
        read_table(spark, data_dir, "raw_school_info"),
        read_table(spark, data_dir, "gazetteer"),
    )
    return (warehouse or Warehouse.scratch(spark)).replace(ADDRESS_LOOKUP, lookup)


def address_fuzzy_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode misspelled addresses by fuzzy matching."""
    return fuzzy_match_addresses(
        read_table(spark, data_dir, "raw_school_info"),
        read_table(spark, data_dir, "gazetteer"),
    )


def _with_postal_code(addresses: DataFrame) -> DataFrame:
    """Extract the postal code (the text after the last comma) as the blocking key. Drop addresses with no comma."""
    return addresses.filter("contains(normalized_address, ',')").selectExpr(
        "trim(substring_index(normalized_address, ',', -1)) AS group",
        "normalized_address AS text",
    )
