"""Entity resolution for schools across spelling variants, name changes and address changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from chalkline.functions.keys import (
    SCHOOL,
    school_id,
    normalized_school_key,
    surrogate_key,
)
from chalkline.operators.components import with_component
from chalkline.operators.joins import salted_join
from chalkline.operators.lineage import materialize
from chalkline.sources.tables import read_table


def resolve_identities(raw_schools: DataFrame) -> DataFrame:
    """Return one row per (name, address) pair, with its identity resolved by connected components.

    Pairs that differ only in case and whitespace share a normalized key (``spelling``). These keys are the graph nodes.
    """
    records = materialize(
        raw_schools.filter("address != ''")
        .select(*SCHOOL, "school_link")
        .distinct()
        .select("*", normalized_school_key())
        .withColumn(
            "spelling", surrogate_key("spelling.school_name", "spelling.address")
        )
    )
    pairs = records.select(*SCHOOL, "spelling").distinct().select("*", school_id())
    members = materialize(
        with_component(pairs, "spelling", _build_shared_link_edges(records))
    )
    identities = members.groupBy("component").agg(
        F.min("school_id").alias("identity_id"), count("*").alias("identity_size")
    )
    return salted_join(members, identities, ["component"]).select(
        *SCHOOL, "school_id", "identity_id", "identity_size"
    )


def school_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the crawled names and addresses that refer to the same school."""
    return resolve_identities(read_table(spark, data_dir, "raw_school_info"))


def _build_shared_link_edges(records: DataFrame) -> DataFrame:
    """Connect each normalized key to the minimum key with the same link, avoiding an edge for every pair."""
    linked_nodes = records.filter("school_link != ''").selectExpr(
        "school_link", "spelling AS a"
    )
    min_nodes = linked_nodes.groupBy("school_link").agg(F.min("a").alias("b"))
    return (
        salted_join(linked_nodes, min_nodes, ["school_link"])
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )
