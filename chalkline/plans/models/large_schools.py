"""Detect skewed schools, whose rows are split across tasks. All other schools are aggregated in one step.

Classifying a school as skewed affects the query plan, but never the result.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from chalkline.functions.text import sql_literal

# Maximum number of school IDs inlined in a plan. Any school beyond this limit has at most 0.1% of the rows.
MAX_SKEWED_SCHOOLS = 1000


def find_skewed_schools(df: DataFrame, threshold: int) -> dict[str, int]:
    """Return row counts by ``school_id`` for the largest schools above ``threshold``. A null ID is returned as ''."""
    counts = df.groupBy(coalesce("school_id", lit("")).alias("school_id")).count()
    return dict(
        counts.filter(col("count") > threshold)
        .orderBy(desc("count"), "school_id")
        .take(MAX_SKEWED_SCHOOLS)
    )


def school_id_in_sql(school_ids: Iterable[str]) -> str:
    """Return a SQL IN predicate on ``school_id`` that never evaluates to null."""
    literals = ", ".join(map(sql_literal, sorted(school_ids)))
    return f"(coalesce(school_id, '') IN ({literals}))" if literals else "false"
