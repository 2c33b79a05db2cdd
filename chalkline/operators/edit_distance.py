"""An exact edit distance join that uses blocking to avoid all-pairs comparison within a group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

from chalkline.operators.joins import skew_safe_join
from chalkline.operators.lineage import materialize, union_all

# Fixed by the algorithm: texts are split into three segments, and two edits leave at least one unchanged.
MAX_DISTANCE = 2

# A block is compared pairwise once its query side or entry side has at most this many texts.
SMALL_BLOCK_THRESHOLD = 32


def find_similar_texts(queries: DataFrame, entries: DataFrame) -> DataFrame:
    """Return every ``(group, query, entry, distance)`` within two edits. Inputs must be distinct ``(group, text)`` rows.

    Texts are first blocked by group and entry length. Oversized blocks are split using the pigeonhole
    principle: a query within two edits of an entry contains the entry's first, middle or last third
    unchanged, and the two remainders are again within two edits. Splitting repeats until every block
    is small, so comparisons scale with the number of texts and no match is missed.
    """
    lengths_expr = f"explode(sequence(length(text) - {MAX_DISTANCE}, length(text) + {MAX_DISTANCE}))"
    texts = queries.selectExpr(
        "group", "text", "true AS is_query", f"{lengths_expr} AS size"
    ).unionByName(
        entries.selectExpr("group", "text", "false AS is_query", "length(text) AS size")
    )
    texts = texts.selectExpr("*", "text AS rest", "xxhash64(group, size) AS block")

    final_blocks = []
    while True:
        oversized_blocks = materialize(_find_oversized_blocks(texts))
        if oversized_blocks.isEmpty():
            return _compare_within_blocks(union_all([*final_blocks, texts]))
        texts = materialize(skew_safe_join(texts, oversized_blocks, ["block"], "left"))
        final_blocks.append(texts.filter("crowded IS NULL").drop("crowded"))
        texts = _split_blocks(texts.filter("crowded"))


def _find_oversized_blocks(texts: DataFrame) -> DataFrame:
    is_oversized = expr(
        f"least(count_if(is_query), count_if(NOT is_query)) > {SMALL_BLOCK_THRESHOLD} AND min(size) >= 3"
    )
    return texts.groupBy("block").agg(is_oversized.alias("crowded")).filter("crowded")


def _split_blocks(texts: DataFrame) -> DataFrame:
    """Assign each text to one sub-block per segment it may share with a match, and remove that segment from ``rest``.

    ``size`` is the length of the entries' ``rest``. The middle segment only matters when both outer segments
    contain an edit, so its position in a query is at most one character from its position in the entry.
    """
    segments_expr = """inline(filter(array(
                  struct('first' AS piece, 0 AS start, false AS shifted),
                  struct('middle' AS piece, width - 1 AS start, true AS shifted),
                  struct('middle' AS piece, width AS start, false AS shifted),
                  struct('middle' AS piece, width + 1 AS start, true AS shifted),
                  struct('last' AS piece, length(rest) - width AS start, false AS shifted)
              ), cut -> is_query OR NOT cut.shifted))"""
    return (
        texts.selectExpr("*", "int(size div 3) AS width")
        .selectExpr("*", segments_expr)
        .selectExpr(
            "group",
            "text",
            "is_query",
            "size - width AS size",
            "overlay(rest, '', start + 1, width) AS rest",
            "xxhash64(block, piece, substr(rest, start + 1, width)) AS block",
        )
    )


def _compare_within_blocks(texts: DataFrame) -> DataFrame:
    queries = texts.filter("is_query").selectExpr("group", "block", "text AS query")
    entries = texts.filter("NOT is_query").selectExpr("group", "block", "text AS entry")
    distance = levenshtein("query", "entry", MAX_DISTANCE)
    pairs = queries.join(entries, ["group", "block"]).select(
        "group", "query", "entry", distance.alias("distance")
    )
    return pairs.filter("distance >= 0").distinct()
