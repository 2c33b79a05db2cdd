"""Review sentiment labels and related column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, signum, when

POSITIVE, NEUTRAL, NEGATIVE = SENTIMENTS = ("positive", "neutral", "negative")


def weight_to_sentiment(weight: Column | str) -> Column:
    """Map the sign of a weight, or of a sum of weights, to a sentiment label."""
    sign = signum(weight)
    return when(sign > 0, POSITIVE).when(sign < 0, NEGATIVE).otherwise(NEUTRAL)


def sentiment_counts() -> list[Column]:
    """Return one count aggregate per ``sentiment`` label, aliased to that label. Unknown labels are ignored."""
    return [
        count_if(col("sentiment") == sentiment).alias(sentiment)
        for sentiment in SENTIMENTS
    ]
