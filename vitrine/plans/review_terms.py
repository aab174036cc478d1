"""The words of customers' reviews, counted by the scores that came with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import integer
from vitrine.functions.rounding import div_half_up
from vitrine.operators.dedup import latest_per_key

# A letter with all letters and combining marks directly after it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def words(text: str | Column) -> Column:
    """The words of a text in lower case, in their order; none for NULL. Accents are kept."""
    found = F.regexp_extract_all(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit(WORD), F.lit(0))
    return F.transform(found, F.lower)


def review_terms_by_score(reviews: DataFrame) -> DataFrame:
    """Per word: the scored reviews that hold it in title or message, those with score 1, and their mean score.

    A review counts once for a word however often it occurs, and repeated rows of a review are one review.
    """
    scored = latest_per_key(
        reviews.select("review_id", "order_id", integer("review_score").alias("score"),
                       "review_comment_title", "review_comment_message"), ["review_id", "order_id"]
    ).where(F.col("score").isNotNull())
    held = scored.select("score", F.explode(F.array_distinct(F.concat(
        words("review_comment_title"), words("review_comment_message")))).alias("word"))
    return held.groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("score") == 1).alias("score_1_reviews"),
        F.sum("score").alias("_sum")).select("word", "reviews", "score_1_reviews", div_half_up("_sum", "reviews").alias("avg_review_score"))
