"""Comment words and reconciled ratings against plain Python."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from plateflow.plans import pricing_sql, ratings
from plateflow.sources import SCHEMAS, staging_path, table_of
from tests.compare import assert_matches_sql
from tests.conftest import data_dir


def words_of(comment):
    """Distinct words, read one character at a time."""
    words, word = set(), ""
    for char in [*comment.lower(), " "]:
        kind = unicodedata.category(char)
        if kind[0] == "L" or kind == "Nd" or (word and kind[0] == "M"):
            word += char
        elif word:
            words.add(word)
            word = ""
    return words


def counted(rows):
    found = {}
    for rating, comment in rows:
        for word in words_of(comment):
            found.setdefault(word, []).append(rating)
    return {w: (len(r), pytest.approx(sum(r) / len(r))) for w, r in found.items()}


def rated(spark, comments):
    return spark.createDataFrame([(i, i, 7, 4242, r, c) for i, (r, c) in enumerate(comments)], SCHEMAS["ratings"])


def test_words_with_accents_digits_marks_and_emoji(spark):
    # Made-up comments: combining accents, other scripts, digits, emoji and repeated words.
    comments = [(5, "Great GREAT pizza, great!"), (1, "café café 2nd nº1 it's"), (3, "́x อร่อย पिज़्ज़ा 很好吃"),
                (4, "🍕pizza🍕\n\tpizza_pie ①½ ٣"), (2, "ΟΔΟΣ Straße"), (5, None), (None, "unrated"), (5, "x" * 256), (9, "invalid")]
    got = {r.word: (r.ratings, r.avg_rating) for r in ratings.comment_words(rated(spark, comments)).collect()}
    assert got == counted(comments[:5])
    assert got["pizza"] == (2, 4.5) and "café" in got and "café" in got


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_words_match_python(spark, duck_cache, folder):
    base = data_dir(folder)
    rows = duck_cache(base).sql(f"SELECT rating, comments FROM {pricing_sql.VALID_RATINGS} WHERE rating IS NOT NULL AND comments IS NOT NULL").fetchall()
    assert {r.word: (r.ratings, r.avg_rating) for r in ratings.run_comment_words(spark, base).collect()} == counted(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_every_rating_counts_or_is_set_aside(spark, duck_cache, folder):
    base = data_dir(folder)
    kept = ratings.run_reconciled_ratings(spark, base)
    assert_matches_sql(kept, duck_cache(base), pricing_sql.RECONCILED_RATINGS_SQL)
    aside = spark.read.parquet(staging_path(spark, table_of(base, "ratings_set_aside")))
    assert kept.count() + aside.count() == spark.read.parquet(f"{base}/ratings.parquet").count()


def test_first_reason_is_named(spark):
    deliveries = spark.createDataFrame([(1, 70, "x", "1", "1", None), (2, None, "x", "1", "1", "NaN"), (3, 71, "x", "1", "1", "Customer Cancellation")], SCHEMAS["deliveries"])
    rows = [(1, 1, 70, 5, 5, None), (2, 1, 99, 5, 4, None), (3, 2, 70, 5, 3, None), (4, 3, 71, 5, 3, None), (5, 4, 71, 5, 3, None),
            (6, 1, 70, 5, None, None), (7, None, 70, 5, 3, None), (8, 3, 71, 5, 7, None)]
    judged = ratings.judged_ratings(spark.createDataFrame(rows, SCHEMAS["ratings"]), deliveries)
    assert {r.rating_id: r.reason for r in judged.collect()} == {
        1: "replaced by a later one", 2: None, 3: None, 4: "order cancelled", 5: "order unknown", 6: "no rating given", 7: "invalid", 8: "invalid"}
    kept = ratings.reconciled_ratings(judged).orderBy("order_id").collect()
    assert [tuple(r) for r in kept] == [(1, 2, 70, 4, True), (2, 3, None, 3, True)] and judged.where(F.col("reason").isNull()).count() == 2
