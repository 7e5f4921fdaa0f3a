"""Hand-worked cases: line breaks, null groups, empty input, ties and shared codes."""

from pyspark.sql import functions as F
from tessera.operators.dealer import validate_parties
from tessera.operators.documents import numeric_value, rare_pairs, unwind_collect
from tessera.operators.ranking import bucketed_last_value


def test_null_genres_and_countries_keep_their_titles(spark):
    movies = spark.createDataFrame(
        [("One", [None, "Drama"], [None], ["X"]), ("Two", [None], ["FR"], ["X"])],
        "title string, genres array<string>, countries array<string>, cast array<string>")
    genres = {r.genre: (r.total, r.titles) for r in unwind_collect(movies, "X").collect()}
    assert genres == {None: (2, ["One", "Two"]), "Drama": (1, ["One"])}
    pairs = {(r.genre, r.country): (r.total, r.titles) for r in rare_pairs(movies, 20).collect()}
    assert pairs == {(None, None): (1, ["One"]), ("Drama", None): (1, ["One"]), (None, "FR"): (1, ["Two"])}


def test_last_value_crosses_buckets_and_groups(spark):
    rows = [(1, 1, None), (1, 2, "a"), (1, 3, None), (1, 40, None), (1, 41, "b"), (1, 90, None), (2, 50, None)]
    df = spark.createDataFrame(rows, "key int, at int, value string")
    got = bucketed_last_value(df, ["key"], F.floor(F.col("at") / 10), F.col("at"), "value", "last").collect()
    assert sorted((r.key, r.at, r.last) for r in got) == [
        (1, 1, None), (1, 2, "a"), (1, 3, "a"), (1, 40, "a"), (1, 41, "b"), (1, 90, "b"), (2, 50, None)]
