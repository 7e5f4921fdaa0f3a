"""Jobs over the ``movies`` and ``movie_comments`` collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import documents as D
from tessera.operators.retail import row_count
from tessera.sources.documents import document_scan
from tessera.sources.tables import MOVIE_COMMENTS, MOVIES, table_path


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_scan(spark, table_path(data_dir, "movies"), MOVIES, fmt="parquet")


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_scan(spark, table_path(data_dir, "movie_comments"), MOVIE_COMMENTS, fmt="parquet")


def movie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in the movie collection."""
    return row_count(_movies(spark, data_dir))


MOVIE_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM movies"

LATEST_K = 20


def latest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most recently released movies; missing dates last, ties by title then id."""
    order = [F.col("released").desc_nulls_last(), F.col("title").asc_nulls_first(), F.col("_id").asc()]
    return D.top_k_ranked(_movies(spark, data_dir), order, LATEST_K,
                          ["_id", "title", "released", "directors", "genres"])


LATEST_MOVIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY released DESC NULLS LAST, title ASC NULLS FIRST, _id))::INTEGER AS rank,
       _id, title, released, directors, genres
FROM movies ORDER BY released DESC NULLS LAST, title ASC NULLS FIRST, _id LIMIT {LATEST_K}
"""


def unrated_after_1970(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with a numeric year after 1970 rated exactly 'NOT RATED'."""
    cond = (D.numeric_value("year") > 1970) & (F.col("rated") == "NOT RATED")
    return D.filter_documents(_movies(spark, data_dir), cond, ["_id", "title", "year"])


UNRATED_AFTER_1970_SQL = """
SELECT _id, title, year FROM movies
WHERE regexp_full_match(year, '[0-9]+') AND TRY_CAST(year AS BIGINT) > 1970 AND rated = 'NOT RATED'
"""

GENRES_ANY = ["Comedy", "Romance"]


def movies_in_any_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose genres include Comedy or Romance."""
    return D.filter_documents(_movies(spark, data_dir), D.array_any("genres", GENRES_ANY),
                              ["_id", "title", "genres"])


MOVIES_IN_ANY_GENRE_SQL = """
SELECT _id, title, genres FROM movies
WHERE list_contains(genres, 'Comedy') OR list_contains(genres, 'Romance')
"""

CAST_ALL = ["Marlo Venn", "Tessa Quorin"]


def movies_with_all_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose cast holds both performers."""
    return D.filter_documents(_movies(spark, data_dir), D.array_all("cast", CAST_ALL),
                              ["_id", "title", "cast"])


MOVIES_WITH_ALL_CAST_SQL = """
SELECT _id, title, "cast" FROM movies
WHERE list_contains("cast", 'Marlo Venn') AND list_contains("cast", 'Tessa Quorin')
"""

CAST_INCLUDE, CAST_EXCLUDE = "Idris Kallow", "Marlo Venn"


def movies_cast_in_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with one performer and without another."""
    return D.filter_documents(_movies(spark, data_dir),
                              D.array_any_none("cast", [CAST_INCLUDE], [CAST_EXCLUDE]),
                              ["_id", "title", "cast"])


MOVIES_CAST_IN_NOT_IN_SQL = """
SELECT _id, title, "cast" FROM movies
WHERE coalesce(list_contains("cast", 'Idris Kallow'), false)
  AND NOT coalesce(list_contains("cast", 'Marlo Venn'), false)
"""


def average_comment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stored comment count over movies that have one."""
    return D.global_average(_movies(spark, data_dir), "num_mflix_comments", "avg_comments")


AVERAGE_COMMENT_COUNT_SQL = "SELECT avg(num_mflix_comments)::DOUBLE AS avg_comments FROM movies"

COUNTRY = "USA"


def country_runtime_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest and longest runtime among movies made in the USA."""
    return D.filtered_extremes(_movies(spark, data_dir), D.array_has("countries", COUNTRY), "runtime")


COUNTRY_RUNTIME_EXTREMES_SQL = """
SELECT min(runtime) AS min_runtime, max(runtime) AS max_runtime
FROM movies WHERE list_contains(countries, 'USA')
"""


def movies_by_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per (rating, raw year)."""
    return D.count_by(_movies(spark, data_dir), ["rated", "year"])


MOVIES_BY_RATING_YEAR_SQL = "SELECT rated, year, count(*)::BIGINT AS total FROM movies GROUP BY rated, year"

MIN_RUNTIME = 100


def long_movie_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies over 100 minutes and their comment counts per raw year."""
    return D.yearly_totals(_movies(spark, data_dir), MIN_RUNTIME)


LONG_MOVIE_YEARLY_TOTALS_SQL = """
SELECT year, count(*)::BIGINT AS total_movies, coalesce(sum(num_mflix_comments), 0)::BIGINT AS total_comments
FROM movies WHERE runtime > 100 GROUP BY year
"""


def nominated_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years with at least three movies nominated five or more times."""
    return D.nested_having(_movies(spark, data_dir), 5, 3)


NOMINATED_YEARS_SQL = """
SELECT year, count(*)::BIGINT AS total FROM movies WHERE awards.nominations >= 5
GROUP BY year HAVING count(*) >= 3
"""

PERFORMER = "Marlo Venn"


def actor_genre_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre of one performer's movies: entries and distinct titles."""
    return D.unwind_collect(_movies(spark, data_dir), PERFORMER)


ACTOR_GENRE_TITLES_SQL = """
SELECT genre, count(*)::BIGINT AS total, list_sort(list_distinct(list(title))) AS titles
FROM (SELECT title, unnest(genres) AS genre FROM movies WHERE list_contains("cast", 'Marlo Venn'))
GROUP BY genre
"""

RARE_BELOW = 20


def rare_genre_country_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(genre, country) pairs with fewer than 20 entries and their titles."""
    return D.rare_pairs(_movies(spark, data_dir), RARE_BELOW)


RARE_GENRE_COUNTRY_PAIRS_SQL = """
WITH g AS (SELECT title, unnest(genres) AS genre, countries FROM movies),
     gc AS (SELECT title, genre, unnest(countries) AS country FROM g)
SELECT genre, country, count(*)::BIGINT AS total, list_sort(list_distinct(list(title))) AS titles
FROM gc GROUP BY genre, country HAVING count(*) < 20
"""


def most_frequent_cast_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """The performer with the most cast appearances."""
    return D.most_frequent_element(_movies(spark, data_dir), "cast", "cast_member")


MOST_FREQUENT_CAST_MEMBER_SQL = """
SELECT cast_member, count(*)::BIGINT AS appearances
FROM (SELECT unnest("cast") AS cast_member FROM movies) WHERE cast_member IS NOT NULL
GROUP BY cast_member ORDER BY appearances DESC, cast_member LIMIT 1
"""

COMMENTER = "Tessa Quorin"


def commenter_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment by one commenter, with the title of its movie."""
    comments = _comments(spark, data_dir).where(F.col("name") == COMMENTER)
    movies = _movies(spark, data_dir).select("_id", "title")
    return comments.join(movies, comments["movie_id"] == movies["_id"], "inner").select(
        comments["_id"].alias("comment_id"), movies["title"], comments["text"].alias("comment")
    )


COMMENTER_MOVIE_TITLES_SQL = """
SELECT c._id AS comment_id, m.title, c.text AS comment
FROM movie_comments c JOIN movies m ON c.movie_id = m._id WHERE c.name = 'Tessa Quorin'
"""


def movies_with_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie with the array of its comments, empty when it has none."""
    movies = _movies(spark, data_dir).select("_id", "title")
    return D.lookup_nested(movies, _comments(spark, data_dir), "_id", "movie_id", "comments",
                           ["_id", "name", "text", "date"], "_id")


MOVIES_WITH_COMMENTS_SQL = """
SELECT m._id, m.title,
       coalesce(c.comments, []::STRUCT(_id VARCHAR, name VARCHAR, text VARCHAR, date TIMESTAMPTZ)[]) AS comments
FROM movies m LEFT JOIN (
  SELECT movie_id, list({'_id': _id, 'name': name, 'text': text, 'date': date} ORDER BY _id) AS comments
  FROM movie_comments WHERE movie_id IS NOT NULL GROUP BY movie_id) c ON c.movie_id = m._id
"""


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments whose movie is missing: the rows a lookup-and-unwind drops."""
    return D.orphans(_comments(spark, data_dir), _movies(spark, data_dir), "movie_id", "_id").select(
        "_id", "name", "movie_id"
    )


ORPHAN_COMMENTS_SQL = """
SELECT _id, name, movie_id FROM movie_comments c
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m._id = c.movie_id)
"""
