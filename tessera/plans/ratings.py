"""Jobs of the movie-rating feed: clean ratings, reports, similarity and ALS.

The feed holds re-ratings (same user and movie, later ``ts``), exact repeats
and ratings of movies missing from the catalogue. The current rating of a
(user, movie) pair is the one with the greatest ``ts``; it is picked with
``max_by(rating, ts)``, which keeps a hash aggregate with a map-side partial.
The catalogue is a bounded lookup and is broadcast only after its size is
checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.strings import strip
from tessera.operators.recommend import als_fit, als_grid_search as grid_search, als_predict, als_recommend
from tessera.operators.relational import join_lookup
from tessera.operators.similarity import item_cosine_similarity, similar_items
from tessera.session import shared_path, stored
from tessera.sources.files import scan_delimited
from tessera.sources.tables import SCHEMAS, read_table

CATALOGUE_BROADCAST_ROWS = 1_000_000
#: Ratings of one input split are dealt into this many parts.
PARTS_PER_SPLIT = 8


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the rating with the greatest ts."""
    return (ratings.groupBy("user_id", "movie_id")
            .agg(F.max_by("rating", "ts").alias("rating"), F.max("ts").alias("ts")))


def titles(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", strip("title").alias("title"))


def current_ratings(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated current ratings and the quarantine, as lazy frames.

    Ratings outside 1..5 are quarantined first; of the rest the newest per
    pair is kept; current ratings of movies missing from the catalogue are
    quarantined too.
    """
    valid = ratings.where(F.col("rating").between(1, 5))
    bad_rating = ratings.where(~F.col("rating").between(1, 5) | F.col("rating").isNull()) \
        .withColumn("reason", F.lit("bad_rating"))
    latest = latest_ratings(valid)
    known = join_lookup(latest, movies.select("movie_id", F.lit(True).alias("_known")), "movie_id",
                        CATALOGUE_BROADCAST_ROWS)
    good = known.where(F.col("_known").isNotNull()).select("user_id", "movie_id", "rating", "ts")
    unknown = (known.where(F.col("_known").isNull()).select("user_id", "movie_id", "rating", "ts")
               .withColumn("reason", F.lit("unknown_movie")))
    return good, bad_rating.select("user_id", "movie_id", "rating", "ts", "reason").unionByName(unknown)


def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows ratings_ingest writes, computed lazily."""
    good, _ = current_ratings(read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "movies"))
    return good


def ratings_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean rating table and its quarantine; returns the table as read back."""
    out = (out_dir or shared_path(spark, "ratings_ingest")).rstrip("/")
    good, bad = current_ratings(read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "movies"))
    good.write.mode("overwrite").parquet(f"{out}/ratings")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/ratings")


def merge_rating_batch(spark: SparkSession, table_path: str, batch: DataFrame, movies: DataFrame,
                       out_path: str, quarantine_path: str) -> DataFrame:
    """Apply a later batch of raw rows to a written clean table; the newest ts wins.

    The result equals ingesting all rows at once. It is written to ``out_path``
    (a new folder, since the input table is read while writing). The batch's
    rejected rows are added to the quarantine.
    """
    current = spark.read.parquet(table_path).select("user_id", "movie_id", "rating", "ts")
    good, bad = current_ratings(current.unionByName(batch.select("user_id", "movie_id", "rating", "ts")), movies)
    good.write.mode("overwrite").parquet(out_path)
    bad.write.mode("append").parquet(quarantine_path)
    return spark.read.parquet(out_path)


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (clean_ratings(spark, tables_dir).groupBy("rating")
            .agg(F.count(F.lit(1)).alias("rating_count")).orderBy("rating"))


def popular_movies(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Movies ranked by number of current ratings (unknown movies kept), with titles."""
    latest = latest_ratings(read_table(spark, tables_dir, "ratings"))
    counts = latest.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    named = join_lookup(counts, titles(read_table(spark, tables_dir, "movies")), "movie_id", CATALOGUE_BROADCAST_ROWS)
    ranked = named.select("movie_id", "title", "rating_count").orderBy(F.desc("rating_count"), F.asc("movie_id"))
    return ranked.limit(k) if k else ranked


def ratings_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_table(spark, tables_dir, "ratings")
    return r.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"),
                 F.count_distinct("movie_id").alias("movies"),
                 F.count_distinct("user_id", "movie_id").alias("pairs"))


def movie_pair_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine similarity of every co-rated movie pair over shared raters."""
    sims = item_cosine_similarity(clean_ratings(spark, tables_dir))
    return sims.select(F.col("item_a").alias("movie_a"), F.col("item_b").alias("movie_b"), "score", "pair_count")


def similar_movies(spark: SparkSession, tables_dir: str, movie_id: int = 1, min_score: float = 0.97,
                   min_count: int = 50, k: int = 10) -> DataFrame:
    """Neighbours of one movie above strict score and co-rating limits, with titles."""
    top = similar_items(clean_ratings(spark, tables_dir), movie_id, min_score, min_count, k)
    named = join_lookup(top, titles(read_table(spark, tables_dir, "movies"))
                        .withColumnRenamed("movie_id", "neighbour_id"), "neighbour_id", CATALOGUE_BROADCAST_ROWS)
    return named.select("rank", "neighbour_id", "title", "score", "pair_count").orderBy("rank")


def similar_movies_large(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The large-data variant: co-rating limit 1000 and fifty neighbours."""
    return similar_movies(spark, tables_dir, movie_id=1, min_score=0.97, min_count=1000, k=50)


def user_rating_history(spark: SparkSession, tables_dir: str, user_id: int | None = None) -> DataFrame:
    """All current ratings of one user (default: the smallest user id), with titles.

    The user id becomes a literal filter, so the scan skips row groups of other users.
    """
    raw = read_table(spark, tables_dir, "ratings")
    if user_id is None:
        user_id = raw.agg(F.min("user_id")).first()[0]
    mine = latest_ratings(raw.where(F.col("user_id") == F.lit(user_id)))
    return (join_lookup(mine, titles(read_table(spark, tables_dir, "movies")), "movie_id", CATALOGUE_BROADCAST_ROWS)
            .select("movie_id", "title", "rating", "ts"))


def split_of(ts: str = "ts"):
    """train for tens digit 0-5, validation for 6-7, test for 8-9."""
    digit = F.pmod(F.floor(F.col(ts) / 10), F.lit(10))
    return F.when(digit <= 5, "train").when(digit <= 7, "validation").otherwise("test")


def ratings_modulo_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = clean_ratings(spark, tables_dir)
    return r.select("user_id", "movie_id", "rating", split_of().alias("split"))


def ratings_per_user_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ratings per rater in each age group: truncated integer mean beside the exact one."""
    per_user = clean_ratings(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    raters = read_table(spark, tables_dir, "raters").select("user_id", "age")
    joined = raters.join(per_user, "user_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return (joined.groupBy("age").agg(F.count(F.lit(1)).alias("raters"), F.sum("n").alias("total"))
            .select("age", "raters", F.expr("total div raters").cast("bigint").alias("avg_int"),
                    (F.col("total") / F.col("raters")).alias("avg_exact")))


def movie_catalog_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split titles into name and year, and genre text into a list."""
    return parse_catalog(read_table(spark, tables_dir, "movies"))


def parse_catalog(movies: DataFrame) -> DataFrame:
    t = strip("title")
    pattern = r"^(.*) \((\d{4})\)$"
    has_year = t.rlike(pattern)
    name = F.when(has_year, strip(F.regexp_extract(t, pattern, 1))).otherwise(t)
    year = F.when(has_year, F.regexp_extract(t, pattern, 2).cast("int"))
    genres = F.when(F.col("genres") == "(no genres listed)", F.array().cast("array<string>")) \
        .otherwise(F.split("genres", r"\|", -1))
    return movies.select("movie_id", name.alias("name"), year.alias("year"), genres.alias("genres"))


def load_rating_file(spark: SparkSession, path: str) -> DataFrame:
    """Rating records ``user_id::movie_id::rating::ts`` without a header, with declared types."""
    return scan_delimited(spark, path, "::", SCHEMAS["ratings"])


def genre_taste(ratings: DataFrame, raters: DataFrame, movies: DataFrame) -> DataFrame:
    """How each age group rates each genre, from raw ratings.

    Ratings are summed per user, genre and age first, so counting distinct
    raters needs no second shuffle of single ratings. They are dealt by user into
    parts whose number grows with the input, so a task's memory does not.
    """
    parts = max(int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions")), PARTS_PER_SPLIT * ratings.rdd.getNumPartitions())
    clean, _ = current_ratings(ratings.repartition(parts, "user_id"), movies)
    kinds = parse_catalog(movies).select("movie_id", F.array_distinct(F.array_remove("genres", "")).alias("genres"))
    aged = clean.select("user_id", "movie_id", "rating").join(raters.select("user_id", "age"), "user_id")
    each = join_lookup(aged, kinds, "movie_id", CATALOGUE_BROADCAST_ROWS).select("user_id", "age", "rating", F.explode("genres").alias("genre"))
    users = each.groupBy("genre", "age", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    return users.groupBy("genre", "age").agg(
        F.sum("n").alias("rating_count"), F.count(F.lit(1)).alias("raters"), (F.sum("total") / F.sum("n")).alias("mean_rating"))


# -- factor models -------------------------------------------------------------

def _splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ratings with their split."""
    return clean_ratings(spark, tables_dir).withColumn("split", split_of())


def als_train_predict(spark: SparkSession, tables_dir: str, rank: int = 10, iterations: int = 20,
                      reg: float = 0.01) -> DataFrame:
    """Fit on the train split and score validation ratings whose user and movie were seen."""
    return _train_predict(stored(_splits(spark, tables_dir)), rank, iterations, reg)


def _train_predict(s: DataFrame, rank: int = 10, iterations: int = 20, reg: float = 0.01) -> DataFrame:
    """``s`` is a stored table, as it is read several times."""
    fm = als_fit(s.where(F.col("split") == "train"), rank, iterations, reg)
    valid = s.where(F.col("split") == "validation").select("user_id", "movie_id", "rating")
    return als_predict(fm, valid).select("user_id", "movie_id", "rating", "prediction")


def als_validation_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation error of the factor model beside that of always predicting the mean train rating."""
    s = stored(_splits(spark, tables_dir))
    mean = s.where(F.col("split") == "train").agg(F.avg("rating")).first()[0]
    if mean is None:
        return spark.range(1).select(F.lit(0).cast("bigint").alias("scored_rows"), F.lit(None).cast("double").alias("rmse"),
                                     F.lit(None).cast("double").alias("baseline_rmse"))
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("rating") - guess, F.lit(2))))
    return _train_predict(s).agg(
        F.count(F.lit(1)).alias("scored_rows"), error(F.col("prediction")).alias("rmse"), error(F.lit(mean)).alias("baseline_rmse"))


def als_recommend_top_k(spark: SparkSession, tables_dir: str, k: int = 10, users: DataFrame | None = None,
                        rank: int = 10, iterations: int = 20, reg: float = 0.01) -> DataFrame:
    """Top ``k`` movies for each train user (or the given users) from the trained model."""
    s = stored(_splits(spark, tables_dir))
    fm = als_fit(s.where(F.col("split") == "train"), rank, iterations, reg)
    return als_recommend(fm, k, users).select("user_id", "rank", "movie_id", "score")


def als_cold_start_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test ratings whose user or movie never occurs in train cannot be scored."""
    s = _splits(spark, tables_dir)
    train = s.where(F.col("split") == "train")
    test = s.where(F.col("split") == "test")
    seen_u = train.select("user_id").distinct().withColumn("_su", F.lit(True))
    seen_m = train.select("movie_id").distinct().withColumn("_sm", F.lit(True))
    flagged = test.join(seen_u, "user_id", "left").join(seen_m, "movie_id", "left")
    unscored = F.col("_su").isNull() | F.col("_sm").isNull()
    return (flagged.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(unscored).alias("unscored"))
            .withColumn("scored", F.col("test_rows") - F.col("unscored")))


def als_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick the ALS setting with the lowest validation RMSE and report its test RMSE."""
    s = _splits(spark, tables_dir)
    cols = ["user_id", "movie_id", "rating"]
    return grid_search(s.where(F.col("split") == "train").select(*cols),
                       s.where(F.col("split") == "validation").select(*cols),
                       s.where(F.col("split") == "test").select(*cols))


# -- reference SQL (DuckDB) ----------------------------------------------------

CLEAN_RATINGS_SQL = """
latest AS (
  SELECT user_id, movie_id, arg_max(rating, ts) AS rating, max(ts) AS ts
  FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY user_id, movie_id
),
clean AS (
  SELECT * FROM latest WHERE movie_id IN (SELECT movie_id FROM movies)
)"""

RATINGS_INGEST_SQL = "WITH " + CLEAN_RATINGS_SQL + "\nSELECT user_id, movie_id, rating, ts FROM clean"

RATING_HISTOGRAM_SQL = "WITH " + CLEAN_RATINGS_SQL + """
SELECT rating, CAST(COUNT(*) AS BIGINT) AS rating_count FROM clean GROUP BY rating ORDER BY rating"""

POPULAR_MOVIES_SQL = """
WITH latest AS (SELECT user_id, movie_id FROM ratings GROUP BY user_id, movie_id)
SELECT l.movie_id, regexp_replace(m.title, '^\\s+|\\s+$', '', 'g') AS title, CAST(COUNT(*) AS BIGINT) AS rating_count
FROM latest l LEFT JOIN movies m ON l.movie_id = m.movie_id
GROUP BY l.movie_id, m.title ORDER BY rating_count DESC, l.movie_id"""

RATINGS_DISTINCT_COUNTS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
       CAST(COUNT(DISTINCT movie_id) AS BIGINT) AS movies,
       CAST(COUNT(DISTINCT (user_id, movie_id)) AS BIGINT) AS pairs
FROM ratings"""

MOVIE_PAIR_SIMILARITY_SQL = "WITH " + CLEAN_RATINGS_SQL + """,
p AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, SUM(a.rating * b.rating) AS sxy,
         SUM(a.rating * a.rating) AS sxx, SUM(b.rating * b.rating) AS syy, COUNT(*) AS n
  FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  GROUP BY 1, 2
)
SELECT movie_a, movie_b,
       CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END AS score,
       CAST(n AS BIGINT) AS pair_count
FROM p"""


def similar_movies_sql(movie_id: int = 1, min_score: float = 0.97, min_count: int = 50, k: int = 10) -> str:
    return "WITH " + CLEAN_RATINGS_SQL + f""",
p AS (
  SELECT CASE WHEN a.movie_id = {movie_id} THEN b.movie_id ELSE a.movie_id END AS neighbour_id,
         SUM(a.rating * b.rating) AS sxy, SUM(a.rating * a.rating) AS sxx, SUM(b.rating * b.rating) AS syy,
         COUNT(*) AS n
  FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  WHERE a.movie_id = {movie_id} OR b.movie_id = {movie_id}
  GROUP BY 1
),
s AS (
  SELECT neighbour_id, CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END AS score,
         CAST(n AS BIGINT) AS pair_count
  FROM p
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, pair_count DESC, neighbour_id) AS INTEGER) AS rank,
       s.neighbour_id, regexp_replace(m.title, '^\\s+|\\s+$', '', 'g') AS title, score, pair_count
FROM s LEFT JOIN movies m ON m.movie_id = s.neighbour_id
WHERE score > {min_score} AND pair_count > {min_count}
ORDER BY rank LIMIT {k}"""


SIMILAR_MOVIES_SQL = similar_movies_sql()
SIMILAR_MOVIES_LARGE_SQL = similar_movies_sql(1, 0.97, 1000, 50)

USER_RATING_HISTORY_SQL = """
WITH u AS (SELECT min(user_id) AS id FROM ratings),
latest AS (
  SELECT movie_id, arg_max(rating, ts) AS rating, max(ts) AS ts
  FROM ratings WHERE user_id = (SELECT id FROM u) GROUP BY movie_id
)
SELECT l.movie_id, regexp_replace(m.title, '^\\s+|\\s+$', '', 'g') AS title, l.rating, l.ts
FROM latest l LEFT JOIN movies m ON l.movie_id = m.movie_id"""

RATINGS_MODULO_SPLIT_SQL = "WITH " + CLEAN_RATINGS_SQL + """
SELECT user_id, movie_id, rating,
       CASE WHEN ((ts // 10) % 10) <= 5 THEN 'train' WHEN ((ts // 10) % 10) <= 7 THEN 'validation'
            ELSE 'test' END AS split
FROM clean"""

RATINGS_PER_USER_BY_AGE_SQL = "WITH " + CLEAN_RATINGS_SQL + """,
n AS (SELECT user_id, COUNT(*) AS n FROM clean GROUP BY user_id),
j AS (SELECT r.age, coalesce(n.n, 0) AS n FROM raters r LEFT JOIN n ON r.user_id = n.user_id)
SELECT age, CAST(COUNT(*) AS BIGINT) AS raters, CAST(SUM(n) // COUNT(*) AS BIGINT) AS avg_int,
       CAST(SUM(n) AS DOUBLE) / COUNT(*) AS avg_exact
FROM j GROUP BY age"""

MOVIE_CATALOG_PARSE_SQL = """
WITH t AS (SELECT movie_id, regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS t, genres FROM movies)
SELECT movie_id,
       CASE WHEN regexp_matches(t, '^(.*) \\(([0-9]{4})\\)$')
            THEN regexp_replace(regexp_extract(t, '^(.*) \\(([0-9]{4})\\)$', 1), '^\\s+|\\s+$', '', 'g')
            ELSE t END AS name,
       CASE WHEN regexp_matches(t, '^(.*) \\(([0-9]{4})\\)$')
            THEN CAST(regexp_extract(t, '^(.*) \\(([0-9]{4})\\)$', 2) AS INTEGER) END AS year,
       CASE WHEN genres = '(no genres listed)' THEN CAST([] AS VARCHAR[]) ELSE string_split(genres, '|') END AS genres
FROM t"""

ALS_COLD_START_COUNT_SQL = "WITH " + CLEAN_RATINGS_SQL + """,
s AS (SELECT *, CASE WHEN ((ts // 10) % 10) <= 5 THEN 'train' WHEN ((ts // 10) % 10) <= 7 THEN 'validation'
            ELSE 'test' END AS split FROM clean),
tr AS (SELECT * FROM s WHERE split = 'train'),
te AS (SELECT * FROM s WHERE split = 'test')
SELECT CAST(COUNT(*) AS BIGINT) AS test_rows,
       CAST(count_if(user_id NOT IN (SELECT user_id FROM tr) OR movie_id NOT IN (SELECT movie_id FROM tr)) AS BIGINT)
         AS unscored,
       CAST(count_if(user_id IN (SELECT user_id FROM tr) AND movie_id IN (SELECT movie_id FROM tr)) AS BIGINT)
         AS scored
FROM te"""
