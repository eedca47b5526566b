"""Rating-feed jobs: reference SQL, targeted similarity against all pairs, and ALS invariants."""

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import similarity
from tessera.plans import ratings
from tests.conftest import assert_matches_sql, shuffled_rows

JOBS = [
    (ratings.clean_ratings, ratings.RATINGS_INGEST_SQL, False),
    (ratings.rating_histogram, ratings.RATING_HISTOGRAM_SQL, True),
    (ratings.popular_movies, ratings.POPULAR_MOVIES_SQL, True),
    (ratings.ratings_distinct_counts, ratings.RATINGS_DISTINCT_COUNTS_SQL, False),
    (ratings.movie_pair_similarity, ratings.MOVIE_PAIR_SIMILARITY_SQL, False),
    (ratings.similar_movies, ratings.SIMILAR_MOVIES_SQL, True),
    (ratings.similar_movies_large, ratings.SIMILAR_MOVIES_LARGE_SQL, True),
    (ratings.user_rating_history, ratings.USER_RATING_HISTORY_SQL, False),
    (ratings.ratings_modulo_split, ratings.RATINGS_MODULO_SPLIT_SQL, False),
    (ratings.ratings_per_user_by_age, ratings.RATINGS_PER_USER_BY_AGE_SQL, False),
    (ratings.movie_catalog_parse, ratings.MOVIE_CATALOG_PARSE_SQL, False),
    (ratings.als_cold_start_count, ratings.ALS_COLD_START_COUNT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, small_dir, job, sql, ordered):
    assert_matches_sql(job(spark, small_dir), sql, small_dir, ordered=ordered, rel=1e-9)


@pytest.mark.parametrize("job,sql,ordered", JOBS[:6], ids=[j[0].__name__ for j in JOBS[:6]])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, ordered=ordered, rel=1e-9)


def test_similar_movies_with_low_limits_matches_all_pairs(spark, small_dir):
    """The targeted neighbour search equals filtering the all-pairs table."""
    got = ratings.similar_movies(spark, small_dir, movie_id=3, min_score=0.5, min_count=2, k=1000)
    assert got.count() > 0
    assert_matches_sql(got, ratings.similar_movies_sql(3, 0.5, 2, 1000), small_dir, ordered=True)


def test_ingest_then_merge_equals_ingest_of_all(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/ratings.parquet")
    movies = spark.read.parquet(f"{small_dir}/movies.parquet")
    early, late = raw.where("ts < 1050000000"), raw.where("ts >= 1050000000")
    good, _ = ratings.current_ratings(early, movies)
    good.write.parquet(f"{scratch}/first")
    merged = ratings.merge_rating_batch(spark, f"{scratch}/first", late, movies, f"{scratch}/merged", f"{scratch}/rejects")
    whole = ratings.clean_ratings(spark, small_dir)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
    known = {r[0] for r in movies.select("movie_id").collect()}
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert rejects.count() > 0 and not known & {r["movie_id"] for r in rejects.where("reason = 'unknown_movie'").collect()}


def test_pair_similarity_laws(spark, small_dir):
    sims = ratings.movie_pair_similarity(spark, small_dir)
    assert sims.where("movie_a >= movie_b OR score <= 0 OR score > 1.0000000001").count() == 0


def test_pair_sums_shuffle_no_pairs(spark, no_broadcast, monkeypatch):
    """Twenty users with 60 movies of their own have 35,400 pairs, none of which is shared."""
    monkeypatch.setattr(similarity, "POPULAR_ITEMS", 10)
    rows = [(u, 100 * u + m, 1 + m % 5) for u in range(20) for m in range(60)]
    sums = similarity.pair_sums(spark.createDataFrame(rows, "user_id long, movie_id long, rating int"))
    assert shuffled_rows(sums) < 35_400 / 3
    assert sums.count() == 35_400


def test_pairs_of_popular_movies_are_summed_before_the_shuffle(spark, no_broadcast):
    """2,000 users rated the same three movies: their 6,000 ratings are shuffled, and few sums."""
    rows = [(u, m, 1 + (u + m) % 5) for u in range(2000) for m in range(3)]
    sums = similarity.pair_sums(spark.createDataFrame(rows, "user_id long, movie_id long, rating int"))
    assert shuffled_rows(sums) < 6_500
    assert {r["pair_count"] for r in sums.collect()} == {2000}


@pytest.mark.parametrize("popular", [0, 2, 1000])
def test_pair_sums_keep_odd_ratings(spark, monkeypatch, popular):
    """Missing users and movies have no pairs, missing ratings count as raters only, repeats count each time."""
    monkeypatch.setattr(similarity, "POPULAR_ITEMS", popular)
    rows = [(1, 1, 5), (1, 2, 3), (1, 2, 4), (1, 3, None), (2, 3, 2), (2, 1, 1), (2, 2, 0), (3, 3, 4), (3, 1, 2),
            (4, 2, 5), (None, 1, 4), (None, 2, 4), (5, None, 3), (5, 1, 3)]
    want = {}
    for u, a, x in rows:
        for v, b, y in rows:
            if u is not None and u == v and None not in (a, b) and a < b:
                old = want.get((a, b), (0, 0, 0, 0))
                new = (x * y if None not in (x, y) else 0, x * x if x is not None else 0, y * y if y is not None else 0, 1)
                want[a, b] = tuple(map(sum, zip(old, new)))
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int")
    got = similarity.pair_sums(df).select("item_a", "item_b", "sxy", "sxx", "syy", "pair_count").collect()
    assert len(got) == len(want) and {tuple(r[:2]): tuple(r[2:]) for r in got} == want
    assert similarity.pair_sums(df.limit(0)).count() == 0


def test_als_scores_seen_pairs_with_finite_values(spark, small_dir):
    scored = ratings.als_train_predict(spark, small_dir)
    split = ratings.ratings_modulo_split(spark, small_dir)
    train = split.where("split = 'train'")
    expected = (split.where("split = 'validation'")
                .join(train.select("user_id").distinct(), "user_id", "left_semi")
                .join(train.select("movie_id").distinct(), "movie_id", "left_semi"))
    assert scored.count() == expected.count()
    assert scored.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0


def test_als_regularised_variant_beats_the_mean(spark):
    """On the larger table set the rank-12, reg-0.1 variant beats predicting the train mean."""
    import os
    big = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = ratings.als_train_predict(spark, big, rank=12, reg=0.1)
    mean = ratings.ratings_modulo_split(spark, big).where("split = 'train'").agg(F.avg("rating")).first()[0]
    row = scored.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("model"),
                     F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2)).alias("base")).first()
    assert row["model"] < row["base"]


def test_als_recommend_shape(spark, small_dir):
    recs = ratings.als_recommend_top_k(spark, small_dir, k=5)
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.collect_list(F.struct("rank", "score")).alias("s"))
    assert per_user.where("n != 5").count() == 0
    for row in per_user.limit(50).collect():
        scores = [x["score"] for x in sorted(row["s"], key=lambda t: t["rank"])]
        assert all(a >= b for a, b in zip(scores, scores[1:]))


def test_genre_taste_parts_grow_with_the_input(spark):
    """Ratings in more splits are dealt by user into more parts."""
    ratings_of = spark.createDataFrame([(u, 1, 4, u) for u in range(80)], "user_id long, movie_id long, rating int, ts long").repartition(40)
    raters = spark.createDataFrame([(u, 25) for u in range(80)], "user_id long, age int")
    movies = spark.createDataFrame([(1, "One (1990)", "Drama|Drama|")], "movie_id long, title string, genres string")
    out = ratings.genre_taste(ratings_of, raters, movies)
    assert f"{40 * ratings.PARTS_PER_SPLIT})" in out._jdf.queryExecution().toString()
    assert [tuple(r) for r in out.collect()] == [("Drama", 25, 80, 80, 4.0)]


def test_current_ratings_are_found_once_for_a_model(spark, tiny_dir, monkeypatch):
    """Training, its mean and the validation rows all read one stored table."""
    tables, fit = [], ratings.als_fit
    monkeypatch.setattr(ratings, "als_fit", lambda train, *settings: tables.append(train) or fit(train, *settings))
    assert ratings.als_validation_rmse(spark, tiny_dir).first()["scored_rows"] > 0
    assert "Exchange" not in tables[0]._jdf.queryExecution().executedPlan().toString()


def test_als_grid_search_chooses_lowest(spark, tiny_dir):
    grid = ratings.als_grid_search(spark, tiny_dir).collect()
    assert len(grid) == 12
    chosen = [r for r in grid if r["chosen"]]
    assert len(chosen) == 1
    best = min(r["val_rmse"] for r in grid if r["val_rmse"] is not None)
    assert math.isclose(chosen[0]["val_rmse"], best)
    assert chosen[0]["test_rmse"] is not None
