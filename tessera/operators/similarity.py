"""Item-to-item cosine similarity over shared raters.

For items ``a < b`` and the users who rated both, with ratings ``x`` of ``a``
and ``y`` of ``b``::

    score = sum(x*y) / (sqrt(sum(x*x)) * sqrt(sum(y*y)))

The norms cover shared raters only, so this is not the cosine of the full item
columns. Plan shape: each user's ratings become one list, and the items are
dealt into groups. A group gets the list of every user who rated one of its
items, and one task makes and sums all pairs of the group. So no task holds
sums of pairs that other tasks sum too, and these pairs aren't shuffled. Pairs
of two popular items are few but made often: they are summed where the users'
lists are, and only the sums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import top_k


#: So many of the most rated items count as popular.
POPULAR_ITEMS = 1000


def _sums(lists: DataFrame, is_head) -> DataFrame:
    """Sums of each pair of an item ``i`` that passes ``is_head`` and an item ``j`` after it in a list."""
    def after(column):
        return F.slice(column, F.col("at") + 2, F.size(column))

    pairs = (lists.select("*", F.posexplode("items").alias("at", "i")).where(is_head)
             .select("group", "i", F.col("values")[F.col("at")].alias("x"),
                     F.inline(F.arrays_zip(after("items"), after("values"))).alias("j", "y"))
             .where(F.col("i") != F.col("j")))
    return (pairs.groupBy("group", "i", "j")
            .agg(F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
                 F.sum(F.col("y") * F.col("y")).alias("syy"), F.count(F.lit(1)).alias("pair_count")))


def pair_sums(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
              rating: str = "rating") -> DataFrame:
    """Per item pair (``item_a < item_b``): sum(xy), sum(x^2), sum(y^2) and the shared-rater count.

    Popular items come last in a user's list. Each other item is paired with
    those after it, and its group gets the list from there on.
    """
    # Twice the usual tasks: each has two hash tables, of partial and of final sums.
    groups = 2 * int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    r = (ratings.select(F.col(user).alias("u"), F.col(item).alias("i"), F.col(rating).cast("double").alias("r"))
         .where(F.col("u").isNotNull() & F.col("i").isNotNull()))
    popular = (r.groupBy("i").agg(F.count("r").alias("n")).orderBy(F.desc("n"), "i").limit(POPULAR_ITEMS)
               .select("i", F.lit(1).alias("popular")))
    marked = r.repartition("u").join(F.broadcast(popular), "i", "left").withColumn("popular", F.coalesce("popular", F.lit(0)))
    users = (marked.groupBy("u").agg(F.sort_array(F.collect_list(F.struct("popular", "i", "r"))).alias("rated"),
                                     F.count_if(F.col("popular") == 0).cast("int").alias("others"))
             .select(F.col("rated.i").alias("items"), F.col("rated.r").alias("values"), "others"))

    def group_of(i):
        return F.pmod(F.hash(i), F.lit(groups))

    def lists_from(position):
        return [F.slice(c, position, F.size(c)).alias(c) for c in ("items", "values")]

    first = F.array_position("groups", F.col("group")).cast("int")
    lists = (users.withColumn("groups", F.transform(F.slice("items", 1, F.col("others")), group_of))
             .select("*", F.explode(F.array_distinct("groups")).alias("group"))
             .select("group", (F.col("others") - first + 1).alias("others"), *lists_from(first))
             .where(F.size("items") > 1).repartitionById(groups, F.col("group")))
    popular_lists = users.select(F.lit(-1).alias("group"), *lists_from(F.col("others") + 1))
    sums = (_sums(lists, (F.col("at") < F.col("others")) & (group_of(F.col("i")) == F.col("group")))
            .unionByName(_sums(popular_lists, F.lit(True))))
    in_order = F.col("i") < F.col("j")
    return sums.select(F.least("i", "j").alias("item_a"), F.greatest("i", "j").alias("item_b"), "sxy",
                       F.when(in_order, F.col("sxx")).otherwise(F.col("syy")).alias("sxx"),
                       F.when(in_order, F.col("syy")).otherwise(F.col("sxx")).alias("syy"), "pair_count")


def cosine_score(sums: DataFrame) -> DataFrame:
    """Turn pair sums into the score; 0 when the denominator is 0."""
    denom = F.sqrt("sxx") * F.sqrt("syy")
    score = F.when(denom == 0, F.lit(0.0)).otherwise(F.col("sxy") / denom)
    return sums.withColumn("score", score)


def item_cosine_similarity(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                           rating: str = "rating") -> DataFrame:
    """Score and shared-rater count of every co-rated item pair."""
    return cosine_score(pair_sums(ratings, user, item, rating)).select(
        "item_a", "item_b", "score", "pair_count")


def neighbour_sums(ratings: DataFrame, target, user: str = "user_id", item: str = "movie_id",
                   rating: str = "rating") -> DataFrame:
    """Pair sums of one item against every other item it shares raters with.

    Only the target's raters are paired, so the work is linear in their
    ratings instead of quadratic in every user's. ``x`` is always the
    target's rating; pair sums are symmetric, so this equals the all-pairs
    result restricted to pairs containing the target.
    """
    r = ratings.select(F.col(user).alias("u"), F.col(item).alias("i"), F.col(rating).cast("double").alias("r"))
    t = r.where(F.col("i") == target).select("u", F.col("r").alias("x"))
    others = r.where(F.col("i") != target).select("u", F.col("i").alias("neighbour_id"), F.col("r").alias("y"))
    return (t.join(others, "u")
            .groupBy("neighbour_id")
            .agg(F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
                 F.sum(F.col("y") * F.col("y")).alias("syy"), F.count(F.lit(1)).alias("pair_count")))


def similar_items(ratings: DataFrame, target, min_score: float, min_count: int, k: int,
                  user: str = "user_id", item: str = "movie_id", rating: str = "rating") -> DataFrame:
    """Up to ``k`` neighbours of ``target`` with score > ``min_score`` and pair_count > ``min_count``.

    Ranked by falling score, falling pair_count, rising neighbour id.
    """
    scored = cosine_score(neighbour_sums(ratings, target, user, item, rating))
    kept = scored.where((F.col("score") > min_score) & (F.col("pair_count") > min_count))
    order = [F.desc("score"), F.desc("pair_count"), F.asc("neighbour_id")]
    return top_k(kept, order, k).select("rank", "neighbour_id", "score", "pair_count")
