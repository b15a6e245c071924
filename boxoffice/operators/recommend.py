"""Film recommendations from review marks, with alternating least squares.

Marks in the valid range (0 to 10) become explicit ratings, one per
customer and film (repeated reviews average).  Spark's ALS turns customers
and films into short taste vectors whose product predicts a mark.

Scoring every film for every customer would grow with their product.
Instead, customers are grouped by taste, all films are ranked once per group,
and a customer's own score decides among the best places of their group's
ranking that hold films new to them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.functions.keys import broadcast_if_small
from boxoffice.functions.numbering import numbered
from boxoffice.plans.workspace import join, stage

# Most rows of the films' rankings that are broadcast (about a hundred bytes each).
BROADCAST_PLACES = 500_000

# Best places of each ranking that every task holds. They are enough for all but the
# customers who have seen most films.
TOP_PLACES = 200

# Settings of ALS that are tried at the same time: one alone leaves cores idle.
TRIED_AT_ONCE = 3


def ratings(reviews: DataFrame) -> DataFrame:
    """``(id_customer, id_film, rating)`` from in-range marks."""
    valid = reviews.filter(F.col("mark").between(0, 10) & F.col("id_customer").isNotNull() & F.col("id_film").isNotNull())
    return valid.groupBy("id_customer", "id_film").agg(F.avg("mark").alias("rating"))


def with_numbers(data: DataFrame, folder: str) -> DataFrame:
    """Ratings with ``customer`` and ``film``: their ids numbered from 0, as ALS takes 32-bit ids only."""
    data = stage(data, join(folder, "unnumbered"))
    for column, number in (("id_customer", "customer"), ("id_film", "film")):
        ids = numbered(data.select(column).distinct(), number, join(folder, number))
        data = data.join(ids.withColumn(number, F.col(number).cast("int")), column)
    return stage(data, join(folder, "ratings"))


def centred(data: DataFrame, mean: float) -> DataFrame:
    """Ratings minus their mean: ALS has no bias term, so it models deviations from the mean."""
    return data.withColumn("rating", F.col("rating") - F.lit(mean))


def fit(
    train: DataFrame,
    ranks: tuple[int, ...] = (4, 10),
    regs: tuple[float, ...] = (0.1, 1.0, 5.0),
    max_iter: int = 10,
    seed: int = 7,
) -> ALSModel:
    """Fits ALS on explicit ratings, choosing rank and penalty on a validation share."""
    als = ALS(
        userCol="customer",
        itemCol="film",
        ratingCol="rating",
        maxIter=max_iter,
        coldStartStrategy="drop",
        seed=seed,
    )
    grid = ParamGridBuilder().addGrid(als.rank, list(ranks)).addGrid(als.regParam, list(regs)).build()
    search = TrainValidationSplit(
        estimator=als,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol="rating", metricName="rmse"),
        trainRatio=0.8,
        seed=seed,
        parallelism=TRIED_AT_ONCE,
    )
    return search.fit(train).bestModel


def seen_films(db: Mapping[str, DataFrame]) -> DataFrame:
    """``(id_customer, id_film)`` pairs a customer holds a ticket for or reviewed."""
    sold = db["tickets"].select("id_customer", "id_session")
    watched = sold.join(db["screenings"].select("id_session", "id_film"), "id_session").select("id_customer", "id_film")
    return watched.unionByName(db["reviews"].select("id_customer", "id_film")).distinct()


def _product(one: Column, other: Column, n: int) -> Column:
    return reduce(add, [one[i] * other[i] for i in range(n)])


def _vector(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def ranked_films(films: DataFrame, tastes: Sequence[Sequence[float]], path: str) -> DataFrame:
    """All films by predicted mark, once per taste: ``(taste_group, place, id_film, film_taste, group_score)``.

    ``taste_group`` is the position in ``tastes`` and ``place`` counts from 1.  One
    distributed sort orders all groups, so no task has to hold a whole ranking.
    """
    scores = F.array(
        *[F.struct(F.lit(g).alias("taste_group"), _product(F.col("film_taste").cast("array<double>"), _vector(t), len(t)).alias("score")) for g, t in enumerate(tastes)]
    )
    ordered = films.select("id_film", "film_taste", F.explode(scores).alias("s")).select(
        "s.taste_group", F.col("s.score").alias("group_score"), "id_film", "film_taste"
    ).orderBy("taste_group", F.desc("group_score"), "id_film")
    counted = numbered(ordered, "number", path)
    starts = counted.groupBy("taste_group").agg(F.min("number").alias("start"))
    return counted.join(F.broadcast(starts), "taste_group").select(
        "taste_group", (F.col("number") - F.col("start") + 1).alias("place"), "id_film", "film_taste", "group_score"
    )


def best_new_films(
    customers: DataFrame, places: DataFrame, seen: DataFrame, folder: str, k: int, choice: int, rank: int, mean: float
) -> DataFrame:
    """The best ``k`` films by own taste among a customer's places that hold films new to them.

    ``customers`` has ``(id_customer, taste, taste_group)``, ``places`` comes from
    :func:`ranked_films` and ``seen`` from :func:`seen_films`.  Customers without a taste
    (null) follow their group's.  Customers have as many
    places as they have seen films, and ``choice`` more.  Up to :data:`TOP_PLACES` they are
    compared within the customer's row; only customers with more are joined place by place.
    """
    places = places.withColumn("film_taste", F.col("film_taste").cast("array<double>"))
    tops = stage(
        places.where(F.col("place") <= TOP_PLACES)
        .groupBy("taste_group")
        .agg(F.sort_array(F.collect_list(F.struct("place", "id_film", "film_taste", "group_score"))).alias("top")),
        join(folder, "top_places"),
    )
    top_films = tops.select(F.explode("top.id_film").alias("id_film")).distinct()
    counts = seen.groupBy("id_customer").agg(F.count(F.lit(1)).alias("n_seen"))
    seen_tops = seen.join(F.broadcast(top_films), "id_film").groupBy("id_customer").agg(F.collect_list("id_film").alias("seen_top"))
    everyone = stage(
        customers.join(counts, "id_customer", "left")
        .join(seen_tops, "id_customer", "left")
        .select(
            "id_customer",
            F.col("taste").cast("array<double>").alias("taste"),
            "taste_group",
            (F.coalesce("n_seen", F.lit(0)) + choice).alias("n_places"),
            F.coalesce("seen_top", F.array().cast("array<bigint>")).alias("seen_top"),
        ),
        join(folder, "customers"),
    )

    def own_score(film_taste: Column) -> Column:
        return _product(F.col("taste"), film_taste, rank) + F.lit(mean)

    def entry(score: Column, id_film: Column) -> Column:
        return F.struct((-score).alias("minus"), id_film.alias("id_film"))

    within = everyone.where(F.col("n_places") <= TOP_PLACES).join(F.broadcast(tops), "taste_group")
    within = within.withColumn(
        "new", F.filter(F.slice("top", F.lit(1), F.col("n_places").cast("int")), lambda p: ~F.array_contains("seen_top", p["id_film"]))
    )
    by_group = F.transform(F.slice("new", 1, k), lambda p: entry(p["group_score"] + F.lit(mean), p["id_film"]))
    by_taste = F.slice(F.sort_array(F.transform("new", lambda p: entry(own_score(p["film_taste"]), p["id_film"]))), 1, k)
    few = within.select(
        "id_customer", F.posexplode(F.when(F.col("taste").isNull(), by_group).otherwise(by_taste)).alias("pos", "best")
    ).select("id_customer", "best.id_film", (-F.col("best.minus")).alias("score"), (F.col("pos") + 1).alias("rank"))

    beyond = everyone.where(F.col("n_places") > TOP_PLACES)
    their_films = seen.join(broadcast_if_small(beyond.select("id_customer")), "id_customer", "left_semi")
    asked = beyond.select("id_customer", "taste", "taste_group", F.explode(F.sequence(F.lit(1).cast("long"), "n_places")).alias("place"))
    scored = (
        asked.join(broadcast_if_small(places, BROADCAST_PLACES), ["taste_group", "place"])
        .join(their_films, ["id_customer", "id_film"], "left_anti")
        .select("id_customer", "id_film", F.coalesce(own_score(F.col("film_taste")), F.col("group_score") + F.lit(mean)).alias("score"))
    )
    order = Window.partitionBy("id_customer").orderBy(F.desc("score"), F.asc("id_film"))
    return few.unionByName(scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def film_recommendations(
    db: Mapping[str, DataFrame], folder: str, k: int = 5, groups: int = 16, choice: int = 20, **als
) -> DataFrame:
    """The best ``k`` unseen films for every customer: ``(id_customer, id_film, score, rank)``.

    Of the ranking of their group, customers get as many places as they have
    seen films, and ``choice`` more.  At least ``choice`` of these are new to them, if
    there are so many, and their own taste picks the best ``k``.  The rows
    compared thus grow with the films seen, not with customers times films.
    Customers without reviews have the average taste; without any valid
    review there are no recommendations.  Intermediate tables go to ``folder``.
    """
    data = with_numbers(ratings(db["reviews"]), folder)
    mean = data.agg(F.avg("rating")).first()[0]
    if mean is None:
        return data.sparkSession.createDataFrame([], "id_customer bigint, id_film bigint, score double, rank int")
    model = fit(centred(data, mean), **als)

    def tastes(factors: DataFrame, number: str, column: str, into: str) -> DataFrame:
        ids = data.select(number, column).distinct()
        return factors.select(F.col("id").alias(number), F.col("features").alias(into)).join(ids, number).drop(number)

    people = stage(tastes(model.userFactors, "customer", "id_customer", "taste"), join(folder, "customer_tastes"))
    points = people.withColumn("point", array_to_vector("taste"))
    clusters = KMeans(featuresCol="point", predictionCol="taste_group", k=groups, seed=7).fit(points)
    average = people.agg(*[F.avg(F.col("taste")[i]) for i in range(model.rank)]).first()
    centres = [*clusters.clusterCenters(), average]

    films = db["films"].select("id_film").where("id_film IS NOT NULL").distinct().join(
        tastes(model.itemFactors, "film", "id_film", "film_taste"), "id_film", "left"
    )
    films = films.withColumn("film_taste", F.coalesce("film_taste", _vector([0.0] * model.rank).cast("array<float>")))
    places = ranked_films(films, centres, join(folder, "ranked_films"))

    seen = stage(seen_films(db), join(folder, "seen_films"))
    customers = (
        db["viewers"].select("id_customer").where("id_customer IS NOT NULL").distinct()
        .join(clusters.transform(points).drop("point"), "id_customer", "left")
        .select(
            "id_customer",
            "taste",
            F.coalesce("taste_group", F.lit(len(centres) - 1)).alias("taste_group"),
        )
    )
    return best_new_films(customers, places, seen, folder, k, max(k, choice), model.rank, mean)


def heldout_rmse(reviews: DataFrame, folder: str, fraction: float = 0.2, seed: int = 11, **als) -> tuple[float, float]:
    """RMSE of ALS and of the training mean on a held-out share of ratings."""
    data = with_numbers(ratings(reviews), folder)
    train, test = data.randomSplit([1 - fraction, fraction], seed)
    mean = train.agg(F.avg("rating")).first()[0]
    model = fit(centred(train, mean), **als)
    scored = model.transform(test).withColumn("prediction", F.col("prediction") + F.lit(mean))
    err = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("mean"),
    ).first()
    return float(err["model"]), float(err["mean"])
