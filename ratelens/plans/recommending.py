"""Recommend businesses to users from past star ratings.

An expected rating is the mean of all ratings, plus how far the business and the
user usually lie from it, plus how well the user's taste fits the business. The
last part is learned by matrix factorisation of what the first ones leave
unexplained.

No user is compared with every business. Users whose tastes point the same way share a list of the
businesses that suit them, of fixed length, and each user picks from that list. Users who
have reviewed too much of it get as many of the best-rated businesses as they have
reviews, and ten more, which always leaves ten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.rating import is_star
from ratelens.operators.numbering import number_rows
from ratelens.operators.ranking import top_k_per_group
from ratelens.operators.workspace import ensure_checkpoint_dir, scratch_dir, ship_library
from ratelens.plans.learning import SEED, held_out
from ratelens.plans.listings import business_upsert
from ratelens.plans.reviews import reduce_reviews, review_versions
from ratelens.sources.tables import read_table

BEST = 10
RANK = 8
# Users are grouped by the signs of so many taste factors, into at most 2^6 groups.
SIGNS = 6
LIST_LENGTH = 200
# So many ratings at the mean are added to those of each business and user.
PRIOR_RATINGS = 5.0


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _shrunk(ratings: DataFrame, key: str, rest: F.Column, name: str) -> DataFrame:
    return ratings.groupBy(key).agg((F.sum(rest) / (F.count(F.lit(1)) + F.lit(PRIOR_RATINGS))).alias(name))


class TasteModel:
    """Expected ratings as tables: ``users`` and ``businesses`` with their lean and factors, and the mean.

    Users and businesses without training ratings have a lean of 0 and no factors.
    """

    def __init__(self, mean: float, users: DataFrame, businesses: DataFrame, errors: DataFrame):
        self.mean, self.users, self.businesses, self.errors = mean, users, businesses, errors

    def save(self, path: str) -> None:
        """Write the model's tables, and its errors on held-out ratings beside those of the mean."""
        self.users.withColumn("mean", F.lit(self.mean)).write.parquet(f"{path}/users")
        self.businesses.write.parquet(f"{path}/businesses")
        self.errors.write.parquet(f"{path}/errors")


def learn_tastes(ratings: DataFrame, listings: DataFrame) -> TasteModel:
    """Fit the model to four fifths of ``user_id, business_id, rating`` and measure it on the rest.

    The businesses of the model are those of ``listings`` and those rated; ``position`` numbers the
    listed ones from the best-rated on.
    """
    spark = ratings.sparkSession
    ensure_checkpoint_dir(spark)
    split = _saved(ratings.withColumn("held_out", held_out(F.concat_ws("^", "user_id", "business_id"))), "rated-pairs")
    train = split.where("not held_out")
    mean = train.agg(F.avg("rating")).first()[0] or split.agg(F.avg("rating")).first()[0] or 3.0
    of_business = _shrunk(train, "business_id", F.col("rating") - mean, "business_lean")
    leaning = train.join(of_business, "business_id")
    of_user = _shrunk(leaning, "user_id", F.col("rating") - mean - F.col("business_lean"), "user_lean")

    known = listings.select("business_id", F.lit(True).alias("listed")).join(of_business, "business_id", "full")
    known = known.select("business_id", F.coalesce("listed", F.lit(False)).alias("listed"), F.coalesce("business_lean", F.lit(0.0)).alias("business_lean"))
    in_order = known.orderBy(F.desc("listed"), F.desc("business_lean"), "business_id")
    businesses = number_rows(in_order, scratch_dir(spark, "business-numbers"), "position")
    everyone = split.select("user_id").distinct().join(of_user, "user_id", "left").fillna(0.0, ["user_lean"])
    users = number_rows(everyone, scratch_dir(spark, "user-numbers"), "user_no")

    rest = F.col("rating") - mean - F.col("business_lean") - F.col("user_lean")
    numbered = split.join(users, "user_id").join(businesses, "business_id").withColumn("rest", rest)
    numbered = _saved(numbered.select(F.col("user_no").cast("int"), F.col("position").cast("int"), "rest", "rating", "held_out"), "taste-examples")
    if numbered.where("not held_out").isEmpty():
        no_factors = F.lit(None).cast("array<float>").alias("factors")
        return TasteModel(mean, users.select("*", no_factors), businesses.select("*", no_factors), taste_errors(numbered.withColumn("fit", F.lit(0.0)), mean))
    als = ALS(rank=RANK, maxIter=8, regParam=0.3, userCol="user_no", itemCol="position", ratingCol="rest", seed=SEED)
    model = als.fit(numbered.where("not held_out"))
    fitted = model.transform(numbered.where("held_out")).withColumn("fit", F.nanvl("prediction", F.lit(0.0)))
    return TasteModel(
        mean,
        _saved(users.join(model.userFactors.toDF("user_no", "factors"), "user_no", "left"), "user-tastes"),
        _saved(businesses.join(model.itemFactors.toDF("position", "factors"), "position", "left"), "business-tastes"),
        taste_errors(fitted, mean),
    )


def taste_errors(fitted: DataFrame, mean: float) -> DataFrame:
    """Root mean squared error on held-out ratings: of the model, and of always expecting the mean."""
    expected = F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("rating") - F.col("rest") + F.col("fit")))
    return fitted.where("held_out").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("rating") - expected) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("rating") - mean) ** 2)).alias("rmse_of_mean"),
    )


def taste_group(factors: F.Column) -> F.Column:
    """Number of the users' group: the signs of the first factors, 0 for users without factors."""
    signs = [F.when(F.get(factors, F.lit(i)) > 0, 1 << i).otherwise(0) for i in range(SIGNS)]
    return sum(signs, F.lit(0))


def lists_by_taste(model: TasteModel, length: int) -> DataFrame:
    """``taste, place, business_id, position, lean, factors``: the listed businesses that suit each group's mean taste."""
    spark = model.users.sparkSession
    ship_library(spark)
    means = [F.avg(F.coalesce(F.get("factors", F.lit(i)), F.lit(0.0))) for i in range(RANK)]
    groups = model.users.groupBy(taste_group(F.col("factors")).alias("taste")).agg(F.array(*means).alias("means")).collect()
    tastes, centres = np.array([g["taste"] for g in groups]), np.array([g["means"] for g in groups]).reshape(-1, RANK)

    def best_here(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = {}
        for batch in batches:
            factors = np.array([f if f is not None else [0.0] * RANK for f in batch["factors"]], float).reshape(-1, RANK)
            for taste, fits in zip(tastes, centres @ factors.T + batch["business_lean"].to_numpy()):
                scored = pd.concat([kept.get(taste), batch.assign(taste=taste, fits=fits)])
                kept[taste] = scored.sort_values(["fits", "business_id"], ascending=[False, True]).head(length)
        yield from kept.values()

    schema = "business_id string, position long, business_lean double, factors array<float>, taste int, fits double"
    rows = model.businesses.where("listed").select("business_id", "position", "business_lean", "factors")
    return top_k_per_group(rows.mapInPandas(best_here, schema), ["taste"], [F.desc("fits"), F.col("business_id")], length, "place")


def recommend(model: TasteModel, reviewed: DataFrame, best: int = BEST, length: int = LIST_LENGTH) -> DataFrame:
    """The ``best`` unreviewed listings of every user: ``user_id, rank, business_id, predicted``.

    ``reviewed`` holds distinct ``user_id, business_id``. Ties go to the first business id.
    """
    spark = reviewed.sparkSession
    lists = _saved(lists_by_taste(model, length), "taste-lists")
    users = model.users.select("user_id", "user_lean", "factors", taste_group(F.col("factors")).alias("taste"))
    # A user's reviews count here only as far as they are in the user's list, so they are no more than that.
    in_lists = reviewed.join(users.select("user_id", "taste"), "user_id").join(lists.select("taste", "business_id", "place"), ["taste", "business_id"])
    seen = in_lists.groupBy("user_id").agg(F.collect_list("place").alias("seen"))

    # At most 64 lists of fixed length.
    offers = {}
    for taste, rows in lists.toPandas().sort_values("place").groupby("taste"):
        factors = np.array([f if f is not None else [0.0] * RANK for f in rows["factors"]], float)
        offers[taste] = rows["business_id"].to_numpy(), rows["business_lean"].to_numpy(), factors
    shared, mean = spark.sparkContext.broadcast(offers), model.mean

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for user in batch.itertuples(index=False):
                ids, leans, factors = shared.value.get(user.taste, (np.array([]), np.array([]), np.zeros((0, RANK))))
                expected = mean + user.user_lean + leans + (factors @ user.factors if user.factors is not None else 0)
                if user.seen is not None:
                    expected[np.asarray(user.seen) - 1] = -np.inf
                order = np.lexsort((ids, -expected))[:best]
                order = order[np.isfinite(expected[order])]
                out.append((user.user_id, ids[order].tolist(), expected[order].tolist()))
            yield pd.DataFrame(out, columns=["user_id", "ids", "expected"])

    picks = users.join(seen, "user_id", "left").mapInPandas(pick, "user_id string, ids array<string>, expected array<double>")
    picks = _saved(picks, "picks")
    chosen = F.posexplode(F.arrays_zip("ids", "expected")).alias("at", "pick")
    found = picks.where(F.size("ids") == best).select("user_id", chosen).select(
        "user_id", (F.col("at") + 1).alias("rank"), F.col("pick.ids").alias("business_id"), F.col("pick.expected").alias("expected")
    )

    short = picks.where(F.size("ids") < best).select("user_id").join(users, "user_id")
    n_reviewed = reviewed.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    listed = model.businesses.where("listed").select("position", "business_id", "business_lean", F.col("factors").alias("offered"))
    more = short.join(n_reviewed, "user_id").select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") + best - 1)).alias("position"))
    more = more.join(listed, "position").join(reviewed, ["user_id", "business_id"], "left_anti")
    fit = F.aggregate(F.zip_with("factors", "offered", lambda a, b: (a * b).cast("double")), F.lit(0.0), lambda total, x: total + x)
    more = more.select("user_id", "business_id", (mean + F.col("user_lean") + F.col("business_lean") + F.coalesce(fit, F.lit(0.0))).alias("expected"))
    more = top_k_per_group(more, ["user_id"], [F.desc("expected"), F.col("business_id")], best)
    predicted = F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("expected"))).alias("predicted")
    return found.unionByName(more).select("user_id", "rank", "business_id", predicted)


def recommend_businesses(review_lines: DataFrame, business_lines: DataFrame, model_path: str | None = None) -> DataFrame:
    """Ten listings for every user with a star rating, best first, none of which the user has reviewed.

    With ``model_path`` the model is saved there, with its error on held-out ratings
    beside that of always expecting the mean.
    """
    current = reduce_reviews(review_versions(review_lines), ("user_id", "business_id", "rating"))
    current = _saved(current.select("user_id", "business_id", "rating"), "ratings")
    pairs = current.where(is_star("rating")).groupBy("user_id", "business_id").agg(F.avg("rating").alias("rating"))
    model = learn_tastes(pairs, business_upsert(business_lines))
    if model_path:
        model.save(model_path)
    return recommend(model, current.select("user_id", "business_id").distinct())


def recommend_businesses_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "review_lines"), read_table(spark, tables_dir, "business_lines")
    return recommend_businesses(*lines, scratch_dir(spark, "taste-model"))
