"""Graph jobs: businesses linked by shared addresses, and a reviewer-business ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.address import normalize_address
from ratelens.operators.graph import bipartite_components, random_walk_scores
from ratelens.plans.reviews import current_reviews
from ratelens.sources.listings import used_listing_rows
from ratelens.sources.tables import read_table


def address_clusters(lines: DataFrame) -> DataFrame:
    """Clusters of business ids joined by shared normalised addresses, directly or in chains.

    Addresses are compared after collapsing white space (no-break space
    included), trimming and lower-casing. ``cluster_id`` is the smallest
    business id of the cluster.
    """
    rows = used_listing_rows(lines).where(F.col("address") != "")
    links = rows.select("business_id", normalize_address("address").alias("addr"))
    labels = bipartite_components(links, node="business_id", group="addr")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("business_id", F.col("label").alias("cluster_id"), "cluster_size")


def address_clusters_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_clusters(read_table(spark, tables_dir, "business_lines"))


def review_graph_rank(review_lines: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Random-walk score of every business on the user-business review graph.

    One undirected edge per (user, business) with at least one current star
    review; users and businesses are separate nodes even when their ids match.
    """
    edges = current_reviews(review_lines, ("user_id", "business_id", "rating")).select(
        F.col("user_id").alias("left"), F.col("business_id").alias("right")
    )
    scores = random_walk_scores(edges, damping=damping, tol=tol)
    return scores.where(F.col("side") == "right").select(F.col("node").alias("business_id"), "degree", "score")


def review_graph_rank_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_graph_rank(read_table(spark, tables_dir, "review_lines"))
