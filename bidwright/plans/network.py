"""Consumer similarity graph jobs. A user's preference vector is the sum of their interest vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.vectors import is_nonzero
from bidwright.operators.communities import find_communities
from bidwright.operators.embedding import sum_vectors_by
from bidwright.operators.graph import (
    DAMPING,
    DirectedEdges,
    to_bidirectional_edges,
    connected_components,
    iterate,
)
from bidwright.operators.joins import LookupTable
from bidwright.operators.neighbours import (
    close_neighbours,
    nearest_neighbours,
    similar_pairs,
    with_taste,
)
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize, resolve_output_folder
from bidwright.storage.tables import store

# Two users share an edge if the cosine similarity of their preference vectors is strictly above this.
LINK_THRESHOLD = 0.99


def build_preference_vectors(inputs: Inputs) -> DataFrame:
    """Return `uid` and `vec` for every user with a nonzero preference vector, materialized for reuse."""
    return materialize(sum_vectors_by(inputs.ticks(), "uid").filter(is_nonzero()))


def consumer_network_edges(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    threshold: float = LINK_THRESHOLD,
) -> DataFrame:
    """Write every user pair with cosine similarity above `threshold` to `links`. The search is exact."""
    return store(
        similar_pairs(build_preference_vectors(Inputs(spark, data)), threshold),
        f"{resolve_output_folder(spark, out_dir)}/links",
    )


def consumer_network_segments(
    spark: SparkSession, data: Locations, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Assign users to market segments: the graph's connected components, each identified by its smallest uid."""
    user_nodes, representatives = _deduplicate_preferences(
        build_preference_vectors(Inputs(spark, data))
    )
    components = connected_components(
        similar_pairs(representatives, threshold).selectExpr("uid_a AS a", "uid_b AS b")
    )
    labelled = LookupTable(components, "node").join(user_nodes, "left")
    return _assign_group_ids(
        labelled.select("uid", F.coalesce("component", "node").alias("label")),
        "segment",
    )


def consumer_influence_rank(
    spark: SparkSession,
    data: Locations,
    threshold: float = LINK_THRESHOLD,
    steps: int = 20,
) -> DataFrame:
    """Compute PageRank over `steps` iterations for users with at least one edge. The ranks sum to 1."""
    user_nodes, representatives = _deduplicate_preferences(
        build_preference_vectors(Inputs(spark, data))
    )
    # Users with the same `taste` key collapse into one node. An edge's `weight` is the number of users in `src`
    # adjacent to each user in `dst`; self-loops account for the edges between users of the same node.
    node_sizes = representatives.selectExpr("uid AS src", "n_users AS weight")
    cross_edges = LookupTable(node_sizes, "src").join(
        to_bidirectional_edges(
            similar_pairs(representatives, threshold).drop("score"), "uid_a", "uid_b"
        )
    )
    self_loops = node_sizes.filter("weight > 1").selectExpr(
        "src", "src AS dst", "weight - 1 AS weight"
    )
    edges = DirectedEdges(cross_edges.unionByName(self_loops))
    degrees = edges.weight_into().toDF("node", "n_links")
    n_linked_users = (
        representatives.join(degrees, F.col("uid") == F.col("node"))
        .agg(F.sum("n_users"))
        .collect()[0][0]
    )
    uniform_rank = 1 / (n_linked_users or 1)

    def update_ranks(ranks: DataFrame) -> DataFrame:
        contributions = edges.carry(
            ranks.selectExpr("node", "influence / n_links AS share", "1L AS n_links")
        )
        influence_expr = (
            f"{(1 - DAMPING) * uniform_rank}D + {DAMPING}D * share AS influence"
        )
        return contributions.selectExpr("node", "n_links", influence_expr)

    ranks = materialize(
        iterate(
            degrees.withColumn("influence", F.lit(uniform_rank)), update_ranks, steps
        )
    )
    return (
        LookupTable(ranks, "node")
        .join(user_nodes)
        .select("uid", "n_links", "influence")
    )


def consumer_communities(
    spark: SparkSession, data: Locations, k: int = 10
) -> DataFrame:
    """Detect broad communities in the `k`-nearest-neighbour graph of user preference vectors."""
    users = build_preference_vectors(Inputs(spark, data))
    edges = materialize(
        to_bidirectional_edges(
            close_neighbours(users, k), "uid", "other_uid"
        ).distinct()
    )
    labels = find_communities(edges, users.selectExpr("uid AS node"))
    return _assign_group_ids(labels.withColumnRenamed("node", "uid"), "community")


def approx_lookalike_users(
    spark: SparkSession, data: Locations, k: int = 10, reach: float = 0.6
) -> DataFrame:
    """Return each user's `k` nearest neighbours with exact scores. A `reach` below 1 may reduce recall."""
    neighbours = nearest_neighbours(
        build_preference_vectors(Inputs(spark, data)), k, reach
    )
    return neighbours.select("uid", "place", "other_uid", "score")


def _deduplicate_preferences(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep one representative user per `taste` key to avoid pairwise comparisons among duplicates.

    Returns the mapping from `uid` to representative `node`, and the representatives with their `vec` and `n_users`.
    """
    keyed_users = with_taste(users)
    agg_exprs = [
        F.min("uid").alias("uid"),
        F.min_by("vec", "uid").alias("vec"),
        F.count("*").alias("n_users"),
    ]
    representatives = materialize(keyed_users.groupBy("taste").agg(*agg_exprs))
    user_nodes = LookupTable(
        representatives.selectExpr("taste", "uid AS node"), "taste"
    ).join(keyed_users)
    return user_nodes.select("uid", "node"), representatives.drop("taste")


def _assign_group_ids(labelled: DataFrame, group_col: str) -> DataFrame:
    labelled = materialize(labelled)
    groups = labelled.groupBy("label").agg(
        F.min("uid").alias(group_col), F.count("*").alias(f"{group_col}_size")
    )
    return LookupTable(groups, "label").join(labelled).drop("label")
