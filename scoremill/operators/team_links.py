"""Connected components of teams linked by shared players."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremill.operators.skew import join_group_summary
from scoremill.schemas import require_columns
from scoremill.storage.scratch import materialize, temporary_folder


def linked_teams(events: DataFrame) -> DataFrame:
    """Return ``team, group_name, group_teams``, labeling each component by its minimum team name.

    A user in n teams adds n - 1 edges, from each other team to the minimum, instead of all pairs.
    """
    require_columns(events, "user", "team")
    valid_events = events.filter((F.col("user") != "") & (F.col("team") != ""))
    memberships = materialize(valid_events.select("user", "team").distinct())
    multi_team_users = (
        memberships.groupBy("user")
        .agg(F.min("team").alias("low"), F.count("*").alias("teams"))
        .filter(F.col("teams") > 1)
    )
    edges = join_group_summary(memberships, multi_team_users, ["user"]).select(
        F.col("team").alias("high"), "low"
    )
    roots = connected_components(edges.filter(F.col("high") != F.col("low")))

    default_labels = memberships.select("team", F.col("team").alias("group_name"))
    labels = (
        default_labels.union(roots)
        .groupBy("team")
        .agg(F.min("group_name").alias("group_name"))
    )
    sizes = roots.groupBy(F.col("low").alias("group_name")).agg(
        F.count("*").alias("others")
    )
    return join_group_summary(labels, sizes, ["group_name"], "left").select(
        "team", "group_name", (F.coalesce("others", F.lit(0)) + 1).alias("group_teams")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``high > low`` edges to one edge from each non-root node to its component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and long paths shrink geometrically.
    Each iteration is materialized to shared storage, which truncates the lineage and lets the job
    survive executor loss.
    """
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        edges = materialize(edges.distinct(), temp_dir)
        while not _is_star_forest(edges):
            edges = materialize(
                _small_star(materialize(_large_star(edges), temp_dir)), temp_dir
            )
        return materialize(edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's minimum neighbour, if it is smaller."""
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low").alias("least")).toDF("low", "least")
    )
    joined = join_group_summary(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined = join_group_summary(edges, min_neighbours, ["high"])
    return joined.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_unconverged = ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("unsettled")
    return endpoints.groupBy("node").agg(is_unconverged).filter("unsettled").isEmpty()
