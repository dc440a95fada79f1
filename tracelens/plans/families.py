"""User families: users linked through the logical job names (job templates) they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.operators.graph import bipartite_components


def user_job_family_components(job_events: DataFrame) -> DataFrame:
    """Connected components of the user / logical-name graph, labelled by their smallest user.

    Users with no logical name form a family of their own. Columns: user_name, family,
    family_users.
    """
    users = job_events.where(F.col("user_name").isNotNull()).select("user_name").distinct()
    edges = job_events.where(F.col("user_name").isNotNull() & F.col("logical_job_name").isNotNull()).select(
        "user_name", "logical_job_name"
    )
    linked = bipartite_components(edges, "user_name", "logical_job_name")
    labels = users.join(linked.select("user_name", "label"), "user_name", "left").select(
        "user_name", F.coalesce("label", "user_name").alias("family")
    )
    sizes = labels.groupBy("family").agg(F.count("*").alias("family_users"))
    return labels.join(sizes, "family").select("user_name", "family", "family_users")
