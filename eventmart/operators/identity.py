"""Customer ids that belong together because they appear in the same sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.components import connected_components, staged

PLACEHOLDERS = ["0", "0.0", "null"]


def linked_customers(silver: DataFrame) -> DataFrame:
    """(user_id, group_id, group_size): ids that share a session id, directly or through others, form a group.

    Placeholder ids, blanks and case ignored, are left out. In every session each id is linked to the
    smallest one only, so a session with very many ids adds one link for each, never all pairs. A
    group is named after its smallest id by code point; an id without links is a group of its own.
    """
    known = silver.where(~F.lower(F.trim("user_id")).isin(PLACEHOLDERS))
    seen = staged(known.select("user_id", "session_id").distinct(), "session-users")
    smallest = seen.where("session_id IS NOT NULL").groupBy("session_id").agg(F.min("user_id").alias("smallest"))
    links = seen.join(smallest, "session_id").where("user_id <> smallest").select("user_id", "smallest").distinct()
    groups = connected_components(links)
    users = seen.select("user_id").distinct().join(groups, F.col("user_id") == F.col("node"), "left")
    users = users.select("user_id", F.coalesce("component", "user_id").alias("group_id"))
    sizes = users.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return users.join(sizes, "group_id").select("user_id", "group_id", "group_size")
