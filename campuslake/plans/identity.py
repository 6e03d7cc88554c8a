"""Contacts that are the same person, linked through a shared email or old-CRM id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.operators.graph import connected_components
from campuslake.sources.tables import scan_table


def normalised_email(c: str = "email") -> F.Column:
    """Email with surrounding white space (Unicode) removed and lower-cased; null when blank."""
    trimmed = F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")
    return F.nullif(F.lower(trimmed), F.lit(""))


def contact_identity_clusters(contacts: DataFrame) -> DataFrame:
    """One row per contact with its cluster (least VId of the connected contacts) and cluster size."""
    by_email = contacts.select(F.col("VId").alias("node"), F.concat(F.lit("e:"), normalised_email()).alias("key"))
    by_amo = contacts.select(F.col("VId").alias("node"), F.concat(F.lit("a:"), F.col("amo_id").cast("string")).alias("key"))
    memberships = by_email.unionByName(by_amo).where(F.col("key").isNotNull())
    comp = connected_components(contacts.select(F.col("VId").alias("node")), memberships)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("VId"), F.col("component").alias("cluster_id"),
                                                 "cluster_size")


def contact_identity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return contact_identity_clusters(scan_table(spark, root, "crm_contacts"))


# Reference SQL (DuckDB): reachability by recursion over shared keys, then the least reachable id.
CONTACT_IDENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE m AS (
  SELECT VId AS node, 'e:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS key FROM crm_contacts
  WHERE nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
  UNION SELECT VId, 'a:' || CAST(amo_id AS VARCHAR) FROM crm_contacts WHERE amo_id IS NOT NULL
), reach(node, label) AS (
  SELECT VId, VId FROM crm_contacts
  UNION
  SELECT m2.node, r.label FROM reach r JOIN m m1 ON m1.node = r.node JOIN m m2 ON m2.key = m1.key
), comp AS (SELECT node, min(label) AS cluster_id FROM reach GROUP BY 1)
SELECT node AS VId, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
"""
