"""Employee hierarchy traversal and entity resolution for member accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.text import folded
from lendlake.operators.chains import resolve_chains
from lendlake.operators.components import connected_components
from lendlake.operators.lookup import lookup_join
from lendlake.schema import ADDRESS_CHANGES, BRANCH, EMPLOYEES, MEMBERS
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import TableSource, open_tables


def management_chains(spark: SparkSession, source: TableSource) -> DataFrame:
    """Resolve each employee's chain of branch managers to its root.

    `ending` is 'top' if the root is their own manager and 'broken' if they have no known manager.
    `last_emp_id` is the root and `depth` is the number of hops to it. Both are null for a 'cycle'.
    """
    db = open_tables(spark, source)
    employees = db[EMPLOYEES]
    managers = db[BRANCH].join(
        employees.select(F.col("emp_id").alias("manager_id")), "manager_id"
    )
    emp_id = F.col("emp_id")
    manager_id = F.col("manager_id")
    ending = F.when(manager_id.isNull(), "broken").when(manager_id == emp_id, "top")
    edges = employees.join(managers, "branch_id", "left").select(
        emp_id, manager_id, ending
    )
    return resolve_chains(edges.toDF("node", "next", "ending")).select(
        F.col("node").alias("emp_id"),
        F.coalesce("ending", F.lit("cycle")).alias("ending"),
        F.col("last").alias("last_emp_id"),
        F.col("moves").cast("int").alias("depth"),
    )


def linked_member_accounts(spark: SparkSession, source: TableSource) -> DataFrame:
    """Group duplicate member accounts.

    Two accounts are linked if they have the same name and have ever had the same address, after
    normalizing case and whitespace. Each group is a connected component of these links, and its
    `group_id` is its smallest `member_id`.
    """
    db = open_tables(spark, source)
    members = db[MEMBERS]
    address_changes = (
        db[ADDRESS_CHANGES].select("member_id", "member_address").distinct()
    )
    names = members.select("member_id", "member_name")
    named_changes = lookup_join(
        address_changes, names, "member_id", "inner", spread_by="member_address"
    )
    name = folded("member_name")
    address = folded("member_address")
    match_keys = materialize(
        named_changes.unionByName(members.select(named_changes.columns))
        .filter((F.trim("member_name") != "") & (F.trim("member_address") != ""))
        .select("member_id", name.alias("name"), address.alias("address"))
    )
    # Link each account to the smallest id with the same name and address to avoid a pairwise join.
    duplicate_keys = (
        match_keys.groupBy("name", "address")
        .agg(F.min("member_id").alias("first"), F.max("member_id").alias("last"))
        .filter(F.col("first") != F.col("last"))
    )
    edges = lookup_join(
        match_keys, duplicate_keys, ["name", "address"], "inner", spread_by="member_id"
    )
    components = connected_components(edges.select("member_id", "first"))
    return members.join(
        components.withColumnRenamed("node", "member_id"), "member_id", "left"
    ).select(
        "member_id",
        F.coalesce("component", "member_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("accounts"),
    )
