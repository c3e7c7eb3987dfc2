"""Rings of accounts that log in from shared addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.session import read_table, run_dir, write_table


def linked_accounts_of(logins: DataFrame, folder: str) -> DataFrame:
    """``user_id, group_id, accounts`` for every account with a successful login.

    Accounts with a login from the same address are in one group, and so are those that
    are linked through others. ``group_id`` is the smallest account of the group. Each
    address links its accounts to its smallest one, so an address that very many
    accounts use gives one link for each and not one for each pair. Missing and empty
    addresses link nobody. Steps are stored in ``folder``.
    """
    address = F.nullif(F.trim("ip"), F.lit(""))
    used = logins.where(F.trim("event_type") == "success").select("user_id", address.alias("ip")).distinct()
    used = write_table(used, folder, "addresses")
    known = used.where("ip IS NOT NULL")
    first = known.groupBy("ip").agg(F.min("user_id").alias("a"))
    links = known.join(first, "ip").select("a", F.col("user_id").alias("b")).where("a < b")
    groups = connected_components(links, folder).select(F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    accounts = used.select("user_id").distinct().join(groups, "user_id", "left")
    accounts = accounts.withColumn("group_id", F.coalesce("group_id", "user_id"))
    sizes = accounts.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    return accounts.join(sizes, "group_id").select("user_id", "group_id", "accounts")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every account that has logged in, linked by shared addresses."""
    return linked_accounts_of(read_table(spark, data_dir, "login_events"), run_dir(spark, "linked-accounts"))
