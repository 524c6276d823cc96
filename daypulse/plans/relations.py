"""What belongs together: devices with the users on them, and items with the devices that clicked them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.operators.applog import events, startups
from daypulse.operators.components import connected_components
from daypulse.operators.overlaps import most_alike
from daypulse.plans.actions import CLICK
from daypulse.session import stable
from daypulse.sources import tables

DEVICE, USER = "d", "u"  # begin a member's name; devices sort first, so a group is named by its smallest device


def device_user_groups(spark: SparkSession, tables_dir: str, days: int = 2) -> DataFrame:
    """Every device with its group of devices and users, to count people instead of devices.

    A device and a user are linked when they start the app together on at least ``days`` dates, so a log-in on a borrowed
    device links nothing. Chains of links make a group, however long they are.
    """
    ups = stable(startups(tables.log_messages(spark, tables_dir)).select("mid", "uid", "date").distinct())
    together = ups.where(F.col("uid") != "").groupBy("mid", "uid").agg(F.count("*").alias("days")).where(F.col("days") >= days)
    members = connected_components(together.select(F.concat(F.lit(DEVICE), "mid").alias("a"), F.concat(F.lit(USER), "uid").alias("b")))
    is_device = F.col("id").startswith(DEVICE)
    groups = members.groupBy("component").agg(F.count_if(is_device).alias("devices"), F.count_if(~is_device).alias("users"))
    grouped = members.where(is_device).join(groups, "component").select(
        F.expr("substring(id, 2)").alias("mid"), F.expr("substring(component, 2)").alias("group_mid"), "devices", "users"
    )
    return ups.select("mid").distinct().join(grouped, "mid", "left").select(
        "mid", F.coalesce("group_mid", "mid").alias("group_mid"),
        F.coalesce("devices", F.lit(1)).alias("devices"), F.coalesce("users", F.lit(0)).alias("users"),
    )


def similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten items to recommend beside each item: those whose clicking devices overlap most with its own."""
    clicks = events(tables.log_messages(spark, tables_dir)).where(F.col("evid") == CLICK)
    return most_alike(clicks, "itemid", "mid").select(
        F.col("item").alias("itemid"), "rank", F.col("other").alias("other_itemid"), F.col("shared").alias("shared_devices"), "similarity"
    )
