"""Identity resolution for related customer records with different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import email_key, phone_key
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize


def resolve_identity_groups(customers: DataFrame) -> DataFrame:
    """Group customer ids that are transitively connected by shared emails or phone numbers.

    ``group_id`` is the lowest id in the group. Each id is linked only to the lowest id with the
    same contact, so an address shared by millions creates one edge per customer, not per pair.
    """
    # Email keys contain "@" and phone keys never do, so they can share a column without collisions.
    contact_keys = F.array(email_key(F.col("email")), phone_key(F.col("phone")))
    exploded_contacts = customers.select(
        "customer_id", F.explode(contact_keys).alias("contact")
    ).dropna()
    contacts = materialize(exploded_contacts.distinct(), "contacts")
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(
            F.min("customer_id").alias("lowest_id"),
            F.max("customer_id").alias("highest_id"),
        )
        .where(F.col("lowest_id") < F.col("highest_id"))
    )
    edges = lookup_join(contacts, shared_contacts, "contact", row_id="customer_id")
    components = find_connected_components(edges.select("customer_id", "lowest_id"))

    members = components.toDF("customer_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    linked_customers = lookup_join(
        members, group_sizes, "group_id", row_id="customer_id"
    ).unionByName(group_sizes.withColumn("customer_id", F.col("group_id")))
    return (
        customers.select("customer_id")
        .distinct()
        .join(linked_customers, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
