"""Identity resolution: group the buyer profiles that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.functions.text import or_default
from footlights.operators.components import connected_components
from footlights.operators.joins import lookup
from footlights.plans.datasets import Datasets
from footlights.session import checkpoint_frame

CONTACT_FIELDS = ("email", "phone")


def resolve_identities(profiles: DataFrame) -> DataFrame:
    """Return each profile's buyer_id (the minimum client_id in its group) and group size.

    Contact details are hashed before checkpointing and are excluded from the output.
    """

    def hash_contact(field: str) -> Column:
        return F.when(
            F.col(field) != "", F.sha2(F.concat(F.lit(f"{field}:"), field), 256)
        )

    contact_hashes = F.array_compact(F.array(*map(hash_contact, CONTACT_FIELDS)))
    profiles = checkpoint_frame(
        profiles.select("client_id", contact_hashes.alias("contacts"))
    )
    contacts = profiles.select("client_id", F.explode("contacts").alias("contact"))
    components = connected_components(contacts, "client_id", "contact")
    linked_counts = components.groupBy(F.col("root").alias("buyer_id")).agg(
        F.count("*").alias("others")
    )
    buyers = profiles.join(components, "client_id", "left").select(
        "client_id", F.coalesce("root", "client_id").alias("buyer_id")
    )
    group_size = (or_default("others", 0) + 1).alias("group_size")
    return lookup(buyers, linked_counts, "buyer_id").select(
        "client_id", "buyer_id", group_size
    )


def buyer_identity_groups(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group buyer profiles linked directly or transitively by a shared email or phone number."""
    return resolve_identities(Datasets(spark, input_dir, warehouse_dir).clients())
