"""Identity resolution: find customer accounts that belong to the same person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    length,
    regexp_replace,
    translate,
    trim,
    when,
)

from salesmart.operators.components import connected_components
from salesmart.operators.spread import with_group_minimum, with_group_size

_MIN_PHONE_DIGITS = 7


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customer accounts that are transitively linked by shared emails or phone numbers.

    ``cluster_id`` is the cluster's minimum customer id. Each account links only to the minimum id
    with the same contact, so an email shared by thousands adds just one edge per account.
    """
    match_keys = explode(array(_email_key(), _phone_key())).alias("contact")
    contacts = customers.select("customer_id", match_keys).where(isnotnull("contact"))
    edges = with_group_minimum(contacts, "contact", "customer_id", "first")
    components = connected_components(edges, "customer_id", "first").toDF(
        "customer_id", "lowest"
    )
    cluster_id = coalesce("lowest", "customer_id").alias("cluster_id")
    clusters = customers.join(components, "customer_id", "left").select(
        "customer_id", cluster_id
    )
    return with_group_size(clusters, "cluster_id", "customer_id", "cluster_size")


def _email_key() -> Column:
    """Normalize the email into a match key. Requiring an @ prevents collisions with phone keys."""
    normalized = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    return when(col("email").contains("@"), normalized)


def _phone_key() -> Column:
    digits = regexp_replace("phone", "[^0-9]", "")
    return when(length(digits) >= _MIN_PHONE_DIGITS, digits)
