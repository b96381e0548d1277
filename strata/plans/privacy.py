"""Personal data in customer tables: classification and masking for wide access.

Analysts without clearance read the masked table; the columns that identify
a person are replaced by masks that keep what reports need (the initial, the
email domain) and a keyed hash that still joins and counts distinct people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Classification of the customer dimension's columns.
PII_CLASSIFICATION = {
    "customer_id": "pseudonymous_key",
    "full_name": "direct_identifier",
    "email": "direct_identifier",
    "city": "quasi_identifier",
    "state": "quasi_identifier",
    "region": "non_personal",
    "created_at": "non_personal",
    "updated_at": "non_personal",
}

MASKED_CUSTOMER_COLUMNS = (
    "customer_id", "full_name_masked", "email_masked", "email_domain", "email_hash",
    "city", "state", "region", "created_at", "updated_at",
)


def mask_name(name: Column) -> Column:
    """Keep the initial of each word: 'Ada Lovelace' gives 'A*** L***'."""
    words = F.split(name, " ")
    masked = F.transform(words, lambda w: F.when(F.length(w) > 0, F.concat(F.substring(w, 1, 1), F.lit("***"))).otherwise(w))
    return F.when(name.isNull(), None).otherwise(F.array_join(masked, " "))


def email_domain(email: Column) -> Column:
    at = F.instr(email, "@")
    return F.when(at > 0, F.lower(F.substring_index(email, "@", -1)))


def mask_email(email: Column) -> Column:
    """First character and domain: 'ada@example.com' gives 'a***@example.com';
    text that is not an address is fully masked."""
    domain = email_domain(email)
    return F.when(email.isNull(), None).when(
        domain.isNotNull(), F.concat(F.substring(email, 1, 1), F.lit("***@"), domain)
    ).otherwise(F.lit("***"))


def email_hash(email: Column, salt: str) -> Column:
    """SHA-256 of the salted, trimmed and lower-cased address."""
    return F.when(email.isNotNull(), F.sha2(F.concat(F.lit(salt), F.lower(F.trim(email))), 256))


def mask_customer_pii(dim_customer: DataFrame, salt: str) -> DataFrame:
    """The customer dimension with names and emails masked, one row per customer.

    The salt must be secret: without one, a list of addresses reverses the hashes.
    """
    if not salt.strip():
        raise ValueError("masking needs a secret salt")
    email = F.col("email")
    return dim_customer.select(
        "customer_id",
        mask_name(F.col("full_name")).alias("full_name_masked"),
        mask_email(email).alias("email_masked"),
        email_domain(email).alias("email_domain"),
        email_hash(email, salt).alias("email_hash"),
        "city", "state", "region", "created_at", "updated_at",
    )
