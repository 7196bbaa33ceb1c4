"""Predicates for classifying a member's provider assignments."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from rosterline.codes import PRIMARY_CARE, PSEUDO_LOCATION


def is_primary_care() -> Column:
    """Check whether an assignment is to a primary care provider (PCP)."""
    return col("provider_relationship") == PRIMARY_CARE


def is_pseudo_location() -> Column:
    """Check whether an assignment is a placeholder for a missing provider. Never returns null."""
    return (
        col("supplier_location_identifier").startswith(PSEUDO_LOCATION).eqNullSafe(True)
    )


def is_real_location() -> Column:
    """Check whether an assignment has a real location. A null one is neither real nor pseudo."""
    return col("supplier_location_identifier").isNotNull() & ~is_pseudo_location()
