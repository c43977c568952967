"""Helpers for product and user IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

N_REGIONS = 50


def format_product_id(number: int) -> str:
    """Format a product number as an ID, e.g. 7 becomes `pid00007`."""
    return f"pid{number:05d}"


def parse_product_number(pid: Column) -> Column:
    """Extract the number from a product ID, or return null if the ID is malformed."""
    return F.when(pid.rlike(r"\Apid\d{5}\z"), F.substring(pid, 4, 5).try_cast("int"))


def fallback_region(uid: Column) -> Column:
    """Hash a user ID to a deterministic, uniformly distributed region, for users with no known state."""
    digest = F.conv(F.substring(F.md5(uid), 1, 8), 16, 10).cast("bigint")
    return (digest % N_REGIONS).cast("int")
