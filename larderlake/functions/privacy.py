"""One-way masking of contact data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larderlake.functions.columns import ColumnOrName


def mask(col: ColumnOrName, salt: str = "") -> Column:
    """Return the hex SHA-256 of ``salt`` followed by the unmodified value; nulls are preserved.

    Hashing is deterministic, so masked columns still work as join keys. Without a salt, short
    values such as phone numbers can be brute-forced, so salt any data exported from the lake.
    """
    return F.sha2(F.concat(F.lit(salt), col) if salt else col, 256)
