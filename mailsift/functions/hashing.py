"""Feature hashing (the hashing trick) for individual terms.

MD5 is used because any engine can reproduce it, so stored vectors and models do not depend on a Spark version.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_term(term: Column | str) -> Column:
    """Return the first 60 bits of the term's MD5 digest as a non-negative integer."""
    return F.conv(F.substring(F.md5(term), 1, 15), 16, 10).cast("bigint")


def term_bucket(term: Column | str, width: Column | str) -> Column:
    """Return the term's feature index in a vector of ``width`` buckets."""
    return F.pmod(hash_term(term), width).cast("int")


def term_sign(term: Column | str) -> Column:
    """Return 1 if the term's length is odd and -1 if it is even."""
    return F.length(term) % 2 * 2 - 1
