"""Masking of contact details.

The email local part becomes the first 8 hex digits of its SHA-256 digest;
the phone keeps only its last four characters. Customer names are not masked,
so masked output is pseudonymous, not anonymous.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleslake.functions.text import _col, strip

EMAIL_MASK = "***"
PHONE_MASK = "XXXXXXXXXX"
PHONE_PREFIX = "XXXXXX"


def mask_email(c) -> Column:
    """``alice@example.com`` gives ``2bd806c9@example.com``; NULL or no ``@`` gives ``***``."""
    c = _col(c)
    local = F.substring_index(c, "@", 1)
    hashed = F.substr(F.sha2(local, 256), F.lit(1), F.lit(8))
    return F.when(F.contains(c, F.lit("@")), F.concat(hashed, F.substr(c, F.length(local) + 1))).otherwise(F.lit(EMAIL_MASK))


def mask_phone(c) -> Column:
    """Stripped text of 4+ characters gives ``XXXXXX`` plus its last four; else ten ``X``."""
    p = strip(_col(c))
    return F.when(F.length(p) >= 4, F.concat(F.lit(PHONE_PREFIX), F.substr(p, F.lit(-4)))).otherwise(
        F.lit(PHONE_MASK)
    )
