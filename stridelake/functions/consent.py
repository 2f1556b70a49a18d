"""Data-sharing consent checks for customer records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RESEARCH_CONSENT_COLUMN = "sharewithresearchasofdate"
PUBLIC_CONSENT_COLUMN = "sharewithpublicasofdate"


def has_consent(consent_column: str = RESEARCH_CONSENT_COLUMN) -> Column:
    """Return whether the record has a consent timestamp. Null, zero and negative values mean no consent."""
    return F.col(consent_column).isNotNull() & (F.col(consent_column) > 0)
