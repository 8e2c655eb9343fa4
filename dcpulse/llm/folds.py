"""Which documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(doc_id: str = "doc_id") -> Column:
    """Fold 0 to 4 of a document by the CRC-32 of its identifier's text; fold 0 is held out of all training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(0)) % 5


def held_out(doc_id: str = "doc_id") -> Column:
    return fold(doc_id) == 0
