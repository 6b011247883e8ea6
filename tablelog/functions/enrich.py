"""Text of an enriched purchase.

A hit reads ``Purchase=<purchase>,UserInfo=[<profile>]`` and a miss
``Purchase=<purchase>,UserInfo=null`` (no brackets).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def enriched_value(purchase: Column, profile: Column, matched: Column) -> Column:
    return F.when(
        matched, F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=["), profile, F.lit("]"))
    ).otherwise(F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=null")))
