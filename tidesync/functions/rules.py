"""Derived-column rules of the catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price band thresholds of the catalog: below 10.00 is low, below 100.00 is mid,
# anything else is high; no price means no band.
LOW_BELOW = "10.00"
MID_BELOW = "100.00"


def price_band(unit_price: Column) -> Column:
    return (
        F.when(unit_price.isNull(), F.lit(None).cast("string"))
        .when(unit_price < F.lit(LOW_BELOW).cast("decimal(12,2)"), F.lit("low"))
        .when(unit_price < F.lit(MID_BELOW).cast("decimal(12,2)"), F.lit("mid"))
        .otherwise(F.lit("high"))
    )
