"""Bronze layer: the raw panels as all-string tables, one per measure.

Bronze keeps the cells exactly as delivered (no trimming, no casting); typing
happens in silver. The indicator panels are cut from the current snapshot of
the landed panel (the newest fetch of each series).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Indicator ids of the three measures the analysis uses.
RENT_INDICATOR = 1660
HOMES_STARTED_INDICATOR = 1330
HOMES_FINISHED_INDICATOR = 1331
# Yearly household income, the denominator of rent affordability.
HOUSEHOLDS_INDICATOR = 1501
HOUSEHOLD_INCOME_INDICATOR = 1702
# Price series: the national headline annual rate and its rent component.
NATIONAL_HEADLINE_SERIES = "CPI-NAT-GEN"
NATIONAL_RENT_SERIES = "CPI-NAT-RNT"


def indicator_panel(snapshot: DataFrame, indicator_id: int, measure: str) -> DataFrame:
    """Rows of one indicator as ``(area, sub_area, year, quarter, <measure>)`` text."""
    return snapshot.where(F.col("indicator_id") == F.lit(indicator_id)).select(
        "area", "sub_area", "year", "quarter", F.col("value").alias(measure)
    )


def bronze_rents(snapshot: DataFrame, indicator_id: int = RENT_INDICATOR) -> DataFrame:
    """The rent panel with its measure named ``amount``."""
    return indicator_panel(snapshot, indicator_id, "amount")


def bronze_homes(snapshot: DataFrame, indicator_id: int) -> DataFrame:
    """A homes panel (started or finished) with its measure named ``quantity``."""
    return indicator_panel(snapshot, indicator_id, "quantity")


def bronze_consumer_index(price_records: DataFrame, series: str = NATIONAL_HEADLINE_SERIES) -> DataFrame:
    """One price series renamed to ``year, month, value`` with fetch lineage.

    Every record is kept, repeats included; type, date, secrecy flag and
    notes are dropped.
    """
    return price_records.where(F.col("series") == F.lit(series)).select(
        "fetch_id",
        "fetched_at",
        F.col("anyo").alias("year"),
        F.col("fk_periodo").alias("month"),
        F.col("valor").alias("value"),
    )
