"""Air quality index values from concentrations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US EPA breakpoints of 2024: lowest and highest concentration (ug/m3), lowest and highest index.
PM2_5_BREAKPOINTS = [
    (0.0, 9.0, 0, 50),
    (9.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 125.4, 151, 200),
    (125.5, 225.4, 201, 300),
    (225.5, 325.4, 301, 500),
]
PM10_BREAKPOINTS = [
    (0, 54, 0, 50),
    (55, 154, 51, 100),
    (155, 254, 101, 150),
    (255, 354, 151, 200),
    (355, 424, 201, 300),
    (425, 604, 301, 500),
]


def air_index(concentration: Column | str, breakpoints: list[tuple], places: int) -> Column:
    """Index of a concentration, cut to ``places`` decimals first; null stays null.

    Negative values count as 0, and values above the table continue its last line.
    """
    value = F.col(concentration) if isinstance(concentration, str) else concentration
    # The cut is decimal: 0.3 as a double is below three tenths. Values too large for the
    # decimal type have no decimals to cut.
    exact = F.floor(value.try_cast("decimal(38,17)"), F.lit(places)).cast("double")
    cut = F.greatest(F.coalesce(exact, value), F.lit(0.0))
    index = F.lit(None).cast("double")
    for low, high, first, last in reversed(breakpoints):
        line = first + (cut - low) * ((last - first) / (high - low))
        top = breakpoints[-1][1] == high
        index = line if top else F.when(cut <= high, line).otherwise(index)
    return F.when(value.isNotNull(), F.round(index))
