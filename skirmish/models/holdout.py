"""Time-based train/test split that holds out the last week of data for evaluating forecasts."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from skirmish.functions import ColumnOrName
from skirmish.functions.clock import DAY_MS, floor_div

WEEK_DAYS = 7


def arrival_day() -> Column:
    """Return the day a reading was received, in days since the Unix epoch."""
    return floor_div(unix_millis("received_at"), DAY_MS)


@dataclass(frozen=True)
class Holdout:
    """The dataset's `first_day` and the start of its test week, in days since the Unix epoch."""

    first_day: int
    test_day: int

    @classmethod
    def of(cls, df: DataFrame, day_col: ColumnOrName) -> Self:
        """Compute the split from the readings, or any aggregate that retains their arrival day in `day_col`."""
        first_day, last_day = df.agg(F.min(day_col), F.max(day_col)).first()
        return cls(first_day or 0, (last_day or 0) - WEEK_DAYS + 1)
