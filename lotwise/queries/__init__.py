"""Job and report entry points. Each takes a session and a data directory and returns a DataFrame.

These functions bind the library to the input tables in :mod:`lotwise.sources.inputs`. Jobs that
write tables use a scratch warehouse in the cluster's shared directory and return the rows read
back from it. To keep the tables, call the underlying job with your own warehouse.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import clock

# Separates the first batch from the second, and the training period from the test period.
CUTOFF = datetime(2020, 1, 1)


def split_at_cutoff(staged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those loaded before :data:`CUTOFF` and those loaded at or after it."""
    is_before_cutoff = F.col("loaded_at") < clock.timestamp_lit(CUTOFF)
    return staged_df.filter(is_before_cutoff), staged_df.filter(~is_before_cutoff)
