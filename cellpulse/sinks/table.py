"""The KPI store: enriched rows as a Parquet table partitioned by day.

Partitioning by ``day`` lets the dashboard's time filter prune whole folders;
rows without a parseable day land in the ``day=__HIVE_DEFAULT_PARTITION__``
folder and are still kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.schema import COLUMN_NAMES

STORED_COLUMNS = ["row_id", *COLUMN_NAMES, "has_location", "location", "day"]


def write_kpi_table(df: DataFrame, path: str, mode: str = "append", keep: Sequence[str] = ()) -> None:
    """Write enriched rows, with the further columns ``keep``, to the table at ``path``.

    ``mode="append"`` adds rows; ``mode="ignore"`` creates the table only when
    it does not exist and otherwise leaves it alone. Rows are spread by day and
    by their measured size first, so a day gets as many files as its data fill,
    however many tasks read them.
    """
    cols = [*keep, *(c for c in STORED_COLUMNS if c in df.columns)]
    df.select(*cols).hint("rebalance", F.col("day")).write.mode(mode).partitionBy("day").parquet(path)


def read_kpi_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table back; ``day`` is restored from the folder names."""
    return spark.read.parquet(path)
