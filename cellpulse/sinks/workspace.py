"""Where jobs write their outputs and cut lineage.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir`` (or an explicit ``cellpulse.output.dir``). Only when
neither is set, as in a local test session, a fresh folder is made and set as
the session's checkpoint folder. Every output gets its own new sub-folder, so a
job never overwrites or removes anything it did not create in the same run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "cellpulse.output.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set only when the session has none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    master = spark.sparkContext.master
    if not explicit and master != "local" and not master.startswith("local["):
        raise ValueError(f"set spark.checkpoint.dir or {OUTPUT_DIR_CONF} to a folder that all executors share")
    target = os.path.join(explicit, "checkpoints") if explicit else tempfile.mkdtemp(prefix="cellpulse-")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def shared_dir(spark: SparkSession) -> str:
    """The session's shared output folder: ``cellpulse.output.dir`` when set,
    else the checkpoint folder (set up locally only when unset)."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    return explicit or ensure_checkpoint_dir(spark)


def new_output_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for output ``name``."""
    return os.path.join(shared_dir(spark), "cellpulse", name, uuid.uuid4().hex)


def materialize(df: DataFrame, name: str = "materialized", compression: str | None = None) -> DataFrame:
    """Compute ``df`` once into a new table in the shared folder and read it back.

    Used where one result feeds several consumers (a result plus its run logs,
    both branches of a ranking): without it each consumer would recompute
    expensive model fits. The written table cuts the lineage, survives the
    loss of the executors that computed it, and costs a single job (a
    checkpoint of an uncached plan would compute it twice). ``compression`` names
    a Parquet codec for tables that the session's own would leave large.
    """
    spark = df.sparkSession
    path = new_output_path(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)
