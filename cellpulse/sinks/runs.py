"""Experiment runs as tables: the same layout as ``model_runs`` and ``run_metrics``.

A run store is a folder of Parquet tables:

* ``model_runs``: one row per run (run_id, experiment, model, governorate,
  status, start_time, end_time, params as a list of key/value pairs);
* ``run_metrics``: one row per logged value (run_id, metric, value, step,
  logged_at); training losses have their epoch as the step;
* ``predictions``: what each run predicted;
* ``models``: each run's fitted model.

The last two have columns of their own for each experiment. They lie in folders
by experiment and batch, so that their number doesn't grow with that of the runs.

Runs are written by the executors with ``append``; every file name is new, so
concurrent jobs can log into the same store. Run ids are derived from a
driver-side batch id and the group, so a re-computed DataFrame (after a lost
executor) produces the same ids and never splits one run in two.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.sinks.workspace import shared_dir


def run_store(spark: SparkSession) -> str:
    """The session's shared run store folder."""
    return os.path.join(shared_dir(spark), "cellpulse", "run_store")


def run_id_column(batch_id: str, *parts: str):
    """32 hex digits identifying one run of a batch, from its group columns."""
    return F.md5(F.concat_ws("\u0001", F.lit(batch_id), *[F.coalesce(F.col(p).cast("string"), F.lit("")) for p in parts]))


def log_runs(
    results: DataFrame,
    store: str,
    experiment: str,
    params: Mapping[str, str],
    metrics: Sequence[str],
    predictions: DataFrame | None = None,
    group: str = "governorate",
    model: str = "model",
    batch_id: str | None = None,
    by: Sequence[str] = (),
    losses: str | None = None,
    fitted: Sequence[str] = (),
) -> DataFrame:
    """Log one finished run per row of ``results`` (one row per group, model and ``by``).

    ``metrics`` are columns of ``results`` written as run metrics at step 0;
    ``params`` are logged with the group added as ``governorate``, and ``by``.
    ``losses`` is a column of training losses, one for each epoch, and ``fitted``
    are the columns that make up the fitted model.
    ``predictions`` (keyed by ``group`` and ``model``) are written under each
    run's id. Returns ``results`` with a ``run_id`` column.
    """
    batch_id = batch_id or uuid.uuid4().hex
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    with_id = results.withColumn("run_id", run_id_column(batch_id, group, model, *by))
    pairs = [F.struct(F.lit(k).alias("key"), F.lit(str(v)).alias("value")) for k, v in params.items()]
    pairs.append(F.struct(F.lit("governorate").alias("key"), F.col(group).cast("string").alias("value")))
    pairs += [F.struct(F.lit(c).alias("key"), F.col(c).cast("string").alias("value")) for c in by]
    pairs.append(F.struct(F.lit("batch_id").alias("key"), F.lit(batch_id).alias("value")))
    runs = with_id.select(
        "run_id",
        F.lit(experiment).alias("experiment"),
        F.col(model).alias("model"),
        F.col(group).alias("governorate"),
        F.lit("FINISHED").alias("status"),
        F.lit(started).cast("timestamp").alias("start_time"),
        F.current_timestamp().alias("end_time"),
        F.array(*pairs).alias("params"),
    )
    stacked = with_id.select(
        "run_id",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m"),
    ).select(
        "run_id",
        F.col("m.metric").alias("metric"),
        F.col("m.value").alias("value"),
        F.lit(0).cast("bigint").alias("step"),
        F.current_timestamp().alias("logged_at"),
    )
    if losses:
        epochs = with_id.select("run_id", F.posexplode(losses).alias("step", "value"))
        epochs = epochs.select("run_id", F.lit("train_loss").alias("metric"), "value", (F.col("step") + 1).cast("bigint").alias("step"))
        stacked = stacked.unionByName(epochs.withColumn("logged_at", F.current_timestamp()))
    stacked.write.mode("append").parquet(os.path.join(store, "run_metrics"))
    own = f"experiment={experiment}/batch_id={batch_id}"
    if predictions is not None:
        preds = predictions.withColumn("run_id", run_id_column(batch_id, group, model, *by))
        preds.write.mode("append").parquet(os.path.join(store, "predictions", own))
    if fitted:
        with_id.select("run_id", *fitted).write.mode("append").parquet(os.path.join(store, "models", own))
    # Last, so that a run listed as finished has all its results.
    runs.write.mode("append").parquet(os.path.join(store, "model_runs"))
    return with_id


def read_store(spark: SparkSession, store: str, table: str, experiment: str, batch_id: str) -> DataFrame:
    """The rows of one batch in one of the store's tables."""
    if table in ("predictions", "models"):
        return spark.read.parquet(os.path.join(store, table, f"experiment={experiment}/batch_id={batch_id}"))
    in_batch = F.exists("params", lambda p: (p["key"] == "batch_id") & (p["value"] == batch_id))
    runs = spark.read.parquet(os.path.join(store, "model_runs")).where(in_batch & (F.col("experiment") == experiment))
    if table == "model_runs":
        return runs
    return spark.read.parquet(os.path.join(store, table)).join(runs.select("run_id"), "run_id", "left_semi")
