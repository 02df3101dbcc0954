"""Dashboard panels that follow arriving KPI files.

Every micro-batch of files is parsed, enriched and stored. The bar chart, the
table and the load map are then refreshed from small tables that each batch adds
to, so no stored row is read twice:

* ``readings``: all rows, by batch and day;
* ``load_counts``: how often each downlink load occurs per cell in the panels' time
  range. Every :data:`MERGE_EVERY` batches, a batch's counts hold those of all before it;
* ``map_points``: the points of the map's viewport in that time range;
* ``chart`` and ``table``: the top 5 and top 50 cells as they stand after the batch.

Each batch writes folders of its own name and replaces them when it runs again, so
batches, restarts and the order of files do not change the outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellpulse.functions.enrich import enrich_readings
from cellpulse.functions.geo import within_bounds
from cellpulse.operators.mapping import scale_range, with_score
from cellpulse.operators.value_counts import median_of_counts, merge_counts, top_of_counts, value_counts
from cellpulse.plans.common import SAVED_VIEWPORT, saved_time_range
from cellpulse.sinks.table import write_kpi_table
from cellpulse.sinks.workspace import materialize, new_output_path
from cellpulse.sources.payloads import parse_payloads

LOAD = "prb_load_dl"
MEDIAN = f"median_{LOAD}"
PANELS = {"chart": 5, "table": 50}
MERGE_EVERY = 20
POINT = ["file_id", "line_no", "day", "cell_name", "enodeb_name", "dl_user_thrput", LOAD, "prb_load_ul", "latitude", "longitude"]
COUNTS = f"cell_name string, {LOAD} double, n bigint"


def _folder(store: str, table: str, batch_id: int) -> str:
    return f"{store}/{table}/batch_id={batch_id}"


def load_counts(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """Counts of all batches up to ``batch_id``: those since the last merged one, and that one."""
    merged = (batch_id + 1) // MERGE_EVERY * MERGE_EVERY - 1
    folders = [_folder(store, "load_counts", b) for b in range(max(merged, 0), batch_id + 1)]
    return merge_counts(spark.read.schema(COUNTS).parquet(*folders)) if folders else spark.createDataFrame([], COUNTS)


def refresh_panels(files: DataFrame, batch_id: int, store: str) -> None:
    """Store one batch of files (``file_id``, ``payload``) and bring all panels up to date."""
    spark = files.sparkSession
    rows = enrich_readings(parse_payloads(files))
    readings = _folder(store, "readings", batch_id)
    write_kpi_table(rows, readings, "overwrite", keep=["file_id", "line_no"])
    recent = saved_time_range(spark.read.schema(rows.schema).parquet(readings))

    points = recent.where(within_bounds("latitude", "longitude", *SAVED_VIEWPORT)).select(*POINT)
    points.write.mode("overwrite").parquet(_folder(store, "map_points", batch_id))
    counts = value_counts(recent, ["cell_name"], LOAD)
    if (batch_id + 1) % MERGE_EVERY == 0:
        counts = merge_counts(counts.union(load_counts(spark, store, batch_id - 1)))
    counts.write.mode("overwrite").parquet(_folder(store, "load_counts", batch_id))

    counts = materialize(load_counts(spark, store, batch_id).where("cell_name is not null"), "load_counts")
    medians = materialize(median_of_counts(counts, ["cell_name"], LOAD, MEDIAN), "medians")
    for panel, n in PANELS.items():
        ranked = top_of_counts(counts, medians, "cell_name", LOAD, n, MEDIAN)
        ranked.coalesce(1).write.mode("overwrite").parquet(_folder(store, panel, batch_id))


def follow_files(
    files: DataFrame, store: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Keep the panels in ``store`` current with a stream of files. With
    ``available_now`` it takes what has arrived and stops; started again with the
    same ``checkpoint``, it goes on where it ended."""
    writer = files.select("file_id", "payload").writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: refresh_panels(batch, batch_id, store))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def _last_batch(spark: SparkSession, store: str) -> int:
    # The table panel is written last, so its newest batch is complete.
    return spark.read.parquet(f"{store}/table").agg(F.max("batch_id")).first()[0]


def current_panel(spark: SparkSession, store: str, panel: str = "chart") -> DataFrame:
    """The bar chart (``chart``) or the table (``table``) after the last batch:
    ``bucket, is_other, median_prb_load_dl, n_rows``."""
    tables = spark.read.parquet(f"{store}/{panel}")
    return tables.where(F.col("batch_id") == _last_batch(spark, store)).drop("batch_id")


def current_load_map(spark: SparkSession, store: str) -> DataFrame:
    """The map's points with their colour scores. The colour range follows from the
    load counts of the whole time range, so scores are current for old points too."""
    last = _last_batch(spark, store)
    points = spark.read.parquet(f"{store}/map_points").where(F.col("batch_id") <= last).drop("batch_id")
    return with_score(points, scale_range(load_counts(spark, store, last), LOAD, weight="n"), LOAD)


def files_to_dashboard(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Follow the files of ``kpi_files`` until all have arrived; the bar chart then."""
    store = store or new_output_path(spark, "dashboard")
    path = f"{data_dir}/kpi_files.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", 100)
    # As a pattern, the name may stand for one file as well as for a folder.
    files = reader.parquet(f"{data_dir}/{{kpi_files.parquet}}")
    follow_files(files, store, f"{store}/_checkpoint").awaitTermination()
    return current_panel(spark, store)
