"""The current KPI history while files arrive: one reading per cell and day.

Files bring corrections: a later delivery replaces what an earlier one said about a
cell and day. Each micro-batch of files is reduced to the newest line per cell and day
and stored in a folder of its own. Batch number n (from 1) also takes in the batches
before it, as many as the largest power of two that divides n allows. So any state of
the history lies in a few folders, and a row is rewritten a few times only, however many
batches arrive. A batch that runs again replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellpulse.functions.enrich import enrich_readings
from cellpulse.sinks.workspace import new_output_path
from cellpulse.sources.payloads import parse_payloads
from cellpulse.sources.tables import table_path

KPIS = ["prb_load_dl", "avg_users", "total_traffic_gb"]
KEY = ["cell_name", "day"]
HISTORY = (
    "cell_name string, day date, n_lines bigint, "
    "line struct<arrived_at: timestamp, file_id: bigint, line_no: int, prb_load_dl: double, avg_users: double, total_traffic_gb: double>"
)


def newest_lines(lines: DataFrame) -> DataFrame:
    """The newest ``line`` of each cell and day, and the number of all its lines."""
    return lines.groupBy(*KEY).agg(F.sum("n_lines").alias("n_lines"), F.max("line").alias("line"))


def lines_of(files: DataFrame) -> DataFrame:
    """Every line of ``files`` (``file_id, arrived_at, payload``) that names a cell and a day."""
    rows = enrich_readings(parse_payloads(files)).where("cell_name IS NOT NULL AND day IS NOT NULL")
    # Arrival is looked up by file, as lines carry their file's number only.
    rows = rows.select("file_id", "line_no", *KEY, *KPIS).join(files.select("file_id", "arrived_at"), "file_id")
    line = F.struct("arrived_at", "file_id", "line_no", *KPIS)
    return rows.select(*KEY, F.lit(1).cast("bigint").alias("n_lines"), line.alias("line"))


def _batches_before(batch_id: int, least: int = 0) -> list[int]:
    """The stored batches that together hold all from ``least`` up to before ``batch_id``."""
    found = []
    while batch_id > least:
        found.append(batch_id - 1)
        batch_id -= batch_id & -batch_id
    return found


def _stored(spark: SparkSession, store: str, batches: list[int]) -> DataFrame:
    folders = [f"{store}/history/batch_id={b}" for b in batches]
    return spark.read.schema(HISTORY).parquet(*folders) if folders else spark.createDataFrame([], HISTORY)


def update_history(files: DataFrame, batch_id: int, store: str) -> None:
    """Add one batch of files to the history in ``store``."""
    number = batch_id + 1
    earlier = _batches_before(batch_id, number - (number & -number))
    lines = lines_of(files).unionByName(_stored(files.sparkSession, store, earlier))
    newest_lines(lines).write.mode("overwrite").parquet(f"{store}/history/batch_id={batch_id}")
    # Written last: a batch listed here is complete.
    done = files.sparkSession.range(number, number + 1, numPartitions=1)
    done.write.mode("overwrite").parquet(f"{store}/batches/batch_id={batch_id}")


def follow_corrections(files: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the history in ``store`` current with a stream of files. With
    ``available_now`` it takes what has arrived and stops; started again with the same
    ``checkpoint``, it goes on where it ended."""
    writer = files.select("file_id", "arrived_at", "payload").writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: update_history(batch, batch_id, store))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_history(spark: SparkSession, store: str) -> DataFrame:
    """The history after the last complete batch: the current line of each cell and day
    with its file, three KPIs and ``n_lines``, the lines seen for it."""
    n_batches = spark.read.parquet(f"{store}/batches").agg(F.max("id")).first()[0]
    newest = newest_lines(_stored(spark, store, _batches_before(n_batches)))
    return newest.select(*KEY, "line.file_id", "line.line_no", *[f"line.{k}" for k in KPIS], "n_lines")


def merge_corrections(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Follow the files of ``kpi_files`` until all have arrived; the history then."""
    store = store or new_output_path(spark, "history")
    schema = spark.read.parquet(table_path(data_dir, "kpi_files")).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 100)
    # As a pattern, the name may stand for one file as well as for a folder.
    files = reader.parquet(f"{data_dir}/{{kpi_files.parquet}}")
    follow_corrections(files, store, f"{store}/_checkpoint").awaitTermination()
    return current_history(spark, store)
