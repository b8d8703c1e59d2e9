"""Per-project daily ad totals kept up to date from a stream of landed report rows.

The stream de-duplicates exported lines by ``(file_id, line_no)`` with no
watermark, because a file may be landed twice months apart and late rows may
not be dropped; its state therefore holds every line key seen (use the
RocksDB state store on a cluster).  A streaming aggregation in update mode
then re-emits only the ``(project_id, report_day)`` totals a micro-batch
changed.  Each batch's changes are written under ``kind=changes/batch_id=<n>``,
and from time to time all totals under ``kind=totals/batch_id=<n>``.  The
current totals are the latest version of each key since the last such
snapshot, so reading them doesn't slow down as changes pile up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from repforge.operators.latest import latest_per_key
from repforge.plans.common import LINE_KEY, type_ad_rows

TOTAL_KEYS = ("project_id", "report_day")

#: All totals are written after so many batches.
SNAPSHOT_BATCHES = 100


def daily_totals(rows: DataFrame) -> DataFrame:
    """Totals per project and report day of typed, de-duplicated ad rows (batch or stream)."""
    typed = type_ad_rows(rows.dropDuplicates(list(LINE_KEY)))
    return typed.groupBy("project_id", F.col("report_date").alias("report_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("clicks").alias("clicks"),
        F.sum("cost").alias("cost"),
    )


def start_daily_totals(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    checkpoint_dir: str,
    output_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    snapshot_batches: int = SNAPSHOT_BATCHES,
) -> StreamingQuery:
    """Start the stream over Parquet files landing in ``source_dir``.

    With ``available_now`` the query processes what has landed and stops;
    starting it again with the same checkpoint continues where it left off.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    totals = daily_totals(reader.parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/kind=changes/batch_id={batch_id}")
        if batch_id % snapshot_batches == snapshot_batches - 1:
            current_totals(spark, output_dir).write.mode("overwrite").parquet(f"{output_dir}/kind=totals/batch_id={batch_id}")

    w = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def changes_to_read(spark: SparkSession, output_dir: str) -> DataFrame:
    """The last snapshot of all totals and the changes after it; all changes while there is none.

    A snapshot counts once a later batch has changes, because only then is it
    sure to have been written to its end.
    """
    written = spark.read.parquet(output_dir)
    last = written.where("kind = 'changes'").agg(F.max("batch_id")).first()[0]
    whole = written.where((F.col("kind") == "totals") & (F.col("batch_id") < F.lit(last))).agg(F.max("batch_id")).first()[0]
    if whole is None:
        return written.where("kind = 'changes'")
    return written.where(F.when(F.col("kind") == "totals", F.col("batch_id") == whole).otherwise(F.col("batch_id") > whole))


def current_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current totals: the latest emitted version of every ``(project_id, report_day)``."""
    latest = latest_per_key(changes_to_read(spark, output_dir), list(TOTAL_KEYS), [F.col("batch_id")])
    return latest.select("project_id", "report_day", "n_rows", "clicks", "cost")
