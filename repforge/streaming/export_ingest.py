"""Ingest lead export files as they arrive in the export folder, each exactly once.

The stream carries file arrivals (listing rows).  A streaming
``dropDuplicates(file_id)`` makes a file that is listed again, or replayed
after a restart, count once.  Each micro-batch then runs a plain batch job:
text lead exports are joined to their lines and parsed; every other file is
recorded as skipped.  Both outputs are written under ``batch_id=<n>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from repforge.sources.lines import TEXT_MIME_TYPES, clean_line

# Lead exports are ';'-separated: four fields, then the rest of the line as the comment.
LEAD_SEPARATOR = ";"
LEAD_FIELDS = 5


def parse_lead_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines of lead exports: ``file_id, line_no, V1..V5``.

    Line 1 is the header and lines empty after cleaning give no row.  ``V5``
    holds the rest of the line after the fourth separator.
    """
    ln = lines.join(files.select("file_id"), "file_id", "left_semi")
    cleaned = ln.select("file_id", "line_no", clean_line("line", "line_no").alias("_line"))
    data = cleaned.where((F.col("line_no") > 1) & (F.col("_line") != ""))
    parts = F.split(F.col("_line"), LEAD_SEPARATOR, LEAD_FIELDS)
    return data.select(
        "file_id", "line_no", *[F.try_element_at(parts, F.lit(i)).alias(f"V{i}") for i in range(1, LEAD_FIELDS + 1)]
    )


def is_parsable(kind="kind", mime="mime_type"):
    return (F.col(kind) == "leads_export") & F.col(mime).isin(*TEXT_MIME_TYPES)


def start_export_ingest(
    spark: SparkSession,
    arrivals_dir: str,
    arrivals_schema: T.StructType,
    lines_path: str,
    checkpoint_dir: str,
    output_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting file arrivals landing as Parquet in ``arrivals_dir``.

    ``lines_path`` is the Parquet table of file lines; every micro-batch opens
    it anew, so lines that land after the stream has started count.
    Parsed lines go to ``<output_dir>/lines``, skipped files to
    ``<output_dir>/skipped``.
    """
    arrivals = spark.readStream.schema(arrivals_schema).parquet(arrivals_dir).dropDuplicates(["file_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parsed = batch.where(is_parsable())
        # File ids grow as files arrive, so the scan skips row groups that hold only lines of other batches.
        ids = parsed.agg(F.min("file_id"), F.max("file_id")).first()
        lines = spark.read.parquet(lines_path).where(F.col("file_id").between(*ids))
        skipped = batch.where(~is_parsable() | F.col("mime_type").isNull())
        parse_lead_lines(parsed, lines).write.mode("overwrite").parquet(f"{output_dir}/lines/batch_id={batch_id}")
        skipped.select("file_id", "name", "kind", "mime_type").write.mode("overwrite").parquet(
            f"{output_dir}/skipped/batch_id={batch_id}"
        )
        batch.unpersist()

    w = arrivals.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def ingested_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """All parsed lines ingested so far."""
    cols = ["file_id", "line_no", *[f"V{i}" for i in range(1, LEAD_FIELDS + 1)]]
    return spark.read.parquet(f"{output_dir}/lines").select(*cols)


def skipped_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Files recorded as skipped (not text lead exports)."""
    return spark.read.parquet(f"{output_dir}/skipped").select("file_id", "name", "kind", "mime_type")
