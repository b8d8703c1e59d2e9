"""Streaming jobs: stream results equal the batch computation, across restarts."""

from pyspark.sql import functions as F

from repforge.plans.common import read_table
from repforge.streaming import ad_totals, export_ingest


def _land(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_stream_totals_equal_batch_with_late_rows_and_restart(spark, sf0001, scratch):
    ads = read_table(spark, sf0001, "ad_stats")
    landing, ckpt, out = f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out"
    cut = ads.agg(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), 0.5)).first()[0]
    early = ads.where(F.unix_micros(F.col("loaded_at").cast("timestamp")) <= cut)
    late = ads.where(F.unix_micros(F.col("loaded_at").cast("timestamp")) > cut)
    _land(early, landing)
    ad_totals.start_daily_totals(spark, landing, ads.schema, ckpt, out).awaitTermination()
    _land(late, landing)
    _land(early.limit(50), landing)  # copies of already-seen lines arriving much later
    ad_totals.start_daily_totals(spark, landing, ads.schema, ckpt, out).awaitTermination()
    # A restart with nothing new changes nothing.
    ad_totals.start_daily_totals(spark, landing, ads.schema, ckpt, out).awaitTermination()
    got = sorted(map(tuple, ad_totals.current_totals(spark, out).collect()), key=repr)
    exp = sorted(map(tuple, ad_totals.daily_totals(ads).collect()), key=repr)
    assert got == exp


def test_stream_totals_are_read_from_the_last_snapshot(spark, sf0001, scratch):
    ads = read_table(spark, sf0001, "ad_stats")
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for part in range(6):
        _land(ads.where(F.col("line_no") % 6 == part), landing)
    ad_totals.start_daily_totals(
        spark, landing, ads.schema, f"{scratch}/ckpt", out, max_files_per_trigger=1, snapshot_batches=2).awaitTermination()
    read = {(r["kind"], r["batch_id"]) for r in ad_totals.changes_to_read(spark, out).select("kind", "batch_id").distinct().collect()}
    assert read == {("totals", 3), ("changes", 4), ("changes", 5)}
    got = sorted(map(tuple, ad_totals.current_totals(spark, out).collect()), key=repr)
    assert got == sorted(map(tuple, ad_totals.daily_totals(ads).collect()), key=repr)


def test_export_ingest_counts_each_file_once(spark, sf001, scratch):
    files = read_table(spark, sf001, "export_files")
    lines = read_table(spark, sf001, "export_lines")
    landing, ckpt, out = f"{scratch}/arrivals", f"{scratch}/ckpt", f"{scratch}/out"
    half = files.where(F.col("file_id") % 2 == 0)
    rest = files.where(F.col("file_id") % 2 == 1)
    lines_path = f"{scratch}/lines"
    _land(lines.where("file_id % 2 = 0"), lines_path)
    _land(half, landing)
    export_ingest.start_export_ingest(spark, landing, files.schema, lines_path, ckpt, out).awaitTermination()
    _land(lines.where("file_id % 2 = 1"), lines_path)  # the lines table grows after the stream has started
    _land(rest, landing)
    _land(half, landing)  # listed again
    export_ingest.start_export_ingest(spark, landing, files.schema, lines_path, ckpt, out).awaitTermination()
    got = export_ingest.ingested_lines(spark, out)
    exp = export_ingest.parse_lead_lines(files.where(export_ingest.is_parsable()), lines)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, exp.collect()), key=repr)
    skipped = export_ingest.skipped_files(spark, out)
    assert skipped.count() == files.where(~export_ingest.is_parsable()).count()
    v = got.where(F.col("V5").isNotNull()).first()
    assert v is not None
