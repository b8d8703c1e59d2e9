"""Intermediate tables in the folder that all machines share, and batches that fit a worker's memory."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from repforge.session import new_location


def in_slices(batches: Iterator[pd.Series], rows: int = 256) -> Iterator[pd.Series]:
    """Batches cut into fewer rows, so that a worker holds the results of few long texts at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def stage(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder, with options for the writer, and read it back.

    Cuts the lineage: what follows reads files that survive a lost executor
    instead of computing ``df`` again, and plans with their measured size.
    """
    path = new_location(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
