"""Safe per-row map: apply a user function and record failures next to the row.

The function runs on executors inside ``mapInPandas`` (Arrow batches); a
failure of one row is caught and stored as ``success=false`` with the error
message, so it never stops the job unless capture is turned off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def safe_map(
    df: DataFrame,
    func: Callable[[object], object],
    input_col: str,
    id_col: str,
    result_type: T.DataType | str = "double",
    capture: bool = True,
) -> DataFrame:
    """Apply ``func`` to every value of ``input_col``.

    Returns ``id, input, success, result, error``: ``result`` holds the
    function's value when it succeeded, ``error`` a non-empty message when
    it failed.  With ``capture=False`` the first failure fails the job.
    """
    rtype = T._parse_datatype_string(result_type) if isinstance(result_type, str) else result_type
    in_type = df.schema[input_col].dataType
    id_type = df.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("id", id_type),
        T.StructField("input", in_type),
        T.StructField("success", T.BooleanType()),
        T.StructField("result", rtype),
        T.StructField("error", T.StringType()),
    ])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ok, res, err = [], [], []
            for v in b["_in"].tolist():
                v = None if (v is not None and not isinstance(v, str) and pd.isna(v)) else v
                try:
                    r = func(v)
                    ok.append(True)
                    res.append(r)
                    err.append(None)
                except Exception as e:
                    if not capture:
                        raise
                    ok.append(False)
                    res.append(None)
                    err.append(f"{type(e).__name__}: {e}" or type(e).__name__)
            yield pd.DataFrame({
                "id": b["_id"], "input": b["_in"], "success": ok,
                "result": pd.Series(res, dtype="object"), "error": err,
            })

    src = df.select(df[id_col].alias("_id"), df[input_col].alias("_in"))
    return src.mapInPandas(run, schema)
