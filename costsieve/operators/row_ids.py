"""Ids that a rerun over the same rows gives again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_row_id(df: DataFrame, name: str, scope: str) -> DataFrame:
    """Add ``name``, an id in UUID form made from ``scope``, the row's values and its number among
    equal rows. Decimals count to the cent: the last digits of a sum can differ between runs."""
    def value(column: str, kind: str) -> Column:
        return F.round(F.col(column), 2).alias(column) if kind in ("double", "float") else F.col(column)

    row = F.to_json(F.struct(*(value(c, kind) for c, kind in df.dtypes)), {"ignoreNullFields": "false"})
    copy = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    digest = F.md5(F.concat_ws(":", "_row", copy))
    parts = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return df.withColumn("_row", F.md5(F.concat(F.lit(scope), row))).withColumn(name, F.concat_ws("-", *parts)).drop("_row")
