"""Small hand-built tables with the landed schemas, for boundary tests.

Every id, name and number here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
_SCHEMAS: dict[str, StructType] = {}


def schema_of(spark: SparkSession, name: str) -> StructType:
    if name not in _SCHEMAS:
        path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        _SCHEMAS[name] = spark.read.parquet(path).schema
    return _SCHEMAS[name]


def _shape(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, StructType):
        return tuple(_shape(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return [_shape(v, dtype.elementType) for v in value]
    return value


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = schema_of(spark, name)
    return spark.createDataFrame([_shape(r, schema) for r in rows], schema)


def rid(kind: str, name: str, rg: str = "rg-test") -> str:
    return f"/subscriptions/0000/resourceGroups/{rg}/providers/{kind}/{name}"


def resource(resource_type: str, name: str, **fields) -> dict:
    row = {"resource_id": rid(resource_type, name), "resource_name": name, "resource_type": resource_type,
           "resource_group": "rg-test", "subscription_id": "0000", "location": "East US",
           "listed_at": AS_OF - dt.timedelta(hours=2)}
    row.update(fields)
    return row


def point(resource_id: str, metric: str, hours_before: float, average=None, total=None, point_id=1,
          received_delay_h: float = 1.0, dimension=None) -> dict:
    ts = AS_OF - dt.timedelta(hours=hours_before)
    return {"point_id": point_id, "resource_id": resource_id, "metric": metric, "dimension": dimension, "ts": ts,
            "grain": "PT1H", "average": average, "total": total,
            "received_at": ts + dt.timedelta(hours=received_delay_h)}


def vm_price(region: str, size: str, price: float, ordinal: int, sku: str | None = None, **fields) -> dict:
    row = {"ordinal": ordinal, "region": region, "service_name": "Virtual Machines",
           "product_name": "Virtual Machines D Series", "sku_name": sku or size.replace("Standard_", ""),
           "meter_name": size, "unit_of_measure": "1 Hour", "price_type": "Consumption", "retail_price": price,
           "arm_sku_name": size, "currency_code": "USD", "effective_start": AS_OF - dt.timedelta(days=100)}
    row.update(fields)
    return row
