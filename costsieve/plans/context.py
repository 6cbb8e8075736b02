"""The run clock and lookback shared by every check of one run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costsieve.functions import timestamp_lit

# Setting that pins the run clock (ISO text, UTC), e.g. "2026-03-01T00:00:00".
AS_OF_SETTING = "costsieve.asOf"
# Setting for the metric lookback in days; the shipped checks use 1.
LOOKBACK_SETTING = "costsieve.lookbackDays"


@dataclass(frozen=True)
class RunContext:
    """``as_of`` is the instant the checks are evaluated at; metric windows end there."""

    as_of: dt.datetime
    lookback_days: int = 1

    @property
    def ts(self) -> Column:
        return timestamp_lit(self.as_of)

    @property
    def lookback(self) -> Column:
        return F.lit(self.lookback_days).cast("bigint")


def parse_as_of(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def observed_until(resources: DataFrame) -> dt.datetime:
    """The end of the UTC day in which the inventory snapshot was last listed.

    The snapshot is taken shortly before the observation time, so the next
    midnight after the latest listing is the instant the data describes.
    """
    row = resources.agg(F.unix_micros(F.max("listed_at")).alias("t")).first()
    micros = row["t"] if row else None
    if micros is None:
        raise ValueError("inventory has no listing time; set the run clock explicitly")
    latest = dt.datetime.fromtimestamp(micros / 1_000_000, tz=dt.timezone.utc)
    day = dt.datetime(latest.year, latest.month, latest.day, tzinfo=dt.timezone.utc)
    return day + dt.timedelta(days=1)


# Clocks derived from inventory files, keyed by the files' paths, sizes and modification times.
_DERIVED: dict[tuple, dt.datetime] = {}


def _file_stamp(spark: SparkSession, df: DataFrame) -> tuple | None:
    files = df.inputFiles()
    if not files:
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamp = []
    for name in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(conf).getFileStatus(path)
        stamp.append((name, status.getLen(), status.getModificationTime()))
    return tuple(stamp)


def run_context(spark: SparkSession, resources: DataFrame | None = None) -> RunContext:
    """Clock and lookback from the session settings, else from the inventory snapshot.

    The derived clock is remembered per inventory file version, so jobs over the
    same snapshot do not re-scan it.
    """
    lookback = int(spark.conf.get(LOOKBACK_SETTING, "1"))
    text = spark.conf.get(AS_OF_SETTING, None)
    if text:
        return RunContext(parse_as_of(text), lookback)
    if resources is None:
        raise ValueError(f"set {AS_OF_SETTING} or pass the inventory to derive the run clock")
    stamp = _file_stamp(spark, resources)
    if stamp is None or stamp not in _DERIVED:
        clock = observed_until(resources)
        if stamp is None:
            return RunContext(clock, lookback)
        _DERIVED[stamp] = clock
    return RunContext(_DERIVED[stamp], lookback)
