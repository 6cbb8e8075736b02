"""Billing export scans: every file under a prefix with one suffix, one declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costsieve.schemas import COST_LINES, COST_LINES_CSV, LEDGER

# Microsecond timestamps survive a CSV round trip only with an explicit pattern.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Landed CSV files write a missing value as \N and empty text as "", so the two
# stay distinct when read back (a bare empty field would read as null).
CSV_NULL = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "nullValue": CSV_NULL,
    # Quotes inside a value are doubled, and text keeps its line breaks and padding.
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = CSV_OPTIONS | {"mode": "FAILFAST", "multiLine": "true"}
# Files with line breaks in values can't be split among tasks, so they are kept short.
ROWS_PER_FILE = 500_000


def _reader(spark: SparkSession, fmt: str, schema, suffix: str):
    return (spark.read.format(fmt).schema(schema)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", f"*{suffix}"))


def scan_exports(spark: SparkSession, prefix: str, fmt: str = "csv", suffix: str | None = None,
                 schema=None) -> DataFrame:
    """All export files under ``prefix`` ending in ``suffix``, read with a declared schema.

    Raises when no file matches: an empty listing is a landing failure, not an
    empty bill.
    """
    suffix = suffix if suffix is not None else f".{fmt}"
    schema = schema or (COST_LINES_CSV if fmt == "csv" else COST_LINES)
    reader = _reader(spark, fmt, schema, suffix)
    if fmt == "csv":
        reader = reader.options(**READ_OPTIONS)
    df = reader.load(prefix)
    if not df.inputFiles():
        raise FileNotFoundError(f"no export files matching *{suffix} under {prefix}")
    return df


def write_csv_exports(df: DataFrame, path: str) -> None:
    """Land a DataFrame as CSV export files with a header, nulls as \\N and empty text as "".
    Fails if a text equals the null marker, which would come back as a missing value."""
    def checked(name: str) -> Column:
        clash = F.raise_error(F.lit(f"a value of {name} equals the null marker {CSV_NULL}"))
        return F.when(F.col(name) == CSV_NULL, clash).otherwise(F.col(name)).alias(name)

    kept = df.select(*(checked(name) if kind == "string" else F.col(name) for name, kind in df.dtypes))
    kept.write.mode("errorifexists").options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


@dataclass(frozen=True)
class ProviderExport:
    """Where a cloud provider's billing export lies, and which of its columns fills which ledger column."""

    provider: str
    path: str
    columns: dict[str, str]
    format: str = "csv"


def scan_provider_export(spark: SparkSession, export: ProviderExport) -> DataFrame:
    """All lines of one provider's export under ledger names, with nothing parsed but the cost.

    CSV columns are found by the header, and all files must have the same one. Raises when there
    are no files: a provider whose export failed to arrive is not a provider without costs.
    """
    reader = (spark.read.format(export.format).option("recursiveFileLookup", "true")
              .option("pathGlobFilter", f"*.{export.format}"))
    if export.format == "csv":
        reader = reader.options(**READ_OPTIONS).option("enforceSchema", "false")
    try:
        lines = reader.load(export.path)
    except AnalysisException as missing:
        raise FileNotFoundError(f"no {export.format} export of {export.provider} under {export.path}") from missing
    return lines.select(F.lit(export.provider).alias("provider"), *(
        F.col(f"`{source}`").cast(LEDGER[name].dataType).alias(name) for name, source in export.columns.items()))
