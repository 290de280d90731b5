"""Reading the input tables: Parquet or headed CSV, validated, typed by column name.

A site folder holds one file (or folder of part files) per table, named
``<table>.<ext>`` or ``clif_<table>.<ext>``.  Nothing here touches data rows on
the driver: existence checks and schemas are metadata only.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ventwise.functions.time import local_date, site_instant
from ventwise.sources.schemas import FILE_ALIASES, FLAG_COLUMNS, OPTIONAL, TABLES
from ventwise.sources.text_records import header_columns, read_delimited

PROBLEMS_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("problem", StringType()),
    StructField("column_name", StringType()),
])


class TableValidationError(RuntimeError):
    """Raised once, listing every missing table and column."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


@dataclass(frozen=True)
class TableSource:
    """Where a site's tables live and how they are stored."""

    directory: str
    file_type: str = "parquet"
    tz: str = "UTC"
    multi_line: bool = True          # text fields may hold line breaks; without any, reading skips the search for them

    def candidates(self, table: str) -> list[str]:
        stems = (table,) + FILE_ALIASES.get(table, ())
        names = [f"{s}.{self.file_type}" for s in stems] + [f"clif_{s}.{self.file_type}" for s in stems]
        return [f"{self.directory.rstrip('/')}/{n}" for n in names]

    def locate(self, spark: SparkSession, table: str) -> str | None:
        for path in self.candidates(table):
            if _exists(spark, path):
                return path
        return None

    def columns(self, spark: SparkSession, path: str) -> list[str]:
        """Column names of a table, without reading its rows."""
        return header_columns(spark, path) if self.file_type == "csv" else self.read_raw(spark, path).columns

    def read_raw(self, spark: SparkSession, path: str) -> DataFrame:
        if self.file_type == "parquet":
            return spark.read.parquet(path)
        if self.file_type == "csv":
            # Every column as text, bound by header name; typed later by name.
            # Quotes inside quoted text are doubled, as spreadsheet and database exports write them.
            if self.multi_line:
                return read_delimited(spark, path)
            return spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
        raise ValueError(f"unsupported file type {self.file_type!r}")


def find_problems(spark: SparkSession, source: TableSource, tables: Iterable[str] | None = None) -> list[tuple]:
    """Every missing table and column, as ``(table, problem, column)`` tuples."""
    problems: list[tuple] = []
    for table in tables or TABLES:
        path = source.locate(spark, table)
        if path is None:
            problems.append((table, "missing_table", None))
            continue
        present = set(source.columns(spark, path))
        problems.extend((table, "missing_column", c) for c in TABLES[table] if c not in present)
    return problems


def validate_tables(spark: SparkSession, source: TableSource, tables: Iterable[str] | None = None) -> DataFrame:
    """Report of all problems; empty means the folder passes the pre-flight check."""
    return spark.createDataFrame(find_problems(spark, source, tables), PROBLEMS_SCHEMA)


def require_valid(spark: SparkSession, source: TableSource, tables: Iterable[str] | None = None) -> None:
    """Fail once, listing every problem, before any work is done."""
    problems = find_problems(spark, source, tables)
    if problems:
        lines = [f"{t}: {p}" + (f" {c}" if c else "") for t, p, c in problems]
        raise TableValidationError("input tables failed the pre-flight check:\n  " + "\n  ".join(lines))


def _number_from_text(c: Column) -> Column:
    """The text as a double, NULL where it is none.

    A failed conversion costs many times a successful one, and columns are often mostly filled with
    a word for "missing", so only text that begins like a number is converted.
    """
    return F.when(c.rlike(r"^[\x00-\x20]*[+-]?(\.?[0-9]|[iI][nN][fF]|[nN][aA][nN])"), c.try_cast("double"))


def _flag_from_text(c: Column) -> Column:
    text = F.lower(F.trim(c))
    return (
        F.when(text.isin("true", "t", "yes", "y"), F.lit(1))
        .when(text.isin("false", "f", "no", "n"), F.lit(0))
        .otherwise(_number_from_text(c).cast("int"))
    )


def _timestamp_from_text(c: Column, tz: str) -> Column:
    # Text with an explicit offset or Z after the time of day is an instant; bare
    # wall-clock text and bare dates are read in the site's zone.
    has_zone = c.rlike(r":\d{2}(\.\d*)?\s*(Z|[+-]\d{2}(:?\d{2})?)$")
    colon = F.regexp_replace(F.regexp_replace(c, r"([+-]\d{2})(\d{2})$", "$1:$2"), r"([+-]\d{2})$", "$1:00")
    general = F.when(has_zone, colon.try_cast("timestamp")).otherwise(site_instant(c.try_cast("timestamp_ntz"), tz))
    # Most text is a plain date and time, which reads much faster as an instant that is then moved to the zone.
    plain = F.when(F.substring(c, 5, 1) == "-", F.concat(c, F.lit("Z")).try_cast("timestamp"))
    return F.coalesce(F.to_utc_timestamp(plain, tz), general)


def _cast(c: Column, source_type: DataType, target: DataType, table: str, name: str, tz: str) -> Column:
    if isinstance(source_type, StringType) and not isinstance(target, StringType):
        if (table, name) in FLAG_COLUMNS:
            return _flag_from_text(c)
        if isinstance(target, TimestampType):
            return _timestamp_from_text(c, tz)
        if isinstance(target, IntegerType):
            return _number_from_text(c).cast("int")
        if isinstance(target, DoubleType):
            return F.nanvl(_number_from_text(c), F.lit(None).cast("double"))
        return c.try_cast(target)
    if isinstance(target, DoubleType) and isinstance(source_type, (DoubleType, FloatType)):
        # NaN becomes NULL so that comparisons and fallbacks treat it as missing.
        return F.when(F.isnan(c), F.lit(None)).otherwise(c.cast("double"))
    if isinstance(target, TimestampType) and source_type.typeName() in ("timestamp_ntz", "date"):
        # Naive times and dates are wall-clock readings in the site's zone.
        return site_instant(c.cast("timestamp_ntz"), tz)
    if isinstance(target, IntegerType) and isinstance(source_type, (DoubleType, FloatType)):
        return F.when(F.isnan(c), F.lit(None)).otherwise(c).cast("int")
    if isinstance(target, DateType) and isinstance(source_type, TimestampType):
        return local_date(c, tz)
    return c.cast(target)


def typed(df: DataFrame, table: str, tz: str = "UTC") -> DataFrame:
    """Cast known columns to their declared types by name; keep extra columns as they are."""
    schema = TABLES[table]
    known = schema | OPTIONAL.get(table, {})
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in df.schema.fields:
        if f.name in known:
            cols.append(_cast(F.col(f"`{f.name}`"), f.dataType, known[f.name], table, f.name, tz).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    missing = [c for c in schema if c not in types]
    cols.extend(F.lit(None).cast(schema[c]).alias(c) for c in missing)
    return df.select(*cols)


def _cell(place: int, name: str, kind: DataType) -> Column:
    """A loaded value under the column's number, in the one of three fields that fits its type."""
    c = F.col(f"`{name}`")
    whole = real = text = None
    if isinstance(kind, TimestampType):
        whole = F.unix_micros(c)
    elif isinstance(kind, DateType):
        whole = F.unix_date(c)
    elif isinstance(kind, IntegerType):
        whole = c
    elif isinstance(kind, DoubleType):
        real = c
    else:
        text = c.cast("string")
    fields = (("whole", whole, "long"), ("real", real, "double"), ("text", text, "string"))
    return F.struct(F.lit(place).alias("place"), (c.isNull() & F.col(f"`given {name}`")).alias("unreadable"),
                    *((F.lit(None) if v is None else v).cast(t).alias(n) for n, v, t in fields))


def import_report(spark: SparkSession, source: TableSource, tables: Iterable[str] | None = None, validate: bool = True) -> DataFrame:
    """What loading a site's files gives, per table and column.

    ``n_filled`` counts loaded values, ``n_unreadable`` fields that hold text which does not fit
    the column's type and so load as NULL; ``earliest`` and ``latest`` bound the instants of time
    columns.
    """
    if validate:
        require_valid(spark, source, tables)
    reports = []
    for table in tables or TABLES:
        raw = source.read_raw(spark, source.locate(spark, table))
        given = raw.withColumns({f"given {c}": F.col(f"`{c}`").isNotNull() for c in raw.columns})
        loaded = typed(given, table, source.tz)
        types = {f.name: f.dataType for f in loaded.schema.fields}
        cells = F.array(*(_cell(i, c, types[c]) for i, c in enumerate(raw.columns)))
        # Equal values meet first, so that counting distinct ones never gathers a column.
        values = loaded.select(F.inline(cells)).groupBy("place", "unreadable", "whole", "real", "text").agg(F.count("*").alias("n"))
        filled = F.coalesce(F.col("whole").isNotNull() | F.col("real").isNotNull() | F.col("text").isNotNull(), F.lit(False))
        times = F.col("place").isin([i for i, c in enumerate(raw.columns) if isinstance(types[c], TimestampType)])
        instant = F.when(times, F.timestamp_micros("whole"))
        counted = values.groupBy("place").agg(
            F.sum("n").alias("n_rows"), F.sum(F.when(filled, F.col("n"))).alias("n_filled"), F.sum(F.when(F.col("unreadable"), F.col("n"))).alias("n_unreadable"),
            F.count_if(filled).alias("n_distinct"), F.min(instant).alias("earliest"), F.max(instant).alias("latest"))
        names = spark.createDataFrame(list(enumerate(raw.columns)), "place int, column_name string")
        filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_filled", "n_unreadable", "n_distinct")]
        reports.append(names.join(counted, "place", "left").select(F.lit(table).alias("table_name"), "column_name", *filled, "earliest", "latest"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def load_tables(
    spark: SparkSession,
    directory: str,
    file_type: str = "parquet",
    tz: str = "UTC",
    tables: Iterable[str] | None = None,
    validate: bool = True,
) -> dict[str, DataFrame]:
    """Lazily load and type the requested tables (all eleven by default).

    With ``validate`` every table is checked for presence and required columns
    before anything is returned, and a single error lists all problems.
    """
    source = TableSource(directory, file_type, tz)
    raw: dict[str, DataFrame] = {}
    problems: list[tuple] = []
    for table in list(tables or TABLES):
        path = source.locate(spark, table)
        if path is None:
            problems.append((table, "missing_table", None))
            continue
        raw[table] = source.read_raw(spark, path)
        present = set(raw[table].columns)
        problems.extend((table, "missing_column", c) for c in TABLES[table] if c not in present)
    if problems and validate:
        lines = [f"{t}: {p}" + (f" {c}" if c else "") for t, p, c in problems]
        raise TableValidationError("input tables failed the pre-flight check:\n  " + "\n  ".join(lines))
    missing = [t for t, p, _ in problems if p == "missing_table"]
    if missing:
        raise TableValidationError("missing tables: " + ", ".join(missing))
    return {t: typed(df, t, tz) for t, df in raw.items()}


def scan_parquet(spark: SparkSession, directory: str, table: str, tz: str = "UTC") -> DataFrame:
    return load_tables(spark, directory, "parquet", tz, [table], validate=False)[table]


def scan_csv(spark: SparkSession, directory: str, table: str, tz: str = "UTC") -> DataFrame:
    return load_tables(spark, directory, "csv", tz, [table], validate=False)[table]
