"""Read large delimited text files whose quoted fields may hold line breaks, in parallel.

A line break ends a record only outside quotes, that is after an even number
of quotes in its file.  Spark splits a file at line breaks, so a split can
begin in the middle of a field.  The quotes of every split are counted first;
adding the counts up along the file tells for each split whether it begins
inside a field.  Then every split finds its records alone, and only those that
reach over a split's end are put together from their pieces.

Files in which every line is a record, as most are, need none of this and go to Spark's own reader.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPLIT = ["file", "block"]
WHOLE, END, START = 0, 1, 2                               # a record, or its last or first piece in a split; a piece may be all of a split
PIECES = "file int, block long, kind int, header boolean, text string"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of every split; lines come in file order, one split after the other."""
    split, lines, odd, kind, header = None, [], 0, WHOLE, False

    def rest() -> pa.RecordBatch:
        """What is left open at the end of a split."""
        return pa.RecordBatch.from_pylist([dict(file=split[0], block=split[1], kind=END if kind == END else START, header=header, text="\n".join(lines))], schema)

    schema = pa.schema([("file", pa.int32()), ("block", pa.int64()), ("kind", pa.int32()), ("header", pa.bool_()), ("text", pa.string())])
    for batch in batches:
        files, blocks = batch.column("file").to_numpy(), batch.column("block").to_numpy()
        text, quotes, begins_odd = batch.column("value").to_pylist(), batch.column("quotes").to_numpy(), batch.column("odd").to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero((blocks[1:] != blocks[:-1]) | (files[1:] != files[:-1])) + 1), len(files)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            if (files[a], blocks[a]) != split:
                if lines:
                    yield rest()
                split, lines, odd = (int(files[a]), int(blocks[a])), [], int(begins_odd[a])
                kind, header = END if odd else WHOLE, not blocks[a]
            after = (odd + np.cumsum(quotes[a:b])) & 1
            ends = (np.flatnonzero(after == 0) + a + 1).tolist()
            if ends:
                found = ["\n".join(lines + text[a:ends[0]]), *("\n".join(text[x:y]) if y > x + 1 else text[x] for x, y in zip(ends, ends[1:]))]
                n, lines = len(found), text[ends[-1]:b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, split[0], np.int32)), pa.array(np.full(n, split[1])), pa.array([kind] + [WHOLE] * (n - 1), pa.int32()), pa.array([header] + [False] * (n - 1)), pa.array(found, pa.string())], schema=schema)
                kind, header = WHOLE, False
            else:
                lines += text[a:b]
            odd = int(after[-1])
    if lines:
        yield rest()


def _quotes(value: Column) -> Column:
    return (F.octet_length(value) - F.octet_length(F.replace(value, F.lit('"'), F.lit("")))).cast("long")


def text_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of a delimited text file or folder but each file's header, one string each.

    Fields that hold quotes must themselves be quoted, with quotes doubled, as
    the format's standard asks; empty lines between records are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value",
        _quotes(F.col("value")).alias("quotes"))
    ahead = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("path", "block").agg(F.sum("quotes").alias("n")) \
        .select("path", "block", (F.coalesce(F.sum("n").over(ahead), F.lit(0)) % 2 == 1).alias("odd"))
    # One small row per split of the files, so it can always be sent to every task; lines keep their order.
    known_splits = splits.collect()                       # counted once, for the join and the question below
    numbers = {file: i for i, file in enumerate(sorted({s.path for s in known_splits}))}       # lines carry a number, not the path
    splits = spark.createDataFrame([(*s, numbers[s.path]) for s in known_splits], "path string, block long, odd boolean, file int")
    known = F.coalesce("odd", F.raise_error(F.lit("the files were split differently on the second read")).cast("boolean"))
    pieces = lines.join(F.broadcast(splits), ["path", "block"], "left").select(*SPLIT, "value", "quotes", known.alias("odd")).mapInArrow(_pieces, PIECES)
    records = pieces.where((F.col("kind") == WHOLE) & ~F.col("header")).select("text")
    if any(s.odd for s in known_splits):
        # A record begins with each first piece; pieces without one before them go on with it.
        order = Window.partitionBy("file").orderBy("block", "kind")
        broken = pieces.where(F.col("kind") != WHOLE).withColumn("record", F.count_if(F.col("kind") == START).over(order))
        joined = broken.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("block", "kind", "text"))).alias("parts"), F.bool_or("header").alias("header"))
        records = records.unionByName(joined.where(~F.col("header")).select(F.array_join("parts.text", "\n").alias("text")))
    return records.select(F.when(F.endswith("text", F.lit("\r")), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text")).alias("text")).where(F.trim("text") != "")


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names of a headed comma-separated file or folder."""
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path).columns


def one_record_per_line(spark: SparkSession, path: str) -> bool:
    """Whether no quoted field reaches over a line's end and no line ends in a carriage return."""
    value = F.col("value")
    return not spark.read.option("lineSep", "\n").text(path).where(value.contains("\r") | (value.contains('"') & (_quotes(value) % 2 == 1))).head(1)


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """A headed comma-separated file or folder with every column as text."""
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in header_columns(spark, path))
    if one_record_per_line(spark, path):
        return spark.read.schema(schema).option("header", True).option("escape", '"').option("lineSep", "\n").csv(path)
    return text_records(spark, path).select(F.from_csv("text", F.lit(schema), {"escape": '"'}).alias("r")).select("r.*")
