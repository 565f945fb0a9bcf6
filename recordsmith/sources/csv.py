"""Header CSV extracts: reading as text, inferred or declared schemas, folders of
files, and writing payload tables back out."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from recordsmith.session import cut_lineage, ship_package
from recordsmith.sources.files import file_stem, largest_file, list_files

#: Files above this many bytes are read by several tasks.
SPLIT_ABOVE = 128 << 20


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = False,
             null_value: str | None = None, multiline: bool = True, split_above: int = SPLIT_ABOVE) -> DataFrame:
    """Read header CSV.

    * no schema, ``infer=False``: every column is text;
    * ``infer=True``: Spark samples the values and picks int, bigint, double,
      boolean or string per column (leading zeros are lost);
    * ``schema``: columns are bound by header name (a header that differs from
      the schema fails the read), and ``null_value`` text (e.g. ``NA``) reads as
      null alongside empty cells. Declared non-nullable fields are not enforced
      by the read; see ``functions.cleaning.enforce_not_null``.

    Quoted values may hold line breaks. Spark reads such a file in one task, so files
    above ``split_above`` bytes are looked through first: if each line is a record,
    they are split at lines; if not, records are put together from their lines by many
    tasks. Only a file with quotes inside of unquoted values is left to one task.
    ``multiline=False`` splits files that are known to have one row per line.
    """
    if multiline and largest_file(spark, path) > split_above:
        lines = text_lines(spark, path)
        if lines.where(~is_record(F.col("line")) | F.regexp_replace("line", r"\r\z", "").contains("\r")).isEmpty():
            multiline = False
        else:
            records = joined_lines(lines, schema.names if schema else None)
            if records.where(~is_record(F.col("record"))).isEmpty():
                return parse_records(spark, path, records, schema, infer, null_value)
    reader = spark.read.option("header", True).option("multiLine", multiline).option("escape", '"')
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``start`` (of the split, in bytes) and ``line`` of CSV files, each split's lines in their order."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))


def is_record(text: Column) -> Column:
    """Whether a text is one whole CSV record, with quotes only around values and, doubled, in quoted ones."""
    bare = F.regexp_replace(F.regexp_replace(text, r"\r\z", ""), '"[^"]*"', "\x01")
    return ~bare.rlike('["\r\n]|[^,\x01]\x01|\x01[^,\x01]')


def join_split_lines(batches: Iterable[pa.RecordBatch], inside: dict[tuple[str, int], bool], names: list[str] | None) -> Iterator[pa.RecordBatch]:
    """The records in the lines of some splits, without headers; ``begun`` and ``ended`` tell which ends of a record its split has.

    ``inside`` names the splits that start within a quoted value. Headers must equal ``names``, if given.
    """
    schema = pa.schema({"file": pa.string(), "start": pa.int64(), "begun": pa.bool_(), "ended": pa.bool_(), "record": pa.binary()})
    split, open_quote, begun, header, lines = None, False, True, False, []
    for batch in batches:
        found = []
        for file, start, line in zip(*(column.to_pylist() for column in batch.columns)):
            if split != (file, start):
                if lines:
                    found.append((*split, begun, False, b"\n".join(lines)))
                split, lines, header = (file, start), [], start == 0
                open_quote = inside[split]
                begun = not open_quote
            lines.append(line)
            open_quote ^= line.count(b'"') % 2 == 1
            if not open_quote:
                record = b"\n".join(lines)
                if not header:
                    found.append((*split, begun, True, record))
                elif names is not None and next(csv.reader([record.decode().removesuffix("\r")])) != names:
                    raise ValueError(f"the header of {file} differs from the declared columns")
                lines, begun, header = [], True, False
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)
    if lines:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*split, begun, False, b"\n".join(lines))))], schema)


def joined_lines(lines: DataFrame, names: list[str] | None = None) -> DataFrame:
    """The ``record`` texts of CSV files whose values may hold line breaks, put together from ``text_lines``.

    Only the number of quotes in each split goes through the driver. Records that run over the
    end of a split, at most two pieces for each, are joined afterwards.
    """
    ship_package(lines.sparkSession)
    lines = cut_lineage(lines.withColumn("line", F.col("line").cast("binary")))  # the same splits for the count and the records
    quotes = F.length(F.regexp_replace(F.col("line").cast("string"), '[^"]', ""))
    counts = lines.groupBy("file", "start").agg((F.sum(quotes) % 2 == 1).alias("odd")).orderBy("file", "start").collect()
    inside, file, is_open = {}, None, False
    for row in counts:
        is_open = is_open and row.file == file
        inside[row.file, row.start] = is_open
        file, is_open = row.file, is_open != row.odd
    found = lines.mapInArrow(lambda batches: join_split_lines(batches, inside, names),
                             "file string, start long, begun boolean, ended boolean, record binary")
    found = found.withColumn("record", F.col("record").cast("string"))
    whole = F.col("begun") & F.col("ended")
    in_order = Window.partitionBy("file").orderBy("start", "begun")
    pieces = found.where(~whole).withColumn("n", F.sum(F.col("begun").cast("int")).over(in_order))
    over_ends = pieces.groupBy("file", "n").agg(F.array_sort(F.collect_list(F.struct("start", "begun", "record"))).alias("pieces"))
    return found.where(whole).select("record").unionByName(over_ends.select(F.array_join("pieces.record", "\n").alias("record")))


def parse_records(spark: SparkSession, path: str, records: DataFrame, schema: T.StructType | None, infer: bool, null_value: str | None) -> DataFrame:
    """The values of CSV records, with the columns that ``read_csv`` gives them.

    Where records end in a carriage return and a line feed, that pair reads as a line feed inside
    of values too, as it does when Spark reads the file in one task.
    """
    text = F.col("record")
    text = F.when(text.endswith("\r"), F.replace(F.regexp_replace(text, r"\r\z", ""), F.lit("\r\n"), F.lit("\n"))).otherwise(text)
    texts = records.select(text.alias("record")).where("trim(record) <> ''")
    options = {"escape": '"'} | ({} if null_value is None else {"nullValue": null_value})
    names = schema.names if schema else spark.read.options(header=True, multiLine=True, **options).csv(path).columns
    types = [field.dataType.simpleString() for field in schema] if schema else ["string"] * len(names)
    if infer and not schema:
        types = [kind for _, kind in spark.read.options(inferSchema=True, **options).csv(texts.rdd.map(lambda row: row.record)).dtypes]
    fields = F.from_csv("record", ", ".join(f"c{i} {kind}" for i, kind in enumerate(types)), options)
    return texts.select(fields.alias("r")).select(*[F.col(f"r.c{i}").alias(name) for i, name in enumerate(names)])


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType, null_value: str | None = None,
                     malformed: str = "malformed_record") -> DataFrame:
    """Read header CSV by a declared schema, with each malformed record's text as in the file in the column ``malformed``.

    A record is malformed if it has more or fewer fields than the schema; that column is null for
    all others. Commas, doubled quotes and line breaks inside quotes belong to the value. Records
    end in a line feed. Spark fills the column while it parses, so all columns have to be read.
    """
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("lineSep", "\n")
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", malformed))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.schema(T.StructType([*schema.fields, T.StructField(malformed, T.StringType())])).csv(path)


def field_count(record: Column) -> Column:
    """The number of fields in a CSV record's text."""
    return F.size(F.split(F.regexp_replace(record, '"[^"]*"', ""), ",", -1))


def read_csv_dir(spark: SparkSession, folder: str, infer: bool = False,
                 schema: T.StructType | None = None) -> dict[str, DataFrame]:
    """Each ``*.csv`` file directly in ``folder`` as its own table, keyed by name without ``.csv``.

    Not recursive and not a union; names come back sorted. Only the listing
    happens on the driver; each table is its own distributed scan.
    """
    return {file_stem(p): read_csv(spark, p, schema=schema, infer=infer) for p in list_files(spark, folder, ".csv")}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with header CSV; quotes inside values are escaped by doubling.

    Spark's CSV writer trims values by default; that is switched off so padded
    text round-trips unchanged.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def csv_directory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """name, columns (header order) and n_rows for each ``*.csv`` file directly in ``folder``.

    The per-file counts run as one job: each table is reduced to one row and the
    rows are unioned.
    """
    from functools import reduce

    tables = read_csv_dir(spark, folder)
    if not tables:
        schema = "name string, columns array<string>, n_rows bigint"
        return spark.createDataFrame([], schema)
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("name"), F.array(*[F.lit(c) for c in df.columns]).alias("columns"), "n_rows")
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
