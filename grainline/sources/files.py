"""File readers and writers: text lines, TSV, CSV, JSON, key-value text, raw files.

Writers refuse to overwrite an existing output (``errorifexists``) unless the
caller asks otherwise, and never collect rows to the driver. Ordered output
files are produced with a range shuffle plus a sort within partitions, so
part files concatenated in name order are globally ordered without sending
all rows through one task.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def without_carriage_return(name: str) -> Column:
    """The text column ``name`` without a single carriage return at its very end."""
    return F.regexp_replace(name, r"\r\z", "").alias(name)


def read_lines(
    spark: SparkSession,
    path: str | list[str],
    keep_carriage_returns: bool = False,
    recursive: bool = True,
) -> DataFrame:
    """One row per text line (``value``), local or on cluster storage.

    Lines are split at ``\\n`` only, so a carriage return inside a line never
    splits it. A ``\\r`` right before the ``\\n`` belongs to the line break
    (CRLF files) and is removed unless ``keep_carriage_returns``. With
    ``recursive`` every file below ``path`` is read. Large files split across
    tasks.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    lines = reader.text(path)
    if keep_carriage_returns:
        return lines
    return lines.select(without_carriage_return("value"))


def read_tsv(spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
    """Headerless tab-separated text to named string columns.

    A line ends at a line feed, a carriage return or both, and is split at every tab: nothing
    is quoted or trimmed. Empty fields are empty text, missing ones NULL, and extra ones are
    ignored; typing is left to the caller so that a bad field never fails the job.
    """
    names = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
    fields = F.split("value", "\t", -1)
    return spark.read.text(path).select(*[F.get(fields, F.lit(i)).alias(name) for i, name in enumerate(names)])


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """CSV with a header row.

    With a schema (preferred at scale) the file is read once; without one the
    types are inferred in an extra pass. Quoted fields may hold separators,
    quotes and line breaks; whitespace is kept as written, and quoted empty text
    differs from a missing value. One task reads each file; where no field
    holds a line break, ``multiline=False`` lets large files be split.
    """
    reader = (
        spark.read.option("header", "true")
        .option("multiLine", str(multiline).lower())
        .option("lineSep", "\n")
        .option("escape", '"')
        # Text that no field holds: only an empty field without quotes is NULL.
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def _ordered(df: DataFrame, order: list[Column] | None, files: int | None) -> DataFrame:
    if order:
        if files == 1:
            # One file: no range boundaries to sample, just one sorted partition.
            return df.repartition(1).sortWithinPartitions(*order)
        if files:
            return df.repartitionByRange(files, *order).sortWithinPartitions(*order)
        return df.orderBy(*order)
    if files:
        return df.repartition(files)
    return df


def write_json(
    df: DataFrame,
    path: str,
    order: list[Column] | None = None,
    files: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """JSON lines. ``order`` sorts the output across part files in name order;
    ``files`` fixes the number of part files (use 1 only for small reports)."""
    _ordered(df, order, files).write.mode(mode).json(path)


def write_csv(
    df: DataFrame,
    path: str,
    order: list[Column] | None = None,
    files: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """CSV with a header row; values are written untrimmed and quoted when needed.

    Files stay small enough to be read by one task each (see :func:`read_csv`)."""
    (
        _ordered(df, order, files)
        .write.mode(mode)
        .option("maxRecordsPerFile", 1_000_000)
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A single string column as headerless text lines, one per row."""
    if len(df.columns) != 1:
        raise ValueError("write_lines takes a DataFrame with exactly one string column")
    df.write.mode(mode).text(path)


def write_key_values(
    df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists"
) -> None:
    """``key<TAB>value`` lines sorted by key in ascending byte order.

    The sort is a range shuffle, so part files in name order are globally
    ordered. Spark compares strings by their UTF-8 bytes, which is the byte
    order of the written lines.
    """
    lines = df.select(
        F.col(key).alias("__key"),
        F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value"),
    )
    lines.orderBy("__key").select("value").write.mode(mode).text(path)


def read_key_values(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Lines of :func:`write_key_values`: the text before the last tab, and a bigint."""
    line = F.col("value")
    number = F.substring_index(line, "\t", -1)
    text = F.substring(line, F.lit(1), F.char_length(line) - F.char_length(number) - 1)
    return (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(text.alias(key), number.cast("bigint").alias(value))
    )


def ingest_files(
    spark: SparkSession,
    source: str,
    dest: str,
    glob: str | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Load every file under ``source`` into one Parquet table at ``dest``, overwriting.

    One row per file: path, modification time, length and content bytes. The
    binary-file reader lists the folder in parallel and reads each file in a
    task, so many files load without passing through the driver. Returns the
    written table.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listed = reader.load(source)
    files = listed.select("path", "modificationTime", "length", "content")
    # The binary-file source reads no split, hence no row, for a zero-length
    # file; the file index Spark already listed still names it, so such files
    # are added back with an empty content.
    def key(c):
        return F.regexp_replace(c, "^file:/+", "file:/")

    # The index names files as escaped URIs; the rows carry unescaped paths.
    every = spark.createDataFrame([(unquote(p),) for p in listed.inputFiles()], "path string")
    empty = every.join(
        files.select(key(F.col("path")).alias("__key")),
        key(every["path"]) == F.col("__key"),
        "left_anti",
    ).select(
        key(F.col("path")).alias("path"),
        F.lit(None).cast("timestamp").alias("modificationTime"),
        F.lit(0).cast("bigint").alias("length"),
        F.lit(b"").cast("binary").alias("content"),
    )
    files.unionByName(empty).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)
