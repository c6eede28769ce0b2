"""Readers and writers for the file formats the studies arrive in.

* header CSV files where ``-1`` and empty fields mean "missing" (a byte-order mark is handled by
  Spark's CSV reader);
* tab- or comma-separated files with given column names;
* JSON documents: arrays of records, and name → value objects turned into rows;
* line corpora: one record per line with a stable 1-based line number per file, and pairs of line
  files that belong together line by line;
* codebooks stored as one file per variable;
* a CSV sink that writes a table with a header.

Readers take an explicit schema where one is known, so a file whose inferred types drift fails
loudly instead of changing types downstream.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.storage import list_dirs, write_and_reload


def read_sentinel_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None,
                      sentinels: Sequence[str] = ("-1",), sep: str = ",") -> DataFrame:
    """Header CSV where empty fields and each of ``sentinels`` are missing (NULL).

    With a schema, fields are read as text and cast once the sentinels are gone, so that a marker
    such as ``NA`` may stand in a number column; any other text there stops the read.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("mode", "FAILFAST")
    if schema is None:
        reader = reader.option("inferSchema", True).option("nullValue", sentinels[0] if sentinels else "")
    else:
        reader = reader.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
    df = reader.csv(path if isinstance(path, str) else list(path))
    missing = ["", *sentinels]
    return df.select(*[F.when(~F.col(f"`{f.name}`").cast("string").isin(missing), F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name)
                       for f in (schema or df.schema).fields])


def read_delimited(spark: SparkSession, path: str | Sequence[str], sep: str = "\t",
                   schema: T.StructType | None = None, header: bool = True) -> DataFrame:
    """Tab- or comma-separated file; without a header the schema names the columns."""
    reader = spark.read.option("header", header).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path if isinstance(path, str) else list(path))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A JSON document holding an array of records (possibly spread over many lines)."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_mapping(spark: SparkSession, path: str, value_type: T.DataType = T.DoubleType(),
                      key: str = "name", value: str = "value") -> DataFrame:
    """A JSON object of name → value pairs as rows (key, value)."""
    raw = spark.read.text(path, wholetext=True)
    parsed = raw.select(F.from_json("value", T.MapType(T.StringType(), value_type)).alias("__m"))
    return parsed.select(F.explode("__m").alias(key, value))


def read_json_attributes(spark: SparkSession, path: str, key: str = "name") -> DataFrame:
    """A JSON object of attributes, each an object of name → number, as rows (key, attribute, value)."""
    raw = spark.read.text(path, wholetext=True)
    parsed = raw.select(F.explode(F.from_json("value", "map<string, map<string, double>>")).alias("attribute", "__m"))
    return parsed.select(F.explode("__m").alias(key, "value"), "attribute").select(key, "attribute", "value")


def _number_lines(lines: DataFrame, file_columns: Sequence[str], number: str) -> DataFrame:
    """Number the rows of a text scan from 1 within each value of ``file_columns``.

    Spark reads each block of a file in one task and in order, so a line's number is its place in
    the block plus the lines of all blocks before it; nothing is sorted.  A file may be a folder of
    parts, which follow each other by name.
    """
    rows = write_and_reload(lines.select(
        *file_columns, "value", F.col("_metadata.file_path").alias("__path"), F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__id")), "lines")
    blocks = rows.groupBy(*file_columns, "__path", "__start").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    before = (Window.partitionBy(*file_columns).orderBy(F.length("__path"), "__path", "__start")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select("__path", "__start", (F.coalesce(F.sum("__lines").over(before), F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    return rows.join(starts, ["__path", "__start"]).select(
        *file_columns, (F.col("__id") + F.col("__shift")).alias(number), F.col("value").alias("text"))


def read_line_corpus(spark: SparkSession, paths: Sequence[str], skip_lines: int = 0) -> DataFrame:
    """Lines of text files as (file, line_no, text), line_no counting from 1 within each file;
    the first ``skip_lines`` lines of every file are left out.  Only line feeds end a line."""
    if not paths:
        return spark.createDataFrame([], "file string, line_no long, text string")
    lines = spark.read.text(list(paths), lineSep="\n").withColumn("file", F.col("_metadata.file_path"))
    return _number_lines(lines, ["file"], "line_no").where(F.col("line_no") > skip_lines)


def read_parallel_lines(spark: SparkSession, texts: str, labels: str, file_columns: Sequence[str]) -> DataFrame:
    """Join two sets of line files by line number: the file columns, ``position``, ``text``, ``label``.

    Both folders hold their files in sub-folders ``<column>=<value>`` for each of ``file_columns``.
    Texts and labels stay as they are, empty lines included.  A line without a partner stops the
    load, since from there on the files would not belong together.
    """
    schema = ", ".join(["value string", *[f"`{c}` string" for c in file_columns]])
    left, right = (_number_lines(spark.read.schema(schema).text(path, lineSep="\n"), file_columns, "position") for path in (texts, labels))
    pairs = left.withColumn("__text", F.lit(True)).join(
        right.withColumnRenamed("text", "label").withColumn("__label", F.lit(True)), [*file_columns, "position"], "full")
    where = F.concat_ws(" ", F.lit("no partner for line"), F.col("position").cast("string"), *file_columns)
    return pairs.select(*file_columns, "position", F.when(F.col("__text") & F.col("__label"), F.col("text"))
                        .otherwise(F.raise_error(where)).alias("text"), "label")


# Fields come back character for character: quotes are doubled inside quotes, and only a field without quotes can be missing.
_EXACT_FIELDS = {"header": True, "escape": '"', "nullValue": "\0", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_appended(spark: SparkSession, paths: Sequence[str], schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Rows of several delimited files, one after another, with columns matched by each file's own header.

    Text stays unchanged.  In number columns an empty field and NaN are both missing.
    """
    def typed(df: DataFrame, f: T.StructField):
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            return value
        value = F.nullif(value, F.lit("")).cast(f.dataType)
        return (F.when(~F.isnan(value), value) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else value).alias(f.name)

    parts = [spark.read.options(**_EXACT_FIELDS, sep=sep).csv(p) for p in paths]
    return reduce(DataFrame.unionAll, [df.select(*[typed(df, f) for f in schema.fields]) for df in parts])


def read_codebook(spark: SparkSession, folder: str, code_column: str = "code", label_column: str = "label",
                  sep: str = ",") -> DataFrame:
    """Per-variable files with code and label columns as one (variable, code, label) table.

    The variable is known from where a file lies: ``variable=<name>/`` folders, or ``<name>.csv``
    in the folder itself.  Labels stay unchanged, with white space, quotes, separators and line
    breaks.
    """
    fields = f"`{code_column}` int, `{label_column}` string"
    by_folder = any(name.startswith("variable=") for name in list_dirs(spark, folder))
    df = spark.read.options(**_EXACT_FIELDS, sep=sep, multiLine=True, lineSep="\n").schema(
        fields + ", variable string" if by_folder else fields).csv(folder)
    name = F.col("variable") if by_folder else F.regexp_replace("_metadata.file_name", r"\.[^.]*$", "")
    return df.select(name.alias("variable"), F.col(code_column).alias("code"), F.col(label_column).alias("label"))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", null_value: str | None = None) -> None:
    """Write ``df`` as header CSV files (one folder); ``null_value`` is written for NULL."""
    writer = df.write.mode(mode).option("header", True)
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)
