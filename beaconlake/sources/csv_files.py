"""Read and write CSV files with a fixed header, and validate untrusted files line by line."""

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake import schemas, settings
from beaconlake.functions import csv_text
from beaconlake.operators.fence import optimizer_barrier

ROW_INDEX = "row_index"

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class Layout:
    """A CSV file's schema. The header uses uppercase column names and leaves the row index unnamed."""

    columns: schemas.Columns
    time_separator: str = "T"
    required: tuple[str, ...] = ()

    @property
    def titles(self) -> list[str]:
        return ["" if name == ROW_INDEX else name.upper() for name in self.columns]

    def heads(self, file_text: Column) -> Column:
        """Check whether a file's first line exactly matches this header, ignoring any byte-order mark."""
        return file_text.rlike(rf"\A\uFEFF?\Q{','.join(self.titles)}\E(?:\r?\n|\z)")


def write(df: DataFrame, layout: Layout, output_dir: str) -> None:
    """Write one CSV file per partition to a new directory. Reading the files in name order preserves row order.

    Null is written as an empty field and the empty string as ``""``. Spark also uses ``emptyValue`` for an unnamed
    header column, so nulls and empty strings are swapped before writing, as are ``nullValue`` and ``emptyValue``.
    """
    formatted_cols = (
        csv_text.format_field(F.col(name), data_type, layout.time_separator)
        for name, data_type in layout.columns.items()
    )
    swapped_df = df.select(
        *(F.when(col.isNull(), "").when(col != "", col) for col in formatted_cols)
    )
    swapped_df.toDF(*layout.titles).write.options(
        **_CSV_OPTIONS, emptyValue="", nullValue='""'
    ).csv(output_dir)


def read(spark: SparkSession, layout: Layout, input_dir: str) -> DataFrame:
    """Read trusted CSV files, such as those from ``write``, failing fast on a malformed line or header."""
    # Without a custom nullValue, Spark also reads "" as null. This sentinel doubles as the name of an unnamed column.
    null_sentinel = uuid.uuid4().hex
    header_schema = {
        name or null_sentinel: data_type
        for name, data_type in zip(layout.titles, layout.columns.values(), strict=True)
    }
    reader = spark.read.options(
        **_CSV_OPTIONS,
        nullValue=null_sentinel,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return (
        reader.schema(schemas.to_ddl(header_schema))
        .csv(input_dir)
        .toDF(*layout.columns)
    )


def read_text_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's non-hidden files as ``file_name`` and ``file_text`` rows for ``parse_lines``."""
    files = spark.read.format("binaryFile").load(input_dir)
    text_df = files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").cast("string").alias("file_text"),
    )
    # Spark lists empty files but returns no rows for them, so add them back.
    file_names = pa.array(
        [unquote(uri.rpartition("/")[2]) for uri in files.inputFiles()], pa.string()
    )
    empty_files_df = spark.createDataFrame(
        pa.table({"file_name": file_names})
    ).subtract(text_df.select("file_name"))
    return text_df.unionByName(empty_files_df.withColumn("file_text", F.lit("")))


def with_is_long(files: DataFrame) -> DataFrame:
    """Add ``is_long`` to flag files with more than one slice of lines, which ``parse_lines`` can repartition."""
    first_slice = F.substring_index("file_text", "\n", settings.SLICE_ROWS.of(files))
    return files.withColumn("is_long", ~first_slice.eqNullSafe(F.col("file_text")))


def parse_lines(files: DataFrame, layout: Layout, spread: bool = True) -> DataFrame:
    """Parse the files whose header matches ``layout`` into one row per data line.

    Returns ``file_name``, ``line_number``, ``line``, the typed columns and ``problem``, which is null for valid lines.
    Blank lines and repeated headers are skipped but still count towards line numbers.
    If ``spread`` is false, there is no shuffle and each file is parsed by the task that reads it.
    """
    header = ",".join(layout.titles)
    line = F.col("line")
    fields = F.col("_fields")
    matching_df = files.where(layout.heads(F.col("file_text")))
    lines_df = matching_df.select(
        "file_name", F.posexplode(F.split("file_text", r"\r?\n")).alias("index", "line")
    )
    lines_df = lines_df.where((F.col("index") > 0) & ~line.isin("", header))
    # Parsing costs far more than shuffling, and file sizes may be heavily skewed. Repartition by contiguous file
    # slice: distributing individual lines would make later partial aggregation less effective as the task count grows.
    file_slice = F.floor(F.col("index") / settings.SLICE_ROWS.of(files))
    partitioned_df = (
        lines_df.repartition("file_name", file_slice) if spread else lines_df
    )
    fields_df = partitioned_df.select(
        "file_name",
        (F.col("index") + 1).alias("line_number"),
        line,
        csv_text.split_fields(line, len(layout.columns)).alias("_fields"),
    )

    parsed_cols = {}
    parse_error = F.when(fields.isNull(), "wrong fields")
    for index, (name, data_type) in enumerate(layout.columns.items()):
        parsed_cols[name] = csv_text.parse_field(fields[index], data_type)
        expects_value = (
            F.lit(True) if name in layout.required else fields[index].isNotNull()
        )
        parse_error = parse_error.when(
            expects_value & F.col(name).isNull(), f"bad {name}"
        )
    return (
        optimizer_barrier(fields_df.withColumns(parsed_cols))
        .withColumn("problem", parse_error)
        .drop("_fields")
    )
