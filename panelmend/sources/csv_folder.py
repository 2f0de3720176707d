"""Validate and read a folder of delivered CSV files, mapping each file's columns by its own header.

Spark's CSV source matches columns by position across files and has no record numbers, so the files are read as
text instead. They are split into blocks like any other input: a huge file is validated, numbered and parsed by many
tasks, and only one summary row per block is shuffled.
"""

import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    first,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    rtrim,
    size,
    transform,
    url_decode,
    when,
)

from panelmend.functions.csv_fields import (
    count_fields,
    parse_field_values,
    has_unpaired_quote,
    split_fields,
    unquote,
)
from panelmend.functions.literals import constant, create_literal_df
from panelmend.operators.skew import fits_broadcast
from panelmend.sources.scratch import stage
from panelmend.sources.storage import Location, PathLike

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
IGNORED = "ignored"
UNREADABLE = "unreadable"
WRONG_COUNT = "wrong_count"
MISSING_COLUMNS = "missing_columns"

# Headers that DataFrame libraries write for a row index in the first column.
INDEX_HEADERS = ("", "Unnamed: 0")

_SUFFIX = ".csv"
_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")
_SPARK_IGNORED_NAME_PATTERN = re.compile(r"^[._]|:")
# Each ViewFs mount table is used once, so caching is disabled. RawLocalFileSystem avoids checksum files, whose names
# cannot contain a colon.
_VIEWFS_SETTINGS = {
    "fs.viewfs.impl.disable.cache": "true",
    "fs.viewfs.enable.inner.cache": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def decoded_input_file_name() -> Column:
    """Return the decoded name of each row's input file. Spark percent-encodes the name but leaves "+" unescaped."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def create_file_name_df(spark: SparkSession, file_names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )


@dataclass(frozen=True)
class CsvLoadResult:
    """A per-file validation report (`files`) and the parsed records of the accepted files (`records`)."""

    files: DataFrame
    records: DataFrame


class CsvFolder:
    """Reader for the CSV files in a folder, optionally limited to `file_names`. `path` may also be a single file.

    `headers` maps each output column to its required CSV header. Files may list the headers in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        headers: Mapping[str, str],
        file_names: Sequence[str] | None = None,
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._headers = headers
        if not self._folder.exists():
            raise FileNotFoundError(f"The delivery {self._folder} does not exist")
        if not self._folder.is_folder():
            self._folder, file_names = self._folder.parent, [self._folder.name]
        self._file_names = (
            self._folder.file_names() if file_names is None else list(file_names)
        )
        self._csv_names = [name for name in self._file_names if name.endswith(_SUFFIX)]
        self._is_bare = file_names is None and not self._csv_names

    def validate(self) -> DataFrame:
        """Return one row per file: file_name, status, and for readable files n_columns, n_rows and missing headers.

        The status is the first that applies: ignored (not named *.csv), unreadable (no header, an unpaired quote
        or a line with more fields than the header), wrong_count, missing_columns, accepted.
        """
        if self._is_bare:
            log.warning(
                "The delivery folder %s holds no %s files", self._folder, _SUFFIX
            )
        return self._report(self._checked_blocks(self._lines()))

    def load(self) -> CsvLoadResult:
        """Validate the files in one scan and parse them lazily in a second. record_no starts at 1 in each file."""
        if self._is_bare:
            raise FileNotFoundError(
                f"The delivery folder {self._folder} holds no {_SUFFIX} files"
            )
        lines_df = _pin_input_splits(self._lines())
        blocks_df = stage(self._checked_blocks(lines_df), "csv-blocks")
        accepted_df = blocks_df.filter(col("status") == ACCEPTED).select(
            "file_name", "block", "header_line", "positions"
        )
        fields = parse_field_values(col("text")).alias("fields")
        value_exprs = (
            f"try_element_at(fields, positions[{index}]) AS `{name}`"
            for index, name in enumerate(self._headers)
        )
        records_df = (
            lines_df.join(
                broadcast(accepted_df) if fits_broadcast(blocks_df) else accepted_df,
                ["file_name", "block"],
            )
            .select(
                "file_name",
                (col("line") - col("header_line")).alias("record_no"),
                "positions",
                fields,
            )
            .filter(col("record_no") > 0)
            .selectExpr("file_name", "record_no", *value_exprs)
        )
        return CsvLoadResult(self._report(blocks_df), records_df)

    def _lines(self) -> DataFrame:
        """Return the non-empty lines, with a `line` ID that is consecutive within each block."""
        lines_df = (
            self._text()
            .withColumn("text", rtrim("text", lit("\r")))
            .filter(col("text") != "")
        )
        return lines_df.withColumn("line", monotonically_increasing_id())

    def _text(self) -> DataFrame:
        """Read all lines of all CSV files. Spark's line reader drops a byte-order mark at the start of a file."""
        names, scan_dfs = self._csv_names, []
        if regular_paths := [
            f"{self._folder}/{name}"
            for name in names
            if not _SPARK_IGNORED_NAME_PATTERN.search(name)
        ]:
            scan_dfs.append(self._scan(regular_paths, decoded_input_file_name(), {}))
        if spark_ignored_names := [
            name for name in names if _SPARK_IGNORED_NAME_PATTERN.search(name)
        ]:
            scan_dfs.append(self._scan_under_numbers(spark_ignored_names))
        if not scan_dfs:
            return create_literal_df(
                self._spark, [], "file_name string, block bigint, text string"
            )
        return reduce(DataFrame.unionByName, scan_dfs)

    def _scan_under_numbers(self, names: list[str]) -> DataFrame:
        """Read the files in place by mounting them under numeric aliases in Hadoop ViewFs."""
        mount_table = uuid.uuid4().hex
        links = {
            f"fs.viewfs.mounttable.{mount_table}.link./{i}": (self._folder / name).uri()
            for i, name in enumerate(names)
        }
        file_name_col = get(
            constant(names, "array<string>"), decoded_input_file_name().cast("int")
        )
        return self._scan(
            [f"viewfs://{mount_table}/{i}" for i in range(len(names))],
            file_name_col,
            _VIEWFS_SETTINGS | links,
        )

    def _scan(
        self, paths: Sequence[str], file_name_col: Column, options: Mapping[str, str]
    ) -> DataFrame:
        escaped_paths = [_GLOB_CHARACTERS.sub(r"\\\g<0>", path) for path in paths]
        return (
            self._spark.read.options(**options)
            .text(escaped_paths, lineSep="\n")
            .select(
                file_name_col.alias("file_name"),
                col("_metadata.file_block_start").alias("block"),
                col("value").alias("text"),
            )
        )

    def _checked_blocks(self, lines_df: DataFrame) -> DataFrame:
        """Return one row per block, with its file's validation status, line number offset and column positions."""
        blocks_df = lines_df.groupBy("file_name", "block").agg(
            count("*").alias("n_lines"),
            F.min("line").alias("first_line"),
            split_fields(min_by("text", "line")).alias("first_fields"),
            F.max(count_fields(col("text"))).alias("width"),
            bool_or(has_unpaired_quote(col("text"))).alias("unpaired_quote"),
        )
        running_window = Window.partitionBy("file_name").orderBy("block")
        file_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        header = first("first_fields").over(file_window)
        lines_before = F.sum("n_lines").over(running_window) - col("n_lines")
        blocks_df = blocks_df.select(
            "file_name",
            "block",
            (lines_before == 0).alias("holds_header"),
            (col("first_line") - lines_before).alias("header_line"),
            (F.sum("n_lines").over(file_window) - 1).alias("n_rows"),
            (
                bool_or("unpaired_quote").over(file_window)
                | (F.max("width").over(file_window) > size(header))
            ).alias("broken"),
            header.alias("header"),
        ).withColumn("header", transform("header", unquote))

        expected_headers = constant(list(self._headers.values()), "array<string>")
        n_columns = size("header") - col("header")[0].isin(*INDEX_HEADERS).cast("int")
        missing_headers = array_except(expected_headers, "header")
        status = (
            when(col("broken"), UNREADABLE)
            .when(n_columns != len(self._headers), WRONG_COUNT)
            .when(size(missing_headers) > 0, MISSING_COLUMNS)
            .otherwise(ACCEPTED)
        )
        return blocks_df.withColumns(
            {
                "status": status,
                "n_columns": n_columns,
                "missing": array_join(missing_headers, ", "),
                "positions": transform(
                    expected_headers,
                    lambda name: array_position("header", name).cast("int"),
                ),
            }
        ).drop("header")

    def _report(self, blocks_df: DataFrame) -> DataFrame:
        files_df = create_file_name_df(self._spark, self._file_names)
        fallback_status = when(
            col("file_name").endswith(_SUFFIX), UNREADABLE
        ).otherwise(IGNORED)
        return files_df.join(
            blocks_df.filter("holds_header"), "file_name", "left"
        ).select(
            "file_name",
            coalesce("status", fallback_status).alias("status"),
            *(
                when(~col("broken"), col(name)).alias(name)
                for name in ("n_columns", "n_rows", "missing")
            ),
        )


def _pin_input_splits(df: DataFrame) -> DataFrame:
    """Plan the input splits once. Spark would otherwise resize them for each job based on the available cores."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()), spark
    )
