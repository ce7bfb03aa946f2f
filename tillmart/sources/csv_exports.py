"""Read and validate order-line CSV exports.

Each file has its own header, with columns in any order, and is accepted or rejected as a whole. Spark's CSV source
applies one column order to all files, cannot distinguish an empty extra field from a missing one, and reads each file
in a single task in multiline mode. The files are therefore scanned as text, which splits large files across tasks.
Each record is matched to its file's header in a single join and parsed once for both validation and loading.

An export too large for one file may arrive as a ``file_name=<name>/`` folder of part files, each with its own header.
The folder is treated as a single export.
"""

from __future__ import annotations

import re
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    greatest,
    is_valid_utf8,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    transform,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tillmart.functions.fields import (
    has_unclosed_quote,
    has_odd_quotes,
    read_amount,
    read_date,
    read_integer,
    split_record,
    unless_missing,
    unquoted,
)
from tillmart.functions.money import coalesce_zero
from tillmart.operators.lookup import lookup
from tillmart.operators.running import add_running_totals
from tillmart.schema import SOURCE_LINE, Table
from tillmart.sources.files import Location
from tillmart.sources.scratch import materialize

# Maps each staging column to its CSV header name.
HEADER_NAMES = {
    "row_id": "Row ID",
    "order_id": "Order ID",
    "order_date": "Order Date",
    "ship_date": "Ship Date",
    "ship_mode": "Ship Mode",
    "customer_id": "Customer ID",
    "customer_name": "Customer Name",
    "segment": "Segment",
    "country": "Country",
    "city": "City",
    "state": "State",
    "postal_code": "Postal Code",
    "region": "Region",
    "product_id": "Product ID",
    "category": "Category",
    "sub_category": "Sub-Category",
    "product_name": "Product Name",
    "sales": "Sales",
}
DATE_COLUMNS = ("order_date", "ship_date")

# Schema of the export archive table, with one row per record.
EXPORT_LINES = Table(
    "export_lines", {"file_name": "string", "line_no": "bigint", "line_text": "string"}
)

ACCEPTED = "accepted"

# Columns that identify a physical file and reveal whether it has been overwritten.
FILE_COLUMNS = {"part": "string", "size": "bigint", "modified": "bigint"}

# How to parse ambiguous dates such as 3/4/2025. ``detect`` infers the order per export and falls back to month first.
DATE_ORDERS = ("month_first", "day_first", "detect")

# Record-level validation errors, in order of precedence as the rejection reason.
_VALIDATION_ERRORS = (
    "bad_encoding",
    "open_quote",
    "surplus_fields",
    "bad_row_id",
    "bad_sales",
)

# Hidden paths that Spark's readers skip, and the subset that is writer metadata.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))")
_METADATA_PATH_PATTERN = re.compile(
    r"(^|/)(_SUCCESS$|_temporary/|_spark_metadata/|\.[^/]*\.crc$)"
)

# Number of hash buckets used to select files with an unclosed quote. Bounds the list collected to the driver.
_FILE_GROUPS = 1 << 16


def scan_text(reader: DataFrameReader | DataStreamReader, location: str) -> DataFrame:
    """Read the files at ``location`` (a file, folder or glob) as text lines, in batch or streaming mode."""
    lines = reader.options(recursiveFileLookup="true", lineSep="\n").text(location)
    return lines.selectExpr(
        "_metadata.file_path AS part", "_metadata.file_block_start AS split", "value"
    )


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List ``part``, ``size`` and ``modified`` for each file Spark would read at ``location``, without opening it."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
    )
    return files.select(
        "_metadata.file_path", "length", unix_millis("modificationTime")
    ).toDF(*FILE_COLUMNS)


def find_skipped_files(spark: SparkSession, location: str) -> DataFrame | None:
    """Return ``path``, ``file_name`` and ``status`` for the files that a scan skips, or None if there are none.

    The status is ``hidden_name`` if the file or folder name starts with ``_`` or ``.``, else ``bad_header`` if empty.
    """
    skipped_files = [
        {
            "part": uri,
            "status": (
                "hidden_name" if _HIDDEN_PATH_PATTERN.search(rel_path) else "bad_header"
            ),
        }
        for uri, rel_path, size in Location(spark, location).files()
        if (size == 0 or _HIDDEN_PATH_PATTERN.search(rel_path))
        and not _METADATA_PATH_PATTERN.search(rel_path)
    ]
    if not skipped_files:
        return None
    files = spark.createDataFrame(pa.Table.from_pylist(skipped_files))
    return files.select(
        col("part").alias("path"), _file_name().alias("file_name"), "status"
    )


class Exports:
    """Validates and parses a set of CSV exports.

    ``lines`` has one row per line, with its physical file (``part``), the input ``split`` it was read from, and its
    position in that split (``place``). ``splits`` has one row per split, with its export (``path``, ``file_name``),
    the offset (``shift``) that converts positions to line numbers, and its header layout.
    """

    def __init__(
        self,
        lines: DataFrame,
        splits: DataFrame,
        skipped_files: DataFrame | None = None,
    ):
        self.lines = lines
        self.splits = splits
        self.unread = skipped_files

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, parts: list[str] | None = None
    ) -> Exports:
        """Load the exports at ``location`` (a file, folder or glob). If ``parts`` is given, open only those files."""
        scan_df = scan_text(spark.read, location)
        filtered_df = (
            scan_df if parts is None else scan_df.filter(col("part").isin(parts))
        )
        return cls.from_scan(filtered_df, find_skipped_files(spark, location))

    @classmethod
    def from_scan(
        cls, scan_df: DataFrame, skipped_files: DataFrame | None = None
    ) -> Exports:
        """Load exports from :func:`scan_text`. Files are read once, so validation and loading see the same data."""
        raw = materialize(scan_df.withColumn("place", monotonically_increasing_id()))
        preceding_splits = (
            Window.partitionBy("part")
            .orderBy("split")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        splits = _summarize_splits(_strip_line_endings(raw)).withColumns(
            {
                "shift": coalesce_zero(F.sum("line_count").over(preceding_splits))
                + 1
                - col("first_place"),
                "path": regexp_replace("part", "(/file_name=[^/]+)/.*", "$1"),
                "file_name": _file_name(),
            }
        )
        splits, bucket = materialize(_add_column_positions(splits)), pmod(
            xxhash64("part"), lit(_FILE_GROUPS)
        )
        if buckets := [
            row[0]
            for row in splits.filter("has_open_quote")
            .select(bucket)
            .distinct()
            .collect()
        ]:
            reassembled = materialize(
                _join_quoted_breaks(raw.filter(bucket.isin(buckets)), splits)
            )
            raw = raw.filter(~bucket.isin(buckets)).union(reassembled)
        return cls(_strip_line_endings(raw), splits, skipped_files)

    @classmethod
    def from_archive(cls, export_lines: DataFrame) -> Exports:
        """Load exports from a table with the :data:`EXPORT_LINES` schema."""
        lines = export_lines.selectExpr(
            "file_name AS part", "0L AS split", "line_text", "line_no AS place"
        )
        splits = _summarize_splits(lines).selectExpr(
            "*", "0L AS shift", "part AS path", "part AS file_name"
        )
        return cls(lines, materialize(_add_column_positions(splits)))

    @cached_property
    def _parsed(self) -> DataFrame:
        """Parsed lines with error flags. Dates remain strings because their format may depend on the whole file."""
        typed = {
            "row_id": read_integer(col("row_id")),
            "sales": read_amount(col("sales")),
        }
        error_conditions = {
            "bad_encoding": ~is_valid_utf8("line_text"),
            "open_quote": has_unclosed_quote(col("line_text")),
            "surplus_fields": col("has_surplus"),
            **{
                f"bad_{column}": col(column).isNotNull() & value.isNull()
                for column, value in typed.items()
            },
        }
        return materialize(
            _parse_fields(self.lines, self.splits).select(
                *(
                    "path",
                    "file_name",
                    "header_ok",
                    "has_dates",
                    "is_record",
                    "line_no",
                ),
                *(
                    (col("is_record") & error_conditions[name]).alias(name)
                    for name in _VALIDATION_ERRORS
                ),
                *(
                    typed.get(column, col(column)).alias(column)
                    for column in HEADER_NAMES
                ),
            )
        )

    def verdicts(self) -> DataFrame:
        """Validate the exports and return one row per export with its ``status``.

        The status is the first match among ``bad_header`` (missing header, unknown or duplicate column name, or missing
        date column), ``bad_encoding`` (not UTF-8), ``open_quote``, ``surplus_fields``, ``bad_row_id``, ``bad_sales``
        and ``accepted``. ``bad_records`` counts the invalid records and ``first_bad_line`` locates the first one.
        Unparseable dates are not errors and load as null. Files from :func:`find_skipped_files` are also included.
        """
        is_bad = greatest(*_VALIDATION_ERRORS)
        header_ok = bool_and("header_ok")
        status = coalesce(
            when(~header_ok, "bad_header"),
            *(when(bool_or(name), name) for name in _VALIDATION_ERRORS),
            lit(ACCEPTED),
        )
        results = self._parsed.groupBy("path", "file_name").agg(
            status.alias("status"),
            count_if("is_record").alias("record_count"),
            when(header_ok, count_if(is_bad)).alias("bad_records"),
            when(header_ok, F.min(when(is_bad, col("line_no")))).alias(
                "first_bad_line"
            ),
        )
        return (
            results
            if self.unread is None
            else results.unionByName(self.unread, allowMissingColumns=True)
        )

    def date_orders(self) -> DataFrame:
        """Infer whether dates are month-first or day-first for each export that has both date columns.

        Parsing a day-first file as month-first silently swaps day and month in some dates and nulls the others.
        The ``verdict`` is based on the dates that are valid in only one of the two formats.
        """
        fields = self._parsed.filter("has_dates")
        dates = fields.withColumn(
            "text", explode_outer(when(col("is_record"), array(*DATE_COLUMNS)))
        )
        text = col("text")
        parse_results = dates.withColumns(
            {
                "month_first": read_date(text).isNotNull(),
                "day_first": read_date(text, day_first=True).isNotNull(),
            }
        )
        counts = parse_results.groupBy("path", "file_name").agg(
            expr("count_if(month_first AND NOT day_first) AS month_first_only"),
            expr("count_if(day_first AND NOT month_first) AS day_first_only"),
            expr("count_if(month_first AND day_first) AS either_way"),
            expr(
                "count_if(text IS NOT NULL AND NOT month_first AND NOT day_first) AS unreadable"
            ),
        )
        count_diff = col("month_first_only") - col("day_first_only")
        inferred_order = (
            when(count_diff > 0, "month_first")
            .when(count_diff < 0, "day_first")
            .otherwise("unclear")
        )
        return counts.withColumn("verdict", inferred_order)

    def accepted_records(
        self, validation_results: DataFrame, dates: str = "month_first"
    ) -> DataFrame:
        """Return ``file_name`` and the 18 typed columns for records of the exports accepted in ``validation_results``.

        ``dates`` must be one of :data:`DATE_ORDERS`.
        """
        if dates not in DATE_ORDERS:
            raise ValueError(f"dates must be one of {DATE_ORDERS}, not {dates!r}")
        rejected = validation_results.filter(col("status") != ACCEPTED).select("path")
        records = self._parsed.filter("is_record").select(
            "line_no", "path", "file_name", *SOURCE_LINE.columns
        )
        accepted = (
            records
            if rejected.isEmpty()
            else lookup(records, rejected, "path", "left_anti")
        )
        day_first = lit(dates == "day_first")
        if dates == "detect":
            accepted = lookup(
                accepted,
                materialize(self.date_orders().select("path", "verdict")),
                "path",
                like=records,
            )
            day_first = col("verdict") == "day_first"
        typed_df = accepted.withColumns(
            {column: read_date(col(column), day_first) for column in DATE_COLUMNS}
        )
        return typed_df.select("file_name", *SOURCE_LINE.columns)


def _file_name() -> Column:
    """Derive the export name from ``part``, stripping Spark's placeholder for an empty partition value."""
    partition_value = nullif(regexp_extract("part", "/file_name=([^/]+)/", 1), lit(""))
    export_name = replace(
        _percent_decode(partition_value), lit("__HIVE_DEFAULT_PARTITION__")
    )
    return _percent_decode(coalesce(export_name, substring_index("part", "/", -1)))


def _parse_fields(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Parse each line into string columns, with null for missing values. ``is_record`` flags the data rows."""
    tokenized = lookup(lines, splits, ["part", "split"]).withColumn(
        "fields", split_record(col("line_text"))
    )
    fields_sql = ", ".join(
        f"get(fields, positions[{index}])" for index in range(len(HEADER_NAMES))
    )
    field_values = transform(
        transform(expr(f"array({fields_sql})"), unquoted), unless_missing
    )
    return tokenized.withColumn("texts", field_values).selectExpr(
        *splits.columns,
        "line_text",
        "place + shift AS line_no",
        "line_text != '' AND place + shift > header_line AS is_record",
        "size(fields) > width AS has_surplus",
        *(f"texts[{index}] AS {column}" for index, column in enumerate(HEADER_NAMES)),
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return each split's line count and first non-empty line, including its text if it is a header candidate."""
    # Aggregating a string in the first pass would make Spark sort all lines, so group by the few candidates instead.
    line = col("line_text")
    header_candidate = when(line.contains(HEADER_NAMES["order_date"]), line).alias(
        "candidate"
    )
    partial_stats = lines.groupBy("part", "split", header_candidate).agg(
        count("*").alias("line_count"),
        F.min("place").alias("first_place"),
        F.min(when(line != "", col("place"))).alias("filled_place"),
        bool_or(has_unclosed_quote(line)).alias("has_open_quote"),
    )
    return (
        partial_stats.repartition("part")
        .groupBy("part", "split")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_place").alias("first_place"),
            F.min("filled_place").alias("filled_place"),
            min_by("candidate", "filled_place").alias("filled_text"),
            bool_or("has_open_quote").alias("has_open_quote"),
        )
    )


def _add_column_positions(splits: DataFrame) -> DataFrame:
    """Find each file's header and add the zero-based position of each column, or -1 if it is missing."""
    known_names = (
        "array(" + ", ".join(f"'{name}'" for name in HEADER_NAMES.values()) + ")"
    )
    has_dates = " AND ".join(
        f"size(filter(names, name -> name = '{HEADER_NAMES[date]}')) = 1"
        for date in DATE_COLUMNS
    )
    with_header = splits.selectExpr(
        "*",
        "min(filled_place + shift) OVER (PARTITION BY part) AS header_line",
        "coalesce(min_by(filled_text, filled_place + shift) OVER (PARTITION BY part), '') AS header",
    )
    return with_header.withColumn(
        "names", transform(split_record(col("header")), unquoted)
    ).selectExpr(
        *(
            "part",
            "split",
            "shift",
            "path",
            "file_name",
            "has_open_quote",
            "header_line",
        ),
        "size(names) AS width",
        f"transform({known_names}, name -> int(array_position(names, name)) - 1) AS positions",
        f"{has_dates} AS has_dates",
        f"{has_dates} AND size(array_intersect(names, {known_names})) = size(names) AS header_ok",
    )


def _join_quoted_breaks(raw: DataFrame, splits: DataFrame) -> DataFrame:
    """Reassemble multiline records whose quoted fields contain line breaks.

    Lines with an odd number of quotes alternately open and close these records, however far apart they are. After such
    a line that can't open a quoted field (e.g. one with an inch mark), no record is open and the pairing restarts.
    A quote that is never closed is left unchanged and causes the file to be rejected.
    """
    offsets = splits.select("part", "split", "shift")
    lines = (
        _strip_line_endings(raw)
        .join(offsets, ["part", "split"])
        .withColumn("line_no", expr("place + shift"))
    )
    affected_files = splits.filter("has_open_quote").select("part").distinct()
    boundaries = lookup(
        lines.filter(has_odd_quotes(col("line_text"))),
        affected_files,
        "part",
        "left_semi",
        like=raw,
    )
    boundaries = boundaries.select(
        "part", "line_no", has_unclosed_quote(col("line_text")).alias("opens")
    )
    resets = add_running_totals(
        boundaries,
        group_by=["part"],
        order_by=["line_no"],
        sums={"resets": expr("int(NOT opens)")},
    )
    runs = materialize(
        resets.selectExpr(*boundaries.columns, "resets - int(NOT opens) AS run")
    )
    numbered = add_running_totals(
        runs, group_by=["part", "run"], order_by=["line_no"], sums={"turn": lit(1)}
    )
    spans = (
        numbered.groupBy("part", "run", expr("(turn - 1) DIV 2"))
        .agg(
            expr("min(line_no) AS start"),
            expr("max(line_no) AS stop"),
            expr("min_by(opens, line_no) AS opens"),
        )
        .filter("opens")
        .selectExpr("part", "start", "explode(sequence(start, stop)) AS line_no")
    )
    records = lines.join(spans, ["part", "line_no"]).groupBy("part", "start")
    merged = records.agg(
        expr("min_by(split, line_no) AS split"),
        expr(
            r"array_join(sort_array(collect_list(struct(line_no, value))).value, '\n') AS value"
        ),
        expr("min_by(place, line_no) AS place"),
    )
    return (
        lines.join(spans, ["part", "line_no"], "left_anti")
        .select(raw.columns)
        .union(merged.select(raw.columns))
    )


def _strip_line_endings(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(
        "*",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path. Unlike in form encoding, a plus sign is literal."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
