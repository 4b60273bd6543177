"""Landed sales feeds: the feed table and raw CSV files.

A feed line keeps its lineage -- the file it came in, when that file landed and
its line number -- because "first" and "last" in the load rules mean feed order:
ascending ``landed_at``, then ``source_file``, then ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.identifiers import parse_identifier
from tillroll.schemas import (
    FEED_COLUMN_NAMES,
    FEED_COLUMNS,
    ID_COLUMNS,
    LINEAGE_COLUMNS,
)

# Cell texts that stand for a missing value, besides the empty cell.
MISSING_WORDS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Holds the text of a line whose number of cells differs from the header's.
_MALFORMED = "_malformed"


def feed_order() -> Column:
    """Sort key of feed order: landed time, then file name, then line number."""
    return F.struct(F.col("landed_at"), F.col("source_file"), F.col("line_no"))


def read_feed_table(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Scan a landed-feed table (Parquet), binding columns by name.

    Fails at once when ``path`` does not exist.  ``partitions`` deals the lines out
    anew, which can help a small file that is a single split; filters then run after the
    shuffle.  By default the scan is left as it is, whatever its size.
    """
    df = spark.read.parquet(path)
    missing = [c for c in LINEAGE_COLUMNS + FEED_COLUMN_NAMES if c not in df.columns]
    if missing:
        raise ValueError(f"feed table at {path} lacks columns {missing}")
    typed = df.select(
        *[F.col(c) for c in LINEAGE_COLUMNS],
        *[F.col(c).cast(t).alias(c) for c, t in FEED_COLUMNS],
    )
    return typed.repartition(partitions) if partitions else typed


def typed_feed(raw: DataFrame) -> DataFrame:
    """Type the identifiers of raw feed lines and record identifier text that fails.

    ``InvoiceNo``, ``StockCode`` and ``CustomerID`` become ``bigint`` when their
    trimmed text is digits, optionally followed by a point and zeros (``'501.0'``).
    Other text gives null, and ``unparsed`` lists the failing columns in order,
    comma-separated (null when none failed).  NaN in any double becomes null.
    """
    failures = [
        F.when(F.col(c).isNotNull() & parse_identifier(c).isNull(), F.lit(c)) for c in ID_COLUMNS
    ]
    unparsed = F.array_join(F.array_compact(F.array(*failures)), ",")
    out = []
    for c, t in FEED_COLUMNS:
        if c in ID_COLUMNS:
            out.append(parse_identifier(c).alias(c))
        elif t == "double":
            out.append(F.when(~F.isnan(c), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return raw.select(
        *[F.col(c) for c in LINEAGE_COLUMNS],
        *out,
        F.when(unparsed != "", unparsed).alias("unparsed"),
    )


def read_sales_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed-feed table with typed identifiers (see :func:`typed_feed`)."""
    return typed_feed(read_feed_table(spark, path))


def csv_options(reader, names: list[str] = FEED_COLUMN_NAMES, header: bool = True):
    """Set up a batch or stream reader for landed CSV files, every cell read as text into ``names``.

    With ``header`` each file's first line must give these names in this order; any other header
    is refused rather than loaded into the wrong columns.  Without it that line is read like the others.
    """
    return (
        reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in [*names, _MALFORMED]]))
        .option("header", header)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _MALFORMED)
    )


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV files into typed feed lines with lineage.

    Each file's columns are bound by the names in its own header, in whatever order they stand;
    a file that lacks one stops the read.  The file name becomes ``source_file``, its
    modification time ``landed_at``, and ``line_no`` counts data lines from 1; files exported with
    these three columns keep their own.  A cell that can't be read never stops the others: see
    :func:`typed_cells`.  Fails at once when ``path`` does not exist.
    """
    header = spark.read.option("header", True).csv(path).columns
    own_lineage = set(LINEAGE_COLUMNS) <= set(header)
    names = [*(LINEAGE_COLUMNS if own_lineage else []), *FEED_COLUMN_NAMES]
    places = [f"_{i}" for i in range(len(names))]
    lines = with_file(csv_options(spark.read, places, header=False).csv(path)).withColumns(
        {"_mid": F.monotonically_increasing_id(), "_cells": F.array(*places)}
    )
    # One row per file: its header, and where each column stands in it.  Only lines that hold a column's name
    # are compared, so that the cells of all others are neither sorted nor sent anywhere.
    named = lines.where(F.array_contains("_cells", names[0]))
    heads = named.groupBy("_file").agg(F.min("_mid").alias("_head"), F.min_by("_cells", "_mid").alias("_names"))

    def missing(name: str) -> Column:
        return F.raise_error(F.concat(F.lit(f"column {name} is missing in "), "_file"))

    def place(name: str) -> Column:
        at = F.array_position("_names", name).cast("int")
        return F.when(at > 0, at - 1).otherwise(missing(name).cast("int")).alias(name)

    heads = heads.select("_file", "_head", F.struct(*map(place, names)).alias("_at"))
    lines = lines.join(F.broadcast(heads), "_file", "left")  # else all lines of a file meet in one task
    # A line without a header before it shows that the file's first line doesn't name the column.
    headed = F.when(F.col("_mid") >= F.col("_head"), F.col("_mid") > F.col("_head"))
    lines = lines.where(F.coalesce(headed, missing(names[0]).cast("boolean")))
    cells = {name: F.get("_cells", F.col(f"_at.{name}")) for name in names}
    if own_lineage:
        cells["landed_at"] = cells["landed_at"].try_cast("timestamp_ntz")
        cells["line_no"] = cells["line_no"].try_cast("bigint")
    else:
        cells |= {"source_file": F.col("source_file"), "landed_at": F.col("landed_at"), "line_no": F.col("_mid") - F.col("_head")}
    return typed_cells(lines.select(*[cell.alias(name) for name, cell in cells.items()], _MALFORMED))


def with_file(text: DataFrame) -> DataFrame:
    """Add the file each CSV line came from and the time it landed."""
    return text.select(
        "*",
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_path").alias("_file"),
    )


def number_lines(text: DataFrame) -> DataFrame:
    """Typed feed lines, with ``line_no`` counted from 1 in each file.

    Multi-line CSV files are not split, so within a file the rows keep file order
    and a monotonically increasing id; subtracting the file's first id numbers the
    lines.  The per-file first ids form a table with one row per file.
    """
    tagged = text.withColumn("_mid", F.monotonically_increasing_id())
    firsts = tagged.groupBy("_file").agg(F.min("_mid").alias("_first_mid"))
    return typed_cells(
        tagged.join(F.broadcast(firsts), "_file").withColumn("line_no", F.col("_mid") - F.col("_first_mid") + 1)
    )


def typed_cells(text: DataFrame) -> DataFrame:
    """Feed lines from CSV lines whose cells are text.

    Empty cells and :data:`MISSING_WORDS` become null, and so do numbers and
    identifiers that can't be read.  ``unreadable`` lists the latter as
    (``column_name``, ``cell_text``); a line with too few or too many cells is listed
    whole under ``line``.  ``cells`` keeps the text of all cells for the quarantine.
    """
    # Cells are taken as arrays and each is read once: its value and its check both follow from that.
    numeric = [c for c, t in FEED_COLUMNS if t != "string" and c not in ID_COLUMNS]
    filled = F.transform(F.array(*FEED_COLUMN_NAMES), lambda c: F.when((c != "") & ~c.isin(MISSING_WORDS), c))
    text = text.withColumn("_filled", filled)
    cell = {c: F.get("_filled", F.lit(i)) for i, c in enumerate(FEED_COLUMN_NAMES)}
    read = F.transform(
        F.array(*[cell[c] for c in numeric]), lambda c: F.when(c.rlike(_DECIMAL_NUMBER), c.try_cast("double"))
    )
    ids = F.transform(F.array(*[cell[c] for c in ID_COLUMNS]), lambda c: c.isNotNull() & parse_identifier(c).isNull())
    text = text.withColumns({"_numbers": read, "_not_ids": ids})

    values, checks = {}, []
    for name, kind in FEED_COLUMNS:
        values[name] = cell[name]
        if name in numeric:
            value = F.get("_numbers", F.lit(numeric.index(name)))
            if kind == "int":  # a fraction is no whole number, '2024.0' is
                value = F.when(value == F.floor(value), value.try_cast("int"))
            values[name] = value
            checks.append((F.lit(name), F.col(name), cell[name].isNotNull() & value.isNull()))
        elif name in ID_COLUMNS:
            checks.append((F.lit(name), F.col(name), F.get("_not_ids", F.lit(ID_COLUMNS.index(name)))))
    checks.append((F.lit("line"), F.col(_MALFORMED), F.col(_MALFORMED).isNotNull()))
    unreadable = [F.when(bad, F.struct(n.alias("column_name"), t.alias("cell_text"))) for n, t, bad in checks]
    return text.select(
        *LINEAGE_COLUMNS,
        *[value.alias(c) for c, value in values.items()],
        F.array_compact(F.array(*unreadable)).alias("unreadable"),
        F.struct(*FEED_COLUMN_NAMES).alias("cells"),
    )


def unreadable_cells(lines: DataFrame) -> DataFrame:
    """One row per cell that could not be read, with its text, so the sender can correct the file."""
    return lines.select("source_file", "line_no", F.inline("unreadable"))
