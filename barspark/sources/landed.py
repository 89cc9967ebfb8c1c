"""Landed daily-bar CSV files.

A landed line keeps every field as text.  ``read_bar_files`` parses each field
with the shared cell rules but drops nothing, so later steps (cleaning,
quarantine, quality reports) filter one typed view of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark import PRICE_COLUMNS
from barspark.functions import parse_day, symbol_from_file, to_number

RAW_FIELDS = ("date", "open", "high", "low", "close", "volume")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Add ``symbol`` and replace the six text fields with typed values.

    Input needs ``file_name`` and the text fields ``date, open, high, low,
    close, volume``; any other column passes through unchanged.
    """
    typed = {"date": parse_day("date"), **{c: to_number(c) for c in PRICE_COLUMNS}}
    out = lines.withColumns(typed)
    if "symbol" not in lines.columns:
        out = out.withColumn("symbol", symbol_from_file("file_name"))
    return out.withColumn("valid", F.col("date").isNotNull() & _all_not_null(PRICE_COLUMNS))


def _all_not_null(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def read_bar_files(landed: DataFrame) -> DataFrame:
    """One typed row per distinct ``(file_name, line_no)``; nothing is dropped.

    A file that landed twice counts once.  ``valid`` is true when the date and
    all five numbers parse.  Notice lines appear with ``valid`` false.
    """
    lines = landed.dropDuplicates(["file_name", "line_no"])
    return typed_lines(lines).select(
        "file_name",
        "line_no",
        "symbol",
        "landed_at",
        "date",
        *PRICE_COLUMNS,
        "valid",
    )


HEADER_NAMES = ("Date", "open", "high", "low", "close", "volume")
"""Header names of a bar file, in the order of :data:`RAW_FIELDS`."""

# A cell behind its comma: quoted text with doubled inner quotes, or anything up to the next comma.
_CELL = r',((?:"[^"]*(?:""[^"]*)*")?[^,]*)'


def _cells(line: Column) -> Column:
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(1))
    return F.transform(
        cells,
        lambda c: F.when(
            c.startswith('"'), F.replace(F.regexp_replace(c, r'^"([^"]*(?:""[^"]*)*)"', "$1"), F.lit('""'), F.lit('"'))
        ).otherwise(c),
    )


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a folder's files that is not blank, with the path of its ``file``; a large file is read by many tasks."""
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", "^\ufeff|\r$", "").alias("line"),
    )
    return text.where(F.trim("line") != "")


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """Each file of a folder: its path (``file``), ``file_name``, ``header`` line and ``at`` as in :func:`bound_headers`.

    The header is the first line that is not blank in a file's first split; a
    file without one misses every name.  Spark passes over files of no bytes.
    A folder partitioned by ``file_name``
    keeps those names; otherwise each file goes by its own.
    """
    files = spark.read.format("binaryFile").load(path)  # lists the files; no content is read
    name = F.col("file_name") if "file_name" in files.columns else F.regexp_extract("path", r"([^/]+)$", 1)
    first = _text_lines(spark, path).where("block = 0").groupBy("file").agg(F.min_by("line", "place").alias("header"))
    names = files.select(F.col("_metadata.file_path").alias("file"), name.cast("string").alias("file_name"))
    headers = names.join(first, "file", "left").withColumn("names", _names(F.coalesce("header", F.lit(""))))
    return headers.select("file", "file_name", "header", _places("names").alias("at"))


def file_lines(spark: SparkSession, path: str, headers: DataFrame) -> DataFrame:
    """The data lines of a folder's complete files as landed lines, each read by its file's row of :func:`file_headers`.

    A header that is repeated further down, as in files that were joined, is no data.
    """
    complete = headers.where(~F.array_contains("at", 0))
    lines = _text_lines(spark, path).select("file", "line").join(complete, "file").where("line != header")
    return _landed(lines, ["file_name"])


def _names(header: Column) -> Column:
    return F.transform(_cells(header), lambda c: F.trim(c))


def _places(names: str) -> Column:
    return F.array(*[F.array_position(names, n) for n in HEADER_NAMES])


def bound_headers(files: DataFrame) -> DataFrame:
    """Each file, without its ``body``, with its data ``lines`` and ``at``, the 1-based place of each of :data:`HEADER_NAMES` (0 if missing).

    The first line that is not blank is the header.  A leading byte-order mark
    is dropped, and names are trimmed.  A null or empty text misses every name.
    """
    text = F.regexp_replace(F.coalesce("body", F.lit("")), "^\ufeff", "")
    lines = F.filter(F.split(text, "\r?\n"), lambda line: F.trim(line) != "")
    return (
        files.withColumn("lines", lines)
        .withColumn("header", _names(F.coalesce(F.get("lines", F.lit(0)), F.lit(""))))
        .select(
            *[c for c in files.columns if c != "body"],
            F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1))).alias("lines"),
            _places("header").alias("at"),
        )
    )


def missing_columns(headers: DataFrame) -> DataFrame:
    """The files of :func:`bound_headers` or :func:`file_headers` that lack a column, with the names they lack."""
    lacking = [F.when(F.get("at", F.lit(i)) == 0, F.lit(n)) for i, n in enumerate(HEADER_NAMES)]
    return headers.select("file_name", F.array_compact(F.array(*lacking)).alias("missing")).where(F.size("missing") > 0)


def csv_lines(headers: DataFrame) -> DataFrame:
    """The data lines of complete files as landed lines: ``file_name``, other columns of the file, and the six text fields.

    Each file's own header says where its fields stand, so files with different
    column orders mix freely.  Missing last cells are null.
    """
    kept = [c for c in headers.columns if c not in ("lines", "at")]
    lines = headers.where(~F.array_contains("at", 0)).select(*kept, "at", F.explode("lines").alias("line"))
    return _landed(lines, kept)


def _landed(lines: DataFrame, kept: list[str]) -> DataFrame:
    cells = lines.select(*kept, "at", _cells(F.col("line")).alias("cells"))
    return cells.select(
        *kept,
        *[F.get("cells", (F.get("at", F.lit(i)) - 1).cast("int")).alias(c) for i, c in enumerate(RAW_FIELDS)],
    )


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a folder of daily-bar CSV files, each file read by its own header."""
    return file_lines(spark, path, file_headers(spark, path))
