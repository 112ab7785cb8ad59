"""Tab-separated box-office exports: parse with quarantine, export, merge.

A line holds twelve tab-separated fields in the fact's column order:
date_key, customer_key, movie_key, cinema_key, promotion_key, showing_key,
transaction_id, paymethod, is_online, browser, tickets_sold, total_price.
'\\N' is null, booleans are 't' and 'f', prices use a decimal point.

Parsing is one projection per line (split, pattern checks, safe casts), so
it runs map-only at any size; every line ends up either parsed or in the
quarantine output with a reason, never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from marquee.functions.calendar import sale_year
from marquee.schema import FACT_COLUMNS, PARSED_FACT
from marquee.session import run_folder

NULL_TOKEN = "\\N"
#: About as many ids as fit Spark's default limit for a broadcast, 10 MB.
BROADCAST_IDS = 500_000
# \z is the absolute end of the text; Java's $ would also match before a final "\r".
_INT_PATTERN = r"^-?[0-9]+\z"
_PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
_REQUIRED = {"date_key", "customer_key", "movie_key", "cinema_key", "showing_key",
             "transaction_id", "is_online"}


def _convert(raw: Column, dtype: str) -> Column:
    """The typed value of one non-null raw field, or null if it does not convert."""
    if dtype in ("bigint", "int"):
        return F.when(raw.rlike(_INT_PATTERN), raw.try_cast(dtype))
    if dtype == "boolean":
        return F.when(raw == "t", F.lit(True)).when(raw == "f", F.lit(False))
    if dtype.startswith("decimal"):
        return F.when(raw.rlike(_PRICE_PATTERN), raw.try_cast(dtype))
    return raw


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (null when valid).

    Reasons: 'empty_line', 'field_count', 'bad_<field>' (a non-null field that
    does not convert) and 'missing_<field>' (a required field that is null);
    the first failing check wins.

    Flat steps (split, typed fields, one flat CASE over per-field flags) keep
    every expression small, and each conversion runs once per line.
    """
    names = [f.name for f in PARSED_FACT.fields]
    split = lines.select("source_file", "line_no", "line",
                         F.split(F.col("line"), "\t", -1).alias("__f"))
    typed = []
    for i, field in enumerate(PARSED_FACT.fields):
        raw = F.get(F.col("__f"), i)
        value = F.when(raw != F.lit(NULL_TOKEN), _convert(raw, field.dataType.simpleString()))
        typed.append(value.cast(field.dataType).alias(field.name))
        typed.append((raw == F.lit(NULL_TOKEN)).alias(f"__null_{i}"))
    fields = split.select("source_file", "line_no", "line",
                          F.size("__f").alias("__n"), *typed)
    reason = (F.when(F.col("line") == "", F.lit("empty_line"))
              .when(F.col("__n") != len(names), F.lit("field_count")))
    for i, name in enumerate(names):
        reason = reason.when(~F.col(f"__null_{i}") & F.col(name).isNull(), F.lit(f"bad_{name}"))
        if name in _REQUIRED:
            reason = reason.when(F.col(f"__null_{i}"), F.lit(f"missing_{name}"))
    # The one-row inline is a generator, which filters on ``reason`` cannot be
    # pushed below; without it Catalyst would inline the whole parse into the
    # filter condition, splitting the line again for every field it reads.
    row = F.struct("source_file", "line_no", "line", *names, reason.alias("reason"))
    return fields.select(F.inline(F.array(row)))


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed fact rows of the valid lines, invalid lines with a reason), each with
    source file and line number.

    The parsed lines are stored once in a new folder of the run and both results
    read from there, so no line is parsed twice however often they are used.
    """
    spark = lines.sparkSession
    folder = run_folder(spark, "parsed-lines")
    # A valid line's text is never needed again.
    parse_lines(lines).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).write.parquet(folder)
    parsed = spark.read.parquet(folder)
    good = parsed.where(F.col("reason").isNull()).select(
        "source_file", "line_no", *[f.name for f in PARSED_FACT.fields])
    bad = parsed.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "line", "reason")
    return good, bad


def file_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """(source_file, split, line) of the export files of a folder; ``split`` is the
    byte at which the line's part of the file starts."""
    return reader.text(folder, lineSep="\n").select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """(source_file, line_no, line) from ``file_lines``, for files read in any number of splits.

    A task reads a split in order, so row ids count its lines without a gap. A
    line's number is its place in the split plus the lines of earlier splits.
    """
    rows = lines.withColumn("id", F.monotonically_increasing_id())
    earlier = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # One short row per file split. Stored first, so that Spark knows their size when it chooses the join.
    shifts = (rows.groupBy("source_file", "split").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .select("source_file", "split",
                      (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    folder = run_folder(lines.sparkSession, "line-shifts")
    shifts.write.parquet(folder)
    return rows.join(lines.sparkSession.read.parquet(folder), ["source_file", "split"]).select(
        "source_file", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def read_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export files of a folder as (source_file, line_no, line) rows.

    Large files are read in splits. A final newline does not start another line.
    """
    return numbered_lines(file_lines(spark.read, folder))


def export_line(df: DataFrame) -> Column:
    """The export line of a fact row: twelve fields, '\\N' for null, t/f
    booleans, prices with exactly two decimals."""
    parts = []
    for name in FACT_COLUMNS:
        c = F.col(name)
        if name == "is_online":
            text = F.when(c, F.lit("t")).when(~c, F.lit("f"))
        elif name == "total_price":
            text = c.cast("decimal(12,2)").cast("string")
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit(NULL_TOKEN)))
    return F.concat_ws("\t", *parts)


def export_fact_text(fact: DataFrame) -> DataFrame:
    """One export line per fact row, repeated rows included."""
    return fact.select(export_line(fact).alias("line"))


def write_fact_text(fact: DataFrame, folder: str) -> None:
    """Writes the fact's export lines as headerless text files in ``folder``."""
    export_fact_text(fact).write.mode("errorifexists").text(folder)


def new_sales(parsed: DataFrame, existing: DataFrame) -> DataFrame:
    """Valid parsed sales whose transaction id is not in ``existing``, one per
    id: its first line in (source_file, line_no) order, with sale_year.

    The first-line pick is a row_number filter that Spark turns into a
    partial per-task limit before the shuffle. Stored ids are probed with the
    new ids, and shuffled only for a large export.
    """
    ids = parsed.select("transaction_id").distinct()
    # Only the existing ids that occur in the new lines matter: a semi join
    # against the (small) set of new ids scans the stored ids without
    # shuffling them, then the anti join runs on that small remainder. More new ids
    # than Spark broadcasts are hashed, as a merge join would sort all stored ids.
    if parsed.count() > BROADCAST_IDS:
        ids = ids.hint("shuffle_hash")
    known = (existing.select("transaction_id").where(F.col("transaction_id").isNotNull())
             .join(ids, "transaction_id", "left_semi").distinct())
    fresh = parsed.join(known, "transaction_id", "left_anti")
    w = Window.partitionBy("transaction_id").orderBy("source_file", "line_no")
    first = fresh.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    return first.select("transaction_id", *[c for c in FACT_COLUMNS if c != "transaction_id"],
                        sale_year().alias("sale_year"))


def merge_text_export(spark: SparkSession, lines: DataFrame, fact_dir: str,
                      quarantine_dir: str, staging_dir: str,
                      base_fact: DataFrame | None = None) -> DataFrame:
    """Appends the export's new sales to the fact at ``fact_dir``; returns them.

    Invalid lines replace the quarantine output. A sale is new when its
    transaction id is neither in the fact folder nor in ``base_fact`` (an
    existing fact stored elsewhere). New rows are first materialised in
    ``staging_dir``, then appended into the fact's sale_year partitions, so
    the returned rows stay fixed after the append. Idempotent: a rerun, or a
    restart after a stop, finds the appended ids in the fact and adds nothing.
    """
    good, bad = split_lines(lines)
    bad.write.mode("overwrite").parquet(quarantine_dir)
    from marquee.sources.warehouse import stored_ids
    known = stored_ids(spark, fact_dir)
    if base_fact is not None:
        known = known.unionByName(base_fact.select("transaction_id"))
    new_sales(good, known).write.mode("overwrite").parquet(staging_dir)
    staged = spark.read.parquet(staging_dir)
    staged.write.mode("append").partitionBy("sale_year").parquet(fact_dir)
    return staged


def _field_sql(i: int, name: str, dtype: str) -> tuple[str, str]:
    """(typed value, 'converts' condition) of field i in DuckDB SQL."""
    raw = f"f[{i + 1}]"
    if dtype in ("bigint", "int"):
        sql_type = "BIGINT" if dtype == "bigint" else "INTEGER"
        value = f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS {sql_type}) END"
    elif dtype == "boolean":
        value = f"CASE {raw} WHEN 't' THEN true WHEN 'f' THEN false END"
    elif dtype.startswith("decimal"):
        value = (f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+(\\.[0-9]{{1,2}})?') "
                 f"THEN TRY_CAST({raw} AS DECIMAL(12,2)) END")
    else:
        value = raw
    return (f"CASE WHEN {raw} = '\\N' THEN NULL ELSE {value} END AS {name}",
            f"({raw} = '\\N' OR ({value}) IS NOT NULL)"
            + (f" AND {raw} <> '\\N'" if name in _REQUIRED else ""))


def _parse_sql() -> str:
    typed, ok = [], []
    for i, field in enumerate(PARSED_FACT.fields):
        t, c = _field_sql(i, field.name, field.dataType.simpleString())
        typed.append(t)
        ok.append(c)
    return f"""
WITH s AS (SELECT source_file, line_no, line, string_split(line, chr(9)) AS f FROM fact_text_lines),
v AS (SELECT source_file, line_no, {', '.join(typed)}
      FROM s WHERE line <> '' AND len(f) = 12 AND {' AND '.join(ok)})"""


PARSE_FACT_TEXT_LINES_SQL = _parse_sql() + "\nSELECT * FROM v\n"

LOAD_FACT_FROM_TEXT_EXPORT_SQL = _parse_sql() + """
SELECT transaction_id, date_key, customer_key, movie_key, cinema_key, promotion_key, showing_key,
       paymethod, is_online, browser, tickets_sold, total_price,
       CAST(year(DATE '2013-12-31' + CAST(date_key AS INTEGER)) AS INTEGER) AS sale_year
FROM v WHERE transaction_id NOT IN (SELECT transaction_id FROM transaction_ft)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source_file, line_no) = 1
"""

EXPORT_FACT_TEXT_SQL = """
SELECT concat_ws(chr(9),
  coalesce(CAST(date_key AS VARCHAR), '\\N'), coalesce(CAST(customer_key AS VARCHAR), '\\N'),
  coalesce(CAST(movie_key AS VARCHAR), '\\N'), coalesce(CAST(cinema_key AS VARCHAR), '\\N'),
  coalesce(CAST(promotion_key AS VARCHAR), '\\N'), coalesce(CAST(showing_key AS VARCHAR), '\\N'),
  coalesce(CAST(transaction_id AS VARCHAR), '\\N'), coalesce(paymethod, '\\N'),
  coalesce(CASE WHEN is_online THEN 't' WHEN NOT is_online THEN 'f' END, '\\N'),
  coalesce(browser, '\\N'), coalesce(CAST(tickets_sold AS VARCHAR), '\\N'),
  coalesce(CAST(total_price AS VARCHAR), '\\N')) AS line
FROM transaction_ft
"""
