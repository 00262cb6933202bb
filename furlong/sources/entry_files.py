"""Parsing delivered entry files: CP932 CSV text stored one file per row.

Each row of the file table holds a whole delivered file as bytes. The job
decodes it on the JVM, splits it into lines, matches columns by the header's
names (so a file may order its columns differently), and types every field
with a declared schema. Lines whose field count differs from the header's
go to a quarantine table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header names of a delivered file, in the order the feed writes them, and
# the typed column each one fills. The tilde in the layoff column is
# U+FF5E (fullwidth tilde), which the Windows-31J decoder keeps.
HEADER_COLUMNS = [
    ("前走レースID(新/馬番無)", "race_id", "bigint"),
    ("馬名", "horse_name", "string"),
    ("前走確定着順", "prev_rank", "int"),
    ("前走着差タイム", "prev_margin", "double"),
    ("前走日付", "prev_date", "date"),
    ("next_top3", "next_top3", "int"),
    ("馬体重", "body_weight", "double"),
    ("馬体重増減", "weight_change", "double"),
    ("斤量", "carried_weight", "double"),
    ("斤量体重比", "carried_ratio", "double"),
    ("キャリア", "career_starts", "double"),
    ("間隔", "rest_interval", "double"),
    ("休み明け～戦目", "starts_since_layoff", "double"),
    ("性別", "sex", "string"),
]

# Field values that mean "missing" besides the empty field.
MISSING_TOKENS = ["NA"]

# Accepted date layouts.
DATE_FORMATS = ["yyyyMMdd", "yyyy/MM/dd"]

# Java's name for CP932. The plain "cp932" and "Shift_JIS" decoders map the
# fullwidth tilde to U+301C, which would rename a header.
CHARSET = "windows-31j"

TYPED_COLUMNS = ["file_id", "line_no"] + [name for _, name, _ in HEADER_COLUMNS]


def _enable_charsets(spark) -> None:
    # Spark 4 only accepts a short list of charset names in decode() unless
    # the Java charset table is enabled; it must stay set while jobs run.
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def file_lines(files: DataFrame, charset: str = CHARSET) -> DataFrame:
    """One row per non-empty line after the header: file_id, line_no, line, fields, header fields."""
    _enable_charsets(files.sparkSession)
    decoded = files.select(
        "file_id", F.split(F.decode(F.col("content"), charset), r"\r?\n", -1).alias("_lines")
    )
    exploded = decoded.select(
        "file_id",
        F.split(F.element_at("_lines", 1), ",", -1).alias("_header"),
        F.posexplode("_lines").alias("_pos", "line"),
    )
    return exploded.filter((F.col("_pos") > 0) & (F.col("line") != "")).select(
        "file_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "line",
        F.split(F.col("line"), ",", -1).alias("_fields"),
        "_header",
    )


def _typed(raw: Column, kind: str) -> Column:
    value = F.when(~raw.isin(["", *MISSING_TOKENS]), raw)
    if kind == "string":
        return value
    if kind == "date":
        return F.coalesce(*[F.try_to_date(value, fmt) for fmt in DATE_FORMATS])
    return value.try_cast(kind)


def parse_entry_files(files: DataFrame, charset: str = CHARSET) -> tuple[DataFrame, DataFrame]:
    """Typed entry rows and quarantined lines of the delivered files.

    Typed rows keep ``file_id`` and ``line_no``; empty fields and ``NA`` are
    NULL, and a field that does not parse as its column's type is NULL.
    Names and sex codes keep their exact text. Quarantined lines carry their
    field count and raw text.
    """
    lines = file_lines(files, charset)
    n_fields = F.size("_fields")
    good = lines.filter(n_fields == F.size("_header"))
    bad = lines.filter(n_fields != F.size("_header"))
    cols = []
    for header, name, kind in HEADER_COLUMNS:
        idx = F.array_position(F.col("_header"), F.lit(header)).cast("int")
        raw = F.when(idx > 0, F.element_at(F.col("_fields"), F.when(idx > 0, idx).otherwise(F.lit(1))))
        cols.append(_typed(raw, kind).alias(name))
    typed = good.select("file_id", "line_no", *cols)
    rejects = bad.select("file_id", "line_no", n_fields.cast("int").alias("field_count"), F.col("line").alias("raw_line"))
    return typed, rejects


def ingest_entry_files(files: DataFrame, out_dir: str, mode: str = "errorifexists") -> tuple[str, str]:
    """Write typed rows to ``out_dir/entries`` and malformed lines to ``out_dir/rejects``."""
    typed, rejects = parse_entry_files(files)
    typed.write.mode(mode).parquet(f"{out_dir}/entries")
    rejects.write.mode(mode).parquet(f"{out_dir}/rejects")
    return f"{out_dir}/entries", f"{out_dir}/rejects"
