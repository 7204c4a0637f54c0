"""CSV export of silver and CSV upload of ideas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.sources.tables import SCHEMAS

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "multiLine": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "nullValue": "", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
# Written only: an empty string is quoted so it reads back as '' rather than null.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""', "quoteAll": "false"}

# Columns an idea upload may carry, and the default for each when it is absent.
IDEA_UPLOAD_DEFAULTS = {"title": "", "hour": 17, "is_weekend": False, "tags": "",
                        "category": "Other"}
IDEA_UPLOAD_TYPES = {"title": "string", "duration_seconds": "double", "hour": "int",
                     "is_weekend": "boolean", "tags": "string", "category": "string"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write every column to one CSV file with a header; quotes inside fields are doubled.

    An export is for one reader. Tasks select its rows in parallel, and one task writes the
    file row by row, so it holds no more than it is writing. ``path`` is the file's folder.
    """
    writer = df.repartition(1).write.mode("errorifexists")
    for key, value in CSV_WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


# Read only: a quoted empty field is read as this marker, then turned back into ''.
# An unquoted empty field stays null.
EMPTY_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    reader = spark.read.schema(schema).option("emptyValue", EMPTY_MARKER)
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    return df.select(*[
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in df.schema.fields])


def read_ideas_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an uploaded idea CSV (header, quoted commas); types by column name.

    ``duration_seconds`` is required; missing optional columns get defaults,
    and unreadable values become null (then the default).
    """
    raw = spark.read.option("header", "true").option("escape", '"').csv(path)
    if "duration_seconds" not in raw.columns:
        raise ValueError("idea upload needs a duration_seconds column")
    cols = []
    for name, type_ in IDEA_UPLOAD_TYPES.items():
        if name in raw.columns:
            value = F.col(name).try_cast(type_) if type_ != "boolean" else \
                F.lower(F.trim(F.col(name))).try_cast("boolean")
        else:
            value = F.lit(None).cast(type_)
        if name in IDEA_UPLOAD_DEFAULTS:
            value = F.coalesce(value, F.lit(IDEA_UPLOAD_DEFAULTS[name]))
        cols.append(value.alias(name))
    return raw.select(*cols)


#: A record: text without line ends, or quoted text, which may have them and doubled quotes. The
#: quantifiers never give back, so the length of a file is not limited by the stack.
CSV_RECORD = r'(?:[^"\n]++|"(?:[^"]++|"")*+")++'
CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
NUMBER = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"


def _csv_records(text: Column) -> Column:
    """The records of a CSV text that are not blank, without their line ends."""
    lines = F.transform(F.regexp_extract_all(text, F.lit(CSV_RECORD), F.lit(0)),
                        lambda x: F.regexp_replace(x, r"\r\z", ""))
    return F.filter(lines, lambda x: x.rlike(r"\S"))


def _csv_fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD), F.lit(1)),
                       lambda x: F.when(x.startswith('"'), F.replace(
                           F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))


def _idea_value(text: Column, type_: str) -> Column:
    """A field as its column's type; empty and unreadable ones are null."""
    if type_ == "string":
        return F.when(text != "", text)
    if type_ == "boolean":
        word = F.lower(F.trim(text))
        return F.when(word == "true", True).when(word == "false", False)
    return F.when(text.rlike(f"^{NUMBER}$"), F.trim(text)).try_cast(type_)


def file_ideas(files: DataFrame) -> DataFrame:
    """One row per record of each uploaded CSV file (column csv_text), with its file's other columns.

    The first record names the columns, in any order; others than those of IDEA_UPLOAD_TYPES are
    ignored and missing ones are null. ``record_no`` counts from 1. A file lies in one row, so
    one task reads it, by expressions alone. Null and empty files have no records.
    """
    # The header is taken before the records are dealt out, or each would carry the whole file.
    records = (files.withColumn("_records", _csv_records(F.ltrim("csv_text", F.lit("\ufeff"))))
               .withColumn("_header", F.transform(_csv_fields(F.get("_records", F.lit(0))), F.trim))
               .select(*[c for c in files.columns if c != "csv_text"], "_header",
                       F.posexplode("_records").alias("record_no", "_record"))
               .where("record_no > 0").withColumn("_fields", _csv_fields(F.col("_record"))))

    def value(name: str, type_: str) -> Column:
        at = F.array_position("_header", name).cast("int")
        return _idea_value(F.when(at > 0, F.get("_fields", at - 1)), type_).alias(name)

    return records.select("*", *[value(*x) for x in IDEA_UPLOAD_TYPES.items()]).drop(
        "_header", "_record", "_fields")


SILVER_SCHEMA = SCHEMAS["post_stats"]
