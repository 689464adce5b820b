"""Lossless CSV and JSON Lines readers and writers for raw tables.

Readers return the table's declared columns, `source_file`, and `malformed_text`, which holds the
raw record if it doesn't match the schema or has no serial id, and is null otherwise.
"""

from __future__ import annotations

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.files import Folder
from watchlake.functions import strict_json
from watchlake.operators.frames import compute_once
from watchlake.session import configure
from watchlake.sources.inputs import INPUTS, get_schema_ddl, serial_id_column

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_SOURCE_FILE = "_metadata.file_path AS source_file"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_UNCLOSED_MULTILINE_QUOTE_PATTERN = r'^(?:[^"]++|"(?:[^"]++|"")*+")*+"[^\n]*+\n\s*+\S'

# RFC 4180 quoting. An unquoted empty field is null and a quoted one is the empty string. Setting
# the line separator explicitly stops the parser from normalizing line breaks inside values.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, line_separator: str = "\n") -> None:
    df.write.csv(
        path, **_CSV_DIALECT, lineSep=line_separator, timestampFormat=_TIMESTAMP_FORMAT
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    to_json_lines(df).write.text(path)


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row as one line of JSON in the column `value`."""
    options = {"timestampFormat": _TIMESTAMP_FORMAT, "ignoreNullFields": "false"}
    return df.select(F.to_json(F.struct("*"), options).alias("value"))


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV files whose header lists the declared columns in order.

    The line separator (LF or CRLF) is detected from the first file's header. A misplaced or
    unclosed quote makes record boundaries ambiguous, so the read fails and reports the file name.
    Values may contain line breaks, so files are not splittable: deliver large tables as many files.
    """
    reader = configure(spark).read.schema(
        f"{get_schema_ddl(name)}, malformed_text string"
    )
    records = reader.options(
        **_CSV_DIALECT,
        lineSep=_detect_line_separator(spark, path),
        multiLine="true",
        unescapedQuoteHandling="RAISE_ERROR",
        enforceSchema="false",
        columnNameOfCorruptRecord="malformed_text",
        # Use a sentinel that matches no field, so a quoted empty string is not parsed as null.
        nullValue=uuid4().hex,
    ).csv(path)
    csv_text = f"""to_csv(struct({", ".join(INPUTS[name])}), map('escape', '"'))"""
    missing_id_text = f"IF({serial_id_column(name)} IS NULL, {csv_text}, NULL)"
    malformed = rf"""IF(malformed_text RLIKE r'{_UNCLOSED_MULTILINE_QUOTE_PATTERN}',
        raise_error('A quote is never closed in ' || _metadata.file_path),
        coalesce(malformed_text, {missing_id_text}))"""
    return records.selectExpr(
        *INPUTS[name], _SOURCE_FILE, f"{malformed} AS malformed_text"
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    for file_uri in sorted(spark.read.text(path).inputFiles()):
        folder, _, name = unquote(file_uri).rpartition("/")
        if header := Folder(spark, folder).first_line(name):
            return "\r\n" if header.endswith(b"\r") else "\n"
    return "\n"


def read_json_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read files with one JSON object per line, skipping blank lines.

    A line is also malformed if storing it would lose or alter a value: if a field is undeclared or
    duplicated, or a string column contains anything but a string or null.
    """
    lines = configure(spark).read.text(path).selectExpr("value", _SOURCE_FILE)
    records = compute_once(
        lines.filter("trim(value) != ''"),
        {"parsed": strict_json.parse("value", get_schema_ddl(name))},
    )
    parsed_id = strict_json.get_field("parsed", serial_id_column(name))
    known_keys = f"array_intersect(json_object_keys(value), array{tuple(INPUTS[name])})"
    # With strings removed, a valid line has one colon per field and no values but nulls and the id.
    is_valid = rf"""exists(array(regexp_replace(value, r'{_JSON_STRING_PATTERN}', '')), bare ->
        regexp_count(bare, ':') = size({known_keys}) AND regexp_count(bare, r':\s*+[^,}}n]') = 1)"""
    malformed = f"IF({parsed_id} IS NOT NULL AND {is_valid}, NULL, value)"
    return records.selectExpr(
        "parsed.fields.*", "source_file", f"{malformed} AS malformed_text"
    )


READERS = {"csv": read_csv, "json": read_json_lines}
