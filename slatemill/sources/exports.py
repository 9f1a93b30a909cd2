"""Delimited exports: headerless Latin-1 files under an export folder's ``interactions/`` and ``catalogue/``.

Lines are read as text and split with SQL expressions because the CSV reader doesn't support these formats' rules:
quotes are literal in interactions and only apply around a whole field in the catalogue, and interaction lines with
too many fields are quarantined.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from slatemill.functions.text import strict_decimal, strict_integer
from slatemill.sources.files import count_glob_matches

# Schema of an interaction line: field names in order, each mapped to its parser.
INTERACTION_FIELDS = {
    "user_id": strict_integer,
    "item_id": strict_integer,
    "rating": strict_decimal,
    "event_ts": strict_integer,
}

# Category names for the catalogue's flag fields, in field order.
FLAG_CATEGORIES = (
    "unknown",
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)
FIRST_FLAG_FIELD_INDEX = 6

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_DECODED_LINE_SQL = "decode(CAST(value AS BINARY), 'ISO-8859-1') AS raw_line"
# Readers strip a leading UTF-8 byte order mark, so prepend an empty line to any line that starts with those bytes.
_BOM_SAFE_LINE_SQL = (
    r"IF(startswith(raw_line, '\u00EF\u00BB\u00BF'), '\n' || raw_line, raw_line)"
)
_ENCODED_LINE_SQL = rf"CAST(encode(regexp_replace({_BOM_SAFE_LINE_SQL}, r'[^\x00-\xFF]', '?'), 'ISO-8859-1') AS STRING)"


class ParsedFile(NamedTuple):
    """The parsed records and rejected lines of an export."""

    records: DataFrame
    rejected: DataFrame


def read_interaction_files(spark: SparkSession, export_folder: str) -> ParsedFile:
    """Read tab-separated user, item, rating and timestamp fields, adding the source file name to each row.

    Blank lines are skipped and lines with more than four fields are rejected. Missing or malformed fields
    become null and are handled later by input validation.
    """
    lines = _read_lines_with_file_name(spark, f"{export_folder}/interactions").filter(
        "trim(value) <> ''"
    )
    lines = lines.selectExpr("file_name", _DECODED_LINE_SQL).selectExpr(
        "*", r"split(raw_line, '\t') AS fields"
    )
    within_field_limit = f"size(fields) <= {len(INTERACTION_FIELDS)}"
    field_exprs = [
        f"{parse(f'get(fields, {i})')} AS {name}"
        for i, (name, parse) in enumerate(INTERACTION_FIELDS.items())
    ]
    records = lines.filter(within_field_limit).selectExpr("file_name", *field_exprs)
    return ParsedFile(records, lines.filter(f"NOT {within_field_limit}").drop("fields"))


def read_catalogue_file(spark: SparkSession, export_folder: str) -> ParsedFile:
    """Parse the pipe-delimited catalogue into ID, name and primary category, keeping the last line per ID.

    The primary category is the first one whose flag is set. Lines without a numeric ID are rejected.
    """
    lines = spark.read.text(f"{export_folder}/catalogue").selectExpr(
        _DECODED_LINE_SQL,
        "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()) AS position",
    )
    raw_fields_sql = rf"regexp_extract_all(concat(raw_line, '|'), r'({_QUOTED_FIELD_PATTERN}|[^|]*)\|', 1)"
    unquote_sql = """replace(substring(f, 2, length(f) - 2), '""', '"')"""
    fields_sql = rf"transform({raw_fields_sql}, f -> IF(f RLIKE r'^{_QUOTED_FIELD_PATTERN}\z', {unquote_sql}, f))"
    lines = lines.selectExpr("*", f"{fields_sql} AS fields")

    has_valid_id = r"fields[0] RLIKE r'^[0-9]{1,18}\z'"
    categories_sql = ", ".join(f"'{category}'" for category in FLAG_CATEGORIES)
    first_flag_sql = f"array_position(slice(fields, {FIRST_FLAG_FIELD_INDEX}, {len(FLAG_CATEGORIES)}), '1')"
    item_versions = lines.filter(has_valid_id).selectExpr(
        "CAST(fields[0] AS BIGINT) AS item_id",
        "nullif(get(fields, 1), '') AS item_name",
        f"element_at(array({categories_sql}), CAST(greatest({first_flag_sql}, 1) AS INT)) AS category",
        "position",
    )
    latest = item_versions.groupBy("item_id").agg(
        expr("max_by(struct(item_name, category), position) AS last")
    )
    return ParsedFile(
        latest.selectExpr("item_id", "last.*"),
        lines.filter(f"NOT {has_valid_id}").select("raw_line"),
    )


def restore_interaction_files(lines: DataFrame, export_folder: str) -> None:
    """Write archived lines (``file_name``, ``raw_line``) back as Latin-1 export files.

    Each file becomes a partition folder of part files, so a very large file isn't written by a single task.
    """
    encoded_lines = lines.selectExpr(
        f"{_ENCODED_LINE_SQL} AS value", "url_encode(file_name) AS file"
    )
    encoded_lines.write.partitionBy("file").text(f"{export_folder}/interactions")


def restore_catalogue_file(lines: DataFrame, export_folder: str) -> None:
    """Write archived lines (``line_id``, ``raw_line``) back as Latin-1 catalogue part files, in line order."""
    lines.orderBy("line_id").selectExpr(f"{_ENCODED_LINE_SQL} AS value").write.text(
        f"{export_folder}/catalogue"
    )


def _read_lines_with_file_name(spark: SparkSession, folder: str) -> DataFrame:
    """Read undecoded lines and their source file name from plain files or ``file=<name>`` partitions."""
    if count_glob_matches(spark, f"{folder}/file=*"):
        partitioned_lines = spark.read.schema("value STRING, file STRING").text(folder)
        return partitioned_lines.selectExpr(
            "value", "coalesce(url_decode(file), '') AS file_name"
        )
    lines = spark.read.schema("value STRING").text(folder)
    return lines.selectExpr(
        "value", "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
    )
