"""Activity-log sources: JSON-lines files and raw log lines.

Two entry points read events:

* :func:`scan_event_logs` reads a tree of JSON-lines files with the declared 18-field schema.
  Types are never inferred per file, and a malformed file fails the read (``FAILFAST``).
* :func:`parse_log_lines` parses a relation of raw lines (``log_file, line_no, arrived_at,
  line``) strictly: one complete JSON object per line, every present value of the JSON kind its
  declared type allows. :func:`quarantine_log_lines` returns the other non-blank lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.json import is_blank, json_string, with_parsed_object, with_typed_fields
from starmart.schemas import EVENT_COLUMNS, EVENT_SCHEMA

# userId is declared text, but some producers write it as a JSON number.
NUMERIC_TEXT_FIELDS = ("userId",)


def scan_event_logs(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """All JSON-lines event files under ``path`` (nested folders included), 18 typed columns."""
    return (
        spark.read.schema(EVENT_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("mode", "FAILFAST")
        .json(path)
    )


def classify_log_lines(lines: DataFrame, texts: Mapping[str, str] | None = None) -> DataFrame:
    """Every line with its parsed fields and a ``line_status`` of 'blank', 'bad' or 'ok'.

    ``texts`` adds columns for further top-level keys (column name to key), NULL where the value is no JSON string. A line whose
    object repeats a key is 'bad', since no value of it can be preferred.
    """
    with_obj = with_parsed_object(lines, "line", "_obj", None).withColumns({c: json_string("_obj", key) for c, key in (texts or {}).items()})
    typed = with_typed_fields(with_obj, "_obj", "line", EVENT_SCHEMA, NUMERIC_TEXT_FIELDS)
    status = (
        F.when(is_blank("line"), F.lit("blank"))
        .when(F.col("_obj").isNull(), F.lit("bad"))
        .when(F.col("_types_ok"), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )
    others = [c for c in [*lines.columns, *(texts or {})] if c not in EVENT_COLUMNS]
    # Spark takes parsed lines to be a small part of the lines' size, and would broadcast gigabytes of them to join them.
    return typed.select(*EVENT_COLUMNS, *others, status.alias("line_status")).hint("merge")


def earliest_delivery(lines: DataFrame, key: tuple[str, ...] = ("log_file", "line_no")) -> DataFrame:
    """Keep each file line once, from its earliest delivery.

    Redelivered files carry the same lines, so this is a per-key minimum, taking the row with the smallest ``arrived_at``. Lines are
    dealt out by their key first: few repeat, so combining them before that would only sort each part of the input as a whole.
    """
    others = [c for c in lines.columns if c not in key]
    packed = F.struct(F.col("arrived_at"), *[F.col(c) for c in others if c != "arrived_at"])
    return (
        lines.repartition(*key)
        .groupBy(*key)
        .agg(F.min(packed).alias("_first"))
        .select(*key, *[F.col(f"_first.{c}").alias(c) for c in others])
        .select(*lines.columns)
    )


def parse_log_lines(lines: DataFrame, texts: Mapping[str, str] | None = None) -> DataFrame:
    """Typed events of the good lines, each (log_file, line_no) from its earliest delivery; ``texts`` as in
    :func:`classify_log_lines`."""
    first = earliest_delivery(lines)
    parsed = classify_log_lines(first, texts)
    return parsed.where(F.col("line_status") == "ok").select(*EVENT_COLUMNS, "log_file", "line_no", "arrived_at", *(texts or {}))


def quarantine_log_lines(lines: DataFrame) -> DataFrame:
    """Every delivery of a non-blank line that is not one well-typed event object."""
    parsed = classify_log_lines(lines.select("log_file", "line_no", "arrived_at", "line"))
    return parsed.where(F.col("line_status") == "bad").select("log_file", "line_no", "arrived_at", "line")
