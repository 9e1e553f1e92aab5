"""Typed ingest of raw CSV drops that arrive as a table of text lines.

Each landing line carries its file name (``drop/<target>/<name>.csv``), its
1-based line number and its text.  Line 1 of a file is its header.  Parsing
is done with built-in expressions only (no Python per row):

* one trailing carriage return is removed;
* fields are cut with a regular expression: a field opening with a double
  quote runs to its closing quote, with doubled quotes standing for one;
  a line the fields cannot rebuild exactly is malformed;
* a file's header verdict is computed once per file and joined back to its
  lines, so a file's lines can be spread over any number of tasks.

``classify_lines`` gives every line a status: ``header`` (line 1 of an
accepted file), ``loaded`` or ``quarantined`` with a short reason code.
``typed_table`` turns the loaded lines of one target into its typed table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "long", "int", "text", "date" or "money"
    key: bool = False


# Column layout of each target table, in file order.
TARGETS: dict[str, tuple[Field, ...]] = {
    "customers": (
        Field("customer_id", "long", key=True),
        Field("customer_name", "text"),
        Field("country", "text"),
        Field("segment", "text"),
        Field("signup_date", "date"),
    ),
    "products": (
        Field("product_id", "long", key=True),
        Field("product_name", "text"),
        Field("category", "text"),
        Field("price", "money"),
        Field("cost", "money"),
    ),
    "orders": (
        Field("order_id", "long", key=True),
        Field("customer_id", "long"),
        Field("order_date", "date"),
        Field("status", "text"),
    ),
    "order_items": (
        Field("order_item_id", "long", key=True),
        Field("order_id", "long"),
        Field("product_id", "long"),
        Field("quantity", "int"),
        Field("unit_price", "money"),
    ),
}

HEADERS = {target: ",".join(f.name for f in fields) for target, fields in TARGETS.items()}

# A field after its separator: quoted (doubled quotes inside, ending where the
# field ends) or a run of non-commas.  The text is matched with one comma put
# in front, so every field, empty ones included, consumes its own separator.
# The possessive step keeps long quoted fields off the matcher's stack.
_FIELD = r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*)'
_QUOTED = r'^"(?:[^"]|"")*+"\z'
_INTEGER = r"^[+-]?[0-9]+\z"
_MONEY = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_FILE = r"^drop/([^/]+)/[^/]+\.csv$"


def _field(i: int) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(i + 1))


def _typed(raw: Column, kind: str) -> Column:
    """The typed value of a raw field text (null when empty or invalid)."""
    if kind == "long":
        return F.when(raw.rlike(_INTEGER), raw.try_cast("bigint"))
    if kind == "int":
        return F.when(raw.rlike(_INTEGER), raw.try_cast("int"))
    if kind == "money":
        return F.when(raw.rlike(_MONEY), raw.try_cast("decimal(12,2)"))
    if kind == "date":
        return F.when(raw.rlike(_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    return F.when(raw != "", raw)


def _field_problem(raw: Column, field: Field) -> Column:
    """True when a raw field breaks its column's rule."""
    empty = raw == ""
    if field.key:
        return empty | _typed(raw, field.kind).isNull()
    if field.kind == "text":
        return F.lit(False)
    return ~empty & _typed(raw, field.kind).isNull()


def classify_lines(lines: DataFrame, header_verdicts: DataFrame | None = None) -> DataFrame:
    """Every landing line with target, parsed fields, status and reason.

    ``header_verdicts`` (file_name, header_ok) may be given when headers were
    judged elsewhere (the streaming ingest keeps them as it goes); by default
    they are computed from ``lines``.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    parsed = lines.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        F.regexp_extract(F.col("file_name"), _FILE, 1).alias("target"),
        text.alias("text"),
    ).withColumn("_raw_fields", F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(_FIELD), 1))
    if header_verdicts is None:
        header_verdicts = judge_headers(parsed)
    parsed = parsed.join(header_verdicts, "file_name", "left")
    known = F.col("target").isin(*TARGETS)
    rebuilt = F.array_join(F.col("_raw_fields"), ",") == F.col("text")
    bad_quote = F.exists(F.col("_raw_fields"), lambda f: f.startswith('"') & ~f.rlike(_QUOTED))
    unquoted = F.transform(
        F.col("_raw_fields"),
        lambda f: F.when(
            f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )
    parsed = parsed.withColumn("fields", unquoted)
    reason = (
        F.when(~known, F.lit("unknown_target"))
        .when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("bad_header"))
        .when(F.col("line_no") == 1, F.lit(None).cast("string"))
        .when(F.col("text") == "", F.lit("empty_line"))
        .when(~rebuilt | bad_quote, F.lit("bad_quoting"))
    )
    for target, fields in TARGETS.items():
        is_target = F.col("target") == target
        reason = reason.when(is_target & (F.size("fields") != len(fields)), F.lit("field_count"))
        for i, field in enumerate(fields):
            reason = reason.when(is_target & _field_problem(_field(i), field), F.lit(f"bad_{field.name}"))
    status = (
        F.when(reason.isNotNull(), F.lit("quarantined"))
        .when(F.col("line_no") == 1, F.lit("header"))
        .otherwise(F.lit("loaded"))
    )
    return parsed.select(
        "line_id", "file_name", "line_no", "line", "target", "fields", status.alias("status"), reason.alias("reason")
    )


def judge_headers(lines: DataFrame) -> DataFrame:
    """One row per file whose line 1 is present: (file_name, header_ok)."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    target = F.regexp_extract(F.col("file_name"), _FILE, 1)
    expected = F.lit(None).cast("string")
    for name, header in HEADERS.items():
        expected = F.when(target == name, F.lit(header)).otherwise(expected)
    return (
        lines.where(F.col("line_no") == 1)
        .select("file_name", F.coalesce(text == expected, F.lit(False)).alias("header_ok"))
        .dropDuplicates(["file_name"])
    )


def typed_table(classified: DataFrame, target: str) -> DataFrame:
    """The loaded lines of one target as its typed table."""
    fields = TARGETS[target]
    loaded = classified.where((F.col("target") == target) & (F.col("status") == "loaded"))
    return loaded.select(*[_typed(_field(i), f.kind).alias(f.name) for i, f in enumerate(fields)])


def quarantine(classified: DataFrame) -> DataFrame:
    """Every line that is neither loaded nor the header of an accepted file."""
    return classified.where(F.col("status") == "quarantined").select(
        "line_id", "file_name", "line_no", "line", "reason"
    )
