"""Decode raw JSON view lines into typed activity rows, or a reject reason.

A line is valid when it is a JSON object whose ``timestamp`` holds a real
``yyyyMMdd-HHmmss`` time and whose ``house.zipcode`` is non-empty text.
Anything else is quarantined with a reason instead of failing the job:

* ``bad_json``      - not a JSON object (empty text included)
* ``bad_time``      - no real event time in ``timestamp``
* ``no_house_zip``  - ``house`` or ``house.zipcode`` missing, null or empty

The same expressions serve batch (archive lines) and streaming (topic
records), so both count exactly the same events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipflow.functions import normalize_zip, parse_event_time, whole_number

REASONS = ("bad_json", "bad_time", "no_house_zip")
_J = "_event"
STRICT = {"allowSingleQuotes": "false"}
#: What follows a name is neither text nor a filled object: a number, a list, true, null or ``{}``.
OTHER_TYPES = r':\s*([^"\s{]|\{\s*\})'


def line_schema(leaf: str) -> str:
    """A line and the mark behind it, as one array, with all event fields of the same type."""
    return (f"array<struct<timestamp:{leaf},user:struct<id:{leaf},zipcode:{leaf}>,"
            f"house:struct<zipcode:{leaf},price:{leaf}>,length:bigint>>")


def only_text(line: Column) -> Column:
    """A line read with JSON types, with null where an event field isn't text; prices may be numbers."""
    def text(leaf: Column) -> Column:
        return F.when(F.schema_of_variant(leaf) == "STRING", leaf.cast("string"))

    user, house = line["user"], line["house"]
    return F.when(line.isNotNull(), F.struct(
        text(line["timestamp"]).alias("timestamp"),
        F.when(user.isNotNull(), F.struct(text(user["id"]).alias("id"), text(user["zipcode"]).alias("zipcode"))).alias("user"),
        F.when(house.isNotNull(), F.struct(text(house["zipcode"]).alias("zipcode"),
                                           house["price"].cast("string").alias("price"))).alias("house"),
        line["length"].alias("length")))


def decode(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``value``, the columns in ``keep`` and the decoded event struct ``_event``.

    Only the named columns are read.  The parsed line is produced by a one-element
    ``inline``: Catalyst cannot push a filter on the decoded fields below that
    generator, while a plain projection would put the parse into the filter as well.

    The line is read as the first of two elements of an array.  The second holds
    the line's length: it is found there only if the line is one complete JSON
    value with nothing after it.  ``_event`` is null when the line isn't a JSON object.

    JSON types matter, as a number or an object is no ZIP.  Keeping them costs more
    than the parse, so only lines that may hold other types than text are read so.
    """
    cols = [F.col(c) for c in dict.fromkeys((*keep, value))]
    marked = F.concat(F.lit("["), F.col(value), F.lit(',{"length":'), F.length(value), F.lit("}]"))
    parsed = F.when(F.col(value).contains("\\") | F.col(value).rlike(OTHER_TYPES),
                    F.transform(F.from_json(marked, line_schema("variant"), STRICT), only_text)).otherwise(
        F.from_json(marked, line_schema("string"), STRICT))
    lines = lines.select(F.inline(F.array(F.struct(*cols, parsed.alias("_parsed")))))
    line, mark = F.get("_parsed", F.lit(0)), F.get("_parsed", F.lit(1))

    def text(leaf: Column) -> Column:
        # A filled object in the place of a text; a real text can't start so without a backslash in the line.
        return F.when(~leaf.startswith('{"') | F.col(value).contains("\\"), leaf)

    event = F.struct(text(line["timestamp"]).alias("timestamp"),
                     F.struct(*[text(line["user"][f]).alias(f) for f in ("id", "zipcode")]).alias("user"),
                     F.struct(text(line["house"]["zipcode"]).alias("zipcode"), line["house"]["price"].alias("price")).alias("house"))
    whole = (F.size("_parsed") == 2) & (mark["length"] == F.length(value)) & line.isNotNull()
    return lines.select(*cols, F.when(whole, event).alias(_J))


def reject_reason() -> Column:
    """Why a typed line cannot be counted, or null when it is valid."""
    return (
        F.when(F.col("_bad_json"), F.lit("bad_json"))
        .when(F.col("event_ts").isNull(), F.lit("bad_time"))
        .when(F.col("_raw_house_zip").isNull() | (F.col("_raw_house_zip") == ""), F.lit("no_house_zip"))
    )


def event_columns() -> list[Column]:
    """Typed activity columns computed from the decoded struct ``_event``."""
    j = F.col(_J)
    return [
        parse_event_time(j["timestamp"]).alias("event_ts"),
        j["user"]["id"].alias("user_id"),
        normalize_zip(j["user"]["zipcode"]).alias("user_zipcode"),
        normalize_zip(j["house"]["zipcode"]).alias("house_zipcode"),
        whole_number(j["house"]["price"]).alias("price"),
    ]


ACTIVITY_COLUMNS = ("event_ts", "user_id", "user_zipcode", "house_zipcode", "price")


def typed(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each line with its typed activity columns and the facts its reason needs.

    The typed columns are built once, behind a second one-element generator,
    so neither the validity filter nor the projection above it evaluates the
    time parse or the ZIP clean-up a second time.
    """
    d = decode(lines, value, keep)
    j = F.col(_J)
    cols = [F.col(c) for c in dict.fromkeys((*keep, value))]
    fields = F.struct(*cols,
                      j.isNull().alias("_bad_json"),
                      j["house"]["zipcode"].alias("_raw_house_zip"),
                      *event_columns())
    return d.select(F.inline(F.array(fields)))


def classify(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with its activity columns and ``reason`` (null when valid)."""
    return typed(lines, value, keep).select(*[F.col(k) for k in keep], F.col(value),
                                            *ACTIVITY_COLUMNS, reject_reason().alias("reason"))


def parse_events(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines as activity rows: event_ts, user_id, user_zipcode, house_zipcode, price.

    Columns named in ``keep`` (for example ``archive_hour``) ride along.
    Repeated lines all stay: a view counted twice was delivered twice.
    """
    t = typed(lines, value, keep).where(reject_reason().isNull())
    return t.select(*[F.col(k) for k in keep], *ACTIVITY_COLUMNS)


def quarantine_events(lines: DataFrame, value: str = "value",
                      keep: tuple[str, ...] = ("msg_offset", "topic_partition"),
                      strict: bool = False) -> DataFrame:
    """Lines that cannot be counted, with ``reason``.

    With ``strict=True`` the returned plan fails at run time on the first
    rejected line, as a job that must not skip input would.
    """
    t = typed(lines, value, keep)
    out = t.where(reject_reason().isNotNull()).select(
        *[F.col(k) for k in keep], F.col(value), reject_reason().alias("reason"))
    if strict:
        out = out.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("rejected view line: "), F.col("reason"))))
            .cast("string"))
    return out


def in_period_prefilter(value: Column, prefix: str) -> Column:
    """Cheap text test that every line with an event time in the bucket passes.

    A valid event time of the bucket appears verbatim in the raw text
    (``yyyyMMdd-HH`` for an hour), unless the JSON uses escapes; lines with a
    backslash therefore always pass.  It runs before the JSON parse, so a
    one-hour lookup parses only that hour's lines.
    """
    return value.contains(prefix) | value.contains("\\")
