"""Find credentials in texts, linking the parts of multipart credentials.

Three kinds of spans are reported wherever they stand: values assigned to names
such as ``password`` (``assign``), access key ids (``access``) and long runs of
hex digits (``hex``).  Weaker candidates say little alone: a user name, a value
called ``key``, an address.  They are reported only when complementary parts
stand in one scope: an identifier with a secret, an address with both.

The parts of a text are joined as intervals: sorted by position and swept once
in each direction, each part looking for the nearest other parts within
``scope_chars`` and within its own block (blocks end at blank lines).  A scope
never leaves its text, so nothing is shuffled and no pairs are built.

Defined results: a null or empty text has no spans; repeated rows give repeated
rows; all input columns are kept and an input column named like an added one is
replaced; an empty table gives an empty table with the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipflow.llm.expressions import let, match_spans, whole_text

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
#: Names may follow a prefix that ends in ``_``, ``-`` or ``.``, as in ``DB_USER``.
START = r"(?i)(?<![\p{L}\p{N}])"
WEAK_IDENTIFIER = START + (r"""(user|user_?name|login|account|client_?id|(?<!secret[_.-]?)access[_.-]?key(?:[_.-]?id)?)"""
                           r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+_.-]+)""")
WEAK_SECRET = START + (r"""(pwd|pass|passphrase|credentials?|key|(?:secret[_.-]?)?access[_.-]?key|secret[_.-]?key|"""
                       r"""private_?key|auth)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=!@#$%^&*-]+)""")
ENDPOINT = START + r"""[a-z][a-z0-9+.:-]*://[^\x20\x09-\x0D"'<>]+"""
BLANK_LINE = r"\n[\x20\t\r]*\n"

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
PARTS = ("array<struct<start:int,end:int,rank:int,role:string,"
         "with_id:boolean,with_secret:boolean>>")


def _parts(spans: Column, rank: int, role: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(rank).alias("rank"), F.lit(role).alias("role"),
        F.lit(False).alias("with_id"), F.lit(False).alias("with_secret")))


def _sweep(parts: Column, scope_chars: int) -> Column:
    """Mark each part that has an identifier or a secret before it in its scope."""
    far = F.lit(None).cast("int")

    def step(acc: Column, part: Column) -> Column:
        def last(role: str, before: Column) -> Column:
            return (F.when(part["role"] == "break", far)
                    .when(part["role"] == role, F.greatest(before, part["end"])).otherwise(before))

        def near(before: Column) -> Column:
            return F.coalesce(part["start"] - before <= scope_chars, F.lit(False))

        marked = F.struct(part["start"].alias("start"), part["end"].alias("end"), part["rank"].alias("rank"),
                          part["role"].alias("role"), (part["with_id"] | near(acc["id"])).alias("with_id"),
                          (part["with_secret"] | near(acc["secret"])).alias("with_secret"))
        return F.struct(last("id", acc["id"]).alias("id"), last("secret", acc["secret"]).alias("secret"),
                        F.concat(acc["done"], F.array(marked)).alias("done"))

    start = F.struct(far.alias("id"), far.alias("secret"), F.array().cast(PARTS).alias("done"))
    return F.aggregate(parts, start, step, lambda acc: acc["done"])


def _mirror(parts: Column) -> Column:
    """The same parts read from the end of the text."""
    return F.transform(F.reverse(parts), lambda p: F.struct(
        (-p["end"]).alias("start"), (-p["start"]).alias("end"), p["rank"].alias("rank"), p["role"].alias("role"),
        p["with_id"].alias("with_id"), p["with_secret"].alias("with_secret")))


def _linked(text: Column, base: Column, scope_chars: int) -> Column:
    """Weak candidates that have their complementary parts in scope and lie outside the base spans."""
    found = F.array_sort(F.concat(
        base, _parts(match_spans(text, WEAK_IDENTIFIER, 2, 3), 3, "id"),
        _parts(match_spans(text, WEAK_SECRET, 2, 6), 4, "secret"),
        _parts(match_spans(text, ENDPOINT), 5, "endpoint"),
        _parts(match_spans(text, BLANK_LINE), 6, "break")))
    swept = let(found, lambda parts: _mirror(_sweep(_mirror(_sweep(parts, scope_chars)), scope_chars)))
    return F.filter(swept, lambda p: (
        ((p["rank"] == 3) & p["with_secret"]) | ((p["rank"] == 4) & p["with_id"])
        | ((p["rank"] == 5) & p["with_id"] & p["with_secret"])))


def find_secrets(docs: DataFrame, text: str = "text", scope_chars: int = 400) -> DataFrame:
    """Add ``secrets``: an array of (start, end, rank) spans by start, then kind; ``KINDS[rank]`` names the kind.

    Positions count code points and ends are exclusive.
    """
    body = whole_text(F.col(text))
    base = F.concat(_parts(match_spans(body, ASSIGN, 2, 6), 0, "secret"),
                    _parts(match_spans(body, ACCESS), 1, "id"), _parts(match_spans(body, HEX), 2, "secret"))
    may_link = body.rlike(WEAK_IDENTIFIER) | (body.rlike(ACCESS) & (body.rlike(WEAK_SECRET) | body.rlike(ENDPOINT)))

    def all_spans(found: Column) -> Column:
        weak = F.when(may_link, _linked(body, found, scope_chars)).otherwise(F.array().cast(PARTS))
        outside = F.filter(weak, lambda p: ~F.exists(found, lambda b: (b["start"] < p["end"]) & (p["start"] < b["end"])))
        return F.array_sort(F.transform(F.concat(found, outside), lambda p: F.struct(
            p["start"].alias("start"), p["end"].alias("end"), p["rank"].alias("rank"))))

    by_kind = let(base, all_spans)
    return docs.withColumn("secrets", by_kind)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, separated by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each span, or group of overlapping spans, replaced by a mask."""
    def step(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, span["start"] - acc["at"])
        fresh = span["start"] >= acc["at"]
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(acc["out"], F.array(gap))).otherwise(acc["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    masked = F.aggregate(spans, start, step, lambda acc: F.array_join(
        F.concat(acc["out"], F.array(F.substring(text, acc["at"] + 1, F.char_length(text)))), mask))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
