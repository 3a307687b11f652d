"""Text helpers with the same meaning everywhere the jobs run.

Spark's ``trim`` only strips spaces and Java's ``\\s`` and ``\\b`` differ from
the rules the application applies (they miss the no-break space, and Java 17
counts accented letters as word characters). These helpers spell the rules
out as explicit character classes so the JVM evaluates them inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Unicode white space and line terminators: tab, line feed, vertical tab, form
# feed, carriage return, space, no-break space, ogham space mark, en quad to
# hair space, line and paragraph separators, narrow no-break space, medium
# mathematical space, ideographic space and the byte-order mark.
WS_CHARS = (r"\t\n\x{0B}\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
            r"\x{202F}\x{205F}\x{3000}\x{FEFF}")
WS = f"[{WS_CHARS}]"

# Session setting under which the JSON parser takes the last value of a repeated key.
LAST_KEY_COUNTS = "spark.sql.variant.allowDuplicateKeys"

# ASCII word characters and a word boundary built from them.
WORD = "[A-Za-z0-9_]"
BOUNDARY = f"(?:(?<={WORD})(?!{WORD})|(?<!{WORD})(?={WORD}))"


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space (no-break space included) from both ends."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, rf"\A{WS}+|{WS}+\z", "")


def is_blank(c: Column | str) -> Column:
    """True when the text is null or holds only Unicode white space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.length(utrim(c)) == 0, F.lit(True))


def utc_day(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def stable_uuid(*cols: Column | str) -> Column:
    """A UUID-shaped id hashed from natural-key columns.

    The same inputs always give the same id, so a rerun or a retried task
    writes the same rows instead of new ones.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("\u0000"))
             for c in cols]
    h = F.md5(F.concat_ws("\u0001", *parts))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def strict_json(text: Column) -> Column:
    """Variant of a text that is one JSON value and nothing else; otherwise null.

    The parser ignores what follows the first value. A text is taken only if it
    still reads as one value inside an array and inside an object. Of a repeated key the
    last value counts, for which the session's parser setting is switched on here.
    """
    SparkSession.active().conf.set(LAST_KEY_COUNTS, "true")
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    keyed = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}"))), "$", "map<string,variant>")
    return F.when((F.size(listed) == 1) & (F.size(keyed) == 1), F.try_parse_json(text))
