"""Clean tag lists from the catalogue's loose JSON ``tags`` text.

An item's tags are a JSON array, or a JSON string whose text is an array.
Only string elements count; each is trimmed of Unicode white space and
lower-cased, blanks are dropped and repeats are kept. Anything else gives no
tags. Parsing goes through Spark's variant type so numbers, nulls and objects
inside an array are recognised and dropped instead of being cast to text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegraph.functions.text import strict_json, utrim


def clean_tags(tags_json: Column | str) -> Column:
    """``array<string>`` of an item's kept tags in array order; empty, never null."""
    c = F.col(tags_json) if isinstance(tags_json, str) else tags_json
    v = strict_json(c)
    # A JSON string holding an array is parsed once more.
    inner = F.when(F.schema_of_variant(v) == F.lit("STRING"),
                   strict_json(F.try_variant_get(v, "$", "string"))).otherwise(v)
    elems = F.try_variant_get(inner, "$", "array<variant>")
    strings = F.filter(elems, lambda e: F.schema_of_variant(e) == F.lit("STRING"))
    cleaned = F.transform(strings, lambda e: F.lower(utrim(F.try_variant_get(e, "$", "string"))))
    kept = F.filter(cleaned, lambda t: F.length(t) > 0)
    return F.coalesce(kept, F.array().cast("array<string>"))
