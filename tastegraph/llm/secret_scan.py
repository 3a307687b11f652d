"""Secrets in whole texts, found by patterns behind a trigram index.

From each pattern follows which trigrams a matching text must hold: alternatives, each a set
of trigrams. An inverted index leads from those trigrams to the documents that hold them.
Intersecting the postings gives each rule's candidates, and only these are searched with the
rule's pattern. Rules without a mandatory trigram search every text. Everything runs as
column expressions and joins.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Callable
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, functions as F


@dataclasses.dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: Assignments, access keys and long hexadecimal runs.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
#: Tokens of common services, key files and signed web tokens.
SERVICE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("git_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("map_key", "AIza[A-Za-z0-9_-]{35,}"),
)
RULES = BASE_RULES + SERVICE_RULES
_GAP = "\0"
#: Matches of a text that are folded into one list at a time.
BLOCK = 256
NO_SPANS = "cast(array() as array<struct<start:int,rank:int,end:int,kind:string>>)"


def _skeletons(tree) -> set[str]:
    """Literal parts of what a parsed pattern matches, with gaps for all that can vary."""
    parts = []
    for op, value in tree:
        name = str(op)
        if name == "LITERAL":
            parts.append({chr(value)})
        elif name == "SUBPATTERN":
            parts.append(_skeletons(value[3]))
        elif name == "BRANCH":
            parts.append(set().union(*map(_skeletons, value[1])))
        elif name == "MAX_REPEAT":
            least, most, item = value
            if (least, most) == (0, 1):
                parts.append({""} | _skeletons(item))
            else:
                once = _skeletons(item)
                times = min(least, 3) if len(once) <= 10 else min(least, 1)
                parts.append({"".join(p) + _GAP for p in product(once, repeat=times)})
        elif name != "AT":
            parts.append({_GAP})
    return {"".join(p) for p in product(*parts)}


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which any matching text holds in full; empty if there is none."""
    found = {frozenset(part[i:i + 3].lower() for part in s.split(_GAP) for i in range(len(part) - 2))
             for s in _skeletons(re._parser.parse(pattern))}
    return {x for x in found if not any(y < x for y in found)} if all(found) else set()


def _candidates(docs: DataFrame, queries: dict[str, set[frozenset[str]]]) -> DataFrame:
    """Rules that may match each document, from intersected postings: ``__id, __kinds``."""
    trigrams = sorted({t for q in queries.values() for alternative in q for t in alternative})
    lowered = docs.select("doc_id", F.lower("text").alias("low"))  # a column of its own, so that each text is lowered once
    held = F.array(*[F.when(F.col("low").contains(t), F.lit(i)) for i, t in enumerate(trigrams)])
    postings = lowered.select("doc_id", F.explode(held).alias("trigram")).where("trigram is not null")
    found = postings.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("trigram").alias("held"))

    def reached(query: set[frozenset[str]]) -> Column:
        return reduce(Column.__or__, [F.size(F.array_except(F.array(*[F.lit(trigrams.index(t)) for t in sorted(x)]), "held")) == 0
                                      for x in sorted(query, key=sorted)])

    kinds = F.array_compact(F.array(*[F.when(reached(q), F.lit(kind)) for kind, q in queries.items()]))
    return found.select("__id", kinds.alias("__kinds")).where(F.size("__kinds") > 0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _by_block(items: Column, body: Callable[[Column, Column], Column]) -> Column:
    """``body(block, number)`` for every BLOCK items of a non-empty array. Folds copy what they gathered, so they run over blocks."""
    numbers = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))
    return F.transform(numbers, lambda i: body(F.slice(items, i * BLOCK + 1, F.lit(BLOCK)), i))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost matches that don't overlap, from the lengths of matches and of what lies between."""
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"))
    lengths = F.transform(parts, lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.coalesce(F.length(x["hit"]), F.lit(0)).alias("hit"),
                                                    F.length(x["value"]).alias("value")))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + x["hit"]
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(x["value"] >= rule.least, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    def located(hits: Column) -> Column:
        widths = _by_block(hits, lambda block, i: F.aggregate(block, F.lit(0), lambda n, x: n + x["gap"] + x["hit"]))
        return _let(widths, lambda w: F.flatten(_by_block(hits, lambda block, i: F.aggregate(block, F.struct(
            F.aggregate(F.slice(w, F.lit(1), i), F.lit(0), lambda n, x: n + x).alias("at"), F.expr(NO_SPANS).alias("spans")), step)["spans"])))

    return _let(lengths, located)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the array ``secrets`` with the spans of all secrets in each whole text.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and the rule's
    ``rank``; spans are in order of start, then rank. All columns stay, but one named
    ``secrets`` is replaced. A null or empty text has none. Rows that repeat or lack a doc_id
    are searched by their own texts; an empty table stays empty.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    found = _candidates(docs, queries)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.expr(NO_SPANS)
    searched = []
    for order, rule in enumerate(rules):
        possible = text.rlike(rule.pattern)
        if rule.kind in queries:
            possible = F.array_contains("__kinds", rule.kind) & possible
        searched.append(F.when(possible, _spans(text, rule, order)).otherwise(none))
    return (docs.drop("secrets").join(found, F.col("doc_id").eqNullSafe(F.col("__id")), "left")
            .withColumn("secrets", F.array_sort(F.concat(*searched))).drop("__id", "__kinds"))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace every secret in ``text`` by its kind in brackets; overlapping secrets by that of the first."""
    found = find_secrets(docs, rules)
    text = F.col("text")

    def farthest(ends: Column) -> Column:
        return F.coalesce(F.array_max(ends), F.lit(0))

    def hidden(block: Column, begin: Column, end: Column) -> Column:
        """The text from ``begin`` to ``end``, where the secrets of earlier blocks and of this block end."""
        def step(part: Column, done: Column, s: Column) -> Column:
            between = F.substr(part, done["at"] - begin + 1, s["start"] - done["at"])
            return F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))).otherwise(
                F.struct(s["end"].alias("at"), F.concat(done["out"], between, F.lit("["), s["kind"], F.lit("]")).alias("out")))

        start = F.struct(begin.alias("at"), F.lit("").alias("out"))
        return _let(F.substr(text, begin + 1, end - begin), lambda part: F.aggregate(block, start, lambda done, s: step(part, done, s))["out"])

    def redacted(ends: Column) -> Column:
        parts = _by_block(F.col("secrets"), lambda block, i: _let(farthest(F.slice(ends, F.lit(1), i)), lambda begin: hidden(
            block, begin, farthest(F.slice(ends, F.lit(1), i + 1)))))
        return F.concat(F.array_join(parts, ""), F.substr(text, farthest(ends) + 1, F.length(text)))

    ends = _by_block(F.col("secrets"), lambda block, i: F.array_max(F.transform(block, lambda s: s["end"])))
    return found.withColumn("text", F.when(F.size("secrets") > 0, _let(ends, redacted)).otherwise(text)).drop("secrets")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
