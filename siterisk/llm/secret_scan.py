"""Find credentials in documents through a trigram index.

A regular expression that contains literal text can only match documents with the trigrams of that
text. Each rule's pattern yields a Boolean trigram query, postings (trigram, document) are
intersected to find the candidates, and only those are searched with the pattern. Rules without
mandatory trigrams search every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterisk.llm.columns import once
from siterisk.operators.broadcast import broadcast_if_small


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` whose group `group` has at least `least` characters. `any_case` concerns ASCII letters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, True),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    # Runs of at least 32 digits, the same as the long ones among all runs.
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[opsur]_[A-Za-z0-9]+", least=40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
#: Most alternative strings that a stretch of a pattern may stand for before it is cut.
MOST_STRINGS = 32
#: Matches that are placed in one go.
PART = 256


def _mandatory(items) -> tuple[set[str] | None, list[set[str]]]:
    """All strings that a parsed pattern matches, if few; and sets of strings of which each match has one from every set."""
    now, whole, found = {""}, True, []
    for kind, arg in items:
        strings, inner = None, []
        if kind is op.LITERAL:
            strings = {chr(arg)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in arg):
            strings = {chr(x) for _, x in arg}
        elif kind is op.SUBPATTERN:
            strings, inner = _mandatory(arg[-1])
        elif kind is op.BRANCH:
            each = [_mandatory(x)[0] for x in arg[1]]
            strings = None if None in each else set().union(*each)
        elif kind is op.MAX_REPEAT and arg[0] >= 1:
            strings, inner = _mandatory(arg[2])
            if arg[1] != 1:
                strings, inner = None, inner + ([strings] if strings else [])
        elif kind is op.MAX_REPEAT and arg[1] == 1:
            strings = _mandatory(arg[2])[0]
            strings = strings and strings | {""}
        found += inner
        if strings is None or len(now) * len(strings) > MOST_STRINGS:
            found.append(now)
            now, whole = strings or {""}, False
        else:
            now = {a + b for a in now for b in strings}
    return (now, found) if whole else (None, [*found, now])


def trigram_query(rule: Rule) -> list[list[list[str]]]:
    """The rule's query in lower case: all clauses must hold; a clause holds if all trigrams of one alternative occur."""
    strings, found = _mandatory(_parser.parse(rule.pattern))
    clauses = [x for x in [*found, *([strings] if strings else [])] if min(map(len, x)) >= 3]
    sets = [{frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in clause} for clause in clauses]
    # An alternative that asks for more than another one adds nothing.
    return [sorted(sorted(x) for x in clause if not any(y < x for y in clause)) for clause in sets]


def postings(docs: DataFrame, trigrams: list[str], key: str) -> DataFrame:
    """The inverted index for `trigrams`: one row (trigram, key) for each document that contains it, in any case."""
    lower = docs.select(key, F.lower("text").alias("_lower"))
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("_lower", t))
    return lower.select(F.explode(present).alias("trigram"), key)


def candidates(index: DataFrame, queries: dict[str, list[list[list[str]]]], key: str) -> DataFrame:
    """Documents (key) and the `kinds` of rules whose trigram query they meet."""
    found = index.groupBy(key).agg(F.collect_set("trigram").alias("found"))
    every = lambda trigrams: reduce(Column.__and__, [F.array_contains("found", t) for t in trigrams])
    meets = lambda query: reduce(Column.__and__, [reduce(Column.__or__, map(every, clause)) for clause in query])
    kinds = F.array_compact(F.array(*[F.when(meets(q), F.lit(kind)) for kind, q in queries.items()]))
    return found.select(key, kinds.alias("kinds")).filter(F.size("kinds") > 0)


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Places of the rule's matches in `text`: start, order of the rule, end (exclusive) and kind, in code points."""
    pattern = F.lit(("(?i)" if rule.any_case else "") + rule.pattern)
    row = "struct<start:int,order:int,end:int,kind:string,long_enough:boolean>"
    matches = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        F.split(text, ("(?i)" if rule.any_case else "") + rule.pattern, -1).alias("gap"),
    )
    matches = F.filter(matches, lambda m: m["match"].isNotNull())  # the last gap follows the last match
    state = f"struct<at:int,out:array<{row}>>"

    def step(a: Column, m: Column) -> Column:
        start = a["at"] + F.length(m["gap"])
        end = start + F.length(m["match"])
        one = F.struct(start, F.lit(order), end, F.lit(rule.kind), F.length(m["value"]) >= rule.least).cast(row)
        return F.struct(end, F.concat(a["out"], F.array(one))).cast(state)

    # Each step copies its array, so matches are placed in parts of PART, and the parts are joined at the end.
    parts = f"struct<at:int,out:array<array<{row}>>>"

    def place(all_matches: Column) -> Column:
        def part(a: Column, i: Column) -> Column:
            begin = F.struct(a["at"], F.array()).cast(state)
            return F.aggregate(F.slice(all_matches, i, PART), begin, step, lambda p: F.struct(p["at"], F.concat(a["out"], F.array(p["out"]))).cast(parts))

        begins = F.when(F.size(all_matches) > 0, F.sequence(F.lit(1), F.size(all_matches), F.lit(PART)))
        return F.flatten(F.aggregate(begins, F.struct(F.lit(0), F.array()).cast(parts), part, lambda a: a["out"]))

    found = F.coalesce(once(matches, place), F.array().cast(f"array<{row}>"))
    return F.filter(found, lambda x: x["long_enough"])


def scan(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, key: str = "doc_id") -> DataFrame:
    """`key` and `found`: all secrets of each row's `text` as (start, order, end, kind, long_enough), by start.

    Matches of one rule never overlap; those of different rules may. A null text is empty and holds
    none. Rows that repeat a key, and null keys, are each searched. The candidates are broadcast if
    few, and joined with a shuffle otherwise; no document is cut or skipped.
    """
    docs = docs.select(key, F.coalesce("text", F.lit("")).alias("text"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r))}
    trigrams = sorted({t for q in queries.values() for clause in q for alternative in clause for t in alternative})
    rows = docs.withColumn("kinds", F.array().cast("array<string>"))
    if trigrams:
        hits = broadcast_if_small(candidates(postings(docs, trigrams, key), queries, key).withColumnRenamed(key, "_key"))
        rows = docs.join(hits, docs[key].eqNullSafe(hits["_key"]), "left").drop("_key")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,long_enough:boolean>>")
    each = []
    for order, rule in enumerate(rules):
        found = spans(F.col("text"), rule, order)
        each.append(F.when(F.array_contains("kinds", rule.kind), found).otherwise(none) if rule.kind in queries else found)
    return rows.select(key, F.sort_array(F.concat(*each)).alias("found"))


def as_text(found: Column) -> Column:
    """`kind:start:end` of each place, comma-joined."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
