"""Quality rules over whole texts as a short-circuit cascade.

Each rule rejects a text on a few measures of it. On a small sample the
cascade times every rule and counts what it rejects, then tests the rules in
the order of rejections per second: most junk fails a cheap rule and never
reaches a costly one. The order changes the time, never the verdict.

Everything is a DataFrame expression. Words are runs of characters other
than blank, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows on which costs and rejections are estimated.
SAMPLE_ROWS = 2000

_BLANKS = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _text(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def _words(text: Column) -> Column:
    return F.filter(F.split(_text(text), "[ \\t-\\r]+"), lambda w: w != "")


def _count_of(text: Column, characters: str) -> Column:
    return F.regexp_count(_text(text), F.lit(f"[{characters}]")).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Most texts have no equal windows and are done after a look at the distinct
    hashes. Otherwise windows are sorted by hash with their positions; those
    equal to a neighbour repeat. Each then adds the words up to the next one,
    three at most.
    """
    def windows(w: Column) -> Column:
        each = F.transform(w, lambda a, i: F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2)))
        return F.slice(each, 1, F.greatest(F.size(w) - 2, F.lit(0)))

    def repeated(s: Column) -> Column:
        equal = F.filter(s, lambda x, j: (x.h == F.get(s, j - 1).h) | (x.h == F.get(s, j + 1).h))
        return F.sort_array(F.transform(equal, lambda x: x.i))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda a, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - a, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            _bind(placed, lambda s: _bind(repeated(s), covered)))

    return _bind(words, lambda w: _bind(windows(w), count))


def _lines(text: Column) -> Column:
    return F.filter(F.split(_text(text), "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")


#: What can be measured of a text, each on its own.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda t: F.size(_words(t)).cast("long"),
    "word_chars": lambda t: F.length(F.array_join(_words(t), "")).cast("long"),
    "n_symbols": lambda t: _count_of(t, _SYMBOLS),
    "n_exclamations": lambda t: _count_of(t, "!"),
    "n_lines": lambda t: F.size(_lines(t)).cast("long"),
    "n_dup_lines": lambda t: _bind(_lines(t), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    "n_repeat_words": lambda t: _repeated_words(_words(t)),
}


@dataclass(frozen=True)
class Rule:
    """Rejects a text when ``rejects`` is true for the measures it names."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


BASE_RULES = (
    Rule("too_short", ("n_words",), lambda words: words < 50),
    Rule("repetitive", ("n_words", "n_repeat_words"), lambda words, repeated: 100 * repeated > 50 * words),
)
MORE_RULES = (
    Rule("symbols", ("n_words", "n_symbols"), lambda words, symbols: 10 * symbols > words),
    Rule("shouting", ("n_words", "n_exclamations"), lambda words, marks: 10 * marks > 3 * words),
    Rule("repeated_lines", ("n_lines", "n_dup_lines"), lambda lines, equal: 2 * equal > lines),
    Rule("word_length", ("n_words", "word_chars"), lambda words, chars: (chars < 2 * words) | (chars > 12 * words)),
)


def rejects(rule: Rule, measures: Mapping[str, Column]) -> Column:
    return rule.rejects(*(measures[m] for m in rule.measures))


def order_rules(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
                rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by estimated rejections per second, highest first.

    Every rule runs alone over the first ``rows`` texts. ``take`` stops at the
    first partitions that hold them, and only verdicts leave the tasks. On an
    empty table the given order stays.
    """
    value = {}
    for rule in rules:
        found = documents.select(rejects(rule, {m: MEASURES[m](F.col("text")) for m in rule.measures}))
        began = time.perf_counter()
        rejected = sum(bool(verdict) for verdict, in found.take(rows))
        value[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -value[rule.name])


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """The rows whose text no rule rejects, all columns as they are.

    A null text counts as empty and is rejected as too short. Repeated rows
    share their fate.
    """
    text = documents["text"]
    passed = (~rejects(rule, {m: MEASURES[m](text) for m in rule.measures}) for rule in order_rules(documents, rules))
    return documents.where(reduce(lambda a, b: a & b, passed))


def assess(documents: DataFrame) -> DataFrame:
    """Every row's measures and verdict: doc_id, the measures, base_failed and kept.

    ``base_failed`` tells of the length and repetition rules, ``kept`` of all.
    """
    more = order_rules(documents, MORE_RULES)
    text = F.col("text")
    words = _bind(_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    lines = _bind(_lines(text), lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    measured = documents.select("doc_id", words.alias("w"), lines.alias("l"), *(
        MEASURES[m](text).alias(m) for m in ("n_symbols", "n_exclamations"))).select("doc_id", "w.*", "l.*", "n_symbols", "n_exclamations")
    measures = {m: F.col(m) for m in MEASURES}
    failed = reduce(lambda a, b: a | b, (rejects(rule, measures) for rule in BASE_RULES))
    fine = reduce(lambda a, b: a & b, (~rejects(rule, measures) for rule in more))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fine)
