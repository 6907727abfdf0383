"""Personal data in texts: exact patterns plus spans learned by weak supervision.

Emails, IP addresses, card and phone numbers with a strict form are always
found. Looser candidates (numbers written without a country code, emails with
"at" and "dot", cards with a wrong check digit) are judged by three labelers
that may abstain: a regex for the usual form, a gazetteer of mail providers,
dialling codes and card prefixes, and the words before the candidate.

Expectation-maximisation estimates from all candidates, strict ones included,
how reliable each labeler is. Its posteriors train a logistic classifier of a
span's form and votes, which accepts or refuses the looser candidates. Both
see only how often each combination occurs, a table of at most a few thousand
rows whatever the corpus size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from taxlens.llm.vocabulary import BATCH_TEXTS

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

# A digit cannot precede a match of the first two: a run of digits is tried once, not at each digit.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

_SPOKEN_EMAIL = re.compile(r"(?<![\w.])[A-Za-z0-9][A-Za-z0-9._-]{0,63} ?[\[(]?at[\])]? ?[A-Za-z0-9-]{1,63} ?[\[(]dot[\])] ?[A-Za-z]{2,10}\b")
_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w])")

# What the gazetteer labeler knows: mail providers, dialling codes, first digits of payment cards.
PROVIDERS = ("gmail", "hotmail", "icloud", "outlook", "proton", "yahoo")
DIALLING_CODES = ("00", "01", "02", "03", "04", "05", "06", "07", "08", "09", "1")
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
# Words before a candidate that speak for and against personal data.
_FOR = re.compile(r"\b(?:call|card|cell|contact|carte|correo|e-?mail|fax|karte|mail|mobile|phone|tarjeta|tel|telefon|telefono)\b", re.I)
_AGAINST = re.compile(r"\b(?:id|invoice|isbn|issn|key|number|order|page|serial|sku|token|version)\b", re.I)
CONTEXT = 30


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """As a leftmost search would find them, but each @ is looked at once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        done = match.end() if match else at + 1
        if match:
            yield start, done
        at = text.find("@", done)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all spans with a strict form, in order."""
    found = [(s, EMAIL, e) for s, e in _emails(text)]
    found += [(m.start(), IP, m.end()) for m in _IP.finditer(text)
              if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    found += [(m.start(), CARD, m.end()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(m.start(), PHONE, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def loose_spans(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates that do not overlap a strict span."""
    found = [(m.start(), EMAIL, m.end()) for m in _SPOKEN_EMAIL.finditer(text)] if "dot" in text else []
    for m in _NUMBER.finditer(text):
        n = len(_digits(m[0]))
        if n <= 12 or n >= 14:
            found.append((m.start(), CARD if n >= 14 else PHONE, m.end()))
    out, taken = [], 0
    free = iter([*strict, (len(text) + 1, 0, len(text) + 1)])
    busy = next(free)
    for start, kind, end in sorted(found):
        while busy[2] <= start:
            busy = next(free)
        if end <= busy[0] and start >= taken:
            out.append((start, kind, end))
            taken = end
    return out


def votes(text: str, start: int, kind: int, end: int) -> tuple[int, int, int]:
    """Of the regex, gazetteer and context labelers: 2 for, 0 against, 1 abstains."""
    span = text[start:end]
    digits = _digits(span)
    if kind == EMAIL:
        form = 2 if "@" in span else 1
        listed = 2 if any(p in span.lower() for p in PROVIDERS) else 1
    elif kind == CARD:
        form = 2 if passes_luhn(digits) else 0
        listed = 2 if digits.startswith(CARD_PREFIXES) else 0
    elif kind == PHONE:
        groups = len(re.findall("[0-9]+", span))
        form = 2 if span[0] in "+(" or 3 <= groups <= 5 else 0 if groups == 1 else 1
        listed = 2 if span[0] == "+" or digits.startswith(DIALLING_CODES) else 1
    else:
        form, listed = 2, 1
    before = text[max(0, start - CONTEXT):start]
    context = 2 if _FOR.search(before) else 0 if _AGAINST.search(before) else 1
    return form, listed, context


def _combination(text: str, span: tuple[int, int, int], strict: bool) -> int:
    """Kind, form (strict or not) and votes in one number."""
    form, listed, context = votes(text, *span)
    return (((span[1] * 2 + strict) * 3 + form) * 3 + listed) * 3 + context


def learn(counts: dict[int, int], steps: int = 100) -> frozenset[int]:
    """Combinations of loose candidates that the trained classifier accepts."""
    if not counts:
        return frozenset()
    codes, n = np.array(list(counts)), np.array(list(counts.values()), float)
    vote = np.stack([codes // 9 % 3, codes // 3 % 3, codes % 3])
    chosen = vote[:, None] == np.arange(3)[None, :, None]
    real = 1 / (1 + np.exp(-(vote - 1).sum(0).astype(float)))  # a majority vote to begin with
    for _ in range(steps):
        yes, no = ((chosen * w).sum(2) + 1 for w in (n * real, n * (1 - real)))
        odds = np.log((n * real).sum() + 1) - np.log((n * (1 - real)).sum() + 1)
        ratio = np.log(yes / yes.sum(1, keepdims=True)) - np.log(no / no.sum(1, keepdims=True))
        real = 1 / (1 + np.exp(-np.clip(odds + (chosen * ratio[:, :, None]).sum((0, 1)), -30, 30)))
    x = np.column_stack([np.ones(len(codes)), *chosen.reshape(9, -1), *(codes // 54 == k for k in range(4)), codes // 27 % 2]).astype(float)
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton steps with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        share = n / n.sum()
        slope = x.T @ (share * (p - real)) + 1e-3 * weights
        weights -= np.linalg.solve((x.T * (share * p * (1 - p))) @ x + 1e-3 * np.eye(len(weights)), slope)
    every = np.array([(((k * 2) * 3 + f) * 3 + g) * 3 + c for k, f, g, c in product(range(4), range(3), range(3), range(3))])
    seen = np.isin(codes, every)
    return frozenset(codes[seen & (x @ weights > 0)].tolist())


def train(documents: DataFrame) -> frozenset[int]:
    """Fit the span classifier on the candidates of every text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                for text in batch.column(0).slice(at, BATCH_TEXTS).to_pylist():
                    strict = strict_spans(text)
                    counts.update(_combination(text, span, True) for span in strict)
                    counts.update(_combination(text, span, False) for span in loose_spans(text, strict))
        yield pa.record_batch([pa.array(list(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())], names=["code", "n"])

    rows = (documents.select(F.col("text").cast("string")).where("text is not null")
            .mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).collect())
    return learn({r.code: r.n for r in sorted(rows)})


def _all_spans(text: str, accepted: frozenset[int]) -> tuple[list, list]:
    strict = strict_spans(text)
    return strict, [span for span in loose_spans(text, strict) if _combination(text, span, False) in accepted]


def find_spans(documents: DataFrame, accepted: frozenset[int]) -> DataFrame:
    """doc_id with strict and learned spans of its whole text, each an array of (start, kind, end).

    Positions are code points, ends exclusive. A null text has no spans;
    repeated rows give repeated results.
    """
    item = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                found = [_all_spans(text or "", accepted) for text in part.column(1).to_pylist()]
                columns = [pa.array([[dict(zip(("start", "kind", "end"), span)) for span in spans] for spans in side], pa.list_(item))
                           for side in zip(*found)]
                yield pa.record_batch([part.column(0), *columns], names=["doc_id", "strict", "learned"])

    spans = "array<struct<start:int,kind:int,end:int>>"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, strict {spans}, learned {spans}")


def redact(documents: DataFrame, accepted: frozenset[int]) -> DataFrame:
    """The documents with each span replaced by its kind in brackets; other columns and null texts stay."""
    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        out, done = [], 0
        for start, kind, end in sorted(sum(_all_spans(text, accepted), [])):
            if end > done:
                out += [text[done:start], f"[{KINDS[kind]}]" if start >= done else ""]
                done = end
        return "".join([*out, text[done:]])

    @F.pandas_udf(StringType())
    def cleaned(texts: pd.Series) -> pd.Series:
        return pd.Series([clean(text) for text in texts], dtype=object)

    return documents.withColumn("text", cleaned(F.col("text").cast("string")))
