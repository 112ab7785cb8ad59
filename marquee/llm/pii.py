"""Personal data in texts: exact patterns, and more spans by weak supervision.

Base spans (e-mail, IP address, payment card, phone) follow fixed patterns.
Further candidates (telephone numbers without a plus sign, spelled-out e-mail
addresses, person names) are judged by labelers that vote yes, no or abstain:
the shape of the span, a gazetteer, the words before it, and the words around
it. Expectation-maximisation over the counts of all vote patterns estimates
how reliable each labeler is; a logistic span classifier is then fitted to the
resulting soft labels.

A candidate is described by a small pattern number, so only pattern counts,
never candidates, reach Spark's driver, however large the corpus is.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import read_corpus, text_or_empty

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that candidates are reported as, after the base kinds at equal starts.
ADDED_KINDS = ("local_phone", "spelled_email", "name")
KINDS = BASE_KINDS + ADDED_KINDS
ACCEPT = 0.8

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])\(?[0-9]{2,5}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,5}(?![0-9.-])")
SPELLED_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]|\bat\b) ?[A-Za-z0-9-]{1,63}"
                           r" ?(?:\(dot\)|\[dot\]|\bdot\b) ?[A-Za-z]{2,10}", re.I)
NAME = re.compile(r"\b[A-ZÀ-Þ][a-zà-ÿ]+ [A-ZÀ-Þ][a-zà-ÿ]+\b")

#: Words that announce a span of each added kind.
CUES = {
    "local_phone": re.compile(r"\b(?:phone|tel|telephone|call|fax|mobile|cell|telefon|téléphone|teléfono)\b", re.I),
    "spelled_email": re.compile(r"\b(?:e-?mail|mail|contact|write|reach|kontakt|correo|courriel)\b", re.I),
    "name": re.compile(r"\b(?:mr|mrs|ms|dr|herr|frau|mme|monsieur|señor|señora|name|dear|contact|signed)\b", re.I),
}
#: Common given names, mail providers' words and usual area codes.
GAZETTEER = {
    "local_phone": frozenset("201 202 212 213 305 312 404 415 503 512 555 602 617 702 713 800 888 0800 030 040 089".split()),
    "spelled_email": frozenset("gmail yahoo hotmail outlook icloud proton mail example gmx web".split()),
    "name": frozenset("Anna Anne Ben Carlos Carmen Claire David Elena Emily Emma Eva Felix Hans Jack James Jan Jean "
                      "John Jorge José Juan Julia Karl Laura Lisa Luis Maria Marie Mark Max Michael Paul Peter Pierre "
                      "Robert Sarah Sophie Thomas Tom William".split()),
}
#: Words that speak against personal data just before a span.
AGAINST = re.compile(r"(?:\b(?:isbn|version|page|no|order|invoice|figure|table)\b\W*|[$€£#]|[.!?:]\s*)$", re.I)

YES, NO, ABSTAIN = 1, 2, 0
LABELERS = 4
PATTERNS = len(ADDED_KINDS) * 3 ** LABELERS * 4


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of local part, @ and dotted domain, in linear time."""
    spans, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        domain = DOMAIN.match(text, at + 1)
        if domain:
            while start > after and text[start - 1] in LOCAL_PART:
                start -= 1
        if start < at:
            after = domain.end()
            spans.append((start, after))
        at = text.find("@", max(after, at + 1))
    return spans


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every base span, in code points."""
    spans = [("email", a, b) for a, b in _emails(text)]
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text)
                      if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


def _votes(kind: str, text: str, start: int, end: int) -> tuple[tuple[int, ...], int]:
    """Each labeler's vote on a candidate, and two bits that describe the span."""
    span, before = text[start:end], text[max(0, start - 40):start]
    parts = re.findall(r"\w+", span)
    known = any(p in GAZETTEER[kind] or p.lower() in GAZETTEER[kind] for p in parts)
    if kind == "local_phone":
        digits = len(DIGIT.findall(span))
        shape = YES if 9 <= digits <= 11 else NO
        mark = 2 * ("(" in span) + (digits == 10)
    elif kind == "spelled_email":
        shape = YES if "(" in span or "[" in span else ABSTAIN
        mark = 2 * bool(DIGIT.search(span)) + ("." in parts[0])
    else:
        shape = YES if all(3 <= len(p) <= 12 for p in parts) else NO
        mark = 2 * (len(span) > 12) + text[end:end + 1].isspace()
    cue = YES if CUES[kind].search(before) else ABSTAIN
    against = NO if AGAINST.search(before) else ABSTAIN
    return (shape, YES if known else ABSTAIN, cue, against), mark


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, pattern number) of candidates that overlap no taken span."""
    found = []
    taken = sorted(taken, key=lambda span: span[1])
    starts = [a for _, a, _ in taken]
    reach = list(accumulate((b for _, _, b in taken), max))  # furthest end of the spans so far
    searches = [("name", NAME)]
    if DIGIT.search(text):
        searches.append(("local_phone", LOCAL_PHONE))
    if "dot" in text.lower():
        searches.append(("spelled_email", SPELLED_EMAIL))
    for kind, pattern in searches:
        for m in pattern.finditer(text):
            start, end = m.span()
            earlier = bisect_left(starts, end)
            if earlier and reach[earlier - 1] > start:
                continue
            votes, mark = _votes(kind, text, start, end)
            number = ADDED_KINDS.index(kind)
            for vote in votes:
                number = number * 3 + vote
            found.append((kind, start, end, number * 4 + mark))
    return found


def _pattern_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[int] = Counter()
        for text in batch.column("text").to_pylist():
            counts.update(c[3] for c in candidates(text, base_spans(text)))
        yield pa.RecordBatch.from_pydict({"pattern": pa.array(list(counts), pa.int32()),
                                          "n": pa.array(list(counts.values()), pa.int64())})


def _soft_labels(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data.

    Expectation-maximisation for labelers that err independently, started from
    the balance of votes; counts are smoothed by one case per outcome.
    """
    share = 0.1 + 0.8 * ((votes == YES).sum(1) > (votes == NO).sum(1) + 1)
    for _ in range(rounds):
        log_odds = np.log(share @ n + 1) - np.log((1 - share) @ n + 1)
        total = np.full(len(n), log_odds)
        for labeler in range(LABELERS):
            for vote in (ABSTAIN, YES, NO):
                has = votes[:, labeler] == vote
                given_true = (share[has] @ n[has] + 1) / (share @ n + 3)
                given_false = ((1 - share[has]) @ n[has] + 1) / ((1 - share) @ n + 3)
                total[has] += np.log(given_true / given_false)
        share = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return share


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Fitted probabilities of a ridge logistic regression with row weights (Newton steps)."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (y - p)) - 0.1 * w
        w += np.linalg.solve((x.T * (n * p * (1 - p))) @ x + 0.1 * np.eye(len(w)), slope)
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def learn_accepted(docs: DataFrame) -> frozenset[int]:
    """Pattern numbers that the span classifier accepts, learned from all texts."""
    rows = (docs.select(text_or_empty().alias("text")).mapInArrow(_pattern_rows, "pattern int, n long")
            .groupBy("pattern").agg(F.sum("n").alias("n")).collect())  # at most PATTERNS rows
    seen = {r.pattern: r.n for r in rows}
    accepted: set[int] = set()
    cases = list(product(range(3), repeat=LABELERS))
    for kind in range(len(ADDED_KINDS)):
        mine = [p for p in sorted(seen) if p // (4 * 3 ** LABELERS) == kind]
        if not mine:
            continue
        votes = np.array([cases[p // 4 % 3 ** LABELERS] for p in mine])
        marks = np.array([[p % 4 // 2, p % 2] for p in mine])
        n = np.array([seen[p] for p in mine], float)
        x = np.hstack([np.ones((len(mine), 1)), votes == YES, votes == NO, marks]).astype(float)
        fitted = _logistic(x, _soft_labels(votes, n), n)
        # A span needs a witness besides its own shape.
        witness = (votes[:, 1:3] == YES).any(1)
        accepted.update(p for p, ok in zip(mine, (fitted >= ACCEPT) & witness) if ok)
    return frozenset(accepted)


def all_spans(text: str, accepted: frozenset[int]) -> list[tuple[str, int, int]]:
    """Base and accepted spans by start, then kind in the order of ``KINDS``."""
    base = base_spans(text)
    added = [c[:3] for c in candidates(text, base) if c[3] in accepted]
    return sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))


def span_column(text: Column, accepted: frozenset[int]) -> Column:
    """All spans of a text as an array of ``kind:start:end`` strings."""
    @F.pandas_udf("array<string>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [f"{k}:{a}:{b}" for k, a, b in all_spans(t, accepted)])

    return spans(text)


def masked(text: str, accepted: frozenset[int]) -> str:
    """The text with each span replaced by its kind in angle brackets.

    Spans that overlap are replaced together, under the kind that starts first.
    """
    pieces, at = [], 0
    for kind, start, end in all_spans(text, accepted):
        if start >= at:
            pieces += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def with_masked_text(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked and ``n_chars`` to match.

    Null texts stay null. Every row and column is kept.
    """
    accepted = learn_accepted(docs)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else masked(t, accepted))

    out = docs.withColumn("text", mask("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts and spans of personal data, one row per row of ``docs``.

    A null or empty text has no spans. ``base_sha256`` is the digest of the base
    spans alone; ``spans`` lists all, both joined by commas.
    """
    found = docs.select("doc_id", span_column(text_or_empty(), learn_accepted(docs)).alias("all"))

    def of(kind: str) -> Column:
        return F.filter("all", lambda s: s.startswith(f"{kind}:"))

    base = F.filter("all", lambda s: F.substring_index(s, ":", 1).isin(*BASE_KINDS))
    return found.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join("all", ",").alias("spans"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document."""
    return personal_data(read_corpus(spark, source_dir, "documents").select("doc_id", "text"))
