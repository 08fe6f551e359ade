"""Personal data in texts: fixed patterns, and further spans by weak supervision.

E-mail addresses, IP addresses, card and phone numbers follow fixed patterns.
Other words with digits are candidates for secrets and personal numbers. Labelers
look at a candidate's form, at word lists and at its surroundings, and vote for,
against or not at all. Expectation-maximisation estimates how reliable each labeler
is from all votes of the corpus, and a logistic classifier, trained on the
resulting probabilities, decides each candidate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .tables import stored

KINDS = ("email", "ip", "card", "phone", "number", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of e-mail and IP addresses, card and phone numbers, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m[0].split("."))):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0]) if m.end() - m.start() < 40 else ""
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


# Words before a value that is private, and before one that is not.
PRIVATE_WORDS = frozenset("account apikey iban id key login passphrase passport passwd password pin pwd secret ssn "
                          "tax token contraseña clave kennwort passwort schlüssel clé jeton".split())
PLAIN_WORDS = frozenset("article by-nc by-sa chapter copyright figure isbn license page release section table version "
                        "volume kapitel seite página página versión".split())

_WORD = re.compile(r"[^\s\"'<>=,;:|()\[\]{}]+")
_BEFORE = re.compile(r"[\w-]+")
_LABELERS = (
    # By form.
    lambda s, before, after: re.match(r"(AKIA|ASIA|AIza|gh[opsu]_|xox[abp]-|sk-|eyJ)", s) and 1,
    lambda s, before, after: re.fullmatch(r"[0-9a-fA-F]{16,}", s) and 1,
    lambda s, before, after: len(s) >= 12 and len(re.findall(r"[0-9]+", s)) >= 3 and s.isalnum() and 1,
    lambda s, before, after: -1 if re.fullmatch(r"[0-9]{1,4}|[0-9]+(\.[0-9]+)+|[0-9]+[a-z]{1,3}", s) else 0,
    lambda s, before, after: 1 if sum(c.isdigit() for c in s) >= 7 else -1,
    lambda s, before, after: -1 if len(s) < 6 else 0,
    # By word lists.
    lambda s, before, after: not PRIVATE_WORDS.isdisjoint(_BEFORE.findall(before.lower())[-2:]) and 1,
    lambda s, before, after: -1 if not PLAIN_WORDS.isdisjoint(_BEFORE.findall(before.lower())[-3:]) else 0,
    # By what stands around.
    lambda s, before, after: before.rstrip(" \"'")[-1:] in ("=", ":") and 1,
    lambda s, before, after: before[-1:] in ("\"", "'") and after[:1] in ("\"", "'") and 1,
    lambda s, before, after: -1 if re.match(r"\s?(%|€|\$|kg|km|cm|mm|am|pm|eur|usd)\b", after.lower()) else 0,
)


def form(value: str) -> int:
    """Code of a value's form: length, share of digits, changes between digits and others, kinds of characters."""
    digits = [c.isdigit() for c in value]
    changes = sum(a != b for a, b in zip(digits, digits[1:]))
    kinds = 4 * any(map(str.isupper, value)) + 2 * any(map(str.islower, value)) + (not value.isalnum())
    return ((min(7, len(value) // 4) * 4 + min(3, 4 * sum(digits) // len(value))) * 4 + min(3, changes // 2)) * 8 + kinds


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """(start, kind, end, votes, form) of words with digits outside the spans already taken."""
    if not _DIGIT.search(text):
        return
    spans, n = sorted((a, b) for a, _, b in taken), 0
    for m in _WORD.finditer(text):
        if not _DIGIT.search(m[0]):
            continue
        start, end = m.start(), m.start() + len(m[0].rstrip(".-!?*#&$%+"))
        while n < len(spans) and spans[n][1] <= start:
            n += 1
        if end == start or n < len(spans) and spans[n][0] < end:
            continue
        value, before, after = text[start:end], text[max(0, start - 40):start], text[end:end + 8]
        votes = 0
        for labeler in _LABELERS:
            votes = 3 * votes + int(labeler(value, before, after) or 0) + 1
        yield start, 5 if any(map(str.isalpha, value)) else 4, end, votes, form(value)


def unpack_votes(codes: np.ndarray) -> np.ndarray:
    """(n, labelers) votes: 0 against, 1 none, 2 for."""
    return codes[:, None] // 3 ** np.arange(len(_LABELERS))[::-1] % 3


def reliabilities(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that candidates with these votes are private, by expectation-maximisation.

    Each labeler has its own chance of each vote for private and for plain
    values. The first guess is the majority of votes.
    """
    balance = (votes == 2).sum(axis=1) - (votes == 0).sum(axis=1)
    private = 1 / (1 + np.exp(-1.5 * balance))
    for _ in range(rounds):
        odds = np.log((private @ n + 1) / ((1 - private) @ n + 1)) * np.ones(len(n))
        for labeler in votes.T:
            yes, no = (np.bincount(labeler, w * n, 3) + 0.5 for w in (private, 1 - private))
            odds += (np.log(yes / yes.sum()) - np.log(no / no.sum()))[labeler]
        private = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return private


def classify(votes: np.ndarray, forms: np.ndarray, n: np.ndarray, steps: int = 300) -> np.ndarray:
    """Which candidate patterns are private: a logistic classifier trained on the estimated probabilities.

    Patterns are counted over the whole corpus; ``n`` holds their counts.
    """
    if not len(n):
        return np.zeros(0, dtype=bool)
    target = reliabilities(votes, n)
    shape = np.stack([forms // 128, forms // 32 % 4, forms // 8 % 4, forms % 8], axis=1)
    x = np.concatenate([np.eye(3)[votes].reshape(len(n), -1),
                        *(np.eye(8)[shape[:, i]] for i in range(shape.shape[1]))], axis=1)
    weight, w = np.sqrt(n) / np.sqrt(n).sum(), np.zeros(x.shape[1])
    for _ in range(steps):
        w -= 1.0 * (x.T @ (weight * (1 / (1 + np.exp(-x @ w)) - target)) + 1e-4 * w)
    return x @ w >= 0


_SPAN = "struct<start int, kind int, end int"


def find_personal_data(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``fixed`` and ``further``, arrays of (start, kind, end) in code points.

    ``fixed`` holds e-mail and IP addresses, card and phone numbers by their
    patterns; ``further`` the numbers and secrets the classifier accepts. Kinds
    are places in ``KINDS``; ends are exclusive. Null and empty texts have no
    spans. Every row is kept, also with a repeated or null id. Other columns are
    ignored.
    """
    ship_package(docs.sparkSession)
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    guess = pa.struct([*span, ("votes", pa.int32()), ("form", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed, maybe = [], []
            for value in batch.column(1):
                whole = value.as_py() or ""
                fixed.append(fixed_spans(whole))
                maybe.append(list(candidates(whole, fixed[-1])))
            rows = [pa.array([[dict(zip((f.name for f in kind), s)) for s in spans] for spans in column],
                             type=pa.list_(kind)) for column, kind in ((fixed, span), (maybe, guess))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *rows], ["id", "fixed", "maybe"])

    found = stored(docs.select(F.col(ident).cast("long"), text).mapInArrow(
        run, f"id long, fixed array<{_SPAN}>>, maybe array<{_SPAN}, votes int, form int>>"), "personal-data")

    # Votes and forms are a few digits each, so there are few patterns however many candidates.
    patterns = (found.select(F.inline("maybe")).groupBy("votes", "form").agg(F.count("*").alias("n"))
                .orderBy("votes", "form").toPandas())
    private = classify(unpack_votes(patterns["votes"].to_numpy(dtype=np.int64)),
                       patterns["form"].to_numpy(dtype=np.int64), patterns["n"].to_numpy(dtype=float))
    accepted = [int(v) * 1024 + int(f) for v, f in patterns.loc[private, ["votes", "form"]].to_numpy()]
    further = F.filter("maybe", lambda m: (m["votes"].cast("long") * 1024 + m["form"]).isin(accepted))
    return found.select(F.col("id").alias(ident), "fixed", F.transform(
        further, lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))
        .alias("further"))


def span_text(spans):
    """Spans as text: kind:start:end by start, then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
