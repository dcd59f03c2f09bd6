"""Secrets in source code and configuration text.

Three patterns find secrets by their look. They miss literals whose look says nothing, such as a
password made of words, and literals that reach a sensitive name by way of others. For those, the
text is read as assignments: every sign that binds a value to a name (``=``, ``:``, ``:=``, ``=>``
or an XML element) gives the target name and the literals and names on its other side. Literals
are carried along through the names they were assigned to, so in ``a = "..."; password = a`` the
first literal belongs to ``password``. Each literal is scored by the most sensitive name it reaches
and by how much it looks like a value that someone chose to be hard to guess.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
LEAST_SCORE = 0.5

_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

# A sign that binds, not one of ==, !=, <=, >=, ::, :// or the like.
_SIGN = re.compile(r"(?<![=!<>:~^*/%&|])(?::=|=>|[=:])(?![=:/~])")
_TARGET = re.compile(r"""([A-Za-z_][\w.-]{0,99})["'`]?\]?[ \t]*$""")
_TYPE = re.compile(r"[ \t]*[A-Za-z_][\w.\[\], ]{0,60}=(?!=)")
_VALUE = re.compile(r"""[ \t]*(?:[rbuf]{0,2}(?P<quote>["'`])(?P<text>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)"""
                    r"""|\$?\{?(?P<name>[A-Za-z_][\w.]*+)\}?(?![^\s;,)\]}+])"""
                    r"""|(?P<bare>[^\s"'`;,(){}\[\]<>]++))""")
_JOINED = re.compile(r"[ \t]*(?:\+|\.\.?|&)?[ \t]*(?:\\?\n[ \t]*)?(?=[\"'`])|[ \t]*\+")
_ELEMENT = re.compile(r"<([A-Za-z_][\w:.-]{0,99})>([^<>\s]++)</\1>")
_NAME_WINDOW = 110

# How sensitive a part of a name makes it, and parts that say the value is only about a secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0, "token": 0.9,
             "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "privatekey": 1.0, "secretkey": 1.0,
             "accesskey": 0.9, "authkey": 0.9, "encryptionkey": 0.9, "signingkey": 0.9, "masterkey": 0.9}
ABOUT = {"public", "name", "id", "type", "field", "file", "path", "url", "uri", "hint", "length", "size", "count",
         "policy", "label", "prompt", "expiry", "expires", "ttl", "regex", "pattern", "header", "reset", "title"}
PLACEHOLDERS = re.compile(r"(?i)^(?:.*(?:example|placeholder|changeme|change_me|your[_-]|dummy|redacted|todo).*"
                          r"|none|null|true|false|undefined|(.)\1*|[$%<{].*[>}%]?)$")
_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def name_score(name: str) -> float:
    """How surely a variable, key or element of this name holds a secret, from 0 to 1."""
    parts = [p.lower() for p in _PART.findall(name)]
    best = max((SENSITIVE.get(p, 0) for p in [*parts, *map("".join, zip(parts, parts[1:]))]), default=0)
    return best / 4 if ABOUT.intersection(parts) else best


def literal_score(text: str, quoted: bool) -> float:
    """How much a literal looks like a secret, from 0 to 1: by its bits of entropy, up to 20."""
    if len(text) < 6 or PLACEHOLDERS.match(text) or (" " in text and (not quoted or len(text) > 60)):
        return 0.0
    bits = -sum(n * math.log2(n / len(text)) for n in Counter(text).values())
    # Outside quotes, a plain word is prose or the name of something.
    return min(1.0, bits / 20) * (0.4 if not quoted and text.isalpha() else 1.0)


def assignments(text: str):
    """Yield (target name, [(start, end, quoted) of literals], [names]) in the order of the text.

    Signs inside a value bind nothing, so every character is read as part of one value at most.
    """
    sign = _SIGN.search(text)
    while sign:
        at, start = sign.end(), sign.start()
        target = _TARGET.search(text, max(0, start - _NAME_WINDOW), start)
        if not target:
            sign = _SIGN.search(text, at)
            continue
        if sign.group() == ":":
            typed = _TYPE.match(text, at)
            at = typed.end() if typed else at
        literals, names, value = [], [], _VALUE.match(text, at)
        while value:
            if value["name"]:
                names.append(value["name"])
                literals.append((*value.span("name"), False))
            else:
                literals.append((*value.span("text" if value["quote"] else "bare"), bool(value["quote"])))
            at = value.end()
            more = _JOINED.match(text, at)
            value = _VALUE.match(text, more.end()) if more else None
        if literals:
            yield target[1], literals, names
        sign = _SIGN.search(text, at)
    for element in _ELEMENT.finditer(text):
        yield element[1], [(*element.span(2), True)], []


def sensitive_literals(text: str) -> list[tuple[int, int, float]]:
    """(start, end, score) of the literals that a sensitive name is given, directly or through other names."""
    latest: dict[str, int] = {}
    steps, reached = [], []
    for target, literals, names in assignments(text):
        sources = [latest[n] for n in names if n in latest]
        own = [span for span in literals if text[span[0]:span[1]] not in latest]
        latest[target] = len(steps)
        steps.append((own, sources))
        reached.append(name_score(target))
    found = []
    for step in range(len(steps) - 1, -1, -1):
        own, sources = steps[step]
        for source in sources:
            reached[source] = max(reached[source], reached[step])
        if reached[step] >= LEAST_SCORE and own:
            whole = "".join(text[start:end] for start, end, _ in own)
            score = reached[step] * literal_score(whole, all(quoted for *_, quoted in own))
            found += [(start, end, score) for start, end, _ in own if score >= LEAST_SCORE and start < end]
    return found


def secrets_in(text: str) -> list[tuple[str, int, int, float]]:
    """All findings of one text as (kind, start, end, score), by start and then by kind."""
    found = [("assign", *m.span(), 1.0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span(), 1.0) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), 1.0) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text or "</" in text:
        covered = sorted(f[1:3] for f in found)
        starts, reach = [c[0] for c in covered], [0, *accumulate((c[1] for c in covered), max)]
        found += [("literal", *literal) for literal in set(sensitive_literals(text))
                  if reach[bisect_right(starts, literal[0])] < literal[1]]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and its findings, an array of (kind, start, end, score).

    Kinds: ``assign`` (a sensitive key and a value of 8 or more characters), ``access`` (an access key
    id), ``hex`` (32 or more hexadecimal digits) and ``literal`` (a literal that an assignment gives to
    a sensitive name, unless one of the others covers it). Positions count code points, the end is
    exclusive. A null text is empty and has no finding. Repeated rows are scanned as often as they
    occur; extra columns are ignored; an empty table gives an empty result.
    """
    finding = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def scan(batches):
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end", "score"), f)) for f in secrets_in(text or "")]
                    for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(finding))],
                                             ["doc_id", "findings"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, findings array<struct<kind:string, start:long, end:long, score:double>>")


def span_list(findings: Column) -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, all spans as text, and a digest of the spans that the patterns find."""
    of_kind = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    by_look = F.filter("findings", lambda f: f["kind"] != "literal")
    return find_secrets(docs).select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_list(by_look).cast("binary"), 256).alias("base_sha256"), span_list(F.col("findings")).alias("spans"))
