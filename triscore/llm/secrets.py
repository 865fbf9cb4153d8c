"""Secrets in texts: known patterns, and credentials whose parts lie apart.

Assignments, access keys and long hexadecimal strings are reported on their own.
A random-looking token is only a weak sign, and so is an account name or an
address: these are reported when a token and a name or address lie within one
scope, a stretch of ``scope`` characters.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCOPE_CHARACTERS = 300

# Kinds in the order in which spans of one start are listed.
KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
ACCESS, TOKEN = 1, 4
PATTERNS = {
    "assign": re.compile(
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
    "identifier": re.compile(r"(?ai)\b(?:user(?:name)?|login|account|client_?id)[\"']?\x20*[:=]\x20*[\"']?[\w.@+-]{3,}"),
    "secret": re.compile(r"(?a)(?<![\w+/=-])(?=[\w+/=-]*[a-z])(?=[\w+/=-]*[A-Z])(?=[\w+/=-]*[0-9])[\w+/=-]{20,}"),
    "endpoint": re.compile(r"(?a)\b[a-z][a-z0-9+]{1,15}://[\w.-]+(?::[0-9]+)?"),
}
# A quick test for texts that may hold any of the above.
MAY_HOLD = (
    r"(?i)(?:passw|secret|token|api_?key|user|login|account|client_?id)[a-z]*[\"']?\x20*[:=]"
    r"|AKIA|[0-9a-f]{16}|://|[a-z0-9+/=_-]{20}"
)
SPAN = "struct<start:int,kind:int,end:int>"


def find_secrets(docs: DataFrame, scope: int = SCOPE_CHARACTERS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``base`` and ``spans``.

    Both are arrays of ``start``, ``kind`` (an index into ``KINDS``) and ``end``,
    in code points with the end exclusive, ordered by start and kind. ``base``
    holds the first three kinds; ``spans`` also the linked parts. Null and empty
    texts have no spans. A repeated ``doc_id`` gives a row each time.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, base array<{SPAN}>, spans array<{SPAN}>"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _scan(batches, scope), schema)


def spans_text(spans) -> F.Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]", scope: int = SCOPE_CHARACTERS) -> DataFrame:
    """``docs`` with every span of ``find_secrets`` replaced by ``mark`` in ``text``.

    Every row stays, with all its columns; ``n_chars``, if there is one, is brought
    up to date. Of overlapping spans the stretch they cover is replaced once. Each
    row is read on its own, so a ``doc_id`` may be null or repeated.
    """
    clean = docs.mapInArrow(lambda batches: _redact(batches, mark, scope), docs.schema)
    if "n_chars" in docs.columns:
        length = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        clean = clean.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return clean


def _hopeful(batch: pa.RecordBatch) -> list[int]:
    """The rows whose text may hold a secret."""
    return pc.indices_nonzero(pc.match_substring_regex(batch["text"].fill_null(""), MAY_HOLD)).to_pylist()


def _scan(batches, scope: int):
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        base, spans = [[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)]
        for row in _hopeful(batch):
            base[row], spans[row] = text_secrets(batch["text"][row].as_py(), scope)
        yield pa.record_batch({"doc_id": batch["doc_id"], "base": pa.array(base, span), "spans": pa.array(spans, span)})


def _redact(batches, mark: str, scope: int):
    for batch in batches:
        texts = batch["text"].to_pylist()
        for row in _hopeful(batch):
            pieces, done = [], 0
            for span in text_secrets(texts[row], scope)[1]:
                if span["start"] >= done:
                    pieces += [texts[row][done : span["start"]], mark]
                done = max(done, span["end"])
            texts[row] = "".join([*pieces, texts[row][done:]])
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, "text", pa.array(texts, batch["text"].type))


def _place(span: dict) -> tuple[int, int]:
    return span["start"], span["kind"]


def text_secrets(text: str, scope: int) -> tuple[list[dict], list[dict]]:
    """The spans that count on their own, and these together with the linked parts."""
    base = []
    for kind, name in enumerate(KINDS[:3]):
        for match in PATTERNS[name].finditer(text):
            if not (name == "assign" and len(match[1]) < 12 or name == "access" and len(match[0]) < 18):
                base.append({"start": match.start(), "kind": kind, "end": match.end()})
    base.sort(key=_place)
    starts, reached = [span["start"] for span in base], list(accumulate((span["end"] for span in base), max))
    weak = []
    for kind, name in enumerate(KINDS[3:], 3):
        for match in PATTERNS[name].finditer(text):
            before = bisect_left(starts, match.end())
            if not before or reached[before - 1] <= match.start():
                weak.append({"start": match.start(), "kind": kind, "end": match.end()})
    parts = sorted([*weak, *(span for span in base if span["kind"] == ACCESS)], key=_place)
    return base, sorted([*base, *_linked(parts, scope)], key=_place)


def _linked(parts: list[dict], scope: int) -> list[dict]:
    """The weak parts with a part of the other sort in reach. The nearest one on either side stands for all,
    so no pairs are made."""
    near = [False] * len(parts)
    last_end: dict[bool, int] = {}
    for place, part in enumerate(parts):
        secret = part["kind"] == TOKEN
        near[place] = part["start"] - last_end.get(not secret, -scope - 1) <= scope
        last_end[secret] = max(last_end.get(secret, 0), part["end"])
    next_start: dict[bool, int] = {}
    for place in reversed(range(len(parts))):
        part = parts[place]
        secret = part["kind"] == TOKEN
        near[place] |= (not secret) in next_start and next_start[not secret] - part["end"] <= scope
        next_start[secret] = part["start"]
    return [part for part, linked in zip(parts, near) if linked and part["kind"] != ACCESS]
