"""Personal data: fixed patterns, and identifiers learned from the words around them.

Emails, IP addresses, payment cards and phone numbers are found by pattern.
They are seeds: the words around them, such as ``contact:`` or ``write to``,
become patterns of their own, scored by how many of the identifiers beside
them are known.  Trusted contexts make the other identifiers beside them known
in turn, which raises further contexts, until nothing new is found.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from staylytics.llm.storage import materialise, unused_name

KINDS = ("email", "ip", "card", "phone", "identifier")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Groups that start with a digit may follow an identifier's first part, as in "(743) 555-3824".
_NUMBERED = re.compile(r"[0-9][\w.@%+-]*+(?:[ ()]{1,2}[0-9][\w.@%+-]*+)*+")
_PART = re.compile(r"[\w.@%+-]")
_BEFORE = re.compile(r"(?<![^\W\d_])(?:([^\W\d_]{1,30})[\s.]{1,2})?([^\W\d_]{1,30})(\W{1,6})\Z")
_AFTER = re.compile(r"[\"'),]?\s([^\W\d_]{1,30})\s([^\W\d_]{1,30})(?![^\W\d_])")
_MARK = re.compile(r"[:=#\"']")
# Two words, what stands between them and the identifier.
_REACH = 70
_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            free = match.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything the fixed patterns find, by start and then by kind."""
    found = [(0, a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") for p in m.group().split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                found.append((1, *m.span()))
        for m in _CARD.finditer(text):
            digits = _digits(m.group())
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return sorted(found, key=lambda s: (s[1], s[0]))


def _candidates(text: str, base: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Spans of possible identifiers, with four digits at least, that no base span touches."""
    starts = [a for _, a, _ in base]
    ends = list(accumulate((b for _, _, b in base), max))
    free = 0
    for m in _NUMBERED.finditer(text):
        start = m.start()
        while start > free and _PART.match(text[start - 1]):
            start -= 1
        if start > free and text[start - 1] == "(" and ")" in m.group():
            start -= 1
        free = m.end()
        end = start + len(text[start:free].rstrip("."))
        before = bisect_left(starts, end)
        if end - start >= 6 and len(_digits(text[start:end])) >= 4 and not (before and ends[before - 1] > start):
            yield start, end


def _contexts(text: str, start: int, end: int) -> list[str]:
    """Names of the contexts of a span: the words before it and the words after it.

    One word is enough if a mark or a quote ties it to the span; otherwise it takes two.
    """
    found = []
    m = _BEFORE.search(text[max(0, start - _REACH):start])
    if m:
        first, last, gap = m.groups()
        mark = ":" if _MARK.search(gap) else ""
        if mark:
            found.append(f"{last.lower()}:")
        if first:
            found.append(f"{first.lower()} {last.lower()}{mark}")
    m = _AFTER.match(text, end)
    if m:
        found.append(f"~ {m.group(1).lower()} {m.group(2).lower()}")
    return found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Base spans, and every identifier in each of its contexts with whether it is a base span.

    Identifiers are compared by digest, so their length doesn't matter.
    """
    for batch in batches:
        spans, uses = [], []
        for cell in batch.column("text"):
            text = cell.as_py() or ""
            base = base_spans(text)
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in base])
            own = []
            for known, places in ((True, [s[1:] for s in base]), (False, _candidates(text, base))):
                for start, end in places:
                    contexts = _contexts(text, start, end)
                    if contexts:
                        value = blake2b(text[start:end].encode("utf-8", "replace"), digest_size=16).digest()
                        own += [{"label": c, "value": value, "start": start, "end": end, "known": known} for c in contexts]
            uses.append(own)
        use = pa.struct([("label", pa.string()), ("value", pa.binary()), ("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_())])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(_SPAN)), pa.array(uses, pa.list_(use))],
                                         ["doc_id", "base", "uses"])


def _learned(found: DataFrame, trust: float, support: int) -> DataFrame:
    """Spans of identifiers in trusted contexts: (doc_id, learned).

    Contexts and identifiers vouch for each other in turns, until a turn finds
    no new identifier.
    """
    uses = materialise(found.where("size(uses) > 0").selectExpr("doc_id", "inline(uses)"), "labelled")
    graph = uses.groupBy("label", "value").agg(F.max("known").alias("known"))
    known, before = graph.where("known").count(), -1
    while known > before:
        # A context is trusted by the share of different values in it that are known.
        labels = (graph.groupBy("label").agg(F.count("*").alias("n"), F.sum(F.col("known").cast("int")).alias("n_known"))
                  .where((F.col("n_known") >= support) & (F.col("n_known") >= trust * F.col("n"))).select("label"))
        values = graph.join(labels, "label").select("value").distinct().withColumn("reached", F.lit(True))
        graph = materialise(graph.join(values, "value", "left").selectExpr("label", "value", "known OR reached IS NOT NULL AS known"), "labels")
        known, before = graph.where("known").count(), known
    return (uses.where("NOT known").join(graph.where("known").select("label", "value"), ["label", "value"])
            .groupBy("doc_id").agg(F.collect_set(F.struct(F.lit(4).alias("kind"), "start", "end")).alias("learned")))


def find_personal_data(docs: DataFrame, trust: float = 0.6, support: int = 5) -> DataFrame:
    """Find personal data in every text of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``base`` (spans of the fixed patterns) and ``learned``
    (spans found through their contexts), both arrays of kind, start and end in
    characters, end exclusive; kind is a place in ``KINDS``.  Null and empty
    texts have no spans.  A context needs ``support`` different known values,
    and ``trust`` as the least share of them among all values in it.
    """
    kind = dict(docs.dtypes)["doc_id"]
    span = "array<struct<kind:int,start:int,end:int>>"
    found = materialise(docs.select("doc_id", "text").mapInArrow(
        _search, f"doc_id {kind}, base {span}, uses array<struct<label:string,value:binary,start:int,end:int,known:boolean>>"), "spans")
    learned = materialise(_learned(found, trust, support), "learned")
    return found.join(learned, "doc_id", "left").select("doc_id", "base", F.coalesce("learned", F.expr(f"cast(array() AS {span})")).alias("learned"))


def mask(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """Replace each span by its kind in brackets; overlapping spans become one."""
    if text is None or not spans:
        return text
    pieces, end = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2], s[0])):
        if a >= end:
            pieces += [text[end:a], f"[{KINDS[kind].upper()}]"]
        end = max(end, b)
    return "".join(pieces) + text[end:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced, as by ``mask``.

    Spans belong to a text, not to a ``doc_id``, so repeated or missing ids do no harm.
    """
    text_key, found_spans = unused_name(docs, "text_key"), unused_name(docs, "found_spans")
    keyed = docs.withColumn(text_key, F.sha2("text", 256))
    spans = materialise(find_personal_data(keyed.select(F.col(text_key).alias("doc_id"), "text")).where("size(base) + size(learned) > 0")
                        .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias(text_key), F.concat("base", "learned").alias(found_spans)), "masks")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index("text")
            texts = [mask(t.as_py(), [(s["kind"], s["start"], s["end"]) for s in found.as_py() or []])
                     for t, found in zip(batch.column("text"), batch.column(found_spans))]
            columns = list(batch.columns)[:-1]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    joined = keyed.join(spans, text_key, "left").select(*docs.columns, found_spans)
    return joined.mapInArrow(replace, docs.schema)
