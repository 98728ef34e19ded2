"""Personal data in texts, and the terms that give away whom it belongs to.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Each distinct one is a protected entity.  A term, however harmless it looks,
discloses an entity if knowing the term tells most of what there is to know:
its pointwise mutual information with the entity, over the entity's own
information content, is 1 if the term occurs near that entity only and 0 if it
is independent of it.  Both are estimated from all documents.

Copied text is no evidence, so a term must occur near the entity in several
wordings: the effective number of different neighbours (the inverse of the
chance that two occurrences share theirs) must reach ``support``.  Numbers that
disclose an entity are generalised to their leading digits if those don't, and
all other disclosing terms are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martlane.llm.samples import slices
from martlane.session import run_dir

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match from within a run of digits would also start at the run's first digit, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN = r"[\x00-/:-@\[-`{-\x7f]+"
_TERM = re.compile(r"[^\x00-/:-@\[-`{-\x7f]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = str.maketrans(_UPPER, _LOWER)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @ in turn, the part before it as long as possible."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def _passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Personal data found by pattern, by kind and then start, in characters."""
    spans = [("email", *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_byte(part) for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def _without(text: str, spans: list[Span]) -> str:
    """The text with line ends in place of all characters of the spans."""
    kept, at = [], 0
    for _, start, end in sorted(spans, key=lambda span: span[1]):
        if end > at:
            start = max(start, at)
            kept += text[at:start], "\n" * (end - start)
            at = end
    return "".join(kept) + text[at:]


def general_form(term: str) -> str | None:
    """The leading half of a number, with # for the other digits; other terms have none."""
    if len(term) < 2 or not (term.isascii() and term.isdigit()):
        return None
    return term[:(len(term) + 1) // 2].ljust(len(term), "#")


def nearby_terms(text: str, reach: int) -> Iterator[tuple[str, str, int]]:
    """For each entity in the text an empty term, and each term within ``reach`` words of it with a hash of its neighbours."""
    spans = pattern_spans(text)
    plain, seen, room = _without(text, spans).translate(_TO_LOWER), set(), 32 * (reach + 2)
    for kind, start, end in spans:
        value = text[start:end].translate(_TO_LOWER)
        entity = f"{kind}:{value if kind in ('email', 'ip') else ''.join(_DIGIT.findall(value))}"
        before = [""] + _TERM.findall(plain, max(0, start - room), start)[-reach - 1:] + [""]
        after = [""] + _TERM.findall(plain, end, end + room)[:reach + 1] + [""]
        found = [("", "", "")]
        found += list(zip(before, before[1:], before[2:]))[-reach:] + list(zip(after, after[1:], after[2:]))[:reach]
        for left, term, right in found:
            for form in {term, general_form(term)} - {None}:
                if (entity, form) not in seen:
                    seen.add((entity, form))
                    yield entity, form, xxh64_intdigest(f"{left} {right}") >> 1


def _terms(text: Column) -> Column:
    """The distinct terms of a text, with the general forms of its numbers."""
    words = F.array_distinct(F.filter(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN), lambda w: w != ""))
    half = lambda w: F.rpad(F.substring(w, F.lit(1), F.ceil(F.length(w) / 2).cast("int")), F.length(w), F.lit("#"))
    return F.concat(words, F.array_distinct(F.transform(F.filter(words, lambda w: w.rlike("^[0-9]{2,}$")), half)))


def disclosing_terms(docs: DataFrame, threshold: float = 0.9, support: float = 3.0, reach: int = 6, text_col: str = "text") -> DataFrame:
    """``(term, disclosure, shown)``: terms that disclose a protected entity, and what to show instead.

    ``disclosure`` is the highest share of any entity's information that the term
    gives away, at least ``threshold``.  ``shown`` is a number's general form,
    unless that discloses an entity too, and else empty.  Null texts are empty;
    each repeated row counts as a document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [row for text in batch.column(0).to_pylist() if text for row in nearby_terms(text, reach)]
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["entity", "term", "around"])

    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "disclosure")
    texts = docs.select(F.col(text_col).alias("text"))
    near = texts.mapInArrow(run, "entity string, term string, around long").groupBy("entity", "term", "around").count()
    near.groupBy("entity", "term").agg(
        F.sum("count").alias("together"), (F.sum("count") ** 2 / F.sum(F.col("count") ** 2)).alias("wordings"),
    ).where((F.col("wordings") >= support) | (F.col("term") == "")).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")

    # Few of them are terms.  On their own they have a known size, so that texts are not dealt out by word to meet them.
    near.where("term != ''").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    found = texts.select(F.explode(_terms(F.col("text"))).alias("term")).join(pairs.select("term"), "term", "left_semi")
    everywhere = found.groupBy("term").agg(F.count("*").alias("documents"))
    entities = near.where("term = ''").select("entity", F.col("together").alias("mentions"))
    content = F.log(F.lit(texts.count()) / F.col("mentions"))
    told = F.when(content > 0, 1 - F.log(F.col("documents") / F.col("together")) / content)
    pairs.join(everywhere, "term").join(entities, "entity").groupBy("term").agg(F.max(told).alias("disclosure")).where(
        F.col("disclosure") >= threshold).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    half = F.when(F.col("term").rlike("^[0-9]{2,}$"), F.element_at(_terms(F.col("term")), -1))
    still = terms.select(F.col("term").alias("general"), F.lit(True).alias("discloses"))
    return terms.withColumn("general", half).join(still, "general", "left").where("not contains(term, '#')").select(
        "term", "disclosure", F.when(F.col("discloses").isNull(), F.col("general")).otherwise("").alias("shown")
    ).withColumn("shown", F.coalesce("shown", F.lit("")))


def _shown(text: str, spans: list[tuple]) -> str:
    """The text with every span replaced; overlapping ones by what stands for the first."""
    kept, at = [], 0
    for kind, start, end, shown in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= at:
            kept += text[at:start], shown
        at = max(at, end)
    return "".join(kept) + text[at:]


def sanitise(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans, text)``: every document's private spans, and its text without them.

    ``spans`` lists kind, start, end (in characters, the end exclusive) and the
    replacement: personal data found by pattern, by kind and start, then the
    ``terms`` (of ``disclosing_terms``) outside them.  A null text counts as
    empty, repeated rows stay, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, texts = [], []
            for text, hidden in zip(batch.column("text").to_pylist(), batch.column("hidden").to_pylist()):
                text = text or ""
                private = pattern_spans(text)
                spans = [(*span, f"[{span[0].upper()}]") for span in private]
                if hidden:
                    shown = {h["term"]: h["shown"] for h in hidden}
                    spans += [("term", *m.span(), shown[m[0]])
                              for m in _TERM.finditer(_without(text, private).translate(_TO_LOWER)) if m[0] in shown]
                found.append([dict(zip(("kind", "start", "end", "shown"), span)) for span in spans])
                texts.append(_shown(text, spans) if spans else text)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("shown", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind), pa.array(texts, pa.string())],
                                             ["doc_id", "spans", "text"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Rows that share an id are told apart by their text.
    marked = rows.select(F.xxhash64("doc_id", "text").alias("row"), F.explode(_terms(F.col("text"))).alias("term"))
    folder = run_dir(docs.sparkSession, "hidden-terms")
    marked.join(terms.select("term", "shown"), "term").groupBy("row").agg(
        F.collect_set(F.struct("term", "shown")).alias("hidden")).write.parquet(folder)
    hidden = docs.sparkSession.read.parquet(folder)  # of known size, so that texts stay where they are if it is small
    return rows.withColumn("row", F.xxhash64("doc_id", "text")).join(hidden, "row", "left").select(
        "doc_id", "text", "hidden").mapInArrow(
        run, "doc_id long, spans array<struct<kind string, start long, end long, shown string>>, text string")
