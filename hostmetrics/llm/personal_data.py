"""Personal data in whole texts: fixed forms, and identifiers found by the words in front of them.

Four kinds have a fixed form: e-mail addresses, IP addresses, card numbers and phone numbers.  Other identifiers
have no form of their own, but stand behind telling words ("member no: ", 'token = "').  Those are learnt:

1. every identifier-like value (and every value of a fixed form) is linked with the words in front of it, its
   patterns; values of a fixed form and long hexadecimal keys are the seeds, of certainty 1;
2. a pattern is as certain as its values, averaged over all places where the pattern occurs in the corpus,
   whatever follows there; a value is as certain as its best pattern; this is repeated, and patterns join as soon as
   enough of their values are certain;
3. patterns that end up certain enough mark all identifier-like values behind them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from itertools import count
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.batches import text_slices
from hostmetrics.llm.tables import saved

#: All kinds, in the order that spans of equal start are listed.
KINDS = ("email", "ip", "card", "phone", "key", "identifier")
BASE_KINDS = KINDS[:4]

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are matched without giving any back, and not from within a run: the matches are the same, in linear time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
KEY = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])")
VALUE = re.compile(r"[0-9A-Za-z][0-9A-Za-z_./+-]*[0-9A-Za-z]")
#: One or two words with what separates them, right before a value.
BEFORE = re.compile(r"(?:(\w{2,20}\W{1,4}))?(\w{2,20}\W{1,4})\Z")
#: A pattern that may begin within a word: of longer words only the last 20 signs are in it.
CUT_WORD = re.compile(r"\w{20}")

#: Certain values that a pattern needs to take part.
LEAST_SEEDS = 3
LEAST_CERTAINTY = 0.6
#: Rounds at least; more follow while patterns join.
ROUNDS = 3
#: Patterns that a task holds at once, about; more are counted and applied in several passes.
BATCH_PATTERNS = 50_000
#: Spans found in earlier passes.
EARLIER = "__earlier_spans"


class Span(NamedTuple):
    start: int
    kind: str
    end: int


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
SPANS = "array<struct<kind: string, start: int, end: int>>"


class PatternTable(Set):
    """A set of patterns that stays in a table with the column ``pattern``."""

    def __init__(self, table: DataFrame) -> None:
        self.table = saved(table.select("pattern"))
        self.size = self.table.count()

    def __contains__(self, pattern: object) -> bool:
        return not self.table.where(F.col("pattern") == F.lit(pattern)).isEmpty()

    def __iter__(self) -> Iterator[str]:
        return (pattern for batch in self.batches() for pattern in batch)

    def __len__(self) -> int:
        return self.size

    def batches(self) -> Iterator[frozenset[str]]:
        """All patterns, dealt by hash into sets of about ``BATCH_PATTERNS``."""
        parts = -(-self.size // BATCH_PATTERNS)
        for part in range(parts):
            rows = self.table.where(F.pmod(F.xxhash64("pattern"), F.lit(parts)) == part).collect()
            if rows:
                yield frozenset(r["pattern"] for r in rows)


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def email_spans(text: str) -> Iterator[Span]:
    """Addresses from left to right; every sign @ is tried with all that can stand before it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield Span(start, "email", free)
        at = text.find("@", at + 1)


def base_spans(text: str) -> list[Span]:
    """Values of the four fixed forms, ordered by start and kind."""
    found = list(email_spans(text))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(Span(m.start(), "ip", m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span(m.start(), "card", m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(Span(m.start(), "phone", m.end()))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def free_values(text: str, taken: list[Span]) -> Iterator[Span]:
    """Long keys and identifier-like values (six signs, four digits at least) that overlap no span in ``taken``."""
    taken = sorted(taken)
    at = done = 0
    for digit in re.finditer(r"[0-9]+", text):
        if digit.start() < done:
            continue
        start = digit.start()
        while start > done and (text[start - 1] in LOCAL_CHARS and text[start - 1] != "%"):
            start -= 1
        value = VALUE.search(text, start)
        if not value or value.start() > digit.start():
            continue
        done = value.end()
        while at < len(taken) and taken[at].end <= value.start():
            at += 1
        if at < len(taken) and taken[at].start < done:
            continue
        if done - value.start() >= 6 and sum(map(str.isdigit, value[0])) >= 4:
            yield Span(value.start(), "key" if KEY.fullmatch(value[0]) else "identifier", done)


def patterns_before(text: str, start: int) -> list[str]:
    """The last word before a position and the last two, lower-cased, each with the signs after it."""
    if not (m := BEFORE.search(text[max(0, start - 48) : start].lower())):
        return []
    return [m[2], *([m[1] + m[2]] if m[1] else [])]


def find_spans(text: str | None, patterns: frozenset[str]) -> list[Span]:
    """All spans of a text, ordered by start and kind."""
    if not text or not re.search("[0-9@]", text):
        return []
    base = base_spans(text)
    more = [
        value
        for value in free_values(text, base)
        if value.kind == "key" or patterns and not patterns.isdisjoint(patterns_before(text, value.start))
    ]
    return sorted(base + more, key=lambda s: (s.start, KINDS.index(s.kind)))


def pattern_links(docs: DataFrame) -> DataFrame:
    """``pattern``, ``value`` (a hash), ``seed`` and ``n``, the places where the value stands behind the pattern."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            found: Counter[tuple[str, int, bool]] = Counter()
            for text in batch.column("text").to_pylist():
                if not text or not re.search("[0-9@]", text):
                    continue
                base = base_spans(text)
                for start, kind, end in [*base, *free_values(text, base)]:
                    value = xxhash.xxh3_64_intdigest(text[start:end]) >> 1
                    found.update((pattern, value, kind != "identifier") for pattern in patterns_before(text, start))
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.bool_()))] if found else [pa.array([], t) for t in (pa.string(), pa.int64(), pa.bool_())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(list(found.values()), pa.int64())], ["pattern", "value", "seed", "n"])

    links = docs.select("text").mapInArrow(extract, "pattern string, value long, seed boolean, n long")
    return links.groupBy("pattern", "value").agg(F.max("seed").alias("seed"), F.sum("n").alias("n"))


def count_occurrences(docs: DataFrame, patterns: frozenset[str]) -> DataFrame:
    """``pattern`` and ``places``: how often each pattern occurs in all texts as whole words, whatever follows it."""
    shared = docs.sparkSession.sparkContext.broadcast(sorted(patterns))

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        searcher = ahocorasick.Automaton()
        for number, pattern in enumerate(shared.value):
            searcher.add_word(pattern, (number, len(pattern), bool(CUT_WORD.match(pattern))))
        searcher.make_automaton()
        found: Counter[int] = Counter()
        for batch in (part for whole in batches for part in text_slices(whole)):
            for text in batch.column("text").to_pylist():
                if text:
                    lower = text.lower()
                    for end, (number, length, cut) in searcher.iter(lower):
                        before = lower[end - length] if end >= length else " "
                        if cut or not (before.isalnum() or before == "_"):
                            found[number] += 1
        names = pa.array([shared.value[number] for number in found], pa.string())
        yield pa.RecordBatch.from_arrays([names, pa.array(list(found.values()), pa.int64())], ["pattern", "places"])

    return docs.select("text").mapInArrow(count_batches, "pattern string, places long").groupBy("pattern").agg(F.sum("places").alias("places"))


def small(table: DataFrame) -> DataFrame:
    """The table, to be sent to every executor in joins if it is no larger than a batch of patterns."""
    return F.broadcast(table) if table.count() <= BATCH_PATTERNS else table


def learn_patterns(docs: DataFrame) -> Set[str]:
    """Patterns that announce an identifier, learnt from all documents; empty if none is certain enough.

    A pattern takes part from the round on in which enough of its values are certain; rounds go on while any joins.
    """
    links = saved(pattern_links(docs))
    able = saved(links.groupBy("pattern").count().where(F.col("count") >= LEAST_SEEDS).select("pattern"))
    links = saved(links.join(small(able), "pattern", "left_semi"))
    values = links.withColumn("certainty", F.col("seed").cast("double"))
    places = docs.sparkSession.createDataFrame([], "pattern string, places long")
    for number in count():
        certain = values.where(F.col("certainty") >= LEAST_CERTAINTY).groupBy("pattern").agg(F.count("*").alias("certain"))
        joining = PatternTable(certain.where(F.col("certain") >= LEAST_SEEDS).join(places, "pattern", "left_anti"))
        for names in joining.batches():
            places = saved(places.union(count_occurrences(docs, names)))
        if number == 0 and not joining:
            return joining
        certainty = F.sum(F.col("n") * F.col("certainty")) / F.greatest(F.first("places"), F.sum("n"))
        patterns = saved(values.join(small(places), "pattern").groupBy("pattern").agg(certainty.alias("of_pattern")))
        if number >= ROUNDS and not joining:
            return PatternTable(patterns.where(F.col("of_pattern") >= LEAST_CERTAINTY))
        best = links.join(small(patterns), "pattern").groupBy("value").agg(F.max("of_pattern").alias("best"))
        known = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
        values = saved(links.join(best, "value", "left").select(*links.columns, known.alias("certainty")))


def spans_of(part: pa.RecordBatch, patterns: frozenset[str]) -> list[list[Span]]:
    """The spans of every text, with those of earlier passes."""
    found = [find_spans(text, patterns) for text in part.column("text").to_pylist()]
    if EARLIER not in part.schema.names:
        return found
    earlier = ([Span(**s) for s in spans] for spans in part.column(EARLIER).to_pylist())
    return [sorted({*a, *b}, key=lambda s: (s.start, KINDS.index(s.kind))) for a, b in zip(found, earlier)]


def before_last_pass(docs: DataFrame, patterns: Set[str]) -> tuple[DataFrame, Broadcast[frozenset[str]]]:
    """The patterns of the last pass, and the documents with the spans of all passes before it, if there are any."""
    share = docs.sparkSession.sparkContext.broadcast
    batches = patterns.batches() if isinstance(patterns, PatternTable) else iter([frozenset(patterns)])
    shared = share(next(batches, frozenset()))
    for following in batches:

        def apply(batches: Iterator[pa.RecordBatch], shared: Broadcast[frozenset[str]] = shared) -> Iterator[pa.RecordBatch]:
            for part in (part for whole in batches for part in text_slices(whole)):
                spans = pa.array([[s._asdict() for s in row] for row in spans_of(part, shared.value)], pa.list_(SPAN))
                columns = {name: part.column(name) for name in part.schema.names} | {EARLIER: spans}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        schema = docs.withColumn(EARLIER, F.lit(None).cast(SPANS)).schema
        docs, shared = saved(docs.mapInArrow(apply, schema)), share(following)
    return docs, shared


def find_personal_data(docs: DataFrame, patterns: Set[str]) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` in code points, end exclusive), one row per input row.

    A null or empty text has no spans.  Other columns are not read.
    """
    docs, shared = before_last_pass(docs.select(F.col("doc_id").cast("long"), "text"), patterns)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = [[s._asdict() for s in spans] for spans in spans_of(part, shared.value)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.list_(SPAN))], ["doc_id", "spans"])

    return docs.mapInArrow(apply, f"doc_id long, spans {SPANS}")


def mask(text: str | None, spans: list[Span]) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans are replaced together."""
    if not spans:
        return text
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, patterns: Set[str]) -> DataFrame:
    """All documents with their columns, the spans in ``text`` masked and ``n_chars``, if there, counted anew."""
    columns, schema = docs.columns, docs.schema
    docs, shared = before_last_pass(docs, patterns)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for part in text_slices(batch):
                texts = list(map(mask, part.column(at).to_pylist(), spans_of(part, shared.value)))
                yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type)).select(columns)

    masked = docs.mapInArrow(apply, schema)
    if "n_chars" not in columns:
        return masked
    counted = F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(schema["n_chars"].dataType)
    return masked.withColumn("n_chars", counted)
