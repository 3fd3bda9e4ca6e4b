"""Finding personal data in texts, also where it is disguised.

Every text is searched twice. As written, it yields the plain identifiers. Then
transducers rewrite what people do to hide identifiers from machines: letters
of other scripts that look like Latin ones, invisible characters, "(at)" and
"[dot]", digits spelled as words. Each rewriting keeps the places of its edits,
so that what is found in the rewritten text is reported as a span of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.llm.secrets import joined_spans, masked
from joblens.llm.tables import table, text_of

KINDS = ("email", "ip", "card", "phone")
ROWS = 500

# Runs are matched whole and only from their start: parts of a run that failed fail too.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int]


def emails(text: str) -> Iterator[Span]:
    last = 0
    for match in DOMAIN.finditer(text):
        start = at = match.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            last = match.end()
            yield start, last


def addresses(text: str) -> Iterator[Span]:
    for match in ADDRESS.finditer(text):
        parts = [p.lstrip("0") for p in match.group().split(".")]
        if all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts):
            yield match.span()


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def cards(text: str) -> Iterator[Span]:
    for match in CARD.finditer(text):
        digits = NO_DIGIT.sub("", match.group())
        if 16 <= len(digits) <= 19 and _luhn(digits):
            yield match.span()


def phones(text: str) -> Iterator[Span]:
    for match in PHONE.finditer(text):
        if 8 <= len(NO_DIGIT.sub("", match.group())) <= 15:
            yield match.span()


FINDERS: dict[str, Callable[[str], Iterator[Span]]] = dict(zip(KINDS, (emails, addresses, cards, phones), strict=True))

# Letters of the Cyrillic and Greek scripts, and the Latin ones they look like.
LOOKALIKES = dict(zip(
    "авеіјкморсԁѕтухАВЕІЈКМНОРЅСТУХ" "αικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abeijkmopcdstyxABEIJKMHOPSCTYX" "aiknoptuxABEZHIKMNOPTYX", strict=True))
INVISIBLE = re.compile(r"[\u00ad\u200b-\u200f\u2060\ufeff]+")
DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
DIGIT = "(?:" + "|".join(DIGITS) + ")"
# "plus" counts as a sign only before spelled digits; fewer than three of those are prose.
SPELLED = re.compile(rf"(?<![a-z])(?:plus[ -])?{DIGIT}(?:[ -]{{1,3}}{DIGIT}){{2,}}(?![a-z])", re.IGNORECASE)
SPELLED_PART = re.compile(r"([a-z]+)[ -]*", re.IGNORECASE)
BRACKETED = re.compile(r"\x20?[\[({<]\x20?(at|@|dot|\.)\x20?[\])}>]\x20?", re.IGNORECASE)
# A bare "at" stands for the sign where a domain with a spelled dot follows.
BARE_AT = re.compile(r"(?<=[a-z0-9])\x20at\x20(?=[a-z0-9-]++\x20dot\x20[a-z])", re.IGNORECASE)
BARE_DOT = re.compile(r"(?<=[a-z0-9])\x20dot\x20(?=[a-z0-9])", re.IGNORECASE)
SIGNS = {"at": "@", "@": "@", "dot": ".", ".": "."}

Edit = tuple[int, int, str]


class _Plain(dict):
    """For ``str.translate``: the ASCII character that a code point looks like, else itself.

    Besides :data:`LOOKALIKES` these are digits of any script and styled letters
    (full width, mathematical), by their Unicode properties.
    """

    def __missing__(self, point: int) -> int:
        char = chr(point)
        digit = unicodedata.decimal(char, None)
        plain = LOOKALIKES.get(char) or (str(digit) if digit is not None else unicodedata.normalize("NFKC", char))
        styled = unicodedata.decomposition(char).startswith(("<wide>", "<font>"))
        self[point] = ord(plain) if char in LOOKALIKES or digit is not None or styled and len(plain) == 1 else point
        return self[point]


PLAIN = _Plain()
# Letters with accents and below look like nothing else.
FOREIGN = re.compile(r"[^\x00-\u024f]")


def _invisible(text: str) -> Iterator[Edit]:
    return ((*m.span(), "") for m in INVISIBLE.finditer(text))


def _signs(text: str) -> Iterator[Edit]:
    edits = [(*m.span(), SIGNS[m[1].lower()]) for m in BRACKETED.finditer(text)]
    if bare := [(*m.span(), "@") for m in BARE_AT.finditer(text)]:
        edits += bare + [(*m.span(), ".") for m in BARE_DOT.finditer(text)]
    return iter(sorted(edits))


def _spelled_digits(text: str) -> Iterator[Edit]:
    for run in SPELLED.finditer(text):
        for word in SPELLED_PART.finditer(text, *run.span()):
            yield *word.span(), DIGITS.get(word[1].lower(), "+")


TRANSDUCERS = (_invisible, _signs, _spelled_digits)


class Rewriting:
    """A text after edits (by start; overlapping ones are skipped), and the way back from its spans to those of the source."""

    def __init__(self, source: str, edits: Iterator[Edit]):
        parts, at, length = [], 0, 0
        self.edits: list[tuple[int, int, int, int]] = [(0, 0, 0, 0)]
        for start, end, new in edits:
            if start < at:
                continue
            parts += [source[at:start], new]
            length += start - at
            self.edits.append((length, length + len(new), start, end))
            at, length = end, length + len(new)
        self.text = "".join([*parts, source[at:]]) if parts else source
        self.starts = [e[0] for e in self.edits]

    def _char(self, i: int) -> Span:
        """The source characters that character ``i`` of the text stands for."""
        _, new_end, start, end = self.edits[bisect_right(self.starts, i) - 1]
        return (start, end) if i < new_end else (end + i - new_end, end + i - new_end + 1)

    def source(self, start: int, end: int) -> Span:
        return self._char(start)[0], self._char(end - 1)[1]


def disguised(text: str) -> Iterator[tuple[str, Span]]:
    """Kind and source span of what is found once disguises are undone; nothing if there are none."""
    now, steps = text.translate(PLAIN) if FOREIGN.search(text) else text, []
    for transducer in TRANSDUCERS:
        step = Rewriting(now, transducer(now))
        if len(step.edits) > 1:
            steps.append(step)
            now = step.text
    if now == text:
        return
    for kind, find in FINDERS.items():
        for span in find(now):
            for step in reversed(steps):
                span = step.source(*span)
            yield kind, span


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether it was disguised, by kind in the order of :data:`KINDS`, then by start.

    Disguised finds that lie within a plain one of their kind add nothing and are left out.
    """
    found = {kind: [(a, b, False) for a, b in find(text)] for kind, find in FINDERS.items()}
    starts = {kind: [a for a, _, _ in spans] for kind, spans in found.items()}
    for kind, (a, b) in disguised(text):
        around = bisect_right(starts[kind], a) - 1
        if around < 0 or found[kind][around][1] < b:
            found[kind].append((a, b, True))
    return [(kind, *span) for kind in KINDS for span in sorted(found[kind])]


def find_personal(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``: the personal data in every row's whole text.

    ``found`` holds structs ``kind, start, end, disguised`` (code points, end
    exclusive) by kind, then start; it is empty for clean, empty and null texts.
    Repeated rows each give a row; other columns are ignored.
    """
    rows = docs.select("doc_id", text_of().alias("text"))
    kinds = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                part = batch.slice(k, ROWS)
                found = [[dict(zip(kinds.names, span, strict=True)) for span in find_spans(t.as_py())] for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(kinds))], names=["doc_id", "found"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, found array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>")


def mask(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with ``<kind>`` in place of personal data in ``text``; null texts stay null.

    Overlapping finds are replaced as one, by the kind of the first.
    """
    at = docs.columns.index("text")

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                part = batch.slice(k, ROWS)
                new = [t if t is None else masked(t, sorted((a, kind, b) for kind, a, b, _ in find_spans(t)))
                       for t in part.column(at).to_pylist()]
                yield part.set_column(at, part.schema.field(at), pa.array(new, part.schema.field(at).type))

    return docs.mapInArrow(hide, docs.schema)


def personal_report(docs: DataFrame) -> DataFrame:
    """Per document: how much of each kind stands there plainly, a digest of those spans, and all spans."""
    plain = F.filter("found", lambda x: ~x["disguised"])
    kinds = F.transform(plain, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return find_personal(docs).select(
        "doc_id", *counts, F.sha2(joined_spans(plain), 256).alias("base_sha256"), joined_spans(F.col("found")).alias("spans"))


def document_personal_data(spark, tables_dir: str) -> DataFrame:
    """The personal data in every document."""
    return personal_report(table(spark, tables_dir, "documents"))
