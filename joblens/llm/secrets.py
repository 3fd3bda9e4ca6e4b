"""Finding credentials in texts through a trigram index.

Each rule is a regular expression. A Boolean query of trigrams is derived from
its parse tree: every text that matches must contain them. Documents are
indexed in segments (as they arrive in a task) by posting lists of the trigrams
that any rule asks for; the rule's query intersects and unites those lists, and
only the documents left are searched. A rule without mandatory trigrams, such
as a run of hexadecimal digits, searches every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from re import _constants as code
from re import _parser as parser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.llm.tables import table, text_of


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``least`` is the shortest length of ``group`` that counts;
    shorter matches are dropped after matching, as they still use up their text."""

    kind: str
    pattern: str
    flags: int = re.ASCII
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         re.ASCII | re.IGNORECASE, 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Further well-known shapes of keys.
MORE_RULES = (
    Rule("pem", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    # Starts only where a word does, as searching on from within a long word would take its square in time.
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("hosting", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES

# A query is True (no condition), a trigram, or ("and" | "or", queries).
Query = bool | str | tuple
# A part of a pattern with more spellings than this counts as unknown text.
SPELLINGS = 64
# Documents that share an index.
SEGMENT = 1000


def _all(queries: list[Query]) -> Query:
    kept = list(dict.fromkeys(q for q in queries if q is not True))
    return True if not kept else kept[0] if len(kept) == 1 else ("and", tuple(kept))


def _any(queries: list[Query]) -> Query:
    found = list(dict.fromkeys(queries))
    if True in found or not found:
        return True
    # A choice that asks for all that another one asks for, and more, adds nothing.
    asked = [{q} if isinstance(q, str) else set(q[1]) if q[0] == "and" else {q} for q in found]
    kept = [q for q, terms in zip(found, asked, strict=True) if not any(other < terms for other in asked)]
    return kept[0] if len(kept) == 1 else ("or", tuple(kept))


def _trigrams(words: set[str]) -> Query:
    return _any([_all([w[i : i + 3] for i in range(len(w) - 2)]) for w in sorted(words)])


def _spellings(item: tuple) -> set[str] | None:
    """All lower-case texts that a part of the pattern can match, if they are few."""
    op, value = item
    if op is code.LITERAL:
        return {chr(value).lower()}
    if op is code.IN and all(o is code.LITERAL for o, _ in value):
        return {chr(v).lower() for _, v in value}
    if op is code.SUBPATTERN:
        return _product(value[-1])
    if op is code.BRANCH:
        found = [_product(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if op in (code.MAX_REPEAT, code.MIN_REPEAT) and value[1] is not code.MAXREPEAT and value[1] <= 3:
        once = _product(value[2])
        if once is not None:
            found, total = {""}, set()
            for n in range(value[1] + 1):
                total |= found if n >= value[0] else set()
                found = {a + b for a in found for b in once}
            return total if len(total) <= SPELLINGS else None
    return None


def _product(items) -> set[str] | None:
    found = {""}
    for item in items:
        more = _spellings(item)
        if more is None or len(found) * len(more) > SPELLINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str, flags: int = 0) -> Query:
    """Trigrams that the lower-cased text of every match contains."""

    def of(items) -> Query:
        needed, words = [], {""}
        for item in items:
            more = _spellings(item)
            if more is not None and len(words) * len(more) <= SPELLINGS:
                words = {a + b for a in words for b in more}
                continue
            needed.append(_trigrams(words))
            words = more or {""}
            if more is None:
                op, value = item
                if op is code.SUBPATTERN:
                    needed.append(of(value[-1]))
                elif op is code.BRANCH:
                    needed.append(_any([of(branch) for branch in value[1]]))
                elif op in (code.MAX_REPEAT, code.MIN_REPEAT) and value[0] > 0:
                    needed.append(of(value[2]))
        return _all([*needed, _trigrams(words)])

    return of(parser.parse(pattern, flags))


def _terms(query: Query) -> set[str]:
    if isinstance(query, str):
        return {query}
    return set() if query is True else set().union(*map(_terms, query[1]))


class Index:
    """Posting lists of one segment of documents for the trigrams that rules ask for."""

    def __init__(self, texts: list[str], terms: set[str]):
        self.all = set(range(len(texts)))
        lowered = [t.lower() for t in texts]
        self.postings = {term: {i for i, text in enumerate(lowered) if term in text} for term in terms}

    def candidates(self, query: Query) -> set[int]:
        if query is True:
            return self.all
        if isinstance(query, str):
            return self.postings[query]
        found = [self.candidates(q) for q in query[1]]
        return set.intersection(*found) if query[0] == "and" else set().union(*found)


def _finder(rules: tuple[Rule, ...]) -> Callable[[list[str]], list[list[tuple[int, str, int]]]]:
    """A function that returns the start, kind and end of the secrets in each text of a segment."""
    queries = [trigram_query(r.pattern, r.flags) for r in rules]
    terms = set().union(*map(_terms, queries))

    def find(texts: list[str]) -> list[list[tuple[int, str, int]]]:
        index, found = Index(texts, terms), [[] for _ in texts]
        for k, (rule, query) in enumerate(zip(rules, queries, strict=True)):
            search = re.compile(rule.pattern, rule.flags)
            for i in index.candidates(query):
                found[i] += [(m.start(), k, m.end()) for m in search.finditer(texts[i])
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [[(a, rules[k].kind, b) for a, k, b in sorted(x)] for x in found]

    return find


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, ``text`` and ``found``: the secrets of every document.

    ``found`` holds structs ``kind, start, end`` (code points, end exclusive)
    by start, then in the order of the rules; it is empty for clean, empty and
    null texts. Repeated rows each give a row; other columns are ignored.
    """
    rows = docs.select("doc_id", text_of().alias("text"))
    find = _finder(rules)
    found_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SEGMENT):
                segment = batch.slice(at, SEGMENT)
                spans = [[{"kind": kind, "start": a, "end": b} for a, kind, b in x] for x in find(segment.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([*segment.columns, pa.array(spans, found_type)],
                                                 names=["doc_id", "text", "found"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, text string, found array<struct<kind:string,start:bigint,end:bigint>>")


def masked(text: str, spans: list[tuple[int, str, int]]) -> str:
    """The text with ``<kind>`` in place of each span; overlapping spans are one, named by the first."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` with secrets masked in ``text``; ``n_chars``, if there, follows the new text."""
    find, at = _finder(rules), docs.columns.index("text")

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, SEGMENT):
                segment = batch.slice(k, SEGMENT)
                texts = segment.column(at).to_pylist()
                found = find([t or "" for t in texts])
                new = [t if t is None else masked(t, spans) for t, spans in zip(texts, found, strict=True)]
                yield segment.set_column(at, segment.schema.field(at), pa.array(new, segment.schema.field(at).type))

    hidden = docs.mapInArrow(hide, docs.schema)
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def joined_spans(found):
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans."""
    base = [r.kind for r in BASE_RULES]
    kinds = F.transform("found", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in base]
    return find_secrets(docs).select(
        "doc_id", *counts,
        F.sha2(joined_spans(F.filter("found", lambda x: x["kind"].isin(base))), 256).alias("base_sha256"),
        joined_spans(F.col("found")).alias("spans"))


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """The credentials in every document."""
    return secret_report(table(spark, tables_dir, "documents"))
