"""Personal data against plain regular expressions, and disguises put in on purpose. All data here is made up."""

import hashlib
import random
import re

import pytest

from joblens.llm import personal

PARTS = ["ann.lee", "@", "mail-1", ".", "example", ".com", "+", "1", "10.0.0.255", "256", "999.1.1.1", " ", "-", "(555)", "555-0100",
         "4111 1111 1111 1111", "4111-1111-1111-1112", "+44 20 7946 0958", "é", "😀", "\n", "%", "_", "00000012.1.1.1", "x@y"]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, match):
    digits = [int(d) for d in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        check = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and check % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _plain(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(k, m.group())]


def test_equals_plain_search(spark):
    pick = random.Random(4)
    texts = [None, "", *("".join(pick.choices(PARTS, k=pick.randint(1, 25))) for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, found int")
    got = {r.doc_id: [tuple(x)[:3] for x in r.found if not x.disguised] for r in personal.find_personal(docs).collect()}
    assert got == {i: _plain(t or "") for i, t in enumerate(texts)}


@pytest.mark.parametrize(("text", "kind", "source"), [
    ("write to ann.lee (at) example [dot] com today", "email", "ann.lee (at) example [dot] com"),
    ("write to ann at example dot co dot uk today", "email", "ann at example dot co dot uk"),
    ("é аnn@ехample.соm.", "email", "аnn@ехample.соm"),
    ("ann​.lee@exam­ple.com", "email", "ann​.lee@exam­ple.com"),
    ("card ４１１１ 1111 1111 1111!", "card", "４１１１ 1111 1111 1111"),
    ("call plus four four two zero 7946 0958 now", "phone", "plus four four two zero 7946 0958"),
    ("host 10[.]0[.]0[.]7 is down", "ip", "10[.]0[.]0[.]7"),
])
def test_disguises_are_mapped_back(text, kind, source):
    start = text.index(source)
    assert (kind, start, start + len(source), True) in personal.find_spans(text)


@pytest.mark.parametrize("text", [
    "We met at noon, dot by dot.", "one two three, said the child", "look at example.com", "Почта at работа, оса и сор",
    "The (at) sign and the [dot] sign", "plus one more", "в 2020 году, 12.5 %",
])
def test_clean_texts_stay_clean(text):
    assert personal.find_spans(text) == []


@pytest.mark.parametrize("unit", ["a", "1", "@", "1.", "+1", "1 ", "a@a", " dot ", "one ", "é", "(at)", "+"])
def test_long_texts_take_linear_time(unit):
    personal.find_spans(unit * (1_000_000 // len(unit)))


def test_report_and_mask(spark):
    text = "é ann@example.com or bob (at) example.com"
    docs = spark.createDataFrame([(1, text), (1, text), (None, None)], "doc_id bigint, text string")
    first, second, clean = personal.personal_report(docs).orderBy(personal.F.desc("doc_id")).collect()
    assert first == second and (first.n_email, first.n_ip, first.n_card, first.n_phone) == (1, 0, 0, 0)
    assert first.spans == "email:2:17,email:21:41"
    assert first.base_sha256 == hashlib.sha256(b"email:2:17").hexdigest()
    assert clean.spans == "" and clean.base_sha256 == hashlib.sha256(b"").hexdigest()
    assert {r.text for r in personal.mask(docs).collect()} == {"é <email> or <email>", None}
    assert personal.personal_report(docs.limit(0)).count() == 0
