"""Personal data found by Spark's expressions equals what Python's own patterns find."""

import hashlib
import re

from pagepulse.llm.pii import find_personal_data, personal_data_report
from tests.llm.rows import documents, empty_documents, odd_documents, table

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 10 <= len(digits) <= 15,
    }[kind]()


def plain_spans(text):
    found = [
        (m.start(), n, f"{kind}:{m.start()}:{m.end()}")
        for n, (kind, rule) in enumerate(RULES.items())
        for m in re.finditer(rule, text or "")
        if valid(kind, m[0])
    ]
    return [s for _, _, s in sorted(found)]


def plain_row(text):
    spans = plain_spans(text)
    counts = tuple(sum(s.startswith(kind + ":") for s in spans) for kind in RULES)
    return (*counts, hashlib.sha256(",".join(spans).encode()).hexdigest())


def check(frame):
    expected = {r["doc_id"]: plain_row(r["text"]) for r in frame.select("doc_id", "text").collect()}
    found = {r[0]: tuple(r[1:6]) for r in personal_data_report(frame).collect()}
    assert found == expected


def test_report_equals_plain_patterns(spark):
    check(table(spark, "documents"))


def test_spans_next_to_each_other_and_near_misses(spark):
    # Invented addresses and numbers.
    check(documents(spark, [
        "a@b.cd%e@f.gh@i.jk mail x@y", "1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.002.003.004",
        "4111 1111 1111 1111 or 4111-1111-1111-1112", "+49 (30) 1234-5678 +1 2 +123456789012345678",
        "\U0001f600 jo.doe@example.org é 10.0.0.1", "4111111111111111" * 3, "a" * 3000 + "@", "+" * 5000 + "1.2.3.4",
        "0000000000.1.1.1 x@a..b x@a.b. 12@3.4.5.6",
    ]))


def test_account_numbers_and_context(spark):
    # The usual specimen account number, and one with a wrong check digit.
    docs = documents(spark, ["konto DE89 3704 0044 0532 0130 00", "DE88370400440532013000", "GB82WEST12345698765432 ok"])
    rows = {r["doc_id"]: r["findings"] for r in find_personal_data(docs, kinds=("iban",)).collect()}
    assert [(f["start"], f["end"]) for f in rows[1]] == [(6, 33)] and not rows[2] and len(rows[3]) == 1
    assert rows[1][0]["score"] > rows[3][0]["score"]


def test_account_numbers_end_where_their_country_says(spark):
    # Specimen account numbers, followed by what could be more of them.
    numbers = ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "FR1420041010050500013M02606", "NO93 8601 1117 947"]
    after = [" Please pay", " BIC COBADEFFXXX", " 2024 EUR", " A", " " + numbers[0], ".", ""]
    texts = [f"An {n}{a}" for n in numbers for a in after]
    rows = {r["doc_id"]: r["findings"] for r in find_personal_data(documents(spark, texts), kinds=("iban",)).collect()}
    found = [[t[f["start"] : f["end"]] for f in rows[i]] for i, t in enumerate(texts, 1)]
    assert found == [[n, numbers[0]] if a.strip() == numbers[0] else [n] for n in numbers for a in after]


def test_odd_rows_and_empty_table(spark):
    odd = odd_documents(spark)
    assert find_personal_data(odd).columns.count("findings") == 1
    check(odd.filter("doc_id IS NOT NULL AND doc_id <> 8"))  # Python's patterns take minutes on 8, a long run of digits
    assert personal_data_report(odd.filter("doc_id = 8")).first()["spans"] == ""
    assert personal_data_report(odd).count() == odd.count()
    assert personal_data_report(empty_documents(spark)).count() == 0


def test_places_hold_after_thousands_of_matches(spark):
    # Numbers made up for the test; only the last one passes its check.
    text = "12, " * 3000 + "4111 1111 1111 1111"
    found = personal_data_report(documents(spark, [text])).first()
    assert found["spans"] == f"card:{4 * 3000}:{len(text)}"
