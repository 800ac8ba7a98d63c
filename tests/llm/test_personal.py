"""Personal data: plain patterns against a direct search, disguises, and redaction. All data here is made up."""

import hashlib
import random
import re

from agrolens.llm import personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def direct(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            keep = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False, "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if keep:
                found.append((kind, *m.span()))
    return sorted(found, key=lambda x: (x[1], list(PATTERNS).index(x[0])))


def test_plain_spans_equal_a_direct_search():
    rng = random.Random(4)
    pieces = ["a", "b@", "c.d", "@", ".", "-", " ", "+", "(", "1", "25", "256.", "192.168.0.1", "4111 1111 1111 1111", "00012.1.1.1", "+49 151 2345678", "é", "\n", "x%y@m.org"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert personal.plain_spans(text) == direct(text), text


def test_disguised_data_is_found_at_its_place():
    cases = {
        "email": ["ann (at) example (dot) com", "ann dot lee at example dot com", "ａｎｎ＠example.com", "аnn@exаmple.com", "ann[AT]example[DOT]org"],
        "phone": ["plus four nine one five one two three four five six seven", "+49 151​2345 6789", "+1 212 five five five 0199", "+one 212 555 0199", "+1 (two one two) 555-019 nine"],
        "card": ["4111 1111 one one 11 1111"],
        "ip": ["one nine two dot one six eight dot one dot one"],
    }
    for kind, texts in cases.items():
        for hidden in texts:
            text = f"Fluß {hidden}, und mehr"
            assert [(x.kind, text[x.start : x.end], x.disguised) for x in personal.spans(text)] == [(kind, hidden, True)]
    for clean in ("look at example.com", "the dot at the end", "un deux trois", "вода и хлеб 12", "one two three four five", "in 2019 one of 3 was +1 or two"):
        assert personal.spans(clean) == []


def test_tables_with_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 2), (3, "to ann@example.com and 10.0.0.1.", 3), (3, "to ann@example.com and 10.0.0.1.", 3), (4, "word " * 300_000 + "ann@example.com", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans long")
    got = {r.row.doc_id: [(x.kind, x.start, x.end) for x in r.spans] for r in personal.find_personal_data(docs).collect()}
    assert got == {1: [], 2: [], 3: [("email", 3, 18), ("ip", 23, 31)], 4: [("email", 1_500_000, 1_500_015)]}
    clean = personal.redact(docs)
    assert clean.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.spans) for r in clean.where("doc_id in (2, 3)").collect()) == [(2, "", 2)] + 2 * [(3, "to [email] and [ip].", 3)]
    assert clean.where("doc_id = 1").first().text is None
    assert personal.find_personal_data(docs.limit(0)).count() == 0


def test_counts_and_digests_of_documents(spark, tmp_path):
    rows = [(1, "ann@example.com 10.0.0.1, bob (at) example (dot) com"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in personal.personal_data_spans(spark, str(tmp_path)).collect()}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (2, 1, 0, 0)
    assert got[1].spans == "email:0:15,ip:16:24,email:26:52"
    assert got[1].base_sha256 == hashlib.sha256(b"email:0:15,ip:16:24").hexdigest()
    assert got[2].spans == "" and got[2].base_sha256 == hashlib.sha256(b"").hexdigest() and got[2].n_email == 0
