"""Spans of personal data. All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from marquee.llm import pii


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The base patterns, written down as they are defined."""
    out = [("email", *m.span()) for m in
           re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"[^0-9]", "", m[0])
        double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        if 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0:
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 9 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15]


def test_base_spans_follow_their_patterns():
    rng = random.Random(5)
    for i in range(20_000):
        alphabet = "a.b@@-_0123456789++ ()" if i % 2 else "1234567890 -. 0+"
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 45)))
        assert pii.base_spans(text) == plain_spans(text), repr(text)


def test_one_long_run_takes_linear_time():
    assert pii.base_spans("a" * 300_000 + " " + "7" * 300_000 + "." * 1_000) == []


def test_spelled_out_addresses_in_any_case():
    for dot in ("dot", "DOT", "Dot", "dOT"):
        text = f"mail jane (at) example ({dot}) com"
        assert [(c[0], text[c[1]:c[2]]) for c in pii.candidates(text, [])] == [("spelled_email", text[5:])]


def test_added_spans_need_a_witness(documents):
    called = "Please call our phone (212) 555 0142 soon"
    docs = documents([(i, called, "en", "a") for i in range(30)] +
                     [(100 + i, "In table 12 300 4000 values", "en", "a") for i in range(30)])
    rows = {r.doc_id: r for r in pii.personal_data(docs).collect()}
    assert rows[1].spans == "local_phone:22:36" and rows[1].n_phone == 0
    assert rows[101].spans == ""


def test_counts_digest_and_odd_rows(odd_documents, documents):
    text = "é me@example.com, 10.0.0.1 and +1 (212) 555-0142"
    row = pii.personal_data(documents([(1, text, "en", "a")])).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 0, 1)
    assert row.spans == "email:2:16,ip:18:26,phone:31:48"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
    found = pii.personal_data(odd_documents).collect()
    assert len(found) == 8 and {r.spans for r in found} == {""}
    assert pii.personal_data(documents([])).count() == 0


def test_masked_text_keeps_everything_else(odd_documents, documents):
    masked = pii.with_masked_text(documents([(1, "to me@example.com now", "en", "a")]))
    row = masked.first()
    assert row.text == "to <email> now" and row.n_chars == len(row.text)
    same = pii.with_masked_text(odd_documents)
    assert same.columns == odd_documents.columns
    assert sorted(map(str, same.collect())) == sorted(map(str, odd_documents.collect()))


def test_candidates_never_overlap_base_spans():
    # Made-up names, addresses and numbers in random order, some of them running into each other.
    rng = random.Random(5)
    pieces = ["Maria Keller ", "call 030 1234 5678 ", "ann (at) example (dot) org ", "a.b@example.org ",
              "+49 (30) 1234-5678 ", "Peter.Smith@example.org", "10.0.0.1 "]
    for _ in range(200):
        text = "".join(rng.choices(pieces, k=12))
        taken = pii.base_spans(text)
        apart = [c for c in pii.candidates(text, []) if not any(a < c[2] and c[1] < b for _, a, b in taken)]
        assert pii.candidates(text, taken) == apart
