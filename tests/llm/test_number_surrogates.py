"""Numbers and addresses in their many forms; all of them are invented or reserved for examples."""

from __future__ import annotations

import ipaddress
import re

import pytest

from featurelake.llm import surrogates


@pytest.mark.parametrize("text, kind, found", [
    ("call 212-555-0143 now", "phone", "212-555-0143"),
    ("call 1.212.555.0143.", "phone", "1.212.555.0143"),
    ("SSN 078-05-1120, ok", "ssn", "078-05-1120"),
    ("paid by 3782 822463 10005", "card", "3782 822463 10005"),
    ("from 2001:db8::8a2e:370:7334 on", "ipv6", "2001:db8::8a2e:370:7334"),
    ("to GB82 WEST 1234 5698 7654 32.", "iban", "GB82 WEST 1234 5698 7654 32"),
    ("Code AB12 4111 1111 1111 1111", "card", "4111 1111 1111 1111"),
    ("Ask Dr. Jane about it", "name:latin:last", "Jane"),
])
def test_forms_that_are_found(text, kind, found):
    assert [(p[2], p[3]) for parts in surrogates.find_entities(text) for p in parts] == [(kind, found)]


@pytest.mark.parametrize("text", [
    "at 12:30:45 or 1:2:3:4", "std::vector and a::b", "3782 822463 10006", "GB83 WEST 1234 5698 7654 32", "000-12-3456",
    "ISBN 978-212-555-0143-1", "2024-01-15", "pages 100-200-3000", "::", "::1", ""])
def test_forms_that_are_left_alone(text):
    assert surrogates.find_entities(text) == []


def test_numbers_keep_identity_form_and_checks(spark):
    texts = ["+1 (212) 555-0143 or 212-555-0143 or 212.555.0143", "GB82 WEST 1234 5698 7654 32, GB82WEST12345698765432",
             "2001:db8::8a2e:370:7334 = 2001:0DB8:0:0:0:8A2E:0370:7334", "Dr. Jane Roe met Mrs Roe",
             *[f"Mr {chr(65 + k // 26)}{chr(97 + k % 26)}rn Roe" for k in range(600)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in surrogates.replace_entities(docs, "test key").orderBy("doc_id").collect()]
    a, b, c = (re.sub(r"\D", "", t) for t in new[0].split(" or "))
    assert a == "1" + b and b == c != "2125550143"
    grouped, plain = new[1].split(", ")
    assert grouped.replace(" ", "") == plain != "GB82WEST12345698765432" and surrogates.plausible("iban", plain)
    assert len({ipaddress.ip_address(t) for t in new[2].split(" = ")}) == 1 and "8a2e" not in new[2].lower()
    assert new[3].split()[2] == new[3].split()[-1] != "Roe"
    first = [t.split()[1] for t in new[4:]]
    assert len(set(first)) == 600 and not any("-" in name for name in first)
