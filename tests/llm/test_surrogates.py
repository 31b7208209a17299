"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

import ipaddress
import re

import pytest

from marketlake.llm.personal_data import GIVEN_NAMES
from marketlake.llm.surrogates import replace_personal_data
from tests.llm import texts as made_up
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_ordered
from tests.test_physical_plans import get_physical_plan

NON_PII_TEXTS = [
    "Version 2.0 of 2024-04-05 at 10:30:15 cost 1,234.50; see 1.2.3.4.5 and 999.1.1.1 or @home.",
    "The General Public License. Mary had a lamb. Anna Anna Anna. Pi is 3.14159265358979323.",
]
PII_TEXTS = {
    "email": "<jo.smith7@mail.example.com>, JO.SMITH7@MAIL.EXAMPLE.COM!! élise@mail.example.com.",
    "cyrillic_email": "иван@почта.рф",
    "phone": "+1 (415) 555-0134; 415.555.0134; +44 20 7946 0958",
    "card": "4111 1111 1111 1111; 4111111111111111### 0558474048242795",
    "numbers": "078-05-1120; DE89 3704 0044 0532 0130 00; 192.168.0.1; fe80:1::ab:cd",
    "people": "Mary Okafor met Dr. Quill and John Okafor. Later Quill called Mary in Paris.",
    "elsewhere": "Ms. Okafor, jo.smith7@mail.example.com",
    "scripts": "Ольга Смирнова; Иван Смирнов; Ελένη Παππά",
    "glued": f"请联系jo@example.com或192.168.0.1 -al@example.com _bo@example.com_ {'a..' * 50_000}",
    "long": f"{EDGE_CASE_TEXTS[-1]}192.168.0.1",
}


def rewrite(spark, texts: list, key: str = "one key") -> list:
    return collect_ordered(replace_personal_data(documents(spark, texts), key), "text")


@pytest.fixture(scope="module")
def rewritten(spark):
    docs = documents(
        spark,
        [*PII_TEXTS.values(), *PII_TEXTS.values(), *EDGE_CASE_TEXTS, *NON_PII_TEXTS],
    )
    return replace_personal_data(made_up.with_conflicting_columns(docs), "one key")


@pytest.fixture(scope="module")
def texts(rewritten) -> list:
    return collect_ordered(rewritten, "text")


@pytest.fixture(scope="module")
def after(texts) -> dict:
    return dict(zip(PII_TEXTS, texts))


def test_replacement_is_consistent_preserves_non_pii_and_uses_no_python_udfs(
    rewritten, texts
):
    assert texts[len(PII_TEXTS) :] == [
        *texts[: len(PII_TEXTS)],
        *EDGE_CASE_TEXTS,
        *NON_PII_TEXTS,
    ]
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(rewritten))
    made_up.assert_conflicting_columns_preserved(rewritten)


def test_email_surrogates_preserve_format_script_case_and_domain_consistency(after):
    pattern = (
        r"<([a-z]{2}\.[a-z]{5}\d@([a-z]{4}\.[a-z]{7})\.com)>, (.*)!! [a-z]{5}@\2\.com\."
    )
    address, domain, uppercase_address = re.fullmatch(pattern, after["email"]).groups()
    assert (
        uppercase_address == address.upper()
        and "smith" not in address
        and domain != "mail.example"
    )
    assert after["elsewhere"].endswith(address)
    assert re.fullmatch("(?!иван)[а-я]{4}@[а-я]{5}.рф", after["cyrillic_email"])


def test_detects_pii_without_surrounding_whitespace(after):
    pattern = r"请联系\w\w@(\w{7})\.com或[\d.]+ -\w\w@\1\.com _\w\w@\1\.com_ [a.]+"
    assert re.fullmatch(pattern, after["glued"]) and not re.search(
        "example|192.168", after["glued"]
    )


def test_phone_and_card_surrogates_are_consistent_across_formats(after):
    phone_pattern = (
        r"\+1 \((\d{3})\) (\d{3})-(\d{4}); \1\.\2\.\3; \+44 \d\d \d{4} \d{4}"
    )
    assert re.fullmatch(phone_pattern, after["phone"]) and not re.search(
        "0134|0958", after["phone"]
    )
    spaced_card, plain_card, other_card = re.split("; |### ", after["card"])
    assert (
        re.fullmatch(r"4\d{3}( \d{4}){3}", spaced_card)
        and spaced_card.replace(" ", "") == plain_card
    )
    for card in (plain_card, other_card):
        luhn_digits = "".join(
            str(int(digit) * (2 - n % 2)) for n, digit in enumerate(card)
        )
        assert sum(map(int, luhn_digits)) % 10 == 0 and card not in PII_TEXTS["card"]


def test_ssn_iban_and_ip_surrogates_are_valid(after):
    ssn, iban, ipv4, ipv6 = surrogates = after["numbers"].split("; ")
    assert not set(surrogates) & set(PII_TEXTS["numbers"].split("; "))
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", ssn) and re.fullmatch(
        r"DE\d\d( \d{4}){4} \d\d", iban
    )
    assert int(f"{iban[4:].replace(' ', '')}1314{iban[2:4]}") % 97 == 1
    assert [ipaddress.ip_address(address).version for address in (ipv4, ipv6)] == [4, 6]
    assert after["long"] == EDGE_CASE_TEXTS[-1] + ipv4


def test_name_surrogates_preserve_gender_script_and_coreference(after):
    people_pattern = (
        r"(\w+) (\w+) met Dr\. (\w+) and (\w+) \2\. Later \3 called \1 in Paris\."
    )
    mary, okafor, quill, john = re.fullmatch(people_pattern, after["people"]).groups()
    assert (
        mary in GIVEN_NAMES["Latin", "female"] and john in GIVEN_NAMES["Latin", "male"]
    )
    assert len({mary, okafor, quill, john, "Mary", "Okafor", "Quill", "John"}) == 8
    assert after["elsewhere"].startswith(f"Ms. {okafor},")

    scripts_pattern = r"(\w+) [А-Я][а-я]+ова; (\w+) [А-Я][а-я]+ов; (\w+) [Α-Ω][α-ω]+ά"
    pools = [("Cyrillic", "female"), ("Cyrillic", "male"), ("Greek", "female")]
    names = re.fullmatch(scripts_pattern, after["scripts"]).groups()
    assert all(name in GIVEN_NAMES[pool] for name, pool in zip(names, pools))
    assert not set(after["scripts"].split()) & set(PII_TEXTS["scripts"].split())


def test_different_key_produces_different_surrogates(spark, after):
    assert rewrite(spark, [PII_TEXTS["phone"]], "another key") != [after["phone"]]


def test_surrogates_are_unique_and_disjoint_from_originals_despite_collisions(spark):
    """Only 1,000 addresses have this format, so many initial surrogate candidates collide."""
    originals = [f"{n:03}@1.org" for n in range(60)] + [
        f"{n:03}@{n % 10}.org" for n in range(100, 600)
    ]
    *surrogates, combined_text = rewrite(spark, [*originals, " ".join(originals)])
    assert len(set(surrogates)) == len(originals) and not set(surrogates) & set(
        originals
    )
    assert combined_text.split() == surrogates
