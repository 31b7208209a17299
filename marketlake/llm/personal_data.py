"""Detect PII with Spark SQL functions: email and IP addresses, identifying numbers and names.

A *mention* is a matched text span with its ``kind`` and its ``identity``, the normalized form
shared by all spellings of the same value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

GIVEN_NAME, SURNAME = "given_name", "surname"

# Common given names by script and gender, used for both name detection and pseudonymization.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma"
        " Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret"
        " Maria Marie Mary Monika Nancy Olivia Patricia Priya Sandra Sarah Sofia Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego Edward George Hans"
        " Henry Jacques James Javier John Joseph Juan Klaus Louis Luis Manuel Matthew Michael"
        " Miguel Nicolas Paul Pedro Peter Pierre Rahul Richard Robert Stefan Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
# Titles that precede a surname.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Madame Monsieur Mme Señor Señora Sr Sra".split()
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_NOT_IN_A_NUMBER = r"(?<!\d[.-])"
# Caseless scripts may omit the space before a number or address, so their letters are boundaries.
_ALPHANUMERIC = r"\p{LC}\p{M}\p{N}"

# PII kinds identifiable by format; the first matching pattern wins. Checksums are not validated,
# because a mistyped number is nearly as sensitive as a valid one.
PII_PATTERNS = {
    "email": rf"[{_ALPHANUMERIC}][{_ALPHANUMERIC}._%+-]{{0,254}}+"
    rf"@(?:[{_ALPHANUMERIC}-]++\.){{1,8}}\p{{LC}}{{2,}}+",
    "ipv4": rf"{_NOT_IN_A_NUMBER}{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_HEXTET}(?::{_HEXTET}){{7}}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": _NOT_IN_A_NUMBER
    + r"(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": _NOT_IN_A_NUMBER + r"\d{3}-\d\d-\d{4}(?!-\d)",
    "phone": _NOT_IN_A_NUMBER
    + r"(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+(?=(?:[ ().-]{0,2}\d){8})\d{1,3}(?:[ .-]?(?:\(\d{1,4}\)|\d{1,4})){1,5})",
}

_WORD_START = f"(?<![{_ALPHANUMERIC}])"
_WORD_END = f"(?![{_ALPHANUMERIC}])"
_NAME_PATTERN = r"\p{Lu}(?:\p{Ll}++|['’]\p{Lu}\p{Ll}++)(?:-?\p{Lu}\p{Ll}++){0,2}"
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_GIVEN_NAME_PATTERN = f"(?:{'|'.join(_ALL_GIVEN_NAMES)})"
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_WORD_START}"
    rf"(?:(?:{'|'.join(TITLES)})\.? |(?=({_GIVEN_NAME_PATTERN}) (?!\1\b)\p{{Lu}}))"
    rf"((?:{_GIVEN_NAME_PATTERN} ){{0,2}}{_NAME_PATTERN}){_WORD_END}"
)
_PII_ALTERNATION = "|".join(f"(?:{pattern})" for pattern in PII_PATTERNS.values())
_STRUCTURED_PII_PATTERN = f"{_WORD_START}(?:{_PII_ALTERNATION}){_WORD_END}"
_STRUCTURED_PII_OR_NAME_PATTERN = (
    f"{_WORD_START}(?:{_PII_ALTERNATION}|{_NAME_PATTERN}){_WORD_END}"
)
# Country calling code: one digit for zones 1 and 7, else 2-3 delimited digits, else the first two.
CALLING_CODE_PATTERN = r"^\+(?:[17]|\d{2,3}(?!\d)|\d\d)"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once, which Spark does not ensure in lambdas."""
    return transform(array(value), lambda bound: func(bound))[0]


def may_hold_personal_data(text: Column) -> Column:
    """Return a cheap prefilter that never rejects a text containing a mention."""
    return text.rlike("[0-9@:]") | text.rlike(_PERSON_PATTERN)


def parse_mentions(text: Column) -> Column:
    """Parse text into a struct of ``mentions`` and the ``gaps`` before, between and after them.

    A person is detected as a title or known given name followed by a capitalised word. Each word of
    a detected name counts as a mention wherever it occurs in that text. Other capitalised words in
    such a text are also listed, with a null kind.
    """

    def split_text(pattern: str, names: Column) -> Column:
        matches = regexp_extract_all(text, lit(pattern), lit(0))
        mentions = transform(matches, lambda span: _build_mention(span, names))
        return struct(mentions.alias("mentions"), split(text, pattern).alias("gaps"))

    people = regexp_extract_all(text, lit(_PERSON_PATTERN), lit(2))
    return let(
        array_distinct(flatten(transform(people, lambda person: split(person, " ")))),
        lambda names: when(
            size(names) == 0, split_text(_STRUCTURED_PII_PATTERN, names)
        ).otherwise(split_text(_STRUCTURED_PII_OR_NAME_PATTERN, names)),
    )


def _build_mention(span: Column, names: Column) -> Column:
    name_kind = when(span.isin(_ALL_GIVEN_NAMES), GIVEN_NAME).otherwise(SURNAME)
    kind = when(array_contains(names, span), name_kind)
    for label, pattern in PII_PATTERNS.items():
        kind = kind.when(span.rlike(f"^(?:{pattern})$"), label)

    def build_struct(kind: Column) -> Column:
        identity = (
            when(kind.isin("email", "ipv6"), lower(span))
            .when(
                kind == "phone", regexp_replace(span, rf"{CALLING_CODE_PATTERN}|\D", "")
            )
            .when(kind.isin("iban", "card", "ssn"), translate(span, " -", ""))
            .otherwise(span)
        )
        return struct(
            span.alias("text"), kind.alias("kind"), identity.alias("identity")
        )

    return let(kind, build_struct)
