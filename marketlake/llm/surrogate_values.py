"""SQL expressions that generate a surrogate for each kind of PII from a secret key."""

import hmac
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    greatest,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    sha2,
    split,
    str_to_map,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from marketlake.llm.personal_data import (
    CALLING_CODE_PATTERN,
    GIVEN_NAME,
    GIVEN_NAMES,
    SURNAME,
    let,
)

# After this many collisions, assume the format's values are exhausted and use longer surrogates.
FORMAT_PRESERVING_ATTEMPTS = 8

# Consonants and vowels by script. Letters of any other script are replaced by Latin ones.
_LETTERS = {
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу"),
    "Greek": ("βγδζκλμνπρτφ", "αειου"),
    "Latin": ("bcdfghklmnprstvz", "aeiou"),
}
# Surname suffixes that indicate gender and are preserved in the surrogate.
_GENDERED_SUFFIX_PATTERN = "(?:[ое]ва?|ина?|ск(?:ий|ая)|[οό]ς|ο[υύ]|[ηή]ς?|[αά]ς?)$"


def generate_surrogate(
    key: str, kind: Column, identity: Column, attempt: Column
) -> Column:
    """Generate the surrogate for an identity at the given zero-based attempt.

    Card numbers keep their network digit and pass the Luhn check, IBANs keep their country code and
    have valid check digits, and emails that share a domain share a surrogate domain. Names keep
    their script and gender.
    """

    def keyed_hash(*values: Column) -> Column:
        return sha2(concat_ws("\0", lit(key), *values, lit(key)), 256)

    def generate_for_kind(seed: Column) -> Column:
        extra_length = greatest(attempt - FORMAT_PRESERVING_ATTEMPTS + 1, lit(0))
        scrambled = _scramble(concat(identity, repeat(lit("0"), extra_length)), seed)
        return (
            when(kind == GIVEN_NAME, _given_name_mapping(key)[identity])
            .when(kind == SURNAME, _fake_surname(identity, seed, attempt))
            .when(
                kind == "email", _fake_email(identity, seed, extra_length, keyed_hash)
            )
            .when((kind == "ipv4") & (extra_length == 0), _fake_ipv4(seed))
            .when(kind.isin("ipv4", "ipv6"), _fake_ipv6(seed))
            .when(kind == "card", _fake_card_number(identity, scrambled))
            .when(kind == "iban", _fake_iban(identity, scrambled))
            .otherwise(scrambled)
        )

    return let(keyed_hash(kind, identity, attempt.cast("string")), generate_for_kind)


def format_like_mention(mention: Column, surrogate: Column) -> Column:
    """Format a surrogate with the original mention's separators, calling code and case."""
    text, kind = mention["text"], mention["kind"]
    calling_code = regexp_extract(text, CALLING_CODE_PATTERN, 0)
    separators = split(substr(text, length(calling_code) + 1), "[0-9A-Z]")
    interleaved = zip_with(
        separators, _split_chars(surrogate), lambda a, b: concat_ws("", a, b)
    )
    return (
        when(
            kind.isin("phone", "card", "iban", "ssn"),
            concat_ws("", calling_code, interleaved),
        )
        .when((text == upper(text)) & (text != lower(text)), upper(surrogate))
        .otherwise(surrogate)
    )


def _given_name_mapping(key: str) -> Column:
    """Map each given name to the next one of the same script and gender, ordered by HMAC.

    The mapping is a permutation with no fixed points, so given names never collide.
    """
    originals, replacements = [], []
    for names in GIVEN_NAMES.values():
        names = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        originals += names
        replacements += names[1:] + names[:1]
    return str_to_map(lit(",".join(map(":".join, zip(originals, replacements)))))


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), lit(0))


def _random_index(seed: Column, pos: Column, num_choices: Column | int) -> Column:
    return pmod(xxhash64(seed, pos), lit(num_choices)).cast("int")


def _random_char(alphabet: Column, seed: Column, pos: Column) -> Column:
    return let(
        alphabet,
        lambda chars: chars.substr(_random_index(seed, pos, length(chars)) + 1, lit(1)),
    )


def _alphabet_for_position(text: Column, pos: Column) -> Column:
    """Return the consonants (even ``pos``) or vowels (odd) of the script ``text`` starts with."""
    script_cases = [
        when(text.rlike(rf"^\p{{Is{script}}}"), lit(list(letters)))
        for script, letters in _LETTERS.items()
    ]
    return coalesce(*script_cases, lit(list(_LETTERS["Latin"])))[pos % 2]


def _scramble(text: Column, seed: Column) -> Column:
    """Replace digits with random digits, and letters with random lowercase ones of their script."""

    def replace_char(char: Column, pos: Column) -> Column:
        alphabet = when(char.rlike(r"\p{N}"), string.digits).when(
            char.rlike(r"\p{L}"), _alphabet_for_position(char, pos)
        )
        return coalesce(_random_char(alphabet, seed, pos), char)

    return concat_ws("", transform(_split_chars(text), replace_char))


def _fake_surname(name: Column, seed: Column, attempt: Column) -> Column:
    positions = sequence(lit(0), 6 + attempt - attempt % 2)
    stem = transform(
        positions,
        lambda pos: _random_char(_alphabet_for_position(name, pos), seed, pos),
    )
    return concat(
        initcap(concat_ws("", stem)), regexp_extract(name, _GENDERED_SUFFIX_PATTERN, 0)
    )


def _fake_email(
    address: Column,
    seed: Column,
    extra_length: Column,
    keyed_hash: Callable[..., Column],
) -> Column:
    user, host, tld = (
        regexp_extract(address, r"(.*)@(.*)(\..*)", group) for group in (1, 2, 3)
    )
    user = _scramble(concat(user, repeat(lit("a"), extra_length)), seed)
    host = let(keyed_hash(host), lambda host_seed: _scramble(host, host_seed))
    return concat(user, lit("@"), host, tld)


def _fake_ipv4(seed: Column) -> Column:
    octets = [
        _random_index(seed, lit(pos), 254 if pos else 223) + 1 for pos in range(4)
    ]
    return concat_ws(".", *octets)


def _fake_ipv6(seed: Column) -> Column:
    """Generate an address in 2001:db8::/32, the range reserved for documentation."""
    return concat(lit("2001:db8"), regexp_replace(left(seed, lit(24)), "....", ":$0"))


def _fake_card_number(original: Column, scrambled: Column) -> Column:
    def luhn_term(digit: Column, pos: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(pos % 2 == 0, doubled).otherwise(digit).cast("int")

    def append_check_digit(payload: Column) -> Column:
        terms = transform(_split_chars(reverse(payload)), luhn_term)
        total = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return concat(payload, pmod(-total, lit(10)).cast("string"))

    return let(
        concat(left(original, lit(1)), substr(scrambled, lit(3))), append_check_digit
    )


def _fake_iban(original: Column, scrambled: Column) -> Column:
    country = left(original, lit(2))

    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        rearranged = _split_chars(concat(account, country, lit("00")))
        remainder = aggregate(rearranged, lit(0), update_mod97)
        return concat(country, format_string("%02d", 98 - remainder), account)

    return let(upper(substr(scrambled, lit(5))), build_iban)
