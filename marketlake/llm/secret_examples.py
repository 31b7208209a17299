"""Synthetic training examples for the secret tagger, since corpora do not come with labels.

Each example is an excerpt of a real document with an injected statement, which contains either a
secret or a similar-looking non-secret. All values are randomly generated; none is a real secret.
"""

import string
from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

_HEX = string.digits + "abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_EXCERPT_CHARACTERS = 50

# Common key names for secret and non-secret values, and the prefixes that token issuers use.
_SECRET_NAMES = (
    "password passwd pwd passphrase secret token apikey api_key access_key private_key"
    " client_secret auth_token credential credentials signing_key db.password"
).split()
_NON_SECRET_NAMES = (
    "name id user host url path version date created count phone card email order title type"
    " request_id max_length"
).split()
_TOKEN_PREFIXES = "ghp_ gho_ github_pat_ glpat- sk- sk_live_ rk_live_ xoxb- xoxp- hf_ npm_ AIza".split()

_ASSIGNMENT_TEMPLATES = (
    '{} = "',
    "{}='",
    '"{}": "',
    "{}: ",
    "{}=",
    "{} = ",
    "export {}=",
    "--{} ",
    "{} is ",
)
_CREDENTIAL_CONTEXTS = (
    ("Authorization: Bearer ", ""),
    ("Authorization: Basic ", ""),
    ("postgres://admin:", "@db.example.org/main"),
    ("https://deploy:", "@example.com"),
)


class Example(NamedTuple):
    """A text, the character spans of its secrets, and whether it is a standalone config file."""

    text: str
    spans: list[tuple[int, int]]
    own_file: bool


def generate_examples(
    text: str, known_spans: Sequence[tuple[int, int]], count: int, random: Random
) -> Iterator[Example]:
    """Yield ``count`` examples from a document, starting with the secrets at ``known_spans``."""
    for i in range(count):
        if i < len(known_spans):
            start, end = known_spans[i]
            yield _join_parts(
                [_extract_excerpt(text, known_spans, start, end, _EXCERPT_CHARACTERS)],
                " ",
                False,
            )
        elif random.random() < 0.25:
            yield _join_parts(
                [_random_statement(random) for _ in range(random.randint(1, 3))],
                "\n",
                True,
            )
        else:
            positions = [random.randint(0, len(text)) for _ in range(2)]
            left, right = (
                _extract_excerpt(
                    text, known_spans, pos, pos, random.randint(0, _EXCERPT_CHARACTERS)
                )
                for pos in positions
            )
            yield _join_parts(
                [left, _random_statement(random), right], random.choice("   \n"), False
            )


def _extract_excerpt(
    text: str,
    known_spans: Sequence[tuple[int, int]],
    start: int,
    end: int,
    context_chars: int,
):
    """Return an excerpt around a range, and the known spans in it as relative offsets."""
    low, high = (
        max(start - context_chars, 0),
        min(end, start + 4 * _EXCERPT_CHARACTERS) + context_chars,
    )
    low = max(text.find(" ", low, start) + 1, low)
    high = last_space if (last_space := text.rfind(" ", end, high)) >= 0 else high
    spans = [
        (max(a, low) - low, min(b, high) - low)
        for a, b in known_spans
        if a < high and b > low
    ]
    return text[low:high], spans


def _join_parts(
    parts: list[tuple[str, list]], separator: str, is_standalone: bool
) -> Example:
    text, spans = "", []
    for part, part_spans in parts:
        spans += [(len(text) + start, len(text) + end) for start, end in part_spans]
        text += part + separator
    return Example(text, spans, is_standalone)


def _random_statement(random: Random) -> tuple[str, list[tuple[int, int]]]:
    """Return a random value in a plausible context, with its span if it is a secret."""
    draw, is_secret = random.random(), True
    if draw < 0.25:
        value = random.choice(
            [_random_key, _random_key, _random_password, _random_api_token]
        )(random)
        prefix, suffix = _random_assignment(_SECRET_NAMES, random)
    elif draw < 0.32:
        value, (prefix, suffix) = _random_key(random), random.choice(
            _CREDENTIAL_CONTEXTS
        )
    elif draw < 0.45:
        value = _random_api_token(random)
        prefix = ""
        suffix = ""
    else:
        value = _random_non_secret(random)
        is_secret = False
        prefix, suffix = (
            _random_assignment(_NON_SECRET_NAMES, random) if draw < 0.65 else ("", "")
        )
    suffix += random.choice(
        ["", "", "", ",", ".", ";", ")", random.choice("!#$%&*") * 3]
    )
    return prefix + value + suffix, [(len(prefix), len(prefix + value))] * is_secret


def _random_assignment(names: Sequence[str], random: Random) -> tuple[str, str]:
    name = random.choice([str.lower, str.lower, str.upper, str.title])(
        random.choice(names)
    )
    prefix = random.choice(_ASSIGNMENT_TEMPLATES).format(name)
    return prefix, prefix[-1] if prefix[-1] in "\"'" else ""


def _random_string(
    random: Random, alphabet: str, min_len: int, max_len: int = 0
) -> str:
    return "".join(
        random.choices(alphabet, k=random.randint(min_len, max_len or min_len))
    )


def _random_key(random: Random) -> str:
    alphabets = (
        _HEX,
        _HEX.upper(),
        _ALPHANUMERIC,
        _ALPHANUMERIC + "+/",
        _ALPHANUMERIC + "-_",
    )
    body = _random_string(random, random.choice(alphabets), 16, 60).strip("+/-_")
    return body + random.choice(["", "", "", "", "=", "=="])


def _random_password(random: Random) -> str:
    halves = [
        _random_string(random, _ALPHANUMERIC + string.digits, 4, 9) for _ in range(2)
    ]
    return random.choice(["", "", *"!#$%&*@-_"]).join(halves)


def _random_api_token(random: Random) -> str:
    draw = random.random()
    if draw < 0.15:
        return random.choice(["AKIA", "ASIA"]) + _random_string(
            random, _ALPHANUMERIC.upper(), 16
        )
    if draw < 0.3:
        return ".".join(
            prefix + _random_string(random, _ALPHANUMERIC, 18, 50)
            for prefix in ("eyJ", "eyJ", "")
        )
    return random.choice(["", *_TOKEN_PREFIXES]) + _random_string(
        random, _ALPHANUMERIC, 24, 48
    )


def _random_non_secret(random: Random) -> str:
    """Return a hard negative: a number, address, date, id, rare word or prose about secrets."""

    def digits(min_len: int, max_len: int = 0) -> str:
        return _random_string(random, string.digits, min_len, max_len)

    def word(max_len: int = 9) -> str:
        return _random_string(
            random, string.ascii_lowercase + "é" * (random.random() < 0.2), 2, max_len
        )

    generators = (
        lambda: digits(1, 19),
        lambda: digits(16),
        lambda: ".".join(digits(1, 3) for _ in range(random.randint(2, 4))),
        lambda: f"+{digits(1, 2)} ({digits(3)}) {digits(3)}-{digits(4)}",
        lambda: f"{digits(4)}-{digits(2)}-{digits(2)}T{digits(2)}:{digits(2)}:{digits(2)}Z",
        lambda: f"{word()}.{digits(2)}@{word()}{digits(1)}.{word()}.com",
        lambda: f"https://{word()}.org/{word()}/{word()}-{digits(1, 6)}.html",
        lambda: "-".join(
            _random_string(random, _HEX, length) for length in (8, 4, 4, 4, 12)
        ),
        lambda: word() + "".join(word().title() for _ in range(random.randint(1, 3))),
        lambda: random.choice([str.lower, str.upper, str.title])(
            f"{word(45)} {word(20)}"
        ),
        lambda: " ".join(word(30) for _ in range(8)),
        lambda: f"{word()}_{word()}{digits(0, 3)}",
        lambda: f"{random.choice(_SECRET_NAMES)} {random.choice(['is', word()])} {word()}",
    )
    return random.choice(generators)()
