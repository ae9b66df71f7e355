"""Synthetic labelled findings to bootstrap training, for teams that have no reviewed findings of their own yet.

Secrets are randomly generated in typical machine-generated and user-chosen formats. None is a real credential. Some
false positives are generated the same way. The rest are pattern matches in real code and documentation, taken from
Python standard library packages that ship with every installation.
"""

import random
import re
import string
import sysconfig
import uuid
from collections import Counter
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from trailmill.llm.secret_candidates import (
    PIN_WORDS,
    NON_SECRET_WORDS,
    WEBHOOK_URLS,
    ISSUER_PREFIXES,
    STOP_WORDS,
    LOGIN_COMMANDS,
    PASSWORD_WORDS,
    PATH_WORDS,
    PLACEHOLDER_WORDS,
    SECRET_WORDS,
    SETTING_WORDS,
    find_candidates,
)
from trailmill.schemas import literal_table

NON_SECRET_PACKAGES = (
    "asyncio collections ctypes email http importlib json logging multiprocessing pydoc_data re tomllib unittest "
    "urllib xml xmlrpc zipfile zoneinfo"
).split()
FINDINGS_SCHEMA = "path string, text string, value string, is_secret boolean"
_HEX = "0123456789abcdef"
_CAPITALS = string.ascii_uppercase + string.digits
_BASE62 = string.ascii_letters + string.digits
_ALPHABETS = (
    string.digits,
    _HEX,
    _HEX,
    _HEX.upper(),
    _CAPITALS,
    _BASE62,
    _BASE62 + "+/",
    _BASE62 + "-_",
)
_CAPITAL_PREFIXES = tuple(
    prefix for prefix in ISSUER_PREFIXES if prefix.isalpha() and prefix.isupper()
)
_ASSIGNMENTS = (
    "{}={}",
    '{} = "{}"',
    "{}: {}",
    '"{}": "{}",',
    "export {}='{}'",
    "'{}' => '{}'",
    "<{0}>{1}</{0}>",
    '<add name="{}" value="{}"/>',
    "--{} {}",
    "/list?user=me&{}={}&page=2",
    "Host=db;{}={};User=me",
    "connect({}='{}', port=80)",
    'set_{}("{}")',
    "define('{}', '{}');",
)
_WORDS = sorted(PLACEHOLDER_WORDS)
_NEUTRAL_WORDS = sorted(PLACEHOLDER_WORDS.difference(SECRET_WORDS, NON_SECRET_WORDS))
# Secret keywords that are also common in code unrelated to credentials.
_AMBIGUOUS_WORDS = ("auth", "key", "token")


def generate_synthetic_findings(
    spark: SparkSession, count: int = 9_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``FINDINGS_SCHEMA``, over a third of them secrets. ``text`` is ``value`` in context."""
    draw = random.Random(seed)
    secret_generators = (
        (_make_secret,) * 4 + (_make_password,) * 3 + (_make_plain_password,)
    )
    non_secret_generators = (
        (_make_secret_lookalike,) * 3
        + (_make_non_secret_value, _make_technical_value) * 2
        + (_make_plain_name, _make_password_lookalike)
    )
    generators = (
        secret_generators + non_secret_generators + (_sample_corpus_finding,) * 5
    )
    rows = []
    for index in range(count):
        generator = generators[index % len(generators)]
        (snippet, value), is_secret = generator(draw), generator in secret_generators
        path_words = draw.choices(
            [*PATH_WORDS, _NEUTRAL_WORDS], [1, 0.2, 3, 8] if is_secret else [2, 1, 1, 8]
        )[0]
        before, after = (
            " ".join(draw.choices(_NEUTRAL_WORDS, k=draw.randrange(4)))
            for _ in range(2)
        )
        rows.append(
            (
                "/".join(draw.choices(path_words, k=2)),
                f"{before} {snippet} {after}".strip(),
                value,
                is_secret,
            )
        )
    return literal_table(spark, rows, FINDINGS_SCHEMA)


@cache
def common_words() -> tuple[str, ...]:
    """Return the words that occur at least three times in ``NON_SECRET_PACKAGES``."""
    counts = Counter(re.findall(r"\b[a-z]{3,12}\b", _load_non_secret_corpus().lower()))
    return tuple(sorted(word for word, count in counts.items() if count >= 3))


@cache
def _load_non_secret_corpus() -> str:
    stdlib_dir = Path(sysconfig.get_path("stdlib"))
    files = sorted(
        path
        for package in NON_SECRET_PACKAGES
        for path in (stdlib_dir / package).rglob("*.py")
    )
    return "\n".join(
        path.read_text("utf-8", "replace")
        for path in files
        if not path.name.startswith("test")
    )


@cache
def _non_secret_findings() -> tuple[list[tuple[str, str]], ...]:
    """Return ``(snippet, value)`` lists for all corpus candidates and for hard negatives (with a digit, or named)."""
    text = _load_non_secret_corpus()
    all_findings = {}
    digit_findings = {}
    named_findings = {}
    for candidate in find_candidates(text):
        value = text[candidate.start : candidate.end]
        all_findings[value] = finding = (
            text[max(candidate.start - 60, 0) : candidate.end + 60],
            value,
        )
        if re.search(r"\d", value):
            digit_findings[value] = finding
        if candidate.kind == "named":
            named_findings[value] = finding
    return tuple(
        list(group.values())
        for group in (all_findings, digit_findings, named_findings)
        if group
    )


def _sample_corpus_finding(draw: random.Random) -> tuple[str, str]:
    return (
        draw.choice(draw.choice(_non_secret_findings()))
        if _non_secret_findings()
        else _make_secret_lookalike(draw)
    )


def _make_non_secret_value(draw: random.Random) -> tuple[str, str]:
    """Generate a non-secret expression, word, number or message in a position where a secret could appear."""
    word = draw.choice(common_words() or _WORDS)
    variant = draw.random()
    if variant < 0.2:
        words = [
            word,
            *draw.choices(_WORDS, k=2),
            *draw.sample(sorted(STOP_WORDS), draw.randint(1, 2)),
        ]
        value = " ".join(draw.sample(words, len(words))).capitalize() + draw.choice(
            ["", ".", ":"]
        )
        return f'{draw.choice(SECRET_WORDS)}: "{value}"', value
    expression = draw.choice(
        ["{}.{}", "{}_{}", "{}({})", "{}[{}]", "self.{}", "${}"]
    ).format(word, draw.choice(_WORDS))
    value = draw.choice(
        [expression, expression, word, word, word.title(), str(draw.randrange(300))]
    )
    if 0.7 < variant <= 0.85:
        value = str(draw.choice([2 ** draw.randint(9, 16), draw.randrange(100_000)]))
        return _format_assignment(draw, _AMBIGUOUS_WORDS, value), value
    if variant > 0.85:
        placeholder = draw.choice(["${}", "<{}>", "{}"]).format(
            draw.choice(PASSWORD_WORDS).upper()
        )
        value = draw.choice([value, placeholder, _random_unknown_word(draw)])
        return _format_command(draw, value), value
    return (_format_statement if variant < 0.4 else _format_assignment)(
        draw, SECRET_WORDS, value
    ), value


def _make_technical_value(draw: random.Random) -> tuple[str, str]:
    """Generate a non-secret containing digits: the name of a standard, resource or file, a constant or an ordinal."""
    first, second = draw.choices(common_words() or _WORDS, k=2)
    number = draw.choice(
        [draw.randrange(20), 2 ** draw.randint(3, 12), draw.randint(1990, 2030)]
    )
    standard = f"{_random_chars(draw, string.ascii_uppercase, 1, 4)}{number % 1_000}"
    ordinal = f"{draw.randrange(30)}{draw.choice(['st', 'nd', 'rd', 'th'])}"
    if draw.random() < 0.35:
        value = draw.choice(
            [
                standard,
                standard.lower(),
                f"{first}{number}",
                f"{first}_{second}{number}",
            ]
        )
        return (
            draw.choice([_format_assignment, _format_assignment, _format_statement])(
                draw, _AMBIGUOUS_WORDS + PIN_WORDS, value
            ),
            value,
        )
    value = draw.choice(
        [
            f"{first}-{second}-{number}{draw.choice(['', '', 'a', 'b'])}",
            f"{first}.{draw.choice([standard, second + str(number)])}",
            f"{draw.choice(['~/.', '/', './', '/etc/'])}{first}/{second}{number}{draw.choice(['', '.pem', '.json'])}",
            "0x" + _random_chars(draw, draw.choice([_HEX, "0178f"]), 2, 8),
            ordinal,
        ]
    )
    return (
        draw.choices(
            [
                _format_assignment(draw, SECRET_WORDS, value),
                _format_setting(draw, value),
            ],
            [6, 1],
        )[0],
        value,
    )


def _make_password_lookalike(draw: random.Random) -> tuple[str, str]:
    """Generate a password-like value assigned to a non-secret name."""
    _, value = _make_password(draw)
    return _format_assignment(draw, (*NON_SECRET_WORDS, *_NEUTRAL_WORDS), value), value


def _make_plain_name(draw: random.Random) -> tuple[str, str]:
    """Generate a letters-only non-secret used as a variable, a word in a sentence or an entry name."""
    value = _random_unknown_word(draw)
    unquoted = draw.choice(["{}={}", "{} = {}", "{}: {}"]).format(
        draw.choice(SECRET_WORDS + PASSWORD_WORDS), value
    )
    snippets = (
        unquoted,
        _format_statement(draw, SECRET_WORDS, value),
        _format_assignment(draw, _AMBIGUOUS_WORDS + PIN_WORDS, value),
    )
    return draw.choices(snippets, [3, 1, 1])[0], value


def _make_plain_password(draw: random.Random) -> tuple[str, str]:
    """Generate a letters-only password that can only be a literal: quoted, or assigned to an environment variable."""
    name = draw.choice(["", draw.choice(_WORDS) + "_"]) + draw.choice(PASSWORD_WORDS)
    value = _random_unknown_word(draw)
    if draw.random() < 0.4:
        return draw.choice(["{}={}", "{}: {}"]).format(name.upper(), value), value
    return (
        draw.choice(
            [
                template
                for template in _ASSIGNMENTS
                if "'{}'" in template or '"{}"' in template
            ]
        ).format(name, value),
        value,
    )


def _make_password(draw: random.Random) -> tuple[str, str]:
    """Generate a typical user password: words with digits or symbols, a short random string, a passphrase or a PIN."""
    dictionary_words = draw.choices(common_words() or _WORDS, k=6)
    words = [
        draw.choice([word, _random_pronounceable_word(draw)[: draw.randint(4, 8)]])
        for word in dictionary_words
    ]
    name = draw.choice(PASSWORD_WORDS)
    variant = draw.random()
    if variant < 0.12:
        value = " ".join(words[: draw.randint(3, 6)]) + draw.choice(
            ["", "", f" {draw.randrange(100)}"]
        )
        return (
            draw.choice(['{} = "{}"', "{}: '{}'", '{}="{}"']).format(name, value),
            value,
        )
    if variant > 0.92:
        value = _random_chars(draw, string.digits, 4, draw.choice([4, 8]))
        return (
            draw.choice(
                [
                    _format_assignment(draw, PIN_WORDS, value),
                    f"{draw.choice(PIN_WORDS)} is {value}",
                ]
            ),
            value,
        )
    if variant < 0.35:
        symbols = draw.choice(["", "", *"!#$%&*@;^"])
        chars = (
            _random_chars(draw, _BASE62, 1, 11)
            + _random_chars(draw, string.digits, 1, 1)
            + words[0][:2].title()
            + symbols
        )
        value = chars[0] + "".join(draw.sample(chars[1:], len(chars) - 1))
    else:
        stem = "".join(
            map(draw.choice([str.lower, str.title]), words[: draw.choice([1, 1, 2, 3])])
        )
        stem = (
            stem.translate(str.maketrans("aeios", "@310$"))
            if draw.random() < 0.2
            else stem
        )
        number = draw.choice(
            [
                draw.randrange(100),
                draw.randrange(1_000),
                draw.randint(1950, 2030),
                123,
                1234,
            ]
        )
        value = f"{stem}{draw.choice([*[''] * 8, '@', '#'])}{number}{draw.choice(['', '', '', '!', '!', '$', '?'])}"
    url = f"{draw.choice(['amqp', 'https', 'mysql'])}://{words[5]}:{value}@{words[4]}/{words[3]}"
    keyword_snippets = (
        _format_assignment(draw, (name,), value),
        _format_statement(draw, (name, "password"), value),
        _format_setting(draw, value),
    )
    return (
        draw.choices(
            [*keyword_snippets, url, _format_command(draw, value)], [4, 1, 1, 1, 1.5]
        )[0],
        value,
    )


def _make_secret(draw: random.Random) -> tuple[str, str]:
    variant = draw.random()
    if variant < 0.3:
        prefix = draw.choice(
            draw.choices([ISSUER_PREFIXES, _CAPITAL_PREFIXES], [5, 1])[0]
        )
        alphabet, length_range = (
            (_CAPITALS, (16, 16))
            if prefix in _CAPITAL_PREFIXES
            else ("._-" + _BASE62, (20, 70))
        )
        # Oversample keys without digits, which are otherwise too rare for the model to learn.
        value = prefix + _random_chars(
            draw,
            alphabet.rstrip(string.digits) if draw.random() < 0.3 else alphabet,
            *length_range,
        )
        return (
            value
            if draw.random() < 0.7
            else _format_assignment(draw, SECRET_WORDS + NON_SECRET_WORDS, value)
        ), value
    if variant < 0.35:
        value = "\n".join(
            _random_chars(draw, _BASE62 + "+/", 64, 64)
            for _ in range(draw.randint(1, 8))
        )
        return f"-----BEGIN PRIVATE KEY-----\n{value}\n-----END PRIVATE KEY-----", value
    if variant < 0.37:
        value = "/".join(
            [
                *(
                    _random_chars(draw, _CAPITALS, 9, 18)
                    for _ in range(draw.randint(1, 2))
                ),
                _random_string(draw),
            ]
        )
        return f"https://{draw.choice(WEBHOOK_URLS)}{value}", value
    if variant < 0.42:
        value = _random_chars(draw, _BASE62, 8, 24)
        return f"postgres://{draw.choice(_WORDS)}:{value}@db.example.com", value
    if variant < 0.55:
        symbols, length_range = draw.choices(
            [("!#$%&*@", (8, 20)), ("!#$%^*@(-_+", (24, 70))], [2, 1]
        )[0]
        value = _random_chars(
            draw,
            draw.choice([_BASE62, _BASE62, _CAPITALS.lower()]) + symbols,
            *length_range,
        )
        return _format_assignment(draw, SECRET_WORDS, value), value
    if variant < 0.67:
        value = _random_chars(
            draw,
            draw.choice([string.ascii_letters, _BASE62 + "+/"]),
            16,
            draw.choice([24, 64]),
        )
        return _format_prose(draw, SECRET_WORDS, value), value
    if variant < 0.73:
        # Oversample short hexadecimal passwords, which can resemble numbers or sequential characters.
        value = _random_chars(draw, _HEX + string.digits * draw.randrange(4), 12, 24)
        return _format_assignment(draw, SECRET_WORDS, value), value
    value = _random_string(draw)
    return _format_with_keyword(draw, SECRET_WORDS, value), value


def _make_secret_lookalike(draw: random.Random) -> tuple[str, str]:
    variant = draw.random()
    if variant < 0.35:
        value = (
            _random_string(draw)
            if draw.random() < 0.85
            else str(uuid.UUID(int=draw.getrandbits(128)))
        )
        return (
            value
            if draw.random() < 0.3
            else _format_with_keyword(draw, NON_SECRET_WORDS, value)
        ), value
    words = draw.choices(_WORDS, k=draw.randint(2, 4))
    if variant < 0.6:
        value = draw.choice(
            [
                draw.choice(["_", "-", ".", ""]).join(words),
                "".join(map(str.title, words)) + draw.choice(["", "", "2"]),
                draw.choice(["{}", "<{}>", "${{{}}}"]).format("_".join(words).upper()),
                draw.choice(["", *ISSUER_PREFIXES])
                + draw.choice("xX*0") * draw.randint(8, 36),
                draw.choice([string.ascii_lowercase, string.digits * 3, _HEX * 2])[
                    : draw.randint(8, 26)
                ],
                words[0] + draw.choice(["me", "it", "here"]),
            ]
        )
        url = f"postgres://user:{value}@localhost"
        return (
            url
            if draw.random() < 0.1
            else _format_assignment(draw, SECRET_WORDS, value)
        ), value
    if variant < 0.7:
        # Prose about credentials also contains long words, identifiers and paths, some of them out of vocabulary.
        words = [
            draw.choice([word, _random_pronounceable_word(draw)])
            for word in [*words, draw.choice(_WORDS)]
        ]
        path = (
            draw.choice(["", "/", "https://example.com/"])
            + "/".join(words)
            + draw.choice(["", "/v2", "2.html"])
        )
        value = draw.choice(
            [
                draw.choice(["_", "-", ".", ""]).join(words),
                "".join(map(str.title, words)),
                path,
            ]
        )
        return _format_prose(draw, SECRET_WORDS, value), value
    value = draw.choice(
        [
            _random_chars(draw, string.digits, 13, 19),
            "-".join(_random_chars(draw, string.digits, 3, 4) for _ in range(4)),
            ".".join(str(draw.randrange(256)) for _ in range(4)),
            f"{_random_chars(draw, string.ascii_lowercase, 4, 22)}.{draw.randrange(100)}@mail{draw.randrange(10)}.example.com",
            f"{'/'.join(words)}/v{draw.randrange(20)}.html",
            f"{draw.randint(1990, 2030)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}T{draw.randint(10, 23)}0000Z",
        ]
    )
    return (
        value
        if draw.random() < 0.6
        else _format_assignment(draw, NON_SECRET_WORDS, value)
    ), value


def _format_with_keyword(
    draw: random.Random, names: tuple[str, ...], value: str
) -> str:
    return (_format_prose if draw.random() < 0.2 else _format_assignment)(
        draw, names, value
    )


def _format_command(draw: random.Random, value: str) -> str:
    command = draw.choice(LOGIN_COMMANDS)
    user = draw.choice(_NEUTRAL_WORDS)
    option = draw.choice(["-p{}", "-p{}", "-p {}", "-p '{}'"])
    statement = draw.choice(["IDENTIFIED BY '{}';", "WITH PASSWORD '{}';"])
    templates = (
        f"{command} {option}",
        f"{command} -u {user} {option}",
        f"curl -u {user}:{{}}",
        f"USER {user} {statement}",
    )
    call = draw.choice(
        ['{}.login("{}", "{{}}")', "{}(auth=('{}', '{{}}'))", "{}Auth({}, '{{}}')"]
    )
    return draw.choice(
        [*templates, call.format(draw.choice(_NEUTRAL_WORDS), user)]
    ).format(value)


def _format_setting(draw: random.Random, value: str) -> str:
    return draw.choice(["{} {}", "{} {}", '{} "{}"']).format(
        draw.choice(SETTING_WORDS), value
    )


def _format_statement(draw: random.Random, names: tuple[str, ...], value: str) -> str:
    name = draw.choice(names)
    purpose = " ".join(["for", *draw.choices(_NEUTRAL_WORDS, k=draw.randint(1, 3))])
    return (
        f"{name} {purpose} is {value}"
        if name == "password" and draw.random() < 0.5
        else f"{name} is {value}"
    )


def _format_prose(draw: random.Random, names: tuple[str, ...], value: str) -> str:
    return f"{draw.choice(names)} {draw.choice(['', '', 'is ', 'is ', 'is now ', 'for it is '])}{value}"


def _format_assignment(draw: random.Random, names: tuple[str, ...], value: str) -> str:
    name = draw.choice(["", "", draw.choice(_WORDS) + "_"]) + draw.choice(names)
    return draw.choice(_ASSIGNMENTS).format(draw.choice([name, name.upper()]), value)


def _random_string(draw: random.Random) -> str:
    return _random_chars(draw, draw.choice(_ALPHABETS), 12, draw.choice([24, 64]))


def _random_unknown_word(draw: random.Random) -> str:
    """Generate an out-of-vocabulary word, which may contain a dictionary word as a substring."""
    parts = [
        _random_pronounceable_word(draw)[: draw.randint(3, 7)],
        draw.choice(
            [draw.choice(common_words() or _WORDS), _random_pronounceable_word(draw)]
        ),
    ]
    return "".join(part[:7] for part in draw.sample(parts, 2))


def _random_pronounceable_word(draw: random.Random) -> str:
    return "".join(
        _random_chars(draw, "bcdfghlmnprst", 1, 2) + draw.choice("aeiou")
        for _ in range(draw.randint(2, 4))
    )


def _random_chars(
    draw: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(draw.choices(alphabet, k=draw.randint(min_length, max_length)))
