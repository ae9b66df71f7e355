"""Find candidate credentials in text and extract the features a random forest uses to classify them."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

# Keywords that indicate a credential, a user-chosen password, and a similar-looking non-secret, respectively.
SECRET_WORDS = tuple(
    "apikey auth authorization bearer credential credentials kennwort key pass passcode passphrase passwd password "
    "passwort pin psk pw pwd requirepass secret token".split()
)
PASSWORD_WORDS = tuple(
    "kennwort pass passphrase passwd password passwort psk pw pwd requirepass secret".split()
)
NON_SECRET_WORDS = tuple(
    "build checksum color commit date digest etag file hash host id image integrity md name order path phone ref "
    "revision sha time url user uuid version".split()
)
# Secret keywords that indicate a short numeric code.
PIN_WORDS = ("passcode", "pin")
# Secret keywords that config files separate from their value with only whitespace.
SETTING_WORDS = ("passwd", "password", "requirepass", "secret")
# URL prefixes where the rest of the URL is a credential.
WEBHOOK_URLS = ("discord.com/api/webhooks/", "hooks.slack.com/services/")
# Commands whose -p option takes a password.
LOGIN_COMMANDS = (
    "docker login",
    "mariadb",
    "mongo",
    "mongosh",
    "mysql",
    "mysqladmin",
    "mysqldump",
    "sshpass",
)
# Path keywords that suggest dummy values, generated files and live configuration, respectively.
PATH_WORDS = (
    (
        "doc",
        "docs",
        "example",
        "examples",
        "fixtures",
        "mock",
        "readme",
        "sample",
        "test",
        "tests",
    ),
    ("dist", "lock", "map", "min", "sum", "vendor"),
    (
        "conf",
        "config",
        "credentials",
        "deploy",
        "env",
        "ini",
        "prod",
        "properties",
        "settings",
        "yaml",
    ),
)
# Known prefixes of provider-issued credentials.
ISSUER_PREFIXES = tuple(
    "AKIA ASIA AIza SG. dop_v1_ eyJ ghp_ gho_ ghs_ ghu_ github_pat_ glpat- hf_ npm_ pypi- rk_live_ shpat_ sk- sk_live_ "
    "whsec_ xapp- xoxb- xoxp- ya29.".split()
)
# Words commonly found in placeholders, identifiers and prose about accounts.
PLACEHOLDER_WORDS = frozenset(
    "access account admin api application auth before cache change changed class client code config connection context "
    "create current data database default demo dummy empty enter env environ error example expired factory fake false "
    "field file form from get handler hash header here hidden index input insert invalid item key label length list "
    "load local login main manager message method missing model name never none null number object optional output "
    "page parse password path placeholder private process project provider public read redacted refresh replace "
    "request required reset response result sample secret self server service session settings should store string "
    "system test text this todo token true type undefined unknown update user valid value variable with your".split()
)
# Stop words, which help distinguish a message from a passphrase.
STOP_WORDS = frozenset(
    "a an and are as at be by for if in is it must no not of on or please that the to".split()
)

CANDIDATE_KINDS = (
    "private_key",
    "argument",
    "url_password",
    "named",
    "assigned",
    "token",
)
# Any text that contains a candidate matches this pattern, so non-matching texts can be skipped.
CANDIDATE_PREFILTER = (
    r"[:=]|</|--| -[pu]|[\w+/.-]{16}"
    rf"""|(?i:{"|".join(SECRET_WORDS)}|identified by)(?: is | was |[ (]?["'])"""
    rf"|(?i:{'|'.join(SETTING_WORDS)})[ \t]|login\(|uth\("
)
# Whitespace in a private key block, including escaped newlines when the block is inside a string literal.
_WHITESPACE = r"(?:\s|\\[rn])"
_KEY_LINE = r"[A-Za-z0-9+/]{30,}+=*+"
# A value ends before the next field of a query or connection string, or before a closing tag.
_SAME_FIELD = r"(?![?&;](?:amp;)?[A-Za-z_][\w-]{0,40}=|</)"
# Do not match a URL, nested assignment or key block as a value, since that would hide the candidates inside it.
_NOT_NESTED = r"""(?![\w+:]{1,30}://|[A-Za-z_.-]{1,40}=["']?\w|-----)"""
_AFTER_SECRET_WORD, _AFTER_SETTING_WORD = (
    f"(?i:{'|'.join(f'(?<={word})' for word in words)})"
    for words in (SECRET_WORDS, SETTING_WORDS)
)
_ASSIGNMENT_OPERATOR = rf"""(?:["']?[ \t]{{0,20}}(?:=>|:=|[:=](?!=|//))[ \t]*+ | (?:\(|["'],\ ?)(?=["'])
    | \ (?:(?<=assword\ )(?:for|of|to)\ (?:[\w.@'-]{{1,40}}\ ){{1,3}}?)?
      (?:is|was)(?:\ now)?+:?\ (?!(?:{"|".join(sorted(STOP_WORDS))})\s)
    | (?<=--password)[ ]
    | (?=[ \t]){_AFTER_SETTING_WORD}[ \t]{{1,20}}+
      (?="\w|[A-Za-z][^\s\d=:]{{0,40}}\d|\d{{1,8}}[A-Za-z]))"""
_ISSUER_PREFIX_PATTERN = "|".join(map(re.escape, ISSUER_PREFIXES))
# Tokens may contain slashes, as in base64, but a provider-issued key in a path is matched as a separate token.
_SLASH = rf"/(?!(?={_ISSUER_PREFIX_PATTERN})[\w+/.-]{{16}})"
_TOKEN = rf"""(?![.-])(?:[\w+.-]|{_SLASH}){{15,}}(?:[\w+]|{_SLASH})(?:={{1,2}}+(?!["']?\w))?"""
_LONG_TOKEN = re.compile(rf"(?<![\w+])(?=[\w+/.-]{{16}}){_TOKEN}", re.ASCII)
_CANDIDATE = re.compile(
    rf"""
      PRIVATE\ KEY(?:\ BLOCK)?-----{_WHITESPACE}*+(?:[\w-]{{1,20}}:\ [^\n\\]{{1,100}}{_WHITESPACE}++){{0,4}}
      (?P<private_key>
          {_KEY_LINE}(?:{_WHITESPACE}++{_KEY_LINE})*+
          (?:(?:{_WHITESPACE}++[A-Za-z0-9+/=]++){{1,2}}(?={_WHITESPACE}*+-----END))?
      )
    | ://[^\s:/@]*:(?P<url_password>[^\s/]+)@
    | (?={_ASSIGNMENT_OPERATOR}){_AFTER_SECRET_WORD}{_ASSIGNMENT_OPERATOR}["'`]?(?:(?:Bearer|Basic)\ )?{_NOT_NESTED}
      (?P<named>
          (?<=")(?:{_SAME_FIELD}[^\n"])++(?=")
        | (?<=')(?:{_SAME_FIELD}[^\n'])++(?=')
        | (?:{_SAME_FIELD}[.,;)]*+{_SAME_FIELD}[^\s"'`,;.)])++
      )
    | (?:=>|[:=](?!//|>)|>(?=[^\s<>]+</)|(?<!-)--[A-Za-z][\w-]{{1,40}}\ )
      [ \t]*["']?(?:(?:Bearer|Basic)\ )?{_NOT_NESTED}
      (?P<assigned>
          (?<=")(?:{_SAME_FIELD}[^\s"]){{6,}}+(?=")
        | (?<=')(?:{_SAME_FIELD}[^\s']){{6,}}+(?=')
        | {_SAME_FIELD}[^\s"'`,;=](?:[.)]*+{_SAME_FIELD}[^\s"'`,;.)]){{5,}}+
      )
    | (?<![\w+.-])(?=[\w+/.-]{{16}})(?={_ISSUER_PREFIX_PATTERN}|[\w+.-]*\d|(?<!/)[\w+/.-]*\d)
      (?P<token>{_TOKEN})
    """,
    re.VERBOSE | re.ASCII,
)
# A credential identified only by its position in a command, SQL statement, login call or URL.
_ARGUMENT = re.compile(
    rf"""
    \b(?: (?:{"|".join(map(re.escape, LOGIN_COMMANDS))})(?:\ [^\n|;&]{{0,200}}?)??\ -p(?:\ (?!-))?
        | curl(?:\ [^\n|;&]{{0,200}}?)??\ (?:-u|--user)\ ["']?[^\s:]{{1,60}}:
        | (?i:identified\ by|password)\ (?=')
        | (?:(?<=login)|(?<=[Aa]uth)=?)\([^\n(),]{{1,80}},\ ?(?=["'])
        | {"|".join(map(re.escape, WEBHOOK_URLS))}
    )["']?((?<=")[^\n"]++(?=") | (?<=')[^\n']++(?=') | [^\s"'`]++)
    """,
    re.VERBOSE | re.ASCII,
)
_ARGUMENT_MARKERS = (
    *LOGIN_COMMANDS,
    *WEBHOOK_URLS,
    "curl",
    " '",
    "login(",
    "uth(",
    "uth=(",
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_BEFORE_SECRET_SUFFIX = re.compile(
    rf"\A.+(?=(?:{'|'.join(word for word in SECRET_WORDS if len(word) > 4)})\Z)"
)
# Trailing digits and symbols that users commonly append to a word to form a password.
_PASSWORD_SUFFIX = re.compile(r"[0-9!?#$*@]*\Z")
# An environment variable assignment, whose value is a literal even without quotes.
_VARIABLE = re.compile(r"[A-Z](?:=|: )\Z")
_CONTEXT_CHARS, _CONTEXT_WORDS = 60, 4


@dataclass(frozen=True)
class Candidate:
    """A text span that may be a secret, as zero-based code point offsets with an exclusive end."""

    start: int
    end: int
    kind: str


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield private keys, URL and command passwords, assigned values and long tokens, in order and without overlap.

    An assigned value follows an assignment operator, is the content of an XML element, or is a CLI option's argument.
    A value after a secret keyword is *named*: it may have any length, follow "is", contain spaces if quoted, or be a
    quoted call argument. After one of ``SETTING_WORDS``, whitespace alone is a valid separator if the value is quoted
    or mixes letters and digits. A long token requires an issuer prefix, a digit, or a nearby secret keyword.
    """
    offset = 0
    for match in (
        _ARGUMENT.finditer(text)
        if any(marker in text for marker in _ARGUMENT_MARKERS)
        else ()
    ):
        yield from _find_value_candidates(text, offset, match.start(1))
        yield Candidate(*match.span(1), "argument")
        offset = match.end(1)
    yield from _find_value_candidates(text, offset, len(text))


def candidate_features(
    text: str, candidate: Candidate, path: str, dictionary: frozenset[str]
) -> list[float]:
    """Compute features from length, character composition and transitions, dictionary coverage, path and context."""
    value = text[candidate.start : candidate.end]
    length = len(value)
    char_classes = [
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.isalpha() else "."
        )
        for char in value
    ]
    transitions = Counter(a + b for a, b in pairwise(char_classes))
    before, after = _context_words(text, candidate)
    path_tokens = set(_split_identifiers(path))
    features = [
        length,
        CANDIDATE_KINDS.index(candidate.kind),
        value.startswith(ISSUER_PREFIXES),
        candidate.kind not in ("assigned", "token")
        or any(word in SECRET_WORDS for word in before),
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(char_classes.count(char_class) / length for char_class in "9Aa."),
        *(
            sum(map(value.count, symbols))
            for symbols in (".", "-", "/", "<{[(", "_", " ", "\\%:")
        ),
        *(char_class in char_classes for char_class in "9Aa"),
        *("9Aa.".index(char_classes[position]) for position in (0, -1)),
        len(_PASSWORD_SUFFIX.search(value[-8:])[0]),
        sum(
            word in STOP_WORDS or word in SECRET_WORDS for word in value.lower().split()
        ),
        *(
            delimiter
            in text[max(candidate.start - 1, 0) : candidate.start].replace("'", '"')
            for delimiter in '" '
        ),
        _VARIABLE.search(text[max(candidate.start - 3, 0) : candidate.start])
        is not None,
        sum(count for (a, b), count in transitions.items() if a != b) / length,
        (transitions["9a"] + transitions["a9"] + transitions["9A"] + transitions["A9"])
        / length,
        transitions["aA"] / length,
        sum(0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(value)) / length,
        value.lower() in dictionary,
        *(
            _dictionary_coverage(value.lower(), words)
            for words in (dictionary, PLACEHOLDER_WORDS)
        ),
        *(
            _keyword_distance(before, keywords)
            for keywords in (PASSWORD_WORDS, PIN_WORDS)
        ),
        *(not path_tokens.isdisjoint(keywords) for keywords in PATH_WORDS),
        *(
            _keyword_distance(context, keywords)
            for context in (before, after)
            for keywords in (SECRET_WORDS, NON_SECRET_WORDS)
        ),
    ]
    return [float(feature) for feature in features]


def _find_value_candidates(text: str, offset: int, stop: int) -> Iterator[Candidate]:
    """Yield the candidates in ``text[offset:stop]``, a range that contains no ``argument`` candidates."""
    for match in _CANDIDATE.finditer(text, offset, stop):
        start, end = match.span(match.lastgroup)
        yield from _find_tokens_near_keywords(text, offset, start)
        yield Candidate(start, end, match.lastgroup)
        offset = end
    yield from _find_tokens_near_keywords(text, offset, stop)


def _find_tokens_near_keywords(text: str, start: int, end: int) -> Iterator[Candidate]:
    """Yield long tokens near a secret keyword. Runs only between other candidates, so a name cannot hide its value."""
    for match in _LONG_TOKEN.finditer(text, start, end):
        candidate = Candidate(*match.span(), "token")
        if any(
            word in SECRET_WORDS
            for context in _context_words(text, candidate)
            for word in context
        ):
            yield candidate


def _context_words(text: str, candidate: Candidate) -> tuple[list[str], list[str]]:
    """Return the words before and after a candidate, nearest first."""
    before = _split_identifiers(
        text[max(candidate.start - _CONTEXT_CHARS, 0) : candidate.start]
    )[::-1]
    after = _split_identifiers(text[candidate.end : candidate.end + _CONTEXT_CHARS])
    return before[:_CONTEXT_WORDS], after[:_CONTEXT_WORDS]


def _split_identifiers(text: str) -> list[str]:
    """Split identifiers in any case style into lowercase words.

    A word that ends in a long secret keyword, such as PGPASSWORD, is normalised to that keyword.
    """
    return [
        _BEFORE_SECRET_SUFFIX.sub("", word.lower()) for word in _NAME_WORD.findall(text)
    ]


def _keyword_distance(context: list[str], keywords: tuple[str, ...]) -> int:
    return next(
        (distance for distance, word in enumerate(context) if word in keywords),
        _CONTEXT_WORDS,
    )


def _dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of a value covered by dictionary words of 3 to 12 letters, using greedy longest match."""
    covered = position = 0
    while position < len(value):
        lengths = range(min(12, len(value) - position), 2, -1)
        length = next(
            (
                length
                for length in lengths
                if value[position : position + length] in dictionary
            ),
            0,
        )
        covered += length
        position += length or 1
    return covered / len(value)
