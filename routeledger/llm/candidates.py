"""Context-based detection of candidate secrets. `novelty` decides which ones are real secrets.

Candidates appear after a sensitive name, in URL or command credentials, or in a PEM block.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# Keywords that may precede a secret.
SENSITIVE_WORDS = (
    "auth",
    "authorization",
    "bearer",
    "credential",
    "key",
    "pass",
    "passphrase",
    "passwd",
    "password",
    "pw",
    "pwd",
    "secret",
    "signature",
    "token",
)
# Affixes that form compounds with those keywords, as in "accesskey" or "dbpass".
_SENSITIVE_AFFIXES = (
    "access account admin api app aws client code crypt db encryption file hash id jwt license"
    " master my o private refresh root session shared signing ssh string user value"
).split()
# Suffixes that are sensitive with any prefix, as in "pgpassword".
_SENSITIVE_SUFFIXES = ("apikey", "passphrase", "passwd", "password", "secret", "token")
# Suffixes of usually harmless names, for which only an assigned value is scored.
_WEAK_SUFFIXES = (
    "cookie",
    "jwt",
    "key",
    "salt",
    "session",
    "session_?id",
    "sid",
    "sig",
)

_ASCII_LOWER = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_REST_OF_NAME = re.compile(f"(?:{'|'.join(SENSITIVE_WORDS)})[\\w-]*+".encode())
_START_OF_PART = re.compile(r"[A-Za-z]{0,24}\Z")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SENSITIVE_PART = re.compile(
    "(?:{0}|{1}){{0,2}}(?:{0})s?(?:{1})?|[a-z]+(?:{2})".format(
        *map("|".join, (SENSITIVE_WORDS, _SENSITIVE_AFFIXES, _SENSITIVE_SUFFIXES))
    )
)
_WEAK_NAME = re.compile(
    rf"""(?:{'|'.join(_WEAK_SUFFIXES)})(?=["']?[ \t]*\Z)""", re.IGNORECASE
)
_ASSIGNMENT_OPERATOR = r"""[:=](?=[ \t]*+["']?[!-~]{%d})"""

_CLI_OPTION = re.compile(r"--\w[\w-]*\Z")
_NAME_VALUE_SEPARATOR = re.compile(
    r"""\\?["'\]]*+ (?: >                                  # the end of the name, or of its tag
        | [ \t]*+ (?::[ \t]*+\w++[ \t]*+(?==))?            # a type
          (?::=?|=>?) [\s\[(|]*+ (?:-[ \t]++)?             # a sign, and the start of a list
          (?:(?i:basic|token)[ \t]++)?                     # the scheme of a request's header
        | [\s,]++ ["']?value["']? [ \t]*+ [:=] [ \t]*+     # a field of its own for the value
        | [ \t]++ is[ \t]++ | (?<=(?i:bearer))[ \t]++ | (?P<space>[ \t]++) )
    (?P<quote>[bru]?\\?["'`])?""",
    re.ASCII | re.VERBOSE,
)
_LIST_VALUE_SEPARATOR = re.compile(
    r"""["'`]?(?:[ \t]*+,\s*+|\s++-[ \t]++)(?P<quote>["'`])?"""
)
_QUOTED = r"""[!#-&(-\[\]-_a-~]{%d,}+(?=\\?["'`])"""
_BARE = r"(?<![\\\w+/.-])[\w+/-][\w+/.-]{%d,}(?<!\.)={0,2}"
# An ampersand terminates a value only when it starts the next URL query parameter.
_BARE_VALUE = r"(?:[\w+/.!?@#$%%^*~-]|&(?!\w{1,40}[=;])){%d,}(?<![.!?])={0,2}"
# Passwords in URLs, shell commands and SQL statements, then tokens passed as a URL username.
_PASSWORDS = tuple(
    re.compile(pattern)
    for pattern in (
        r"://[^\s/:@]*+:(?!\d{2,5}/)([^\s:@]++(?:@[^\s/:@]*+(?=@))*+)@",
        r"""-(?<!\S-)(?:u|-user)[ =]["']?[\w.@-]{1,64}+:([^\s"']++)""",
        r"""mysql[^\n]{0,200}? -p["']?([^\s"']++)""",
        r"""IDENTIFIED BY ["']([^\s"']++)""",
        r"""identified by ["']([^\s"']++)["'];""",
    )
)
_URL_USER = re.compile(r"://([^\s/:@]++)@")

_PEM_BLOCK = re.compile(
    r"-----BEGIN ([^\n]{1,60}?)-----(?:\s|\\[rn])*+((?:[^-]++|-(?!----))++)-----END"
)
_PEM_WHITESPACE = re.compile(r"(?:\s|[rn]\\)*+")
_FULL_LINE = r"[\w+/-]{32,}+"
_LINE_BREAK = r"""(?:["' \t,+\\]*?(?:\r?\n|(?:\\r)?\\n)){1,2}[ \t>#*+]*+["']?"""
_LINE_END = r"""(?=["' \t,;)]*+(?:\r?\n|\\[rn]|\Z))"""
_LAST_LINE = r"(?:[\w+/-]{4})*(?:[\w+/-]{4}|[\w+/-]{3}=|[\w+/-]{2}==)"
_CONTINUATION_LINES = re.compile(
    rf"(?:{_LINE_BREAK}{_FULL_LINE}{_LINE_END})++(?:{_LINE_BREAK}{_LAST_LINE}{_LINE_END})?"
    rf"|{_LINE_BREAK}{_LAST_LINE}(?<==){_LINE_END}",
    re.ASCII,
)
_FULL_LINES = re.compile(_FULL_LINE, re.ASCII)
_ESCAPED_BREAK = re.compile(r"\\[rn]")


class Candidate(NamedTuple):
    """The span of a possible secret.

    `is_value` is true if it is the value of a sensitive name, rather than just on the same line.
    """

    start: int
    end: int
    is_value: bool

    def payload(self, text: str) -> str:
        """Return the candidate's text, joining its full-length lines if it is line-wrapped."""
        value = _ESCAPED_BREAK.sub("\n", text[self.start : self.end])
        return "\n" in value and "".join(_FULL_LINES.findall(value)) or value


def split_identifiers(text: str) -> Iterator[str]:
    return map(str.lower, _NAME_PART.findall(text))


def is_sensitive(name: str) -> bool:
    return any(map(_SENSITIVE_PART.fullmatch, split_identifiers(name)))


def _sensitive_name_ends(text: str) -> Iterator[int]:
    lowered = text.encode("ascii", "replace").translate(_ASCII_LOWER)
    if any(word.encode() in lowered for word in SENSITIVE_WORDS):
        for name in _REST_OF_NAME.finditer(lowered):
            start = _START_OF_PART.search(
                text, max(name.start() - 24, 0), name.start()
            ).start()
            if is_sensitive(text[start : name.end()]):
                yield name.end()


class CandidateFinder:
    """Finds non-overlapping candidates of at least `least_length` characters, in text order."""

    def __init__(self, least_length: int):
        self._least_length = least_length
        quoted = _QUOTED % least_length
        unquoted = _BARE % (least_length - 1)
        self.strings = re.compile(rf"""(?<=["'`]){quoted}|{unquoted}""", re.ASCII)
        self._bare_value = re.compile(_BARE_VALUE % least_length, re.ASCII)
        self._sign = re.compile(_ASSIGNMENT_OPERATOR % least_length)

    def __call__(self, text: str) -> Iterator[Candidate]:
        finders = (
            self._after_names,
            self._after_lesser_names,
            self._in_logins,
            self._armoured,
        )
        candidates = [candidate for finder in finders for candidate in finder(text)]
        position = 0
        for start, end, is_value in sorted(
            candidates, key=lambda c: (c.start, -c.end, not c.is_value)
        ):
            if end - (start := max(start, position)) >= self._least_length:
                continuation = _FULL_LINES.fullmatch(
                    text, start, end
                ) and _CONTINUATION_LINES.match(text, end)
                position = continuation.end() if continuation else end
                yield Candidate(start, position, is_value)

    def _after_names(self, text: str) -> Iterator[Candidate]:
        """Yield the values of each sensitive name, plus candidates on the rest of its line."""
        line_end = list_end = 0
        for name_end in _sensitive_name_ends(text):
            separator = name_end >= list_end and _NAME_VALUE_SEPARATOR.match(
                text, name_end
            )
            is_option = _CLI_OPTION.search(text, max(name_end - 40, 0), name_end)
            is_value = bool(separator and (is_option or not separator["space"]))
            while separator and (value := self._value_after(separator)):
                yield Candidate(*value.span(), is_value)
                separator = _LIST_VALUE_SEPARATOR.match(text, list_end := value.end())
            if name_end >= line_end:
                line_end = text.find("\n", name_end) % (len(text) + 1)
                for match in self.strings.finditer(text, name_end, line_end):
                    yield Candidate(*match.span(), is_value=False)
                if next_line := _FULL_LINES.match(text, line_end + 1):
                    yield Candidate(*next_line.span(), is_value=False)

    def _after_lesser_names(self, text: str) -> Iterator[Candidate]:
        for operator in self._sign.finditer(text):
            name = _WEAK_NAME.search(
                text, max(operator.start() - 24, 0), operator.start()
            )
            separator = name and _NAME_VALUE_SEPARATOR.match(text, name.end())
            if separator and (value := self._value_after(separator)):
                yield Candidate(*value.span(), is_value=False)

    def _value_after(self, separator: re.Match) -> re.Match | None:
        return (self.strings if separator["quote"] else self._bare_value).match(
            separator.string, separator.end()
        )

    def _in_logins(self, text: str) -> Iterator[Candidate]:
        for pattern in (*_PASSWORDS, _URL_USER):
            for match in pattern.finditer(text):
                yield Candidate(*match.span(1), is_value=pattern is not _URL_USER)

    def _armoured(self, text: str) -> Iterator[Candidate]:
        """Yield PEM key bodies that consist mostly of long lines, which rules out source code."""
        for block in _PEM_BLOCK.finditer(text):
            label, body = block.groups()
            if is_sensitive(label) and 2 * len(
                "".join(_FULL_LINES.findall(body))
            ) > len(body):
                trailing_whitespace = _PEM_WHITESPACE.match(body[::-1]).end()
                yield Candidate(
                    block.start(2), block.end(2) - trailing_whitespace, is_value=True
                )
