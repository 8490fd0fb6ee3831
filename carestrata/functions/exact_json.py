"""Strict JSON parsing with no size, depth or precision limits, for documents that Spark rejects."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable
from decimal import Decimal

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_ESCAPES = {code: f"\\u{code:04X}" for code in range(32)} | {
    ord(character): f"\\{letter}"
    for character, letter in zip('"\\\b\f\n\r\t', '"\\bfnrt')
}
# Numbers with an exponent of four or more digits are not expanded to plain decimal notation.
_HUGE_EXPONENT = re.compile(r"[eE][-+]?0*[1-9][0-9]{3}")


class RawNumber(str):
    """A JSON number stored as its original source text."""


def parse(text: str) -> object:
    """Parse ``text``, raising ``ValueError`` unless it is exactly one JSON value."""
    decoder = json.JSONDecoder(
        parse_int=RawNumber, parse_float=RawNumber, parse_constant=_reject_token
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        return _parse_iteratively(decoder, text)


def _reject_token(token: str) -> None:
    raise ValueError(f"unexpected {token!r} in JSON")


def _parse_iteratively(decoder: json.JSONDecoder, text: str) -> object:
    """Parse with an explicit container stack, using the decoder only for keys and scalars."""
    pos, root = 0, []
    stack: list[dict | list] = [root]

    def peek() -> str:
        nonlocal pos
        pos = _WHITESPACE.match(text, pos).end()
        return text[pos : pos + 1]

    def consume(*expected: str) -> str:
        nonlocal pos
        if (token := peek()) not in expected:
            _reject_token(token)
        pos += 1
        return token

    while True:
        parent = stack[-1]
        if isinstance(parent, dict):
            consume('"')
            key, pos = decoder.raw_decode(text, pos - 1)
            consume(":")
        if (first_char := peek()) in _CLOSING_BRACKETS:
            value = {} if consume(first_char) == "{" else []
            stack.append(value)
        else:
            value, pos = decoder.raw_decode(text, pos)
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)
        if first_char in _CLOSING_BRACKETS and peek() != _CLOSING_BRACKETS[first_char]:
            continue
        while (
            len(stack) > 1
            and consume(",", "}" if type(stack[-1]) is dict else "]") != ","
        ):
            stack.pop()
        if len(stack) == 1:
            consume("")
            return root[0]


def plain(number: str) -> str:
    """Format a number in plain decimal notation, without trailing fractional zeros."""
    if _HUGE_EXPONENT.search(number):
        return number
    digits = f"{Decimal(number):f}"
    digits = digits.rstrip("0").rstrip(".") if "." in digits else digits
    return "0" if digits == "-0" else digits


def compact(value: object, format_number: Callable[[str], str] = plain) -> str:
    """Serialize a parsed value as JSON without whitespace, with keys sorted by code point."""
    # Tuples mark already serialized text, since a parsed value is never a tuple.
    chunks, stack = [], [value]
    while stack:
        match item := stack.pop():
            case tuple():
                chunks += item
            case dict():
                stack.append(("}",))
                for index, key in reversed(list(enumerate(sorted(item)))):
                    stack += [item[key], (":",), key, ("," if index else "",)]
                chunks.append("{")
            case list():
                stack.append(("]",))
                for index in reversed(range(len(item))):
                    stack += [item[index], ("," if index else "",)]
                chunks.append("[")
            case RawNumber():
                chunks.append(format_number(item))
            case str():
                chunks.append(f'"{item.translate(_ESCAPES)}"')
            case _:
                chunks.append(json.dumps(item))
    return replace_lone_surrogates("".join(chunks))


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with ``?``, as Spark does. JSON allows them but UTF-8 does not."""
    return text.encode(errors="replace").decode()
