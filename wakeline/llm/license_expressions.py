"""Evaluate SPDX licence expressions such as ``(MIT OR GPL-2.0+ WITH Classpath-exception-2.0) AND Zlib``.

The value of an expression is how much it restricts reuse, from 0 (not at all) to 1 (no reuse). AND takes the
stricter side, OR the freer one, and WITH eases a copyleft licence if the exception is a known one.
"""

import re
from dataclasses import dataclass

PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.1
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
UNRECOGNISED = 0.7
NON_COMMERCIAL = 0.9
PROPRIETARY = 1.0

# Restriction score for each family of SPDX identifiers; the first matching pattern applies.
_LICENSE_FAMILIES = (
    (r"cc0|unlicense|0bsd|public-domain", PUBLIC_DOMAIN),
    (r"cc-by-n[cd]", NON_COMMERCIAL),
    (r"a?gpl|gfdl|cc-by-sa|eupl|odbl|sspl", COPYLEFT),
    (r"lgpl|mpl|epl|cddl", WEAK_COPYLEFT),
    (r"mit|apache|bsd|isc|zlib|bsl|python|artistic|cc-by", PERMISSIVE),
    (r"proprietary", PROPRIETARY),
)
_EXCEPTIONS = r"(classpath|gcc|llvm|autoconf|bison|font|libtool|linux-syscall)\b"

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


@dataclass(frozen=True)
class LicenseTerms:
    """The ``labels`` of all licenses in an expression, and its ``restriction`` score."""

    labels: frozenset[str]
    restriction: float


def normalize_license_id(identifier: str) -> str:
    """Strip suffixes that do not affect scoring from a lowercase identifier: gpl-3.0-or-later becomes gpl-3."""
    return re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier, count=1)


def get_restriction_score(label: str) -> float:
    """Return the restriction score of a single license."""
    return next(
        (
            score
            for pattern, score in _LICENSE_FAMILIES
            if re.match(rf"({pattern})\b", label)
        ),
        UNRECOGNISED,
    )


def _tokenize(line: str) -> list[str]:
    """Tokenize the expression at the start of a line, ignoring trailing prose or comment markers."""
    tokens, pos = [], 0
    while match := _TOKEN.match(line, pos):
        expects_operator = tokens and tokens[-1] not in (*_PRECEDENCE, "(")
        if expects_operator and match[1] not in (*_PRECEDENCE, ")"):
            break
        tokens.append(match[1])
        pos = match.end()
    return tokens


def to_postfix(tokens: list[str]) -> list[str]:
    """Convert infix tokens to postfix with the shunting-yard algorithm.

    Raises ``ValueError`` unless operands and operators alternate and parentheses are balanced.
    """
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            raise ValueError(f"Unexpected {token!r} in a licence expression.")
        if token == "(":
            operator_stack.append(token)
        elif token == ")" or token in _PRECEDENCE:
            while operator_stack and _PRECEDENCE.get(
                operator_stack[-1], 0
            ) >= _PRECEDENCE.get(token, 1):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
            elif not operator_stack or operator_stack.pop() != "(":
                raise ValueError(
                    "A licence expression closes a bracket that it did not open."
                )
        else:
            output.append(token)
        expects_operand = token in _PRECEDENCE or token == "("
    if expects_operand or "(" in operator_stack:
        raise ValueError("A licence expression ends too early.")
    return output + operator_stack[::-1]


def evaluate_expression(line: str) -> LicenseTerms:
    """Evaluate the lowercase expression at the start of ``line``. Raises ``ValueError`` if it is malformed."""
    postfix = to_postfix(_tokenize(line))
    labels = set()
    stack = []
    for token, next_token in zip(postfix, [*postfix[1:], None]):
        if next_token == "with":
            if token in _PRECEDENCE:
                raise ValueError("WITH must be followed by the name of an exception.")
            if re.match(_EXCEPTIONS, token) and stack[-1] == COPYLEFT:
                stack[-1] = WEAK_COPYLEFT
        elif token in ("and", "or"):
            stack.append((max if token == "and" else min)(stack.pop(), stack.pop()))
        elif token != "with":
            labels.add(normalize_license_id(token))
            stack.append(get_restriction_score(token))
    return LicenseTerms(frozenset(labels), stack[0])
