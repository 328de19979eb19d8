"""Parser for chat templates, which use a small, sandboxed subset of Jinja.

Supported tags are ``{{ value }}``, ``{% if %}`` with ``elif`` and ``else``,
``{% for name in messages %}``, ``{% generation %}`` and ``{# comments #}``. A ``-`` inside a tag
delimiter strips the whitespace on that side. Expressions support strings, integers, ``true``,
``false``, ``none``, lists, variables, ``a.b``, ``a[b]``, ``a | filter``, ``% + - ~``, comparisons,
``in``, ``not``, ``and``, ``or`` and ``a if b else c``. Function calls, assignments and other loops
are not supported.
"""

from __future__ import annotations

import ast
import re
from collections import deque
from dataclasses import dataclass

_STRING = r"""(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""
_TAG = re.compile(
    rf"\{{(?:#.*?#|(?P<kind>[{{%])(?P<left>-?)"
    rf"(?P<code>(?:{_STRING}|[^'\"])*?)(?P<right>-?)[}}%])\}}",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)
_LITERALS = {"true": True, "false": False, "none": None}
# Operators from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("~", "+", "-"),
    ("%",),
)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature the sandbox does not allow."""


@dataclass(frozen=True)
class Node:
    """A syntax tree node.

    Expression kinds are 'constant', 'name', 'apply' (an operator or filter) and 'choose' (a
    condition and two branches). Statement kinds are 'output', 'block', 'generation', 'for' and
    also 'choose'.
    """

    kind: str
    value: object = None
    children: tuple[Node, ...] = ()


def _apply_node(name: str, *operands: Node) -> Node:
    return Node("apply", name, operands)


class _Tag:
    """Recursive descent parser for the tokens of a single tag."""

    def __init__(self, code: str):
        self._code = code.strip()
        self._tokens = deque(_TOKEN.findall(code))

    def error(self, expected: str) -> TemplateError:
        return TemplateError(f"expected {expected} in '{self._code}'")

    def take(self, *accepted: str) -> str | None:
        return (
            self._tokens.popleft()
            if self._tokens and self._tokens[0] in accepted
            else None
        )

    def expect(self, token: str) -> None:
        if not self.take(token):
            raise self.error(f"'{token}'")

    def name(self) -> str:
        if not (self._tokens and self._tokens[0].isidentifier()):
            raise self.error("a name or value")
        return self._tokens.popleft()

    def end(self) -> None:
        if self._tokens:
            raise self.error(f"the end instead of '{self._tokens[0]}'")

    def last_value(self) -> Node:
        expr = self._value()
        self.end()
        return expr

    def _value(self) -> Node:
        expr = self._operation(0)
        if not self.take("if"):
            return expr
        condition = self._operation(0)
        else_expr = self._value() if self.take("else") else Node("constant")
        return Node("choose", children=(condition, expr, else_expr))

    def _operation(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._suffixed(self._atom())
        if _PRECEDENCE_LEVELS[level] == ("not",):
            negated = self.take("not")
            return (
                _apply_node("not", self._operation(level))
                if negated
                else self._operation(level + 1)
            )
        left = self._operation(level + 1)
        while operator := self.take(*_PRECEDENCE_LEVELS[level]):
            right = self._operation(level + 1)
            if operator in ("and", "or"):
                branches = (right, left) if operator == "and" else (left, right)
                left = Node("choose", children=(left, *branches))
            else:
                left = _apply_node(operator, left, right)
        return left

    def _suffixed(self, expr: Node) -> Node:
        while operator := self.take(".", "[", "|"):
            if operator == "|":
                expr = _apply_node(f"|{self.name()}", expr)
            elif operator == ".":
                expr = _apply_node("[]", expr, Node("constant", self.name()))
            else:
                expr = _apply_node("[]", expr, self._value())
                self.expect("]")
        return expr

    def _atom(self) -> Node:
        if self.take("("):
            expr = self._value()
            self.expect(")")
            return expr
        if self.take("["):
            items = [self._value()]
            while self.take(","):
                items.append(self._value())
            self.expect("]")
            return _apply_node("list", *items)
        if self._tokens and re.fullmatch(
            rf"{_STRING}|0|[1-9][0-9]*", self._tokens[0], re.DOTALL
        ):
            return Node(
                "constant",
                ast.literal_eval(self._tokens.popleft().replace("\n", r"\n")),
            )
        name = self.name()
        return (
            Node("constant", _LITERALS[name])
            if name in _LITERALS
            else Node("name", name)
        )


def _tokenize_template(source: str) -> deque[Node | _Tag]:
    """Split a template into parsed output nodes and unparsed statement tags."""
    segments, offset, strip_next = deque(), 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[offset : tag and tag.start()]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in '{text}'")
        text = text.lstrip() if strip_next else text
        text = text.rstrip() if tag and tag["left"] else text
        segments.append(Node("output", children=(Node("constant", text),)))
        if tag:
            offset, strip_next = tag.end(), tag["right"]
            if tag["kind"] == "{":
                segments.append(
                    Node("output", children=(_Tag(tag["code"]).last_value(),))
                )
            elif tag["kind"] == "%":
                segments.append(_Tag(tag["code"]))
    return segments


def _parse_block(
    segments: deque[Node | _Tag], *terminators: str
) -> tuple[Node, str | None, _Tag | None]:
    """Parse up to a terminator keyword and return the block, the keyword and the rest of its tag."""
    statements = []
    while segments:
        segment = segments.popleft()
        if isinstance(segment, _Tag) and (terminator := segment.take(*terminators)):
            if terminator != "elif":
                segment.end()
            return Node("block", children=tuple(statements)), terminator, segment
        statements.append(
            _parse_statement(segment, segments)
            if isinstance(segment, _Tag)
            else segment
        )
    if terminators:
        raise TemplateError(f"'{terminators[-1]}' is missing")
    return Node("block", children=tuple(statements)), None, None


def _parse_conditional(tag: _Tag, segments: deque[Node | _Tag]) -> Node:
    condition = tag.last_value()
    body, terminator, tag = _parse_block(segments, "elif", "else", "endif")
    if terminator == "elif":
        else_body = _parse_conditional(tag, segments)
    else:
        else_body = (
            _parse_block(segments, "endif")[0]
            if terminator == "else"
            else Node("block")
        )
    return Node("choose", children=(condition, body, else_body))


def _parse_statement(tag: _Tag, segments: deque[Node | _Tag]) -> Node:
    if tag.take("if"):
        return _parse_conditional(tag, segments)
    if tag.take("generation"):
        tag.end()
        return Node(
            "generation", children=(_parse_block(segments, "endgeneration")[0],)
        )
    if not tag.take("for"):
        raise tag.error("'if', 'for' or 'generation'")
    loop_var = tag.name()
    tag.expect("in")
    tag.expect("messages")
    tag.end()
    return Node("for", loop_var, (_parse_block(segments, "endfor")[0],))


def parse(source: str) -> Node:
    """Parse a template into a syntax tree."""
    return _parse_block(_tokenize_template(source))[0]
