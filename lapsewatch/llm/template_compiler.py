"""Compile a chat template's syntax tree into Python closures after constant folding.

No source code is generated or evaluated. Templates can access only strings, numbers, tuples and
dicts, and can use only the operations listed here. ``a.b`` is a key lookup, never attribute access.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from lapsewatch.llm.template_syntax import Node, TemplateError, parse

# A segment of rendered text and a flag for whether the model should generate it.
Piece = tuple[str, bool]
Renderer = Callable[[Mapping, list[Piece]], None]


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    is_index = isinstance(container, (str, tuple)) and isinstance(key, int)
    return (
        container[key] if is_index and -len(container) <= key < len(container) else None
    )


_OPERATIONS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "[]": _get_item,
    "list": lambda *items: items,
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|length": len,
    "|lower": lambda value: _to_text(value).lower(),
    "|tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "|trim": lambda value: _to_text(value).strip(),
    "|upper": lambda value: _to_text(value).upper(),
}


def fold_constants(node: Node, constants: Mapping[str, object]) -> Node:
    """Evaluate expressions that do not depend on the conversation and eliminate dead branches."""
    if node.kind == "for":
        constants = {
            name: constants[name] for name in constants.keys() - {node.value, "loop"}
        }
    children = tuple(fold_constants(child, constants) for child in node.children)
    match node.kind:
        case "name" if node.value in constants:
            return Node("constant", constants[node.value])
        case "apply" if node.value not in _OPERATIONS:
            raise TemplateError(f"there is no filter '{node.value[1:]}'")
        case "apply" if all(child.kind == "constant" for child in children):
            try:
                return Node(
                    "constant",
                    _OPERATIONS[node.value](*(child.value for child in children)),
                )
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(
                    f"'{node.value}' cannot be applied: {error}"
                ) from error
        case "choose" if children[0].kind == "constant":
            return children[1] if children[0].value else children[2]
        case "block":
            children = _flatten_statements(children)
    return replace(node, children=children)


def _constant_text(statement: Node) -> str | None:
    is_constant = (
        statement.kind == "output" and statement.children[0].kind == "constant"
    )
    return _to_text(statement.children[0].value) if is_constant else None


def _flatten_statements(statements: tuple[Node, ...]) -> tuple[Node, ...]:
    """Flatten nested blocks and merge adjacent constant outputs."""
    flattened: list[Node] = []
    for node in statements:
        for statement in node.children if node.kind == "block" else (node,):
            text = _constant_text(statement)
            if text and flattened and _constant_text(flattened[-1]):
                merged = Node("constant", _constant_text(flattened.pop()) + text)
                statement = Node("output", children=(merged,))
            if text != "":
                flattened.append(statement)
    return tuple(flattened)


def _compile_expression(
    node: Node, bound_names: set[str]
) -> Callable[[Mapping], object]:
    operands = [_compile_expression(child, bound_names) for child in node.children]
    match node.kind:
        case "constant":
            return lambda scope: node.value
        case "name" if node.value in bound_names:
            return operator.itemgetter(node.value)
        case "name":
            raise TemplateError(f"'{node.value}' is not known here")
        case "choose":
            condition, if_true, if_false = operands
            return lambda scope: if_true(scope) if condition(scope) else if_false(scope)
    operation = _OPERATIONS[node.value]
    return lambda scope: operation(*[operand(scope) for operand in operands])


def _compile_statement(
    node: Node, bound_names: set[str], is_generated: bool = False
) -> Renderer:
    match node.kind:
        case "output":
            evaluate = _compile_expression(node.children[0], bound_names)
            return lambda scope, out: out.append(
                (_to_text(evaluate(scope)), is_generated)
            )
        case "generation":
            return _compile_statement(node.children[0], bound_names, True)
        case "choose":
            condition = _compile_expression(node.children[0], bound_names)
            if_true, if_false = (
                _compile_statement(child, bound_names, is_generated)
                for child in node.children[1:]
            )
            return lambda scope, out: (if_true if condition(scope) else if_false)(
                scope, out
            )
        case "for":
            raise TemplateError("a template has only one loop over the messages")
    renderers = [
        _compile_statement(child, bound_names, is_generated) for child in node.children
    ]

    def render_block(scope: Mapping, out: list[Piece]) -> None:
        for render in renderers:
            render(scope, out)

    return render_block


@dataclass(frozen=True)
class CompiledTemplate:
    """Renderers for the text before the message loop, a single turn, and the text after the loop.

    A turn depends only on its own message and ``loop``, so the turns of a conversation can be
    rendered on different executors.
    """

    head: Renderer
    turn: Renderer
    tail: Renderer
    message_name: str


def compile_template(source: str, constants: Mapping[str, object]) -> CompiledTemplate:
    """Compile a template, which must have exactly one top-level loop after constant folding."""
    for name, value in constants.items():
        if not isinstance(value, str | int | None):
            raise TemplateError(
                f"the constant '{name}' must be a string, whole number or None"
            )
    statements = fold_constants(parse(source), constants).children
    loop_index = next(
        (i for i, statement in enumerate(statements) if statement.kind == "for"), None
    )
    if loop_index is None:
        raise TemplateError(
            "a template needs '{% for message in messages %}' at its top level"
        )
    loop = statements[loop_index]
    return CompiledTemplate(
        _compile_statement(Node("block", children=statements[:loop_index]), set()),
        _compile_statement(loop.children[0], {loop.value, "loop"}),
        _compile_statement(Node("block", children=statements[loop_index + 1 :]), set()),
        loop.value,
    )
