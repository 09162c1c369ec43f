"""Constant-fold a template's syntax tree and compile it to Python closures.

Source text is never evaluated. Values are strings, numbers, lists and dictionaries, and field
access is always a dictionary lookup, never attribute access.
"""

import json
import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from adweave.llm.template_syntax import (
    Assignment,
    Block,
    Branch,
    Choice,
    Constant,
    Expression,
    Generation,
    Loop,
    Name,
    Operation,
    Output,
    Statement,
    TemplateError,
)

# During folding, each defined name maps to a constant, or to itself if only known at render time.
Bindings = dict[str, Constant | Name]
Scope = dict[str, object]


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    if isinstance(container, Mapping):
        return container.get(key)
    if isinstance(container, list | str) and isinstance(key, int):
        return container[key] if -len(container) <= key < len(container) else None
    return None


_OPERATORS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, items: item in items,
    "not in": lambda item, items: item not in items,
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "[]": _get_item,
    "list": lambda *items: list(items),
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|length": len,
    "|lower": lambda value: _to_text(value).lower(),
    "|tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "|trim": lambda value: _to_text(value).strip(),
    "|upper": lambda value: _to_text(value).upper(),
}


def _fold_expression(node: Expression, bindings: Bindings) -> Expression:
    match node:
        case Name(name):
            if name not in bindings:
                raise TemplateError(f"'{name}' is not available here.")
            return bindings[name]
        case Choice(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise, bindings)
            return Choice(
                test,
                *(_fold_expression(branch, bindings) for branch in (then, otherwise)),
            )
        case Operation(name, operands):
            if name not in _OPERATORS:
                raise TemplateError(f"There is no filter '{name[1:]}'.")
            operands = tuple(
                _fold_expression(operand, bindings) for operand in operands
            )
            if not all(isinstance(operand, Constant) for operand in operands):
                return Operation(name, operands)
            try:
                return Constant(
                    _OPERATORS[name](*(operand.value for operand in operands))
                )
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(f"Cannot apply '{name}': {error}.") from error
    return node


def _fold_statement(node: Statement, bindings: Bindings) -> Block:
    match node:
        case Output(value):
            return (Output(_fold_expression(value, bindings)),)
        case Assignment(name, value):
            value = _fold_expression(value, bindings)
            bindings[name] = value if isinstance(value, Constant) else Name(name)
            return (Assignment(name, value),)
        case Generation(body):
            return (Generation(fold(body, bindings)),)
        case Loop(name, items, body):
            loop_bindings = bindings | {name: Name(name), "loop": Name("loop")}
            return (
                Loop(
                    name, _fold_expression(items, bindings), fold(body, loop_bindings)
                ),
            )
        case Branch(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                return fold(then if test.value else otherwise, bindings)
            then_vars = dict(bindings)
            else_vars = dict(bindings)
            folded = Branch(test, fold(then, then_vars), fold(otherwise, else_vars))
            for name in then_vars | else_vars:
                bindings[name] = (
                    then_vars[name]
                    if then_vars.get(name) is else_vars.get(name)
                    else Name(name)
                )
            return (folded,)


def fold(block: Block, bindings: Bindings) -> Block:
    """Fold constants, eliminate dead branches and merge adjacent text.

    ``bindings`` is updated in place with the block's assignments.
    """
    folded: list[Statement] = []
    for statement in (
        part for node in block for part in _fold_statement(node, bindings)
    ):
        match folded[-1:], statement:
            case [Output(Constant(previous))], Output(Constant(value)):
                folded[-1] = Output(Constant(_to_text(previous) + _to_text(value)))
            case _, Output(Constant("" | None)):
                pass
            case _:
                folded.append(statement)
    return tuple(folded)


@dataclass
class RenderBuffer:
    """Rendered text and the code point spans marked by generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    def mark_from(self, start: int) -> None:
        while self.spans and self.spans[-1][0] >= start:
            self.spans.pop()
        if start < self.length:
            self.spans.append((start, self.length))


Renderer = Callable[[Scope, RenderBuffer], None]


def make_loop_state(index: int, length: int) -> dict[str, object]:
    """Return the template's ``loop`` variable for a zero-based index."""
    first, last = index == 0, index == length - 1
    return {
        "index0": index,
        "index": index + 1,
        "first": first,
        "last": last,
        "length": length,
    }


def _compile_expression(node: Expression) -> Callable[[Scope], object]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            return lambda scope: scope.get(name)
        case Choice():
            test, then, otherwise = map(
                _compile_expression, (node.test, node.then, node.otherwise)
            )
            return lambda scope: then(scope) if test(scope) else otherwise(scope)
        case Operation():
            function = _OPERATORS[node.operator]
            operands = [*map(_compile_expression, node.operands)]
            return lambda scope: function(*[operand(scope) for operand in operands])


def _compile_statement(node: Statement) -> Renderer:
    match node:
        case Output():
            value = _compile_expression(node.value)
            return lambda scope, buffer: buffer.write(_to_text(value(scope)))
        case Assignment(name):
            value = _compile_expression(node.value)
            return lambda scope, buffer: scope.update({name: value(scope)})
        case Branch():
            test = _compile_expression(node.test)
            then = compile_block(node.then)
            otherwise = compile_block(node.otherwise)
            return lambda scope, buffer: (then if test(scope) else otherwise)(
                scope, buffer
            )
        case Loop(name):
            items, body = _compile_expression(node.items), compile_block(node.body)

            def render_loop(scope: Scope, buffer: RenderBuffer) -> None:
                values = items(scope) or []
                for index, item in enumerate(values):
                    body(
                        scope
                        | {name: item, "loop": make_loop_state(index, len(values))},
                        buffer,
                    )

            return render_loop
        case Generation():
            body = compile_block(node.body)

            def render_generation(scope: Scope, buffer: RenderBuffer) -> None:
                start = buffer.length
                body(scope, buffer)
                buffer.mark_from(start)

            return render_generation


def compile_block(block: Block) -> Renderer:
    """Compile a constant-folded block to a closure that renders it into a buffer."""
    renderers = [*map(_compile_statement, block)]

    def render_block(scope: Scope, buffer: RenderBuffer) -> None:
        for renderer in renderers:
            renderer(scope, buffer)

    return renderers[0] if len(renderers) == 1 else render_block
