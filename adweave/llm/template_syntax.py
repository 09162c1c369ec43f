"""Parser and syntax tree for chat templates, which use a small subset of Jinja.

    {{ expression }}    {# comment #}    {% set name = expression %}
    {% if ... %} {% elif ... %} {% else %} {% endif %}
    {% for name in expression %} {% endfor %}
    {% generation %} text included in the training loss {% endgeneration %}

A minus sign just inside a delimiter strips whitespace on that side. Expressions support literals,
lists, fields, indexes, filters, ``+ - % ~``, comparisons, ``in``, ``not``, ``and``, ``or`` and
``a if test else b``. Calls are not supported, so a template can only access the values passed to it.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported name or feature."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Operation:
    operator: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class Choice:
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


Expression = Constant | Name | Operation | Choice


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class Assignment:
    name: str
    value: Expression


@dataclass(frozen=True)
class Branch:
    test: Expression
    then: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class Loop:
    name: str
    items: Expression
    body: "Block"


@dataclass(frozen=True)
class Generation:
    body: "Block"


Statement = Output | Assignment | Branch | Loop | Generation
Block = tuple[Statement, ...]

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_BODY = rf"""((?:{_STRING}|[^'"])*?)"""
_TAG = re.compile(
    rf"\{{\{{-?{_TAG_BODY}-?\}}\}}|\{{%-?{_TAG_BODY}-?%\}}|\{{#.*?#\}}", re.DOTALL
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_KEYWORD_VALUES = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("~",),
    ("+", "-"),
    ("%",),
)


class _TagParser:
    """Recursive-descent parser for the tokens of a single tag."""

    def __init__(self, source: str):
        self._source = source.strip()
        self._tokens = _TOKEN.findall(source)[::-1]

    def error(self, message: str) -> TemplateError:
        return TemplateError(f"{message} in '{self._source}'.")

    def accept(self, *tokens: str) -> str | None:
        return (
            self._tokens.pop() if self._tokens and self._tokens[-1] in tokens else None
        )

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise self.error(f"Expected '{token}'")

    def name(self) -> str:
        if not (self._tokens and self._tokens[-1].isidentifier()):
            raise self.error("Expected a name")
        return self._tokens.pop()

    def close(self) -> None:
        if self._tokens:
            raise self.error(f"Unexpected '{self._tokens[-1]}'")

    def last_expression(self) -> Expression:
        value = self._expression()
        self.close()
        return value

    def _expression(self) -> Expression:
        value = self._either()
        if not self.accept("if"):
            return value
        test = self._either()
        return Choice(
            test, value, self._expression() if self.accept("else") else Constant(None)
        )

    def _either(self) -> Expression:
        left = self._both()
        return Choice(left, left, self._either()) if self.accept("or") else left

    def _both(self) -> Expression:
        left = self._negation()
        return Choice(left, self._both(), left) if self.accept("and") else left

    def _negation(self) -> Expression:
        return (
            Operation("not", (self._negation(),))
            if self.accept("not")
            else self._binary(0)
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE_LEVELS):
            return self._suffixed()
        left = self._binary(level + 1)
        while operator := self.accept(*_PRECEDENCE_LEVELS[level]):
            if operator == "not":
                self.expect("in")
                operator = "not in"
            left = Operation(operator, (left, self._binary(level + 1)))
        return left

    def _suffixed(self) -> Expression:
        value = self._atom()
        while suffix := self.accept(".", "[", "|"):
            if suffix == "|":
                value = Operation(f"|{self.name()}", (value,))
            elif suffix == ".":
                value = Operation("[]", (value, Constant(self.name())))
            else:
                value = Operation("[]", (value, self._expression()))
                self.expect("]")
        return value

    def _atom(self) -> Expression:
        if self.accept("("):
            value = self._expression()
            self.expect(")")
            return value
        if self.accept("["):
            items = []
            while not self.accept("]"):
                if items:
                    self.expect(",")
                items.append(self._expression())
            return Operation("list", tuple(items))
        if self.accept("-"):
            return Operation("-", (Constant(0), self._suffixed()))
        if self._tokens and self._tokens[-1].isdecimal():
            return Constant(int(self._tokens.pop()))
        if self._tokens and re.fullmatch(_STRING, self._tokens[-1], re.DOTALL):
            escaped = self._tokens.pop()[1:-1]
            return Constant(
                re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), escaped)
            )
        name = self.name()
        return (
            Constant(_KEYWORD_VALUES[name]) if name in _KEYWORD_VALUES else Name(name)
        )


def _tokenize_template(source: str) -> Iterator[Output | _TagParser]:
    """Yield a template's output nodes and statement tags in source order."""

    def parse_literal(text: str, strip_left: bool, strip_right: bool) -> Output:
        if unclosed_tag := re.search(r"\{[{%#].{0,30}", text):
            raise TemplateError(f"Unclosed tag at '{unclosed_tag[0]}'.")
        text = text.lstrip() if strip_left else text
        return Output(Constant(text.rstrip() if strip_right else text))

    position, strip_next = 0, False
    for tag in _TAG.finditer(source):
        yield parse_literal(
            source[position : tag.start()], strip_next, tag[0][2] == "-"
        )
        position = tag.end()
        strip_next = tag[0][-3] == "-"
        if tag[1] is not None:
            yield Output(_TagParser(tag[1]).last_expression())
        elif tag[2] is not None:
            yield _TagParser(tag[2])
    yield parse_literal(source[position:], strip_next, False)


def _parse_block(
    tokens: Iterator[Output | _TagParser], *terminators: str
) -> tuple[Block, str, _TagParser]:
    """Parse up to one of ``terminators`` and return the body, the terminator and its tag parser."""
    body = []
    for token in tokens:
        if isinstance(token, Output):
            body.append(token)
        elif (keyword := token.name()) in terminators:
            return tuple(body), keyword, token
        else:
            body.append(_parse_statement(keyword, token, tokens))
    if terminators:
        raise TemplateError(f"Missing '{terminators[-1]}'.")
    return tuple(body), "", _TagParser("")


def _parse_block_until(tokens: Iterator[Output | _TagParser], terminator: str) -> Block:
    body, _, tag = _parse_block(tokens, terminator)
    tag.close()
    return body


def _parse_statement(
    keyword: str, tag: _TagParser, tokens: Iterator[Output | _TagParser]
) -> Statement:
    match keyword:
        case "set":
            name = tag.name()
            tag.expect("=")
            return Assignment(name, tag.last_expression())
        case "for":
            name = tag.name()
            tag.expect("in")
            return Loop(
                name, tag.last_expression(), _parse_block_until(tokens, "endfor")
            )
        case "generation":
            tag.close()
            return Generation(_parse_block_until(tokens, "endgeneration"))
        case "if":
            test = tag.last_expression()
            then, terminator, tag = _parse_block(tokens, "elif", "else", "endif")
            if terminator == "elif":
                return Branch(test, then, (_parse_statement("if", tag, tokens),))
            tag.close()
            return Branch(
                test,
                then,
                _parse_block_until(tokens, "endif") if terminator == "else" else (),
            )
    raise tag.error(f"Unexpected '{keyword}'")


def parse(source: str) -> Block:
    """Parse a template into a syntax tree. Raises ``TemplateError`` if it is malformed."""
    return _parse_block(_tokenize_template(source))[0]
