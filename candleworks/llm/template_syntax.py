"""Parser and AST for chat templates, a small subset of the Jinja language.

Text is output verbatim, ``{{ value }}`` prints a value, ``{# ... #}`` is a comment, and a ``-`` inside a delimiter
strips adjacent whitespace. The statements are ``if``/``elif``/``else``, ``for``, ``set``, and ``generation``, which
marks the text a model is trained to produce. Function calls and attribute access are not supported: ``a.b`` looks up
the key ``b``.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or attempts a disallowed operation."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Operation:
    """An operator such as ``+``, a filter such as ``|trim``, or one of ``item``, ``list`` and ``if``."""

    operator: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class Print:
    value: "Expression"


@dataclass(frozen=True)
class Set:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class If:
    condition: "Expression"
    body: tuple["Statement", ...]
    otherwise: tuple["Statement", ...]


@dataclass(frozen=True)
class For:
    name: str
    items: "Expression"
    body: tuple["Statement", ...]


@dataclass(frozen=True)
class Generation:
    body: tuple["Statement", ...]


Expression = Constant | Name | Operation
Statement = Print | Set | If | For | Generation

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_CODE = rf"""(?:{_STRING}|[^'"])*?"""
_TAG = re.compile(rf"(\{{\{{{_CODE}\}}\}}|\{{%{_CODE}%\}}|\{{#.*?#\}})", re.DOTALL)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)

_ESCAPE_SEQUENCES = {"n": "\n", "t": "\t", "r": "\r"}
_KEYWORD_LITERALS = {"true": True, "false": False, "none": None}

# Ordered from lowest to highest precedence.
_PRECEDENCE = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-", "~"),
    ("%",),
)


def parse(source: str) -> tuple[Statement, ...]:
    return _parse_statements(_pieces(source), until=())[0]


def _pieces(source: str) -> Iterator["Print | _Tokens"]:
    """Yield ``Print`` nodes for literal text and expression tags, and a token stream for each statement tag."""
    parts = ["{##}", *_TAG.split(source), "{##}"]
    for previous_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if previous_tag[-3] == "-" else text
        yield Print(Constant(text.rstrip() if tag[2] == "-" else text))
        tokens = _Tokens(tag[2:-2].removeprefix("-").removesuffix("-"))
        if tag.startswith("{{"):
            yield Print(tokens.rest_as_expression())
        elif tag.startswith("{%"):
            yield tokens


def _parse_statements(
    segments: Iterator, until: tuple[str, ...]
) -> tuple[tuple[Statement, ...], "_Tokens | None"]:
    """Parse up to a tag that starts with a keyword in ``until``, and return the statements and that tag."""
    body: list[Statement] = []
    for segment in segments:
        if isinstance(segment, Print):
            body.append(segment)
        elif segment.peek() in until:
            return tuple(body), segment
        else:
            body.append(_parse_statement(segment, segments))
    if until:
        raise TemplateError(f"{until[-1]} is missing")
    return tuple(body), None


def _parse_statement(tag: "_Tokens", segments: Iterator) -> Statement:
    match tag.expect("if", "for", "set", "generation"):
        case "if":
            return _parse_if(tag, segments)
        case "for":
            return For(
                tag.name_before("in"),
                tag.rest_as_expression(),
                _parse_statements(segments, ("endfor",))[0],
            )
        case "set":
            return Set(tag.name_before("="), tag.rest_as_expression())
        case _:
            return Generation(_parse_statements(segments, ("endgeneration",))[0])


def _parse_if(tag: "_Tokens", segments: Iterator) -> If:
    condition = tag.rest_as_expression()
    body, closing_tag = _parse_statements(segments, ("elif", "else", "endif"))
    if closing_tag.accept("elif"):
        return If(condition, body, (_parse_if(closing_tag, segments),))
    return If(
        condition,
        body,
        (
            _parse_statements(segments, ("endif",))[0]
            if closing_tag.accept("else")
            else ()
        ),
    )


class _Tokens:
    """Token stream and recursive descent parser for the contents of a single tag."""

    def __init__(self, code: str):
        self._code = code.strip()
        self._ahead = _TOKEN.findall(code)[::-1]

    def peek(self) -> str:
        return self._ahead[-1] if self._ahead else ""

    def accept(self, *expected: str) -> str | None:
        return self._ahead.pop() if self.peek() in expected else None

    def expect(self, *expected: str) -> str:
        if self.peek() not in expected:
            raise self._error(" or ".join(expected))
        return self._ahead.pop()

    def name_before(self, token: str) -> str:
        name = self._name()
        self.expect(token)
        return name

    def rest_as_expression(self) -> Expression:
        expr = self._expression()
        if self._ahead:
            raise self._error("the end of the tag")
        return expr

    def _expression(self) -> Expression:
        expr = self._operations(0)
        if not self.accept("if"):
            return expr
        condition = self._operations(0)
        return Operation(
            "if",
            (
                condition,
                expr,
                self._expression() if self.accept("else") else Constant(None),
            ),
        )

    def _operations(self, level: int) -> Expression:
        if level == len(_PRECEDENCE):
            return self._suffixed(self._atom())
        if _PRECEDENCE[level] == ("not",):
            return (
                Operation("not", (self._operations(level),))
                if self.accept("not")
                else self._operations(level + 1)
            )
        expr = self._operations(level + 1)
        while operator := self.accept(*_PRECEDENCE[level]):
            expr = Operation(operator, (expr, self._operations(level + 1)))
        return expr

    def _suffixed(self, expr: Expression) -> Expression:
        while operator := self.accept(".", "[", "|"):
            if operator == ".":
                expr = Operation("item", (expr, Constant(self._name())))
            elif operator == "[":
                expr = Operation("item", (expr, self._enclosed("]")))
            else:
                filter_name = self._name()
                expr = Operation(
                    f"|{filter_name}",
                    (expr, *(self._listed(")") if self.accept("(") else ())),
                )
        return expr

    def _atom(self) -> Expression:
        if self.accept("("):
            return self._enclosed(")")
        if self.accept("["):
            return Operation("list", self._listed("]"))
        if self.accept("-"):
            return Operation("-", (Constant(0), self._atom()))
        if self.peek().isdecimal():
            return Constant(int(self._ahead.pop()))
        if self.peek().startswith(("'", '"')):
            literal = self._ahead.pop()[1:-1]
            return Constant(
                re.sub(
                    r"(?s)\\(.)",
                    lambda escape: _ESCAPE_SEQUENCES.get(escape[1], escape[1]),
                    literal,
                )
            )
        name = self._name()
        return (
            Constant(_KEYWORD_LITERALS[name.lower()])
            if name.lower() in _KEYWORD_LITERALS
            else Name(name)
        )

    def _enclosed(self, closing_token: str) -> Expression:
        expr = self._expression()
        self.expect(closing_token)
        return expr

    def _listed(self, closing_token: str) -> tuple[Expression, ...]:
        exprs: list[Expression] = []
        while not self.accept(closing_token):
            if exprs:
                self.expect(",")
            exprs.append(self._expression())
        return tuple(exprs)

    def _name(self) -> str:
        if not self.peek().isidentifier():
            raise self._error("a name")
        return self._ahead.pop()

    def _error(self, expected: str) -> TemplateError:
        return TemplateError(
            f"expected {expected} but found {self.peek() or 'nothing'} in {self._code!r}"
        )
