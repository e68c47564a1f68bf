"""Chat template compiler: folds constants once, then compiles the remaining AST into nested Python closures.

Templates are untrusted. No Python source is generated or evaluated: a template can only access the strings, numbers,
lists and dictionaries passed to it, through the operations listed here.
"""

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, fields

from candleworks.llm.template_syntax import (
    Constant,
    Expression,
    For,
    Generation,
    If,
    Name,
    Operation,
    Print,
    Set,
    Statement,
    TemplateError,
    parse,
)


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    is_index = (
        isinstance(container, list | str)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    )
    return container[key] if is_index else None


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
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "item": _get_item,
    "list": lambda *items: list(items),
    "|default": lambda value, fallback: fallback if value is None else value,
    "|length": len,
    "|lower": lambda value: _to_text(value).lower(),
    "|upper": lambda value: _to_text(value).upper(),
    "|trim": lambda value: _to_text(value).strip(),
}

# Short-circuit operators, which only evaluate the operands they need.
_LAZY_OPERATORS = ("and", "or", "if")


@dataclass(frozen=True)
class ListSlice:
    """Contiguous ``items`` starting at index ``first`` of a list with ``length`` elements in total."""

    items: list
    first: int
    length: int


@dataclass
class RenderBuffer:
    """Accumulates rendered output. ``generated`` holds the spans of the ``generation`` blocks, in code points."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)
    muted: bool = False

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def write(self, text: str) -> None:
        if not self.muted:
            self.pieces.append(text)
            self.length += len(text)


Scope = dict[str, object]
Step = Callable[[Scope, RenderBuffer], None]


class Template:
    """A compiled template. ``constants`` are folded into it, and ``filters`` are added to the built-in ones."""

    def __init__(
        self,
        source: str,
        constants: Mapping[str, object] | None = None,
        filters: Mapping[str, Callable] | None = None,
    ):
        self._constants = dict(constants or {})
        self._operations = _OPERATIONS | {
            f"|{name}": function for name, function in (filters or {}).items()
        }
        parsed = parse(source)
        for node in _walk_nodes(parsed):
            self._check(node)
        self.tree = self._fold_body(parsed)
        self._render = self._compile_body(self.tree)

    def render(self, **variables: object) -> RenderBuffer:
        """Render the template. Undefined names and keys evaluate to ``None``, which renders as an empty string.

        A variable for which :meth:`streams` is true may be passed as a :class:`ListSlice`. Concatenating the output
        of consecutive slices gives the same result as rendering the whole list.
        """
        buffer = RenderBuffer(
            muted=any(
                isinstance(value, ListSlice) and value.first > 0
                for value in variables.values()
            )
        )
        try:
            self._render(variables, buffer)
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(f"the template cannot be rendered: {error}") from error
        return buffer

    def streams(self, name: str) -> bool:
        """Return whether the list ``name`` is iterated by exactly one top-level loop and referenced nowhere else."""
        loops = [
            statement
            for statement in self.tree
            if isinstance(statement, For) and statement.items == Name(name)
        ]
        return (
            len(loops)
            == 1
            == sum(node == Name(name) for node in _walk_nodes(self.tree))
        )

    def _check(self, node: Statement | Expression) -> None:
        match node:
            case Operation(name) if (
                name not in self._operations and name not in _LAZY_OPERATORS
            ):
                raise TemplateError(f"there is no filter {name.removeprefix('|')}")
            case Set(name) | For(name) if name in self._constants:
                raise TemplateError(f"{name} is a constant")
            case Generation(body) if any(
                isinstance(inner, Generation) for inner in _walk_nodes(body)
            ):
                raise TemplateError("generation blocks cannot be nested")

    def _fold(self, expr: Expression) -> Expression:
        if not isinstance(expr, Operation):
            is_named_constant = isinstance(expr, Name) and expr.name in self._constants
            return Constant(self._constants[expr.name]) if is_named_constant else expr
        operands = tuple(map(self._fold, expr.operands))
        match expr.operator, operands:
            case "if", (Constant(condition), if_true, if_false):
                return if_true if condition else if_false
            case "and", (Constant(condition) as left, right):
                return right if condition else left
            case "or", (Constant(condition) as left, right):
                return left if condition else right
            case name, _ if all(isinstance(operand, Constant) for operand in operands):
                try:
                    return Constant(
                        self._operations[name](*(operand.value for operand in operands))
                    )
                except (TypeError, ZeroDivisionError) as error:
                    raise TemplateError(
                        f"a constant cannot be computed: {error}"
                    ) from error
        return Operation(expr.operator, operands)

    def _fold_body(self, body: Sequence[Statement]) -> tuple[Statement, ...]:
        """Fold constants in ``body``, removing dead branches and merging adjacent literals."""
        folded: list[Statement] = []
        for statement in (
            result for original in body for result in self._fold_statement(original)
        ):
            match folded[-1:], statement:
                case [Print(Constant(previous))], Print(Constant(value)):
                    folded[-1] = Print(Constant(_to_text(previous) + _to_text(value)))
                case _ if statement != Print(Constant("")):
                    folded.append(statement)
        return tuple(folded)

    def _fold_statement(self, statement: Statement) -> tuple[Statement, ...]:
        match statement:
            case Print(value):
                return (Print(self._fold(value)),)
            case Set(name, value):
                return (Set(name, self._fold(value)),)
            case For(name, items, body):
                return (For(name, self._fold(items), self._fold_body(body)),)
            case Generation(body):
                return (Generation(self._fold_body(body)),)
        condition = self._fold(statement.condition)
        if isinstance(condition, Constant):
            return self._fold_body(
                statement.body if condition.value else statement.otherwise
            )
        return (
            If(
                condition,
                self._fold_body(statement.body),
                self._fold_body(statement.otherwise),
            ),
        )

    def _compile(self, expr: Expression) -> Callable[[Scope], object]:
        match expr:
            case Constant(constant):
                return lambda scope: constant
            case Name(name):
                return lambda scope: scope.get(name)
        operands = [self._compile(operand) for operand in expr.operands]
        match expr.operator, operands:
            case "if", [condition, if_true, if_false]:
                return lambda scope: (
                    if_true(scope) if condition(scope) else if_false(scope)
                )
            case "and", [left, right]:
                return lambda scope: left(scope) and right(scope)
            case "or", [left, right]:
                return lambda scope: left(scope) or right(scope)
        operation = self._operations[expr.operator]
        return lambda scope: operation(*[operand(scope) for operand in operands])

    def _compile_body(self, body: Sequence[Statement]) -> Step:
        steps = [self._compile_statement(statement) for statement in body]

        def run_all(scope: Scope, out: RenderBuffer) -> None:
            for step in steps:
                step(scope, out)

        return steps[0] if len(steps) == 1 else run_all

    def _compile_statement(self, statement: Statement) -> Step:
        match statement:
            case Print(value):
                evaluate = self._compile(value)
                return lambda scope, out: out.write(_to_text(evaluate(scope)))
            case Set(name, value):
                evaluate = self._compile(value)
                return lambda scope, out: scope.update({name: evaluate(scope)})
            case If(condition, body, else_body):
                test = self._compile(condition)
                if_true = self._compile_body(body)
                if_false = self._compile_body(else_body)
                return lambda scope, out: (if_true if test(scope) else if_false)(
                    scope, out
                )
            case For(name, items, body):
                return _compile_loop(
                    name, self._compile(items), self._compile_body(body)
                )
        return _compile_generation(self._compile_body(statement.body))


def _compile_loop(name: str, get_items: Callable[[Scope], object], body: Step) -> Step:
    """Compile a ``for`` loop. Each iteration gets its own copy of the scope, so iterations are independent."""

    def run(scope: Scope, out: RenderBuffer) -> None:
        items = get_items(scope) or []
        is_slice = isinstance(items, ListSlice)
        list_slice = items if is_slice else ListSlice(items, 0, len(items))
        if is_slice:
            out.muted = False
        for index, item in enumerate(list_slice.items, list_slice.first):
            loop_vars = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index + 1 == list_slice.length,
            }
            body(
                {
                    **scope,
                    name: item,
                    "loop": {**loop_vars, "length": list_slice.length},
                },
                out,
            )
        if is_slice:
            out.muted = list_slice.first + len(list_slice.items) < list_slice.length

    return run


def _compile_generation(body: Step) -> Step:
    def run(scope: Scope, out: RenderBuffer) -> None:
        start = out.length
        body(scope, out)
        if out.length > start:
            out.generated.append((start, out.length))

    return run


def _walk_nodes(
    tree: Sequence[Statement | Expression],
) -> Iterator[Statement | Expression]:
    for node in tree:
        yield node
        for child in (
            ()
            if isinstance(node, Constant)
            else (getattr(node, attr.name) for attr in fields(node))
        ):
            if not isinstance(child, str):
                yield from _walk_nodes(child if isinstance(child, tuple) else [child])
