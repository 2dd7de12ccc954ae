"""A small template language for chats, compiled to Python closures.

    {{ expression }}   {% set name = expression %}   {% generation %}...{% endgeneration %}
    {% for name in expression %}...{% endfor %}      {% if expression %}...{% elif ... %}...{% else %}...{% endif %}

Expressions have literals, names, fields (`turn.role` or `turn['role']`), comparisons, `and`, `or`,
`not`, `in`, `+`, `a if b else c` and filters (`text | trim`, which takes the whole sum before it). A
template reaches only the values given to it and the filters below: fields are looked up in mappings,
never on Python objects. Loops read their input as it comes, and output comes out piece by piece, so a
chat of any length can be rendered.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

#: Strings that chat models read as control tokens.
CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")
_ESCAPED = re.compile(r"\\|" + "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    """The text with a backslash inside every control string, and every backslash doubled."""
    return _ESCAPED.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


FILTERS: Mapping[str, Callable[[Any], Any]] = {
    "escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len, "string": str,
}


class TemplateError(ValueError):
    """A template that can't be compiled."""


class Text(NamedTuple):
    value: str


class Output(NamedTuple):
    value: ast.expr


class Assign(NamedTuple):
    name: str
    value: ast.expr


class Branch(NamedTuple):
    cases: list[tuple[ast.expr, list]]


class Loop(NamedTuple):
    name: str
    items: ast.expr
    body: list


class Generation(NamedTuple):
    body: list


Piece = tuple[str, bool]
_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TRUE = ast.Constant(True)


def parse(source: str) -> list:
    """The template's syntax tree."""
    parts = _TAG.split(source)
    body, end = _block(parts, 0, ())
    if end < len(parts):
        raise TemplateError(f"unexpected {parts[end]}")
    return body


def _block(parts: list[str], at: int, ends: tuple[str, ...]) -> tuple[list, int]:
    """Nodes up to a tag in `ends`, and where that tag is."""
    body: list = []
    while at < len(parts):
        part = parts[at]
        if part.startswith("{{"):
            body.append(Output(_expression(part[2:-2])))
        elif part.startswith("{%"):
            word, _, rest = part[2:-2].strip().partition(" ")
            if word in ends:
                return body, at
            if word == "set":
                name, _, value = rest.partition("=")
                body.append(Assign(name.strip(), _expression(value)))
            elif word == "for" and (m := re.fullmatch(r"\s*(\w+)\s+in\s(.*)", rest, re.DOTALL)):
                inner, at = _block(parts, at + 1, ("endfor",))
                body.append(Loop(m[1], _expression(m[2]), inner))
            elif word == "generation":
                inner, at = _block(parts, at + 1, ("endgeneration",))
                body.append(Generation(inner))
            elif word == "if":
                cases, test = [], _expression(rest)
                while True:
                    inner, at = _block(parts, at + 1, ("elif", "else", "endif"))
                    cases.append((test, inner))
                    word, _, rest = parts[at][2:-2].strip().partition(" ")
                    if word == "endif":
                        break
                    test = _expression(rest) if word == "elif" else _TRUE
                body.append(Branch(cases))
            else:
                raise TemplateError(f"unexpected {part}")
        elif part:
            body.append(Text(part))
        at += 1
    if ends:
        raise TemplateError(f"missing {' or '.join(ends)}")
    return body, at


def _expression(source: str) -> ast.expr:
    try:
        return _fold(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"can't read {source.strip()}") from error


_WORDS = {"true": True, "false": False, "none": None}
_COMPARE = {
    ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt,
    ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b,
}


def _fold(node: ast.expr) -> ast.expr:
    """The expression with every part that needs no names replaced by its value."""
    if isinstance(node, ast.Name) and node.id in _WORDS:
        return ast.Constant(_WORDS[node.id])
    for field, value in ast.iter_fields(node):
        if isinstance(value, ast.expr) and not (field == "right" and isinstance(node.op, ast.BitOr)):
            setattr(node, field, _fold(value))
        elif isinstance(value, list):
            setattr(node, field, [_fold(x) if isinstance(x, ast.expr) else x for x in value])
    run = _closure(node)
    inner = [x for x in ast.iter_child_nodes(node) if isinstance(x, ast.expr)]
    if isinstance(node, ast.BinOp) and isinstance(node.op, ast.BitOr):
        inner = inner[:1]
    if inner and all(isinstance(x, ast.Constant) for x in inner):
        try:
            return ast.Constant(run({}))
        except Exception as error:
            raise TemplateError(f"{ast.unparse(node)} has no value") from error
    return node


def _closure(node: ast.expr) -> Callable[[Mapping], Any]:
    """A function from the names' values to the expression's value."""
    match node:
        case ast.Constant(value=value) if value is None or isinstance(value, str | int | float):
            return lambda names: value
        case ast.Name(id=name):
            return lambda names: names.get(name)
        case ast.Attribute(value=of, attr=name):
            return _field(_closure(of), lambda names: name)
        case ast.Subscript(value=of, slice=key):
            return _field(_closure(of), _closure(key))
        case ast.BinOp(op=ast.BitOr(), left=left, right=ast.Name(id=name)) if name in FILTERS:
            inner, apply = _closure(left), FILTERS[name]
            return lambda names: apply(inner(names))
        case ast.BinOp(op=ast.Add(), left=left, right=right):
            a, b = _closure(left), _closure(right)
            return lambda names: a(names) + b(names)
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
            a, b, compare = _closure(left), _closure(right), _COMPARE[type(op)]
            return lambda names: compare(a(names), b(names))
        case ast.BoolOp(op=op, values=values):
            parts, stop = [_closure(x) for x in values], isinstance(op, ast.Or)

            def either(names: Mapping) -> Any:
                for part in parts:
                    value = part(names)
                    if bool(value) == stop:
                        break
                return value

            return either
        case ast.UnaryOp(op=ast.Not(), operand=operand):
            inner = _closure(operand)
            return lambda names: not inner(names)
        case ast.IfExp(test=test, body=body, orelse=other):
            t, a, b = _closure(test), _closure(body), _closure(other)
            return lambda names: a(names) if t(names) else b(names)
    raise TemplateError(f"{ast.unparse(node)} isn't allowed")


def _field(of: Callable, key: Callable) -> Callable[[Mapping], Any]:
    def get(names: Mapping) -> Any:
        value = of(names)
        return value.get(key(names)) if isinstance(value, Mapping) else None

    return get


def compile_template(source: str) -> Callable[[Mapping], Iterator[Piece]]:
    """A function that renders the template: pieces of text, each with whether a model should learn it."""
    return _render(parse(source), False)


def _render(body: list, learned: bool) -> Callable[[Mapping], Iterator[Piece]]:
    steps: list[Callable[[dict], Iterable[Piece]]] = []
    text = ""
    for node in [*body, None]:
        if isinstance(node, Output) and isinstance(node.value, ast.Constant):
            node = Text("" if node.value.value is None else str(node.value.value))
        if isinstance(node, Text):
            text += node.value
            continue
        if text:
            steps.append(lambda names, fixed=((text, learned),): fixed)
            text = ""
        if node is not None:
            steps.append(_step(node, learned))

    def run(names: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(names)

    return run


def _step(node: Any, learned: bool) -> Callable[[dict], Iterable[Piece]]:
    match node:
        case Output(value):
            get = _closure(value)
            return lambda names: ((str(x), learned),) if (x := get(names)) not in (None, "") else ()
        case Assign(name, value):
            get = _closure(value)
            return lambda names: names.update({name: get(names)}) or ()
        case Generation(body):
            return _render(body, True)
        case Branch(cases):
            tests = [(_closure(test), _render(body, learned)) for test, body in cases]
            return lambda names: next((run(names) for test, run in tests if test(names)), ())
        case Loop(name, items, body):
            get, run = _closure(items), _render(body, learned)

            def loop(names: dict) -> Iterator[Piece]:
                rest = iter(get(names) or ())
                item, index = next(rest, rest), 0
                while item is not rest:
                    after = next(rest, rest)
                    yield from run(names | {name: item, "loop": {"index": index + 1, "first": index == 0, "last": after is rest}})
                    item, index = after, index + 1

            return loop
    raise TemplateError(f"unexpected {node}")
