"""A small, safe template language for conversations, compiled to closures.

    {{ value }}                          the value as text
    {% for x in list %} {% endfor %}     repeats
    {% if test %} {% elif test %} {% else %} {% endif %}
    {% generation %} {% endgeneration %} marks what a model is trained to write

Values are names given to the template, fields (x.role), strings in quotes, and
what ``+ == != and or not`` and the filters of FILTERS make of them. A template
reaches nothing else: a field is an entry of a mapping, never an attribute.

A template is parsed into a tree, whatever is constant is folded, and each node
becomes a closure that yields (text, generated) pairs. Lists may be iterators, so
a conversation of any length is rendered as a stream.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

Parts = Iterator[tuple[str, bool]]
CONTROL = re.compile(r"[\\<>]")


def escape(text: str) -> str:
    """A backslash before every character that could be part of a turn's marks."""
    return CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "lower": str.lower, "upper": str.upper}


class TemplateError(ValueError):
    """The template isn't well formed."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Field:
    of: Any
    name: str


@dataclass(frozen=True)
class Apply:
    """A function of other values. All are pure, so constants can be folded."""

    function: Callable[..., Any]
    values: tuple[Any, ...]


@dataclass(frozen=True)
class Block:
    parts: tuple[Any, ...]


@dataclass(frozen=True)
class For:
    name: str
    items: Any
    body: Block


@dataclass(frozen=True)
class If:
    test: Any
    then: Any
    other: Any


@dataclass(frozen=True)
class Generation:
    body: Block


def _text(value: Any) -> str:
    return "" if value is None else str(value)


OPERATIONS: dict[str, Callable[..., Any]] = {
    "+": lambda a, b: _text(a) + _text(b),
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}
#: Operators from the loosest to the tightest.
LEVELS = (("or",), ("and",), ("==", "!="), ("+",))
WORDS = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|(\w+)|(==|!=|[+.|()]))""")


class _Expression:
    def __init__(self, source: str):
        self.words, at = [], 0
        while source[at:].strip():
            if not (m := WORDS.match(source, at)):
                raise TemplateError(f"can't read {source[at:]!r}")
            self.words.append(m[0].strip())
            at = m.end()
        self.words.append("")

    def take(self, *accepted: str) -> str | None:
        return self.words.pop(0) if self.words[0] in accepted else None

    def need(self, pattern: str) -> str:
        if not re.fullmatch(pattern, self.words[0]):
            raise TemplateError(f"unexpected {self.words[0] or 'end'!r}")
        return self.words.pop(0)

    def value(self, level: int = 0) -> Any:
        if level == len(LEVELS):
            return self.single()
        left = self.value(level + 1)
        while operator := self.take(*LEVELS[level]):
            left = Apply(OPERATIONS[operator], (left, self.value(level + 1)))
        return left

    def single(self) -> Any:
        if self.take("not"):
            return Apply(lambda x: not x, (self.single(),))
        if self.take("("):
            out = self.value()
            self.need(r"\)")
        elif self.words[0][:1] in ("'", '"') and self.words[0]:
            out = Constant(self.words.pop(0)[1:-1])
        else:
            out = Name(self.need(r"[^\W\d]\w*"))
        while mark := self.take(".", "|"):
            name = self.need(r"\w+")
            if mark == ".":
                out = Field(out, name)
            elif name in FILTERS:
                out = Apply(lambda x, f=FILTERS[name]: f(_text(x)), (out,))
            else:
                raise TemplateError(f"no filter is called {name!r}; there are {', '.join(FILTERS)}")
        return out


def _value(source: str) -> Any:
    reader = _Expression(source)
    out = reader.value()
    reader.need("")
    return out


def parse(source: str) -> Block:
    """The syntax tree of a template."""
    pieces = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.DOTALL)

    def block(*ends: str) -> tuple[Block, str]:
        parts: list[Any] = []
        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{"):
                parts.append(_value(piece[2:-2]))
            elif not piece.startswith("{%"):
                parts.append(Constant(piece))
            else:
                command, _, rest = piece[2:-2].strip().partition(" ")
                if command in ends:
                    return Block(tuple(parts)), piece[2:-2].strip()
                if command == "for" and (m := re.fullmatch(r"\s*([^\W\d]\w*)\s+in\s(.+)", rest, re.DOTALL)):
                    parts.append(For(m[1], _value(m[2]), block("endfor")[0]))
                elif command == "generation":
                    parts.append(Generation(block("endgeneration")[0]))
                elif command == "if":
                    parts.append(choice(rest))
                else:
                    raise TemplateError(f"unexpected {piece!r}")
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return Block(tuple(parts)), ""

    def choice(test: str) -> If:
        then, end = block("elif", "else", "endif")
        command, _, rest = end.partition(" ")
        other = choice(rest) if command == "elif" else block("endif")[0] if command == "else" else Block(())
        return If(_value(test), then, other)

    return block()[0]


def fold(node: Any) -> Any:
    """The same tree with everything constant worked out."""
    match node:
        case Field(of, name):
            return Field(fold(of), name)
        case Apply(function, values):
            values = tuple(map(fold, values))
            known = all(isinstance(x, Constant) for x in values)
            return Constant(function(*(x.value for x in values))) if known else Apply(function, values)
        case Block(parts):
            out: list[Any] = []
            for part in map(fold, parts):
                for x in part.parts if isinstance(part, Block) else (part,):
                    if isinstance(x, Constant) and out and isinstance(out[-1], Constant):
                        out[-1] = Constant(_text(out[-1].value) + _text(x.value))
                    elif not isinstance(x, Constant) or _text(x.value):
                        out.append(x)
            return Block(tuple(out))
        case For(name, items, body):
            return For(name, fold(items), fold(body))
        case If(test, then, other):
            test = fold(test)
            if isinstance(test, Constant):
                return fold(then if test.value else other)
            return If(test, fold(then), fold(other))
        case Generation(body):
            return Generation(fold(body))
    return node


def _getter(node: Any) -> Callable[[dict], Any]:
    match node:
        case Constant(value):
            return lambda names: value
        case Name(name):
            return lambda names: names.get(name)
        case Field(of, name):
            source = _getter(of)
            return lambda names: found.get(name) if isinstance(found := source(names), dict) else None
        case Apply(function, values):
            getters = [_getter(x) for x in values]
            return lambda names: function(*(get(names) for get in getters))
    raise TemplateError(f"not a value: {node!r}")


def _writer(node: Any, generated: bool) -> Callable[[dict], Parts]:
    match node:
        case Block(parts):
            writers = [_writer(x, generated) for x in parts]

            def all_parts(names: dict) -> Parts:
                for write in writers:
                    yield from write(names)

            return all_parts
        case For(name, items, body):
            source, write = _getter(items), _writer(body, generated)

            def repeat(names: dict) -> Parts:
                for item in source(names) or ():
                    yield from write(names | {name: item})

            return repeat
        case If(test, then, other):
            decide, first, second = _getter(test), _writer(then, generated), _writer(other, generated)
            return lambda names: (first if decide(names) else second)(names)
        case Generation(body):
            return _writer(body, True)
    value = _getter(node)
    return lambda names: iter(((_text(value(names)), generated),))


def compile_template(source: str) -> Callable[..., Parts]:
    """A function that renders the template with the names given to it, as
    (text, generated) pairs."""
    write = _writer(fold(parse(source)), False)
    return lambda **names: write(names)
