"""A small template language for conversations, compiled to Python functions.

It has the parts of Jinja that chat templates use: ``{{ values }}``, ``{% for %}``,
``{% if %}``, ``{% set %}``, comments, white-space control, a few filters, and
``{% generation %}`` around the text a model is trained on. A template is parsed into a
tree, what doesn't depend on the conversation is worked out at once, and the rest
becomes nested functions. Templates reach nothing but the conversation and the given
constants: no attributes of Python objects, no calls, no endless loops.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

# A value, block or comment tag; quoted text in a tag may hold the closing characters.
_TAG = re.compile(r"""\{\#.*?\#\}|\{\{(?:"[^"]*"|'[^']*'|[^"'])*?\}\}|\{%(?:"[^"]*"|'[^']*'|[^"'])*?%\}""", re.S)
_TOKEN = re.compile(r"""\s*(?:(\d+)|("[^"]*"|'[^']*')|([A-Za-z_]\w*)|(==|!=|<=|>=|[-+~*%<>()\[\].|,]))""")
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}

# How tightly operators bind; "not" stands between "and" and comparisons, "." and "|" bind tightest.
_BINDING = {"if": 1, "or": 2, "and": 3, "in": 5, "not": 5, "is": 5, "==": 5, "!=": 5, "<": 5, ">": 5, "<=": 5, ">=": 5}
_BINDING |= {"~": 6, "+": 7, "-": 7, "*": 8, "%": 8, "|": 9, ".": 10, "[": 10}
_NOT = 4


class TemplateError(ValueError):
    """The template has a mistake, or uses what the language doesn't have."""


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _add(a: object, b: object) -> object:
    if isinstance(a, str) != isinstance(b, str):
        raise TemplateError("+ joins two texts or adds two numbers")
    return a + b


def _number(value: object) -> int:
    if not isinstance(value, int):
        raise TemplateError(f"{value!r} is no number")
    return value


def _item(of: object, key: object) -> object:
    """An entry of a mapping, None if it has none, or the first of the messages."""
    if isinstance(of, dict):
        return of.get(key)
    if isinstance(of, Messages) and key == 0:
        return of.first
    raise TemplateError(f"no item {key!r} can be read here")


_OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<": lambda a, b: a < b,
    ">": lambda a, b: a > b,
    "<=": lambda a, b: a <= b,
    ">=": lambda a, b: a >= b,
    "in": lambda a, b: a in b,
    "~": lambda a, b: _text(a) + _text(b),
    "+": _add,
    "-": lambda a, b: _number(a) - _number(b),
    "*": lambda a, b: _number(a) * _number(b),
    "%": lambda a, b: _number(a) % _number(b),
    "not": lambda a: not a,
    "item": _item,
    "is none": lambda a: a is None,
    "is defined": lambda a: a is not None,
    "| trim": lambda a: _text(a).strip(),
    "| upper": lambda a: _text(a).upper(),
    "| lower": lambda a: _text(a).lower(),
    "| length": lambda a: len(a),
}


class Constant(NamedTuple):
    value: object


class Name(NamedTuple):
    name: str


class Operation(NamedTuple):
    """An operator of ``_OPERATORS``, or "and", "or" and "if", which leave out what they don't need."""

    operator: str
    parts: tuple


class Text(NamedTuple):
    text: str


class Output(NamedTuple):
    value: object


class Set(NamedTuple):
    name: str
    value: object


class If(NamedTuple):
    test: object
    body: tuple
    otherwise: tuple


class For(NamedTuple):
    name: str
    values: object
    body: tuple


class Generation(NamedTuple):
    body: tuple


class Messages:
    """The messages of a conversation, read one by one; the first can be looked at before."""

    def __init__(self, messages: Iterable[dict]):
        self._rest = iter(messages)
        self.first = next(self._rest, None)

    def __iter__(self) -> Iterator[dict]:
        if self.first is not None:
            yield self.first
        yield from self._rest


# --- text to tree


class _Expression:
    """Parses one expression, operator by operator, by how tightly they bind."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append(found.groups())
            at = found.end()
        self.at = 0

    def peek(self) -> str | None:
        """The next word or sign, None for texts, numbers and the end."""
        return None if self.at >= len(self.tokens) else self.tokens[self.at][2] or self.tokens[self.at][3]

    def take(self, *wanted: str) -> str:
        found = self.peek()
        if found is None or (wanted and found not in wanted):
            raise TemplateError(f"expected {' or '.join(wanted) or 'a word'} in {self.source!r}")
        self.at += 1
        return found

    def all(self) -> object:
        value = self.parse(0)
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected end of {self.source!r}")
        return value

    def parse(self, least: int) -> object:
        left = self.operand()
        while (operator := self.peek()) in _BINDING and (binding := _BINDING[operator]) > least:
            self.at += 1
            if operator == ".":
                left = Operation("item", (left, Constant(self.take())))
            elif operator == "[":
                left = Operation("item", (left, self.parse(0)))
                self.take("]")
            elif operator == "|":
                left = self.known(f"| {self.take()}", left)
            elif operator == "is":
                negated = self.peek() == "not" and self.take()
                left = self.known(f"is {self.take()}", left)
                left = Operation("not", (left,)) if negated else left
            elif operator == "not":
                self.take("in")
                left = Operation("not", (Operation("in", (left, self.parse(binding))),))
            elif operator == "if":
                test = self.parse(binding)
                other = self.parse(0) if self.peek() == "else" and self.take() else Constant(None)
                left = Operation("if", (test, left, other))
            else:
                left = Operation(operator, (left, self.parse(binding)))
        return left

    def known(self, operator: str, value: object) -> Operation:
        if operator not in _OPERATORS:
            raise TemplateError(f"there is no {operator!r}")
        return Operation(operator, (value,))

    def operand(self) -> object:
        if self.at >= len(self.tokens):
            raise TemplateError(f"{self.source!r} ends too early")
        number, quoted, word, sign = self.tokens[self.at]
        self.at += 1
        if number:
            return Constant(int(number))
        if quoted:
            return Constant(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), quoted[1:-1], flags=re.S))
        if word == "not":
            return Operation("not", (self.parse(_NOT),))
        if word:
            known = {"true": True, "false": False, "none": None}
            return Constant(known[word.lower()]) if word.lower() in known else Name(word)
        if sign == "(":
            value = self.parse(0)
            self.take(")")
            return value
        raise TemplateError(f"unexpected {sign!r} in {self.source!r}")


def _split(source: str) -> Iterator[tuple[str, str]]:
    """Texts and tags, ``("text" | "value" | "block", content)``, after white-space control.

    A line with nothing but a block loses its indent and its line break, as usual
    for chat templates; a minus sign takes away all white space on its side.
    """
    at, trim = 0, ""
    for tag in [*_TAG.finditer(source), None]:
        text = source[at : tag.start() if tag else len(source)]
        inner = tag[0][2:-2] if tag else ""
        if inner.startswith("-"):
            text = text.rstrip()
        elif tag and tag[0][1] != "{":
            text = re.sub(r"(\A|\n)[ \t]+\Z" if at == 0 else r"(\n)[ \t]+\Z", r"\1", text)
        yield "text", text.lstrip() if trim == "all" else text.removeprefix("\n") if trim == "line" else text
        if tag is None:
            return
        trim = "all" if inner.endswith("-") else "line" if tag[0][1] != "{" else ""
        at = tag.end()
        if tag[0][1] != "#":
            yield "value" if tag[0][1] == "{" else "block", inner.strip("-").strip()


def parse(source: str) -> tuple:
    """The tree of a template: a tuple of statements."""
    parts = _split(source)

    def body(*ends: str) -> tuple[tuple, str]:
        """Statements up to one of the blocks ``ends``, and that block."""
        found = []
        for kind, content in parts:
            if kind == "text":
                found.append(Text(content))
                continue
            if kind == "value":
                found.append(Output(_Expression(content).all()))
                continue
            word, _, rest = content.partition(" ")
            if word in ends:
                return tuple(found), content
            if word == "if":
                found.append(choice(rest))
            elif word == "for" and (loop := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.S)):
                found.append(For(loop[1], _Expression(loop[2]).all(), body("endfor")[0]))
            elif word == "set" and (given := re.fullmatch(r"(\w+)\s*=\s*(.+)", rest.strip(), re.S)):
                found.append(Set(given[1], _Expression(given[2]).all()))
            elif word == "generation":
                found.append(Generation(body("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected block {content!r}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return tuple(found), ""

    def choice(test: str) -> If:
        first, end = body("elif", "else", "endif")
        if end.startswith("elif"):
            other = (choice(end[4:]),)
        else:
            other = body("endif")[0] if end == "else" else ()
        return If(_Expression(test).all(), first, other)

    return body()[0]


# --- constants


def _fold_value(node: object, known: dict) -> object:
    """``node`` with all that is known worked out."""
    if isinstance(node, Name) and node.name in known:
        return Constant(known[node.name])
    if not isinstance(node, Operation):
        return node
    parts = tuple(_fold_value(p, known) for p in node.parts)
    first = parts[0]
    if node.operator in ("and", "or", "if") and isinstance(first, Constant):
        if node.operator == "if":
            return parts[1] if first.value else parts[2]
        return parts[1] if bool(first.value) == (node.operator == "and") else first
    if node.operator in _OPERATORS and all(isinstance(p, Constant) for p in parts):
        return Constant(_OPERATORS[node.operator](*(p.value for p in parts)))
    return Operation(node.operator, parts)


def _assigned(body: tuple) -> set[str]:
    """Names that loops or ``set`` give a value anywhere in ``body``."""
    found = set()
    for node in body:
        if isinstance(node, (Set, For)):
            found |= {node.name, "loop"} if isinstance(node, For) else {node.name}
        for inner in ("body", "otherwise"):
            found |= _assigned(getattr(node, inner, ()))
    return found


def fold(body: tuple, known: dict) -> tuple:
    """``body`` with constants put in: known tests leave one branch, texts side by side become one."""
    found: list = []

    def add(node: object) -> None:
        if isinstance(node, Text) and found and isinstance(found[-1], Text):
            found[-1] = Text(found[-1].text + node.text)
        elif node != Text(""):
            found.append(node)

    for node in body:
        if isinstance(node, Output):
            value = _fold_value(node.value, known)
            add(Text(_text(value.value)) if isinstance(value, Constant) else Output(value))
        elif isinstance(node, Set):
            add(Set(node.name, _fold_value(node.value, known)))
        elif isinstance(node, If):
            test = _fold_value(node.test, known)
            if isinstance(test, Constant):
                for inner in fold(node.body if test.value else node.otherwise, known):
                    add(inner)
            else:
                add(If(test, fold(node.body, known), fold(node.otherwise, known)))
        elif isinstance(node, For):
            add(For(node.name, _fold_value(node.values, known), fold(node.body, known)))
        elif isinstance(node, Generation):
            add(Generation(fold(node.body, known)))
        else:
            add(node)
    return tuple(found)


# --- tree to functions


def _value(node: object) -> Callable[[dict], object]:
    """A function from the names in scope to the node's value."""
    if isinstance(node, Constant):
        return lambda scope, value=node.value: value
    if isinstance(node, Name):
        return lambda scope, name=node.name: scope.get(name)
    parts = [_value(p) for p in node.parts]
    if node.operator == "if":
        test, yes, no = parts
        return lambda scope: yes(scope) if test(scope) else no(scope)
    if node.operator == "and":
        a, b = parts
        return lambda scope: a(scope) and b(scope)
    if node.operator == "or":
        a, b = parts
        return lambda scope: a(scope) or b(scope)
    work = _OPERATORS[node.operator]
    if len(parts) == 1:
        (a,) = parts
        return lambda scope: work(a(scope))
    a, b = parts
    return lambda scope: work(a(scope), b(scope))


# What rendering gives: a text and whether a model is trained on it, or None where a message ends.
Piece = tuple[str, bool] | None


def _render(body: tuple) -> Callable[[dict], Iterator[Piece]]:
    """A function from the names in scope to the pieces of text."""
    steps = [_statement(node) for node in body]

    def run(scope: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return steps[0] if len(steps) == 1 else run


def _statement(node: object) -> Callable[[dict], Iterable[Piece]]:
    if isinstance(node, Text):
        piece = ((node.text, False),)
        return lambda scope: piece
    if isinstance(node, Output):
        value = _value(node.value)
        return lambda scope: ((_text(value(scope)), False),)
    if isinstance(node, Set):
        value = _value(node.value)

        def put(scope: dict) -> tuple:
            scope[node.name] = value(scope)
            return ()

        return put
    if isinstance(node, If):
        test, yes, no = _value(node.test), _render(node.body), _render(node.otherwise)
        return lambda scope: yes(scope) if test(scope) else no(scope)
    if isinstance(node, Generation):
        inner = _render(node.body)
        return lambda scope: (piece and (piece[0], True) for piece in inner(scope))
    values, inner = _value(node.values), _render(node.body)

    def loop(scope: dict) -> Iterator[Piece]:
        found = values(scope)
        if not isinstance(found, (Messages, list, tuple, type(None))):
            raise TemplateError("loops go over messages or lists")
        rest, index = iter(found or ()), 0
        now = next(rest, None)
        while now is not None:
            after = next(rest, None)
            place = {"first": index == 0, "last": after is None, "index0": index, "index": index + 1}
            yield from inner({**scope, node.name: now, "loop": place})
            if isinstance(found, Messages):
                yield None
            now, index = after, index + 1

    return loop


class Template:
    """A compiled template. ``constants`` are the values of names other than ``messages``.

    Names that neither the conversation nor the constants have are None, which prints
    as nothing.
    """

    def __init__(self, source: str, constants: dict[str, object] | None = None):
        tree = parse(source)
        own = _assigned(tree)
        self.constants = dict(constants or {})
        self.tree = fold(tree, {k: v for k, v in self.constants.items() if k not in own})
        self._run = _render(self.tree)

    def pieces(self, messages: Iterable[dict]) -> Iterator[Piece]:
        """The rendered text, piece by piece; ``messages`` are read as the text comes to them."""
        return iter(self._run({**self.constants, "messages": Messages(messages)}))
