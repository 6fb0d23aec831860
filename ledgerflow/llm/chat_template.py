"""A small sandboxed template language for chat formats.

A template is text with ``{{ expression }}`` outputs and ``{% statement %}``
blocks: ``for NAME in EXPRESSION`` / ``endfor``, ``if`` / ``elif`` / ``else`` /
``endif``, ``set NAME = EXPRESSION``, and ``generation`` / ``endgeneration``
around what a model is trained to write. Expressions have literals, names,
``a.key`` and ``a[key]`` on mappings and lists only, comparisons, ``and``,
``or``, ``not``, ``in``, ``+``, ``~`` (joins as text) and ``value | filter``.
There are no calls and no Python attributes, so a template reaches only the
values it is given.

``compile_template`` parses the source into a tree of tuples, folds constant
parts, and turns the tree into closures.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Iterator

Node = tuple
Pieces = Iterator[tuple[str, bool]]  # text, and whether it is under a generation marker

_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:(\d+)|("(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*')|([A-Za-z_]\w*)|(==|!=|<=|>=|[-+~<>.|()\[\]]))""")
_CHARACTERS = {"n": "\n", "t": "\t", "r": "\r"}


def escape_controls(text: str) -> str:
    """Put a backslash into every ``<|``, so that a text cannot hold a control string; see ``unescape_controls``."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape_controls(text: str) -> str:
    """The text that ``escape_controls`` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def escape_line(text: str) -> str:
    """Escape a text for a header line: line feeds and control strings; see ``unescape_line``."""
    return escape_controls(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    """The text that ``escape_line`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape_controls(text))


FILTERS: dict[str, Callable] = {
    "escape": escape_controls, "line": escape_line, "trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len,
}
BINARY: dict[str, Callable] = {
    "==": operator.eq, "!=": operator.ne, "<": operator.lt, ">": operator.gt, "<=": operator.le, ">=": operator.ge,
    "+": operator.add, "~": lambda a, b: as_text(a) + as_text(b), "in": lambda a, b: a in b,
}
PRECEDENCE = [{"==", "!=", "<", ">", "<=", ">=", "in"}, {"+"}, {"~"}]
CONSTANTS = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """The template's source is not valid, or reaches for something it may not use."""


def as_text(value) -> str:
    return "" if value is None else str(value)


def item(value, key):
    """``value[key]`` of a mapping or list; None if it is missing or the value is of another kind."""
    if isinstance(value, dict):
        return value.get(key)
    if isinstance(value, (list, tuple)) and isinstance(key, int):
        return value[key] if -len(value) <= key < len(value) else None
    return None


class _Expression:
    """Recursive descent over one expression's tokens."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        while source[at:].strip():
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(m)
            at = m.end()
        self.at = 0

    def next_is(self, *wanted: str) -> str | None:
        m = self.tokens[self.at] if self.at < len(self.tokens) else None
        symbol = m and (m[3] or m[4])
        if symbol in wanted:
            self.at += 1
            return symbol
        return None

    def expect(self, symbol: str) -> None:
        if not self.next_is(symbol):
            raise TemplateError(f"{symbol!r} is missing")

    def name(self) -> str:
        m = self.tokens[self.at] if self.at < len(self.tokens) else None
        if not m or not m[3]:
            raise TemplateError("a name is missing")
        self.at += 1
        return m[3]

    def whole(self) -> Node:
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][0]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.next_is("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.next_is("and"):
            node = ("and", node, self.negated())
        return node

    def negated(self) -> Node:
        return ("not", self.negated()) if self.next_is("not") else self.binary(0)

    def binary(self, level: int) -> Node:
        if level == len(PRECEDENCE):
            return self.value()
        node = self.binary(level + 1)
        while symbol := self.next_is(*PRECEDENCE[level]):
            node = ("binary", symbol, node, self.binary(level + 1))
        return node

    def value(self) -> Node:
        if self.next_is("("):
            node = self.either()
            self.expect(")")
        elif self.next_is("-"):
            node = ("negative", self.value())
        else:
            m = self.tokens[self.at] if self.at < len(self.tokens) else None
            if not m or m[4]:
                raise TemplateError("a value is missing")
            self.at += 1
            if m[1]:
                node = ("const", int(m[1]))
            elif m[2]:
                node = ("const", re.sub(r"\\(.)", lambda c: _CHARACTERS.get(c[1], c[1]), m[2][1:-1], flags=re.S))
            else:
                node = ("const", CONSTANTS[m[3]]) if m[3] in CONSTANTS else ("name", m[3])
        while symbol := self.next_is(".", "[", "|"):
            if symbol == ".":
                node = ("item", node, ("const", self.name()))
            elif symbol == "[":
                node = ("item", node, self.either())
                self.expect("]")
            else:
                name = self.name()
                if name not in FILTERS:
                    raise TemplateError(f"there is no filter {name!r}")
                node = ("filter", name, node)
        return node


def parse(source: str) -> list[Node]:
    """The template's statements as a tree of tuples."""
    parts: list[tuple[str, str]] = []
    at = 0
    for m in _TAGS.finditer(source):
        parts += [("text", source[at : m.start()]), ("output", m[1]) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    parts.append(("text", source[at:]))
    stream = iter(parts)

    def block(*ends: str) -> tuple[list[Node], str]:
        body: list[Node] = []
        for kind, text in stream:
            word, _, rest = text.partition(" ")
            if kind == "text":
                body.append(("text", text))
            elif kind == "output":
                body.append(("output", _Expression(text).whole()))
            elif word in ends:
                return body, text
            elif word == "for":
                e = _Expression(rest)
                name = e.name()
                e.expect("in")
                body.append(("for", name, e.whole(), block("endfor")[0]))
            elif word == "if":
                branches, test = [], rest
                while True:
                    inner, end = block("elif", "else", "endif")
                    branches.append((_Expression(test).whole(), inner))
                    word, _, test = end.partition(" ")
                    if word != "elif":
                        break
                body.append(("if", branches, block("endif")[0] if word == "else" else []))
            elif word == "set":
                name, _, value = rest.partition("=")
                body.append(("set", name.strip(), _Expression(value).whole()))
            elif word == "generation":
                body.append(("generation", block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected {text!r}")
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return body, ""

    return block()[0]


def fold(node: Node) -> Node:
    """The expression with every constant part computed."""
    kind = node[0]
    if kind in ("const", "name"):
        return node
    node = tuple(fold(x) if isinstance(x, tuple) else x for x in node)
    if all(x[0] == "const" for x in node[1:] if isinstance(x, tuple)):
        return ("const", expression(node)({}))
    return node


def fold_body(body: list[Node]) -> list[Node]:
    """Statements with folded expressions, decided branches taken and neighbouring texts joined."""
    out: list[Node] = []
    for node in body:
        kind = node[0]
        if kind == "output":
            node = ("output", fold(node[1]))
            if node[1][0] == "const":
                node = ("text", as_text(node[1][1]))
        elif kind == "for":
            node = ("for", node[1], fold(node[2]), fold_body(node[3]))
        elif kind == "set":
            node = ("set", node[1], fold(node[2]))
        elif kind == "generation":
            node = ("generation", fold_body(node[1]))
        elif kind == "if":
            branches, rest = [], fold_body(node[2])
            for test, inner in ((fold(t), fold_body(b)) for t, b in node[1]):
                if test[0] != "const":
                    branches.append((test, inner))
                elif test[1]:
                    rest = inner
                    break
            if not branches:
                out += rest
                continue
            node = ("if", branches, rest)
        out.append(node)
    joined: list[Node] = []
    for node in out:
        if node[0] == "text" and joined and joined[-1][0] == "text":
            joined[-1] = ("text", joined[-1][1] + node[1])
        elif node != ("text", ""):
            joined.append(node)
    return joined


def expression(node: Node) -> Callable[[dict], object]:
    """A closure that computes an expression from the names in scope."""
    kind = node[0]
    if kind == "const":
        return lambda scope, value=node[1]: value
    if kind == "name":
        return lambda scope, name=node[1]: scope.get(name)
    if kind == "filter":
        apply, a = FILTERS[node[1]], expression(node[2])
        return (lambda scope: len(a(scope) or "")) if node[1] == "length" else lambda scope: apply(as_text(a(scope)))
    if kind == "binary":
        apply, a, b = BINARY[node[1]], expression(node[2]), expression(node[3])
        return lambda scope: apply(a(scope), b(scope))
    a = expression(node[1])
    if kind == "not":
        return lambda scope: not a(scope)
    if kind == "negative":
        return lambda scope: -a(scope)
    b = expression(node[2])
    if kind == "item":
        return lambda scope: item(a(scope), b(scope))
    return (lambda scope: a(scope) and b(scope)) if kind == "and" else lambda scope: a(scope) or b(scope)


def statements(body: list[Node], generated: bool = False) -> Callable[[dict], Pieces]:
    """A closure that renders statements piece by piece."""
    steps = [_statement(node, generated) for node in body]

    def run(scope: dict) -> Pieces:
        for step in steps:
            yield from step(scope)

    return run


def _statement(node: Node, generated: bool) -> Callable[[dict], Iterable[tuple[str, bool]]]:
    kind = node[0]
    if kind == "text":
        piece = ((node[1], generated),)
        return lambda scope: piece
    if kind == "output":
        value = expression(node[1])
        return lambda scope: ((as_text(value(scope)), generated),)
    if kind == "generation":
        return statements(node[1], True)
    if kind == "set":
        value = expression(node[2])

        def assign(scope: dict) -> tuple:
            scope[node[1]] = value(scope)
            return ()

        return assign
    if kind == "if":
        branches = [(expression(test), statements(inner, generated)) for test, inner in node[1]]
        rest = statements(node[2], generated)
        return lambda scope: next((run for test, run in branches if test(scope)), rest)(scope)
    name, values, inner = node[1], expression(node[2]), statements(node[3], generated)

    def loop(scope: dict) -> Pieces:
        for index, value in enumerate(values(scope) or ()):
            yield from inner(scope | {name: value, "loop": {"index0": index, "index": index + 1, "first": index == 0}})

    return loop


def compile_template(source: str) -> Callable[..., Pieces]:
    """A function of named values that yields the rendered text in pieces.

    Lists among the values may be iterators: a loop takes one value at a time,
    so a conversation need not fit into memory.
    """
    run = statements(fold_body(parse(source)))
    return lambda **values: (piece for piece in run(dict(values)) if piece[0])


