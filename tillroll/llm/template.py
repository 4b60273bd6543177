"""A small, sandboxed template language for laying out conversations.

A template is parsed into a syntax tree, its constant parts are worked out once, and the rest
becomes Python closures.  Templates can read the values they are given, loop and choose; they can't
call anything, reach attributes of Python objects or change a value.

    {{ expression }}    {% if e %} {% elif e %} {% else %} {% endif %}    {# comment #}
    {% for name in e %} {% endfor %}      loop.index0, loop.first and loop.last tell the place
    {% generation %} {% endgeneration %}  marks text that a model learns to write

Expressions: text in quotes, whole numbers, true, false, none, names, ``a.b``, ``a['b']``, ``+``
(joins text too), ``==``, ``!=``, ``in``, ``not``, ``and``, ``or``, brackets and ``| filter``.  A missing
name or entry is none, which prints as nothing.  ``-`` inside a tag's edge removes white space there.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

Scope = Mapping[str, Any]
Piece = tuple[str, bool]  # text, and whether it is to be learned

_TAG = re.compile(r"\{\{(-?)(.*?)(-?)\}\}|\{%(-?)(.*?)(-?)%\}|\{#.*?#\}", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|([0-9]+)|([A-Za-z_]\w*)|(==|!=|[-+|.()\[\]]))""", re.DOTALL)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_WORDS = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """The template can't be read."""


@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operation on the values of its parts; it is worked out at once if all of them are constant."""

    function: Callable
    parts: tuple


@dataclass
class Block:
    """A tag with what stands inside it; ``value`` is its expression, ``other`` the branch not taken."""

    kind: str
    value: Any = None
    name: str = ""
    body: list = field(default_factory=list)
    other: list = field(default_factory=list)


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _entry(value: Any, key: Any) -> Any:
    return value.get(key) if isinstance(value, Mapping) else None


def _add(a: Any, b: Any) -> Any:
    return a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b)


def _apply(function: Callable, *parts: Any) -> Any:
    if all(isinstance(p, Const) for p in parts):
        return Const(function(*[p.value for p in parts]))
    return Apply(function, parts)


class _Expression:
    """Reads one expression into a tree, constants folded on the way."""

    def __init__(self, source: str, filters: Mapping[str, Callable]) -> None:
        self.filters, self.tokens, at = filters, [], 0
        while at < len(source.rstrip()):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:].strip()!r}")
            at = found.end()
            self.tokens.append((found.lastindex, found[found.lastindex]))
        self.at = 0

    def whole(self) -> Any:
        tree = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return tree

    def take(self, *wanted: str) -> str | None:
        """The next token if it is one of ``wanted``."""
        if self.at < len(self.tokens) and self.tokens[self.at][0] > 2 and self.tokens[self.at][1] in wanted:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def need(self, kind: int | str) -> str:
        if self.at < len(self.tokens) and kind in self.tokens[self.at]:
            self.at += 1
            return self.tokens[self.at - 1][1]
        raise TemplateError("expression ends too early or holds a wrong part")

    def either(self) -> Any:
        tree = self.both()
        while self.take("or"):
            tree = _apply(lambda a, b: a or b, tree, self.both())
        return tree

    def both(self) -> Any:
        tree = self.inverted()
        while self.take("and"):
            tree = _apply(lambda a, b: a and b, tree, self.inverted())
        return tree

    def inverted(self) -> Any:
        return _apply(lambda a: not a, self.inverted()) if self.take("not") else self.compared()

    def compared(self) -> Any:
        tree = self.joined()
        while sign := self.take("==", "!=", "in"):
            compare = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: _text(a) in _text(b)}[sign]
            tree = _apply(compare, tree, self.joined())
        return tree

    def joined(self) -> Any:
        tree = self.filtered()
        while self.take("+"):
            tree = _apply(_add, tree, self.filtered())
        return tree

    def filtered(self) -> Any:
        tree = self.value()
        while sign := self.take("|", ".", "["):
            if sign == "|":
                name = self.need(3)
                if name not in self.filters:
                    raise TemplateError(f"no filter {name!r}")
                function = self.filters[name]
                tree = _apply(lambda a, function=function: function(_text(a)), tree)
            elif sign == ".":
                tree = _apply(_entry, tree, Const(self.need(3)))
            else:
                tree = _apply(_entry, tree, self.either())
                self.need("]")
        return tree

    def value(self) -> Any:
        if self.take("("):
            tree = self.either()
            self.need(")")
            return tree
        kind, token = self.tokens[self.at] if self.at < len(self.tokens) else (0, "")
        self.at += 1
        if kind == 1:
            return Const(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.DOTALL))
        if kind == 2:
            return Const(int(token))
        if kind == 3:
            return Const(_WORDS[token]) if token in _WORDS else Name(token)
        raise TemplateError("a value is missing")


def parse(source: str, filters: Mapping[str, Callable]) -> list:
    """The syntax tree: text, expressions and blocks."""
    root = Block("whole template")
    open_blocks, target = [root], root.body
    at, strip = 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[at : tag.start() if tag else len(source)]
        text = text.lstrip() if strip else text
        text = text.rstrip() if tag and (tag[1] or tag[4]) else text
        target.append(Const(text))
        if tag is None:
            break
        at, strip = tag.end(), bool(tag[3] or tag[6])
        if tag[2] is not None:
            target.append(_Expression(tag[2], filters).whole())
        if tag[5] is None:
            continue
        word, _, rest = tag[5].strip().partition(" ")
        inner = open_blocks[-1]
        if word in ("if", "for", "generation"):
            block = Block(word)
            if word == "for":
                block.name, _, rest = (part.strip() for part in rest.partition(" in "))
            if word != "generation":
                block.value = _Expression(rest, filters).whole()
            target.append(block)
            open_blocks.append(block)
            target = block.body
        elif word == "elif" and inner.kind in ("if", "elif"):
            block = Block("elif", _Expression(rest, filters).whole())
            inner.other.append(block)
            open_blocks.append(block)
            target = block.body
        elif word == "else" and inner.kind in ("if", "elif"):
            target = inner.other
        elif word == "endif" or (word.startswith("end") and word[3:] == inner.kind):
            while open_blocks[-1].kind == "elif" and word == "endif":
                open_blocks.pop()
            if open_blocks.pop().kind != word[3:]:
                raise TemplateError(f"{word} closes nothing")
            # Go on in the branch that the closed block stands in.
            outer = open_blocks[-1]
            target = outer.other if outer.other and outer.kind in ("if", "elif") else outer.body
        else:
            raise TemplateError(f"unexpected {word!r}")
    if len(open_blocks) > 1:
        raise TemplateError(f"{open_blocks[-1].kind} is never closed")
    return root.body


def _valued(tree: Any) -> Callable[[Scope], Any]:
    """A closure that gives an expression's value."""
    if isinstance(tree, Const):
        return lambda scope, value=tree.value: value
    if isinstance(tree, Name):
        return lambda scope, name=tree.name: scope.get(name)
    function, parts = tree.function, [_valued(p) for p in tree.parts]
    if len(parts) == 1:
        return lambda scope, part=parts[0]: function(part(scope))
    return lambda scope, a=parts[0], b=parts[1]: function(a(scope), b(scope))


def _written(nodes: list, learned: bool = False) -> Callable[[Scope], Iterator[Piece]]:
    """A closure that writes the pieces of ``nodes``; neighbouring constant text is one piece."""
    steps: list[Callable[[Scope], Iterator[Piece]]] = []
    constant = ""
    for node in [*_resolved(nodes), None]:
        if isinstance(node, Const):
            constant += _text(node.value)
            continue
        if constant:
            steps.append(lambda scope, piece=(constant, learned): iter((piece,)))
            constant = ""
        if isinstance(node, Block):
            steps.append(_BLOCKS[node.kind](node, learned))
        elif node is not None:
            steps.append(lambda scope, value=_valued(node): iter(((_text(value(scope)), learned),)))

    def write(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return write


def _resolved(nodes: list) -> Iterator[Any]:
    """The nodes, with choices already made where the condition is constant."""
    for node in nodes:
        if isinstance(node, Block) and node.kind in ("if", "elif") and isinstance(node.value, Const):
            yield from _resolved(node.body if node.value.value else node.other)
        else:
            yield node


def _choice(block: Block, learned: bool) -> Callable[[Scope], Iterator[Piece]]:
    test, then, other = _valued(block.value), _written(block.body, learned), _written(block.other, learned)
    return lambda scope: then(scope) if test(scope) else other(scope)


def _loop(block: Block, learned: bool) -> Callable[[Scope], Iterator[Piece]]:
    items, body, name = _valued(block.value), _written(block.body, learned), block.name

    def write(scope: Scope) -> Iterator[Piece]:
        ahead = iter(items(scope) or ())
        item, index, end = next(ahead, ahead), 0, ahead
        while item is not end:  # one item ahead, so that long conversations needn't be held whole
            after = next(ahead, end)
            place = {"index0": index, "first": index == 0, "last": after is end}
            yield from body({**scope, name: item, "loop": place})
            item, index = after, index + 1

    return write


_BLOCKS: dict[str, Callable] = {
    "if": _choice,
    "elif": _choice,
    "for": _loop,
    "generation": lambda block, learned: _written(block.body, True),
}


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Scope], Iterator[Piece]]:
    """A function from the template's values to its output, piece by piece."""
    return _written(parse(source, filters))
