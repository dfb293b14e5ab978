"""Resolve the CSS declarations that control whether and how an element's text is displayed.

Type, class, ID and attribute selectors are supported, along with child and descendant combinators. Rules with
other selectors or device-specific media queries are ignored. Selectors are stored in a trie, so an element is
only tested against those whose prefix its ancestors have already matched.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from yenbook.llm.html_tree import Element, ParsedPage

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([\w-]++)(\s*+!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_STYLESHEET_TOKEN = re.compile(r"([^{}]*+)([{}]|\Z)")
_SELECTOR_TOKEN = re.compile(r"[.#]?[\w-]++|\[[^\[\]]*+\]|\s*+[>,]\s*+|\s++|.")
_SCREEN_MEDIA_QUERIES = frozenset(["all", "screen", "only screen"])

# Specificity weights for each selector type and for inline styles.
_TAG, _CLASS, _ID, _INLINE = (2**bits for bits in (0, 16, 32, 48))
_SPECIFICITY = {"#": _ID, ".": _CLASS, "[": _CLASS, "*": 0, ">": 0, " ": 0}


class _Declaration(NamedTuple):
    """A CSS declaration. Instances sort from lowest to highest cascade precedence."""

    is_important: bool
    specificity: int
    place: tuple[int, int]
    name: str
    value: str


@dataclass(eq=False, slots=True)
class _Step:
    """A selector trie node, holding its child nodes and the declarations of selectors that end here."""

    specificity: int = 0
    following: dict[str, "_Step"] = field(default_factory=dict)
    declared: list[_Declaration] = field(default_factory=list)


class Styles(NamedTuple):
    """The partial selector matches at an element, which can continue at any descendant or only at direct children."""

    below: frozenset[_Step]
    at_children: frozenset[_Step] = frozenset()

    def enter(self, element: Element) -> tuple[dict[str, str], "Styles"]:
        """Return a child element's cascaded property values and the selector state for its own children."""
        declarations, child_styles = [], self
        if self.below:
            matched = list(self._matched_by(_selector_keys(element)))
            declarations = [
                declaration for node in matched for declaration in node.declared
            ]
            if matched or self.at_children:
                child_styles = Styles(
                    self.below | _follow_combinator(matched, " "),
                    _follow_combinator(matched, ">"),
                )
        if "style" in element.attributes:
            declarations += _parse_declarations(element.attributes["style"], 0)
        return {
            declaration.name: declaration.value for declaration in sorted(declarations)
        }, child_styles

    def _matched_by(self, keys: set[str]) -> Iterator[_Step]:
        stack = [*self.below, *self.at_children]
        while stack:
            children = stack.pop().following
            matched = [children[key] for key in children.keys() & keys]
            stack += matched
            yield from matched


def page_styles(page: ParsedPage) -> Styles:
    """Build the selector state for the contents of the page's body.

    The body itself is never treated as hidden, since pages only hide it while loading.
    """
    root = _Step()
    for rule_index, (selectors, text) in enumerate(
        rule for sheet in page.style_sheets for rule in _parse_rules(sheet)
    ):
        if declarations := _resolve_cascade(_parse_declarations(text, rule_index)):
            for node in _add_selectors(root, selectors):
                node_declarations = [
                    declaration._replace(specificity=node.specificity)
                    for declaration in declarations
                ]
                node.declared = _resolve_cascade(node.declared + node_declarations)
    root_styles = Styles(frozenset([root] if root.following else []))
    return root_styles.enter(Element("html"))[1].enter(page.root)[1]


def _parse_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and declaration block of each rule that applies to all screens."""
    open_blocks: list[str] = []
    for text, brace in _STYLESHEET_TOKEN.findall(_COMMENT.sub("", sheet)):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            if open_blocks or not _matches_all_screens(prelude.lower()):
                open_blocks.append(prelude)
        elif open_blocks:
            prelude = open_blocks.pop()
            if not open_blocks:
                yield prelude, text


def _matches_all_screens(prelude: str) -> bool:
    media_queries = map(str.strip, prelude.removeprefix("@media").split(","))
    return prelude.startswith("@media") and not _SCREEN_MEDIA_QUERIES.isdisjoint(
        media_queries
    )


def _add_selectors(root: _Step, selectors: str) -> Iterator[_Step]:
    """Insert each selector into the trie and yield its terminal node. Nodes for unsupported tokens never match."""
    node, paren_depth = root, 0
    for token in _SELECTOR_TOKEN.findall(selectors):
        key = re.sub("[\"']", "", token) if token[0] == "[" else token.strip() or " "
        paren_depth += (key == "(") - (key == ")")
        if key == "," and not paren_depth:
            yield node
            node = root
        else:
            weight = _SPECIFICITY.get(key[0], _TAG)
            node = node.following.setdefault(
                key.lower() if weight == _TAG else key, _Step(node.specificity + weight)
            )
    yield node


def _selector_keys(element: Element) -> set[str]:
    """Return all supported simple selectors that match the element."""
    attributes = element.attributes
    keys = {
        "*",
        element.name,
        *(f".{class_name}" for class_name in attributes.get("class", "").split()),
    }
    for name, value in attributes.items():
        keys.update([f"[{name}]", f"[{name}={value}]"])
    return keys | {f"#{attributes['id']}"} if "id" in attributes else keys


def _follow_combinator(nodes: list[_Step], combinator: str) -> frozenset[_Step]:
    return frozenset(
        node.following[combinator] for node in nodes if combinator in node.following
    )


def _parse_declarations(text: str, rule_index: int) -> list[_Declaration]:
    return [
        _Declaration(bool(important), _INLINE, (rule_index, index), name, value)
        for index, (name, value, important) in enumerate(
            _DECLARATION.findall(text.lower())
        )
    ]


def _resolve_cascade(declarations: list[_Declaration]) -> list[_Declaration]:
    return list(
        {declaration.name: declaration for declaration in sorted(declarations)}.values()
    )
