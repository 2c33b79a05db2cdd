"""A simple, unoptimized DOM built on the standard library's HTML parser, used as a reference in extraction tests."""

import re
from collections.abc import Iterator
from html.parser import HTMLParser

_VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


class Element:
    def __init__(self, tag: str, attributes: dict, parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.classes = (attributes.get("class") or "").split()
        self.children: list[Element | str] = []

    def descendants(self) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def select(self, selector: str) -> list["Element"]:
        return [
            element for element in self.descendants() if element._ends(selector.split())
        ]

    def text_of(self, selector: str) -> str | None:
        return next((element.text for element in self.select(selector)), None)

    def link_of(self, selector: str) -> str | None:
        return next(
            (element.attributes.get("href") for element in self.select(selector)), None
        )

    @property
    def text(self) -> str:
        return re.sub(r"\s+", " ", self._raw_text(), flags=re.ASCII).strip(" ")

    def _raw_text(self) -> str:
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child._raw_text()
            for child in self.children
        )

    def _ends(self, selector_parts: list[str]) -> bool:
        *prefix, last_part = selector_parts
        tag, _, class_name = last_part.partition(".")
        if (
            self.parent is None
            or tag not in ("", self.tag)
            or class_name not in ("", *self.classes)
        ):
            return False
        if prefix[-1:] == [">"]:
            return self.parent._ends(prefix[:-1])
        return not prefix or any(
            ancestor._ends(prefix) for ancestor in self._ancestors()
        )

    def _ancestors(self) -> list["Element"]:
        return [self.parent, *self.parent._ancestors()] if self.parent else []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Element("", {}, None)

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs), self.open)
        self.open.children.append(element)
        if tag not in _VOID_TAGS:
            self.open = element

    def handle_endtag(self, tag):
        if tag not in _VOID_TAGS:
            self.open = self.open.parent

    def handle_data(self, data):
        self.open.children.append(data)


def parse_page(html: str | None) -> Element:
    """Parse the HTML and return a synthetic root node containing the page's elements."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root
