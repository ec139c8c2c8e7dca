"""Parse an HTML page into a tree of its visible content, inferring omitted tags as browsers do.

Implements the parts of the HTML standard that determine text placement and visibility.
Embedded style sheets are applied; external ones are not fetched, and scripts are not executed.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import pairwise

from stintwise.llm.html_styles import StyleSheet, selector_names

# Element categories from the parsing and rendering chapters of the HTML standard.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LIST_TAGS = {"dir", "menu", "ol", "ul"}
CELL_TAGS = {"td", "th"}
TABLE_SECTION_TAGS = {"thead", "tbody", "tfoot"}
PREFORMATTED_TAGS = {"listing", "plaintext", "pre", "textarea", "xmp"}
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p plaintext pre search section summary table xmp".split()
    )
)
_VOID_TAGS = set(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_SCOPE_TAGS = CELL_TAGS | {
    "applet",
    "caption",
    "marquee",
    "object",
    "table",
    "template",
}
_TABLE_PART_TAGS = CELL_TAGS | TABLE_SECTION_TAGS | {"caption", "tr"}
_TABLE_STRUCTURE_TAGS = TABLE_SECTION_TAGS | {"table", "tr"}
_TABLE_SCOPE_TAGS = {"table", "template"}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, _TABLE_SCOPE_TAGS)),
    "tr": ({"tr", "caption"}, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(
        [*TABLE_SECTION_TAGS, "caption"],
        (TABLE_SECTION_TAGS | {"caption"}, _TABLE_SCOPE_TAGS),
    ),
    "table": ({"table"}, _SCOPE_TAGS),
    **{
        tag: ({tag}, _SCOPE_TAGS | {"select"})
        for tag in ["button", "optgroup", "option"]
    },
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
}
# As in browsers, elements nested deeper than this are flattened into siblings. Their text is preserved.
_MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+) >?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#(0*+)(\d*+)(?<=\d{9})")


class Element:
    """A node in the document tree. `children` holds child elements and visible text nodes."""

    __slots__ = (
        "tag",
        "attributes",
        "children",
        "names",
        "align",
        "display",
        "visible",
        "preformatted",
    )

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str],
        names: set[str],
        style: dict[str, str],
        parent: "Element | None",
    ):
        self.tag = tag
        self.attributes = attributes
        self.names = names
        self.children = []
        self.align = style.get("text-align") or attributes.get("align", "").lower()
        hidden_by_default = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        self.display = style.get(
            "display",
            "none" if hidden_by_default else "block" if tag in BLOCK_TAGS else "inline",
        )
        if tag in _HIDDEN_TAGS or (parent and not parent.shows(tag)):
            self.display = "none"
        parent_visible = not parent or parent.visible
        self.visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), parent_visible
        )
        if "white-space" in style:
            self.preformatted = style["white-space"].startswith(("pre", "break-spaces"))
        else:
            self.preformatted = tag in PREFORMATTED_TAGS or bool(
                parent and parent.preformatted
            )

    def shows(self, tag: str | None) -> bool:
        """Return whether a child with this tag (`None` for a text node) is rendered."""
        is_collapsed = (
            self.tag == "details" and "open" not in self.attributes and tag != "summary"
        )
        return self.display != "none" and not is_collapsed


def parse(html: str) -> tuple[Element, str | None]:
    """Return the tree of visible content in `html` and the page title. Never raises on malformed markup."""
    tokens = list(
        _tokenize(html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", ""))
    )
    builder = _TreeBuilder(StyleSheet(_extract_style_sheets(tokens)))
    for handler, *args in tokens:
        handler(builder, *args)
    return builder.open[0], builder.title


class _TreeBuilder:
    def __init__(self, sheet: StyleSheet):
        self.sheet = sheet
        # Leave the root unstyled: pages that hide the entire body reveal it later with a script.
        self.open = [Element("body", {}, {"html", "body"}, {}, None)]
        self.open_tags = Counter()
        self.title = None

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if tag in ("html", "body"):
            self.open[0].names |= selector_names(tag, attributes)
        if tag in ("html", "head", "body", "colgroup") or (
            tag in _TABLE_PART_TAGS and not self.open_tags["table"]
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
            if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
                self._pop()
        elif tag in _TABLE_PART_TAGS:
            self._open_table_down_to(tag)
        element = self._styled(tag, attributes)
        if element.display != "none":
            self._append(element)
        is_foreign = (
            tag in ("svg", "math") or self.open_tags["svg"] or self.open_tags["math"]
        )
        if tag not in _VOID_TAGS and not (self_closing and is_foreign):
            self.open.append(element)
            self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self.open_tags["p"]):
            self.start(tag, {})
        if tag == "template":
            self._close({tag}, set())
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close({tag}, _TABLE_SCOPE_TAGS)
        elif (
            tag in BLOCK_TAGS
            or tag in _HIDDEN_TAGS
            or tag in _SCOPE_TAGS
            or tag in ("button", "select", "svg")
        ):
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS,
            )
        elif self.open_tags[tag]:
            self._end_inline(tag)

    def text(self, text: str) -> None:
        parent = self.open[-1]
        if parent.tag == "title" and self.title is None and not self.open_tags["svg"]:
            self.title = " ".join(text.split())
        if parent.tag in PREFORMATTED_TAGS and not parent.children:
            text = text.removeprefix("\n")
        if parent.visible and parent.shows(None):
            self._append(text)

    def _styled(self, tag: str, attributes: dict[str, str]) -> Element:
        names, style = set(), {}
        if self.sheet.rules or "style" in attributes:
            names = selector_names(tag, attributes)
            style = self.sheet.style(
                names, self._ancestor_names, attributes.get("style", "")
            )
        return Element(tag, attributes, names, style, self.open[-1])

    def _ancestor_names(self) -> list[set[str]]:
        return [element.names for element in reversed(self.open[:_MAX_DEPTH])]

    def _append(self, child: Element | str) -> None:
        self.open[min(len(self.open), _MAX_DEPTH) - 1].children.append(child)

    def _open_table_down_to(self, tag: str) -> None:
        """Close misplaced elements inside the table, then open any implied section and row that `tag` requires."""
        while (
            len(self.open) > 1
            and self.open[-1].tag not in _TABLE_STRUCTURE_TAGS | _TABLE_SCOPE_TAGS
        ):
            self._pop()
        if tag in CELL_TAGS and self.open[-1].tag in TABLE_SECTION_TAGS | {"table"}:
            self.start("tr", {})
        elif tag == "tr" and self.open[-1].tag == "table":
            self.start("tbody", {})

    def _end_inline(self, tag: str) -> None:
        """Close an inline element. Blocks opened inside it stay open."""
        depth = self._find({tag}, _SCOPE_TAGS)
        if depth and any(element.tag in BLOCK_TAGS for element in self.open[depth:]):
            self.open_tags[self.open.pop(depth).tag] -= 1
        else:
            self._close({tag}, _SCOPE_TAGS)

    def _close(self, tags: set[str], scope_tags: set[str]) -> None:
        if depth := self._find(tags, scope_tags):
            while len(self.open) > depth:
                self._pop()

    def _find(self, tags: set[str], scope_tags: set[str]) -> int:
        for depth in range(len(self.open) - 1, max(len(self.open) - _MAX_DEPTH, 0), -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scope_tags:
                break
        return 0

    def _pop(self) -> None:
        self.open_tags[self.open.pop().tag] -= 1


def _tokenize(html: str) -> Iterator[tuple]:
    """Yield a `_TreeBuilder` handler method and its arguments for each tag and text node."""
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield _TreeBuilder.text, _unescape_entities(html[position : match.start()])
        position = match.end()
        slash, name, raw_attributes = match.groups()
        if not name:
            continue
        tag = name.lower()
        if slash:
            yield _TreeBuilder.end, tag
            continue
        attributes = {
            key.lower(): "".join(value)
            for key, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
        }
        yield _TreeBuilder.start, tag, attributes, raw_attributes.endswith("/")
        if tag in _RAW_TEXT_TAGS or tag == "plaintext":
            end_match = tag in _RAW_TEXT_TAGS and re.compile(
                rf"</{tag}[\s/>]", re.IGNORECASE
            ).search(html, position)
            end = end_match.start() if end_match else len(html)
            content, position = html[position:end], end
            yield _TreeBuilder.text, (
                _unescape_entities(content) if tag in ("textarea", "title") else content
            )
    yield _TreeBuilder.text, _unescape_entities(html[position:])


def _extract_style_sheets(tokens: list[tuple]) -> Iterator[tuple[str, str]]:
    """Yield the `media` and CSS of each style element outside a template. Styles also apply to earlier markup."""
    template_depth = 0
    for (handler, tag, *args), next_token in pairwise(tokens):
        if tag == "template" and handler is not _TreeBuilder.text:
            template_depth = (
                template_depth + 1
                if handler is _TreeBuilder.start
                else max(template_depth - 1, 0)
            )
        elif tag == "style" and handler is _TreeBuilder.start and not template_depth:
            yield args[0].get("media", ""), next_token[1]


def _unescape_entities(text: str) -> str:
    if "&#" in text:
        # Python rejects very long integer strings. Truncate to eight digits, which already exceeds the Unicode range.
        text = _OVERLONG_REFERENCE.sub(lambda match: f"&#0{match[2][:8]}", text)
    return unescape(text)
