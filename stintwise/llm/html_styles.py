"""Resolve the subset of a page's CSS that affects text visibility and layout.

Tag, class and id selectors with descendant or child combinators are matched exactly and cascade as in a
browser. Conditional rules, such as media queries, attribute selectors or `:hover`, can reveal text that
other rules hide but never hide text themselves, so text is kept when its visibility is uncertain.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

# Supported CSS properties, and the values that hide text.
_DECLARATION = re.compile(
    r"(?<![\w*-])(display|visibility|white-space|text-align)\s*+:\s*+([a-z-]++)[^;!]*+(!\s*+important)?",
    re.IGNORECASE,
)
_HIDDEN_STYLE_VALUES = {"display": {"none"}, "visibility": {"hidden", "collapse"}}

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"|'[^'\n]*+'|<!--|-->""", re.DOTALL
)
_BLOCK_DELIMITER = re.compile(r"([^{}]*+)([{}]|\Z)")
_GENERATED_CONTENT = re.compile(
    r"::|:(?:before|after|first-letter|first-line)\b", re.IGNORECASE
)
_ARGUMENTS = re.compile(r"\((?:[^()]++|\([^()]*+\))*+\)|\[[^\[\]]*+\]")
_PSEUDO_CLASS = re.compile(r":[\w-]*+")
_COMPOUND_SELECTOR = re.compile(r"\s*+([>+~]?)\s*+([^\s>+~]++)")
_SIMPLE_SELECTOR = re.compile(r"[.#]?[^.#*]++")
_INLINE_SPECIFICITY = (float("inf"),)


class _CompoundSelector(NamedTuple):
    """The simple selectors that an element must match, and whether they follow a child combinator (`>`)."""

    names: frozenset[str]
    is_child: bool


class _Rule(NamedTuple):
    steps: list[_CompoundSelector]
    is_certain: bool
    specificity: tuple
    place: int
    declarations: list[tuple[str, str, bool]]


def selector_names(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the tag, `.class` and `#id` selectors that match an element."""
    return {
        tag,
        "#" + attributes.get("id", ""),
        *("." + name for name in attributes.get("class", "").split()),
    }


class StyleSheet:
    """CSS rules parsed from the (media, css) pairs of style elements, indexed by a required simple selector."""

    def __init__(self, sheets: Iterable[tuple[str, str]] = ()):
        self.rules: dict[str, list[_Rule]] = defaultdict(list)
        blocks = (
            block
            for media, css in sheets
            if _DECLARATION.search(css)
            for block in _parse_rules(media, css)
        )
        for source_order, (selectors, declarations, is_unconditional) in enumerate(
            blocks
        ):
            for selector in _ARGUMENTS.sub(":x", selectors).split(","):
                if not _GENERATED_CONTENT.search(selector):
                    self._add(
                        selector.strip(), is_unconditional, source_order, declarations
                    )

    def style(
        self,
        names: set[str],
        get_ancestors: Callable[[], list[set[str]]],
        inline_style: str,
    ) -> dict[str, str]:
        """Return an element's cascaded style. `get_ancestors` returns ancestor selector names, innermost first."""
        unconditional = [
            ((important, _INLINE_SPECIFICITY), name, value)
            for name, value, important in _parse_declarations(inline_style)
        ]
        candidates = [
            rule for name in (*sorted(names), "*") for rule in self.rules.get(name, ())
        ]
        path = [names, *get_ancestors()] if candidates else []
        conditional = []
        for rule in candidates:
            if _matches_selector(rule.steps, path):
                for name, value, important in rule.declarations:
                    priority = important, rule.specificity, rule.place
                    (unconditional if rule.is_certain else conditional).append(
                        (priority, name, value)
                    )
        style = {
            name: value
            for _, name, value in sorted(
                unconditional, key=lambda declaration: declaration[0]
            )
        }
        for _, name, value in conditional:
            if style.get(name) in _HIDDEN_STYLE_VALUES.get(name, ()):
                style[name] = value
        return style

    def _add(
        self,
        selector: str,
        is_unconditional: bool,
        source_order: int,
        declarations: list,
    ) -> None:
        steps = []
        for combinator, compound in _COMPOUND_SELECTOR.findall(
            " ".join(selector.split())
        ):
            is_child = combinator == ">"
            if combinator in ("+", "~") and steps:
                is_child = steps.pop().is_child
                is_unconditional = False
            names = (
                name if name[0] in ".#" else name.lower()
                for name in _SIMPLE_SELECTOR.findall(_PSEUDO_CLASS.sub("", compound))
            )
            steps.append(_CompoundSelector(frozenset(names), is_child))
        is_unconditional = is_unconditional and ":" not in selector
        if steps and (is_unconditional or any(step.names for step in steps)):
            prefixes = [name[0] for step in steps for name in step.names]
            specificity = prefixes.count("#"), prefixes.count("."), len(prefixes)
            rule = _Rule(
                steps, is_unconditional, specificity, source_order, declarations
            )
            self.rules[min(steps[-1].names, default="*")].append(rule)


def _parse_rules(media: str, css: str) -> Iterator[tuple[str, list, bool]]:
    """Yield (selectors, declarations, is_unconditional) for each rule, skipping print-only rules."""
    block_stack = [(False, False, "")]
    for text, delimiter in _BLOCK_DELIMITER.findall(
        f"@media {media}{{{_COMMENT_OR_STRING.sub('', css)}}}"
    ):
        is_print_only, is_conditional, prelude = block_stack[-1]
        if delimiter == "{":
            inner_prelude = text.rpartition(";")[2].strip()
            tokens = set(inner_prelude.lower().split()) - {"only"}
            always_applies = not inner_prelude.startswith("@") or tokens <= {
                "@media",
                "all",
                "screen",
            }
            is_nested = bool(prelude) and not prelude.startswith("@")
            block_stack.append(
                (
                    is_print_only or tokens == {"@media", "print"},
                    is_conditional or is_nested or not always_applies,
                    inner_prelude,
                )
            )
        elif len(block_stack) > 1:
            block_stack.pop()
            if (
                not is_print_only
                and not prelude.startswith("@")
                and (declarations := _parse_declarations(text))
            ):
                yield prelude, declarations, not is_conditional


def _parse_declarations(text: str) -> list[tuple[str, str, bool]]:
    return [
        (name.lower(), value.lower(), bool(important))
        for name, value, important in _DECLARATION.findall(text)
    ]


def _matches_selector(
    steps: Sequence[_CompoundSelector], path: Sequence[set[str]]
) -> bool:
    """Check whether a selector matches an element. `path` holds its selector names, then those of its ancestors."""
    positions = [0]
    for names, is_child in reversed(steps):
        next_positions = [
            position + 1
            for position in positions
            if position < len(path) and names <= path[position]
        ]
        if not next_positions:
            return False
        positions = next_positions if is_child else range(next_positions[0], len(path))
    return True
