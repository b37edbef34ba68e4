"""A minimal CSS cascade for the properties that control text visibility and layout.

Tag, class and id selectors with descendant and child combinators are matched exactly. Rules with
other conditions, such as viewport width or sibling elements, can only unhide content hidden by
other rules, so text is kept when a match is uncertain. Print rules, pseudo-elements and
user-action pseudo-classes are ignored.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from marketmart.llm.html_tree import Element

_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)[^;!]*(!\s*important)?"
)
_HIDDEN_VALUES = frozenset({"collapse", "hidden", "none"})
_DEFAULT_VALUE = "revert"

_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_APPLICABLE_AT_RULE_PATTERN = re.compile(
    r"@layer\b.*|@media\s*+(?:only\s++)?(?:all|screen)?", re.IGNORECASE
)
_IGNORED_AT_RULE_PATTERN = re.compile(
    r"@media\s++(?:only\s++)?print\b[^,]*|@[\w-]*keyframes\b.*", re.IGNORECASE
)
_IGNORED_PSEUDO_PATTERN = re.compile(
    r"::|:(?:active|after|before|focus|hover|target)\b"
)
_ARGUMENT_PATTERN = re.compile(r"\([^()]*\)")
_ATTRIBUTE_SELECTOR_PATTERN = re.compile(r"\[\s*+([\w-]++)[^\[\]]*\]")
_SELECTOR_STEP_PATTERN = re.compile(r"(>?) ?([^ >]+)")
_SIMPLE_SELECTOR_PATTERN = re.compile(r"[#.:@]?(?:[\w-]|\\.)+")


class _Rule(NamedTuple):
    """A selector and its declarations. Rules sort in cascade order.

    Each step holds whether it must be a direct child of the previous step, and its required features.
    """

    specificity: tuple[int, int, int]
    order: int
    steps: list[tuple[bool, frozenset[str]]]
    style: str


def parse_inline_style(element: Element) -> dict[str, str]:
    """Parse an element's `style` attribute. `!important` takes precedence, then the last value."""
    if not (style := element.attributes.get("style")):
        return {}
    declarations = sorted(
        _DECLARATION_PATTERN.findall(style.lower()), key=lambda decl: bool(decl[2])
    )
    resolved = {name: value for name, value, _ in declarations}
    return {name: value for name, value in resolved.items() if value != _DEFAULT_VALUE}


def inline_style_sheets(root: Element) -> None:
    """Copy the rules in a page's `style` elements into the `style` attributes of matching elements."""
    rules = sorted(_parse_rules(root))
    if not rules:
        return
    steps_by_feature: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for rule_idx, rule in enumerate(rules):
        for step, (_, required) in enumerate(rule.steps):
            steps_by_feature[min(required, default="*")].append((rule_idx, step))
    # The (rule, step) pairs matched at each ancestor, and their counts across all ancestors.
    match_stack = [{(rule_idx, -1) for rule_idx in range(len(rules))}]
    ancestor_matches = Counter(match_stack[0])

    def enter_element(features: set[str]) -> list[str]:
        """Push an element's matches onto the stack and return the styles of fully matched rules."""
        matches = set()
        for feature in features:
            for rule_idx, step in steps_by_feature.get(feature, ()):
                (is_child, required), previous = rules[rule_idx].steps[step], (
                    rule_idx,
                    step - 1,
                )
                if required <= features and (
                    previous in match_stack[-1]
                    if is_child
                    else ancestor_matches[previous]
                ):
                    matches.add((rule_idx, step))
        match_stack.append(matches)
        ancestor_matches.update(matches)
        return [
            rules[idx].style
            for idx, step in sorted(matches)
            if step == len(rules[idx].steps) - 1
        ]

    # The root represents `html` and `body`. Skip their styles: pages that hide them unhide by script.
    enter_element(_get_selector_features(root))
    enter_element(_get_selector_features(root) | {"body"})
    stack = [iter(_child_elements(root))]
    while stack:
        if element := next(stack[-1], None):
            if styles := enter_element(_get_selector_features(element)):
                inline_style = element.attributes.get("style", "")
                element.attributes["style"] = ";".join([*styles, inline_style])
            stack.append(iter(_child_elements(element)))
        else:
            stack.pop()
            ancestor_matches.subtract(match_stack.pop())


def _child_elements(parent: Element) -> list[Element]:
    return [child for child in parent.children if isinstance(child, Element)]


def _get_selector_features(element: Element) -> set[str]:
    """Return the features a selector can match: the tag, `#id`, each `.class` and `@attribute`."""
    ids, classes = (
        element.attributes.get(name, "").split() for name in ("id", "class")
    )
    by_prefix = {"#": ids, ".": classes, "@": element.attributes}
    return {
        "*",
        element.tag,
        *(prefix + name for prefix, names in by_prefix.items() for name in names),
    }


def _parse_rules(root: Element) -> Iterator[_Rule]:
    blocks = (
        block
        for sheet in _find_style_elements(root)
        for block in _parse_rule_blocks(sheet)
    )
    for order, (selectors, declarations, is_unconditional) in enumerate(blocks):
        full_style = ";".join(
            f"{name}:{value}{priority}" for name, value, priority in declarations
        )
        unhide_style = ";".join(
            f"{name}:{_DEFAULT_VALUE}{priority}"
            for name, value, priority in declarations
            if name != "white-space" and value not in _HIDDEN_VALUES
        )
        for selector in _ATTRIBUTE_SELECTOR_PATTERN.sub(
            r"@\1:test", _ARGUMENT_PATTERN.sub("", selectors)
        ).split(","):
            *siblings, target = re.split("[+~]", " ".join(selector.split()))
            prefixes = [
                feature[0] for feature in _SIMPLE_SELECTOR_PATTERN.findall(selector)
            ]
            style = (
                full_style
                if is_unconditional and not siblings and ":" not in prefixes
                else unhide_style
            )
            steps = [
                (bool(combinator), _parse_compound_selector(compound))
                for combinator, compound in _SELECTOR_STEP_PATTERN.findall(target)
            ]
            if style and steps and not _IGNORED_PSEUDO_PATTERN.search(selector):
                n_ids, n_classes = prefixes.count("#"), prefixes.count(
                    "."
                ) + prefixes.count(":")
                yield _Rule((n_ids, n_classes, len(prefixes)), order, steps, style)


def _parse_compound_selector(compound: str) -> frozenset[str]:
    names = (
        name.replace("\\", "")
        for name in _SIMPLE_SELECTOR_PATTERN.findall(compound)
        if name[0] != ":"
    )
    return frozenset(
        name if name.startswith(("#", ".")) else name.lower() for name in names
    )


def _find_style_elements(root: Element) -> Iterator[Element]:
    stack = [root]
    while stack:
        element = stack.pop()
        if element.tag == "style":
            yield element
        elif element.tag != "template":
            stack += reversed(_child_elements(element))


def _parse_rule_blocks(
    sheet: Element,
) -> Iterator[tuple[str, list[tuple[str, str, str]], bool]]:
    """Yield (selectors, declarations, is_unconditional) for each block that may apply on screen."""

    def evaluate_condition(condition: str, parent_applies: bool | None) -> bool | None:
        if parent_applies is False or _IGNORED_AT_RULE_PATTERN.fullmatch(condition):
            return False
        return (
            parent_applies if _APPLICABLE_AT_RULE_PATTERN.fullmatch(condition) else None
        )

    media = f"@media {sheet.attributes.get('media', '')}".strip()
    open_blocks = [(media, evaluate_condition(media, True))]
    tokens = re.split("([{}])", _COMMENT_PATTERN.sub(" ", "".join(sheet.children)))
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            open_blocks.append(
                (prelude, evaluate_condition(prelude, open_blocks[-1][1]))
            )
        elif len(open_blocks) > 1:
            (prelude, _), (_, parent_applies) = open_blocks.pop(), open_blocks[-1]
            declarations = _DECLARATION_PATTERN.findall(text.lower())
            if (
                declarations
                and parent_applies is not False
                and not re.search("^@|&", prelude)
            ):
                yield prelude, declarations, bool(parent_applies)
