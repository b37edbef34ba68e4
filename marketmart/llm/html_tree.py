"""A lenient HTML parser that builds an element tree and infers omitted tags."""

import html
import re
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import dataclass, field


def tag_set(names: str) -> frozenset[str]:
    """Build a set of tag names from a whitespace-separated string."""
    return frozenset(names.split())


# Element categories, based on the parsing section of the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADING_TAGS | tag_set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr li listing main menu nav ol p pre search section summary
    table ul xmp"""
)
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("thead tbody tfoot")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption tr")
_VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set("iframe noembed noframes noscript script style xmp")
_ESCAPABLE_TEXT_TAGS = tag_set("textarea title")
_FOREIGN_TAGS = tag_set("math svg")
_FORMATTING_TAGS = tag_set("a b big code em font i nobr s small strike strong tt u")
_WRAPPER_TAGS = tag_set("body colgroup head html")
_DEFAULT_SCOPE = CELL_TAGS | tag_set(
    "applet button caption marquee object table template"
)
_TABLE_SCOPE = tag_set("table template")
_LIST_SCOPE = _DEFAULT_SCOPE | tag_set("dl menu ol ul")
_NO_REFORMAT_TAGS = (
    BLOCK_TAGS | _TABLE_PART_TAGS | _RAW_TEXT_TAGS | _ESCAPABLE_TEXT_TAGS
)
# Maximum number of formatting elements per tag queued for reopening, as in the HTML standard.
_MAX_REOPENED_PER_TAG = 3

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _DEFAULT_SCOPE | BLOCK_TAGS),
    "li": (tag_set("li"), _LIST_SCOPE),
    "option": (tag_set("option"), _DEFAULT_SCOPE | tag_set("select")),
    "optgroup": (tag_set("optgroup option"), _DEFAULT_SCOPE | tag_set("select")),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _LIST_SCOPE)),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), _DEFAULT_SCOPE | tag_set("ruby"))),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _DEFAULT_SCOPE | BLOCK_TAGS)),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element whose children are elements or text strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse_html(source: str) -> Element:
    """Parse any string into a tree, dropping comments, decoding entities and closing open elements."""
    source = source.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    builder = _TreeBuilder()
    position = int(source.startswith("\ufeff"))
    while match := _MARKUP_PATTERN.search(source, position):
        builder.text(_unescape(source[position : match.start()]))
        position, (closing_slash, tag, raw_attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if not tag or tag in _WRAPPER_TAGS:
            builder.name_root(raw_attributes)
        elif closing_slash:
            builder.end(tag)
        elif builder.start(tag, raw_attributes) and (
            tag in _RAW_TEXT_TAGS or tag in _ESCAPABLE_TEXT_TAGS
        ):
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(source, position)
                .start()
            )
            content, position = source[position:end], end
            builder.text(content if tag in _RAW_TEXT_TAGS else _unescape(content))
    builder.text(_unescape(source[position:]))
    return builder.open[0]


def _unescape(text: str) -> str:
    """Decode character references, including those that exceed the `int` digit limit."""
    return (
        html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(text))
    return {name.lower(): _unescape("".join(value)) for name, *value in matches}


class _TreeBuilder:
    """Builds the tree using a stack of open elements, indexed by tag to avoid linear scans.

    Each open element has a rank that increases with depth and is stable when an ancestor is removed
    from the stack. A formatting element that is implicitly closed with another element is reopened
    for subsequent text, until its own end tag or the end of its cell. Only formatting elements with
    attributes can affect the output, so only those are reopened.
    """

    def __init__(self):
        self.open = [Element("html")]
        self._ranks = [0]
        self._ranks_by_tag: dict[str, list[int]] = {}
        # Formatting elements to reopen, outermost first, for each open scope (e.g. a table cell).
        self._interrupted: list[list[Element]] = [[]]

    def text(self, text: str) -> None:
        if text:
            if self._interrupted[-1] and not text.isspace():
                self._reopen()
            self.open[-1].children.append(text)

    def name_root(self, raw_attributes: str) -> None:
        """Merge the id and classes of a wrapper tag, such as `body`, into the root element."""
        root_attributes = self.open[0].attributes
        for name, value in _parse_attributes(raw_attributes).items():
            if name in ("class", "id"):
                root_attributes[name] = f"{root_attributes.get(name, '')} {value}"

    def start(self, tag: str, raw_attributes: str = "") -> bool:
        """Handle a start tag and return whether its element remains open."""
        if tag in _TABLE_PART_TAGS and not self._enter_table(tag):
            return False
        while tag in _IMPLIED_END_TAGS and (
            depth := self._find(*_IMPLIED_END_TAGS[tag])
        ):
            self._close_from(depth)
        if tag in BLOCK_TAGS and (depth := self._find({"p"}, _DEFAULT_SCOPE)):
            self._close_from(depth)
        if tag == "a":
            self._forget(tag)
        if self._interrupted[-1] and tag not in _NO_REFORMAT_TAGS:
            self._reopen()

        element = Element(tag, _parse_attributes(raw_attributes))
        self.open[-1].children.append(element)
        is_self_closing = raw_attributes.endswith("/") and (
            tag in _FOREIGN_TAGS or self._find(_FOREIGN_TAGS, ())
        )
        if tag in _VOID_TAGS or is_self_closing:
            return False
        self._push(element)
        return True

    def end(self, tag: str) -> None:
        if self._forget(tag):
            return
        is_table_tag = tag in _TABLE_PART_TAGS or tag == "table"
        scope = (
            _TABLE_SCOPE
            if is_table_tag
            else _LIST_SCOPE if tag == "li" else _DEFAULT_SCOPE
        )
        target_tags = HEADING_TAGS if tag in HEADING_TAGS else {tag}
        depth = self._find(target_tags, () if tag == "template" else scope)
        if not depth:
            if tag in ("br", "p") and self.start(tag):
                self._close(-1)
        elif (
            tag in BLOCK_TAGS
            or tag in _DEFAULT_SCOPE
            or is_table_tag
            or self._find(BLOCK_TAGS, {tag}) is None
        ):
            self._close_from(depth)
        else:
            # An inline end tag inside a nested block must not close that block.
            self._close(depth)

    def _enter_table(self, tag: str) -> bool:
        """Unwind the stack to a valid parent for a table tag. Return False if outside a table."""
        parent_tags = {"table"}
        if tag in CELL_TAGS or tag == "tr":
            parent_tags |= ROW_GROUP_TAGS | ({"tr"} - {tag})
        if not (depth := self._find(parent_tags, {"template"})):
            return False
        self._close_from(depth + 1)
        if tag in CELL_TAGS and self.open[-1].tag != "tr":
            self.start("tr")
        elif tag == "tr" and self.open[-1].tag == "table":
            self.start("tbody")
        return True

    def _push(self, element: Element) -> None:
        self.open.append(element)
        self._ranks.append(self._ranks[-1] + 1)
        self._ranks_by_tag.setdefault(element.tag, []).append(self._ranks[-1])
        if element.tag in _DEFAULT_SCOPE:
            self._interrupted.append([])

    def _reopen(self) -> None:
        if (
            self.open[-1].tag in _RAW_TEXT_TAGS
            or self.open[-1].tag in _ESCAPABLE_TEXT_TAGS
        ):
            return
        for element in self._interrupted[-1]:
            clone = Element(element.tag, dict(element.attributes))
            self.open[-1].children.append(clone)
            self._push(clone)
        self._interrupted[-1].clear()

    def _forget(self, tag: str) -> bool:
        """Remove the innermost `tag` element queued for reopening and return whether one existed."""
        pending = self._interrupted[-1]
        for idx in reversed(range(len(pending))):
            if pending[idx].tag == tag:
                del pending[idx]
                return True
        return False

    def _close(self, depth: int) -> None:
        """Close the element at `depth`, which must be the innermost open element with its tag."""
        tag = self.open.pop(depth).tag
        del self._ranks[depth], self._ranks_by_tag[tag][-1]
        if not self._ranks_by_tag[tag]:
            del self._ranks_by_tag[tag]

    def _close_from(self, depth: int) -> None:
        """Close an element and its descendants, queuing nested formatting elements for reopening."""
        while len(self.open) > depth:
            current, pending = self.open[-1], self._interrupted[-1]
            if (
                current.attributes
                and current.tag in _FORMATTING_TAGS
                and len(self.open) > depth + 1
            ):
                if (
                    sum(element.tag == current.tag for element in pending)
                    < _MAX_REOPENED_PER_TAG
                ):
                    pending.insert(0, current)
            self._close(-1)

    def _find(self, tags: Collection[str], scope: Collection[str]) -> int | None:
        """Return the depth of the innermost open element in `tags`, unless a `scope` tag is deeper."""
        rank = self._innermost(tags)
        return (
            bisect_left(self._ranks, rank)
            if rank and rank >= self._innermost(scope)
            else None
        )

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the highest rank among open elements in `tags`, or 0 if there are none."""
        ranks = self._ranks_by_tag
        smaller, larger = (ranks, tags) if len(ranks) < len(tags) else (tags, ranks)
        return max([ranks[tag][-1] for tag in smaller if tag in larger], default=0)
