"""Parse a page's block structure into a flat list of nodes in document order."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tag names, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad adbox ads adslot advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments"
    " consent cookie cookiebar cookies footer gdpr header mainmenu mainnav masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored"
    " subscribe toolbar topbar topnav widget".split()
)

# These start tags implicitly close an open element of the same group, unless a list or table was opened in between.
_IMPLIED_END_TAGS = {
    tag: tag_group
    for tag_group in [("li",), ("dt", "dd"), ("td", "th"), ("tr",)]
    for tag in tag_group
}
_SCOPE_TAGS = ("ul", "ol", "menu", "dl", "table")
# Class names such as "has-sidebar", "comments-open" or "post-header" describe the content, not boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*"
    r"|\S*[-_](?:open|closed|enabled|disabled|free)"
    r"|(?:article|entry|post|story)[-_]+header)(?!\S)"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits. Eight digits already exceed the maximum code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A block element, or a text node if ``tag`` is empty. Its descendants follow it in the list, up to ``end``.

    Counts cover the whole subtree. ``titled`` is true if the node contains an ``h1`` or ``main``, and
    ``furniture`` if it is marked as boilerplate. Inline elements other than links only format text and
    are not counted.
    """

    tag: str
    parent: int
    end: int = 0
    text: str = ""
    classes: str = ""
    furniture: bool = False
    titled: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    children: list[int] = field(default_factory=list)


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes, tolerating malformed or deeply nested markup. The first node is the body."""
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    return builder.finish()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._nodes, self._block = [Node("body", -1)], 0
        # Stack of open elements as (tag, hides_content) pairs, and their stack depths by tag name.
        self._open: list[tuple[str, bool]] = []
        self._depths: dict[str, list[int]] = {}
        self._hidden = 0
        self._parts: list[str] = []
        self._links: Counter[str] = Counter()
        self._anchor_links = False
        self._after_break = False

    def finish(self) -> list[Node]:
        self.close()
        self._close_from(0)
        self._end_text()
        self._nodes[0].end = len(self._nodes)
        return self._nodes

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # The base class raises on unknown marked sections; browsers skip them as comments.
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body") or tag in VOID_TAGS:
            if tag in ("br", "hr") and not self._hidden:
                self._break_line(ends_block=tag == "hr" or self._after_break)
            return
        self._close_implied(tag)
        attributes = {name: value or "" for name, value in attrs}
        is_boilerplate = self._is_furniture(tag, attributes)
        hides_content = (
            bool(self._hidden)
            or tag in SKIPPED_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and tag not in BLOCK_TAGS)
        )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, hides_content))
        if hides_content:
            self._hidden += 1
        elif tag in BLOCK_TAGS:
            self._end_text()
            effective_tag = (
                attributes["role"]
                if attributes.get("role") in ("main", "article")
                else tag
            )
            self._nodes.append(
                Node(
                    effective_tag,
                    self._block,
                    classes=attributes.get("class", ""),
                    furniture=is_boilerplate,
                )
            )
            self._block = len(self._nodes) - 1
        elif tag == "a":
            self._anchor_links = "href" in attributes
            self._links["tags"] += self._anchor_links

    def handle_endtag(self, tag: str) -> None:
        depth = (
            max(map(self._depth_of, HEADING_TAGS))
            if tag in HEADING_TAGS
            else self._depth_of(tag)
        )
        if depth < 0:
            return
        # The end tag of a misnested formatting element must not close blocks that were opened after it.
        if (
            tag in BLOCK_TAGS
            or tag == "a"
            or self._open[depth][1]
            or depth == len(self._open) - 1
        ):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if self._hidden:
            return
        self._parts.append(data)
        self._after_break = self._after_break and data.isspace()
        if self._anchor_links and self._depth_of("a") >= 0:
            self._links["chars"] += len(" ".join(data.split()))

    def _depth_of(self, tag: str) -> int:
        depths = self._depths.get(tag)
        return depths[-1] if depths else -1

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        markers = {tag} & BOILERPLATE_TAGS
        if attributes and tag != "main":
            # The id of a heading or section is usually generated from its title.
            element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
            class_and_id = _MODIFIER_CLASS_PATTERN.sub(
                "", f"{attributes.get('class', '')} {element_id}"
            )
            markers |= {
                token.lower() for token in _NAME_TOKEN_PATTERN.findall(class_and_id)
            } & BOILERPLATE_KEYWORDS
            markers |= {attributes.get("role")} & BOILERPLATE_ROLES
        if markers and max(self._depth_of("pre"), self._depth_of("code")) >= 0:
            return False
        # A header inside an article or main element contains the title, so it is not boilerplate.
        return bool(
            markers - {"header"}
            if max(self._depth_of("article"), self._depth_of("main")) >= 0
            else markers
        )

    def _close_implied(self, tag: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            depth = max(map(self._depth_of, _IMPLIED_END_TAGS[tag]))
            if depth > max(map(self._depth_of, _SCOPE_TAGS)):
                self._close_from(depth)
        unclosed_depth = (
            self._depth_of("p")
            if tag in BLOCK_TAGS
            else self._depth_of("a") if tag == "a" else -1
        )
        if unclosed_depth >= 0 and not (
            self._hidden and unclosed_depth < max(map(self._depth_of, SKIPPED_TAGS))
        ):
            self._close_from(unclosed_depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, hides_content = self._open.pop()
            self._depths[tag].pop()
            if hides_content:
                self._hidden -= 1
            elif tag in BLOCK_TAGS:
                self._end_text()
                self._block = self._attach(self._block)

    def _break_line(self, ends_block: bool) -> None:
        self._parts.append(" ")
        if ends_block:
            self._end_text()
        self._after_break = True

    def _end_text(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_counts = {
                "link_chars": self._links["chars"],
                "tags": self._links["tags"],
                "link_tags": self._links["tags"],
            }
            self._nodes.append(
                Node("", self._block, text=text, chars=len(text), **link_counts)
            )
            self._attach(len(self._nodes) - 1)
        self._parts.clear()
        self._links.clear()
        self._after_break = False

    def _attach(self, index: int) -> int:
        """Attach a completed node to its parent, add its counts to the parent's, and return the parent index."""
        node = self._nodes[index]
        node.end = len(self._nodes)
        parent = self._nodes[node.parent]
        parent.children.append(index)
        parent.titled |= node.titled or node.tag in ("h1", "main")
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + bool(node.tag)
        parent.link_tags += node.link_tags
        return node.parent


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
