"""Main text extraction from web pages, using the composite text density of Sun, Song and Liao (2011).

Each node is assigned a density: its characters per tag, discounted by its proportion of links. A node's
density sum is the total of its children's densities, and peaks where many plain paragraphs are
siblings. That subtree is the core of the content. The minimum density on its path to the body is the
threshold that other subtrees must reach to be included.

Nodes that the page marks as boilerplate (navigation, ads, comments and so on) have zero density,
whether they are identified by a tag, a class name or a heading.
"""

import math
import re
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from cohortlens.llm.batches import make_text_udf
from cohortlens.llm.html_tree import HEADING_TAGS, Node, parse_page

# Elements that contain prose, as opposed to those used for page layout.
PROSE_TAGS = HEADING_TAGS | {
    "",
    "blockquote",
    "dl",
    "figure",
    "hgroup",
    "ol",
    "p",
    "pre",
    "table",
    "ul",
}
LAYOUT_TAGS = frozenset({"center", "div", "section"})
SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
# A subtree similar to the core with this fraction of its density sum is content, even if it resembles a notice or teaser.
CONFIDENT_DENSITY_SUM_RATIO = 0.25
# Density sum multipliers for the page's main article, since comments can be longer than the article,
# and for any other block that starts with a top-level heading.
ARTICLE_WEIGHT, HEADED_WEIGHT = 10, 3
# Minimum link count and link text fraction for a block to be classified as a menu, regardless of position.
MENU_LINKS, MENU_SHARE = 3, 0.8
# A lone text node in a layout element is also a menu at this link text fraction, regardless of link count.
LINK_DENSITY_THRESHOLD = 0.6

# Matches comment section headings in English, French, German and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ )?((reader|user)s?['’]? )?(comments?|replies|commentaires?|kommentare?|comentarios?)[\W\d]*"
    r"|\d+ responses?|leave a (comment|reply)",
    re.IGNORECASE,
)


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text`` (the page's main text) and ``n_chars`` (its length in code points).

    Each page is processed independently and in full, without a shuffle, so duplicate rows are preserved and empty
    input gives empty output. Other columns pass through; existing ``text`` or ``n_chars`` columns are overwritten.
    """
    return (
        pages_df.withColumn("text", main_text("html"))
        .withColumn("n_chars", length("text").cast("long"))
        .drop("html")
    )


def main_text(html: Column | str) -> Column:
    """Return a page's article blocks in document order, joined by blank lines; empty for null or no article.

    Character references are decoded, and whitespace within a block, including a single ``<br>``, is
    collapsed to one space. If subtrees tie on density sum, the first in document order is the core.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array([extract_article(page.as_py()) for page in pages], pa.string())

    return make_text_udf(extract_batch, "string")(html)


def extract_article(html: str) -> str:
    """Extract the main text of a single page. See ``main_text``."""
    nodes = parse_page(html)
    excluded = _mark_boilerplate(nodes)
    densities = [
        0.0 if is_excluded else composite_density(node, nodes[0])
        for node, is_excluded in zip(nodes, excluded)
    ]
    roots = _find_content_roots(
        nodes, excluded, densities, _density_sums(nodes, densities)
    )
    content_indices = sorted(
        {index for root in roots for index in range(root, nodes[root].end)}
    )
    blocks = [
        index for index in content_indices if nodes[index].text and not excluded[index]
    ]
    title_indices = _find_preceding_title(nodes, blocks[0]) if blocks else []
    return "\n\n".join(
        filter(None, (nodes[index].text for index in sorted({*title_indices, *blocks})))
    )


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, scaled by a log factor that grows as links get rarer. Zero denominators count as 1."""
    if not node.chars:
        return 0.0
    tag_count = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    link_penalty = (
        node.chars / non_link_chars * node.link_chars
        + max(body.link_chars, 1) / body.chars * node.chars
    )
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * tag_count / max(node.link_tags, 1)
    )
    return (
        node.chars
        / tag_count
        * math.log(max(inverse_link_ratio, 1), math.log(link_penalty + math.e))
    )


def _density_sums(nodes: list[Node], densities: list[float]) -> list[float]:
    landmark_tags = [
        node.tag
        for node, density in zip(nodes, densities)
        if density and node.tag in ("article", "h1")
    ]
    density_sums, weights = [], []
    for index, node in enumerate(nodes):
        parent_weight = weights[node.parent] if index else 1
        is_main_article = node.tag == "article" and (
            node.titled or landmark_tags == ["article"]
        )
        weights.append(ARTICLE_WEIGHT if is_main_article else parent_weight)
        # Treat a block that contains only its own text as a leaf: its density already accounts for that text.
        is_leaf = node.end <= index + 2
        starts_with_h1 = (
            not is_leaf
            and nodes[index + 1].tag == "h1"
            and not nodes[index + 1].link_chars
        )
        weight = max(weights[index], HEADED_WEIGHT if index and starts_with_h1 else 1)
        density_sums.append(
            0.0
            if is_leaf
            else weight * sum(densities[child] for child in node.children)
        )
    return density_sums


def _mark_boilerplate(nodes: list[Node]) -> list[bool]:
    """Flag nodes in boilerplate, menus or comments, and update ``link_chars`` in place.

    The text of flagged nodes is counted as link text, both for them and for their ancestors.
    """
    excluded = [False] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        is_boilerplate = node.furniture and not _is_content_wrapper(node, nodes[0])
        if (
            excluded[node.parent]
            or is_boilerplate
            or _is_menu(nodes, node)
            or _is_menu_with_heading(nodes, index)
        ):
            excluded[index] = True
        elif node.tag in SUBHEADING_TAGS:
            for comment_index in _find_comment_section(nodes, index):
                excluded[comment_index] = True

    added_link_chars = [0] * len(nodes)
    for index in range(len(nodes) - 1, -1, -1):
        node = nodes[index]
        if excluded[index]:
            added_link_chars[index] = node.chars - node.link_chars
        node.link_chars += added_link_chars[index]
        if index:
            added_link_chars[node.parent] += added_link_chars[index]
    return excluded


def _is_content_wrapper(node: Node, body: Node) -> bool:
    """Return whether a node marked as boilerplate actually wraps the content.

    Some sites wrap the whole page in a form, name the wrapper after its sidebar, or never close their menu.
    """
    if node.titled:
        return 2 * node.chars > body.chars and node.tag != "header"
    return (
        node.tag in ("div", "form")
        and node.chars == body.chars
        and node.link_tags >= MENU_LINKS
    )


def _is_menu(nodes: list[Node], node: Node) -> bool:
    if (
        node.tag in LAYOUT_TAGS
        and len(node.children) == 1
        and not nodes[node.children[0]].tag
    ):
        return node.link_chars >= LINK_DENSITY_THRESHOLD * node.chars
    if (
        node.link_tags < MENU_LINKS
        or node.link_chars < MENU_SHARE * node.chars
        or node.tag in ("", "p")
    ):
        return False
    return all(
        nodes[child].link_tags <= 1 or not nodes[child].tag for child in node.children
    )


def _is_menu_with_heading(nodes: list[Node], index: int) -> bool:
    """Return whether a block contains only a heading and a menu. A first child is exempt, as it may be a title."""
    node = nodes[index]
    if len(node.children) != 2 or index == node.parent + 1:
        return False
    heading, links = (nodes[child] for child in node.children)
    return heading.tag in SUBHEADING_TAGS and _is_menu(nodes, links)


def _find_comment_section(nodes: list[Node], index: int) -> list[int]:
    """Return the indices of a comments heading and its following siblings.

    If a heading of the same or a higher level follows, this is an ordinary section and the result is empty.
    """
    heading = nodes[index]
    if not heading.children or not _COMMENTS_HEADING_PATTERN.fullmatch(
        nodes[index + 1].text
    ):
        return []
    section = [index]
    while (next_sibling := nodes[section[-1]].end) < nodes[heading.parent].end:
        if (
            nodes[next_sibling].tag in HEADING_TAGS
            and nodes[next_sibling].tag <= heading.tag
        ):
            return []
        section.append(next_sibling)
    return section


def _find_content_roots(
    nodes: list[Node],
    excluded: list[bool],
    densities: list[float],
    density_sums: list[float],
) -> list[int]:
    """Return the root indices of the subtrees that make up the content."""
    path = [max(range(len(nodes)), key=density_sums.__getitem__)]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    core = path[0]
    threshold = min(densities[index] for index in path)
    has_paragraphs = any(node.tag == "p" for node in nodes[core : nodes[core].end])

    def is_continuation(
        candidate: int, content: int, peak_sum: float = density_sums[core]
    ) -> bool:
        """Return whether ``candidate``, however short, continues ``content``, e.g. where an ad splits the text."""
        if not densities[candidate] or densities[candidate] < threshold:
            return False
        if not _is_implicit_boilerplate(
            nodes, excluded, candidate, content, has_paragraphs
        ):
            return True
        return (
            _have_same_tag_and_classes(nodes[candidate], nodes[content])
            and max(density_sums[candidate : nodes[candidate].end])
            >= CONFIDENT_DENSITY_SUM_RATIO * peak_sum
        )

    # If the core is inside an article element, only other articles can continue the content.
    if enclosing_articles := [index for index in path if nodes[index].tag == "article"]:
        sibling_articles = _find_sibling_articles(
            nodes, path[path.index(enclosing_articles[-1]) :]
        )
        return [
            enclosing_articles[-1],
            *(
                index
                for index in sibling_articles
                if is_continuation(index, enclosing_articles[-1])
            ),
        ]
    for landmark_tag in ("article", "main"):
        landmarks = [
            index
            for index in range(core, nodes[core].end)
            if nodes[index].tag == landmark_tag
        ]
        if (
            landmarks
            and density_sums[best := max(landmarks, key=density_sums.__getitem__)]
        ):
            return [
                n
                for n in landmarks
                if density_sums[n] >= CONFIDENT_DENSITY_SUM_RATIO * density_sums[best]
                or is_continuation(n, best, density_sums[best])
            ]

    def is_headed_section(index: int) -> bool:
        return nodes[index].tag == "section" and nodes[index + 1].tag in SUBHEADING_TAGS

    roots = _select_core_children(nodes, core, densities, threshold)
    for current, parent in pairwise(path):
        if nodes[current].tag == "main":
            break
        siblings = [
            index
            for index in nodes[parent].children
            if index != current and densities[index]
        ]
        title_index = (
            current
            if nodes[current].titled
            else max((n for n in siblings if nodes[n].titled), default=current)
        )
        is_sectioned = is_headed_section(current) and any(
            _contains_title(nodes[index]) for index in siblings if index < current
        )
        for index in siblings:
            is_prose = (
                nodes[index].tag in PROSE_TAGS
                or title_index <= index < current
                or (is_sectioned and is_headed_section(index))
            )
            if (parent and is_prose) or is_continuation(index, current):
                roots.append(index)
    return roots


def _have_same_tag_and_classes(node: Node, other: Node) -> bool:
    return (node.tag, node.classes) == (other.tag, other.classes)


def _find_sibling_articles(nodes: list[Node], path: list[int]) -> list[int]:
    """Find articles that are siblings of a node on ``path``, or inside siblings with the same tag and classes."""
    articles = []
    for current, parent in pairwise(path):
        if nodes[current].tag == "main":
            break
        for sibling in nodes[parent].children:
            if sibling != current and (
                nodes[sibling].tag == "article"
                or _have_same_tag_and_classes(nodes[sibling], nodes[current])
            ):
                articles += [
                    index
                    for index in range(sibling, nodes[sibling].end)
                    if nodes[index].tag == "article"
                ]
    return articles


def _is_implicit_boilerplate(
    nodes: list[Node],
    excluded: list[bool],
    candidate: int,
    content: int,
    has_paragraphs: bool,
) -> bool:
    """Return whether ``candidate`` is unmarked boilerplate, based on its structure and position relative to ``content``.

    This covers blocks before the title, teasers or comments that start with a link, blocks with different
    markup and their own heading, and bare text lines whose markup does not match the content.
    """
    node = nodes[candidate]
    has_same_markup = _have_same_tag_and_classes(nodes[candidate], nodes[content])
    first_text = next(
        (
            nodes[index]
            for index in range(candidate, node.end)
            if nodes[index].text and not excluded[index]
        ),
        None,
    )
    if first_text is None or (
        candidate < content and nodes[content].titled and not node.titled
    ):
        return True
    if (
        first_text.link_chars >= first_text.chars
        and nodes[first_text.parent].tag != "p"
    ):
        return True
    if node.tag == "article" or (
        candidate < content and node.titled and not nodes[content].titled
    ):
        return False
    if nodes[first_text.parent].tag in HEADING_TAGS:
        return not has_same_markup
    is_bare_line = node.end <= candidate + 2 and node.tag != "p"
    return is_bare_line and not (
        has_same_markup and (node.classes or not has_paragraphs)
    )


def _select_core_children(
    nodes: list[Node], core: int, densities: list[float], threshold: float
) -> list[int]:
    """Return the core's children, excluding peripheral layout elements.

    A layout element is peripheral if it precedes the title, unless most of the text does too. If the core
    has paragraphs, it is also peripheral if it has links, no prose tags and a density below the threshold.
    """
    children = nodes[core].children
    has_paragraphs = any(nodes[child].tag == "p" for child in children)
    title_index = next(
        (child for child in children if _contains_title(nodes[child])), core
    )
    if (
        2
        * sum(
            nodes[child].chars
            for child in children
            if child < title_index and densities[child]
        )
        > nodes[core].chars
    ):
        title_index = core

    def is_peripheral(child: int) -> bool:
        is_sparse = (
            has_paragraphs
            and nodes[child].link_tags > 0
            and densities[child] < threshold
        )
        has_prose = any(
            node.tag and node.tag in PROSE_TAGS
            for node in nodes[child : nodes[child].end]
        )
        return child < title_index or (is_sparse and not has_prose)

    return [
        child
        for child in children
        if nodes[child].tag not in LAYOUT_TAGS or not is_peripheral(child)
    ]


def _contains_title(node: Node) -> bool:
    return node.titled or node.tag == "h1"


def _find_preceding_title(nodes: list[Node], first_block: int) -> list[int]:
    """Return the children of the last ``h1`` before the content that is neither a link nor boilerplate.

    The result is empty if the content already starts with a heading.
    """
    if nodes[nodes[first_block].parent].tag in HEADING_TAGS:
        return []
    titles = [
        node
        for node in nodes[:first_block]
        if node.tag == "h1" and node.link_chars < node.chars
    ]
    return titles[-1].children if titles else []
