"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). A node's density
is its characters per tag, weighted up if it has few links and down if it has many. Content tends to
consist of dense sibling nodes, so the subtree with the highest sum of child densities is selected
as the article. The minimum density on the path from the body to that subtree is the threshold:
additional parts of the article must reach it, and link lists in the article are dropped below it.

Elements marked as menus, adverts or other boilerplate are removed before densities are computed,
and the headline is used to distinguish the article from a long comment thread.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column

from tickloom.llm.batches import map_texts

# Elements that start a new block of text. All others are treated as inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Layout-only blocks, which carry no semantic information about their children.
LAYOUT_TAGS = frozenset("body center div main td".split())
# Blocks treated as menus if most of their text is link text.
CONTAINER_TAGS = frozenset("div dl ol section table ul".split())
# Elements without content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Tags, roles, and class or id keywords that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies search share
    sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# A class such as "has-sidebar" describes the page rather than the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_ARTICLE_PATTERN = re.compile("article|entry|post")
# Inputs that crash the parser: marked sections, and character references too long to parse as int.
_MARKED_SECTION, _ENDLESS_REFERENCE = "<![", re.compile(r"&#\d{100,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Prefer the subtree near the headline if it reaches this fraction of the highest density sum,
# because comments can outscore the article.
_MIN_CANDIDATE_SHARE = 0.1
# Text up to this length next to a headline is treated as a byline or tagline, not the article body.
_BYLINE_CHARS = 60


@dataclass(eq=False, slots=True)
class _Node:
    """A block element, or a run of text within one. Counts cover the whole subtree."""

    tag: str
    parent: "_Node | None" = None
    style: str = ""
    furniture: bool = False
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    headline: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    densest: "_Node | None" = None
    children: list["_Node"] = field(default_factory=list)

    @property
    def prose(self) -> int:
        """The number of characters outside links."""
        return self.chars - self.link_chars

    @property
    def is_data_cell(self) -> bool:
        """Whether this is a table cell with a single text run, indicating data rather than layout."""
        return (
            self.tag == "td" and len(self.children) == 1 and bool(self.children[0].text)
        )

    def resembles(self, other: "_Node") -> bool:
        """Return whether both nodes have the same tag and class."""
        return (self.tag, self.style) == (other.tag, other.style)

    def path(self) -> Iterator["_Node"]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


class _PageParser(HTMLParser):
    """Parses a page into ``nodes`` in document order, tolerating incorrectly nested tags."""

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [_Node("body")]
        # Stack of open elements: (tag, block that holds its text, whether the text is hidden).
        self._open = [("", self.nodes[0], False)]
        self._depths: Counter[str] = Counter()
        self._pieces = []
        self._link_chars = 0
        self._links = 0
        self._in_link = False
        html = _ENDLESS_REFERENCE.sub("&#xFFFD", html.replace(_MARKED_SECTION, "<!"))
        # Flush trailing text with a <br>, since close() would repeatedly rescan an unterminated tag.
        self.feed(html + "<br>")
        self._end_run()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_run()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag == "a":
            self._in_link = "href" in attributes
            self._links += self._in_link
        while tag in BLOCK_TAGS and self._open[-1][1].tag in IMPLIED_END_TAGS.get(
            tag, ("p",)
        ):
            self.handle_endtag(self._open[-1][1].tag)

        _, block, is_hidden = self._open[-1]
        is_hidden |= (
            tag in NON_CONTENT_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
        )
        is_hidden |= bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        attr_text = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
        attr_text = _MODIFIER_CLASS_PATTERN.sub("", attr_text)
        has_boilerplate_word = not BOILERPLATE_WORDS.isdisjoint(
            map(str.lower, _WORD_PATTERN.findall(attr_text))
        )
        if tag in BLOCK_TAGS and not is_hidden:
            in_article = (
                self._depths["article"]
                or self._depths["main"]
                or _ARTICLE_PATTERN.search(attr_text)
            )
            is_article_header = in_article and "header" in f"{tag} {attr_text}"
            is_boilerplate = (
                has_boilerplate_word or tag in BOILERPLATE_TAGS
            ) and not is_article_header
            block = _Node(tag, block, attributes.get("class", ""), is_boilerplate)
            self.nodes.append(block)
        self._open.append((tag, block, is_hidden))
        self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._depths[tag]:
            closed_tag = self._open[-1][0]
            if closed_tag in BLOCK_TAGS:
                self._end_run()
            self._open.pop()
            self._depths[closed_tag] -= 1
            self._in_link &= closed_tag != "a"
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * self._in_link

    def _end_run(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            text_node = _Node(
                "", self._open[-1][1], text=text, chars=len(text), tags=self._links
            )
            text_node.links, text_node.link_chars = self._links, min(
                self._link_chars, len(text)
            )
            self.nodes.append(text_node)
        self._pieces, self._link_chars, self._links = [], 0, 0


def _remove_boilerplate(nodes: list[_Node]) -> list[_Node]:
    """Remove boilerplate, except page wrappers that contain the headline and most non-link text."""
    prose_chars = Counter()
    for node in reversed(nodes[1:]):
        prose_chars[node] += node.prose
        prose_chars[node.parent] += prose_chars[node]
        node.headline |= node.tag in ("h1", "main")
        node.parent.headline |= node.headline
    content_nodes = {nodes[0]: None}
    for node in nodes[1:]:
        is_page_wrapper = (
            node.headline
            and node.tag != "header"
            and prose_chars[node] > prose_chars[nodes[0]] / 2
        )
        if node.parent in content_nodes and (is_page_wrapper or not node.furniture):
            content_nodes[node] = None
            node.parent.children.append(node)
    return list(content_nodes)


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_share: float
) -> float:
    """Return characters per tag, scaled by a log factor that penalizes links. Zero divisors become 1."""
    tags = max(tags, 1)
    clamped_link_chars = max(link_chars, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * clamped_link_chars
        + page_link_share * chars
        + math.e
    )
    return chars and chars / tags * math.log(
        chars / clamped_link_chars * tags / max(links, 1), base
    )


def _compute_densities(nodes: list[_Node]) -> None:
    """Set each node's density, its density sum, and the node in its subtree with the highest sum.

    Each text run, link and empty element counts as a tag; wrappers and emphasis do not.
    """
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + bool(node.text or node.chars == 0)
        parent.links += node.links
    page_link_share = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in reversed(nodes):
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.links, page_link_share
        )
        node.density_sum = sum(child.density for child in node.children)
        densest_descendants = [child.densest for child in node.children]
        node.densest = max(
            [node, *densest_descendants], key=lambda candidate: candidate.density_sum
        )


def _find_content_root(nodes: list[_Node]) -> tuple[_Node, _Node | None]:
    """Return the content root and its headline, if any.

    Prefers the densest subtree near a headline if it reaches ``_MIN_CANDIDATE_SHARE`` of the highest
    density sum. Otherwise falls back to the subtree with the highest sum, without a headline.
    """
    containers, headlines = {nodes[0]: nodes[0]}, []
    for node in nodes[1:]:
        parent_is_container = (
            node.parent.prose > node.prose + _BYLINE_CHARS
            or node.parent.tag == "article"
        )
        containers[node] = (
            node.parent if parent_is_container else containers[node.parent]
        )
        # Skip a nested h1 whose nearest content container is the body: it is the site name.
        if (
            node.tag == "h1"
            and node.prose
            and (containers[node].parent or not node.parent.parent)
        ):
            headlines.append(node)
    densest = nodes[0].densest
    headline = max(
        headlines[::-1], key=lambda h1: containers[h1].densest.density_sum, default=None
    )
    if (
        headline
        and containers[headline].densest.density_sum
        >= _MIN_CANDIDATE_SHARE * densest.density_sum
    ):
        return containers[headline].densest, headline
    return densest, None


def _select_article_subtrees(
    body: _Node, content_root: _Node, threshold: float
) -> set[_Node]:
    """Expand ``content_root`` to the set of subtrees that make up the article."""
    if article_nodes := [node for node in content_root.path() if node.tag == "article"]:
        return {article_nodes[-1]}
    # A long list, quotation or section is only part of the article, so use the enclosing layout block.
    root = next(
        node
        for node in content_root.path()
        if node.tag in LAYOUT_TAGS and not node.is_data_cell
    )
    if root.headline or root is body:
        return {root}

    siblings = root.parent.children
    has_heading = any(node.tag in ("h1", "h2") for node in siblings)
    subtrees = {
        root,
        *(node for node in siblings if has_heading and node.tag not in LAYOUT_TAGS),
    }
    subtrees.update(
        node
        for node in siblings
        if node.resembles(root) and (has_heading or root.style)
    )
    stack = [body]
    while stack:
        node = stack.pop()
        if node.density >= threshold and node not in subtrees:
            candidate = node.densest
            if candidate.style and candidate.resembles(root):
                subtrees.add(candidate)
            stack += node.children
    return subtrees


def extract_main_text(html: str) -> str:
    """Extract the main text of a single page. See :func:`main_text` for details."""
    nodes = _remove_boilerplate(_PageParser(html).nodes)
    _compute_densities(nodes)
    content_root, headline = _find_content_root(nodes)
    threshold = min(node.density for node in content_root.path())
    selected_nodes = {
        headline,
        *_select_article_subtrees(nodes[0], content_root, threshold),
    }
    for node in nodes:
        is_menu = node.tag in CONTAINER_TAGS and node.link_chars > node.prose
        if is_menu and node.density < threshold:
            selected_nodes.discard(node)
        elif node.parent and node.parent in selected_nodes:
            selected_nodes.add(node)
    return "\n".join(
        node.text for node in nodes if node.text and node in selected_nodes
    )


def _extract_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(extract_main_text, pages.to_pylist()), pa.string())


def main_text(html: Column | str) -> Column:
    """Extract each page's article text, excluding menus, adverts, forms, scripts, comments and markup.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines in document order. A null or empty page, or one without content,
    returns an empty string. There is no limit on page length or nesting depth. Ties in density sum
    resolve to the outermost, then the first, subtree. Rows are processed independently, so duplicate
    rows and other columns do not affect the result.
    """
    return map_texts(html, _extract_batch, "string")
