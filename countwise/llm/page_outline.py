"""Parse an HTML page into text blocks and score their containers for main content extraction."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how the parser handles them.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set("article center div main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | set(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table th tr ul".split()
)
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object script "
    "select style svg template textarea title video".split()
)
# These tags are optional in HTML, so they are ignored and a synthetic root represents the page.
IMPLIED_TAGS = {"html", "head", "body"}
# Start tags that implicitly close an open sibling, and the parent tags that bound the search.
SIBLING_TAGS = {"li": {"li"}, "tr": {"tr"}, "a": {"a"}}
SIBLING_TAGS |= dict.fromkeys(["dd", "dt"], {"dd", "dt"}) | dict.fromkeys(
    ["td", "th"], {"td", "th"}
)
PARENT_TAGS = {"dl", "menu", "ol", "table", "ul"}

# Words in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "dialog foot footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply respond share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Names with these words ("has-sidebar", "tag-cookies") describe content and are not boilerplate.
MODIFIER_WORDS = {"category", "has", "layout", "no", "tag", "with", "without"}
CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}

ROOT_PATH = "body"
PATH_STEPS, STEP_CHARS = 12, 80
# A container's score is its own text length plus this fraction of its child containers' scores.
INHERITED_SHARE = 0.5
# Semantic content tags are scored by their total text length times these weights.
SEMANTIC_TAG_WEIGHTS = {"article": 3.0, "main": 1.5}


@dataclass(slots=True)
class _Element:
    tag: str
    path: tuple[str, ...]
    clutter: bool
    first_block: int
    chars_before: int
    inner_chars: int = 0
    inner_score: float = 0.0


class PageOutline(HTMLParser):
    """Parser that extracts non-boilerplate text blocks and computes container ``scores`` by path.

    A path identifies a container and its ancestors by tag and class, ignoring numbers and
    positions, so it is stable across pages that share a template. Malformed markup is parsed on a
    best-effort basis.
    """

    def __init__(self, html: str):
        super().__init__()
        self.scores: dict[str, float] = defaultdict(float)
        self._blocks: list[tuple[str, bool]] = []
        self._held: dict[str, list[range]] = defaultdict(list)
        self._pieces: list[str] = []
        self._plain_chars = self._chars_before_block = 0
        self._open = [_Element(ROOT_PATH, (ROOT_PATH,), False, 0, 0)]
        self._open_tags: Counter[str] = Counter()
        # Treat marked sections as comments, as HTML does; HTMLParser rejects unknown ones.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._end_block()
        while self._open:
            self._pop()

    def best_path(self) -> str | None:
        """Return the highest-scoring path (innermost on ties), or None if the page has no text."""
        return max(self.scores, key=self.scores.get, default=None)

    def text(self, path: str | None) -> str:
        """Return the text blocks under ``path``, joined in document order.

        For the root path, link-only blocks are treated as navigation and dropped.
        """
        indices = sorted(
            {index for block_range in self._held.get(path, []) for index in block_range}
        )
        blocks = (self._blocks[index] for index in indices)
        return "\n\n".join(
            text for text, only_links in blocks if path != ROOT_PATH or not only_links
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        if tag in SIBLING_TAGS:
            self._close_sibling(SIBLING_TAGS[tag])
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS and tag not in IMPLIED_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag] > 0:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].clutter:
            self._pieces.append(data)
            self._plain_chars += 0 if self._open_tags["a"] else len(data.strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._blocks.append((text, self._plain_chars == self._chars_before_block))
        self._pieces, self._chars_before_block = [], self._plain_chars

    def _close_sibling(self, siblings: set[str]) -> None:
        if any(self._open_tags[tag] for tag in siblings):
            tags = (element.tag for element in reversed(self._open))
            if (
                nearest := next(t for t in tags if t in siblings or t in PARENT_TAGS)
            ) in siblings:
                self.handle_endtag(nearest)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        path = parent.path
        if tag in CONTAINER_TAGS:
            path = (*path[1 - PATH_STEPS :], _path_segment(tag, attributes))
        # Some sites wrap the whole page in a form, or in a block named after its sidebar.
        is_content_root = (
            tag == "main" or tag == "article" and self._only_a_form_hides()
        )
        in_article = bool(self._open_tags["article"])
        is_boilerplate = (
            parent.clutter
            and not is_content_root
            or _is_boilerplate(tag, attributes, in_article)
        )
        self._open.append(
            _Element(tag, path, is_boilerplate, len(self._blocks), self._plain_chars)
        )
        self._open_tags[tag] += 1

    def _only_a_form_hides(self) -> bool:
        return self._open_tags["form"] > 0 and not self._blocks

    def _pop(self) -> str:
        if self._open[-1].tag in BLOCK_TAGS:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        n_chars = self._plain_chars - element.chars_before
        if element.tag in CONTAINER_TAGS or not self._open:
            score = (
                n_chars - element.inner_chars + INHERITED_SHARE * element.inner_score
            )
            if len(self._blocks) > element.first_block:
                path = " > ".join(element.path)
                self.scores[path] += (
                    SEMANTIC_TAG_WEIGHTS.get(element.tag, 0) * n_chars or score
                )
                self._held[path].append(range(element.first_block, len(self._blocks)))
            element.inner_chars, element.inner_score = n_chars, score
        if self._open:
            self._open[-1].inner_chars += element.inner_chars
            self._open[-1].inner_score += element.inner_score
        return element.tag


def _path_segment(tag: str, attributes: dict[str, str]) -> str:
    names = attributes.get("class") or attributes.get("id", "")
    return ".".join([tag, *sorted(set(re.sub(r"\d+", "*", names.lower()).split()))])[
        :STEP_CHARS
    ]


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether an element is boilerplate. An article's own header counts as content."""
    if tag in BOILERPLATE_TAGS and not (tag == "header" and in_article):
        return True
    if not attributes:
        return False
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        is_page_header = (
            "header" in words and not in_article and not words & CONTENT_WORDS
        )
        if (words & BOILERPLATE_WORDS or is_page_header) and not words & MODIFIER_WORDS:
            return True
    return False
