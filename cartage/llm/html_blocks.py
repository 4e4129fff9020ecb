"""Parse an HTML page into text blocks annotated with features from the markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

BLOCKS_SCHEMA = "array<struct<text: string, link_chars: int, tag: string, container: int, in_article: boolean>>"

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside body div footer form header main nav section td".split()
)
_OPTIONAL_END_TAGS = set("dd dt li option p td th tr".split())
_BLOCK_TAGS = _CONTAINER_TAGS | _OPTIONAL_END_TAGS
_BLOCK_TAGS |= set(
    "address blockquote caption center details dl figcaption figure h1 h2 h3 h4 h5 h6 hr ol pre table ul".split()
)
_NON_CONTENT_TAGS = set(
    "aside button dialog footer form iframe menu nav noscript script select style svg template textarea title".split()
)

# Tokens in a class, id or role that indicate boilerplate, and qualifiers that cancel the hint (as in "has-sidebar").
_BOILERPLATE_HINTS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar signup social sponsor sponsored subscribe widget".split()
)
_QUALIFIERS = {"has", "no", "with"}
# Comment section headings in English, German, French and Spanish.
_COMMENTS_PATTERN = re.compile(
    r"(?i)[\d\W]*((reader )?comments?|responses|leave a (reply|comment)|kommentare?|commentaires?|comentarios?)[\d\W]*"
)


class _Block(NamedTuple):
    text: str
    link_chars: int
    tag: str
    container: int
    in_article: bool


class _Element(NamedTuple):
    """An open element and the parser state that applies to the text inside it."""

    tag: str = ""
    block_tag: str = ""
    container: int = 0
    in_article: bool = False
    in_link: bool = False
    in_header: bool = False
    is_dropped: bool = False


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[_Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._elements = 0
        self._parts = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
        open_tag = self._open[-1].block_tag
        if (
            tag == "a"
            or tag in _BLOCK_TAGS
            and (open_tag == "p" or open_tag == tag and tag in _OPTIONAL_END_TAGS)
        ):
            self.handle_endtag("a" if tag == "a" else open_tag)
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._elements += 1
            self._open.append(self._opened(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        # Inside a header, only the headline can be article content.
        if not (
            element.is_dropped
            or element.in_header
            and not (element.in_article and element.block_tag == "h1")
        ):
            self._parts.append(data)
            self._link_chars += len(" ".join(data.split())) if element.in_link else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the standard parser fails on all but a few section types."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary."""
        text = " ".join("".join(self._parts).split())
        element = self._open[-1]
        if (
            element.block_tag in ("h2", "h3", "h4")
            and len(self._open) > 2
            and _COMMENTS_PATTERN.fullmatch(text)
        ):
            self._open[-2] = self._open[-2]._replace(is_dropped=True)
        elif text:
            self.blocks.append(
                _Block(
                    text,
                    self._link_chars,
                    element.block_tag,
                    element.container,
                    element.in_article,
                )
            )
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _opened(self, tag: str, attrs: dict) -> _Element:
        parent = self._open[-1]
        hints = set() if tag in ("html", "body") or not attrs else _extract_hints(attrs)
        is_main = tag == "main" or attrs.get("role") == "main"
        is_hidden = "hidden" in attrs or "display:none" in (
            attrs.get("style") or ""
        ).replace(" ", "")
        return _Element(
            tag,
            tag if tag in _BLOCK_TAGS else parent.block_tag,
            self._elements if tag in _CONTAINER_TAGS else parent.container,
            parent.in_article
            or is_main
            or tag == "article"
            or attrs.get("itemprop") == "articleBody",
            parent.in_link or tag == "a" and "href" in attrs,
            not is_main
            and (
                parent.in_header
                or tag == "header"
                or tag in _CONTAINER_TAGS
                and "header" in hints
            ),
            not is_main
            and (
                parent.is_dropped
                or is_hidden
                or tag in _NON_CONTENT_TAGS
                or bool(hints & _BOILERPLATE_HINTS)
            ),
        )


def parse_blocks(html: str) -> list[tuple]:
    """Return the page's blocks (``BLOCKS_SCHEMA``) in order, excluding what the markup identifies as boilerplate."""
    parser = _BlockParser()
    parser.feed(html)
    # A page truncated inside a tag or comment leaves unparsed markup, which close() would emit as text.
    if not re.match(r"<[A-Za-z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    has_article = any(block.in_article for block in parser.blocks)
    return parser.blocks if has_article else _infer_article(parser.blocks)


def _infer_article(blocks: list[_Block]) -> list[_Block]:
    """If the container with the most non-link text has an ``h1``, mark it as the article from that headline on."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.container] += len(block.text) - block.link_chars
    largest_container = max(char_counts, key=char_counts.get, default=None)
    indices = [
        idx for idx, block in enumerate(blocks) if block.container == largest_container
    ]
    article_range = next(
        (range(idx, indices[-1] + 1) for idx in indices if blocks[idx].tag == "h1"), ()
    )
    return [
        block._replace(in_article=idx in article_range)
        for idx, block in enumerate(blocks)
    ]


def _extract_hints(attrs: dict) -> set[str]:
    names = " ".join(attrs.get(key) or "" for key in ("class", "id", "role")).split()
    word_sets = (
        {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names
    )
    return set().union(*(words for words in word_sets if not words & _QUALIFIERS))
