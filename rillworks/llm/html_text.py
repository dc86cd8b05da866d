"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

Text blocks are grouped by their tag path from the root. For each path, text length, punctuation count and their
per-block averages are combined into one score. Scores are smoothed over the path tree, so that headings and lists
inherit the score of neighbouring paragraphs. Paths that score close to the maximum are treated as content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rillworks.llm.blocks import Columns, map_blocks
from rillworks.llm.tables import sanitise_text

THRESHOLD = 0.4

# HTML elements grouped by their role in the text flow.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rb ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ROOT_TAGS = {"html", "head", "body"}
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr ul".split()
)
_NON_CONTENT_TAGS = set(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg template "
    "textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_PUNCTUATION = ".,;:!?。，、；：！？"

# Score decay factors at the boundary of a section, a generic container, a layout table cell and an article.
_SECTION_DECAY = 0.7
_CONTAINER_DECAY = 0.5
_LAYOUT_CELL_DECAY = 0.25
_ARTICLE_DECAY = 0.02
# Baseline weight for the paths farthest from the headline.
_FAR_FROM_HEADLINE_WEIGHT = 0.1


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return page_id, url and the extracted article ``text`` for each (page_id, url, html) row.

    Character references are decoded, whitespace is collapsed, and blocks are joined in document order. A path is
    content if its smoothed score is at least ``threshold`` times the maximum, so ties are all kept. Null or empty HTML
    and boilerplate-only pages produce an empty string. Malformed markup is parsed leniently, at any length and depth.
    Duplicate rows each get a result, null ids and URLs are passed through, and empty input returns no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["page_id"],
            batch["url"],
            [main_text(html, threshold) for html in batch["html"].to_pylist()],
        )

    input_df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        sanitise_text("html").alias("html"),
    )
    return map_blocks(
        input_df, extract_batch, "page_id bigint, url string, text string"
    )


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    parser = _PageParser()
    # The parser can fail on marked sections, which browsers treat as comments, and on very long numeric references.
    parser.feed(_NUMERIC_REFERENCE.sub(r"&#\1", html.replace("<![", "<!_[")))
    parser.close()
    # Parents come before their children in this list.
    paths = list(parser.paths.values())
    _exclude_boilerplate(paths)
    scores = _score_paths(paths)
    min_score = threshold * max(scores.values(), default=0)
    return " ".join(
        text
        for path, text in parser.blocks
        if path.may_be_content and scores[path] >= min_score
    )


@dataclass(slots=True, eq=False)
class _TagPath:
    """Elements sharing a path of tags and class/id/role names. Unnamed containers are distinguished by position."""

    parent: _TagPath | None
    tag: str
    is_suspect: bool = False
    is_furniture: bool = False
    in_article: bool = False
    position: int = 0
    blocks: int = 0
    blocks_below: int = 0
    length: int = 0
    link_length: int = 0
    punctuation: int = 0

    @property
    def may_be_content(self) -> bool:
        is_link_list = (
            3 * self.link_length > 2 * self.length
            and self.tag != "p"
            and self.tag not in _HEADING_TAGS
        )
        return self.blocks > 0 and not self.is_furniture and not is_link_list

    @property
    def fused_ratios(self) -> float:
        """The geometric mean of text length, punctuation count and their per-block averages."""
        length = max(self.length - self.link_length, 1)
        n_punctuation = self.punctuation + 1
        return (
            length * length / self.blocks * n_punctuation * n_punctuation / self.blocks
        ) ** 0.25

    @property
    def decay(self) -> float:
        """The factor applied to a score propagated between this path and its parent."""
        if self.in_article:
            return 1.0 if self.parent.in_article else _ARTICLE_DECAY
        if self.tag in _PROSE_TAGS:
            return (
                _LAYOUT_CELL_DECAY
                if self.tag == "td" and self.blocks_below > 1
                else 1.0
            )
        return _SECTION_DECAY if self.tag == "section" else _CONTAINER_DECAY

    @property
    def stands_for_paragraph(self) -> bool:
        """Whether this is an unnamed single-block div, whose score propagates up without decay like a paragraph's."""
        return (
            self.tag == "div"
            and self.position > 0
            and self.blocks + self.blocks_below == 1
        )


class _PageParser(HTMLParser):
    """Splits a page into text blocks and aggregates their statistics by tag path. Paths exclude inline elements."""

    def __init__(self) -> None:
        super().__init__()
        self._open = [_TagPath(None, "")]
        self.paths: dict[tuple, _TagPath] = {(): self._open[0]}
        self.blocks: list[tuple[_TagPath, str]] = []
        self._open_tags: Counter[str] = Counter()
        self._children = [0]
        self._pieces: list[str] = []
        self._link_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names, is_hidden = (
            _parse_attributes(dict(attrs)) if attrs else (frozenset(), False)
        )
        maybe_boilerplate = tag in ("form", "header") or (
            tag not in _HEADING_TAGS and not names.isdisjoint(_BOILERPLATE_KEYWORDS)
        )
        if tag == "a":
            self._link_depth = (
                len(self._open) if any(name == "href" for name, _ in attrs) else 0
            )
        if tag == "br":
            self._pieces.append(" ")
        elif tag in _INLINE_TAGS:
            # Track same-name tags nested in inline boilerplate, so their end tags don't close the outer element.
            if tag not in _VOID_TAGS and (
                maybe_boilerplate or is_hidden or self._open_tags[tag]
            ):
                self._enter(tag, names, maybe_boilerplate, is_hidden)
        elif tag in _VOID_TAGS or tag in _ROOT_TAGS:
            self._end_block()
        else:
            tags_to_close = (
                ()
                if tag in _NON_CONTENT_TAGS
                else {"p", *_HEADING_TAGS, *_IMPLIED_END_TAGS.get(tag, ())}
            )
            while self._open[-1].tag in tags_to_close:
                self._leave()
            self._enter(
                tag, names, maybe_boilerplate, is_hidden or tag in _NON_CONTENT_TAGS
            )

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._leave() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        self._pieces.append(data)
        if self._link_depth:
            self._open[-1].link_length += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()

    def _enter(
        self,
        tag: str,
        names: frozenset[str],
        maybe_boilerplate: bool,
        is_boilerplate: bool,
    ) -> None:
        self._end_block()
        parent = self._open[-1]
        self._children[-1] += 1
        position = (
            self._children[-1]
            if tag in ("div", "article", "tr", "td") and not names
            else 0
        )
        path = _TagPath(
            parent,
            tag,
            maybe_boilerplate,
            is_boilerplate,
            parent.in_article or tag == "article",
            position,
        )
        self._open.append(
            self.paths.setdefault((parent, tag, names, position, is_boilerplate), path)
        )
        self._children.append(0)
        self._open_tags[tag] += 1

    def _leave(self) -> str:
        self._end_block()
        tag = self._open.pop().tag
        self._children.pop()
        self._open_tags[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        text, self._pieces = " ".join("".join(self._pieces).split()), []
        if text:
            path = self._open[-1]
            path.blocks += 1
            path.length += len(text)
            path.punctuation += sum(map(text.count, _PUNCTUATION))
            self.blocks.append((path, text))


def _parse_attributes(attributes: dict[str, str | None]) -> tuple[frozenset[str], bool]:
    """Return the lower-cased tokens of an element's class, id and role, and whether it is hidden."""
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    is_hidden |= bool(_HIDING_STYLE.search(attributes.get("style") or ""))
    return frozenset(word.lower() for word in _NAME_WORD.findall(names)), is_hidden


def _exclude_boilerplate(paths: list[_TagPath]) -> None:
    """Flag suspected boilerplate in place, except page wrappers holding most of the text and an h1 or main element."""
    subtree_lengths, wrappers = Counter(), set()
    for path in reversed(paths):
        if not path.is_furniture:
            subtree_lengths[path] += path.length
            subtree_lengths[path.parent] += subtree_lengths[path]
            if path.tag in ("h1", "main") or path in wrappers:
                wrappers |= {path, path.parent}
    for path in paths[1:]:
        parent = path.parent
        wraps_page = (
            path in wrappers and 2 * subtree_lengths[path] > subtree_lengths[paths[0]]
        )
        is_headline = (
            path.tag in _HEADING_TAGS and parent.tag == "header" and parent.in_article
        )
        path.is_furniture |= (parent.parent if is_headline else parent).is_furniture
        path.is_furniture |= path.is_suspect and not wraps_page


def _score_paths(paths: list[_TagPath]) -> Counter[_TagPath]:
    """Score each path from its ratios, weight by headline proximity and article membership, then smooth."""
    for path in reversed(paths[1:]):
        path.parent.blocks_below += path.blocks + path.blocks_below
    candidates = [path for path in paths if path.may_be_content]
    has_article = any(path.in_article for path in candidates)
    headline_proximity = _smooth_scores(
        paths, {path: 1.0 for path in candidates if path.tag == "h1"}
    )
    raw_scores = {}
    for path in candidates:
        weight = headline_proximity[path] + _FAR_FROM_HEADLINE_WEIGHT
        raw_scores[path] = (
            path.fused_ratios
            * weight
            * (_ARTICLE_DECAY if has_article and not path.in_article else 1)
        )
    return _smooth_scores(paths, raw_scores)


def _smooth_scores(
    paths: list[_TagPath], raw_scores: Mapping[_TagPath, float]
) -> Counter[_TagPath]:
    """Propagate scores up and then down the tree with decay, keeping the maximum for each path."""
    scores = Counter(raw_scores)
    for path in reversed(paths[1:]):
        scores[path.parent] = max(
            scores[path.parent],
            scores[path] * (1 if path.stands_for_paragraph else path.decay),
        )
    for path in paths[1:]:
        scores[path] = max(scores[path], scores[path.parent] * path.decay)
    return scores
