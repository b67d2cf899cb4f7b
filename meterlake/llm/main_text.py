"""Main text extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's blocks share a tag path from the root and contain far more text and punctuation than
menus or teasers do. Both counts are aggregated per path and fused into one score. Smoothing then
propagates scores to sibling and descendant paths, which retains the article's headings, lists and
tables. Paths that reach a given fraction of the top score are classified as content.
"""

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterlake.llm.batches import Texts, apply_text_udf
from meterlake.llm.html_blocks import HEADING_TAGS, Element, Page

_PUNCTUATION_RE = re.compile("[.,;:!?…。，、；：！？،؛؟।]+")
# Tags that structure text, as opposed to page layout containers.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    """address blockquote caption dd details dl dt figcaption figure header hgroup li ol p pre summary
    table tbody tfoot thead tr ul""".split()
)
_ARTICLE_TAGS = ("article", "main")
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sharing sidebar signup
    social sponsor sponsored subscribe toolbar""".split()
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Names that describe a state or topic (e.g. "has-sidebar") or are auto-generated (e.g. "x3ad9f").
_IGNORED_NAME_RE = re.compile(
    r"(?:category|has|no|tag|with|without)[-_]|.*[0-9][a-zA-Z]"
)
_NUMERIC_SUFFIX_RE = re.compile(r"[-_][0-9]++\b")
_ARTICLE_WEIGHT = 8.0
# Fraction of the parent's score that a nested layout container inherits.
_DECAY = 0.5


@dataclass(eq=False, slots=True)
class TagPath:
    """Aggregate statistics for the blocks that share a tag path. ``weight`` comes from markup hints."""

    parent: "TagPath | None"
    tag: str
    weight: float
    article: "TagPath | None" = None
    holders: set[Element] = field(default_factory=set)
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    score: float = 0.0

    @property
    def is_readable(self) -> bool:
        return self.weight > 0 and 2 * self.link_chars <= self.chars

    @property
    def fused_ratio(self) -> float:
        """Weighted product of text and punctuation scores, each a geometric mean of total and per-block ratio."""
        non_link_chars = self.chars - self.link_chars
        return (
            self.weight * non_link_chars * (1 + self.marks) / self.blocks
            if self.is_readable
            else 0.0
        )


def _is_boilerplate(element: Element, page: Page, in_article: bool) -> bool:
    is_header = not {"header", "site-header"}.isdisjoint(
        [element.tag, *element.names.split()]
    )
    in_content = in_article or (
        element.parent.parent and "p" in element.parent.child_tags
    )
    if element.tag in _BOILERPLATE_TAGS or (is_header and not in_content):
        return True
    # An element with the headline and most of the text is a page wrapper, whatever its class or id.
    if element.has_headline and 2 * element.chars > page.elements[0].chars:
        return False
    names = (name for name in element.names.split() if not _IGNORED_NAME_RE.match(name))
    words = (word.lower() for name in names for word in _NAME_WORD_RE.findall(name))
    return element.tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(words)


def _path_segment(element: Element) -> tuple:
    """Return the key that identifies an element within a tag path, based on its tag and names.

    Child tags distinguish unnamed containers, and link density distinguishes menus from other lists.
    """
    names = tuple(_NUMERIC_SUFFIX_RE.sub("", element.names).split())
    child_tags = frozenset(
        () if names or element.tag in _PROSE_TAGS else element.child_tags
    )
    return (
        element.tag,
        names,
        child_tags,
        bool(element.child_tags) and 2 * element.link_chars > element.chars,
    )


def _build_tag_paths(page: Page, hints: bool) -> dict[Element, TagPath]:
    """Map each element to its tag path from the root."""
    root, *elements = page.elements
    paths_by_key = {}
    paths = {root: TagPath(None, root.tag, 1.0)}
    for element in elements:
        parent, tag = paths[element.parent], element.tag
        if (key := (parent, _path_segment(element))) not in paths_by_key:
            path = paths_by_key[key] = TagPath(
                parent, tag, parent.weight, parent.article
            )
            if hints and _is_boilerplate(element, page, in_article=path.weight > 1):
                path.weight = 0.0
            elif hints and tag in _ARTICLE_TAGS and path.weight:
                path.weight, path.article = _ARTICLE_WEIGHT, (
                    path if tag == "article" else None
                )
        paths[element] = paths_by_key[key]
    return paths


def _smooth_scores(paths: list[TagPath]) -> None:
    """Sum the fused ratios per container, then propagate the scores to descendant paths.

    Repeated containers are treated as paragraphs or sections of their parent. An article takes the
    highest score of any container inside it.
    """
    containers = {}
    for path in paths:
        belongs_to_parent = path.tag in _PROSE_TAGS or len(path.holders) > 1
        containers[path] = containers[path.parent] if belongs_to_parent else path
        if path.blocks:
            containers[path].score += path.fused_ratio
    for path in paths:
        if path.article:
            path.article.score = max(path.article.score, path.score)
    for path in paths[1:]:
        path.score = max(
            path.score,
            path.parent.score * (_DECAY if containers[path] is path else 1.0),
        )


def extract_page_text(html: str, threshold: float = 0.3, hints: bool = True) -> str:
    """Return the main text of a single page, one block per line."""
    page = Page(html)
    paths = _build_tag_paths(page, hints)
    for block in page.blocks:
        path = paths[block.element]
        path.holders.add(block.element)
        path.blocks += 1
        path.chars += len(block.text)
        path.link_chars += block.link_chars
        path.marks += len(_PUNCTUATION_RE.findall(block.text))
    _smooth_scores(list(dict.fromkeys(paths.values())))
    block_paths = [paths[block.element] for block in page.blocks]
    min_score = threshold * max(
        (path.score for path in block_paths if path.is_readable), default=0.0
    )
    selected = [
        i
        for i, path in enumerate(block_paths)
        if path.is_readable and path.score >= min_score
    ]
    # Recover the headline, which is often a link or in a separate container above the text.
    if selected and not any(block_paths[i].tag == "h1" for i in selected):
        selected[:0] = [
            i
            for i in range(selected[0])
            if block_paths[i].tag == "h1" and block_paths[i].weight
        ][-1:]
    return "\n".join(page.blocks[i].text for i in selected)


def extract_main_text(
    pages: DataFrame, threshold: float = 0.3, hints: bool = True
) -> DataFrame:
    """Add a ``text`` column with the main content of each page's ``html``, minus boilerplate.

    Blocks are output in document order, one per line, with character references decoded and
    whitespace collapsed to single spaces. A path counts as content if its score is at least
    ``threshold`` times the page's top score. With ``hints``, elements marked up as menus, adverts or
    comments score zero and articles are upweighted; otherwise only the ratios are used.

    Each row is processed independently and in full, without a shuffle, so duplicate rows are
    preserved and empty input gives empty output. Null, empty and content-free pages give an empty
    string. Malformed markup is parsed on a best-effort basis.
    """

    def extract_batch(texts: Texts) -> pa.Array:
        return pa.array(
            [extract_page_text(html.decode(), threshold, hints) for html in texts],
            pa.string(),
        )

    return pages.withColumn(
        "text", apply_text_udf(extract_batch, "string", col("html"))
    )
