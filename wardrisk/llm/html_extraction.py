"""Extract the main text of web pages using tag path ratios (based on Wu et al., 2013).

Article paragraphs share one tag path from the root, with a high ratio of text and punctuation to nodes. Menus spread
little text over many nodes, and user comments spread their text over many containers. The text and punctuation ratios
are weighted by markup signals, smoothed over the tree so that headings, lists and tables inherit from the surrounding
paragraphs, and combined into one score. Paths that score close to the maximum are selected as content.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from wardrisk.llm.html_blocks import HEADINGS, TEXT_ELEMENTS, Element, Page
from wardrisk.llm.texts import TextBatch, apply_text_udf

# Minimum score for a path to count as content, as a fraction of the top score.
THRESHOLD = 0.5

# Multiplier applied to a ratio each time it propagates into or out of a page division.
DECAY = 0.25

# Weight of the punctuation ratio in the combined score.
PUNCTUATION_WEIGHT = 0.25

# Path weight multiplier for each content signal: inside <main>, inside <article>, and near the headline.
CONTENT_FACTOR = 3

# Minimum non-link characters in a paragraph, and maximum number of blocks between a headline and its body text.
PARAGRAPH_CHARS = 80
LEAD_BLOCKS = 3

# Elements, ARIA roles and class name tokens that indicate boilerplate.
BOILERPLATE_ELEMENTS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share sharing sidebar social sponsor sponsored subscribe".split()
)
HEADER_WORDS = frozenset(("header", "masthead"))
ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))

_PUNCTUATION = re.compile("[.,;:!?،؟।、。！，：；？]")

# Ignore state and topic classes such as has-sidebar or tag-cookies, which say nothing about the element's role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")


@dataclass(eq=False)
class TagPath:
    """The indices and aggregate counts of the blocks that share one tag path."""

    weight: float
    blocks: list[int] = field(default_factory=list)
    containers: set[Element] = field(default_factory=set)
    n_chars: int = 0
    n_prose: int = 0
    n_marks: int = 0

    def ratio(self, total: int) -> float:
        """Return the weighted ``total``, penalised by the block count and, more heavily, by the container count."""
        return (
            self.weight * total / len(self.blocks) ** 0.5 / len(self.containers) ** 0.75
        )


def extract_main_text(pages_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add the main ``text`` extracted from ``html`` and its length in code points, ``n_chars``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and the selected blocks are joined with
    newlines in page order. Null, empty and boilerplate-only pages yield an empty string. Pages are never truncated,
    tied paths are all kept, and duplicate rows get the same text. An empty input returns an empty DataFrame.
    """

    def extract_batch(batch: TextBatch) -> pa.Array:
        raw_pages = batch.cut_out(batch.bounds[:-1], batch.bounds[1:])
        return pa.array(
            [main_text(page.decode(errors="replace"), threshold) for page in raw_pages],
            pa.string(),
        )

    text_df = pages_df.withColumn(
        "text",
        apply_text_udf(pages_df.sparkSession, extract_batch, col("html"), "string"),
    )
    return text_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    layout = _PageLayout(page)
    paths = layout.tag_paths()
    text_ratios = layout.smooth({path: path.ratio(path.n_prose) for path in paths})
    punct_ratios = layout.smooth({path: path.ratio(path.n_marks) for path in paths})
    scores = [0.0] * len(page.blocks)
    for path in paths:
        path_score = (
            text_ratios[path] ** (1 - PUNCTUATION_WEIGHT)
            * (1 + punct_ratios[path]) ** PUNCTUATION_WEIGHT
        )
        is_heading = page.blocks[path.blocks[0]].element.tag in HEADINGS
        # Penalise high link density so that link lists score low even inside the main content.
        link_penalty = 1 if is_heading else min(2 * path.n_prose / path.n_chars, 1)
        for idx in path.blocks:
            scores[idx] = path_score * link_penalty
    min_score = threshold * max(scores, default=0)
    return "\n".join(
        block.text
        for block, score in zip(page.blocks, scores)
        if score >= min_score and score > 0
    )


class _PageLayout:
    """The container structure of a page. A container is an article, or a layout element with more than one block."""

    def __init__(self, page: Page) -> None:
        self.blocks, (self.root, *self.below_root) = page.blocks, page.elements
        n_blocks = Counter(block.element for block in page.blocks)
        self.n_prose = Counter()
        for block in page.blocks:
            self.n_prose[block.element] += len(block.prose)
        for element in reversed(self.below_root):
            n_blocks[element.parent] += n_blocks[element]
            self.n_prose[element.parent] += self.n_prose[element]

        self.headline = _find_headline(page)
        self.above_headline = set(
            _self_and_ancestors(
                None if self.headline is None else page.blocks[self.headline].element
            )
        )
        self.container, self.in_article = {self.root: self.root}, {self.root: False}
        for element in self.below_root:
            is_container = element.tag == "article" or (
                element.tag not in TEXT_ELEMENTS and n_blocks[element] > 1
            )
            self.container[element] = (
                element if is_container else self.container[element.parent]
            )
            self.in_article[element] = (
                element.parent.tag == "article" or self.in_article[element.parent]
            )
        self.titled = {
            self.container[block.element]
            for block in page.blocks
            if block.element.tag in HEADINGS
        }
        self.headed = (
            None
            if self.headline is None
            else self.container[page.blocks[self.headline].element]
        )

    def tag_paths(self) -> list[TagPath]:
        """Return the tag paths that contain text and are not marked as boilerplate.

        Each path segment is keyed by tag, class and id tokens. Containers without a class are distinguished by position.
        """
        path_of = {self.root: TagPath(1)}
        signals = {self.root: frozenset()}
        paths_by_key = {}
        for element in self.below_root:
            if element.parent in path_of and not self._is_furniture(element):
                own_signals = {
                    "headline" if element is self.headed else "",
                    element.tag,
                } & {"article", "headline", "main"}
                signals[element] = signals[element.parent] | own_signals
                label = element.attributes.get("class") or (
                    element if self.container[element] is element else None
                )
                path_key = (
                    path_of[element.parent],
                    element.tag,
                    label,
                    _class_and_id_tokens(element),
                )
                path_of[element] = paths_by_key.setdefault(path_key, TagPath(0))
                path_of[element].weight = max(
                    path_of[element].weight, CONTENT_FACTOR ** len(signals[element])
                )
        for idx, (element, text, prose) in enumerate(self.blocks):
            if path := path_of.get(element):
                path.blocks.append(idx)
                path.containers.add(self.container[element])
                path.n_chars += len(text)
                path.n_prose += (
                    len(prose) if prose is text or any(map(str.isalnum, prose)) else 0
                )
                path.n_marks += len(_PUNCTUATION.findall(prose))

        # If the headline's container is the root or has little text, boost the paths of the next two paragraphs.
        if self.headed is self.root or (
            self.headed and self.n_prose[self.headed] < 2 * PARAGRAPH_CHARS
        ):
            paragraphs = (
                block.element
                for block in self.blocks[self.headline + 1 :]
                if len(block.prose) >= PARAGRAPH_CHARS
            )
            lead_paragraphs = list(islice(filter(path_of.__contains__, paragraphs), 2))
            if lead_paragraphs and (
                self.headed is self.root
                or "headline" not in signals[lead_paragraphs[0]]
            ):
                for path in {path_of[element] for element in lead_paragraphs}:
                    path.weight *= CONTENT_FACTOR
        return [path for path in dict.fromkeys(path_of.values()) if path.blocks]

    def smooth(self, ratios: dict[TagPath, float]) -> dict[TagPath, float]:
        """Sum the path ratios per container and propagate them through the tree, decaying at each page division.

        Paths that fall within the block range of the top path are raised to at least its pooled value.
        """
        pooled = defaultdict(float)
        for path, ratio in ratios.items():
            for container in path.containers:
                pooled[container] += ratio
        for element in reversed(self.below_root):
            decay = (
                DECAY
                if self.container[element] is element and self._is_division(element)
                else 1
            )
            pooled[element.parent] = max(
                pooled[element.parent], decay * pooled[element]
            )
        for element in self.below_root:
            decay = DECAY if self._is_division(element) else 1
            pooled[element] = max(pooled[element], decay * pooled[element.parent])
        block_ratios = [pooled[block.element] for block in self.blocks]
        smoothed = {
            path: max(raw_ratio, *(block_ratios[idx] for idx in path.blocks))
            for path, raw_ratio in ratios.items()
        }

        if top_path := max(ratios, key=ratios.get, default=None):
            start_idx = self._opening(top_path.blocks[0])
            top_ratio = max(map(pooled.get, top_path.containers))
            for path in ratios:
                if (
                    start_idx <= path.blocks[0]
                    and path.blocks[-1] <= top_path.blocks[-1]
                ):
                    smoothed[path] = max(smoothed[path], top_ratio)
        return smoothed

    def _opening(self, first_idx: int) -> int:
        """Return the content's start index: an adjacent heading or nearby headline before ``first_idx``, else itself."""
        if first_idx and self.blocks[first_idx - 1].element.tag in HEADINGS:
            return first_idx - 1
        return (
            self.headline
            if self.headline in range(first_idx - 1 - LEAD_BLOCKS, first_idx)
            else first_idx
        )

    def _is_division(self, element: Element) -> bool:
        """Check for a page division. Article descendants, simple cells and sections under a heading do not count."""
        if element.tag in TEXT_ELEMENTS or self.in_article[element]:
            return False
        if element.tag == "section":
            return element.parent is self.root or element.parent not in self.titled
        return element.tag != "td" or self.container[element] is element

    def _is_furniture(self, element: Element) -> bool:
        """Check whether an element is boilerplate.

        A form tag or boilerplate class name is ignored if the element wraps the headline and much of the page's prose.
        """
        tokens = _class_and_id_tokens(element)
        if (
            element.tag in BOILERPLATE_ELEMENTS
            or element.attributes.get("role") in BOILERPLATE_ROLES
        ):
            return True
        is_header = element.tag == "header" or (
            tokens & HEADER_WORDS and element.tag not in TEXT_ELEMENTS
        )
        if (
            is_header
            and not self.in_article[element]
            and not (tokens | _class_and_id_tokens(element.parent)) & ARTICLE_WORDS
        ):
            return True
        is_wrapper = (
            element in self.above_headline
            and 4 * self.n_prose[element] > self.n_prose[self.root]
        )
        return (
            element.tag == "form" or bool(tokens & BOILERPLATE_WORDS)
        ) and not is_wrapper


def _find_headline(page: Page) -> int | None:
    """Return the block index of the headline, or None if the page has no headings.

    Prefer a heading that makes up most of the title, then the highest level, then one in an article, then the first.
    """
    article_elements = set()
    for element in page.elements:
        if element.tag in ("article", "main") or element.parent in article_elements:
            article_elements.add(element)

    def rank_key(idx: int) -> tuple:
        element, text, _ = page.blocks[idx]
        is_title = 2 * len(text) >= len(page.title) and text in page.title
        return is_title, -int(element.tag[1]), element in article_elements, -idx

    return max(
        (idx for idx, block in enumerate(page.blocks) if block.element.tag in HEADINGS),
        key=rank_key,
        default=None,
    )


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _class_and_id_tokens(element: Element) -> frozenset[str]:
    """Return an element's class and id tokens. Heading ids and long section ids are skipped as title slugs."""
    class_tokens, id_tokens = (
        _tokenize_names(element.attributes.get(name, "")) for name in ("class", "id")
    )
    return (
        class_tokens
        if element.tag in HEADINGS or (element.tag == "section" and len(id_tokens) > 2)
        else class_tokens | id_tokens
    )


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(re.findall("[a-z]+", _DESCRIPTIVE_CLASS.sub("", names)))
