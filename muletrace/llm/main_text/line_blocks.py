"""Main content extraction by line-block text density: text lengths summed over a sliding window of lines.

Density is high within an article and drops to zero where it ends. Menus, notices and link lists are short or
mostly link text, so their density stays low.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from muletrace.llm.main_text.markup import Element, Line, strip_markup
from muletrace.llm.texts import with_arrow_columns

_PAGE_LEVEL_TAGS = ("page", "body")


class DenseRegion(NamedTuple):
    """A run of consecutive lines with nonzero text density, and its peak density."""

    start: int
    end: int
    peak: int


@dataclass(frozen=True)
class LineBlocks:
    """Main text extractor that measures text density over a sliding window of ``window`` lines.

    A region is a candidate if its density reaches ``surge`` characters, or half the page's peak if that is lower.
    The candidate with the most text is selected as the article. Regions with the headline or inside an ``article``
    or ``main`` element are weighted by ``marked_weight``, so that a long comment doesn't outrank them.
    """

    window: int = 2
    surge: int = 86
    marked_weight: int = 4

    def main_text(self, html: str) -> str:
        """Return the lines of the page's main article, joined by newlines."""
        lines = strip_markup(html)
        regions = list(self.stretches([line.length for line in lines]))
        if not regions:
            return ""
        articles = _enclosing_articles(lines)

        def get_weight(region: DenseRegion) -> int:
            has_article_markup = any(
                line.headline or articles.get(line.box)
                for line in lines[region.start : region.end]
            )
            return self.marked_weight if has_article_markup else 1

        threshold = min(self.surge, max(region.peak for region in regions) / 2)
        candidates = [
            region
            for region in regions
            if region.peak * get_weight(region) >= threshold
        ]
        main_region = max(
            candidates,
            key=lambda region: get_weight(region)
            * _text_length_by_container(lines, region).total(),
        )

        # Ads, figures and tables can drop the density to zero mid-article, so use the article's containers to find its extent.
        container = _text_length_by_container(lines, main_region).most_common(1)[0][0]
        dense_containers = {
            _text_length_by_container(lines, region).most_common(1)[0][0]
            for region in candidates
        }
        content_containers = _find_content_containers(
            container, lines, articles, dense_containers
        )
        content_indices = [
            i
            for i, line in enumerate(lines)
            if line.box in content_containers and (line.length or line.headline)
        ]
        start = content_indices[0]
        end = content_indices[-1] + 1
        content_lines = [
            line
            for line in lines[start:end]
            if line.length or (line.text and line.box is container)
        ]
        return "\n".join(
            line.text
            for line in _find_preceding_title(lines, start, content_lines)
            + content_lines
        )

    def distribution(self, lengths: Sequence[int]) -> list[int]:
        """Return each line's text density: the rolling sum of ``lengths`` over the trailing ``window`` lines."""
        prefix_sums = [0] * self.window + list(accumulate(lengths))
        return [
            end_sum - start_sum
            for start_sum, end_sum in zip(
                prefix_sums, prefix_sums[self.window :], strict=False
            )
        ]

    def stretches(self, lengths: Sequence[int]) -> Iterator[DenseRegion]:
        """Split the lines into regions wherever the text density drops to zero."""
        start = 0
        for is_nonzero, run in groupby(self.distribution(lengths), bool):
            densities = list(run)
            if is_nonzero:
                yield DenseRegion(start, start + len(densities), max(densities))
            start += len(densities)


def extract_main_text(
    pages: DataFrame, extractor: LineBlocks = LineBlocks()
) -> DataFrame:
    """Add a ``text`` column with the article from each full ``html`` page, without boilerplate, comments or markup.

    Character references are decoded, whitespace within a block is collapsed to one space, and the trimmed blocks
    are joined by newlines in document order. A line break ends a block.

    Null, empty or boilerplate-only HTML gives an empty string. Ties between regions go to the first one. Rows are
    processed independently, including duplicates, and empty input gives empty output. Other columns pass through,
    except that an existing ``text`` column is replaced.
    """

    def extract_batch(column: pa.Array) -> dict[str, list[str]]:
        raw_pages = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return {
            "text": [
                extractor.main_text(raw_page.decode("utf-8-sig", errors="replace"))
                for raw_page in raw_pages
            ]
        }

    return with_arrow_columns(pages, extract_batch, "text string", "html")


def _text_length_by_container(lines: Sequence[Line], region: DenseRegion) -> Counter:
    lengths = Counter()
    for line in lines[region.start : region.end]:
        lengths[line.box] += line.length
    return lengths


def _enclosing_articles(lines: Sequence[Line]) -> dict[Element | None, Element | None]:
    """Map each line's container to its nearest ``article`` or ``main`` ancestor, including the container itself."""
    articles = {None: None}
    for line in lines:
        unresolved, container = [], line.box
        while container not in articles:
            unresolved.append(container)
            container = container.parent
        for container in reversed(unresolved):
            articles[container] = (
                container
                if container.tag in ("article", "main")
                else articles[container.parent]
            )
    return articles


def _find_content_containers(
    container: Element,
    lines: Sequence[Line],
    articles: Mapping,
    dense_containers: set[Element],
) -> set[Element]:
    """Return ``container`` and the others in its ``article``, falling back to siblings with the same tag and class.

    A sibling must be in ``dense_containers`` unless ``container`` holds a single paragraph. A parent that holds
    the headline is also included, as are table cells directly within the selected containers.
    """
    if articles[container] and articles[container].tag == "article":
        return {
            other
            for other, article in articles.items()
            if article is articles[container]
        }
    if container.tag in _PAGE_LEVEL_TAGS:
        return {container}
    containers = list(filter(None, articles))
    is_nested = container.parent.tag not in _PAGE_LEVEL_TAGS
    is_paragraph = (is_nested or container.style) and sum(
        line.box is container for line in lines
    ) == 1
    parent_has_headline = is_nested and any(
        line.headline and line.box is container.parent for line in lines
    )
    selected = {container, container.parent} if parent_has_headline else {container}
    if (
        is_paragraph
        or parent_has_headline
        or container.style
        or container.tag == "section"
    ):
        match_key = attrgetter("parent", "tag", "style")
        selected |= {
            other
            for other in (containers if is_paragraph else dense_containers)
            if match_key(other) == match_key(container)
        }
    return selected | {
        cell
        for cell in containers
        if cell.tag in ("td", "th") and cell.parent in selected
    }


def _find_preceding_title(
    lines: Sequence[Line], start: int, content_lines: Sequence[Line]
) -> list[Line]:
    """Return the preceding headline if the article has none and at most one line, such as a byline, separates them."""
    if any(line.headline for line in content_lines):
        return []
    return [
        line
        for line in [line for line in lines[:start] if line.text][-2:]
        if line.headline and line.length
    ][-1:]
