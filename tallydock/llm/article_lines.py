"""Select a page's main content, given which of its lines also appear on neighbouring pages.

Shared lines are template boilerplate and are dropped. Unique lines fill the template's slots, but the article is
only one of those: comments and ads also vary between pages. The selection therefore expands from an *anchor*, the
unique line most likely to be part of the article. Boilerplate markup on the anchor's ancestors is ignored.
"""

import re
from collections.abc import Collection, Sequence
from itertools import groupby, takewhile

from tallydock.llm.html_lines import (
    ARTICLE,
    FORM,
    HINTED,
    NAMED,
    UNDECLARED,
    Element,
    Line,
)

# Matches prose rather than a label or dateline: eight words, or 24 characters in a script without spaces.
_PARAGRAPH_PATTERN = re.compile(r"(?:\S++ ){7}|\S{24}")
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)(?:\S+ ){0,2}(?:comments?|replies|reply|responses):?"
)


def select_main_lines(
    lines: Sequence[Line],
    shared_indices: Collection[int],
    use_markup: bool,
    constant_indices: Collection[int] = (),
) -> tuple[list[Line], int]:
    """Return the page's main content lines and the number of shared lines removed.

    Two articles may quote the same passage, so shared text inside a declared article is only removed if it is in
    ``constant_indices``, meaning that it appears on every neighbouring page.
    """
    kept_indices = [i for i in range(len(lines)) if i not in shared_indices]
    if use_markup:
        kept_indices = _PageLayout(lines, shared_indices).article(constant_indices)
    return [lines[i] for i in kept_indices], len(
        set(shared_indices).difference(kept_indices)
    )


class _PageLayout:
    def __init__(self, lines: Sequence[Line], shared_indices: Collection[int]):
        self._lines, self._shared = lines, shared_indices
        candidates = [(rank, -i) for i in range(len(lines)) if (rank := self._rank(i))]
        self._anchor = -max(candidates)[1] if candidates else None
        self._around = (
            set()
            if self._anchor is None
            else set(map(id, lines[self._anchor].element.declaring()))
        )

    def article(self, constant_indices: Collection[int]) -> list[int]:
        """Return the indices of the article's lines."""
        if self._anchor is None:
            return []
        lines, body_index = self._lines, self._anchor
        if lines[body_index].heading == 1 and not lines[body_index].element.article:
            following_indices = range(body_index + 1, len(lines))
            body_index = next(
                (
                    i
                    for i in following_indices
                    if self._is_own(i, HINTED) and _is_paragraph(lines[i])
                ),
                body_index,
            )
            self._around.update(map(id, lines[body_index].element.declaring()))
        if not (article_id := lines[body_index].element.article):
            return self._undeclared(body_index)
        indices = self._declared(article_id, constant_indices)
        return (
            indices
            if body_index == self._anchor or lines[indices[0]].heading
            else [self._anchor, *indices]
        )

    def _rank(self, index: int) -> tuple | None:
        """Return a line's sort key as an anchor candidate, or None if it is ineligible.

        A shared line is only a fallback for when the neighbouring pages are versions of the same article.
        """
        line = self._lines[index]
        is_unique = index not in self._shared
        boilerplate_level = line.element.doubt
        is_title = line.heading == 1
        if boilerplate_level > NAMED or line.is_link and not is_title:
            return None
        is_declared = line.element.article > 0
        is_paragraph = not is_title and _is_paragraph(line)
        has_content_signal = is_declared or is_unique and bool(self._shared)
        eligible_by_level = {
            FORM: is_title or is_paragraph and has_content_signal,
            NAMED: is_title and has_content_signal,
        }
        if not (is_unique or is_declared) or not eligible_by_level.get(
            boilerplate_level, True
        ):
            return None
        primary_rank = (
            is_title or is_paragraph,
            is_unique or is_title,
            is_title and (boilerplate_level < NAMED or is_declared),
        )
        return (
            *primary_rank,
            boilerplate_level < FORM,
            is_declared,
            is_unique,
            boilerplate_level < HINTED,
            len(line.text) * is_paragraph,
        )

    def _declared(
        self, article_id: int, constant_indices: Collection[int]
    ) -> list[int]:
        lines = self._lines
        indices = [
            i for i, line in enumerate(lines) if line.element.article == article_id
        ]
        paragraph_indices = (
            i for i in indices if _is_paragraph(lines[i]) and self._is_own(i, HINTED)
        )
        indices = self._before_comments(indices, next(paragraph_indices, len(lines)))
        if any(lines[i].heading == 1 and i in self._shared for i in indices):
            constant_indices = ()

        def should_keep(index: int) -> bool:
            boilerplate_level = self._doubt(index)
            is_link = lines[index].is_link
            if index not in self._shared:
                return (
                    boilerplate_level < HINTED
                    or boilerplate_level == HINTED
                    and not is_link
                )
            return (
                boilerplate_level < HINTED
                and not is_link
                and index not in constant_indices
            )

        # Section headings often repeat across articles, so keep a heading whenever the line after it is kept.
        kept_indices = set(filter(should_keep, indices))
        heading_indices = (
            i for i in indices if lines[i].heading and not lines[i].is_link
        )
        return sorted(
            kept_indices.union(
                i
                for i in heading_indices
                if i + 1 in kept_indices and self._doubt(i) <= HINTED
            )
        )

    def _undeclared(self, body_index: int) -> list[int]:
        """Select unique lines from the smallest element with the title and first paragraph, and other prose slots.

        Excludes everything before the title's slot, and everything from the first shared heading after that element.
        """
        lines = self._lines
        anchor = self._anchor
        core_range = self._smallest_element(body_index)
        container = next(
            (
                element
                for element in lines[anchor].element.declaring()
                if _contains_line(element, lines[body_index])
            ),
            None,
        )
        end = min(
            (i for i in self._shared if i >= core_range.stop and lines[i].heading),
            default=len(lines),
        )
        candidate_indices = [
            i
            for i in range(end)
            if not container or _contains_line(container, lines[i])
        ]
        kept_indices = []
        for _, slot in groupby(
            self._before_comments(candidate_indices, body_index),
            lambda i: i in self._shared,
        ):
            unique_indices = [
                i
                for i in slot
                if i == anchor
                or self._is_own(i, HINTED if i in core_range else ARTICLE)
            ]
            if lines[anchor].heading == 1:
                unique_indices = [
                    i
                    for i in unique_indices
                    if i >= core_range.start and unique_indices[-1] >= anchor
                ]
            if any(i in core_range or _is_paragraph(lines[i]) for i in unique_indices):
                kept_indices += unique_indices
        return kept_indices

    def _smallest_element(self, body_index: int) -> range:
        """Return the line range of the innermost element containing the anchor, the body and at least two lines."""
        boundary_depths = [line.joint for line in self._lines]
        start = self._anchor
        stop = body_index + 1
        depth = min(
            boundary_depths[start + 1 : stop],
            default=max(boundary_depths[start : start + 2]),
        )
        while start > 0 and boundary_depths[start] >= depth:
            start -= 1
        while stop < len(boundary_depths) and boundary_depths[stop] >= depth:
            stop += 1
        return range(start, stop)

    def _before_comments(self, indices: list[int], body_index: int) -> list[int]:
        def is_not_comments_heading(index: int) -> bool:
            is_template = (
                index > body_index
                and index in self._shared
                and not self._lines[index].is_link
            )
            return not (
                is_template
                and _COMMENTS_HEADING_PATTERN.fullmatch(self._lines[index].text)
            )

        return list(takewhile(is_not_comments_heading, indices))

    def _is_own(self, index: int, max_boilerplate_level: int) -> bool:
        return (
            index not in self._shared
            and not self._lines[index].is_link
            and self._doubt(index) <= max_boilerplate_level
        )

    def _doubt(self, index: int) -> int:
        """Return a line's boilerplate level: the highest ``kind`` among its ancestors not shared with the anchor."""
        element = self._lines[index].element
        if element.doubt < HINTED:
            return UNDECLARED
        return max(
            (
                ancestor.kind
                for ancestor in element.declaring()
                if id(ancestor) not in self._around
            ),
            default=UNDECLARED,
        )


def _is_paragraph(line: Line) -> bool:
    return not line.heading and bool(_PARAGRAPH_PATTERN.match(line.text))


def _contains_line(element: Element, line: Line) -> bool:
    return any(ancestor is element for ancestor in line.element.declaring())
