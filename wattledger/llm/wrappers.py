"""Wrapper induction with union-free regular expressions over HTML tags (Crescenzi et al., 2001).

Each page is converted to an expression with adjacent repeats collapsed. Aligning it with the
wrapper of earlier pages resolves each mismatch in one of three ways: differing texts become a slot,
a differing number of matching nodes becomes a repeated group, and a node found on only one side
becomes optional. Extraction uses the same alignment, after which the slots hold the page's texts.

A long list of siblings is generalised to one repeated group of optional nodes, which matches them in
any order. It is aligned by label in linear time, and every node keeps its own slots and votes.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher
from itertools import islice

from wattledger.llm.markup import HEADING_TAGS, Element, Text

SLOT, GROUP, FURNITURE = "#text", "#group", "#furniture"
_LAYOUT_TAGS = frozenset(
    "article body center div main section table tbody td tr".split()
)
_LIST_TAGS = frozenset("div ol section ul".split())
_MAX_GROUP_SIZE = 4
_MAX_ORDERED_PARTS = 64
_MAX_COLLAPSED_NODES = 500
# Template text must appear on most pages, and on at least this many distinct pages.
_MIN_TEMPLATE_PAGES = 3


@dataclass(slots=True)
class WrapperNode:
    """An element, sibling group or text slot, with statistics from the aligned pages.

    Attributes:
        label: The alignment key; nodes align if their labels are equal.
        usual, lead: The checksum of the running majority vote's candidate text, and its margin.
        witnesses: The checksums of a few distinct pages that contain the candidate text.
        unordered: Whether the children may appear in any order.
        captures: The texts a slot captured from the current page.
    """

    kind: str
    label: str
    parts: list[WrapperNode] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    usual: int = 0
    lead: int = 0
    witnesses: list[int] = field(default_factory=list)
    unordered: bool = False
    captures: list[Text] = field(default_factory=list)

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts))
        inner = f"({inner})+" if self.unordered else inner
        text_by_kind = {SLOT: SLOT, GROUP: inner, FURNITURE: f"<{self.label}/>"}
        text = text_by_kind.get(
            self.kind, f"<{self.label.partition('>')[0]}>{inner}</{self.kind}>"
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({text}){quantifier}" if quantifier else text

    def walk(self) -> Iterator[WrapperNode]:
        yield self
        for part in self.parts:
            yield from part.walk()

    def is_unwieldy(self) -> bool:
        """Return whether this subtree is too large to merge more repeated siblings into."""
        return any(islice(self.walk(), _MAX_COLLAPSED_NODES, None))

    def shared(self) -> WrapperNode:
        """Return a copy without unordered children unique to one page, which supplies them itself."""
        parts = [
            part.shared() for part in self.parts if part.pages > 1 or not self.unordered
        ]
        return replace(self, parts=parts)

    def to_json(self) -> str:
        def encode_node(term: WrapperNode) -> list:
            stats = (
                term.pages,
                term.chars,
                term.link_chars,
                term.usual,
                term.lead,
                term.witnesses,
            )
            structure = term.kind, term.label, term.parts, term.optional, term.repeated
            return [*structure, *stats, term.unordered]

        return json.dumps(self, default=encode_node, separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> WrapperNode:
        def decode_node(
            kind: str, label: str, parts: list, *rest: object
        ) -> WrapperNode:
            return cls(kind, label, [decode_node(*part) for part in parts], *rest)

        return decode_node(*json.loads(text))


def build_page_wrapper(page: Element) -> WrapperNode:
    """Build the most specific wrapper for a page. Boilerplate matches as a unit and has no slots."""
    wrapper = _build_collapsed_node(page)
    slots = [slot for slot in wrapper.walk() if slot.captures]
    checksum = zlib.crc32(
        "".join(run.text for slot in slots for run in slot.captures).encode()
    )
    for slot in slots:
        slot.witnesses = [checksum]
    return wrapper


def align(
    page: WrapperNode, wrapper: WrapperNode, same_page: bool = False
) -> WrapperNode:
    """Generalise ``page`` in place so it also matches everything ``wrapper`` matches."""
    page.optional |= wrapper.optional
    page.repeated |= wrapper.repeated
    page.unordered |= wrapper.unordered
    page.pages += 0 if same_page else wrapper.pages
    page.chars += wrapper.chars
    page.link_chars += wrapper.link_chars
    if page.kind == SLOT:
        _merge_majority_votes(page, wrapper)
    if same_page:
        page.captures += wrapper.captures

    left, right = page.parts, wrapper.parts
    if _labels(left) == _labels(right):
        for part, counterpart in zip(left, right):
            align(part, counterpart, same_page)
        return page
    group_labels = {part.label for part in left + right if part.kind == GROUP}
    left, right, page.parts = (
        _group_sibling_runs(left, group_labels),
        _group_sibling_runs(right, group_labels, fold=False),
        [],
    )
    if page.unordered or max(len(left), len(right)) > _MAX_ORDERED_PARTS:
        page.unordered, page.parts = True, _align_by_label(left, right, same_page)
        return page
    for opcode, *bounds in SequenceMatcher(
        None, _labels(left), _labels(right)
    ).get_opcodes():
        left_span, right_span = (
            left[bounds[0] : bounds[1]],
            right[bounds[2] : bounds[3]],
        )
        if opcode == "equal":
            page.parts += [
                align(*pair, same_page) for pair in zip(left_span, right_span)
            ]
        else:
            page.parts += [
                p if p.optional else replace(p, optional=True)
                for p in left_span + right_span
            ]
    return page


def main_text(page: WrapperNode) -> str:
    """Extract the page's text from the region holding most of its host's non-template prose."""
    titles, region = [], page
    for landmark in ("main", "article"):
        candidates = [term for term in region.walk() if term.kind == landmark]
        best = max(
            candidates,
            key=lambda term: (bool(_find_titles(term)), _mean_prose_length(term)),
            default=None,
        )
        if best and (
            _find_titles(best)
            or 5 * _mean_prose_length(best) >= _mean_prose_length(region)
        ):
            titles += _find_titles(region)
            region = best
    while region.parts and region.kind != "article":
        child = max(region.parts, key=_mean_prose_length)
        total_length = _mean_prose_length(region)
        paragraph_length = sum(
            _mean_prose_length(part) for part in region.parts if part.kind == "p"
        )
        is_main_column = (
            child.kind in _LAYOUT_TAGS
            and not child.repeated
            and 2 * _mean_prose_length(child) > total_length
        )
        if not is_main_column or 6 * paragraph_length > total_length:
            break
        titles += _find_titles(region)
        region = child
    text_by_position = {
        run.position: run.text
        for term in (*titles, region)
        for run in _iter_content_text(term)
    }
    return " ".join(text_by_position[position] for position in sorted(text_by_position))


def _build_collapsed_node(node: Element | Text) -> WrapperNode:
    if isinstance(node, Text):
        slot = WrapperNode(
            SLOT,
            SLOT,
            chars=len(node.text),
            link_chars=node.link_chars,
            captures=[node],
        )
        slot.usual, slot.lead = zlib.crc32(node.text.encode()), 1
        return slot
    if node.is_furniture:
        return WrapperNode(FURNITURE, node.label)
    parts: list[WrapperNode] = []
    for term in map(_build_collapsed_node, node.children):
        _append_or_merge_repeat(parts, term)
    # Unnamed layout blocks share a label, so disambiguate them by their first child.
    is_unnamed = node.label in ("div", "section", "td") and parts
    label = f"{node.label}>{_get_leading_tag(parts[0])}" if is_unnamed else node.label
    for width in range(2, min(_MAX_GROUP_SIZE, len(parts) // 2) + 1):
        run_labels = [
            _group_label(parts[start : start + width]) for start in range(len(parts))
        ]
        parts = _group_sibling_runs(
            parts,
            {
                current
                for current, following in zip(run_labels, run_labels[width:])
                if current == following
            },
        )
    return WrapperNode(node.tag, label, parts)


def _align_by_label(
    left: list[WrapperNode], right: list[WrapperNode], same_page: bool
) -> list[WrapperNode]:
    """Align the n-th occurrence of each label on both sides, regardless of position."""
    unmatched = defaultdict(deque)
    for part in left:
        unmatched[part.kind, part.label].append(part)
    parts = list(left)
    for part in right:
        if counterparts := unmatched.get((part.kind, part.label)):
            align(counterparts.popleft(), part, same_page)
        else:
            parts.append(part)
    return [part if part.optional else replace(part, optional=True) for part in parts]


def _append_or_merge_repeat(parts: list[WrapperNode], term: WrapperNode) -> None:
    if _labels(parts[-1:]) == _labels([term]) and not parts[-1].is_unwieldy():
        align(parts[-1], term, same_page=True).repeated = True
    else:
        parts.append(term)


def _labels(parts: list[WrapperNode]) -> list[tuple[str, str]]:
    return [(part.kind, part.label) for part in parts]


def _get_leading_tag(term: WrapperNode) -> str:
    return "a" if 2 * term.link_chars > term.chars else term.label.partition(">")[0]


def _group_label(parts: list[WrapperNode]) -> str:
    return f"({' '.join(part.label for part in parts)})"


def _group_sibling_runs(
    parts: list[WrapperNode], group_labels: set[str], fold: bool = True
) -> list[WrapperNode]:
    """Group sibling runs that match ``group_labels``, merging adjacent repeats if ``fold`` is set."""
    if not group_labels:
        return parts
    grouped: list[WrapperNode] = []
    start = 0
    while start < len(parts):
        runs = (parts[start : start + width] for width in range(2, _MAX_GROUP_SIZE + 1))
        run = next((run for run in runs if _group_label(run) in group_labels), None)
        if run:
            term = WrapperNode(
                GROUP, _group_label(run), run, pages=max(part.pages for part in run)
            )
        else:
            term = parts[start]
        start += len(run) if run else 1
        if fold and term.kind == GROUP:
            _append_or_merge_repeat(grouped, term)
        else:
            grouped.append(term)
    return grouped


def _merge_majority_votes(slot: WrapperNode, other: WrapperNode) -> None:
    """Merge two Boyer-Moore votes, so an outlier page cannot make template text look variable."""
    if slot.usual == other.usual:
        slot.lead += other.lead
        slot.witnesses = sorted({*slot.witnesses, *other.witnesses})[
            :_MIN_TEMPLATE_PAGES
        ]
        return
    if other.lead > slot.lead:
        slot.usual, slot.witnesses = other.usual, other.witnesses
    slot.lead = abs(slot.lead - other.lead)


def _differs_from_template(slot: WrapperNode) -> bool:
    """Return whether the current page has any non-template text in the slot."""
    is_template = (
        2 * slot.lead > slot.pages and len(slot.witnesses) == _MIN_TEMPLATE_PAGES
    )
    checksums = (zlib.crc32(run.text.encode()) for run in slot.captures)
    return not is_template or any(checksum != slot.usual for checksum in checksums)


def _mean_prose_length(term: WrapperNode) -> float:
    """Return the mean non-link text length per page, over this page's non-template slots."""
    if term.kind == SLOT:
        return (
            (term.chars - term.link_chars) / term.pages
            if term.captures and _differs_from_template(term)
            else 0
        )
    # Repeated records with several fields and no heading are mostly comments or teasers.
    is_record = term.repeated and term.kind != GROUP and len(term.parts) > 1
    discount = 4 if is_record and term.parts[0].kind not in (SLOT, *HEADING_TAGS) else 1
    return sum(map(_mean_prose_length, term.parts)) / discount


def _find_titles(term: WrapperNode) -> list[WrapperNode]:
    return [
        part for part in term.walk() if part.kind == "h1" and _mean_prose_length(part)
    ]


def _iter_content_text(term: WrapperNode) -> Iterator[Text]:
    if term.captures and _differs_from_template(term):
        yield from term.captures
    for part in term.parts:
        if part.kind in _LIST_TAGS:
            nodes = list(part.walk())
            if 4 * sum(node.link_chars for node in nodes) > 3 * sum(
                node.chars for node in nodes
            ):
                continue
        yield from _iter_content_text(part)
