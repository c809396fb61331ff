"""Aggregates per-slot statistics across a site's pages to identify which wrapper slots contain the article."""

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from spokeflow.llm.html_tokens import ARTICLE, FURNITURE, HEADER, MAIN
from spokeflow.llm.wrappers import LINKS, PROSE_TAGS, TEXT, Aligner, Pattern, from_json

# Text is part of the template if it appears in its slot on every page, across at least this many distinct pages.
MIN_DISTINCT_PAGES = 4

# Weights for a text's contribution to an element's score: lower per nesting level and inside records such as
# comments, higher under the page heading or in an element with an explicit role.
_DEPTH_DECAY = 0.5
_RECORD_WEIGHT = 0.25
_HEADING_WEIGHT = 1.5
_ROLE_WEIGHTS = {ARTICLE: 4, MAIN: 2}

# A container between paragraphs is an inset if it has less than this fraction of their text.
_MAX_INSET_FRACTION = 0.2
_TEXT_TAGS = PROSE_TAGS | {"td", "th"}


def _hash_block(block: str) -> int:
    return xxh3_64_intdigest(block.encode())


class Slot(NamedTuple):
    """Slot statistics: page and character counts, texts common to all pages, and a bounded set of page hashes.

    The set of common texts never grows as pages are added.
    """

    n_pages: int = 0
    n_chars: int = 0
    shared: frozenset[tuple[int, int]] = frozenset()
    pages: frozenset[int] = frozenset()

    def plus(self, other: "Slot") -> "Slot":
        """Merge the statistics of two slots."""
        if not self.n_pages or not other.n_pages:
            return self if self.n_pages else other
        pages = frozenset(sorted(self.pages | other.pages)[:MIN_DISTINCT_PAGES])
        return Slot(
            self.n_pages + other.n_pages,
            self.n_chars + other.n_chars,
            self.shared & other.shared,
            pages,
        )

    @property
    def constants(self) -> frozenset[tuple[int, int]]:
        """The (hash, length) pairs of the texts that are part of the template."""
        return self.shared if len(self.pages) == MIN_DISTINCT_PAGES else frozenset()

    def is_constant(self, block: str) -> bool:
        """Return whether a text block in this slot is part of the template."""
        return bool(self.shared) and (_hash_block(block), len(block)) in self.constants

    def variable_chars(self) -> float:
        """Return the average number of non-template characters per page in this slot."""
        return self.n_chars / self.n_pages - sum(length for _, length in self.constants)


class SiteModel(NamedTuple):
    """A wrapper with statistics for each of its slots."""

    wrapper: Pattern
    slots: Sequence[Slot]

    def plus(self, other: "SiteModel", aligner: Aligner) -> "SiteModel":
        """Merge the wrappers and slot statistics of two models."""
        if self.wrapper == other.wrapper:
            return SiteModel(
                self.wrapper, list(map(Slot.plus, self.slots, other.slots))
            )
        wrapper = aligner.merge(self.wrapper, other.wrapper)
        slots = [Slot()] * aligner.n_slots(wrapper)
        for model in (self, other):
            for slot_idx, slot in zip(
                aligner.slots(model.wrapper, wrapper), model.slots
            ):
                if slot_idx is not None:
                    slots[slot_idx] = slots[slot_idx].plus(slot)
        return SiteModel(wrapper, slots)

    def covers(self, layout: Pattern, aligner: Aligner) -> bool:
        """Return whether every slot in a page layout aligns with a wrapper slot observed on at least one page."""
        return all(
            idx is not None and self.slots[idx].n_pages
            for idx in aligner.slots(layout, self.wrapper)
        )

    def to_json(self) -> tuple[str, str]:
        """Serialise the wrapper and slots as two JSON strings for :func:`read_model`."""
        return json.dumps(self.wrapper), json.dumps(self.slots, default=sorted)


def read_model(wrapper_json: str, slots_json: str) -> SiteModel:
    """Deserialise a model written by :meth:`SiteModel.to_json`."""
    raw_slots = json.loads(slots_json)
    slots = [
        Slot(n_pages, n_chars, frozenset(map(tuple, shared)), frozenset(pages))
        for n_pages, n_chars, shared, pages in raw_slots
    ]
    return SiteModel(from_json(wrapper_json), slots)


def build_page_model(page: Pattern, blocks: list[str], aligner: Aligner) -> SiteModel:
    """Build a site model from a single page."""
    wrapper = aligner.generalise(page)
    blocks_by_slot = [[] for _ in range(aligner.n_slots(wrapper))]
    for slot_idx, block in zip(aligner.slots(page, wrapper), blocks):
        if slot_idx is not None:
            blocks_by_slot[slot_idx].append(block)
    page_hashes = frozenset([_hash_block("\n".join(blocks))])
    slots = []
    for texts in blocks_by_slot:
        digests = frozenset((_hash_block(text), len(text)) for text in texts)
        slots.append(Slot(1, sum(map(len, texts)), digests, page_hashes))
    return SiteModel(wrapper, slots)


def _iter_slot_paths(
    pattern: Pattern, prefix: tuple = ()
) -> Iterator[tuple[tuple[int, Pattern], ...]]:
    """Yield the path from the root to each slot as (sibling index, pattern) pairs."""
    for step in enumerate(pattern.children):
        yield from (
            [(*prefix, step)]
            if step[1].tag in (TEXT, LINKS)
            else _iter_slot_paths(step[1], (*prefix, step))
        )


class _SlotContext(NamedTuple):
    """A slot's position in a page's element tree, with its site-wide content weight."""

    address: tuple[int, ...]
    elements: tuple[Pattern, ...]
    weight: float
    in_record: bool

    def lies_in(self, address: tuple[int, ...]) -> bool:
        return self.address[: len(address)] == address

    def enclosing(self, role: str) -> list[tuple[int, ...]]:
        return [
            self.address[: depth + 1]
            for depth, element in enumerate(self.elements)
            if element.role == role
        ]

    @property
    def parent_tag(self) -> str:
        return self.elements[-2].tag if len(self.elements) > 1 else ""

    @property
    def is_heading(self) -> bool:
        return any(element.tag == "h1" for element in self.elements)


def _is_record(element: Pattern) -> bool:
    """Return whether an element is a repeated container with multiple fields, such as a comment or teaser."""
    fields = [child for child in element.children if child.tag not in ("ul", "ol")]
    return (
        element.repeated and element.tag in ("div", "li", "article") and len(fields) > 1
    )


def _get_slot_contexts(
    layout: Pattern, site: SiteModel, aligner: Aligner
) -> list[_SlotContext]:
    in_record = [
        any(_is_record(element) for _, element in path)
        for path in _iter_slot_paths(site.wrapper)
    ]
    contexts = []
    for path, slot_idx in zip(
        _iter_slot_paths(layout), aligner.slots(layout, site.wrapper)
    ):
        address, elements = zip(*path)
        weight = site.slots[slot_idx].variable_chars() * (
            _RECORD_WEIGHT if in_record[slot_idx] else 1
        )
        contexts.append(
            _SlotContext(
                address,
                elements,
                weight * (elements[-1].tag == TEXT),
                in_record[slot_idx],
            )
        )
    return contexts


def _drop_boilerplate(contexts: list[_SlotContext]) -> list[_SlotContext]:
    """Drop slots inside boilerplate containers.

    A container such as a form or ``with-sidebar`` element counts as layout and is kept if it wraps the main
    element, or both the heading and most of the text.
    """
    total_weight = sum(ctx.weight for ctx in contexts)
    is_layout = {}
    for container in {
        container for ctx in contexts for container in ctx.enclosing(FURNITURE)
    }:
        descendants = [ctx for ctx in contexts if ctx.lies_in(container)]
        has_main = any(
            len(main) > len(container)
            for ctx in descendants
            for main in ctx.enclosing(MAIN)
        )
        has_article = (
            any(ctx.is_heading for ctx in descendants)
            and 2 * sum(ctx.weight for ctx in descendants) > total_weight
        )
        is_layout[container] = has_main or has_article
    return [
        ctx for ctx in contexts if all(map(is_layout.get, ctx.enclosing(FURNITURE)))
    ]


def _has_similar_siblings(
    address: tuple[int, ...], contexts: list[_SlotContext]
) -> bool:
    """Return whether an element is a paragraph or section with siblings of the same type."""
    depth = len(address) - 1
    siblings = {
        ctx.address[depth]: ctx.elements[depth]
        for ctx in contexts
        if ctx.lies_in(address[:-1])
    }
    element = siblings.pop(address[-1])
    is_repeated = element.repeated or any(
        (sibling.tag, sibling.name) == (element.tag, element.name)
        for sibling in siblings.values()
    )
    return is_repeated and bool(
        element.name
        or element.tag == "section"
        or element.repeated
        and element.children[0].tag == TEXT
    )


def _find_content_region(contexts: list[_SlotContext]) -> tuple[int, ...]:
    """Return the address of the element with the most depth-weighted non-template text, or of its enclosing article."""
    scores: dict[tuple[int, ...], float] = {}
    for ctx in contexts:
        contribution = ctx.weight * max(
            _ROLE_WEIGHTS.get(element.role, 1) for element in ctx.elements
        )
        for depth in reversed(range(len(ctx.address))):
            if not depth or ctx.elements[depth - 1].tag not in PROSE_TAGS:
                scores[ctx.address[:depth]] = (
                    scores.get(ctx.address[:depth], 0) + contribution
                )
                contribution *= _DEPTH_DECAY
    for parent in {
        ctx.address[:-2] for ctx in contexts if ctx.is_heading and ctx.weight
    } & scores.keys():
        scores[parent] *= _HEADING_WEIGHT
    best = max(scores, key=scores.get, default=())
    articles = (
        article
        for ctx in contexts
        if ctx.lies_in(best)
        for article in ctx.enclosing(ARTICLE)
    )
    fallback = best[:-1] if best and _has_similar_siblings(best, contexts) else best
    return max(
        (article for article in articles if len(article) <= len(best)),
        key=len,
        default=fallback,
    )


def _drop_insets(
    contexts: list[_SlotContext], region: tuple[int, ...]
) -> list[_SlotContext]:
    """Drop records and small bare-text containers between paragraphs, unless the article body has that structure."""
    body = max(contexts, key=lambda ctx: ctx.weight, default=None)

    def is_inset(ctx: _SlotContext) -> bool:
        is_bare_text = (
            ctx.parent_tag not in _TEXT_TAGS and len(ctx.address) > len(region) + 1
        )
        is_small = (
            body.parent_tag in _TEXT_TAGS
            and ctx.weight < _MAX_INSET_FRACTION * body.weight
        )
        return ctx.in_record and not body.in_record or is_bare_text and is_small

    return [ctx for ctx in contexts if body.is_heading or not is_inset(ctx)]


def select_article_slots(
    layout: Pattern, site: SiteModel, aligner: Aligner
) -> dict[int, Slot]:
    """Return the site-wide statistics of the slots containing a page's article, keyed by layout slot index.

    If an ``article`` element contains the page heading, the search is restricted to it. Within the region,
    headers contribute only their heading, and link-heavy text is kept only as part of a paragraph or heading.
    If nothing in the region varies, every page has the same article, so it is not treated as template text.
    """
    contexts = _get_slot_contexts(layout, site, aligner)
    candidates = [
        ctx
        for ctx in _drop_boilerplate(contexts)
        if ctx.is_heading or not ctx.enclosing(HEADER)
    ]
    titled_articles = {
        article
        for ctx in candidates
        if ctx.is_heading
        for article in ctx.enclosing(ARTICLE)
    }
    region = _find_content_region(
        [
            ctx
            for ctx in candidates
            if not titled_articles or any(map(ctx.lies_in, titled_articles))
        ]
    )
    selected = _drop_insets([ctx for ctx in candidates if ctx.lies_in(region)], region)
    if not any(ctx.is_heading for ctx in selected):
        preceding_headings = [
            ctx
            for ctx in candidates
            if ctx.is_heading and ctx.weight and ctx.address < region
        ]
        selected += [
            ctx
            for ctx in preceding_headings[-1:]
            if ctx.lies_in(region[:-1]) and not ctx.enclosing(HEADER)
        ]
    article_addresses = {
        ctx.address
        for ctx in selected
        if ctx.elements[-1].tag == TEXT or _is_linked_prose(ctx, selected)
    }
    slots = [site.slots[slot_idx] for slot_idx in aligner.slots(layout, site.wrapper)]
    has_variable_text = any(ctx.weight for ctx in selected)
    return {
        idx: slot if has_variable_text else Slot()
        for idx, slot in enumerate(slots)
        if contexts[idx].address in article_addresses
    }


def _is_linked_prose(link_ctx: _SlotContext, selected: list[_SlotContext]) -> bool:
    """Return whether a link slot is in a paragraph, heading or table cell, or in a list that also has non-link text."""
    if link_ctx.parent_tag == "li":
        return any(
            ctx.elements[-1].tag == TEXT and ctx.lies_in(link_ctx.address[:-2])
            for ctx in selected
        )
    return link_ctx.parent_tag in _TEXT_TAGS
