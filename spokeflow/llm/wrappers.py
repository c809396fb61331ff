"""Union-free regular expressions over HTML tokens, inferred by alignment (Crescenzi et al., "RoadRunner", 2001).

Each page starts as a literal pattern. Aligning two patterns generalises their mismatches: differing text
becomes a slot, tokens present on only one side become optional, and recurring tokens become a repeated
group. Merging the pages of a site this way produces its wrapper. Start and end tags always match as
a pair, so a pattern is stored as a tree and aligned one level at a time.
"""

import json
from collections.abc import Sequence
from functools import cache, reduce
from itertools import accumulate, groupby
from typing import NamedTuple

TEXT, LINKS = "#text", "#links"

# Tags that contain prose and may appear in any order.
PROSE_TAGS = frozenset(
    [
        TEXT,
        LINKS,
        *"p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption".split(),
    ]
)

_WILDCARD_NAME = "*"
_MAX_PERIOD = 4
_MAX_WIDTH = 64


class Pattern(NamedTuple):
    """A pattern tree node: a text slot, or an element with its child patterns.

    A node marked ``joined`` belongs to the same repeated group as its previous sibling.
    """

    tag: str
    name: str = ""
    role: str = ""
    children: tuple["Pattern", ...] = ()
    optional: bool = False
    repeated: bool = False
    joined: bool = False

    @property
    def is_prose(self) -> bool:
        """Whether this node is prose content rather than page layout."""
        return self.tag in PROSE_TAGS and not self.role

    def __str__(self) -> str:
        inner = ""
        for start, stop in _sibling_group_ranges(self.children):
            members = "".join(
                f"({child})?" if child.optional else str(child)
                for child in self.children[start:stop]
            )
            inner += f"({members})+" if self.children[start].repeated else members
        start_tag = ".".join(filter(None, (self.tag, self.name)))
        return (
            f"<{start_tag}>{inner}</{self.tag}>"
            if self.children and self.tag
            else self.tag + inner
        )


def from_json(text: str) -> Pattern:
    """Deserialise a pattern written with ``json.dumps``."""

    def build_pattern(
        tag: str, name: str, role: str, children: list, *flags: bool
    ) -> Pattern:
        return Pattern(
            tag, name, role, tuple(build_pattern(*child) for child in children), *flags
        )

    return build_pattern(*json.loads(text))


def _sibling_group_ranges(siblings: Sequence[Pattern]) -> list[tuple[int, int]]:
    starts = [i for i, sibling in enumerate(siblings) if not sibling.joined]
    return list(zip(starts, [*starts[1:], len(siblings)]))


class Aligner:
    """Infers and matches patterns. Results are cached because pages from the same site share subtrees."""

    def __init__(self) -> None:
        for method_name in (
            "_paths",
            "_likeness",
            "generalise",
            "merge",
            "n_slots",
            "slots",
        ):
            setattr(self, method_name, cache(getattr(self, method_name)))

    def generalise(self, page: Pattern) -> Pattern:
        """Recursively collapse consecutive repeats within a page into repeated groups."""
        return page._replace(
            children=self._fold_repeats(
                [self.generalise(child) for child in page.children]
            )
        )

    def merge(self, wrapper: Pattern, sample: Pattern) -> Pattern:
        """Merge two patterns for the same element into one that matches everything either of them matches."""
        alignment = self._align(sample.children, wrapper.children)
        nodes = [
            node if i in alignment else node._replace(optional=True)
            for i, node in enumerate(wrapper.children)
        ]
        insertions = [[] for _ in range(len(nodes) + 1)]
        cursor = 0
        for child, position in zip(sample.children, alignment):
            if position is None:
                in_group = cursor < len(nodes) and nodes[cursor].joined
                joined = in_group or child.joined and bool(cursor or insertions[0])
                insertions[cursor].append(child._replace(optional=True, joined=joined))
            else:
                joined = (
                    nodes[position].joined
                    or child.joined
                    and position >= max(cursor, not insertions[0])
                )
                for skipped_index in range(cursor, position) if child.joined else ():
                    nodes[skipped_index] = nodes[skipped_index]._replace(
                        joined=bool(skipped_index or insertions[0])
                    )
                nodes[position], cursor = (
                    self.merge(nodes[position], child)._replace(joined=joined),
                    position + 1,
                )
        children = [
            node
            for inserted, existing in zip(insertions, [*nodes, None])
            for node in (*inserted, existing)
            if node
        ]
        return wrapper._replace(
            name=wrapper.name if wrapper.name == sample.name else _WILDCARD_NAME,
            children=self._fold_repeats(children),
            optional=wrapper.optional or sample.optional,
            repeated=wrapper.repeated or sample.repeated,
        )

    def n_slots(self, pattern: Pattern) -> int:
        """Count the text slots in a pattern."""
        return sum(map(self.n_slots, pattern.children), pattern.tag in (TEXT, LINKS))

    def slots(self, sample: Pattern, wrapper: Pattern) -> tuple[int | None, ...]:
        """Map each slot of ``sample`` to the index of the matching wrapper slot, or None if it is unmatched."""
        if sample.tag in (TEXT, LINKS):
            return (0,)
        slot_indices = []
        offsets = list(accumulate(map(self.n_slots, wrapper.children), initial=0))
        for child, position in zip(
            sample.children, self._align(sample.children, wrapper.children)
        ):
            child_slots = (
                [None] * self.n_slots(child)
                if position is None
                else self.slots(child, wrapper.children[position])
            )
            slot_indices += (
                None if slot is None else offsets[position] + slot
                for slot in child_slots
            )
        return tuple(slot_indices)

    def _paths(self, pattern: Pattern, depth: int = 3) -> frozenset[tuple[str, ...]]:
        child_paths = (
            ((child, self._paths(child, depth - 1)) for child in pattern.children)
            if depth
            else ()
        )
        return frozenset(
            [
                (),
                *(
                    (child.tag + child.name, *path)
                    for child, paths in child_paths
                    for path in paths
                ),
            ]
        )

    def _likeness(self, left: Pattern, right: Pattern) -> float:
        """Return 1 plus the Jaccard similarity of the patterns' paths, or 0 if they cannot match the same element."""
        names_conflict = left.name != right.name and _WILDCARD_NAME not in (
            left.name,
            right.name,
        )
        if left.tag != right.tag or left.role != right.role or names_conflict:
            return 0
        return 1 + len(self._paths(left) & self._paths(right)) / len(
            self._paths(left) | self._paths(right)
        )

    def _align(
        self, tokens: Sequence[Pattern], expression: Sequence[Pattern]
    ) -> list[int | None]:
        """Return each token's position in the best alignment, or None. A repeated group may match multiple times."""
        next_positions = [
            start if expression[start].repeated or stop - start > 1 else stop
            for start, stop in _sibling_group_ranges(expression)
            for _ in range(start, stop)
        ]
        # Dynamic programming state: next position -> (best score so far, linked list of matches).
        states = {0: (0.0, None)}
        for token_index, token in enumerate(tokens):
            next_states, (score, backpointer) = dict(states), states[0]
            for position, candidate in enumerate(expression):
                if position in states and states[position][0] > score:
                    score, backpointer = states[position]
                similarity = self._likeness(token, candidate)
                if (
                    similarity
                    and score + similarity
                    > next_states.get(next_positions[position], (0,))[0]
                ):
                    next_states[next_positions[position]] = score + similarity, (
                        token_index,
                        position,
                        backpointer,
                    )
            states = next_states
        alignment, (_, backpointer) = [None] * len(tokens), max(
            states.values(), key=lambda state: state[0]
        )
        while backpointer:
            token_index, alignment[token_index], backpointer = backpointer
        return alignment

    def _repeat(self, members: Sequence[Pattern]) -> list[Pattern]:
        """Collapse patterns that recur in any order into a single repeated group."""
        members_by_key: dict[tuple[str, ...], list[Pattern]] = {}
        for member in members:
            members_by_key.setdefault(
                (member.tag, member.name, member.role), []
            ).append(member)
        merged = (
            reduce(self.merge, dict.fromkeys(group))
            for group in members_by_key.values()
        )
        return [
            node._replace(
                optional=node.optional or len(members_by_key) > 1,
                repeated=True,
                joined=i > 0,
            )
            for i, node in enumerate(merged)
        ]

    def _fold_prose(self, run: list[Pattern]) -> list[Pattern]:
        keys = [(node.tag, node.name) for node in run]
        last_index = {key: i for i, key in enumerate(keys)}
        recurring_indices = [i for i, key in enumerate(keys) if last_index[key] > i]
        if not recurring_indices:
            return run
        start = recurring_indices[0]
        stop = max(last_index[keys[i]] for i in recurring_indices) + 1
        first, *rest = self._repeat(run[start:stop])
        return [
            *run[:start],
            first._replace(joined=run[start].joined),
            *rest,
            *run[stop:],
        ]

    def _fold_squares(self, siblings: list[Pattern]) -> list[Pattern]:
        """Merge short, adjacent sibling sequences with similar structure (tandem repeats) into repeated groups."""
        collapsed: list[Pattern] = []
        for sibling in siblings:
            collapsed.append(sibling)
            for period in range(1, min(_MAX_PERIOD, len(collapsed) // 2) + 1):
                pairs = list(zip(collapsed[-2 * period : -period], collapsed[-period:]))
                if all(
                    self._likeness(*pair)
                    > (0 if pair[0].is_prose or pair[0].name else 1.75)
                    for pair in pairs
                ):
                    collapsed[-2 * period :] = [
                        self.merge(*pair)._replace(
                            repeated=True, joined=i > 0 or pair[0].joined
                        )
                        for i, pair in enumerate(pairs)
                    ]
                    break
        return collapsed

    def _fold_repeats(self, siblings: list[Pattern]) -> tuple[Pattern, ...]:
        runs = (
            (is_prose, list(run))
            for is_prose, run in groupby(siblings, lambda node: node.is_prose)
        )
        collapsed = self._fold_squares(
            [
                node
                for is_prose, run in runs
                for node in (self._fold_prose(run) if is_prose else run)
            ]
        )
        # Limit the width so that unordered siblings or page-specific names cannot grow a wrapper without bound.
        if len(collapsed) > _MAX_WIDTH:
            collapsed = self._repeat(collapsed)
        if len(collapsed) > _MAX_WIDTH:
            collapsed = self._repeat(
                [node._replace(name=_WILDCARD_NAME) for node in collapsed]
            )
        return tuple(
            node._replace(repeated=True) if stop - start > 1 else node
            for start, stop in _sibling_group_ranges(collapsed)
            for node in collapsed[start:stop]
        )
