"""Match a page's tokens against a template and extract the content of its slots."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from spanloom.llm.html.parsing import AREA, ARTICLE, HEADING, HEADLINE, TEXT, Outline

# Weight multipliers for slots inside an article element and for slots at or next to the headline.
_ARTICLE_BONUS = 8.0
_HEADLINE_BONUS = 3.0
# Weight of static template text. Nonzero so a host whose pages repeat one article still has a slot.
_WORDING_WEIGHT = 0.1
# An area within the article with less than this fraction of its prose is embedded boilerplate.
_INSERT_SHARE = 0.25
_SECTION_SHARE = 0.2
_MAX_NOTICE_CHARS = 300


@dataclass(frozen=True)
class TokenRole:
    """A token's role in a template.

    ``rank`` is its position in its equivalence class, and ``support`` is the number of pages that
    contain the class. ``is_fixed`` means the class occurs equally often on all of those pages.
    ``is_wording`` marks static template text, which appears on most pages.
    """

    class_id: int
    rank: int
    support: int
    is_fixed: bool
    is_wording: bool


Template = Mapping[int, TokenRole]


def find_misplaced_keys(keys: list[int], template: Template) -> set[int]:
    """Return the keys of tokens that make an equivalence class invalid on this page.

    A valid class is ordered: its tokens always appear in the same order. It is also nested: it is
    never interrupted by a token from a class with higher support.
    """
    seen: Counter[int] = Counter()
    members = defaultdict(list)
    for pos, key in enumerate(keys):
        if (role := template.get(key)) and not (role.is_fixed and seen[key]):
            seen[key] += 1
            members[role.class_id].append(((seen[key], role.rank), pos))
    ordered = {
        pos: occurrence
        for tokens in members.values()
        for (occurrence, _), pos in _longest_increasing_subsequence(tokens)
    }
    misplaced = {
        keys[pos]
        for tokens in members.values()
        for _, pos in tokens
        if pos not in ordered
    }

    started: set[tuple[int, int]] = set()
    open_classes: dict[int, int] = {}
    for pos in sorted(ordered):
        role = template[keys[pos]]
        open_classes = {
            class_id: support
            for class_id, support in open_classes.items()
            if support >= role.support
        }
        if (role.class_id, ordered[pos]) not in started:
            started.add((role.class_id, ordered[pos]))
            open_classes[role.class_id] = role.support
        elif role.class_id not in open_classes:
            misplaced.add(keys[pos])
    return misplaced


class FilledTemplate:
    """A page's text blocks, each assigned to the slot of its nearest fixed template area.

    A slot's id is the area's key plus the number of previous occurrences of that key. Without a
    template, every area is a slot unless its key repeats and it contains only text.
    """

    def __init__(self, outline: Outline, template: Template):
        self._outline = outline
        self._template = template
        self._ends = outline.ends()
        keys = outline.keys
        kinds = outline.kinds
        parents = outline.parents
        self._containers = {
            0,
            *(parent for parent, kind in zip(parents, kinds) if kind < TEXT),
        }
        self._texts = [token for token, chars in enumerate(outline.prose) if chars]
        self._wording = {
            token
            for token in self._texts
            if (role := template.get(keys[token])) and role.is_wording
        }

        # For each token, the nearest area that is a slot, and the nearest article element or 0.
        self._areas, self._articles = [0], [0]
        self._slots = {0: 0}
        key_counts, seen = Counter(keys), Counter()
        for token in range(1, len(keys)):
            key, kind, parent = keys[token], kinds[token], parents[token]
            if kind == ARTICLE or (
                kind == AREA and self._is_slot(token, key_counts[key])
            ):
                self._slots[token] = (key + seen[key]) % 2**63
                seen[key] += 1
            self._areas.append(token if token in self._slots else self._areas[parent])
            self._articles.append(token if kind == ARTICLE else self._articles[parent])

    def slot_weights(self) -> dict[int, float]:
        """Score each slot as an article candidate by its longest run of sibling prose blocks.

        Comments and teasers each have their own element, so only the longest one counts.
        """
        outline = self._outline
        run_lengths: Counter[tuple[int, int]] = Counter()
        for token in self._texts:
            factor = _WORDING_WEIGHT if token in self._wording else 1
            run_lengths[self._areas[token], self._container(token)] += (
                factor * outline.prose[token]
            )

        weights: dict[int, float] = defaultdict(float)
        for (area, _), chars in run_lengths.items():
            weights[self._slots[area]] = max(
                weights[self._slots[area]], self._bonus(area) * chars
            )
        return weights

    def main_text(self, host_weights: Mapping[int, float]) -> str:
        """Return the text of the best slot, ranked by host weight and then by page weight.

        A slot that is too rare to have a host weight falls back to its page weight.
        """
        outline = self._outline
        page_weights = self.slot_weights()
        weights = {
            area: (
                host_weights.get(slot, page_weights.get(slot, 0)),
                page_weights.get(slot, 0),
            )
            for area, slot in self._slots.items()
            if area or slot in page_weights
        }
        if not weights:
            return ""
        rare_areas = {area for area in weights if self._slots[area] not in host_weights}
        area = self._main_area(weights, rare_areas)
        region = self._region(area, weights)

        region_tokens = [token for token in self._texts if token in region]
        content = [token for token in region_tokens if token not in self._wording]
        if self._is_one_story(self._wording.intersection(region_tokens), content):
            content = region_tokens
        boilerplate = self._inserts(content, region, area)
        blocks = [token for token in content if token not in boilerplate]
        if blocks and not any(outline.kinds[token] == HEADLINE for token in blocks):
            blocks = self._headlines_before(region.start)[-1:] + blocks
        return "\n\n".join(outline.texts[token] for token in blocks)

    def _main_area(
        self, weights: Mapping[int, tuple[float, float]], rare_areas: set[int]
    ) -> int:
        """Return the top area by page weight if it is rare on the host, else by host weight.

        If the host's default slot clearly contains an article, a rare area is eligible only if it
        is outside that article and has at least the same bonus. Otherwise it is assumed to be part
        of the article or a long notice.
        """
        default = max(
            (area for area in weights if area not in rare_areas),
            key=weights.get,
            default=None,
        )
        candidates = list(weights)
        if default is not None and self._is_plain_article(default, *weights[default]):
            region = self._region(default, weights) if default else ()
            bonus = self._bonus(default)
            eligible = {
                area
                for area in rare_areas
                if area not in region and self._bonus(area) >= bonus
            }
            candidates = [
                area
                for area in candidates
                if area not in rare_areas or area in eligible
            ]
        best_on_page = max(candidates, key=lambda area: weights[area][1])
        return (
            best_on_page
            if best_on_page in rare_areas
            else max(candidates, key=weights.get)
        )

    def _is_plain_article(
        self, area: int, host_weight: float, page_weight: float
    ) -> bool:
        """Check if an area is marked as an article and both weights exceed the notice threshold."""
        bonus = self._bonus(area)
        return bonus > 1 and min(host_weight, page_weight) > bonus * _MAX_NOTICE_CHARS

    def _bonus(self, area: int) -> float:
        bonus = _ARTICLE_BONUS if self._articles[area] else 1
        return bonus * (_HEADLINE_BONUS if area in self._headed else 1)

    @cached_property
    def _headed(self) -> set[int]:
        """The areas containing the first non-template headline and the next two text blocks."""
        content = [token for token in self._texts if token not in self._wording]
        headline = next(
            (token for token in content if self._outline.kinds[token] == HEADLINE), None
        )
        leading = (
            []
            if headline is None
            else [token for token in content if token >= headline][:3]
        )
        return {self._areas[token] for token in leading}

    def _region(self, area: int, weights: Mapping[int, tuple[float, float]]) -> range:
        """Return the token range of the enclosing article element, or of the area and its sections.

        Sections are siblings with the same key, excluding direct children of the page root. If the
        area contains the headline, only sections of comparable weight are included.
        """
        outline = self._outline
        if article := self._articles[area]:
            return range(article, self._ends[article])
        has_headline = HEADLINE in outline.kinds[area : self._ends[area]]
        min_weight = tuple(
            has_headline * _SECTION_SHARE * weight for weight in weights[area]
        )
        sections = [
            other
            for other, weight in weights.items()
            if outline.parents[other] == outline.parents[area] != 0
            and outline.keys[other] == outline.keys[area]
            and other in self._containers
            and weight >= min_weight
        ]
        return range(min([area, *sections]), self._ends[max([area, *sections])])

    def _is_one_story(self, static: set[int], content: list[int]) -> bool:
        """Check if the apparent static template text is an article repeated on most pages."""
        static_chars, content_chars = (
            sum(self._outline.prose[token] for token in tokens)
            for tokens in (static, content)
        )
        if any(self._outline.kinds[token] == HEADLINE for token in static):
            return static_chars > content_chars
        return not content_chars and static_chars > _MAX_NOTICE_CHARS

    def _is_slot(self, area: int, occurrences: int) -> bool:
        if role := self._template.get(self._outline.keys[area]):
            return role.is_fixed
        return occurrences == 1 or area in self._containers

    def _container(self, text_token: int) -> int:
        """Return the nearest ancestor of a text token that has child elements."""
        parent = self._outline.parents[text_token]
        return parent if parent in self._containers else self._outline.parents[parent]

    def _headlines_before(self, region_start: int) -> list[int]:
        return [
            token
            for token in self._texts
            if token < region_start
            and self._outline.kinds[token] == HEADLINE
            and token not in self._wording
        ]

    def _inserts(self, content: list[int], region: range, area: int) -> set[int]:
        """Return the tokens in the article region that belong to other parts of the template.

        These are small slots of unwrapped text, repeated records without a heading that follow the
        main run of prose, and all other slots if the article is directly under the page root.
        """
        outline = self._outline
        run_lengths: Counter[int] = Counter()
        area_chars: Counter[int] = Counter()
        for token in content:
            area_chars[self._areas[token]] += outline.prose[token]
            if self._areas[token] == area:
                run_lengths[self._container(token)] += outline.prose[token]
        if not run_lengths:
            return set()

        def is_in_boilerplate_slot(token: int) -> bool:
            other = self._areas[token]
            if other in (area, region.start) or outline.kinds[token] == HEADLINE:
                return False
            is_unwrapped = (
                outline.parents[token] == other
                and outline.keys[other] in self._template
            )
            is_in_table = outline.kinds[outline.parents[other]] > AREA
            is_small = area_chars[other] < _INSERT_SHARE * area_chars[area]
            return region.start == 0 or (is_unwrapped and is_small and not is_in_table)

        boilerplate = set(filter(is_in_boilerplate_slot, content))
        has_direct_prose = any(
            self._container(token) == area and outline.kinds[token] == TEXT
            for token in content
        )
        main_container = (
            area if has_direct_prose else max(run_lengths, key=run_lengths.get)
        )
        token = 1 + max(
            token for token in content if self._container(token) == main_container
        )
        while token < region.stop:
            if (
                self._is_record(token)
                and outline.keys[token] != outline.keys[main_container]
            ):
                boilerplate.update(range(token, self._ends[token]))
                token = self._ends[token]
            else:
                token += 1
        return boilerplate

    def _is_record(self, token: int) -> bool:
        outline = self._outline
        role = self._template.get(outline.keys[token])
        return (
            role is not None
            and not role.is_fixed
            and outline.kinds[token] <= AREA
            and token in self._containers
            and outline.parents[token + 1 : self._ends[token]].count(token) > 1
            and HEADING not in outline.kinds[token : self._ends[token]]
        )


def _longest_increasing_subsequence(items: list[tuple]) -> list[tuple]:
    """Return a longest increasing subsequence using patience sorting."""
    tails: list[tuple] = []
    predecessors = {}
    for item in items:
        length = bisect_left(tails, item)
        predecessors[item] = tails[length - 1] if length else None
        tails[length : length + 1] = [item]
    subsequence = [tails[-1]]
    while predecessors[subsequence[-1]] is not None:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
