"""Union-free regular expressions over page tokens (Crescenzi, Mecca and Merialdo, 2001).

Because the tokens are well nested, an expression is a tree. Its terms are elements, text slots and
groups of adjacent terms, and each may be optional or repeated. There is no alternation.
"""

import json
import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

from demandloom.llm.html_tokens import Element

# Narrow repeats are collapsed first, by increasing width. Wider ones are then found by regex.
_NARROW_WIDTHS = range(1, 5)
_WIDE_REPEAT_PATTERN = re.compile(rf"(.{{{_NARROW_WIDTHS.stop},}}?)\1", re.DOTALL)


class SlotStats(NamedTuple):
    """Statistics for a slot: pages that fill it, total characters, and min and max text hash."""

    pages: int
    chars: int
    lowest_hash: int
    highest_hash: int


class Term(NamedTuple):
    """A node in the expression tree. A term with no children is a text slot.

    ``marks`` identifies the parts of a single page that belong to the slot.
    """

    label: str
    children: Sequence["Term"] = ()
    optional: bool = False
    repeated: bool = False
    evidence: SlotStats | None = None
    marks: Sequence[int] = ()

    def __str__(self) -> str:
        body = "".join(map(str, self.children)) or self.label
        if self.children and not is_group(self):
            body = f"<{self.label}>{body}</>"
        quantifier = {(True, True): "*", (True, False): "?", (False, True): "+"}.get(
            self[2:4]
        )
        return f"({body}){quantifier}" if quantifier else body


def is_group(term: Term) -> bool:
    """Return whether the term is a parenthesized group rather than an element or slot."""
    return term.label.startswith("(")


def slots(term: Term) -> Iterator[Term]:
    """Yield the text slots in document order."""
    for child in term.children:
        yield from slots(child) if child.children else [child]


def to_json(term: Term) -> str:
    """Serialize the expression and its slot statistics, omitting the page-specific ``marks``."""

    def encode(node: Term) -> list:
        return [node.label, [encode(child) for child in node.children], *node[2:5]]

    return json.dumps(encode(term), separators=(",", ":"))


def from_json(text: str, **slot_values: Iterator) -> Term:
    """Deserialize the output of ``to_json``.

    Each keyword argument names a ``Term`` field and supplies its value for each slot in order.
    """

    def decode(label, children, optional, repeated, evidence) -> Term:
        child_terms = [decode(*child) for child in children]
        term = Term(
            label, child_terms, optional, repeated, evidence and SlotStats(*evidence)
        )
        fields = (
            {}
            if children
            else {name: next(values, None) for name, values in slot_values.items()}
        )
        return term._replace(**fields)

    return decode(*json.loads(text))


def of_page(element: Element) -> Term:
    """Build the expression for a single page, with each slot's block indices in ``marks``."""
    if element.block is not None:
        return Term(element.label, marks=(element.block,))
    terms = [of_page(child) for child in element.children]
    for width in _NARROW_WIDTHS:
        if len(terms) >= 2 * width:
            terms = list(_collapse_repeats(terms, width))
    while len(terms) >= 2 * _NARROW_WIDTHS.stop and (width := _find_wide_repeat(terms)):
        terms = list(_collapse_repeats(terms, width))
    return Term(element.label, terms)


def generalise(a: Term, b: Term) -> Term:
    """Merge two expressions with the same label into one that matches anything either matches."""
    stats = a.evidence or b.evidence
    if a.evidence and b.evidence:
        pairs = zip(a.evidence, b.evidence)
        stats = SlotStats(
            *(merge(pair) for merge, pair in zip((sum, sum, min, max), pairs))
        )
    children = _align_terms(a.children, b.children)
    optional = a.optional or b.optional
    repeated = a.repeated or b.repeated
    return Term(a.label, children, optional, repeated, stats, (*a.marks, *b.marks))


def _term_signature(term: Term) -> tuple:
    """Return the key that identifies occurrences of the same term: its label and child labels."""
    return term.label, frozenset([child.label for child in term.children])


def _find_wide_repeat(terms: Sequence[Term]) -> int:
    """Return the width of the first wide tandem repeat, or 0 if there is none."""
    symbols: dict[tuple, str] = {}
    encoded = "".join(
        symbols.setdefault(_term_signature(term), chr(len(symbols))) for term in terms
    )
    repeat = len(symbols) < len(terms) and _WIDE_REPEAT_PATTERN.search(encoded)
    return len(repeat[1]) if repeat else 0


def _group_terms(terms: Sequence[Term]) -> Term:
    return (
        terms[0]
        if len(terms) == 1
        else Term(f"({' '.join(t.label for t in terms)})", terms)
    )


def _generalise_all(terms: Sequence[Term]) -> Term:
    """Merge all terms by divide and conquer to avoid repeatedly copying their ``marks``."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return generalise(_generalise_all(terms[:middle]), _generalise_all(terms[middle:]))


def _collapse_repeats(terms: list[Term], width: int) -> Iterator[Term]:
    """Replace each tandem repeat of ``width`` terms with a single repeated term."""
    signatures, start = [_term_signature(term) for term in terms], 0
    while start < len(terms):
        end = start + width
        while (
            end < len(terms)
            and signatures[end : end + width] == signatures[start : start + width]
        ):
            end += width
        if end == start + width:
            yield terms[start]
            start += 1
        else:
            occurrences = [
                _group_terms(terms[i : i + width]) for i in range(start, end, width)
            ]
            yield _generalise_all(occurrences)._replace(repeated=True)
            start = end


def _align_terms(a: Sequence[Term], b: Sequence[Term]) -> list[Term]:
    """Align and merge two sequences of terms.

    A mismatch is treated as a single occurrence of a group from the other side where possible,
    and is otherwise marked optional.
    """
    if [term.label for term in a] == [term.label for term in b]:
        return [generalise(*pair) for pair in zip(a, b)]
    return list(
        _match_terms(
            _regroup_to_match(a, b),
            _regroup_to_match(b, a),
            [_term_signature, lambda t: t.label],
        )
    )


def _regroup_to_match(terms: Sequence[Term], other_terms: Sequence[Term]) -> list[Term]:
    terms = list(terms)
    labels = {term.label for term in terms}
    for group in (
        other for other in other_terms if is_group(other) and other.label not in labels
    ):
        group_labels = [child.label for child in group.children]
        start = 0
        while start + len(group_labels) <= len(terms):
            window = terms[start : start + len(group_labels)]
            if [term.label for term in window] == group_labels:
                terms[start : start + len(group_labels)] = [Term(group.label, window)]
            start += 1
    return terms


def _match_terms(
    a: Sequence[Term], b: Sequence[Term], key_funcs: list
) -> Iterator[Term]:
    """Match terms on the first key function, then match the gaps on the remaining ones."""
    if not (key_funcs and a and b):
        yield from (term._replace(optional=True) for term in (*a, *b))
        return
    matcher = SequenceMatcher(
        None, [*map(key_funcs[0], a)], [*map(key_funcs[0], b)], autojunk=False
    )
    for opcode, a_start, a_end, b_start, b_end in matcher.get_opcodes():
        left, right = a[a_start:a_end], b[b_start:b_end]
        if opcode == "equal":
            yield from map(generalise, left, right)
        else:
            yield from _match_terms(left, right, key_funcs[1:])
