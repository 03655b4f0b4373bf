"""Wrapper induction for web pages using union-free regular expressions (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is a sequence of terms: elements, text slots and groups, each of which may be optional or repeated.
A page is a wrapper that matches only itself. Aligning one wrapper with another generalises it: a subsequence
that occurs twice in a row becomes repeated, a subsequence missing from one side becomes optional, and text
that differs becomes a variable slot.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

ROOT, TEXT, GROUP = "#page", "#text", "#group"

# Element roles inferred from markup: no hint, article content, definite boilerplate and likely boilerplate.
PLAIN = ""
ARTICLE = "article"
FURNITURE = "furniture"
SUSPECT = "suspect"

MAX_GROUP_TERMS = 4

# Text counts as template text once it has appeared unchanged with this many distinct articles.
TEMPLATE_ARTICLES = 3
VARIED = -1


@dataclass(slots=True)
class Term:
    """A node in the wrapper tree, with its observed statistics. Terms with the same ``key`` align.

    A text slot accumulates ``chars`` and ``link_chars``, and keeps its text's ``checksum`` until the text varies.
    ``articles`` holds checksums of a few articles it appeared with. ``blocks`` holds the indices of the slot's text
    blocks and is set only on a single page's terms. A term has occurred ``count`` times across ``pages`` pages.
    """

    key: str
    tag: str
    role: str = PLAIN
    optional: bool = False
    repeated: bool = False
    count: int = 1
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    checksum: int = VARIED
    articles: tuple[int, ...] = ()
    parts: list["Term"] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)

    @property
    def is_template_text(self) -> bool:
        """Whether this is a slot whose text is constant across articles."""
        return self.checksum != VARIED and len(self.articles) >= TEMPLATE_ARTICLES

    def walk(self) -> list["Term"]:
        """Return this term and its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms += term.parts
        return terms

    def expression(self) -> str:
        """Render the term as a regex over tags, with ``#text`` for variable slots and ``#fixed`` for constants."""
        inner = "".join(part.expression() for part in self.parts)
        if self.tag == TEXT:
            inner = "#fixed" if self.is_template_text else TEXT
        elif self.tag not in (ROOT, GROUP):
            inner = f"<{self.tag}>{inner}</{self.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def empty_wrapper() -> Term:
    """Create a wrapper with no pages merged into it."""
    return Term(ROOT, ROOT, count=0, pages=0)


def dumps(wrapper: Term) -> str:
    """Serialise a wrapper to JSON."""

    def to_list(term: Term) -> list:
        stats = [
            term.count,
            term.pages,
            term.chars,
            term.link_chars,
            term.checksum,
            term.articles,
        ]
        return [
            term.key,
            term.tag,
            term.role,
            term.optional,
            term.repeated,
            *stats,
            list(map(to_list, term.parts)),
        ]

    return json.dumps(to_list(wrapper), separators=(",", ":"))


def loads(text: str) -> Term:
    """Deserialise a wrapper from the JSON produced by ``dumps``."""

    def from_list(values: list) -> Term:
        return Term(*values[:-2], tuple(values[-2]), list(map(from_list, values[-1])))

    return from_list(json.loads(text))


def generalise(wrapper: Term, sample: Term) -> None:
    """Update ``wrapper`` in place to also match ``sample``, which is mutated and must not be reused.

    Only missing terms are added, so the wrapper grows with the variety of layouts, not the number of pages.
    """
    for term in sample.walk():
        term.blocks = []
    _merge_terms(wrapper, sample)


def collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive duplicates of single terms, then of short runs of terms, into repeated terms."""
    terms = _collapse_adjacent_terms(terms)
    for width in range(2, min(MAX_GROUP_TERMS, len(terms) // 2) + 1):
        keys = tuple(term.key for term in terms)
        runs = [keys[start : start + width] for start in range(len(keys) - width + 1)]
        terms = _group_matching_runs(
            terms, {run for run, next_run in zip(runs, runs[width:]) if run == next_run}
        )
    return terms


def align(
    reference: list[Term], sample: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two term sequences and yield the pairs in order. Unmatched terms are paired with ``None``.

    Runs in ``sample`` that match a group in ``reference`` are first grouped in place. ``reference`` is not modified.
    """
    keys = [term.key for term in reference]
    if keys == [term.key for term in sample]:
        yield from zip(reference, sample)
        return
    sample[:] = _group_matching_runs(sample, _collect_group_keys(reference))
    matcher = SequenceMatcher(None, keys, [term.key for term in sample], autojunk=False)
    for opcode, start, stop, sample_start, sample_stop in matcher.get_opcodes():
        if opcode == "equal":
            yield from zip(reference[start:stop], sample[sample_start:sample_stop])
        else:
            yield from ((term, None) for term in reference[start:stop])
            yield from ((None, term) for term in sample[sample_start:sample_stop])


def _merge_terms(term: Term, other: Term, is_repeat: bool = False) -> None:
    if term.tag == TEXT:
        term.chars += other.chars
        term.link_chars += other.link_chars
        term.blocks += other.blocks
        if term.checksum == other.checksum != VARIED:
            term.articles = tuple(
                sorted({*term.articles, *other.articles})[:TEMPLATE_ARTICLES]
            )
        else:
            term.checksum, term.articles = VARIED, ()
    else:
        if len(term.parts) > 1:
            term.parts = _group_matching_runs(
                term.parts, _collect_group_keys(other.parts)
            )
        parts = []
        for left, right in align(term.parts, other.parts):
            if left and right:
                _merge_terms(left, right, is_repeat)
            elif term.count and other.count:
                (left or right).optional = True
            parts.append(left or right)
        term.parts = parts
    term.count += other.count
    term.pages = max(term.pages, other.pages) if is_repeat else term.pages + other.pages
    term.optional |= other.optional
    term.repeated |= other.repeated


def _collapse_adjacent_terms(terms: list[Term]) -> list[Term]:
    collapsed = terms[:1]
    for term in terms[1:]:
        if term.key == collapsed[-1].key:
            _merge_terms(collapsed[-1], term, is_repeat=True)
            collapsed[-1].repeated = True
        else:
            collapsed.append(term)
    return collapsed


def _collect_group_keys(terms: list[Term]) -> set[tuple[str, ...]]:
    return {
        tuple(part.key for part in term.parts) for term in terms if term.tag == GROUP
    }


def _group_matching_runs(
    terms: list[Term], group_keys: set[tuple[str, ...]]
) -> list[Term]:
    """Replace each run of terms whose keys match an entry in ``group_keys`` with a group term."""
    if not group_keys:
        return terms
    keys, result, start = tuple(term.key for term in terms), [], 0
    while start < len(terms):
        runs = (keys[start : start + width] for width in range(MAX_GROUP_TERMS, 1, -1))
        run = next((run for run in runs if run in group_keys), ())
        parts = terms[start : start + max(len(run), 1)]
        result.append(
            Term(f"({' '.join(run)})", GROUP, parts=parts) if run else parts[0]
        )
        start += len(parts)
    return _collapse_adjacent_terms(result)
