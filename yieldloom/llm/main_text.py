"""Extract the main text of web pages using per-host wrapper induction.

Each task aligns its own pages, and the partial wrappers are merged in two stages, so large hosts do not cause
task skew. A wrapper identifies the template text, the slots that contain links, and the element with the most
variable text across pages. That element is treated as the article.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.html_tokens import HEADING_TAGS, parse_page
from yieldloom.llm.texts import sanitize_text
from yieldloom.llm.wrappers import (
    ARTICLE,
    FURNITURE,
    GROUP,
    PLAIN,
    SUSPECT,
    TEXT,
    VARIED,
    Term,
    align,
    dumps,
    empty_wrapper,
    generalise,
    loads,
)
from yieldloom.operators.columns import pack_columns
from yieldloom.operators.joins import lookup_join

WRAPPERS_SCHEMA = "host string, wrapper string, expression string"
HOSTS_IN_MEMORY = 256
MERGE_SALTS = 256

# A slot is a link list if links make up more than this fraction of its text.
MAX_LINK_DENSITY = 0.7

# Score multiplier for text inside an element marked as the article.
ARTICLE_BONUS = 10

# Inside a marked article, constant text is template text only if it appears on more than this fraction of its pages.
TEMPLATE_PAGE_SHARE = 0.5

# Elements that are article content rather than article containers.
PROSE_TAGS = (
    HEADING_TAGS
    | frozenset("blockquote dd dl dt figcaption figure li ol p pre ul".split())
    | {TEXT, GROUP}
)

# Elements that label the content after them. They are kept even if identical across all of a host's articles.
LABEL_TAGS = HEADING_TAGS - {"h1"} | frozenset("caption dt th thead".split())

# A page term paired with the matching term in its host's wrapper, or with itself if there is no match.
Match = tuple[Term, Term]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per URL ``host``, with the ``wrapper`` inferred from its HTML and a readable ``expression``."""
    host_pages = pages.select(_host(), sanitize_text("html").alias("html")).filter(
        "host IS NOT NULL"
    )
    wrappers = host_pages.mapInArrow(_align_pages, WRAPPERS_SCHEMA)
    for keys in (["host", F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_SALTS))], ["host"]):
        sorted_wrappers = (
            wrappers.drop("expression")
            .repartition(*keys)
            .sortWithinPartitions("host", "wrapper")
        )
        wrappers = sorted_wrappers.mapInArrow(_merge_wrappers, WRAPPERS_SCHEMA)
    return wrappers


def with_main_text(
    pages: DataFrame, wrappers: DataFrame | None = None, output_col: str = "text"
) -> DataFrame:
    """Add a column with each page's article text: its blocks in page order, decoded and joined by single spaces.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are removed. Null
    ``html`` or a page without an article yields an empty string. By default, ``wrappers`` are inferred from ``pages``.
    Pages without a host or wrapper, and subtrees missing from the wrapper, fall back to their own statistics.
    """
    row = pack_columns(pages.drop(output_col).columns).alias("row")
    wrappers = (infer_wrappers(pages) if wrappers is None else wrappers).select(
        "host", "wrapper"
    )

    @F.arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        load_wrapper = lru_cache(HOSTS_IN_MEMORY)(
            lambda text: loads(text) if text else empty_wrapper()
        )
        for batch in batches:
            articles = [
                extract_main_text(html.as_py(), load_wrapper(text.as_py()))
                for html, text in zip(*batch)
            ]
            yield pa.array(articles, pa.string())

    joined = lookup_join(
        pages.select(row, _host(), sanitize_text("html").alias("html")),
        wrappers,
        ["host"],
    )
    return joined.select("row.*", extract("html", "wrapper").alias(output_col))


def build_page_wrapper(html: str) -> Term:
    """Build a single-page wrapper, tagging its constant slots with a checksum of the candidate article text."""
    root, blocks = parse_page(html)
    terms, page_chars = [root], _count_non_link_chars(root)
    for term in terms:
        terms += (
            child for child in term.parts if not _is_boilerplate(child, page_chars)
        )
    prose = (
        blocks[index]
        for term in terms
        if not _is_link_list(term)
        for index in term.blocks
    )
    article_checksums = (zlib.crc32("".join(prose).encode()),)
    for term in root.walk():
        if term.checksum != VARIED:
            term.articles = article_checksums
    return root


def extract_main_text(html: str, wrapper: Term) -> str:
    """Extract the article text from a page using its host's wrapper."""
    root, blocks = parse_page(html)
    return " ".join(
        blocks[index]
        for index in sorted(
            _find_article_blocks((root, wrapper if wrapper.parts else root))
        )
    )


def _host() -> Column:
    host = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(host, F.lit("")).alias("host")


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(batch["host"], batch["html"]))
    return _wrappers_by_host(
        (host.as_py(), build_page_wrapper(html.as_py())) for host, html in rows
    )


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(batch["host"], batch["wrapper"]))
    return _wrappers_by_host(
        (host.as_py(), loads(wrapper.as_py())) for host, wrapper in rows
    )


def _wrappers_by_host(samples: Iterator[tuple[str, Term]]) -> Iterator[pa.RecordBatch]:
    """Incrementally merge samples into per-host wrappers. Never flushes between consecutive samples of one host."""
    wrappers: dict[str, Term] = {}

    def flush() -> pa.RecordBatch:
        rows = [
            (host, dumps(wrapper), wrapper.expression())
            for host, wrapper in wrappers.items()
        ]
        wrappers.clear()
        return pa.record_batch(
            list(map(pa.array, zip(*rows))), names=["host", "wrapper", "expression"]
        )

    for host, sample in samples:
        if host not in wrappers:
            if len(wrappers) == HOSTS_IN_MEMORY:
                yield flush()
            wrappers[host] = empty_wrapper()
        generalise(wrappers[host], sample)
    if wrappers:
        yield flush()


def _find_article_blocks(root: Match) -> list[int]:
    """Return the indices of the text blocks that make up the page's article."""
    page_chars = _count_non_link_chars(root[0])
    alignment_cache: dict[int, list[Match]] = {}
    rare_checksums: set[int] = set()

    def get_children(match: Match) -> list[Match]:
        term, wrapper_term = match
        if id(term) not in alignment_cache:
            pairs = (
                zip(term.parts, term.parts)
                if wrapper_term is term
                else align(wrapper_term.parts, term.parts)
            )
            alignment_cache[id(term)] = [
                (child, matched or child)
                for matched, child in pairs
                if child and not _is_boilerplate(child, page_chars)
            ]
        return alignment_cache[id(term)]

    def iter_container_paths(path: list[Match]) -> Iterator[list[Match]]:
        yield path
        for match in get_children(path[-1]):
            if match[0].tag == GROUP or match[0].tag not in PROSE_TAGS:
                yield from iter_container_paths([*path, match])

    def score_path(path: list[Match]) -> float:
        wrapper_term = path[-1][1]
        return (
            _count_prose_chars(wrapper_term)
            / wrapper_term.count
            * (ARTICLE_BONUS if any(term.role == ARTICLE for term, _ in path) else 1)
        )

    def iter_blocks(
        match: Match, in_heading: bool = False, in_label: bool = False
    ) -> Iterator[int]:
        term, wrapper_term = match
        if term.tag != TEXT:
            next_blocks = []
            for child in reversed(get_children(match)):
                is_label = child[0].tag in LABEL_TAGS and bool(next_blocks)
                next_blocks = list(
                    iter_blocks(
                        child,
                        in_heading or term.tag in HEADING_TAGS,
                        in_label or is_label,
                    )
                )
                yield from next_blocks
        elif in_heading or not _is_link_list(wrapper_term):
            if (
                in_label
                or not wrapper_term.is_template_text
                or wrapper_term.checksum in rare_checksums
            ):
                yield from term.blocks

    path = max(iter_container_paths([root]), key=score_path)
    if articles := [match for match in path if match[0].role == ARTICLE]:
        article = next(
            (match for match in reversed(articles) if match[0].tag == "article"),
            articles[-1],
        )
        rare_checksums.update(_rare_text_checksums(article[1]))
        return list(iter_blocks(article))
    # No article markup: expand up through sections and single-child containers, and include a directly preceding h1.
    while len(path) > 1:
        (parent, _), (current, _) = path[-2:]
        if not (
            current.repeated
            or GROUP in (current.tag, parent.tag)
            or len(get_children(path[-2])) == 1
        ):
            break
        path.pop()
    sibling_pairs = pairwise(get_children(path[-2]) if len(path) > 1 else [])
    titles = [
        previous
        for previous, match in sibling_pairs
        if match is path[-1] and previous[0].tag == "h1"
    ]
    return [index for match in (*titles, path[-1]) for index in iter_blocks(match)]


def _rare_text_checksums(article: Term) -> set[int]:
    """Return checksums of constant texts on too few of this element's pages, across all slots, to be template text."""
    page_counts: Counter[int] = Counter()
    for slot in article.walk():
        if slot.checksum != VARIED:
            page_counts[slot.checksum] += slot.pages
    return {
        checksum
        for checksum, n_pages in page_counts.items()
        if n_pages <= TEMPLATE_PAGE_SHARE * article.pages
    }


def _count_non_link_chars(term: Term) -> int:
    return sum(node.chars - node.link_chars for node in term.walk())


def _is_link_list(slot: Term) -> bool:
    return slot.link_chars > MAX_LINK_DENSITY * slot.chars


def _is_boilerplate(term: Term, page_chars: int) -> bool:
    """Check for boilerplate. An element with a suspect name like ``has-sidebar`` is kept if it wraps the main content."""
    if term.role != SUSPECT:
        return term.role == FURNITURE
    tags = {node.tag for node in term.walk()}
    return not (
        "main" in tags
        or (
            "h1" in tags
            and ("article" in tags or 2 * _count_non_link_chars(term) > page_chars)
        )
    )


def _count_prose_chars(term: Term) -> int:
    """Count non-template, non-link characters in the paragraphs, lists and repeated blocks directly under a term."""
    if term.tag == TEXT:
        return 0 if term.is_template_text else term.chars - term.link_chars
    return sum(
        _count_prose_chars(child)
        for child in term.parts
        if child.role == PLAIN and _is_prose(child)
    )


def _is_prose(term: Term) -> bool:
    return term.tag in PROSE_TAGS or (
        term.repeated and [child.tag for child in term.parts] == [TEXT]
    )
