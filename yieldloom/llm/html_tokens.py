"""Tokenize possibly malformed HTML into block tags and text, and parse the stream into a tree of wrapper terms."""

import html
import re
import zlib

from yieldloom.llm.wrappers import (
    ARTICLE,
    FURNITURE,
    PLAIN,
    ROOT,
    SUSPECT,
    TEXT,
    Term,
    collapse_repeats,
)

# Elements nested beyond this depth act only as text block separators.
MAX_DEPTH = 80

# HTML tags grouped by their role in text extraction.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q s samp small source "
    "span strike strong sub sup time tt u var wbr".split()
)
EMPTY_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header menu nav object select video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", "td", "th"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "option": ("option",),
}

# Words in a class, id or role attribute that suggest boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)

# Matches a comment, a non-rendered element, a tag (capturing slash, name and attributes) or a declaration.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SEMANTIC_ATTRIBUTE = re.compile("class|id|role|style|itemprop", re.IGNORECASE)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def parse_page(page: str) -> tuple[Term, list[str]]:
    """Return the page's wrapper and its text blocks in document order, unescaped and with whitespace collapsed."""
    parser = _PageParser()
    tokens = _MARKUP.split(page)
    parser.add_text(tokens[0])
    for slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish(), parser.blocks


class _PageParser:
    """Tracks the stack of open elements and buffers the text seen since the last block tag."""

    def __init__(self) -> None:
        self.open = [Term(ROOT, ROOT)]
        self.blocks: list[str] = []
        self.pending: list[str] = []
        self.in_link, self.link_chars = False, 0

    def add_text(self, text: str) -> None:
        self.pending.append(html.unescape(text))
        if self.in_link:
            self.link_chars += len(self.pending[-1].strip())

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        if tag in EMPTY_TAGS:
            self.pending.append("" if tag in INLINE_TAGS else " ")
            return
        class_prefix, role = self._describe(tag, attributes)
        if tag in INLINE_TAGS and role == PLAIN:
            return
        self._end_block()
        if tag not in INLINE_TAGS and tag not in ("button", "select"):
            while self.open[-1].tag == "p" or self.open[-1].tag in CLOSED_BY.get(
                tag, ()
            ):
                self._close()
        if len(self.open) < MAX_DEPTH and not attributes.endswith("/"):
            self.open.append(Term(f"{tag}.{class_prefix}:{role}", tag, role))

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in INLINE_TAGS and self.open[-1].tag != tag:
            return
        self._end_block()
        if self.open[-1].tag == tag or any(term.tag == tag for term in self.open):
            while self._close().tag != tag:
                pass

    def finish(self) -> Term:
        self._end_block()
        while len(self.open) > 1:
            self._close()
        root = self.open[0]
        root.parts = collapse_repeats(root.parts)
        return root

    def _describe(self, tag: str, attributes: str) -> tuple[str, str]:
        """Return the first word of the element's class attribute and the element's inferred role."""
        attr_values = {}
        if attributes and _SEMANTIC_ATTRIBUTE.search(attributes):
            attr_values = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(attributes)
            }
        elif tag not in BOILERPLATE_TAGS and tag not in ("article", "main", "form"):
            return "", PLAIN
        class_words = _WORD.findall(attr_values.get("class", ""))
        words = {
            word.lower()
            for word in class_words
            + _WORD.findall(
                f"{attr_values.get('id', '')} {attr_values.get('role', '')}"
            )
        }
        is_article_header = (tag == "header" or "header" in words) and any(
            term.role == ARTICLE for term in self.open
        )
        if "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", ""):
            role = FURNITURE
        elif (
            tag == "main"
            or attr_values.get("role") == "main"
            or attr_values.get("itemprop") == "articleBody"
        ):
            role = ARTICLE
        elif is_article_header or tag in HEADING_TAGS or self.open[-1].tag == "pre":
            role = PLAIN
        elif tag in BOILERPLATE_TAGS:
            role = FURNITURE
        elif tag == "form" or words & BOILERPLATE_WORDS:
            role = SUSPECT
        else:
            role = ARTICLE if tag == "article" else PLAIN
        return "".join(class_words[:1]), role

    def _end_block(self) -> None:
        if self.pending:
            text = " ".join("".join(self.pending).split())
            if text:
                text_term = Term(
                    TEXT,
                    TEXT,
                    chars=len(text),
                    link_chars=min(self.link_chars, len(text)),
                )
                text_term.checksum, text_term.blocks = zlib.crc32(text.encode()), [
                    len(self.blocks)
                ]
                self.open[-1].parts.append(text_term)
                self.blocks.append(text)
                self.in_link = False
            self.pending, self.link_chars = [], 0

    def _close(self) -> Term:
        """Close and return the innermost element. Elements with no text are pruned unless their role is ``ARTICLE``."""
        term = self.open.pop()
        if len(term.parts) > 1:
            term.parts = collapse_repeats(term.parts)
        if term.parts or term.role == ARTICLE:
            self.open[-1].parts.append(term)
        return term
