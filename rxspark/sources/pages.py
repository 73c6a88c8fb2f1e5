"""Extraction of fields from stored HTML pages.

Spark's XPath functions accept only well-formed XML, which web pages are not. Pages are therefore
parsed with Python's HTML tokeniser, in Arrow batches, into trees that `ElementTree` can search.
"""

import re
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from rxspark.functions import ColumnOrName

# Void elements have no content; block elements implicitly close an open paragraph.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre "
    "section table ul".split()
)


class _HtmlTreeParser(HTMLParser):
    """HTML parser that builds an element tree, inserting omitted end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.tree = TreeBuilder()
        self.root = self.tree.start("page", {})
        self.open_tags: list[str] = []
        self.times_open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p", within=_BLOCK_TAGS)
        if tag in ("li", "a"):
            self._close(tag, within={"ul", "ol"})
        self.tree.start(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open_tags.append(tag)
        self.times_open[tag] += 1
        if tag in _VOID_TAGS:
            self._close(tag)

    def handle_endtag(self, tag: str) -> None:
        if not self._close(tag):
            # An unmatched end tag still separates the text nodes before and after it.
            self.tree.start("stray-end-tag", {})
            self.tree.end("stray-end-tag")

    def handle_data(self, data: str) -> None:
        self.tree.data(data)

    def _close(self, tag: str, within: Collection[str] = ()) -> bool:
        """Close the innermost open `tag`, stopping the search at the nearest ancestor listed in `within`."""
        if not self.times_open[tag]:
            return False
        if (
            next(
                name
                for name in reversed(self.open_tags)
                if name == tag or name in within
            )
            != tag
        ):
            return False
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self.open_tags.pop()
            self.times_open[closed_tag] -= 1
            self.tree.end(closed_tag)
        return True


def parse_html(html: str) -> Element:
    """Parse HTML into a tree, decoding entities, dropping comments and lowercasing tag and attribute names."""
    parser = _HtmlTreeParser()
    # The tokeniser raises on two inputs that browsers tolerate: unknown marked sections,
    # which browsers treat as comments, and extremely long numeric character references.
    parser.feed(
        re.sub(
            r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<! [")
        )
    )
    parser.close()
    # Flush trailing text, which is only attached to the tree when a tag follows it.
    parser.handle_endtag("page")
    return parser.root


def get_text(element: Element) -> str:
    """Return all the text inside an element."""
    return "".join(element.itertext())


def scrape_fields(
    html: ColumnOrName,
    fields: Sequence[str],
    extractor: Callable[[Element], Mapping[str, str | None]],
) -> Column:
    """Apply `extractor` to each page and return a struct of string `fields`. Null pages are treated as empty."""

    @pandas_udf(", ".join(f"{name} string" for name in fields))
    def scrape_pages(pages: pd.Series) -> pd.DataFrame:
        records = (extractor(parse_html(page or "")) for page in pages)
        return pd.DataFrame(
            [[record.get(name) for name in fields] for record in records],
            columns=fields,
            dtype=object,
        )

    # Mark the UDF nondeterministic so that the optimiser does not evaluate it again for a filter on the result.
    return scrape_pages.asNondeterministic()(html)
