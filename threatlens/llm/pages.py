"""Main text of web pages, from the container that a host's pages agree on.

Pages of one host share a layout. Each page proposes containers by how much plain text
they hold directly; Spark adds up the proposals per host and generalised tag-class path;
then each page's text is taken from its host's winning container. A page that lacks
that container is read from the best one of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.texts import open_session
from threatlens.sources.tables import read

# Elements that hold other blocks and so make up paths.
CONTAINERS = frozenset("html body main article section div header footer nav aside form table ul ol dl blockquote figure details".split())
# Elements that begin and end a block of text.
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre address hr summary title head".split())
# Elements whose text is never part of an article.
SKIPPED = frozenset("head script style noscript template iframe object svg canvas nav footer aside form button select textarea menu dialog".split())
# Words in class, id or role that mark furniture: menus, adverts, notices, reader comments.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|overlay|nav\w*|menu|"
    r"breadcrumbs?|sidebar|footer|masthead|site-?header|comments?|replies|disqus|share|sharing|social|related|recommend\w*|"
    r"newsletter|subscribe|signup|login|search|pagination|pager|widget|toolbar|complementary|contentinfo)(?:$|[\s_-])", re.I)
# Elements that end an open paragraph, item or cell of theirs, which HTML lets pages leave unclosed.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th")}
SKIP, KEEP = -1, -2
SPREAD = 32  # parts of a host's pages
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class PageBlocks(HTMLParser):
    """Splits a page into (container path, text, characters inside links) in page order, without furniture.

    A name may only say that the page has a sidebar or a menu. So an element with a name of furniture is kept if it
    holds the main element, or the page's title together with most of its text.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        found: list[tuple[tuple[str, ...], str, int, list[int]]] = []
        self.found = found
        self.open: list[tuple[str, str, int]] = []  # element, its part of the path, and SKIP, KEEP or the number of a doubtful name
        self.doubts: list[str] = []  # the telling element found inside each
        self.text: list[str] = []
        self.links, self.linked = 0, 0
        self.feed(html)
        self.close()
        self.end_block()
        held = [0] * len(self.doubts)
        for _, text, _, doubts in found:
            for i in doubts:
                held[i] += len(text)
        total = sum(len(text) for _, text, _, _ in found)
        page = [tag == "main" or tag == "h1" and 2 * n > total for tag, n in zip(self.doubts, held)]
        self.blocks = [(path, text, linked) for path, text, linked, doubts in found if all(page[i] for i in doubts)]

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            doubts = [state for _, _, state in self.open if state >= 0]
            self.found.append((tuple(part for _, part, _ in self.open if part), text, min(self.linked, len(text)), doubts))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.end_unclosed(("p", *ENDED_BY.get(tag, ())))
        elif tag == "br":
            self.text.append(" ")
        if tag == "a":
            self.links += 1
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        inside_article = any(name in ("article", "main") for name, _, _ in self.open)
        state = KEEP
        if tag in SKIPPED or tag == "header" and not inside_article or "hidden" in named:
            state = SKIP
        elif tag in ("main", "h1"):
            for _, _, i in self.open:
                if i >= 0 and self.doubts[i] != "main":
                    self.doubts[i] = tag
        if state == KEEP and tag not in ("html", "body", "article", "main") and any(FURNITURE.search(v) for v in named.values()):
            state = len(self.doubts)
            self.doubts.append("")
        if tag not in VOID and (state != KEEP or tag in CONTAINERS):
            kinds = ".".join(sorted(re.sub(r"\d+", "0", named.get("class", "")).split()))
            self.open.append((tag, f"{tag}.{kinds}" if tag in CONTAINERS else "", state))

    def end_unclosed(self, tags: tuple[str, ...]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in CONTAINERS:
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if tag == "a":
            self.links = max(0, self.links - 1)
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not any(state == SKIP for _, _, state in self.open):
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def container(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path down to its article or main element, where it has one, else all of it."""
    for i, part in enumerate(path):
        if part.split(".")[0] in ("article", "main"):
            inner = [k for k, p in enumerate(path) if p.split(".")[0] == "article"]
            return path[:(inner[0] if inner else i) + 1]
    return path


def proposals(blocks: list[tuple[tuple[str, ...], str, int]]) -> dict[str, int]:
    """Plain text less linked text per container.

    Text counts in full for the container around it too if that one holds plain text of its own, such as a title or
    a lead, and half otherwise.
    """
    direct: dict[tuple[str, ...], int] = {}
    for path, text, linked in blocks:
        direct[container(path)] = direct.get(container(path), 0) + len(text) - 3 * linked
    scores: dict[str, int] = {}
    for path, worth in direct.items():
        share = 2
        while True:
            scores[">".join(path)] = scores.get(">".join(path), 0) + share * worth
            if share == 1 or not path or path[-1].split(".")[0] in ("article", "main"):
                break
            path = path[:-1]
            whole = not path or path[-1].split(".")[0] in ("html", "body")
            share = 2 if direct.get(path, 0) > 0 and not whole else 1
    return scores


def article_text(html: str, agreed: str | None) -> str:
    """The blocks inside the agreed container, or else inside the page's own best one, joined by blank lines."""
    blocks = PageBlocks(html).blocks
    for chosen in (agreed, max(scores, key=scores.get) if (scores := proposals(blocks)) else None):
        if chosen is not None:
            inside = [text for path, text, _ in blocks if (">".join(path) + ">").startswith(chosen + ">" if chosen else "")]
            if inside:
                return "\n\n".join(inside)
    return ""


def host_containers(pages: DataFrame) -> DataFrame:
    """The winning container path of each host: host, agreed."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str | None, str], int] = {}
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                for path, score in proposals(PageBlocks(html or "").blocks).items():
                    votes[host, path] = votes.get((host, path), 0) + score
            hosts, paths = zip(*votes) if votes else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()),
                                              pa.array(votes.values(), pa.int64())], ["host", "path", "score"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, score long")
    totals = votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
    return totals.groupBy("host").agg(F.max(F.struct("score", "path"))["path"].alias("agreed"))


def extract(pages: DataFrame) -> DataFrame:
    """Page_id, url, text and n_chars of every page.

    Blocks keep their order and are joined by blank lines; white space inside a block becomes one
    space. A null page is an empty one; pages without a url are a host of their own.
    """
    hosted = pages.select("page_id", "url", "html", F.coalesce(
        F.lower(F.regexp_extract("url", r"^\w*:?//([^/?#]*)", 1)), F.lit("")).alias("host"))

    def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(html or "", agreed) for html, agreed in
                     zip(batch.column("html").to_pylist(), batch.column("agreed").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    # A host may own a large part of the pages: they are spread, and its one row is copied.
    spread = F.pmod(F.xxhash64("url", "page_id"), F.lit(SPREAD)).cast("int")
    paths = host_containers(hosted).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    agreed = hosted.withColumn("part", spread).join(paths, ["host", "part"], "left").select("page_id", "url", "html", "agreed")
    kind = pages.schema["page_id"].dataType.simpleString()
    return agreed.mapInArrow(read_pages, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(read(open_session(spark), sf_dir, "pages"))
