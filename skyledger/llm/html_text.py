"""Main text of web pages by markup and by what a host's pages repeat.

Markup rules out menus, footers, forms and the like, and tells what lies inside
an article or main element.  The host decides on the rest.  The words of the
host's pages are put in one sequence and its suffixes are sorted, which brings
equal runs of words side by side; runs that recur on distinct pages are
boilerplate, and blocks that are mostly covered by them are dropped.

Outside articles a few pages are enough for that.  Inside them, only what most of
the host's articles repeat is boilerplate, such as a line that asks readers to
subscribe: passages and whole articles may be copied, and copies stay.  An
article that consists mostly of such runs is itself a copy.

A large host's suffixes are dealt over tasks, so that its runs are counted over all its pages, too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.hashing import mix, space_words, text_blocks
from skyledger.llm.storage import saved
from skyledger.operators.ranking import BROADCAST_ROW_LIMIT, broadcast_if_small
from skyledger.session import share_package

RUN_WORDS = 8
LEAST_PAGES = 3
TASK_PAGES = 1_000
# Fewer articles can't show what their host puts into all of them.
LEAST_ARTICLES = 10

_opening = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][a-zA-Z0-9:-]*))")
# Quotes count only after an equals sign.  Nothing is tried twice, so the time grows with the length alone.
_to_end = re.compile(r"""(?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+>""")
_attribute = re.compile(r"""([^\s=/"'>][^\s=/>]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_words = re.compile(r"[a-z]+|[A-Z][a-z]*").findall

# Elements whose content is no text of the page.
RAW = frozenset("script style noscript template textarea title svg iframe object select option button canvas".split())
# Those of them that hold the rest of the page when they aren't closed.
UNTIL_END = frozenset("script style textarea title".split())
# Elements that hold no main text.
OUTER = frozenset("head nav footer aside form dialog menu".split())
CONTENT = frozenset(["article", "main"])
# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr
    ul""".split())
CONTAINERS = OUTER | CONTENT | frozenset("div section header ul ol dl table blockquote figure details body span p li".split())
# Words in class names, ids and roles that tell what an element is for.
HINTS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies
    consent gdpr notice popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments disqus
    replies footer masthead share sharing social related recommended newsletter subscribe subscription signup login search
    widget pagination pager toolbar complementary contentinfo dialog alert""".split())

# Words that only say what form such an element has, as in "related-posts" or "share-buttons".
FORMS = frozenset("""area article articles bar block box button buttons container content form group icons inner item items
    link links list post posts section stories thread title wrap wrapper""".split())


def _is_outer(name: str, attributes: str, inside_content: bool) -> bool:
    if name in OUTER or name == "header" and not inside_content:
        return True
    if not attributes or name in CONTENT or name == "body":
        return False
    values = {found[0].lower(): "".join(found[1:]) for found in _attribute.findall(attributes)}
    if "hidden" in values or values.get("aria-hidden", "").lower() == "true" \
            or "display:none" in "".join(values.get("style", "").lower().split()):
        return True
    if inside_content:
        # An article's sections are often named after their titles, so only whole names count, and no ids.
        names = [{word.lower() for word in _words(name)} for key in ("class", "role") for name in values.get(key, "").split()]
        return any(not HINTS.isdisjoint(name) and name <= HINTS | FORMS for name in names)
    return any(word.lower() in HINTS for key in ("class", "id", "role") for word in _words(values.get(key, "")))


class Tags:
    """The tags of a page, found in one pass."""

    def __init__(self, source: str):
        self.source, self.quotes, self.unclosed = source, True, set()

    def after(self, at: int) -> tuple[int, int, bool, str, str] | None:
        """(start, end, is closing, name, attributes) of the next tag; comments and the like have no name.

        A tag without an end is text.
        """
        match = _opening.search(self.source, at)
        if not match:
            return None
        start, at = match.span()
        if match[1]:
            end = self.source.find("-->", at)
            return start, end + 3 if end >= 0 else len(self.source), False, "", ""
        found = _to_end.match(self.source, at) if self.quotes else None
        # Where every later tag ends inside quotes, a quote was left open, and quotes no longer count.
        self.quotes = found is not None
        end = found.end() if found else self.source.find(">", at) + 1
        return (start, end, bool(match[2]), (match[3] or "").lower(), self.source[at:end - 1]) if end else None

    def skip(self, name: str, at: int) -> int:
        """Where the content of an element that holds no text of the page ends."""
        if name == "option":
            return max(at, self.source.find("<", at))
        end = None if name in self.unclosed else re.compile(rf"</{name}\s*>", re.I).search(self.source, at)
        if end:
            return end.end()
        self.unclosed.add(name)
        return len(self.source) if name in UNTIL_END else at


def page_blocks(source: str) -> Iterator[tuple[str, bool, bool]]:
    """(text, is in an article or main element, is ruled out by markup) of a page's blocks in order."""
    stack: list[tuple[str, bool, bool]] = []
    parts: list[str] = []
    at, content, outer = 0, False, False
    tags = Tags(source)

    def block():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        return text

    while True:
        tag = tags.after(at)
        parts.append(source[at:tag[0] if tag else len(source)])
        if not tag:
            break
        _, at, closing, name, attributes = tag
        if not name:
            continue
        if name in BLOCKS or name in ("br", "td", "th"):
            if name in BLOCKS and (text := block()):
                yield text, content, outer
            elif parts:
                parts.append(" ")
        if closing:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    _, content, outer = stack[depth]
                    del stack[depth:]
                    break
        elif name in RAW:
            if not attributes.endswith("/"):
                at = tags.skip(name, at)
        elif name in CONTAINERS and not attributes.endswith("/"):
            if name in ("p", "li"):
                while stack and stack[-1][0] == name:
                    _, content, outer = stack.pop()
            stack.append((name, content, outer))
            outer = outer or _is_outer(name, attributes, content)
            content = content or name in CONTENT
    if text := block():
        yield text, content, outer


def _articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Main text of the pages that have an article or main element, without the host's ``runs`` where they are given."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            host_runs = part.column(2) if part.num_columns > 2 else [None] * part.num_rows
            found, texts = [], []
            for row, (source, runs) in enumerate(zip(part.column(1), host_runs)):
                blocks = list(page_blocks(source.as_py() or ""))
                if any(content for _, content, _ in blocks):
                    found.append(row)
                    kept = [text for text, content, outer in blocks if content and not outer]
                    if runs is not None and runs.is_valid:
                        kept = _without_runs(kept, runs.values.to_numpy())
                    texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(found, pa.int64())), pa.array(texts, pa.string())],
                                             ["page", "main"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's blocks outside article and main elements, and whether it has such an element."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            settled, others = [], []
            for source in part.column(1):
                blocks = list(page_blocks(source.as_py() or ""))
                settled.append(any(content for _, content, _ in blocks))
                others.append([{"text": text, "outer": outer} for text, content, outer in blocks if not content])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(settled, pa.bool_()),
                 pa.array(others, pa.list_(pa.struct([("text", pa.string()), ("outer", pa.bool_())])))],
                ["page", "settled", "blocks"])


def sorted_suffixes(words: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes start, in order, and on how many pages the first ``RUN_WORDS`` words of each occur.

    The suffixes are sorted by doubling the compared length; ``RUN_WORDS``
    words are as far as the comparison has to go, since longer runs are chains
    of such ones.
    """
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    length = 1
    while length < RUN_WORDS:
        step = min(length, RUN_WORDS - length)
        later = np.zeros(n, np.int64)
        later[:n - step] = np.where(pages[step:] == pages[:n - step], rank[step:], 0)
        pairs = rank * (n + 2) + later
        # A run that would leave its page equals no other.
        pairs[later == 0] = -1 - np.flatnonzero(later == 0)
        rank = np.unique(pairs, return_inverse=True)[1].astype(np.int64) + 1
        length += step
    suffixes = np.lexsort((pages, rank))
    ordered, owner = rank[suffixes], pages[suffixes]
    new_run = np.r_[True, ordered[1:] != ordered[:-1]]
    new_page = new_run | np.r_[True, owner[1:] != owner[:-1]]
    run = np.cumsum(new_run) - 1
    return suffixes, np.bincount(run, new_page)[run]


def _covered(starts: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in the runs that begin at ``starts``."""
    change = np.zeros(n + RUN_WORDS + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + RUN_WORDS, -1)
    return np.cumsum(change)[:n] > 0


def repeated_runs(words: np.ndarray, pages: np.ndarray, least_pages: int) -> np.ndarray:
    """Which words lie in a run of ``RUN_WORDS`` words that recurs on at least ``least_pages`` pages."""
    suffixes, counts = sorted_suffixes(words, pages)
    return _covered(suffixes[counts >= least_pages], len(words))


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of some texts, and the number of words of each text."""
    parts = [space_words(data, offsets, lower=False) for _, _, data, offsets in text_blocks(pa.array(texts, pa.large_string()))]
    return (np.concatenate([words for words, _ in parts] or [np.empty(0, np.uint64)]),
            np.concatenate([np.diff(firsts) for _, firsts in parts] or [np.empty(0, np.int64)]))


def _run_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of every run of ``RUN_WORDS`` words, the same in every task."""
    n = max(0, len(words) - RUN_WORDS + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(RUN_WORDS):
        runs = mix(runs + words[i:i + n])
    return runs.view(np.int64)


def _article_runs(articles: pd.DataFrame) -> pd.DataFrame:
    """Runs on at least a quarter of some articles of a host, and the number of articles; equal articles count once."""
    texts = articles.main.drop_duplicates().tolist()
    words, sizes = _word_hashes(texts)
    runs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    if len(texts) >= LEAST_ARTICLES and len(words) >= RUN_WORDS:
        suffixes, pages = sorted_suffixes(words, np.repeat(np.arange(len(texts)), sizes))
        common = pages >= max(LEAST_ARTICLES, len(texts) / 4)
        runs, first = np.unique(_run_hashes(words)[suffixes[common]], return_index=True)
        counts = pages[common][first].astype(np.int64)
    return pd.DataFrame({"host": articles.host.iloc[0], "run": pd.array([None, *runs.tolist()], "Int64"),
                         "articles": [len(texts), *counts.tolist()]})


def _without_runs(blocks: list[str], runs: np.ndarray) -> list[str]:
    """An article's blocks that its host's runs don't mostly cover; all of them if the article is mostly such runs."""
    words, sizes = _word_hashes(blocks)
    covered = _covered(np.flatnonzero(np.isin(_run_hashes(words), runs)), len(words))
    if 2 * covered.sum() > len(words):
        return blocks
    before = np.r_[0, np.cumsum(covered)][np.r_[0, np.cumsum(sizes)]]
    return [block for block, inside, size in zip(blocks, np.diff(before), sizes) if 2 * inside <= size]


def _main_text(blocks: list[dict], covered: np.ndarray) -> str:
    """A page's blocks that markup doesn't rule out and repeated runs don't mostly cover."""
    kept, start = [], 0
    for block in blocks:
        end = start + len(block["text"].split())
        if not block["outer"] and 2 * covered[start:end].sum() <= end - start:
            kept.append(block["text"])
        start = end
    return "\n".join(kept)


def _judge(pages: pd.DataFrame) -> pd.DataFrame:
    """Main text of a host's pages without an article element."""
    numbers: dict[str, int] = {}
    words, owners, ends = [], [], [0]
    for row, blocks in enumerate(pages.blocks):
        for block in blocks:
            words += [numbers.setdefault(word, len(numbers)) for word in block["text"].split()]
        owners += [row] * (len(words) - ends[-1])
        ends.append(len(words))
    covered = repeated_runs(np.array(words), np.array(owners), LEAST_PAGES) if words else np.zeros(0, bool)
    texts = [_main_text(blocks, covered[start:end]) for blocks, start, end in zip(pages.blocks, ends, ends[1:])]
    return pd.DataFrame({"page": pages.page, "main": texts})[~pages.settled]


def _judge_by_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Main text of pages whose repeated runs are known by their first words' positions."""
    for batch in batches:
        texts = []
        for blocks, starts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            covered = np.zeros(sum(len(block["text"].split()) for block in blocks), bool)
            for start in starts or []:
                covered[start:start + RUN_WORDS] = True
            texts.append(_main_text(blocks, covered))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page", "main"])


def _judge_large_hosts(pages: DataFrame, kind: str) -> DataFrame:
    """Like ``_judge`` for hosts of any size: equal suffixes meet by the hash of their first ``RUN_WORDS`` words."""
    unsettled = pages.where("not settled")
    words = (pages.join(unsettled.select("host").distinct(), "host", "left_semi")
             .select("host", "row", "settled", F.flatten(F.transform("blocks", lambda block: F.split(block["text"], " "))).alias("words")))
    runs = (words.where(F.size("words") >= RUN_WORDS)
            .select("host", "row", "settled", F.posexplode(F.transform(
                F.sequence(F.lit(1), F.size("words") - (RUN_WORDS - 1)),
                lambda i: F.xxhash64(F.slice("words", i, RUN_WORDS)))).alias("start", "run")))
    common = (runs.select("host", "run", "row").distinct().groupBy("host", "run").agg(F.count(F.lit(1)).alias("pages"))
              .where(F.col("pages") >= LEAST_PAGES).select("host", "run"))
    starts = (runs.where("not settled").join(common, ["host", "run"], "left_semi")
              .groupBy("row").agg(F.collect_list("start").alias("starts")))
    return (unsettled.join(starts, "row", "left").select("page", "blocks", "starts")
            .mapInArrow(_judge_by_runs, f"page {kind}, main string"))


def _runs_of_hosts(articles: DataFrame, hosts: DataFrame) -> DataFrame:
    """(host, runs) of the hosts that repeat runs of words in most of their articles.

    A host's articles are sorted in groups of about ``TASK_PAGES``.  A run that
    most articles hold is frequent in the groups, too, so that only such runs are
    added up.
    """
    groups = F.pmod(F.xxhash64("page"), F.ceil(F.col("pages") / TASK_PAGES))
    counted = (articles.join(F.broadcast(hosts) if hosts.count() <= BROADCAST_ROW_LIMIT else hosts, "host")
               .select("host", groups.alias("group"), "main").groupBy("host", "group")
               .applyInPandas(_article_runs, "host string, run long, articles long")
               .groupBy("host", "run").agg(F.sum("articles").alias("articles")))
    counted = saved(counted, "article_runs")
    totals = counted.where("run is null").select("host", F.col("articles").alias("of"))
    return (counted.where("run is not null").join(totals, "host").where("2 * articles > of")
            .groupBy("host").agg(F.collect_list("run").alias("runs")))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars for every row of ``pages`` (page_id, url, html).

    White space inside a block becomes one space, blocks are joined by a line
    feed.  Null and empty html, and pages without main text, give an empty
    text.  Pages with a null url count as one host.  Repeated rows stay
    repeated, other columns are ignored, an empty table gives an empty result.
    Text is boilerplate if it recurs on ``LEAST_PAGES`` pages of a host, whatever
    the host's size.  Hosts of more than ``TASK_PAGES`` pages aren't gathered in
    one place.  Blocks of an article are boilerplate if most of the host's
    articles, ``LEAST_ARTICLES`` or more, repeat them.
    """
    share_package(pages.sparkSession)
    key = F.struct("page_id", "url").alias("page")
    kind = pages.select(key).schema["page"].dataType.simpleString()
    host = F.coalesce(F.lower(F.regexp_extract("page.url", r"^[^/]*//(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit("")).alias("host")
    hosts = saved(pages.select(key).select(host).groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
                  .where(F.col("pages") >= LEAST_ARTICLES), "hosts")
    main = f"page {kind}, main string"
    runs = _runs_of_hosts(pages.select(key, "html").mapInArrow(_articles, main).select(host, "page", "main"), hosts)
    # So small a table is sent to all tasks, and no page moves for the join.
    articles = (pages.select(key, "html").select(host, "page", "html")
                .join(broadcast_if_small(saved(runs, "host_runs"), reuse=False), "host", "left")
                .select("page", "html", "runs").mapInArrow(_articles, main))

    large = hosts.where(F.col("pages") > TASK_PAGES).select("host", F.lit(True).alias("large"))
    around = pages.select(key, "html").mapInArrow(
        _surroundings, f"page {kind}, settled boolean, blocks array<struct<text:string,outer:boolean>>")
    around = saved(around.select(host, "*").join(large, "host", "left").withColumn("row", F.monotonically_increasing_id()),
                   "surroundings")
    judged = (around.where("large is null").select("host", "page", "settled", "blocks").groupBy("host")
              .applyInPandas(_judge, f"page {kind}, main string")
              .unionByName(_judge_large_hosts(around.where("large"), kind)))
    return articles.unionByName(judged).select("page.page_id", "page.url", F.col("main").alias("text"),
                                               F.char_length("main").cast("long").alias("n_chars"))
