"""Main text of web pages, with what the pages of a host share taken out by a suffix array.

Elements that name their part, such as ``nav``, ``footer`` or a class ``sidebar``, settle most blocks of a page, and so does
an ``article``: a passage in it stays, however many pages repeat it. The rest is undecided: pages built of plain ``div``
elements, text around the article in ``main``, and pages with several articles, some of them teasers. There the
word streams of a host's pages are put end to end, a suffix array finds the long runs that recur on different pages, and
blocks mostly covered by them go, while those with words of their own stay.

A host with more text than one task should hold is dealt over several arrays. Where such a host has undecided pages, the pages
that a run is on are counted over the whole host, so the texts do not depend on how its pages are dealt.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from campuslake.llm.storage import add_columns, stored

RUN = 8  # words that make a run long
ARTICLE, OPEN, ASIDE = "a", "o", "x"
BREAKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
             "h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
HOLDERS = BREAKS - set("hr html body".split()) | {"a", "button", "select", "label", "noscript", "template", "iframe", "object", "svg", "video", "audio", "canvas"}
NEVER = set("nav footer aside form menu dialog button select label noscript template iframe object svg video audio canvas".split())
UNREAD = ("script", "style", "title", "textarea")
PARTS = set("ad ads adslot advert adverts advertisement sponsored promo banner sidebar menu navbar navigation nav breadcrumb breadcrumbs cookie cookies consent "
            "notice newsletter subscribe popup modal comment comments respond replies share sharing social related footer pagination widget login "
            "complementary contentinfo search alert".split())
# a tag ends at the first > outside quoted values, or with the page
_TAG = re.compile(r"<!--|<(/?)([A-Za-z][A-Za-z0-9:-]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>?|<[!?/][^>]*+>?")
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|display\s*:\s*none""", re.I)


def _set_aside(tag: str, attributes: str) -> bool:
    """Whether an element's attributes name it as something beside the article."""
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower().split()
    if tag in ("article", "main"):  # their classes also tell of what is around: comments-open, has-sidebar
        return not PARTS.isdisjoint(names)
    parts = (re.split("[-_]+", n) for n in names)
    return any(p[0] not in ("no", "has", "with", "without") and not PARTS.isdisjoint(p) for p in parts) or bool(_HIDDEN.search(attributes))


def blocks_of(page: str | None) -> list[tuple[str, int, str]]:
    """Part, number of the article and text of each block, in page order.

    The part is ``ARTICLE``, ``ASIDE`` for what stands beside the article, or ``OPEN``. Character references are decoded and
    white space is one blank. Elements left open end with the one around them.
    """
    page = page or ""
    out: list[tuple[str, int, str]] = []
    stack: list[tuple[str, str, int]] = []  # tag, part and article in force before it
    open_tags: Counter = Counter()
    part, article, articles = OPEN, 0, 0
    pieces: list[str] = []
    linked = True  # whether all words of the block are links

    def flush() -> None:
        nonlocal linked
        text = " ".join(references.unescape("".join(pieces)).split())
        if text:
            out.append((ASIDE if linked and part == OPEN else part, article, text))
        pieces.clear()
        linked = True

    def close(tag: str) -> None:
        nonlocal part, article
        while True:
            last, part, article = stack.pop()
            open_tags[last] -= 1
            if last == tag:
                return

    at = 0
    while at < len(page):
        found = _TAG.search(page, at)
        piece = page[at:found.start() if found else len(page)]
        if piece:
            pieces.append(piece)
            linked = linked and (open_tags["a"] > 0 or piece.isspace())
        if not found:
            break
        at = found.end()
        if found.group() == "<!--":
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
            continue
        if not found.group(2):
            continue
        tag = found.group(2).lower()
        if tag in UNREAD and not found.group(1):
            end = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in BREAKS:
            flush()
        elif tag == "br":
            pieces.append(" ")
        if found.group(1):
            if open_tags[tag]:
                close(tag)
            continue
        if tag in BREAKS and stack and stack[-1][0] == "p" or tag == "li" and stack and stack[-1][0] == "li":
            close(stack[-1][0])
        aside = tag in NEVER or tag == "header" and part != ARTICLE or tag not in ("html", "body") and found.group(3) and _set_aside(tag, found.group(3))
        if (tag in HOLDERS or aside) and not found.group(3).endswith("/"):
            if aside and tag not in BREAKS and part != ASIDE:
                flush()
            stack.append((tag, part, article))
            open_tags[tag] += 1
            if aside:
                part = ASIDE
            elif tag == "article" and part != ASIDE:
                articles += part != ARTICLE
                part, article = ARTICLE, articles if part != ARTICLE else article
            elif tag == "main" and part == OPEN:
                article = -1
    flush()
    if any(p == ARTICLE or a for p, a, _ in out):  # with an article or main part, what is outside is beside it
        out = [(ASIDE if p == OPEN and not a else p, a, text) for p, a, text in out]
    return out


def suffix_ranks(words: np.ndarray, depth: int = RUN) -> np.ndarray:
    """Rank of the suffix at each place among all, by its first ``depth`` words (a power of two); equal ones share a rank."""
    ranks = np.unique(words, return_inverse=True)[1].astype(np.int64)
    step = 1
    while step < depth:
        following = np.zeros_like(ranks)
        following[:-step] = ranks[step:] + 1
        ranks = np.unique(ranks * (len(ranks) + 1) + following, return_inverse=True)[1].astype(np.int64)
        step *= 2
    return ranks


def _number(text: str) -> int:
    """A 64-bit number of a text, the same in every task."""
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _body(blocks: list[tuple[str, int, str]]) -> int:
    """Number of a page's longest block, by which copies of one page are known."""
    return _number(max((text for _, _, text in blocks), key=len, default=""))


def _words(blocks: list[tuple[str, int, str]]) -> list[str]:
    return [w for _, _, text in blocks for w in text.split(" ")]


def _undecided(blocks: list[tuple[str, int, str]]) -> bool:
    """Whether a page's text depends on what other pages share: it has open blocks, or articles that may be teasers."""
    return any(part == OPEN for part, _, _ in blocks) or len({article for part, article, _ in blocks if part == ARTICLE}) > 1


def run_keys(words: list[str], numbers: dict[str, int]) -> np.ndarray:
    """A key for the run that starts at each word and has ``RUN`` words; ``numbers`` keeps those of words seen before."""
    for w in set(words) - numbers.keys():
        numbers[w] = _number(w)
    each = np.array([numbers[w] for w in words], np.int64)
    keys = np.zeros(max(0, len(words) - RUN + 1), np.int64)
    for i in range(RUN):
        keys = keys * 6364136223846793003 + each[i:i + len(keys)]  # wraps around
    return keys


def _covered(starts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run that starts at one of ``starts``."""
    steps = np.zeros(size + RUN + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + RUN, -1)
    return np.cumsum(steps)[:size] > 0


def repeated_words(pages: list[list[str]], bodies: list[int], share: float) -> list[np.ndarray]:
    """For each page's words, which lie in a run found on several pages with different ``bodies``.

    Several means two at least, and ``share`` of all pages. Copies of one page have one body, so their text isn't a template.
    """
    ids: dict[str, int] = {}
    sizes = np.array([len(p) for p in pages])
    ends = np.cumsum(sizes + 1)  # each page ends in a word of its own
    stream = np.empty(int(ends[-1]) if len(pages) else 0, np.int64)
    for i, page in enumerate(pages):
        stream[ends[i] - sizes[i] - 1:ends[i] - 1] = [ids.setdefault(w, len(ids)) for w in page]
        stream[ends[i] - 1] = -1 - i
    if len(stream) <= RUN:
        return [np.zeros(n, bool) for n in sizes]
    ranks = suffix_ranks(stream)
    body = np.repeat(np.unique(bodies, return_inverse=True)[1], sizes + 1)
    order = np.lexsort((body, ranks))  # the suffix array: equal runs side by side
    ranked, owner = ranks[order], body[order]
    fresh = np.append(True, (ranked[1:] != ranked[:-1]) | (owner[1:] != owner[:-1]))
    found_on = np.bincount(ranked[fresh], minlength=ranked[-1] + 1)
    recurs = found_on[ranks] >= max(2, share * (body.max() + 1))
    covered = _covered(np.flatnonzero(recurs), len(stream))
    return [covered[end - n - 1:end - 1] for n, end in zip(sizes, ends)]


def _main_text(blocks: list[tuple[str, int, str]], covered: np.ndarray) -> str:
    """Blocks of the article, and undecided ones with words of their own."""
    sizes = np.array([len(text.split(" ")) for _, _, text in blocks])
    shares = np.add.reduceat(covered, np.cumsum(sizes) - sizes) / sizes if blocks else sizes
    own: Counter = Counter()  # words that no other page has, by article
    for (part, article, _), n, s in zip(blocks, sizes, shares):
        own[article] += n * (1 - s) if part == ARTICLE else 0
    teasers = {a for a in own if not own[a]} if any(own.values()) else set()
    return "\n\n".join(text for (part, article, text), s in zip(blocks, shares)
                       if part == ARTICLE and article not in teasers or part == OPEN and s < 0.5)


def _pack(page: str | None) -> str:
    return "\n".join(f"{part}{article} {text}" for part, article, text in blocks_of(page))


def _unpack(packed: str) -> list[tuple[str, int, str]]:
    heads = (line.partition(" ") for line in packed.split("\n") if line)
    return [(head[0], int(head[1:]), text) for head, _, text in heads]


def _shared_runs(pages: DataFrame, large: DataFrame, share: float) -> DataFrame:
    """``__runs``, the keys of the runs that a host's pages share, for each ``__slot`` of the ``large`` hosts with undecided pages.

    A run is shared as in :func:`repeated_words`, counted over all pages of the host.
    """
    def of(hosts: DataFrame, adds: str, work: Callable[[list], dict[str, object]]) -> DataFrame:
        found = pages.select("__html", "__host").join(hosts, F.col("__host") == F.col("__large")).drop("__host")
        return add_columns(found, "__html", f"__html string, {adds}", lambda: lambda texts: {"__html": [None] * len(texts)} | work(texts))

    def runs(texts: list) -> dict[str, object]:
        numbers: dict[str, int] = {}
        blocks = [blocks_of(t) for t in texts]
        return {"__body": [_body(b) for b in blocks], "__run": [[None, *np.unique(run_keys(_words(b), numbers)).tolist()] for b in blocks]}

    undecided = of(large, "__open boolean", lambda texts: {"__open": [_undecided(blocks_of(t)) for t in texts]})
    hosts = stored(undecided.where("__open").select("__large", "__parts").distinct(), "undecided-hosts")
    found = of(hosts, "__body long, __run array<long>", runs).select("__large", "__parts", "__body", F.explode("__run").alias("__run")).distinct()
    counts = stored(found.groupBy("__large", "__parts", "__run").agg(F.count(F.lit(1)).alias("__on")).where("__on > 1 OR __run IS NULL"), "shared-runs")
    bodies = counts.where("__run IS NULL").select("__large", "__parts", F.col("__on").alias("__bodies"))  # every page has the null run
    least = F.greatest(F.lit(2.0), F.lit(float(share)) * F.col("__bodies"))
    shared = bodies.join(counts.drop("__parts"), "__large").groupBy("__large", "__parts").agg(
        F.collect_list(F.when(F.col("__on") >= least, F.col("__run"))).alias("__runs"))
    return shared.select(F.explode(F.sequence(F.lit(0), F.col("__parts") - 1)).alias("__part"), "__large", "__runs").select(
        F.concat_ws("/", "__part", "__large").alias("__slot"), "__runs")


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text", share: float = 0.05, size: int = 1 << 20) -> DataFrame:
    """``pages`` without ``html`` and with the main ``text`` of each page, blocks joined by an empty line.

    ``share`` is the part of a host's pages that a template run is on, ``size`` the characters of markup that one suffix array
    covers. Null and empty pages, and those without an article, have an empty text. A null address is a host of its own;
    repeated rows are read as copies of one page. A column that has the name of ``text`` is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    kept = [c for c in pages.columns if c != html and c.lower() != text.lower()]
    named = pages.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)), F.col(html).alias("__html"), host.alias("__host"))
    # only hosts that need several arrays are listed; written first, so that Spark knows whether the list is small enough to broadcast
    parts = F.ceil(F.sum(F.coalesce(F.length("__html"), F.lit(0))) / size).cast("int")
    large = stored(named.groupBy(F.col("__host").alias("__large")).agg(parts.alias("__parts")).where("__parts > 1"), "large-hosts")
    streams = add_columns(named, "__html", "__html string", lambda: lambda found: {"__html": [_pack(p) for p in found]})
    part = F.pmod(F.xxhash64(*(f"c{i}" for i in range(len(kept)))), F.coalesce("__parts", F.lit(1)))
    # one column for both, or a shuffle by host would do for the groups and leave a host in one task
    dealt = streams.join(large, F.col("__host") == F.col("__large"), "left").withColumn("__slot", F.concat_ws("/", part, "__host"))
    carried = [f"c{i}" for i in range(len(kept))]

    def extract(group: pa.Table, shared: pa.Table) -> pa.Table:
        blocks = [_unpack(p) for p in group.column("__html").to_pylist()]
        words = [_words(page) for page in blocks]
        if shared.num_rows:
            numbers: dict[str, int] = {}
            keys = [run_keys(page, numbers) for page in words]
            known = np.isin(np.concatenate([np.zeros(0, np.int64), *keys]), shared.column("__runs")[0].values.to_numpy())
            starts = np.split(known, np.cumsum([len(k) for k in keys])[:-1])
            covered = [_covered(np.flatnonzero(s), len(page)) for s, page in zip(starts, words)]
        else:
            covered = repeated_words(words, [_body(page) for page in blocks], share)
        texts = [_main_text(page, c) for page, c in zip(blocks, covered)]
        return group.select(carried).append_column("text", pa.array(texts, pa.string()))

    schema = StructType([StructField(c, dealt.schema[c].dataType) for c in carried] + [StructField("text", StringType())])
    shared = _shared_runs(named, large, share).groupBy("__slot")
    found = dealt.select("__slot", "__html", *carried).groupBy("__slot").cogroup(shared).applyInArrow(extract, schema)
    return found.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)), F.col("text").alias(text))
