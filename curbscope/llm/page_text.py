"""The main text of web pages, as the best-scoring stretch of each page.

A page is a sequence of words and tags. Words score 1 and tags less than 0, so the
contiguous stretch with the highest sum is dense text, and one scan finds it.
Where a page marks its article or main part, tags inside hardly cost anything and words outside
count against a stretch.
How much a tag costs is learned from labelled pages: where the best stretch differs
from the labelled one, tags inside the label get cheaper and the others dearer.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscope.llm.labelled import fitted, labelled_sample
from curbscope.llm.texts import chunks

#: Labelled pages to learn from, at most.
SAMPLE = 600
UNKNOWN_TAG, CONTENT_TAG, CHEAPEST_TAG = -2.0, -0.1, -0.01

# Tags that articles are made of. They cost little unless labelled pages say otherwise.
CONTENT = frozenset(
    "a b blockquote br code dd div dl dt em figcaption figure h1 h2 h3 h4 h5 h6 i img li ol p pre section span strong table tbody td tfoot th thead tr ul".split()
)

# Text inside these is never part of an article.
HIDDEN = frozenset(
    "head title style script noscript template svg nav aside footer form button select textarea iframe object dialog menu".split()
)
# These stand within a line of text; every other tag ends a block.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split()
)
# Classes, ids and roles name page furniture if they are made of these words, with or without the plain ones.
COMMENTS = frozenset("comment comments disqus replies".split())
FURNITURE = COMMENTS | frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs consent cookie cookies footer header masthead menu nav navbar navigation "
    "newsletter notice popup promo related share sharing sidebar signup social sponsored subscribe toolbar widget".split()
)
PLAIN = frozenset(
    "area bar block bottom box buttons container form global inner item items left links list main outer page posts primary right "
    "secondary section site stories thread top wrap wrapper".split()
)
MARKED = ("article", "main")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NEVER_HIDDEN = VOID | {"html", "body"}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

Segment = tuple[str, str]  # a tag and "", or "" and text; both are empty where a hidden block stood


def segments(page: str) -> list[Segment]:
    """Tags and texts in page order. A tag is its name, "/" before it if it
    closes. Page furniture is left out with its tags, so that it doesn't part the text
    around it; an element of that kind that is never closed ends where an article
    or the page's main part begins or ends. What would hide most of the page's
    words is a wrapper and stays, unless it holds reader comments or lies outside a marked article
    or main part. A header is furniture outside these parts, and a heading inside."""
    parts, wrappers = _visible(page, frozenset())
    return _visible(page, wrappers)[0] if wrappers else parts


def _visible(page: str, shown: frozenset[int]) -> tuple[list[Segment], frozenset[int]]:
    """The segments outside hidden elements, and where those elements start that
    are wrappers. Elements that start at ``shown`` aren't hidden."""
    out, at, words = [], 0, 0
    hidden: list[str] = []
    opened: list[tuple[int, int, str]] = []  # of each hidden element: start (-1 in comments), words before it, marked part around it
    ended: list[tuple[int, int, str]] = []  # start, words inside, marked part around it
    around, marked = "", Counter()

    def text(end: int) -> None:
        nonlocal words
        if end > at:
            n = len(page[at:end].split())
            words += n
            if not hidden:
                out.append(("", page[at:end]))
                marked[around] += n

    def close(first: int) -> None:
        ended.extend((start, words - before, part) for start, before, part in opened[first:])
        del hidden[first:], opened[first:]

    for m in MARKUP.finditer(page):
        text(m.start())
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        named = frozenset() if m[2] or name in NEVER_HIDDEN else furniture(m[4])
        if around:
            named -= {"header"}
        if name in MARKED and not (named or name in hidden):
            close(0)
            around = "" if m[2] else name
        elif m[2] and name in hidden:
            close(len(hidden) - 1 - hidden[::-1].index(name))
            continue
        elif not m[2] and name not in NEVER_HIDDEN and m.start() not in shown and (
            named or name in HIDDEN or name in hidden or (name == "header" and not around)
        ):
            if not hidden and name not in INLINE:
                out.append(("", ""))
            hidden.append(name)
            in_comments = named & COMMENTS or (opened and opened[-1][0] < 0)
            opened.append((-1 if in_comments else m.start(), words, around))
        if not hidden:
            out.append((m[2] + name, ""))
    text(len(page))
    close(0)
    unmarked = not marked["article"] and not marked["main"]
    return out, frozenset(start for start, inside, part in ended if start >= 0 and 2 * inside > words and (part or unmarked))


def furniture(attributes: str) -> frozenset[str]:
    """The furniture words in those class names, ids and roles that consist of nothing else."""
    names = (frozenset(re.findall("[a-z]+", name)) for found in NAMES.findall(attributes) for name in "".join(found).lower().split())
    return frozenset(word for words in names if words <= FURNITURE | PLAIN for word in words & FURNITURE)


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum, the first
    and shortest of several; (0, 0) if nothing scores above 0."""
    best, bounds, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, bounds = total, (start, i + 1)
    return bounds


def _scores(page: list[Segment], costs: dict[str, float]) -> list[float]:
    cost = lambda tag: costs.get(tag, CONTENT_TAG if tag.lstrip("/") in CONTENT else UNKNOWN_TAG)
    return [cost(tag) if tag else float(len(text.split())) for tag, text in page]


def with_marks(page: list[Segment], scores: list[float]) -> list[float]:
    """The scores, given that the page's article lies in its marked part: the articles if
    they hold words, else the main part. Without either, the scores stay."""
    for mark in MARKED:
        inside, changed, words = False, [], 0
        for (tag, text), score in zip(page, scores):
            if tag.lstrip("/") == mark:
                inside = tag == mark
            elif inside:
                words += bool(text.strip())
                score = score if text else CHEAPEST_TAG
            else:
                score = -abs(score)
            changed.append(score)
        if words:
            return changed
    return scores


def learn_costs(pages: list[tuple[list[Segment], int, int]], rounds: int = 8) -> dict[str, float]:
    """The score of each tag, from pages with the start and end of their content.
    At first a tag costs what share of it lies outside the content. Each correction
    is as small as makes the labelled stretch win by the number of words that were wrong."""
    everywhere = Counter(tag for page, _, _ in pages for tag, _ in page if tag)
    inside = Counter(tag for page, start, end in pages for tag, _ in page[start:end] if tag)
    costs = {tag: min(CHEAPEST_TAG, UNKNOWN_TAG * (1 - inside[tag] / n)) for tag, n in everywhere.items()}
    for _ in range(rounds):
        wrong = 0
        for page, start, end in pages:
            scores = _scores(page, costs)
            a, b = best_stretch(scores)
            if (a, b) == (start, end):
                continue
            wrong += 1
            change = Counter(tag for tag, _ in page[start:end] if tag)
            change.subtract(tag for tag, _ in page[a:b] if tag)
            change = {tag: n for tag, n in change.items() if n}
            missed = sum(scores[a:b]) - sum(scores[start:end]) + 1
            missed += sum(s for i, s in enumerate(scores) if s > 0 and (a <= i < b) != (start <= i < end))
            step = missed / max(1, sum(n * n for n in change.values()))
            for tag, n in change.items():
                costs[tag] = min(CHEAPEST_TAG, costs.get(tag, UNKNOWN_TAG) + step * n)
        if not wrong:
            break
    return costs


def article_label(page: str) -> tuple[list[Segment], int, int] | None:
    """A page that marks its own article, as an example to learn from."""
    parts = segments(page)
    tags = [tag for tag, _ in parts]
    if tags.count("article") != 1:
        return None
    start = tags.index("article")
    end = tags.index("/article") if "/article" in tags[start:] else len(tags)
    parts = [("", "") if tag.lstrip("/") in MARKED else (tag, text) for tag, text in parts]  # learn from the other tags
    texts = [i for i in range(start, end) if parts[i][1].strip()]
    return (parts, texts[0], texts[-1] + 1) if texts else None


def main_text(page: str, costs: dict[str, float]) -> str:
    """The blocks of the page's best stretch, one on each line."""
    parts = segments(page)
    start, end = best_stretch(with_marks(parts, _scores(parts, costs)))
    blocks = [""]
    for tag, text in parts[start:end]:
        if text:
            blocks[-1] += text
        elif tag.lstrip("/") not in INLINE:
            blocks.append("")
    return "\n".join(x for block in blocks if (x := " ".join(html.unescape(block).split())))


def extract_text(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """``pages`` (html, any others) with text instead of html. Null, empty and
    wordless pages have an empty text. Unclosed tags, comments and quotes end
    with the page."""
    columns = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for whole in batches for x in chunks(whole, "html", 1 << 22)):
            texts = [main_text(page or "", costs) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(texts, pa.string())], [*columns, "text"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(columns).schema]
    return pages.select(*columns, "html").mapInArrow(run, ", ".join([*fields, "text string"]))


def fit_costs(pages: DataFrame, sample: int = SAMPLE) -> dict[str, float]:
    """Tag scores from at most ``sample`` of the ``pages`` (page_id, html) that mark an article,
    drawn by a hash of page_id and fitted in one task."""
    marked = pages.filter(F.lower("html").contains("<article")).select(F.col("page_id").alias("doc_id"), F.col("html").alias("text"))
    examples = labelled_sample(marked, marked.select("doc_id", F.lit(1).alias("marked")), "marked", sample)
    learn = lambda _, texts: learn_costs([x for page in sorted(texts.to_pylist()) if (x := article_label(page))])
    return fitted(examples, learn)


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages, fit_costs(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
