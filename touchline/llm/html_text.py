"""Main text of web pages from flat text blocks and a decision tree.

A page becomes a flat list of text blocks. Each block has its number of words
and its link density, the same of its neighbours, and what kind of element it
stands in. A decision tree, grown from the small labelled pages below, tells the
article's blocks from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, declarations, tags with quoted attributes, and a tag that the end of the page cuts off.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|</?[a-zA-Z][^>]*(?:>|\Z)",
    re.DOTALL,
)
# Elements whose content is never text of the page.
UNSEEN = {"script", "style", "title", "template", "noscript", "iframe", "object", "svg", "select", "textarea"}
# Elements whose content is plain characters up to their closing tag, whatever it looks like.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in ("script", "style", "title", "textarea", "iframe")}
# Elements that stand within a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
ASIDE = {"nav", "header", "footer", "aside", "menu", "dialog", "button"}
# Forms ask for something, but some sites put whole pages into one.
FORMS = {"form", "fieldset"}
# Words in class, id and role that sites give to what surrounds an article.
ASIDE_NAMES = re.compile(
    r"\b(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|menu|nav\w*|newsletter|"
    r"notice|pager|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)\b"
)
# Names of readers' comments, but not of pages that only say whether there are any.
COMMENT_NAMES = re.compile(r"(?<!\S)(?:comments?|disqus|replies|respond)(?!\S*(?:open|closed|enabled|disabled))")
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "article", "aside")

# Pages made up to train the tree: the blocks of a page, with 1 for those of the article.
LABELLED_PAGES = [
    [
        ("<nav><ul><li><a href=/>Home</a></li><li><a href=/news>News</a></li></ul></nav>", 0),
        ("<div class=ad>Try our new garden tools today, now at half the price.</div>", 0),
        ("<article><h1>Rain returns to the valley</h1>", 1),
        ("<p>After nine dry weeks the first rain fell on Tuesday, and the river rose by a hand's breadth.</p>", 1),
        ("<p>Yes.</p>", 1),
        ("<p>Farmers had asked the <a href=/council>council</a> for water from the upper lake since early June.</p></article>", 1),
        ("<footer>&copy; Valley Post. All rights reserved, no copying without leave of the editors.</footer>", 0),
    ],
    [
        ("<header><div>The Harbour Daily</div></header>", 0),
        ("<div id=menu><a href=/a>Boats</a> <a href=/b>Weather</a> <a href=/c>Tides</a></div>", 0),
        ("<main><h2>Old crane moves again</h2>", 1),
        ("<p>Volunteers spent two winters on the gears of the crane before it lifted its first load.</p>", 1),
        ("<div class=promo>Sign up for our letter and get a calendar.</div>", 0),
        ("<p>It will stay on the quay.</p>", 1),
        ("<aside>Most read this week: ferry times, fish prices and the harbour fair.</aside></main>", 0),
        ("<section class=comments><p>Lovely news, my grandfather worked on that crane for thirty years and more.</p></section>", 0),
    ],
    [
        ("<div class='cookie-notice banner'>We use cookies to make this site work as well as it can.</div>", 0),
        ("<div class='content has-sidebar'><div><h1>How to mend a kettle</h1></div>", 1),
        ("<div>Take the lid off first and let the kettle dry for a day, or the new seal will not hold.</div>", 1),
        ("<div>Then press the seal into the groove with both thumbs and wait until the glue has set firmly.</div>", 1),
        ("<ul><li><a href=/x>More repairs</a></li><li><a href=/y>Tools</a></li></ul>", 0),
        ("<form>Search this site for other guides <button>Go</button></form></div>", 0),
    ],
    [
        ("<div id=page class='sticky-header'><table><tr><td><a href=/1>Start</a></td><td><a href=/2>Archive</a></td></tr></table>", 0),
        ("<p>The museum opens its new wing in spring with forty paintings that were kept in a cellar for decades.</p>", 1),
        ("<p>Entry is free on the first day, and guides will answer questions in five languages all morning.</p>", 1),
        ("<div class=sidebar>Opening hours are nine to five on all days but Monday.</div>", 0),
        ("<p><a href=/next>Next story</a></p></div>", 0),
    ],
]


# Blocks of made-up pages whose markup tells nothing, as label:words/words in links, from top to bottom.
# Inside an article element all of them would belong to the article, and inside an aside none.
LABELLED_BLOCKS = """
0:3/0 0:1/1 0:1/1 0:2/2 1:7/0 1:42/0 1:65/3 1:38/0 0:4/4 0:5/5 0:3/3 0:9/0
0:1/1 0:1/1 0:1/1 0:1/1 1:5/0 1:28/0 1:2/0 1:51/2 1:12/11 1:44/0 0:6/6 0:7/7 0:5/5
0:2/2 0:2/2 0:2/2 1:9/0 1:6/0 1:33/1 1:71/0 1:1/0 1:25/0 0:1/1 0:1/1 0:1/1 0:11/0
0:4/0 0:1/1 0:2/2 0:1/1 0:2/2 1:4/0 1:90/4 1:8/8 1:57/0 1:36/0
1:6/0 1:48/0 1:39/2 1:3/0 1:60/0 1:5/0
1:22/0 1:35/0 1:17/15 1:29/0 1:41/1 0:2/2 0:2/2 0:3/3 0:8/1
0:1/1 0:3/3 0:1/1 1:8/0 1:19/0 1:24/0 1:16/0 1:31/0 0:5/5 0:8/8 0:6/6 0:4/4 0:12/0
0:2/0 0:1/1 0:1/1 0:1/1 1:11/0 1:55/0 1:10/9 1:62/5 1:4/0 0:3/3 0:2/2 0:7/2
0:1/1 0:1/1 1:3/0 1:14/0 1:21/0 1:9/0 1:27/0 1:13/0 0:1/1 0:1/1
0:5/5 0:6/6 0:4/4 0:7/7 0:5/5 1:10/0 1:46/0 1:37/0 1:6/6 1:52/0 0:9/9 0:8/8 0:10/0
0:2/2 0:1/1 1:7/0 1:21/0 1:4/4 1:18/0 1:24/0 0:3/3 0:4/4
0:1/1 0:2/2 1:30/0 1:26/0 1:5/5 1:19/0 1:16/0 0:2/2 0:2/2 0:9/0
1:30/0
1:4/0
1:5/0 1:12/0
0:1/1 0:2/2 1:40/0
0:3/3 0:4/4 0:5/5
0:2/0 0:2/2 0:1/1 0:1/1 1:6/0 1:80/0 1:75/2 0:2/2 0:2/2 0:6/0
""".split("\n")[1:-1]


class Part(NamedTuple):
    """An article, or an element that its name or tag makes an aside, with its first and end block."""

    kind: str  # article, comments, aside, or mixed where the name may tell what the element has, not what it is
    start: int
    end: int
    depth: int


def part_kind(tag: str, attributes: str) -> str:
    """The kind of Part that an element is, or nothing."""
    if tag in ARTICLE:
        return "article"
    if tag in FORMS:
        return "mixed"
    names = " ".join(name for groups in NAMED.findall(attributes) for name in groups).lower()
    if tag in {"html", "head", "body"} or not ASIDE_NAMES.search(names):
        return ""
    if COMMENT_NAMES.search(names):
        return "comments"
    return "aside" if any(ASIDE_NAMES.fullmatch(name) for name in names.split()) else "mixed"


def _asides(parts: list[Part], counts: list[tuple]) -> np.ndarray:
    """Which blocks stand in an element whose name or tag tells an aside.

    A name such as has-sidebar can also describe what wraps the article, as a
    form can. An element that wraps the page's longest article is no aside unless
    it holds comments; on a page without article elements, one of mixed kind with
    most of the words is none.
    """
    marked = np.zeros(len(counts), bool)
    words = np.concatenate([[0], np.cumsum([count[0] for count in counts])])
    size = lambda part: words[part.end] - words[part.start]
    for part in parts:
        if part.kind == "comments":
            marked[part.start : part.end] = True
    articles = [part for part in parts if part.kind == "article" and not marked[part.start : part.end].any()]
    core = max(articles, key=size, default=None)
    for part in parts:
        if core:
            wraps = part.depth < core.depth and part.start <= core.start and core.end <= part.end
        else:
            wraps = part.kind == "mixed" and 2 * size(part) > words[-1]
        if part.kind in {"aside", "mixed"} and not wraps:
            marked[part.start : part.end] = True
    return marked


class Node(NamedTuple):
    """A split (values up to limit go to low) or, without children, the share of article blocks."""

    share: float
    feature: int = 0
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def text_blocks(page: str | None) -> tuple[list[str], np.ndarray]:
    """Texts of all blocks in page order and their FEATURES.

    Character references are decoded and white space in a block becomes one
    space. Blocks without text are left out.
    """
    page, texts, counts = page or "", [], []
    open_elements: list[tuple[str, str, int]] = []
    open_names: Counter[str] = Counter()
    parts: list[Part] = []
    pieces, link_words, in_link, unseen, at, article, aside = [], 0, 0, "", 0, 0, 0

    def leave() -> str:
        nonlocal article, aside
        name, kind, start = open_elements.pop()
        open_names[name] -= 1
        article, aside = article - (name in ARTICLE), aside - (name in ASIDE)
        if kind:
            parts.append(Part(kind, start, len(texts), len(open_elements)))
        return name

    def close() -> None:
        nonlocal link_words
        words = html.unescape("".join(pieces)).split()
        if words:
            texts.append(" ".join(words))
            counts.append((len(words), min(1.0, link_words / len(words)), article > 0, aside > 0))
        pieces.clear()
        link_words = 0

    while found := MARKUP.search(page, at):
        if not unseen and found.start() > at:
            pieces.append(page[at : found.start()])
            link_words += len(pieces[-1].split()) if in_link else 0
        at = found.end()
        ends, name = found[1], (found[2] or "").lower()
        if name in RAW and not ends and not (unseen == "svg" and found[3].endswith("/")):
            closing = RAW[name].search(page, at)
            at = closing.start() if closing else len(page)
        if unseen or name in UNSEEN:
            unseen = "" if ends and name == unseen else unseen or ("" if ends else name)
            continue
        if name == "a":
            in_link = 0 if ends else 1
        if name == "br":
            pieces.append(" ")
        if not name or name in INLINE:
            continue
        close()
        if name in VOID or name == "p":
            continue
        if not ends:
            open_elements.append((name, part_kind(name, found[3]), len(texts)))
            open_names[name] += 1
            article, aside = article + (name in ARTICLE), aside + (name in ASIDE)
            continue
        in_link = 0  # a link that nobody closed ends with the element around it
        if open_names[name]:
            while leave() != name:
                pass
    if not unseen:
        pieces.append(page[at:])
    close()
    while open_elements:
        leave()
    own = np.array(counts, float).reshape(-1, 4)
    own[:, 3] = np.maximum(own[:, 3], _asides(parts, counts))
    return texts, with_neighbours(own)


def with_neighbours(own: np.ndarray) -> np.ndarray:
    """FEATURES of a page's blocks from their words, link density, article and aside."""
    padded = np.vstack([np.zeros((1, 2)), own[:, :2], np.zeros((1, 2))])
    return np.hstack([own[:, :2], padded[:-2], padded[2:], own[:, 2:]])


def grow_tree(features: np.ndarray, labels: np.ndarray, depth: int = 8) -> Node:
    """Decision tree by Gini impurity; of equal splits the first feature and the lowest limit win."""
    share, best = float(labels.mean()), None
    if depth and 0 < share < 1:
        for feature in range(features.shape[1]):
            values = np.unique(features[:, feature])
            for limit in (values[:-1] + values[1:]) / 2:
                low = features[:, feature] <= limit
                parts = (labels[low], labels[~low])
                impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in parts)
                if best is None or impurity < best[0] - 1e-12:
                    best = (impurity, feature, float(limit), low)
    if best is None:
        return Node(share)
    _, feature, limit, low = best
    return Node(
        share, feature, limit, grow_tree(features[low], labels[low], depth - 1), grow_tree(features[~low], labels[~low], depth - 1)
    )


def classify(tree: Node, features: np.ndarray) -> np.ndarray:
    """True for the blocks that belong to the article."""
    if tree.low is None or tree.high is None:
        return np.full(len(features), tree.share >= 0.5)
    low = features[:, tree.feature] <= tree.limit
    result = np.empty(len(features), bool)
    result[low], result[~low] = classify(tree.low, features[low]), classify(tree.high, features[~low])
    return result


def train_tree() -> Node:
    """The tree that LABELLED_PAGES and LABELLED_BLOCKS give."""
    features, labels = [], []
    for page in LABELLED_PAGES:
        _, rows = text_blocks("".join(markup for markup, _ in page))
        features.append(rows)
        labels += [label for markup, label in page for _ in text_blocks(markup)[0]]
    for page in LABELLED_BLOCKS:
        blocks = np.array([[int(number) for number in re.split("[:/]", block)] for block in page.split()])
        own = np.column_stack([blocks[:, 1], blocks[:, 2] / blocks[:, 1]])
        for article, aside, found in ((0, 0, blocks[:, 0]), (1, 0, np.ones(len(blocks))), (0, 1, np.zeros(len(blocks)))):
            features.append(with_neighbours(np.column_stack([own, np.tile([article, aside], (len(blocks), 1))])))
            labels += found.tolist()
    return grow_tree(np.vstack(features), np.array(labels, float))


def main_text(page: str | None, tree: Node) -> str:
    """The article's blocks, parted by an empty line; empty if there are none."""
    texts, features = text_blocks(page)
    return "\n\n".join(text for text, kept in zip(texts, classify(tree, features)) if kept)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id_col, url_col, text, n_chars) for every row of pages; n_chars counts code points.

    A null page, or one without an article, has an empty text.
    """
    tree = train_tree()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[id_col, url_col, "text", "n_chars"],
            )

    columns = pages.select(F.col(id_col).cast("bigint"), F.col(url_col).cast("string"), F.col(html_col).cast("string"))
    return columns.mapInArrow(run, f"`{id_col}` bigint, `{url_col}` string, text string, n_chars bigint")
