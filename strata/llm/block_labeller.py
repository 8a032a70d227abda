"""Main text of web pages: a recurrent network labels every text block with the whole page in view.

A bidirectional LSTM in NumPy reads a page's leaf blocks in order. Each block is a vector of its
hashed tag path (tags, class, id and role words), its hashed words, its length and the share of link
text. The network learns from made pages: random arrangements of the regions that pages are built of,
with the usual names for them, in which it is known what belongs to the article.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.html_blocks import Block, blocks
from strata.llm.words import word_hashes
from strata.session import ship_library
from strata.sources.tables import read_table

PATH_BUCKETS, WORD_BUCKETS = 1 << 14, 512
WIDTH, HIDDEN = 16, 16
STATS = 4
PAGES, EPOCHS, BATCH = 1500, 20, 30
#: Raw score from which a block counts as the article's: to lose a part of it is worse than to keep a stray line.
LEAST_SCORE = -1.0
PADDED_BLOCKS = 1 << 14

#: Names that pages give to the parts around an article, and to the article itself.
AROUND = (
    "nav header footer aside form menu navbar navigation sidebar ad ads advert advertisement banner promo sponsored cookie "
    "consent notice alert newsletter subscribe signup comments comment replies disqus discussion related recommended share social breadcrumb breadcrumbs "
    "widget popup modal login search pagination copyright legal topbar masthead toolbar"
).split()
ARTICLE = "article main content post entry story body text".split()
WRAPPERS = "wrapper container page row site layout inner col".split()
#: What such parts commonly say.
PHRASES = (
    "we use cookies to improve your experience", "all rights reserved", "subscribe to our newsletter", "sign in to comment",
    "share this page", "read more", "related articles", "terms of use and privacy policy", "advertisement", "leave a reply",
    "accept all cookies", "back to top", "contact us", "reply", "posted by a reader", "skip to content",
)
#: What stands at the end of a page, and above readers' comments, also where no name tells.
CLOSING = ("copyright {} {}", "© {} {}", "{1} {0} all rights reserved", "© {} {} all rights reserved", "powered by {1}", "imprint privacy {1}")
COMMENT_HEADS = ("Comments", "{} comments", "Comments ({})", "Reader comments", "Leave a comment", "Join the discussion", "Discussion", "Responses", "Leave a reply")
_COMMON = " ".join(PHRASES).split()
_MARK = ""


def made_page(rng: np.random.Generator) -> str:
    """A random page for training; the blocks of its article begin with a private mark."""
    pick = lambda options: options[int(rng.integers(len(options)))]
    invented = lambda: "".join(chr(97 + c) for c in rng.integers(0, 26, 1 + int(rng.integers(1, 9))))
    words = lambda n: " ".join(pick(_COMMON) if rng.random() < 0.4 else invented() for _ in range(n))  # common words say little

    def named(name: str, inner: str) -> str:
        if name in ("nav", "header", "footer", "aside", "form", "article", "main") and rng.random() < 0.8:
            return f"<{name}>{inner}</{name}>"
        tag, extra = pick(("div", "div", "section")), pick(("", "", " box", " block", "-area", "-1"))
        return f'<{tag} {pick(("class", "class", "id"))}="{name}{extra}">{inner}</{tag}>'

    def around() -> str:
        kind = rng.random()
        if kind < 0.35:
            inner = "".join(f'<li><a href="#">{words(int(rng.integers(1, 4)))}</a></li>' for _ in range(int(rng.integers(1, 9))))
            inner = f"<ul>{inner}</ul>"
        elif kind < 0.6:
            inner = pick(("", "<p>", "<span>")) + pick(PHRASES)
        elif kind < 0.8:
            inner = words(int(rng.integers(2, 30)))
        else:
            inner = "".join(f"<p>{words(int(rng.integers(3, 60)))}</p>" for _ in range(int(rng.integers(1, 5))))
            inner = pick(("", "<h3>" + words(2) + "</h3>")) + inner
        return named(pick(AROUND), inner)

    def closing() -> str:
        said = pick(CLOSING).format(int(rng.integers(1995, 2035)), words(int(rng.integers(1, 4))).title())
        tag = pick(("div", "div", "small", "section"))
        return f"<{tag}>{said}</{tag}>" + (f"<div>{words(int(rng.integers(1, 5)))}</div>" if rng.random() < 0.2 else "")

    def comments() -> str:
        head, tag = pick(COMMENT_HEADS).format(int(rng.integers(0, 300))), pick(("h2", "h3", "h4"))
        said = "".join(f"<{t}>{words(int(rng.integers(2, 40)))}</{t}>" for t in [pick(("p", "li", "div"))] * int(rng.integers(1, 6)))
        head = f"<{tag}>{head}</{tag}>"
        name = pick(("comments", "comment-list", "comment", "replies", "responses"))
        return head + named(name, said) if rng.random() < 0.5 else named(name, head + said)

    def article() -> str:
        parts = [f"<h1>{_MARK}{words(int(rng.integers(2, 12)))}</h1>"] if rng.random() < 0.8 else []
        for _ in range(int(rng.integers(1, 12) if rng.random() < 0.95 else rng.integers(12, 70))):
            size = int(rng.integers(1, pick((4, 20)))) if rng.random() < 0.55 else int(rng.integers(8, 90))
            tag = pick(("p", "p", "p", "p", "p", "h2", "blockquote", "li", "div", "pre", "td"))
            text = _MARK + (words(size) if rng.random() < 0.95 else pick(PHRASES))
            if rng.random() < 0.2:
                text += f' <a href="#">{words(2)}</a> ' + words(3)
            inner = f"<{tag}>{text}</{tag}>"
            parts.append({"li": f"<ul>{inner}</ul>", "td": f"<table><tr>{inner}</tr></table>"}.get(tag, inner))
            if rng.random() < 0.06:
                parts.append(around())
        if rng.random() < 0.15:
            parts.append(comments())
        return named(pick(ARTICLE), "".join(parts))

    before, after = ("".join(around() for _ in range(int(rng.integers(0, 4)))) for _ in range(2))
    page = before + (article() if rng.random() < 0.97 else "") + (comments() if rng.random() < 0.1 else "") + after
    page += closing() if rng.random() < 0.3 else ""
    return f"<body>{named(pick(WRAPPERS), page) if rng.random() < 0.4 else page}</body>"


def _sum_rows(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the consecutive runs of ``rows`` that ``counts`` gives; empty runs sum to 0."""
    out = np.zeros((len(counts), rows.shape[1]), np.float32)
    if len(rows):
        out[counts > 0] = np.add.reduceat(rows, (np.cumsum(counts) - counts)[counts > 0])
    return out


class Features:
    """Hashed inputs of all blocks of some pages: path words, text words and statistics."""

    def __init__(self, pages: list[list[Block]]):
        every = [b for page in pages for b in page]
        self.lengths = np.array([len(page) for page in pages], np.int64)
        paths = [[zlib.crc32(w.encode()) % PATH_BUCKETS for w in path] for path in dict.fromkeys(b.path for b in every)]
        place = {path: i for i, path in enumerate(dict.fromkeys(b.path for b in every))}
        path_items = [paths[place[b.path]] for b in every]
        words, word_counts = word_hashes(pa.array([b.text for b in every], pa.string()))
        self.items = (
            np.array([i for path in path_items for i in path], np.int64),
            (words % np.uint64(WORD_BUCKETS)).astype(np.int64) + PATH_BUCKETS,
        )
        self.counts = (np.array([len(path) for path in path_items], np.int64), word_counts)
        self.scale = tuple((1 / np.maximum(n, 1) ** power).astype(np.float32)[:, None] for n, power in zip(self.counts, (0.5, 1.0)))
        self.stats = np.array([(np.log1p(len(b.text)) / 6, b.linked, len(b.path) / 8, 1.0) for b in every], np.float32).reshape(-1, STATS)

    def inputs(self, table: np.ndarray) -> np.ndarray:
        """One row per block: its embedded words and its statistics."""
        path, text = (_sum_rows(table[i], n) * scale for i, n, scale in zip(self.items, self.counts, self.scale))
        return np.concatenate([path + text, self.stats], 1)

    def table_gradient(self, table: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Gradient of the embedding table from that of the embedded words of each block."""
        items = np.concatenate(self.items)
        rows = np.concatenate([np.repeat(inputs * scale, n, axis=0) for n, scale in zip(self.counts, self.scale)])
        order = np.argsort(items, kind="stable")
        return _sum_rows(rows[order], np.bincount(items, minlength=len(table)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, live: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """LSTM states over ``x(time, page, input)``; pages that are not ``live`` at a step keep a zero state."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, steps = np.empty((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        joined = np.concatenate([x[t], h], 1)
        z = joined @ weights
        i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN :])
        before, c = c, (f * c + i * g) * live[t][:, None]
        h = o * np.tanh(c)
        states[t] = h
        steps.append((joined, i, f, o, g, before, c))
    return states, steps


def _back(down: np.ndarray, live: np.ndarray, steps: list, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the weights and the inputs from those of the states."""
    step, inputs = np.zeros_like(weights), np.empty((*down.shape[:2], weights.shape[0] - HIDDEN), np.float32)
    dh = dc = np.zeros(down.shape[1:], np.float32)
    for t in range(len(down) - 1, -1, -1):
        joined, i, f, o, g, before, c = steps[t]
        dh = dh + down[t]
        squashed = np.tanh(c)
        dc = (dc + dh * o * (1 - squashed**2)) * live[t][:, None]
        z = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1)
        step += joined.T @ z
        back = z @ weights.T
        inputs[t], dh, dc = back[:, :-HIDDEN], back[:, -HIDDEN:], dc * f
    return step, inputs


class BlockLabeller:
    """The network; ``values`` are its embedding table, the weights of both directions and the output layer."""

    def __init__(self, rng: np.random.Generator):
        draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        size = WIDTH + STATS
        self.values = [draw(PATH_BUCKETS + WORD_BUCKETS, WIDTH), draw(size + HIDDEN, 4 * HIDDEN), draw(size + HIDDEN, 4 * HIDDEN), draw(2 * HIDDEN + size)]

    def forward(self, x: np.ndarray, lengths: np.ndarray) -> tuple:
        """Raw scores of the blocks of some pages, padded to ``(time, page)``, and what gradients need."""
        time = int(lengths.max())
        live = np.arange(time)[:, None] < lengths
        padded = np.zeros((len(lengths), time, x.shape[1]), np.float32)
        padded[live.T] = x
        padded = padded.transpose(1, 0, 2)
        ahead, steps_ahead = _run(padded, live, self.values[1])
        behind, steps_behind = _run(padded[::-1], live[::-1], self.values[2])
        every = np.concatenate([ahead, behind[::-1], padded], 2)
        return every @ self.values[3], live, every, steps_ahead, steps_behind

    def gradients(self, features: Features, wanted: np.ndarray) -> list[np.ndarray]:
        x = features.inputs(self.values[0])
        raw, live, every, ahead, behind = self.forward(x, features.lengths)
        slope = np.zeros(raw.shape, np.float32)
        slope.T[live.T] = (_sigmoid(raw.T[live.T]) - wanted) / len(wanted)
        down = slope[:, :, None] * self.values[3]
        step_ahead, x_ahead = _back(down[:, :, :HIDDEN], live, ahead, self.values[1])
        step_behind, x_behind = _back(down[::-1, :, HIDDEN : 2 * HIDDEN], live[::-1], behind, self.values[2])
        inputs = (x_ahead + x_behind[::-1] + down[:, :, 2 * HIDDEN :]).transpose(1, 0, 2)[live.T][:, :WIDTH]
        return [features.table_gradient(self.values[0], inputs), step_ahead, step_behind, np.einsum("tp,tpx->x", slope, every)]

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article."""
        out = [np.zeros(len(page), bool) for page in pages]
        order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
        while order:
            size = len(pages[order[-1]])
            take = max(1, PADDED_BLOCKS // size)
            group, order = order[-take:], order[:-take]
            features = Features([pages[i] for i in group])
            raw, live, *_ = self.forward(features.inputs(self.values[0]), features.lengths)
            for i, scores in zip(group, np.split(raw.T[live.T], np.cumsum(features.lengths)[:-1])):
                out[i] = scores > LEAST_SCORE
        return out


def train_labeller(pages: int = PAGES, seed: int = 5) -> BlockLabeller:
    """Fit by Adam on log loss over made pages."""
    rng = np.random.default_rng(seed)
    made = [b for b in (blocks(made_page(rng)) for _ in range(pages)) if b]
    wanted = [np.array([b.text.startswith(_MARK) for b in page], np.float32) for page in made]
    for page in made:
        for block in page:
            block.text = block.text.lstrip(_MARK)
    model = BlockLabeller(rng)
    mean, spread = ([np.zeros_like(v) for v in model.values] for _ in range(2))
    turn = 0
    by_length = sorted(range(len(made)), key=lambda i: len(made[i]))
    batches = [(Features([made[i] for i in rows]), np.concatenate([wanted[i] for i in rows])) for rows in np.array_split(by_length, max(1, len(made) // BATCH))]
    for epoch in range(EPOCHS):
        for i in rng.permutation(len(batches)):
            turn += 1
            steps = model.gradients(*batches[i])
            rate = 0.01 * (1 - epoch / EPOCHS) * (1 - 0.999**turn) ** 0.5 / (1 - 0.9**turn)
            for value, m, s, step in zip(model.values, mean, spread, steps):
                m += 0.1 * (step - m)
                s += 0.001 * (step**2 - s)
                value -= rate * m / (np.sqrt(s) + 1e-8)
    return model


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text", model: BlockLabeller | None = None) -> DataFrame:
    """``pages`` with the article's text in ``out_col``: its blocks in page order, joined by line feeds.

    Character references are decoded and white space inside a block is single. Pages that are NULL,
    empty or without an article give an empty text.
    """
    spark = pages.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model or train_labeller())

    @F.arrow_udf("string")
    def main_text(column: pa.Array) -> pa.Array:
        out: list[str] = []
        for start in range(0, len(column), 256):
            found = [blocks(page or "") for page in column.slice(start, 256).to_pylist()]
            chosen = shared.value.label(found)
            out += ["\n".join(b.text for b, keep in zip(page, marks) if keep) for page, marks in zip(found, chosen)]
        return pa.array(out, pa.string())

    return pages.withColumn(out_col, main_text.asNondeterministic()(F.col(html_col)))


def page_main_text(spark, root: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = extract_main_text(read_table(spark, root, "pages", ["page_id", "url", "html"]))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
