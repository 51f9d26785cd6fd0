"""A bidirectional LSTM in numpy that tells a page's article from what surrounds it.

It reads the blocks of a page in order, each as a vector of its hashed tag
path, its hashed words, its length and its share of links, and labels every
block from the whole page's context.  It is trained on made pages, whose parts
are known, laid out in the ways that sites commonly do; training is seeded, so
every process gets the same model.
"""

from __future__ import annotations

from functools import lru_cache
from zlib import crc32

import numpy as np

from ledgerlens.llm.html_blocks import Block, blocks

PATH_SIZE = 96
WORD_SIZE = 16
INPUTS = PATH_SIZE + WORD_SIZE + 3
HIDDEN = 16
PAGES = 1200
ROUNDS = 6
TOGETHER = 32


@lru_cache(maxsize=100_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_SIZE, np.float32)
    for name in path:
        code = crc32(name.encode())
        for place in (code % PATH_SIZE, (code >> 16) % PATH_SIZE):
            vector[place] = 1
    return vector


def vectors(page: list[Block]) -> np.ndarray:
    """One row of INPUTS numbers per block."""
    rows = np.zeros((len(page), INPUTS), np.float32)
    for row, block in zip(rows, page):
        words = block.text.encode().split()
        row[:PATH_SIZE] = _path_vector(block.path)
        bins = np.bincount(np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_SIZE, minlength=WORD_SIZE)
        row[PATH_SIZE:-3] = bins / (1 + len(words))
        row[-3:] = np.log1p(len(words)) / 5, block.linked, 1
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Lstm:
    """One direction; gates lie side by side as input, forget, output, candidate."""

    def __init__(self, random: np.random.Generator):
        self.w = random.normal(0, 0.1, (INPUTS + HIDDEN, 4 * HIDDEN)).astype(np.float32)
        self.b = np.zeros(4 * HIDDEN, np.float32)
        self.b[HIDDEN:2 * HIDDEN] = 1

    def forward(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (time, page, HIDDEN) for inputs (time, page, INPUTS); ``keep`` gets what training needs."""
        driven = x @ self.w[:INPUTS] + self.b
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            gates = driven[t] + h @ self.w[INPUTS:]
            i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN:])
            last, c = c, f * c + i * g
            if keep is not None:
                keep.append((i, f, o, g, last, np.tanh(c), h))
            h = o * np.tanh(c)
            states[t] = h
        return states

    def backward(self, x: np.ndarray, kept: list, grad: np.ndarray) -> list[np.ndarray]:
        gates = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        dw_h = np.zeros((HIDDEN, 4 * HIDDEN), np.float32)
        for t in reversed(range(len(x))):
            i, f, o, g, last, tanh_c, h = kept[t]
            dh = dh + grad[t]
            dc = dc + dh * o * (1 - tanh_c ** 2)
            gates[t] = np.concatenate((dc * g * i * (1 - i), dc * last * f * (1 - f), dh * tanh_c * o * (1 - o),
                                       dc * i * (1 - g ** 2)), axis=1)
            dw_h += h.T @ gates[t]
            dh, dc = gates[t] @ self.w[INPUTS:].T, dc * f
        dw_x = np.tensordot(x, gates, axes=((0, 1), (0, 1)))
        return [np.concatenate((dw_x, dw_h)), gates.sum(axis=(0, 1))]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages side by side, the same with every page back to front, and the places that gives."""
    lengths = np.array([len(p) for p in pages])
    ahead = np.zeros((lengths.max(), len(pages), INPUTS), np.float32)
    for k, page in enumerate(pages):
        ahead[:len(page), k] = page
    time = np.arange(len(ahead))[:, None]
    turned = np.where(time < lengths, lengths - 1 - time, time)
    return ahead, np.take_along_axis(ahead, turned[..., None], 0), turned


class Labeller:
    def __init__(self, random: np.random.Generator):
        self.ahead, self.back = Lstm(random), Lstm(random)
        self.out = random.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)

    def scores(self, pages: list[np.ndarray]) -> np.ndarray:
        """(time, page): above 0 where a block belongs to the article."""
        ahead, back, turned = _padded(pages)
        behind = np.take_along_axis(self.back.forward(back), turned[..., None], 0)
        return self.ahead.forward(ahead) @ self.out[:HIDDEN] + behind @ self.out[HIDDEN:-1] + self.out[-1]

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], random: np.random.Generator) -> None:
        weights = [self.ahead.w, self.ahead.b, self.back.w, self.back.b, self.out]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for round_ in range(ROUNDS):
            order = random.permutation(len(pages))
            for at in range(0, len(order), TOGETHER):
                chosen = order[at:at + TOGETHER]
                ahead, back, turned = _padded([pages[k] for k in chosen])
                kept_a, kept_b = [], []
                a = self.ahead.forward(ahead, kept_a)
                b = np.take_along_axis(self.back.forward(back, kept_b), turned[..., None], 0)
                logits = a @ self.out[:HIDDEN] + b @ self.out[HIDDEN:-1] + self.out[-1]
                error = np.zeros_like(logits)
                for k, page in enumerate(chosen):
                    n = len(labels[page])
                    error[:n, k] = _sigmoid(logits[:n, k]) - labels[page]
                error /= sum(len(labels[page]) for page in chosen)
                grad_b = np.take_along_axis(error[..., None] * self.out[HIDDEN:-1], turned[..., None], 0)
                grads = [*self.ahead.backward(ahead, kept_a, error[..., None] * self.out[:HIDDEN]),
                         *self.back.backward(back, kept_b, grad_b),
                         np.concatenate((np.tensordot(error, a, 2), np.tensordot(error, b, 2), [error.sum()]))]
                step += 1
                rate = 0.01 * (1 - round_ / ROUNDS)
                for w, g, (m, v) in zip(weights, grads, moments):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)


# Openings of the parts of a made page.  The first group holds the article, the second what surrounds it.
ARTICLE = ("article", "main", 'div class="content"', 'div id="main"', 'div class="post"', 'div class="article-body"',
           'section class="entry"', 'div role="main"', 'div class="story text"')
AROUND = ("nav", "header", "footer", "aside", "form", 'div class="ad"', 'div class="ads"', 'div class="advert banner"',
          'div class="sponsored"', 'div class="cookie-notice"', 'div id="consent"', 'div class="sidebar"',
          'div class="menu"', 'ul class="nav"', 'div class="comments"', 'section id="comments"', 'div class="comment"',
          'div class="footer"', 'div id="header"', 'div class="breadcrumbs"', 'div class="related"',
          'div class="newsletter signup"', 'div class="share social"', 'div role="navigation"', 'div class="popup"')
INSIDE = ('div class="ad"', "aside", 'div class="comments"', 'section id="comments"', "form", "nav",
          'div class="related"', 'div class="share social"', "footer", 'div class="advert banner"')
MARK = "\x02"  # stands in the text of article blocks of made pages


def made_page(random: np.random.Generator) -> str:
    """A page of random words; article blocks begin with MARK."""
    pick = lambda options: options[random.integers(len(options))]
    word = lambda: "".join(chr(97 + c) for c in random.integers(0, 26, random.integers(1, 11)))
    words = lambda most: " ".join(word() for _ in range(random.integers(1, most))).capitalize() + "."

    def around(opening: str) -> str:
        if random.random() < 0.5:
            inner = "<ul>" + "".join(f"<li><a href='#'>{word()}</a></li>" for _ in range(random.integers(1, 9))) + "</ul>"
        elif random.random() < 0.5:
            inner = words(30)
        else:
            inner = "".join(f"<p>{words(40)}</p>" for _ in range(random.integers(1, 5)))
        return f"<{opening}>{inner}</{opening.split()[0]}>"

    def block() -> str:
        shape = random.random()
        text = MARK + words(80 if shape < 0.8 else 6)
        if shape < 0.1:
            return f"<{pick(('h2', 'h3', 'blockquote', 'pre'))}>{text}</{'h2'}>"
        if shape < 0.2:
            return "<ul>" + "".join(f"<li>{MARK}{words(12)}</li>" for _ in range(random.integers(1, 5))) + "</ul>"
        if shape < 0.3:
            return f"<p><b>{text}<br><p>{MARK}{words(30)}</p>"
        if shape < 0.4:
            return f"<p>{MARK}{words(9)} <a href='#'>{word()}</a> {words(9)}</p>"
        return f"<p>{text}</p>"

    parts = [around(pick(AROUND)) for _ in range(random.integers(0, 5))]
    opening = pick(ARTICLE)
    inner = [f"<h1>{MARK}{words(12)}</h1>"] * (random.random() < 0.8) + [block() for _ in range(random.integers(0, 14))]
    if random.random() < 0.3:
        inner.insert(random.integers(len(inner) + 1), around(pick(INSIDE)))
    parts.append(f"<{opening}>{''.join(inner)}</{opening.split()[0]}>")
    parts += [around(pick(AROUND)) for _ in range(random.integers(0, 5))]
    wrapped = "".join(parts)
    if random.random() < 0.3:
        wrapped = f'<div class="{pick(("wrapper", "page", "container", "site"))}">{wrapped}</div>'
    return f"<html><head><title>{word()}</title></head><body>{wrapped}</body></html>"


def labelled_pages(count: int, seed: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    random = np.random.default_rng(seed)
    pages, labels = [], []
    while len(pages) < count:
        page = blocks(made_page(random))
        if page:
            labels.append(np.array([MARK in block.text for block in page], np.float32))
            pages.append(vectors([Block(b.path, b.text.replace(MARK, ""), b.linked) for b in page]))
    return pages, labels


@lru_cache(maxsize=1)
def trained_labeller() -> Labeller:
    """The labeller, trained on PAGES made pages."""
    random = np.random.default_rng(11)
    labeller = Labeller(random)
    labeller.train(*labelled_pages(PAGES, seed=12), random)
    return labeller
