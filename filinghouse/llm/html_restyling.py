"""Augment training data by rendering page text in synthetic site layouts.

Training pages often come from a few sites, so a model trained only on them overfits to those
layouts. A synthetic page has known main text plus randomly placed menus, notices, ads, sidebars,
comments and forms, which are marked by semantic tags, by class names or not at all.
"""

import random
from collections.abc import Callable, Sequence
from html import escape

_SEMANTIC, _CLASSES, _UNNAMED = range(3)


def generate_page(words: Sequence[str], seed: int) -> tuple[str, str]:
    """Generate a page by sampling from ``words`` and return its HTML and main text."""
    generator = _PageGenerator(words or ["text"], random.Random(seed))
    html = generator.body()
    return html, "\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self.main_blocks: list[str] = []
        self._words = words
        self._draws = rng
        self._written = 0
        self._style = rng.choice(
            [_SEMANTIC, _SEMANTIC, _CLASSES, _CLASSES, _UNNAMED, _UNNAMED]
        )
        self._titled = self._chance(0.85)

    def body(self) -> str:
        main_column = self._article() + self._some(self._teasers)
        # Many sites mark up the article but leave most surrounding elements unmarked.
        self._style = _UNNAMED if self._chance(0.25) else self._style
        main_column += self._some(self._comments, self._related, self._advert)
        if self._chance(0.5):
            main_column = self._box(
                "main", "content", self._some(self._menu) + main_column
            )
        columns = [main_column, self._some(self._sidebar)]
        self._draws.shuffle(columns)
        columns = (
            f"<div>{''.join(columns)}</div>" if self._chance(0.5) else "".join(columns)
        )
        top_html = self._some(self._notice, self._header, self._menu, self._advert)
        return f"<body>{top_html}{columns}{self._some(self._form, self._footer, self._notice)}</body>"

    def _article(self) -> str:
        title = self._main("h1", 1, 12) if self._titled else ""
        if self._style != _UNNAMED and self._chance(0.2):
            title = self._box("header", "entry-header", title)
        sections = [self._section() for _ in range(self._draws.choice([1, 1, 1, 2, 3]))]
        if len(sections) > 1 or self._chance(0.3):
            sections = [f"<div>{section}</div>" for section in sections]
        boilerplate = self._some(self._comments, self._menu, self._footer) * (
            self._style != _UNNAMED
        )
        return self._box("article", "post", title + "".join(sections) + boilerplate)

    def _section(self) -> str:
        tag = "div" if self._chance(0.15) else "p"
        # An article shorter than the surrounding boilerplate can only be identified by its markup.
        is_short = self._style != _UNNAMED and self._chance(0.3)
        blocks = [self._main(tag, 1, 6) if is_short else self._main(tag, 40, 120)]
        for _ in range(
            self._draws.randint(0, 2) if is_short else self._draws.randint(1, 5)
        ):
            random_value = self._draws.random()
            if random_value < 0.12:
                blocks.append(self._main("h2", 1, 8))
            elif random_value < 0.2:
                blocks.append(
                    f"<ul>{''.join(self._main('li', 1, 15) for _ in range(3))}</ul>"
                )
            elif random_value < 0.24:
                cells = "".join(self._main("td", 1, 4) for _ in range(3))
                blocks.append(f"<table><tr>{cells}</tr></table>")
            elif random_value < 0.3:
                blocks.append(f"<blockquote>{self._main('p', 3, 30)}</blockquote>")
            elif random_value < 0.36:
                blocks.append(self._related())
            elif random_value < 0.5 and self._style != _UNNAMED:
                blocks.append(
                    self._draws.choice([self._advert, self._sidebar, self._form])()
                )
            else:
                blocks.append(self._main(tag, 1, self._draws.choice([4, 30, 90])))
        return "".join(blocks)

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._text(
            min_words, max_words, ends=0.85 if tag in ("p", "div") else 0.3
        )
        self.main_blocks.append(text)
        words = escape(text).split()
        if len(words) > 3 and self._chance(0.25):
            num_link_words = self._draws.randint(1, len(words) // 2)
            words[:num_link_words] = [
                f'<a href="/">{" ".join(words[:num_link_words])}</a>'
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _header(self) -> str:
        site_name = (
            f"<h1>{self._link(3)}</h1>"
            if self._chance(0.3)
            else self._other("div", 1, 8)
        )
        return self._box("header", "header", site_name + self._some(self._menu))

    def _menu(self) -> str:
        return self._box("nav", "menu", self._links(2))

    def _related(self) -> str:
        return self._box("aside", "related", self._other("h3", 1, 3) + self._links(12))

    def _teasers(self) -> str:
        teaser = f"<article><h3>{self._link(8)}</h3>{self._other('p', 5, 30)}</article>"
        return teaser * (self._style == _SEMANTIC and self._titled)

    def _sidebar(self) -> str:
        teasers = self._other("h3", 1, 4) + self._other("p", 5, 35)
        return self._box(
            "aside", "sidebar", teasers + self._links(8) * self._chance(0.6)
        )

    def _comments(self) -> str:
        max_words = 30 if self._style == _UNNAMED and not self._titled else 100
        posts = (
            f"<div>{self._other('div', 1, 4)}{self._other('p', 3, max_words)}</div>"
            for _ in range(self._draws.randint(1, 3))
        )
        return self._box("div", "comments", self._other("h3", 1, 3) + "".join(posts))

    def _advert(self) -> str:
        return self._box(
            "div", "ad", self._other(self._draws.choice(["p", "span"]), 2, 25)
        )

    def _notice(self) -> str:
        return self._box(
            "div", "notice", self._other(self._draws.choice(["p", "span"]), 8, 35)
        )

    def _form(self) -> str:
        return (
            f"<form>{self._other('p', 3, 20)}{self._other('label', 1, 3)}<input></form>"
        )

    def _footer(self) -> str:
        note = self._other(
            self._draws.choice(["p", "span"]), 3, 25, "© " * self._chance(0.5)
        )
        return self._box("footer", "footer", note + self._links(2) * self._chance(0.5))

    def _box(self, tag: str, class_name: str, inner_html: str) -> str:
        if self._style == _SEMANTIC and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        return (
            f'<div class="{class_name * (self._style != _UNNAMED)}">{inner_html}</div>'
        )

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._draws.randint(1, 4))]
        if self._chance(0.3):
            return f"<p>{' | '.join(links)}</p>"
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{escape(self._text(1, max_words, ends=0.1))}</a>'

    def _other(self, tag: str, min_words: int, max_words: int, prefix: str = "") -> str:
        text = self._text(min_words, max_words, ends=0.85 if max_words > 10 else 0.2)
        return f"<{tag}>{prefix}{escape(text)}</{tag}>"

    def _text(self, min_words: int, max_words: int, ends: float) -> str:
        """Generate random text, with a counter suffix that makes it unique within the page."""
        self._written += 1
        words = self._draws.choices(
            self._words, k=self._draws.randint(min_words, max_words)
        )
        return f"{' '.join(words)}{self._written}{'.' * self._chance(ends)}"

    def _some(self, *renderers: Callable[[], str]) -> str:
        return "".join(render() for render in renderers if self._chance(0.45))

    def _chance(self, probability: float) -> bool:
        return self._draws.random() < probability
