"""Synthetic training pages for an unlabelled crawl, built by filling random site layouts with its words.

Layouts use semantic elements, descriptive class names or plain divs, so that a classifier learns to use
markup when it is available and fall back on text structure otherwise.
"""

from collections.abc import Callable, Mapping, Sequence
from html import escape
from random import Random

from pulseloom.llm.dom import HINT_WORDS, LABEL_ATTRIBUTE


class SyntheticPageGenerator:
    """Generates a random labelled page. Output is deterministic for the given words and seed."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = words or ["text"]
        self._random = Random(seed)
        self._is_semantic = self._chance(0.55)
        self._naming = self._random.choice([0.0, 0.7, 1.0, 1.0, 1.0])
        self._clutter = self._random.choices([1.0, 0.4, 0.0], [16, 3, 1])[0]
        self._paragraph_tag = "p" if self._chance(0.9) else "div"
        self._paragraph_words = self._random.choice([4, 15, 40, 80, 200])

    def page(self) -> str:
        """Return the page HTML with its main text elements labelled."""
        if self._chance(0.02):
            text = self._text(self._paragraph_words * self._random.choice([1, 5]))
            return f"<body {LABEL_ATTRIBUTE}>{self._some({self._menu: 0.4})}{text}{self._some({self._footer: 0.4})}"
        before = self._some(
            {self._header: 0.6, self._menu: 0.7, self._notice: 0.3, self._advert: 0.5}
        )
        after = self._some(
            {self._sidebar: 0.2, self._advert: 0.3, self._form: 0.25, self._notice: 0.2}
        )
        has_comments = self._chance(0.45 * self._clutter)
        comments_inside = self._chance(0.3)
        main_column = self._article(
            self._comments() if has_comments and comments_inside else ""
        )
        main_column += self._some({self._advert: 0.15, self._links: 0.25})
        main_column += self._comments() if has_comments and not comments_inside else ""
        if self._chance(0.4):
            main_column = self._box(
                self._some({self._menu: 0.2}) + main_column, "main", "content"
            )
        columns = [
            main_column,
            *[self._some({self._sidebar: prob}) for prob in (0.55, 0.25)],
        ]
        self._random.shuffle(columns)
        if self._chance(0.07):
            columns = [
                "<table><tr>",
                *[f"<td>{cell}</td>" for cell in columns],
                "</tr></table>",
            ]
        body = (
            before
            + self._wrapped("".join(columns))
            + after
            + self._some({self._footer: 0.85})
        )
        if self._chance(0.04):
            body = self._element("form", f"<input>{body}")
        return f"<html><body>{self._wrapped(body)}</body></html>"

    def _article(self, comments: str) -> str:
        headline = (
            self._own("h1" if self._chance(0.9) else "h2", 14)
            if self._chance(0.9)
            else ""
        )
        if headline and self._chance(0.15):
            headline = self._box(
                headline + self._box(self._text(8), "div", "social", 1.0),
                "header",
                "header",
            )
        if self._chance(0.06):
            lines = "<br>".join(
                self._text(self._paragraph_words)
                for _ in range(self._random.randint(1, 9))
            )
            return self._box(headline + lines + comments, "article", "content").replace(
                ">", f" {LABEL_ATTRIBUTE}>", 1
            )
        blocks = [self._own(self._paragraph_tag, self._paragraph_words)]
        for _ in range(self._random.choice([0, 1, 2, 4, 7, 12, 25])):
            blocks.append(self._content_block())
            blocks.append(
                self._some(
                    {
                        self._advert: 0.04,
                        self._links: 0.02,
                        self._form: 0.01,
                        self._notice: 0.01,
                    }
                )
            )
        body = "".join(blocks)
        if self._chance(0.3):
            body = self._box(body, "section", "content")
        boilerplate = self._some(
            {
                self._links: 0.15,
                self._footer: 0.08,
                self._sidebar: 0.05,
                self._form: 0.05,
            }
        )
        if self._chance(0.08):
            return headline + body + comments
        return self._box(headline + body + boilerplate + comments, "article", "content")

    def _content_block(self) -> str:
        kind = self._random.choices(
            ["text", "h2", "list", "table", "quote", "pre", "part"],
            [30, 3, 2, 1, 1, 1, 1],
        )[0]
        item_range = range(self._random.randint(2, 5))
        if kind == "list":
            return f"<ul>{''.join(self._own('li', 20) for _ in item_range)}</ul>"
        if kind == "table":
            rows = [
                f"<tr>{self._own('td', 8)}{self._own('td', 8)}</tr>" for _ in item_range
            ]
            return f"<table>{''.join(rows)}</table>"
        if kind == "quote":
            return f"<blockquote>{self._own('p', 50)}</blockquote>"
        if kind == "part":
            paragraphs = "".join(
                self._own("p", self._paragraph_words) for _ in item_range
            )
            return f"<section>{self._own('h2', 8)}{paragraphs}</section>"
        return (
            self._own(self._paragraph_tag, self._paragraph_words)
            if kind == "text"
            else self._own(kind, 10)
        )

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "p", "h1"])
        site_name = self._element(
            tag, self._link(4) if self._chance(0.6) else self._text(4)
        )
        tagline = self._element("p", self._text(14)) if self._chance(0.4) else ""
        return self._box(
            site_name + tagline + self._some({self._menu: 0.5, self._form: 0.15}),
            "header",
            "header",
        )

    def _menu(self) -> str:
        return self._box(self._link_list(2), "nav", "menu")

    def _links(self) -> str:
        return self._box(
            self._heading() + self._link_list(9),
            "aside",
            self._random.choice(["side", "social"]),
        )

    def _sidebar(self) -> str:
        widgets = self._some({self._teaser: 0.6, self._links: 0.6, self._advert: 0.3})
        return self._box(widgets or self._prose(50), "aside", "side")

    def _teaser(self) -> str:
        tag = "article" if self._is_semantic and self._chance(0.3) else "div"
        return self._element(tag, self._element("h3", self._link(8)) + self._prose(45))

    def _advert(self) -> str:
        link = self._link(6) if self._chance(0.4) or not self._naming else ""
        return self._box(self._prose(35) + link, "div", "advert")

    def _notice(self) -> str:
        button = "<button>OK</button>" if self._chance(0.5) or not self._naming else ""
        return self._box(self._prose(45) + button, "div", "notice")

    def _form(self) -> str:
        return self._element(
            "form", f"{self._heading()}{self._prose(20)}<input><button>OK</button>"
        )

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article", "p"])
        max_words = self._random.choice([15, 60, 150])
        entries = []
        for _ in range(self._random.randint(1, 6)):
            author = (
                self._element("div", self._link(2))
                if self._chance(0.6) or not self._naming
                else ""
            )
            entry = (
                self._text(max_words) if tag == "p" else author + self._prose(max_words)
            )
            entries.append(self._box(entry, tag, "comment", self._naming * 0.7))
        thread = self._heading() + "".join(entries) + self._some({self._form: 0.3})
        return self._box(thread, "section", "comment", self._naming)

    def _footer(self) -> str:
        return self._box(
            self._prose(30) + (self._link_list(3) if self._chance(0.5) else ""),
            "footer",
            "footer",
        )

    def _wrapped(self, inner_html: str) -> str:
        for _ in range(self._random.choice([0, 0, 0, 1, 1, 2, 4])):
            hint = self._random.choices(
                ["content", "side", "advert", "menu"], [12, 2, 1, 1]
            )[0]
            inner_html = self._box(inner_html, "div", hint, self._naming / 4)
        return inner_html

    def _box(
        self,
        inner_html: str,
        semantic_tag: str,
        hint: str,
        class_prob: float | None = None,
    ) -> str:
        tag = semantic_tag if self._is_semantic and self._chance(0.9) else "div"
        if class_prob is None:
            class_prob = self._naming if tag == "div" else self._naming / 2
        class_attr = (
            f' class="{self._random.choice(HINT_WORDS[hint].split())}"'
            if self._chance(class_prob)
            else ""
        )
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def _own(self, tag: str, max_words: int) -> str:
        text = self._text(max_words)
        if self._chance(0.15):
            text += f" {self._link(5)} {self._text(max_words)}"
        return f"<{tag} {LABEL_ATTRIBUTE}>{text}</{tag}>"

    def _link_list(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(1, 7))]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        )

    def _heading(self) -> str:
        return (
            self._element(self._random.choice(["h2", "h3"]), self._text(4))
            if self._chance(0.5)
            else ""
        )

    def _prose(self, max_words: int) -> str:
        if self._chance(0.4):
            return self._text(max_words)
        return "".join(
            self._element("p", self._text(max_words))
            for _ in range(self._random.choice([1, 1, 1, 2, 3]))
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._text(max_words)}</a>'

    def _text(self, max_words: int) -> str:
        return escape(
            " ".join(
                self._random.choices(self._words, k=self._random.randint(1, max_words))
            )
        )

    def _some(self, builder_probs: Mapping[Callable[[], str], float]) -> str:
        """Build each fragment with its probability, scaled by the clutter level, and join them in random order."""
        fragments = [
            builder()
            for builder, prob in builder_probs.items()
            if self._chance(prob * self._clutter)
        ]
        self._random.shuffle(fragments)
        return "".join(fragments)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _element(tag: str, inner_html: str) -> str:
        return f"<{tag}>{inner_html}</{tag}>"
