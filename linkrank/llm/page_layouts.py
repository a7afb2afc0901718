"""Synthetic labelled pages for training a content extractor on layouts that a crawl provides no labels for.

Pages are generated randomly with placeholder text. Their components are marked with semantic tags, marked with
descriptive class names, or left unmarked.
"""

import random
from collections.abc import Iterator
from itertools import batched
from string import ascii_lowercase

from linkrank.llm.html_blocks import parse_leaf_blocks

# Maps each page component to its semantic tag and common class names.
_LAYOUT_COMPONENTS = {
    "article": (
        "article",
        ["post", "entry-content", "article-body", "story", "content"],
    ),
    "main": ("main", ["main", "content"]),
    "header": ("header", ["header", "masthead", "topbar"]),
    "menu": ("nav", ["nav", "menu", "breadcrumbs"]),
    "sidebar": ("aside", ["sidebar", "widget", "related"]),
    "footer": ("footer", ["footer", "legal"]),
    "notice": (None, ["cookie-notice", "banner", "alert"]),
    "advert": (None, ["ad", "sponsored", "promo"]),
    "comments": (None, ["comments", "discussion"]),
    "comment": ("article", ["comment", "comment-body", "item", "post"]),
}


def generate_synthetic_pages(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[int]]]:
    """Yield ``html, main_blocks`` for each page, where ``main_blocks`` lists the indices of the article's leaf blocks."""
    for page_no in range(count):
        generator = _PageGenerator(random.Random(f"{seed}:{page_no}"))
        html = generator.page()
        yield html, [
            index
            for index, block in enumerate(parse_leaf_blocks(html))
            if block.text in generator.article_texts
        ]


class _PageGenerator:
    def __init__(self, chance: random.Random):
        self.article_texts: set[str] = set()
        self._chance = chance
        self._inside_article = False
        self._style = chance.choice(["semantic", "named", "named", "bare", "bare"])
        self._lexicon = [
            "".join(chance.choices(ascii_lowercase, k=chance.randint(2, 9)))
            for _ in range(60)
        ]

    def page(self) -> str:
        top = self._some(
            {self._notice: 0.4, self._header: 0.7, self._menu: 0.8, self._advert: 0.3}
        )
        after_article = {
            self._advert: 0.3,
            self._menu: 0.3,
            self._teasers: 0.2,
            self._comments: 0.5,
            self._form: 0.3,
        }
        main_column = self._article() + self._some(after_article)
        columns = [
            self._part("main", main_column) if self._maybe(0.4) else main_column,
            self._some({self._sidebar: 0.6}),
        ]
        self._chance.shuffle(columns)
        bottom = self._some({self._footer: 0.9, self._notice: 0.2})
        if self._style == "bare" and self._maybe(0.35):
            return f"<html><body><table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        return f"<html><body>{self._wrapped(top + self._wrapped(''.join(columns)) + bottom)}</body></html>"

    def _article(self) -> str:
        tag = self._chance.choice(["p"] * 6 + ["div"])
        body = [
            self._passage(tag)
            for _ in range(self._chance.choice([1, 1, 2, 3, 5, 8, 14]))
        ]
        if self._maybe(0.08):
            lines = self._kept(" | ".join(self._prose(80) for _ in body))
            self.article_texts.add(lines.replace(" | ", " "))
            body = [lines.replace(" | ", "<br><br>")]
        elif self._maybe(0.3):
            sections = (
                "".join(passages)
                for passages in batched(body, self._chance.randint(1, 3))
            )
            wrapper_tag = self._chance.choice(["section", "div"])
            body = [
                f"<{wrapper_tag}>{self._wrapped(section)}</{wrapper_tag}>"
                for section in sections
            ]
        self._inside_article = True
        if self._style != "bare":
            for builder, probability in (
                (self._advert, 0.5),
                (self._sidebar, 0.15),
                (self._form, 0.1),
            ):
                body.insert(
                    self._chance.randint(0, len(body)),
                    self._some({builder: probability}),
                )
            body.append(self._some({self._footer: 0.1, self._comments: 0.15}))
        body.insert(self._chance.randint(0, len(body)), self._some({self._menu: 0.2}))
        if self._maybe(0.1):
            comments = "".join(
                f"<p>{self._prose(70)}</p>" for _ in range(self._chance.randint(1, 4))
            )
            body.append(f"<section><h2>Comments</h2>{comments}</section>")
        heading_level = self._chance.choice([1] * 7 + [2])
        headline = (
            f"<h{heading_level}>{self._kept(self._words(2, 12))}</h{heading_level}>"
            if self._maybe(0.9)
            else ""
        )
        if self._style != "bare" and self._maybe(0.3):
            headline = self._part(
                "header",
                headline + self._chance.choice([f"<p>{self._words(2, 5)}</p>", ""]),
            )
        self._inside_article = False
        if self._maybe(0.15):
            return headline + self._part("article", "".join(body))
        return self._part("article", headline + self._wrapped("".join(body)))

    def _passage(self, tag: str) -> str:
        words = self._kept(
            self._prose(self._chance.choice([4, 20, 60, 120, 200]))
        ).split()
        if len(words) > 5 and self._maybe(0.3):
            words[2:4] = [f'<a href="#">{" ".join(words[2:4])}</a>']
        paragraph = f"<{tag}>{' '.join(words)}</{tag}>"
        heading = f"<h2>{self._kept(self._words(2, 8))}</h2>"
        items = [self._kept(self._prose(15)) for _ in range(self._chance.randint(2, 4))]
        variants = [
            heading + paragraph,
            f"<section>{heading}{paragraph}</section>",
            f"{paragraph}<blockquote>{items[0]}</blockquote>",
            f"{paragraph}<blockquote><p>{items[0]}</p></blockquote>",
            f"{paragraph}<pre>{items[0]}</pre>",
            f"{paragraph}<figure><img><figcaption>{items[0]}</figcaption></figure>",
            f"{paragraph}<ul>{''.join(f'<li>{item}' for item in items)}</ul>",
            f"{paragraph}<ol>{''.join(f'<li>{item}' for item in items)}</ol>",
            f"{paragraph}<table><tr>{''.join(f'<td>{item}' for item in items)}</table>",
        ]
        return self._chance.choice(variants) if self._maybe(0.3) else paragraph

    def _header(self) -> str:
        tag = self._chance.choice(["div", "h1", "h2", "p"])
        site_name = self._link() if self._maybe(0.7) else self._words(1, 3)
        tagline = f"<p>{self._prose(12)}</p>" if self._maybe(0.5) else ""
        return self._part(
            "header",
            f"<{tag}>{site_name}</{tag}>{tagline}{self._some({self._menu: 0.4})}",
        )

    def _menu(self) -> str:
        links = [self._link() for _ in range(self._chance.randint(2, 7))]
        link_list = f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self._part("menu", link_list if self._maybe(0.6) else " | ".join(links))

    def _sidebar(self) -> str:
        teasers = "".join(
            f"<p>{self._prose(30)} {self._link()}</p>"
            for _ in range(self._chance.randint(0, 2))
        )
        return self._part(
            "sidebar",
            f"<h3>{self._words(1, 3)}</h3>{self._some({self._menu: 0.7})}{teasers}",
        )

    def _teasers(self) -> str:
        teasers = (
            f"<h3>{self._link()}</h3><p>{self._prose(30)}</p>"
            for _ in range(self._chance.randint(1, 3))
        )
        return f"<section>{''.join(self._part('comment', teaser) for teaser in teasers)}</section>"

    def _comments(self) -> str:
        entries, is_flat = [], self._maybe(0.3)
        for _ in range(self._chance.randint(1, 6)):
            author = self._chance.choice(
                [self._link(), self._words(1, 2), f"{self._words(1, 2)} says:", ""]
            )
            reply_link = '<a href="#">Reply</a>' if self._maybe(0.4) else ""
            comment_body = f"<p>{self._prose(70)}</p>"
            entries.append(
                comment_body
                if is_flat
                else self._part(
                    "comment", f"<div>{author}</div>{comment_body}{reply_link}"
                )
            )
        title = self._chance.choice(
            [
                "<h2>Comments</h2>",
                "<h3>Comments</h3>",
                f"<h3>{self._words(1, 2)}</h3>",
                "",
            ]
        )
        return self._part("comments", title + "".join(entries))

    def _notice(self) -> str:
        text = self._chance.choice(["We use cookies. ", ""]) + self._prose(30)
        return self._part(
            "notice",
            self._loose(text) + self._chance.choice(["<button>OK</button>", ""]),
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._loose(
                self._chance.choice([self._prose(30), self._link(), "Advertisement"])
            ),
        )

    def _form(self) -> str:
        return f"<form><p>{self._prose(20)}</p><label>{self._words(1, 2)}</label><input><button>Send</button></form>"

    def _footer(self) -> str:
        text = self._chance.choice(["&copy; ", "&copy; ", ""]) + self._prose(25)
        return self._part("footer", self._some({self._menu: 0.4}) + self._loose(text))

    def _part(self, component: str, inner_html: str) -> str:
        tag, class_names = _LAYOUT_COMPONENTS[component]
        # Inside an article, an unmarked component would be indistinguishable from the article text.
        styles = (
            ["semantic", "named"]
            if self._inside_article
            else ["semantic", "named", "bare", "bare"]
        )
        style = self._style if self._maybe(0.75) else self._chance.choice(styles)
        if (
            style == "semantic"
            and tag
            and (component != "comment" or self._style != "bare")
        ):
            return f"<{tag}>{inner_html}</{tag}>"
        return (
            f"<div>{inner_html}</div>"
            if style == "bare"
            else f'<div class="{self._chance.choice(class_names)}">{inner_html}</div>'
        )

    def _some(self, builder_probabilities: dict) -> str:
        return "".join(
            builder()
            for builder, probability in builder_probabilities.items()
            if self._maybe(probability)
        )

    def _wrapped(self, inner_html: str) -> str:
        return f"<div>{inner_html}</div>" if self._maybe(0.35) else inner_html

    def _loose(self, text: str) -> str:
        return f"<p>{text}</p>" if self._maybe(0.5) else text

    def _link(self) -> str:
        return f'<a href="#">{self._words(1, self._chance.choice([2, 2, 8]))}</a>'

    def _prose(self, max_words: int) -> str:
        return self._words(1 + max_words // 5, max_words) + self._chance.choice(
            [".", ".", ".", ".", ""]
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._chance.choices(
                self._lexicon, k=self._chance.randint(min_words, max_words)
            )
        )

    def _kept(self, text: str) -> str:
        """Record ``text`` as article content, capitalized to distinguish it from identical filler elsewhere on the page."""
        self.article_texts.add(text.capitalize())
        return text.capitalize()

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability
