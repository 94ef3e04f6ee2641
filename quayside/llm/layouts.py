"""Synthetic web pages with labelled main text, for training the extractor when no labelled pages exist.

Each page surrounds an article with random menus, notices, adverts, sidebars, forms and comments.
These sections use semantic HTML5 tags, class names or neither, so the model learns to rely on density
and position when attributes are uninformative. The text is filler: no feature depends on the words.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from quayside.llm.dom import HINTS, LABEL_ATTRIBUTE

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore".split()
_WRAPPER_CLASSES = (
    "sidebar-layout",
    "ads-enabled",
    "form",
    "nav-open",
    "content",
    "main",
    *[""] * 18,
)
# Semantic HTML5 tag for each page section.
_SEMANTIC_TAGS = {
    "article": "article",
    "content": "main",
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._semantic = self._random.choice((0.0, 0.5, 1.0))
        self._named = self._random.choice((0.0, 0.6, 1.0, 1.0))

    def page(self) -> str:
        if self._chance(0.04):
            return self._story()
        top = self._some(
            self._notice, self._header, self._menu, self._menu, self._advert, self._form
        )
        article = self._article() if self._chance(0.96) else ""
        main_column = article + self._some(
            self._advert, self._related, self._comments, self._form, share=0.3
        )
        if self._chance(0.5):
            main_column = self._part("content", main_column)
        columns = [
            main_column,
            *(self._sidebar() for _ in range(self._random.choice((0, 0, 1, 1, 2)))),
        ]
        self._random.shuffle(columns)
        middle = "".join(columns)
        if self._chance(0.06):
            middle = f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in columns)}</tr></table>"
        bottom = self._some(self._related, self._notice, share=0.15) + self._some(
            self._footer, share=0.9
        )
        return f"<html><body>{self._wrapped(top + self._wrapped(middle) + bottom)}</body></html>"

    def _chance(self, share: float) -> bool:
        return self._random.random() < share

    def _some(self, *builders: Callable[[], str], share: float = 0.4) -> str:
        return "".join(builder() for builder in builders if self._chance(share))

    def _several(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return " ".join(builder() for _ in range(self._size(min_count, max_count)))

    def _size(self, min_size: int, max_size: int) -> int:
        return int(min_size * ((max_size + 1) / min_size) ** self._random.random())

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(_FILLER_WORDS, k=self._size(min_words, max_words))
        )

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _part(self, hint: str, inner_html: str, force_hint: bool = False) -> str:
        if hint in _SEMANTIC_TAGS and self._chance(self._semantic):
            return f"<{_SEMANTIC_TAGS[hint]}>{inner_html}</{_SEMANTIC_TAGS[hint]}>"
        css_class = (
            self._random.choice(HINTS[hint].split())
            if force_hint or self._chance(self._named)
            else ""
        )
        tag = (
            "p" if css_class and "<" not in inner_html and self._chance(0.3) else "div"
        )
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        """Add random wrapper divs with empty or misleading classes. Some sites wrap a whole page in a form."""
        while self._chance(0.3):
            inner_html = f'<div class="{self._random.choice(_WRAPPER_CLASSES)}">{inner_html}</div>'
        return inner_html

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._several(
                lambda: self._link(max_words) + self._random.choice(("", " |")), 2, 8
            )
        return f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 2, 10)}</ul>"

    def _blurb(self, min_words: int, max_words: int) -> str:
        text = f"{self._words(min_words, max_words)} {self._some(self._link)}"
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _caption(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _menu(self, force_hint: bool = False) -> str:
        return self._part("menu", self._links(2), force_hint)

    def _header(self) -> str:
        tag = self._random.choice(("h1", "div", "div"))
        logo = f"<{tag}>{self._link(3) if self._chance(0.6) else self._words(1, 3)}</{tag}>"
        return self._part(
            "header",
            logo + self._some(lambda: self._blurb(3, 12), self._menu, self._form),
        )

    def _notice(self, force_hint: bool = False) -> str:
        return self._part(
            "notice",
            self._blurb(6, 60) + "<button>OK</button>" * self._chance(0.6),
            force_hint,
        )

    def _advert(self, force_hint: bool = False) -> str:
        return self._part(
            "advert",
            self._link(12) if self._chance(0.3) else self._blurb(1, 50),
            force_hint,
        )

    def _form(self, force_hint: bool = False) -> str:
        fields = self._several(
            lambda: f"<label>{self._words(1, 3)}</label><input>", 1, 3
        )
        return self._part(
            "form",
            self._some(self._caption, lambda: self._blurb(4, 30)) + fields,
            force_hint,
        )

    def _related(self, force_hint: bool = False) -> str:
        def build_teaser() -> str:
            return self._part(
                "article", f"<h3>{self._link(9)}</h3>{self._blurb(8, 35)}"
            )

        listing = (
            self._links(9) if self._chance(0.7) else self._several(build_teaser, 2, 5)
        )
        return self._part("related", self._some(self._caption) + listing, force_hint)

    def _sidebar(self, force_hint: bool = False) -> str:
        extras = self._some(self._related, self._advert, self._form, share=0.25)
        inner_html = (
            self._links(6) + self._some(lambda: self._blurb(8, 60))
            if self._chance(0.7)
            else self._blurb(8, 90)
        )
        return self._part(
            "sidebar", self._some(self._caption) + inner_html + extras, force_hint
        )

    def _comments(self, force_hint: bool = False) -> str:
        has_byline = self._chance(0.7)
        hint = self._random.choice(("comment", "article"))
        has_inner_hint = self._chance(0.3)

        def build_comment() -> str:
            text = self._several(lambda: f"<p>{self._words(4, 120)}</p>", 1, 2)
            text = f'<div class="content">{text}</div>' if has_inner_hint else text
            return self._part(
                hint,
                (
                    f"<div>{self._link()} {self._words(2, 4)}</div>{text}"
                    if has_byline
                    else text
                ),
            )

        inner_html = (
            self._some(self._caption, share=0.7)
            + self._several(build_comment, 1, 12)
            + self._some(self._form)
        )
        return self._part("comment", inner_html, force_hint or not has_byline)

    def _footer(self, force_hint: bool = False) -> str:
        copyright_sign = "&copy; " * self._chance(0.6)
        return self._part(
            "footer",
            self._some(lambda: self._links(3)) + copyright_sign + self._blurb(3, 60),
            force_hint,
        )

    def _paragraph(self, max_words: int) -> str:
        if self._chance(0.03):
            return self._link(max_words)
        text = self._words(1 if self._chance(0.3) else min(max_words, 15), max_words)
        while self._chance(0.2):
            text += f" {self._link(5)} {self._words(1, 20)}"
        return text

    def _story(self) -> str:
        """Generate the article body. Inline boilerplate always gets a tag or class hint, as nothing else identifies it."""
        max_words = self._size(12, 400)
        tag = self._random.choice(("p", "p", "p", "p", "p", "div"))
        wrappers = self._random.sample(
            ("div", "section"), self._random.choice((0, 0, 0, 0, 0, 0, 1, 2))
        )
        advert_probability = self._random.choice((0, 0, 0, 0.1, 0.8))

        def build_labelled(tag_name: str, inner_html: str) -> str:
            markup = f"<{tag_name} {LABEL_ATTRIBUTE}>{inner_html}</{tag_name}>"
            for wrapper in wrappers:
                markup = f"<{wrapper}>{markup}</{wrapper}>"
            return markup + self._some(
                lambda: self._advert(True), share=advert_probability
            )

        def build_row() -> str:
            return f"<tr>{self._several(lambda: f'<td>{self._words(1, 5)}</td>', 2, 3)}</tr>"

        def build_block() -> str:
            if self._chance(0.78):
                return build_labelled(tag, self._paragraph(max_words))
            return self._random.choice(
                (
                    lambda: build_labelled("h2", self._words(1, 9))
                    + build_labelled(tag, self._paragraph(max_words)),
                    lambda: build_labelled("h2", self._words(1, 9))
                    + build_labelled(tag, self._paragraph(max_words)),
                    lambda: build_labelled(
                        "ul",
                        self._several(lambda: f"<li>{self._paragraph(20)}</li>", 2, 6),
                    ),
                    lambda: build_labelled("blockquote", self._blurb(4, 60)),
                    lambda: build_labelled("pre", self._words(2, 80)),
                    lambda: build_labelled("table", self._several(build_row, 1, 4)),
                    lambda: build_labelled(
                        "figure", f"<img><figcaption>{self._words(3, 20)}</figcaption>"
                    ),
                    lambda: f"<section>{build_labelled('h2', self._words(1, 9))}{self._several(build_block, 1, 4)}</section>",
                    lambda: self._random.choice(
                        (self._advert, self._sidebar, self._related, self._notice)
                    )(True),
                )
            )()

        if self._chance(0.06):
            return build_labelled(
                "div", self._several(lambda: self._paragraph(max_words) + "<br>", 3, 12)
            )
        return build_labelled(tag, self._paragraph(max_words)) + self._some(
            lambda: self._several(build_block, 1, 30), share=0.9
        )

    def _article(self) -> str:
        title = f"<h1 {LABEL_ATTRIBUTE}>{self._link(14) if self._chance(0.1) else self._words(1, 14)}</h1>"
        title *= self._chance(0.9)
        if title and self._chance(0.15):
            title = self._part("header", title)
        body = self._story()
        if self._chance(0.3):
            body = f'<div class="{self._random.choice(("", "entry-content", "text"))}">{body}</div>'
        extras = (self._related, self._footer, self._form, self._menu, self._comments)
        inner_html = (
            title
            + body
            + "".join(extra(True) for extra in extras if self._chance(0.12))
        )
        if self._chance(0.04):
            misleading_class = self._random.choice(
                ("comments-open", "sponsored", "paywall", "share-enabled")
            )
            return f'<article class="{misleading_class}">{inner_html}</article>'
        return self._part("article", inner_html)


def compose_page(seed: int) -> str:
    """Generate a page with its main text labelled. The output is deterministic for a given seed."""
    return _PageGenerator(seed).page()
