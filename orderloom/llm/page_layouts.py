"""Synthetic labelled training pages, generated by placing crawl text in random layouts.

Crawl data is unlabelled. Here the label of every block is known because the page is assembled
from parts: an article, with menus, notices, adverts, forms, sidebars and reader comments around
and inside it. The markup varies from semantic tags to descriptive class names to no hints at all,
so the classifier also has to learn from text and context.
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from orderloom.llm.html_blocks import Page, parse_page

# Common CSS class names and semantic HTML tags for each part of a page.
CLASS_NAMES = {
    "article": "article post entry story content main-content post-content entry-content "
    "article-body story-body post-body main text body-text blog-post primary",
    "frame": "page wrapper container row site layout inner wrap col grid outer columns content",
    "header": "header site-header masthead top topbar banner branding logo head",
    "menu": "nav menu navbar navigation main-nav breadcrumb breadcrumbs crumbs pagination pager "
    "links tags toolbar skip-link",
    "sidebar": "sidebar side aside widget rail related related-posts popular recommended trending "
    "secondary complementary more teaser",
    "notice": "cookie cookies cookie-banner consent notice alert gdpr modal popup overlay "
    "disclaimer notification paywall hidden dialog",
    "advert": "ad ads advert advertisement ad-slot sponsor sponsored promo ad-banner adbox",
    "share": "share social sharing share-buttons social-links tools",
    "form": "newsletter subscribe signup search login form contact",
    "comments": "comments comment-list comments-area discussion replies responses thread feedback",
    "comment": "comment reply comment-body user-comment response",
    "footer": "footer site-footer bottom foot colophon copyright legal contentinfo",
}
TAGS = {
    "article": "article article main",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "form": "form",
    "footer": "footer",
}
# Boilerplate phrases for each part of a page.
PHRASES = {
    "menu": "Home|About us|Contact|News|Log in|Next|Previous|Privacy|Terms|Skip to content",
    "sidebar": "Related articles|Most read|Popular posts|You may also like|Categories|Archives",
    "notice": "We use cookies to improve your experience.|Accept all|Please enable JavaScript.|"
    "By using this site you agree to our privacy policy.",
    "advert": "Advertisement|Sponsored|Buy now!|Limited offer:",
    "share": "Share this|Share|Print|Follow us",
    "form": "Subscribe to our newsletter|Search|Your email address|Sign up|Send|Leave a reply",
    "comments": "Comments|Reply|3 comments|2 days ago|wrote:|says:",
    "footer": "©|Copyright 2024|All rights reserved.|Powered by|·",
}

# Prefix that marks article blocks; stripped after the page is parsed.
_ARTICLE_SENTINEL = "\ue000"


def generate_labelled_page(
    words: Sequence[str], rng: Random
) -> tuple[Page, list[bool]]:
    """Generate a random page from ``words``, with a label per block that is true for the article."""
    page = parse_page(_LayoutGenerator(words, rng).page())
    labels = [block.text.startswith(_ARTICLE_SENTINEL) for block in page.blocks]
    blocks = [
        block._replace(text=block.text.lstrip(_ARTICLE_SENTINEL))
        for block in page.blocks
    ]
    return page._replace(blocks=blocks), labels


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: Random):
        self._words, self._random = words, rng
        self._tag_chance = rng.choice([0, 0.7, 1, 1])
        self._name_chance = rng.choice([0, 0.6, 1, 1])
        self._bare_chance = rng.choice([0, 0, 0.9])
        self._phrase_chance = rng.choice([0, 0.3, 0.8])

    def page(self) -> str:
        before = self._some({self._header: 0.6, self._menu: 0.7, self._notice: 0.3})
        before += self._some({self._advert: 0.4, self._form: 0.1, self._sidebar: 0.2})
        after = self._some({self._share: 0.2, self._comments: 0.45, self._advert: 0.2})
        aside = self._some({self._sidebar: 0.45, self._form: 0.2, self._menu: 0.1})
        main = self._frame(self._article() + after, "main")
        footer = self._some({self._footer: 0.85}) + self._some({self._notice: 0.2})
        if self._chance(0.1):
            rows = ([before], self._random.sample([main, aside], 2), [footer])
            cells = ("".join(_wrap_in_tag("td", part) for part in row) for row in rows)
            body = _wrap_in_tag(
                "table", "".join(_wrap_in_tag("tr", row) for row in cells)
            )
        else:
            body = (
                main
                if self._chance(0.05)
                else before + self._frame(main + aside) + footer
            )
        # A page-level wrapper carries no signal, even if it is a form or has a part's class name.
        if self._chance(0.2):
            class_names = " ".join(
                self._random.sample(list(CLASS_NAMES), self._count(4))
            )
            body = f'<div class="has {class_names}">{body}</div>'
        body = _wrap_in_tag("form" if self._chance(0.05) else "", self._frame(body))
        return f"<html><body>{body}</body></html>" if self._chance(0.9) else body

    def _article(self) -> str:
        tag = self._random.choice(["p"] * 6 + ["div"])
        max_words = self._random.choice([12, 60, 150, 400])
        title = self._own("h1", 14) if self._chance(0.8) else ""
        parts = [self._own(tag, max_words)]
        for _ in range(self._count(24) - 1):
            insert_probs = {
                self._feature: 0.2,
                self._advert: 0.04,
                self._sidebar: 0.015,
            }
            parts += [
                self._some(insert_probs | {self._form: 0.01}),
                self._own(tag, max_words),
            ]
        closing_probs = {
            self._share: 0.15,
            self._comments: 0.1,
            self._footer: 0.1,
            self._notice: 0.03,
        }
        body = "".join(parts)
        body = (
            self._part("article", body)
            if self._chance(0.15)
            else self._frame(body, "section")
        )
        title = (
            f"<header>{title}</header>"
            if self._chance(0.15 * self._tag_chance)
            else title
        )
        opening = (
            self._some({self._menu: 0.05}) + title + self._some({self._share: 0.05})
        )
        return self._part("article", opening + body + self._some(closing_probs))

    def _feature(self) -> str:
        """Generate a non-paragraph article element, such as a heading, quote, list or table."""
        outer_tag, row_tag, item_tag, max_words, max_count = self._random.choice(
            [
                ("", "", "h2", 10, 1),
                ("", "", "h3", 10, 1),
                ("", "", "pre", 40, 1),
                ("", "", "blockquote", 50, 1),
                ("blockquote", "", "p", 50, 2),
                ("figure", "", "figcaption", 20, 1),
                ("ul", "", "li", 25, 6),
                ("ol", "", "li", 25, 6),
                ("dl", "", "dd", 25, 4),
                ("table", "tr", "td", 6, 8),
                ("table", "tr", "th", 3, 4),
            ]
        )
        items = self._several(lambda: self._own(item_tag, max_words), max_count)
        return _wrap_in_tag(outer_tag, _wrap_in_tag(row_tag, items))

    def _own(self, tag: str, max_words: int) -> str:
        text = self._text(max_words)
        if self._chance(0.02):
            text = f"{text} {self._text(max_words, self._random.choice(list(PHRASES)))}"
        if max_words > 20 and self._chance(0.15):
            text = f"{text} {self._link(4)} {self._text(max_words)}"
        return _wrap_in_tag(tag, _ARTICLE_SENTINEL + text)

    def _header(self) -> str:
        site_name = self._link(3) if self._chance(0.6) else self._text(3)
        tagline = _wrap_in_tag("p", self._text(12)) if self._chance(0.4) else ""
        logo = _wrap_in_tag(self._random.choice(["h1", "div", ""]), site_name)
        return self._part(
            "header", logo + tagline + self._some({self._menu: 0.5, self._form: 0.15})
        )

    def _menu(self) -> str:
        return self._part("menu", self._links("menu", 3))

    def _share(self) -> str:
        return self._part("share", self._links("share", 2))

    def _sidebar(self) -> str:
        def build_widget() -> str:
            heading = _wrap_in_tag(
                self._random.choice(["h2", "h3", "h4"]), self._text(3, "sidebar")
            )
            teasers = self._several(lambda: _wrap_in_tag("p", self._text(60)), 3)
            entries = self._links("sidebar", 12) if self._chance(0.6) else teasers
            return self._frame(heading + entries)

        return self._part(
            "sidebar", self._several(build_widget, 3) + self._some({self._advert: 0.2})
        )

    def _notice(self) -> str:
        button = (
            _wrap_in_tag("button", self._text(2, "notice")) if self._chance(0.5) else ""
        )
        return self._part(
            "notice", self._loose(self._text(50, "notice")) + button, named=0.8
        )

    def _advert(self) -> str:
        text = self._link(12) if self._chance(0.3) else self._text(60, "advert")
        return self._part("advert", self._loose(text), named=0.95)

    def _form(self) -> str:
        intro = _wrap_in_tag("p", self._text(25, "form")) if self._chance(0.5) else ""
        tags = self._random.sample(
            ["label", "button", "option", "legend"], self._count(3)
        )
        fields = "".join(_wrap_in_tag(tag, self._text(4, "form")) for tag in tags)
        form = _wrap_in_tag("form", intro + fields)
        return self._part("form", form) if self._chance(0.5) else form

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        author_tag = self._random.choice(["", "div", "p", "h4", "footer"])
        has_reply = self._chance(0.4)

        def build_comment() -> str:
            author = (
                _wrap_in_tag(author_tag, self._text(3, "comments"))
                if author_tag
                else ""
            )
            body = self._several(lambda: _wrap_in_tag("p", self._text(120)), 2)
            reply = self._link(1, "comments") if has_reply else ""
            return self._part("comment", author + body + reply, tag)

        heading = _wrap_in_tag(
            self._random.choice(["h2", "h3"]), self._text(2, "comments")
        )
        thread = _wrap_in_tag(
            "ol" if tag == "li" else "", self._several(build_comment, 10)
        )
        outer_tag = self._random.choice(["div", "section"])
        return self._part(
            "comments", heading * self._chance(0.7) + thread, outer_tag, named=0.6
        )

    def _footer(self) -> str:
        lines = self._several(lambda: self._loose(self._text(40, "footer")) + " ", 2)
        return self._part("footer", lines + self._links("menu", 3) * self._chance(0.5))

    def _part(
        self, kind: str, inner_html: str, tag: str = "div", named: float = 0
    ) -> str:
        """Delimit a page part, usually with an element whose tag and class may indicate its kind."""
        is_semantic = kind in TAGS and self._chance(self._tag_chance)
        tag = self._random.choice(TAGS[kind].split()) if is_semantic else tag
        if self._chance(max(named, self._name_chance) * (0.3 if is_semantic else 1)):
            class_name = self._random.choice(CLASS_NAMES[kind].split())
        else:
            class_name = f"{self._random.getrandbits(24):x}" * self._chance(0.3)
        if not class_name and tag == "div" and self._chance(self._bare_chance):
            return f"<hr>{inner_html}<hr>"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _frame(self, inner_html: str, tag: str = "div") -> str:
        """Randomly wrap the HTML in a layout-only container or return it unchanged."""
        if self._chance(0.04):
            return f"<table><tr><td>{inner_html}</td></tr></table>"
        tag = tag if self._chance(self._tag_chance) else "div"
        return self._part("frame", inner_html, tag) if self._chance(0.3) else inner_html

    def _links(self, kind: str, max_words: int) -> str:
        if self._chance(0.3):
            return _wrap_in_tag(
                "div", self._several(lambda: self._link(max_words, kind) + " | ", 8)
            )
        return _wrap_in_tag(
            "ul",
            self._several(lambda: _wrap_in_tag("li", self._link(max_words, kind)), 9),
        )

    def _link(self, max_words: int, kind: str = "") -> str:
        return f'<a href="/">{self._text(max_words, kind)}</a>'

    def _loose(self, text: str) -> str:
        return _wrap_in_tag("p", text) if self._chance(0.5) else text

    def _text(self, max_words: int, kind: str = "") -> str:
        start = self._random.randrange(len(self._words))
        text = escape(" ".join(self._words[start : start + self._count(max_words)]))
        if kind and self._chance(self._phrase_chance):
            phrase = self._random.choice(PHRASES[kind].split("|"))
            return f"{phrase} {text}" if self._chance(0.5) else phrase
        return text

    def _some(self, builder_probs: dict[Callable[[], str], float]) -> str:
        parts = [
            builder() for builder, prob in builder_probs.items() if self._chance(prob)
        ]
        self._random.shuffle(parts)
        return "".join(parts)

    def _several(self, builder: Callable[[], str], max_count: int) -> str:
        return "".join(builder() for _ in range(self._count(max_count)))

    def _count(self, max_count: int) -> int:
        """Sample an integer from 1 to ``max_count``, biased towards small values."""
        return 1 + int(max_count * self._random.random() ** 2)

    def _chance(self, prob: float) -> bool:
        return self._random.random() < prob


def _wrap_in_tag(tag: str, inner_html: str) -> str:
    return f"<{tag}>{inner_html}</{tag}>" if tag else inner_html
