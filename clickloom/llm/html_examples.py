"""Synthetic labelled pages for bootstrapping the extraction model until real labelled data is available.

Each page is generated from a seed: main content (the story) made of pseudo-words, in one of many layouts, surrounded by
typical boilerplate. As on real sites, boilerplate may have descriptive, arbitrary or missing class names and may be
longer than the main content, whose own wrappers may have boilerplate-like class names.
"""

import random
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.tasks import map_partitions

SYNTHETIC_PAGE_COUNT = 6_000

_PAGES_PER_TASK = 1_100

# Maps each boilerplate kind to its semantic tags, common class name keywords and typical captions.
_BOILERPLATE = {
    "menu": (
        "nav menu",
        "breadcrumb breadcrumbs menu nav navbar navigation pagination pager tabs tags toolbar",
        "Menu",
    ),
    "header": (
        "header",
        "banner branding header logo masthead topbar",
        "Skip to content|Sign in",
    ),
    "footer": (
        "footer",
        "colophon contentinfo copyright foot footer legal",
        "All rights reserved|© 2020|Contact us",
    ),
    "sidebar": (
        "aside",
        "aside complementary rail side sidebar widget widgets",
        "About|About me|Archives|Categories",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement adverts promo sponsor sponsored",
        "Advertisement|Sponsored",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies gdpr modal notice overlay paywall popup",
        "We use cookies",
    ),
    "form": (
        "form",
        "login newsletter search signup subscribe",
        "Subscribe|Newsletter|Search|Sign up|Leave a reply",
    ),
    "sharing": ("aside", "share sharing social", "Share|Share this|Follow us"),
    "teasers": (
        "aside",
        "popular recommended related teaser teasers trending",
        "Related|Related articles|Read more",
    ),
    "comments": (
        "aside",
        "comment comments discussion disqus replies reply responses",
        "Comments|3 comments|Replies",
    ),
}
_NAME_PREFIXES = "article bottom entry global inline left main page post primary reader right site top user".split()
_NAME_SUFFIXES = "area bar block box container content inner item links list panel section slot wrap wrapper".split()
_MAIN_CONTENT_NAMES = """
    article articleBody article-body blog body column container content entry entry-content hentry inner main
    main-content page post post-body post-content row story story-text text wrap wrapper
""".split()
_TEXT_NAMES = "caption dropcap highlight intro lead note paragraph quote subtitle summary title".split()
_WORDS = list(
    map(
        "".join,
        product("an be con de er for ing ka lu ment pre tion".split(), repeat=4),
    )
)


def generate_synthetic_pages(
    spark: SparkSession, count: int = SYNTHETIC_PAGE_COUNT
) -> DataFrame:
    """Generate a DataFrame of synthetic pages with their `html` and expected extracted `text`."""

    def generate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            pages = list(map(labelled_page, batch["id"].to_pylist()))
            yield [[html for html, _ in pages], [text for _, text in pages]]

    seeds_df = spark.range(count, numPartitions=count // _PAGES_PER_TASK + 1)
    return map_partitions(seeds_df, generate_partition, "html string, text string")


def labelled_page(seed: int) -> tuple[str, str]:
    writer = _PageWriter(seed)
    return writer.page(), "\n".join(writer.story_lines)


class _PageWriter(random.Random):
    """Generates one page. Text produced by `_line` is recorded in `story_lines` as the expected main content."""

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.story_lines: list[str] = []
        self._marked = self._odds(0.5)
        self._is_outside = False

    def page(self) -> str:
        if self._odds(0.03):
            return self.choice(["{}", "<p>{}</p>", "<div>{}</div>"]).format(
                self._line(1, self.choice([4, 60]))
            )
        if self._odds(0.06):
            return self._furniture(self.choice(["menu", "header"]))
        body = "" if self._odds(0.04) else self._story()
        for _ in range(self.choice([0, 0, 1, 1, 2])):
            before = self._some(0.1, "menu advert sidebar teasers")
            body = self._wrapped(
                before
                + body
                + self._some(0.25, "sharing comments teasers sidebar advert form")
            )
        before = self._some(0.45, "notice header menu advert") + self._some(
            0.08, "form sidebar"
        )
        if self.story_lines and self._marked and self._odds(0.15):
            unclosed_div = self._furniture(
                self.choice(["menu", "advert", "header"]), "div"
            ).removesuffix("</div>")
            before += unclosed_div
        after = self._some(0.25, "comments teasers sidebar advert menu notice")
        return before + body + after + self._some(0.7, "footer")

    def _story(self) -> str:
        is_short = self._odds(0.3 if self._marked else 0.1)
        level = self.choice("1111223")
        has_title = self._odds(0.75) or (is_short and not self._marked)
        title = (
            f"<h{level}>{self._line(1, 10, links=0 if is_short else 0.15)}</h{level}>"
            if has_title
            else ""
        )
        if title and self._odds(0.25):
            tag = self.choice(["header", "div", "hgroup"])
            subtitle = f"<p>{self._line(4, 25)}</p>" if self._odds(0.4) else ""
            name = self.choice(
                ["", "entry-header", "post-title", "article-head", "headline"]
            )
            title = self._element(tag, title + subtitle, name)
        if is_short:
            lines = range(self.randint(not (has_title and self._marked), 3))
            body = "".join(
                f"{self._insert(0.25)}<p>{self._line(1, 7)}</p>" for _ in lines
            )
        else:
            body = self._flow() if self._odds(0.9) else f"<p>{self._line(12, 60)}</p>"
        if self._odds(0.35):
            body = self._wrapped(body)
        content = title + self._some(0.06, "sharing advert") + body
        content += self._some(0.1, "sharing footer teasers comments form")
        self._is_outside = self._marked
        if self._marked:
            aside = self.choice(["{}", "<div>{}</div>", "<div><p>{}</div>"]).format(
                self._words(5, 250)
            )
            tag = self.choice(["article", "article", "main"])
            return self._element(tag, content, self._story_name()) + aside * self._odds(
                0.3 if is_short else 0.1
            )
        return self._wrapped(content) if self._odds(0.9) else content

    def _flow(self) -> str:
        style = self.choices(
            ["paragraphs", "sections", "boxes", "loose"], [12, 4, 2, 2]
        )[0]
        if style == "loose":
            return "<br><br>".join(self._line(2, 80) for _ in range(self.randint(1, 4)))
        if style == "boxes":
            name = self.choice(["", "text-block", self._story_name()])
            return "".join(
                self._element("div", f"<p>{self._line(12, 80)}", name)
                for _ in range(self.randint(2, 5))
            )
        parts = [self._blocks()] if style == "paragraphs" or self._odds(0.6) else []
        for _ in range(self.randint(1, 3) if style == "sections" else 0):
            topic = self.choice(
                ["", self._word(), f"{self._furniture_word()}-{self._word()}"]
            )
            heading = f"<h2>{self._line(1, 6)}</h2>" if self._odds(0.8) else ""
            parts.append(
                self._element(
                    self.choice(["section", "section", "div"]),
                    heading + self._blocks(),
                    topic,
                )
            )
            parts += [self._blocks()] if self._odds(0.2) else []
        return "".join(parts)

    def _blocks(self) -> str:
        blocks = (
            [] if self._odds(0.2) and self._marked else [f"<p>{self._line(15, 90)}</p>"]
        )
        for _ in range(self.randint(not blocks, 3)):
            blocks += [self._insert(0.2), self._block()]
        return "".join(blocks)

    def _block(self) -> str:
        kind = self.choices(
            ["p", "short", "heading", "list", "table", "quote", "figure"],
            [9, 3, 2, 2, 1, 1, 1],
        )[0]
        if kind == "list":
            link_prob = 0.9 if self._marked and self._odds(0.2) else 0.05
            items = "".join(
                f"<li>{self._line(1, 14, link_prob)}{self._unseen('li')}"
                for _ in range(self.randint(1, 4))
            )
            return self._element(self.choice(["ul", "ol"]), items)
        if kind == "table":
            width = self.randint(1, 3)
            cell = self.choice(["td", "td", "th"])
            rows = (
                "".join(f"<{cell}>{self._line(1, 5)}" for _ in range(width))
                for _ in range(self.randint(1, 3))
            )
            return f"<table><tr>{'<tr>'.join(rows)}</table>"
        if kind == "figure":
            return f"<figure><img src=x><figcaption>{self._line(2, 16)}</figcaption></figure>"
        if kind == "quote":
            tag = self.choice(["blockquote", "pre", "dl"])
            return self._element(
                tag,
                {"blockquote": "<p>", "pre": "", "dl": "<dd>"}[tag] + self._line(3, 40),
            )
        tag, max_words = {
            "p": ("p", 90),
            "short": ("p", 8),
            "heading": (self.choice(["h2", "h3", "h4"]), 8),
        }[kind]
        name = self.choice([*_TEXT_NAMES, self._word()]) if self._odds(0.15) else ""
        line = self._line(1, max_words, links=0.04) + self._unseen("span")
        return self._element(
            tag, line + f"<button>{self._words(1, 2)}</button>" * self._odds(0.04), name
        )

    def _line(self, min_words: int, max_words: int, links: float = 0.0) -> str:
        """Generate and record a line of main content, randomly adding a link or other inline markup."""
        words = self._words(min_words, max_words).split()
        self.story_lines.append(" ".join(words))
        if self._odds(links):
            return self._link(" ".join(words))
        if len(words) > 2 and self._odds(0.25):
            index = self.randrange(len(words))
            styled = self._element(
                self.choice(["span", "em", "code"]),
                words[index],
                self._story_name() or "term",
            )
            words[index] = self.choice([self._link(words[index]), styled])
        return " ".join(words)

    def _wrapped(self, content: str) -> str:
        tag = self.choices(
            ["div", "section", "form", "center", "td", "span"], [24, 3, 2, 1, 1, 1]
        )[0]
        wrapped = self._element(tag, content, self._story_name())
        return (
            f"<table><tr>{self._furniture('menu', 'td')}{wrapped}</table>"
            if tag == "td"
            else wrapped
        )

    def _story_name(self) -> str:
        base = self.choice(_MAIN_CONTENT_NAMES)
        misleading = self.choice(["sidebar", "side", "nav", "ad", "header", "menu"])
        name_weights = {
            "": 8,
            base: 8,
            self._word(): 3,
            f"{self._word()}-{self._word()}": 2,
            f"{base} {self.choice(['has', 'no', 'category', 'tag'])}-{self._furniture_word()}": 1,
            f"{self.choice(['content', 'main', 'page'])}-{misleading}-{self.choice(['wrap', 'wrapper', 'layout'])}": 1,
            self.choice(
                [
                    f"widget {base}",
                    f"widget {self._word()}",
                    f"{self._word()}-widget-container",
                ]
            ): 1,
        }
        return self.choices(list(name_weights), list(name_weights.values()))[0]

    def _some(self, probability: float, kinds: str) -> str:
        fragments = (
            self._furniture(kind) for kind in kinds.split() if self._odds(probability)
        )
        return "".join(map(self._perhaps_boxed, fragments))

    def _insert(self, probability: float) -> str:
        """Return boilerplate to insert into the main content with the given probability, otherwise an empty string."""
        kind = self.choice(
            [
                "advert",
                "advert",
                "sidebar",
                "teasers",
                "notice",
                "form",
                "sharing",
                "menu",
            ]
        )
        if not self._odds(probability):
            return ""
        if self._odds(0.4):
            return self._element(
                "p",
                self._words(1, self.choice([3, 25])),
                self._furniture_name(_BOILERPLATE[kind][1]),
            )
        return self._furniture(kind)

    def _perhaps_boxed(self, fragment: str) -> str:
        if not self._odds(0.15):
            return fragment
        names = [
            "",
            "column",
            "column-left",
            "column-right",
            "container",
            "row",
            "wrapper",
            self._word(),
        ]
        return self._element("div", fragment, self.choice(names))

    def _furniture(self, kind: str, tag: str | None = None) -> str:
        tags, keywords, captions = _BOILERPLATE[kind]
        signal = self.choices(["tag", "name", "none"], [3, 6, 2])[0]
        tag = tag or self.choice(
            tags.split() if signal == "tag" else ["div", "div", "div", "section"]
        )
        name = (
            self._furniture_name(keywords)
            if signal == "name" or (signal == "tag" and self._odds(0.3))
            else ""
        )
        caption = self.choice(
            [*captions.split("|"), self._words(1, 3)]
            if signal != "none"
            else captions.split("|")
        )
        if name and kind not in ("menu", "comments", "teasers") and self._odds(0.12):
            return self._element(
                self.choice(["p", "p", "span"]), self._words(1, 30), name
            )
        if kind == "footer" and self._odds(0.15):
            notice = f"{self.choice(['©', 'Copyright ©'])} {self._words(1, 8)} "
            notice += self._link(self._word()) * self._odds(0.5)
            return self._element(self.choice(["p", tag]), notice, name)
        content = self._furniture_content(kind, is_plain=signal == "none")
        if self._odds(0.6 if kind == "comments" else 0.3):
            content = (
                self._element(
                    self.choice(["h1", "h2", "h2", "h3", "h3", "h4", "div", "p"]),
                    caption,
                )
                + content
            )
        if (
            signal == "none"
            and kind in ("menu", "comments", "teasers")
            and self._odds(0.4)
        ):
            return content
        return self._element(tag, content, name or self.choice(["", "", self._word()]))

    def _furniture_content(self, kind: str, is_plain: bool) -> str:
        """Generate the inner HTML of a boilerplate element.

        `is_plain` means it has no identifying tag or class name. It is then either short or placed outside the
        `article` or `main` element that marks the main content.
        """
        if kind in ("menu", "sharing"):
            return self._links() if is_plain or self._odds(0.8) else self._words(1, 4)
        if kind == "header":
            title = self._element(
                self.choice(["h1", "div"]),
                self.choice([str, self._link])(self._words(1, 4)),
            )
            return (
                title
                + f"<p>{self._words(2, 10)}</p>" * self._odds(0.4)
                + self._links() * self._odds(0.5)
            )
        if kind == "form":
            return f"<p>{self._words(2, 25)}</p>" * self._odds(0.7) + self.choice(
                [
                    f"<label>{self._words(1, 3)}</label><input><button>{self._word()}</button>",
                    self._words(1, 3),
                ]
            )
        if kind in ("comments", "teasers"):
            return self._entries(kind, is_plain)
        max_words = (
            20
            if is_plain and not self._is_outside
            else self.choice([4, 15, 15, 40, 40, 150, 400])
        )
        text = self.choice(["{}", "<p>{}</p>"]).format(
            self._words(1 + max_words // 4, max_words)
        )
        return text + self._links() * self._odds(
            0.5 if kind in ("sidebar", "footer") else 0.1
        )

    def _entries(self, kind: str, is_plain: bool) -> str:
        tag = self.choice(["article", "article", "div", "li"])
        has_header = self._odds(0.7)
        name = self.choice(["", "", "comment" if kind == "comments" else "card"])
        if is_plain and not has_header and not name:
            tag = "article"
        header_tag = self.choice(
            ["h2", "h3", "div", "p", ""]
            if kind == "teasers"
            else ["div", "p", "header", "footer", ""]
        )
        entries = []
        for _ in range(self.randint(1, 4)):
            if kind == "teasers":
                header = self._link(self._words(2, 9))
                text = self._words(4, 30) * (self._odds(0.7) or not has_header)
            else:
                header = self.choice([str, self._link])(self._words(1, 4))
                text = self._words(3, self.choice([30, 80, 300]))
            header = self._element(header_tag, header) if header_tag else header
            text = f" {text}" if has_header and self._odds(0.3) else f"<p>{text}</p>"
            entries.append(self._element(tag, header * has_header + text, name))
        return (
            self._element("ul", "".join(entries)) if tag == "li" else "".join(entries)
        )

    def _furniture_name(self, keywords: str) -> str:
        word, prefix, suffix = map(
            self.choice, (keywords.split(), _NAME_PREFIXES, _NAME_SUFFIXES)
        )
        variants = [
            word,
            f"{prefix}-{word}",
            f"{word}-{suffix}",
            f"{self._word()}-{word}",
            f"{prefix}-{word}-{suffix}",
        ]
        return self.choices(variants, [8, 3, 4, 1, 1])[
            0
        ] + f" {self._word()}" * self._odds(0.15)

    def _furniture_word(self) -> str:
        return self.choice(self.choice(list(_BOILERPLATE.values()))[1].split())

    def _unseen(self, tag: str) -> str:
        return f"<{tag} hidden>{self._words(1, 30)}</{tag}>" if self._odds(0.08) else ""

    def _links(self) -> str:
        links = [self._link(self._words(1, 3)) for _ in range(self.randint(1, 6))]
        items = "".join(self._element("li", link) for link in links)
        return self.choices(
            [" | ".join(links), self._element("ul", items), items], [4, 5, 1]
        )[0]

    def _words(self, min_words: int, max_words: int) -> str:
        count = self.randint(min_words, max_words)
        start = self.randrange(len(_WORDS) - count)
        return " ".join(_WORDS[start : start + count])

    def _word(self) -> str:
        return self._words(1, 1)

    def _odds(self, probability: float) -> bool:
        return self.random() < probability

    @staticmethod
    def _link(text: str) -> str:
        return f'<a href="/">{text}</a>'

    @staticmethod
    def _element(tag: str, content: str, class_name: str = "") -> str:
        return (
            f'<{tag} class="{class_name}">{content}</{tag}>'
            if class_name
            else f"<{tag}>{content}</{tag}>"
        )
