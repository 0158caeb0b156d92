"""Generate synthetic HTML pages with known main text, to train the extractor on layouts with no labelled data."""

import random
from collections.abc import Callable

from wattmill.llm.dom import ATTRIBUTE_KEYWORDS, DomForest, NodeHint

_SEMANTIC_TAGS = {
    NodeHint.ARTICLE: "article",
    NodeHint.MAIN: "main",
    NodeHint.MENU: "nav",
    NodeHint.HEADER: "header",
    NodeHint.FOOTER: "footer",
    NodeHint.ASIDE: "aside",
}


def compose_page(seed: int) -> tuple[str, str]:
    """Return a page's HTML and main text. Sections are marked by semantic tags, class names, both or neither."""
    builder = _SyntheticPageBuilder(seed)
    html = builder.page()
    return html, "\n".join(filter(None, DomForest(builder.main_blocks or [""]).text))


class _SyntheticPageBuilder(random.Random):
    """Builds one random page from filler words, recording its main content blocks in document order."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.main_blocks: list[str] = []
        self._semantic, self._named = self.choice(
            [(1, 0), (1, 1), (0.8, 0.6), (0, 1), (0.2, 0.8), (0, 0)]
        )
        self._paragraph_words = self.choice([12, 40, 40, 120])

    def page(self) -> str:
        if self._chance(0.05):
            return self._some(self._headline, 0.5) + self._body()
        article = self._article() if self._chance(0.96) else ""
        main_column = (
            self._some(self._menu, 0.2)
            + self._some(self._advert, 0.3)
            + article
            + self._afterword(0.35)
        )
        if self._chance(0.5):
            main_column = self._part(NodeHint.MAIN, main_column)
        columns = [
            self._some(self._sidebar, 0.3),
            main_column,
            self._some(self._sidebar, 0.5),
        ]
        if self._chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        elif self._chance(0.4):
            columns = [
                f'<div class="{self.choice(["row", "content", "has-sidebar"])}">',
                *columns,
                "</div>",
            ]
        header = self._mixed(
            (self._notice, 0.4),
            (self._masthead, 0.7),
            (self._menu, 0.8),
            (self._advert, 0.3),
        )
        body = "".join(
            [
                header,
                *columns,
                self._mixed(
                    (self._footer, 0.9), (self._notice, 0.2), (self._form, 0.15)
                ),
            ]
        )
        for tag in self.choices(
            ["div"] * 7 + ["form"], k=self.choice([0, 0, 0, 0, 1, 2, 9])
        ):
            body = f"<{tag}>{body}</{tag}>"
        return f"<html><body>{body}</body></html>"

    def _article(self) -> str:
        header = self._headline() if self._chance(0.9) else ""
        if self._chance(0.2):
            header += self._main(f'<p class="byline">{self._words(2, 8)}</p>')
        if self._chance(0.25):
            header = self._part(NodeHint.HEADER, header)
        header += self._some(self._menu, 0.1)
        body = (
            self._part(NodeHint.CONTENT, self._body())
            if self._chance(0.35)
            else self._body()
        )
        body += self._some(self._footer, 0.1) + self._afterword(0.15)
        # Real sites also give articles class names for features they have or lack, such as comments or ads.
        misleading_class = self._name(
            self.choice([NodeHint.COMMENTS, NodeHint.NOTICE, NodeHint.ASIDE])
        ) * self._chance(0.1)
        if self._chance(0.2):
            return header + self.choice(
                [body, self._part(NodeHint.ARTICLE, body, misleading_class)]
            )
        return self._part(NodeHint.ARTICLE, header + body, misleading_class)

    def _headline(self) -> str:
        tag = "h1" if self._chance(0.85) else "h2"
        return self._main(
            f"<{tag}>{self._prose(12) if self._chance(0.3) else self._words(1, 12)}</{tag}>"
        )

    def _body(self) -> str:
        paragraph_template = self.choice(
            ["<p>{}</p>"] * 8 + ["<div>{}</div>", "<div><p>{}</p></div>", "{}<br><br>"]
        )
        section_template = self.choice(
            ["{}"] * 4 + ["<section>{}</section>", "<div>{}</div>"]
        )
        has_rich_content, sections = self._chance(0.6), []
        for section_idx in range(self.choice([1, 1, 2, 3])):
            blocks = (
                [self._main(f"<h2>{self._words(1, 8)}</h2>")]
                if section_idx and has_rich_content
                else []
            )
            for _ in range(self.randint(1, 4)):
                blocks.append(
                    self._main(
                        paragraph_template.format(self._prose(self._paragraph_words))
                    )
                )
                if has_rich_content and self._chance(0.25):
                    blocks.append(self._main(self._exhibit()))
                if has_rich_content and self._chance(0.12):
                    blocks.append(
                        self.choice(
                            [self._inset, self._inset, self._form, self._related]
                        )()
                    )
            sections.append(section_template.format("".join(blocks)))
        return "".join(sections)

    def _exhibit(self) -> str:
        def build_row() -> str:
            return f"<tr><td>{self._words(1, 3)}</td><td>{self._words(1, 8)}</td></tr>"

        return self.choice(
            [
                f"<ul>{self._several(lambda: f'<li>{self._words(1, 14)}</li>', 1, 4)}</ul>",
                f"<ol>{self._several(lambda: f'<li>{self._prose(25)}</li>', 1, 4)}</ol>",
                f"<blockquote><p>{self._prose(30)}</p></blockquote>",
                f"<blockquote>{self._prose(30)}</blockquote>",
                f"<pre><code>{self._words(2, 30)}</code></pre>",
                f'<figure><img src="x"><figcaption>{self._words(2, 12)}</figcaption></figure>',
                f"<table>{self._several(build_row, 1, 3)}</table>",
                f"<p>{self._words(0, 2)} {self._link(8)} {self._words(1, 3)}</p>",
                f"<p>© {self._prose(12)}</p>",
            ]
        )

    def _afterword(self, probability: float) -> str:
        return self._mixed(
            *(
                (factory, probability)
                for factory in (self._related, self._comments, self._advert, self._form)
            )
        )

    def _masthead(self) -> str:
        site_name = self.choice([self._link(), self._words(1, 3)])
        site_name = self.choice(
            [f"<h1>{site_name}</h1>", f"<div>{site_name}</div>", site_name]
        )
        return self._part(
            NodeHint.HEADER,
            site_name + self._some(self._remark, 0.4) + self._some(self._menu, 0.4),
        )

    def _menu(self) -> str:
        return self._part(NodeHint.MENU, self._links(2))

    def _related(self) -> str:
        return self._part(
            NodeHint.ASIDE,
            self._some(self._caption, 0.7)
            + self.choice([self._links(9), self._teasers()]),
        )

    def _teasers(self) -> str:
        return self._several(
            lambda: self._part(
                NodeHint.ARTICLE, f"<h3>{self._link(9)}</h3>{self._remark()}"
            ),
            1,
            3,
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            content = self.choice(
                [self._links(7), self._several(self._remark, 1, 2), self._advert()]
            )
            return self.choice(["{}", "<div>{}</div>"]).format(
                self._some(self._caption, 0.7) + content
            )

        return self._part(NodeHint.ASIDE, self._several(build_widget, 1, 2))

    def _notice(self) -> str:
        return self._part(
            NodeHint.NOTICE,
            self._remark() + self.choice(["", self._link(), "<button>x</button>"]),
        )

    def _advert(self) -> str:
        return self._part(
            NodeHint.NOTICE,
            self.choice([self._remark(), self._link(10), self._words(1, 2)]),
        )

    def _inset(self) -> str:
        content = self._remark()
        class_name = self._name(NodeHint.NOTICE)
        links = " | ".join(self._link() for _ in range(self.randint(3, 6)))
        notices = [
            f'<div class="{class_name}">{content}</div>',
            f'<p class="{class_name}">{self._prose(20)}</p>',
        ]
        return self.choice([*notices, f"<aside>{content}</aside>", f"<p>{links}</p>"])

    def _form(self) -> str:
        fields = self._several(
            lambda: f"<label>{self._words(1, 3)}</label><input>", 1, 2
        )
        intro = self._some(self._caption, 0.3) + self._some(self._remark, 0.5)
        if self._chance(0.3):
            return self._part(NodeHint.FORM, f"{intro}<form>{fields}</form>")
        return f"<form>{intro}{fields}</form>"

    def _comments(self) -> str:
        tag = self.choice(["div", "div", "li", "article"])
        class_name = self._name(NodeHint.COMMENTS, self._chance(self._named))
        author_template = self.choice(
            ["", "<div>{}</div>", "<b>{}</b> ", '<a href="u">{}</a> ', "<h4>{}</h4>"]
        )
        reply_link = self._some(self._link, 0.4)

        def build_comment() -> str:
            return f'<{tag} class="{class_name}">{author_template.format(self._words(1, 4))}<p>{self._prose(70)}</p>{reply_link}</{tag}>'

        return self._part(
            NodeHint.COMMENTS,
            self._some(self._caption, 0.7) + self._several(build_comment, 1, 7),
        )

    def _footer(self) -> str:
        copyright_notice = self.choice(["<p>© {}</p>", "© {}", "{}"]).format(
            self._prose(14)
        )
        return self._part(
            NodeHint.FOOTER,
            self._some(self._remark, 0.3)
            + self._some(self._links, 0.5)
            + copyright_notice,
        )

    def _main(self, markup: str) -> str:
        self.main_blocks.append(markup)
        return markup

    def _part(self, hint: NodeHint, content: str, extra_class: str = "") -> str:
        use_semantic_tag = hint in _SEMANTIC_TAGS and self._chance(self._semantic)
        tag = (
            _SEMANTIC_TAGS[hint]
            if use_semantic_tag
            else self.choice(["div", "div", "div", "section"])
        )
        use_keyword = self._chance(
            self._named
            if hint in _SEMANTIC_TAGS
            else max(self._named, self._semantic * 0.8)
        )
        return f'<{tag} class="{self._name(hint, use_keyword)} {extra_class}">{content}</{tag}>'

    def _name(self, hint: NodeHint, use_keyword: bool = True) -> str:
        return self.choice(
            ATTRIBUTE_KEYWORDS[hint].split()
            if use_keyword
            else ["", f"c{self.randrange(99)}"]
        )

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.6):
            return f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 1, 5)}</ul>"
        return self.choice([" ", " | "]).join(
            self._link(max_words) for _ in range(self.randint(2, 7))
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="x">{self._words(1, max_words)}</a>'

    def _caption(self) -> str:
        return self.choice(["<h2>{}</h2>", "<h3>{}</h3>"]).format(self._words(1, 3))

    def _remark(self) -> str:
        return self.choice(["<p>{}</p>", "{} "]).format(
            self._prose(self.choice([15, 50]))
        )

    def _prose(self, max_words: int) -> str:
        inline_markup = self.choice(
            [
                "",
                "",
                "",
                f" {self._link()} {self._words(1, 6)}",
                f" <em>{self._words(1, 3)}</em>",
            ]
        )
        return self._words(1, max_words) + inline_markup + "." * self._chance(0.85)

    def _words(self, min_words: int, max_words: int) -> str:
        word_lengths = self.choices(range(2, 10), k=self.randint(min_words, max_words))
        return " ".join(self.randbytes(5).hex()[:length] for length in word_lengths)

    def _several(
        self, factory: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(factory() for _ in range(self.randint(min_count, max_count)))

    def _some(self, factory: Callable[[], str], probability: float) -> str:
        return factory() if self._chance(probability) else ""

    def _mixed(self, *components: tuple[Callable[[], str], float]) -> str:
        return "".join(
            self._some(*component)
            for component in self.sample(components, len(components))
        )

    def _chance(self, probability: float) -> bool:
        return self.random() < probability
