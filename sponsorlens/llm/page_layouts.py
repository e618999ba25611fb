"""Generate labelled synthetic pages from common site sections, to train on layouts the corpus has no labels for.

A page marks its sections with HTML5 tags, with class names, or not at all, so the model also
learns to identify them by structure and position. All text is placeholder text.
"""

import random

from sponsorlens.llm.page_features import BOILERPLATE_PHRASES, SECTION_KEYWORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "article": "article",
}


def compose_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    generator = _PageGenerator(random.Random(seed))
    return generator.page(), "\n".join(generator.main_text)


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self.dice = rng
        self.style = rng.choice(["semantic", "named", "anonymous"])
        self.main_text: list[str] = []

    def page(self) -> str:
        after_article = self.some(self.comments, self.sidebar, self.advert, self.form)
        columns = [
            self.wrapped(
                self.some(self.menu, self.advert, chance=0.2)
                + self.article()
                + after_article
            )
        ]
        columns.insert(self.dice.randrange(2), self.some(self.sidebar, self.advert))
        top = self.some(self.notice, self.advert) + self.some(
            self.header, self.menu, chance=0.7
        )
        bottom = self.some(self.footer, self.notice, chance=0.6)
        if self.style != "semantic" and self.dice.random() < 0.2:
            rows = [
                [top or self.words(1, 6)],
                columns,
                [self.dice.choice([bottom, self.words(2, 20)])],
            ]
            return (
                "<table>"
                + "".join("<tr><td>" + "<td>".join(cells) for cells in rows)
                + "</table>"
            )
        middle = "".join(columns)
        if self.style == "semantic" and self.dice.random() < 0.5:
            middle = f"<main>{middle}</main>"
        return self.wrapped(top + self.wrapped(middle) + bottom)

    def article(self) -> str:
        heading_tag = self.dice.choices(["h1", "h2", None], [8, 1, 1])[0]
        title = (
            f"<{heading_tag}>{self.kept(1, 12)}</{heading_tag}>" if heading_tag else ""
        )
        if title and self.dice.random() < 0.2:
            title = (
                f"<header>{title}</header>"
                if self.style == "semantic"
                else f"<div>{title}</div>"
            )
        paragraph = self.dice.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br><br>"], [8, 1, 1]
        )[0]
        blocks = [paragraph.format(self.kept(1, 120))]
        for _ in range(self.dice.choice([0, 1, 2, 4, 6, 10, 20])):
            blocks.append(
                self.some(
                    self.advert,
                    self.sidebar,
                    self.form,
                    self.notice,
                    self.remark,
                    chance=0.02,
                )
            )
            blocks.append(
                self.special_block()
                if self.dice.random() < 0.25
                else paragraph.format(self.kept(1, 120))
            )
        if len(blocks) > 8 and self.dice.random() < 0.25:
            tag = "section" if self.style == "semantic" else "div"
            blocks = [
                f"<{tag}>{''.join(blocks[start : start + 6])}</{tag}>"
                for start in range(0, len(blocks), 6)
            ]
        body = "".join(blocks)
        if self.dice.random() < 0.3:
            body = self.part("article", body, tag="div")
        after_body = self.some(
            self.comments, self.menu, chance=0.1 if self.style == "anonymous" else 0.25
        )
        after_body += (
            self.some(self.footer, chance=0.1) if self.style != "anonymous" else ""
        )
        if self.dice.random() < 0.1:
            return title + self.part("article", body + after_body)
        return self.part("article", title + body + after_body)

    def special_block(self) -> str:
        tag = self.dice.choice(
            [
                "h2",
                "h2",
                "h3",
                "h4",
                "pre",
                "blockquote",
                "ul",
                "ol",
                "dl",
                "table",
                "figure",
            ]
        )
        count = self.dice.randint(2, 4)
        if tag in ("ul", "ol"):
            inner_html = "".join(f"<li>{self.kept(1, 30)}</li>" for _ in range(count))
        elif tag == "dl":
            inner_html = "".join(
                f"<dt>{self.kept(1, 4)}</dt><dd>{self.kept(2, 30)}</dd>"
                for _ in range(count)
            )
        elif tag == "table":
            inner_html = "".join(
                f"<tr><th>{self.kept(1, 4)}</th><td>{self.kept(1, 12)}</td></tr>"
                for _ in range(count)
            )
            inner_html = self.dice.choice(
                ["{}", "<tbody>{}</tbody>", "<thead>{}</thead>"]
            ).format(inner_html)
        elif tag == "figure":
            inner_html = f"<img><figcaption>{self.kept(2, 20)}</figcaption>"
        elif tag == "blockquote":
            inner_html = self.dice.choice(["{}", "<p>{}</p>"]).format(self.kept(3, 60))
        else:
            inner_html = self.kept(1, 12)
        return f"<{tag}>{inner_html}</{tag}>"

    def header(self) -> str:
        templates = ["<h1><a href=/>{}</a></h1>", "<div>{}</div>", "<a href=/>{}</a>"]
        name_template = self.dice.choice(
            templates + ["<h1>{}</h1>"] * (self.style != "anonymous")
        )
        slogan = self.some(lambda: f"<p>{self.words(3, 14)}</p>", self.menu, self.form)
        return self.part("header", name_template.format(self.words(1, 3)) + slogan)

    def menu(self) -> str:
        return self.part("menu", self.links(1, 2))

    def sidebar(self) -> str:
        def generate_teasers() -> str:
            return "".join(
                f"<div><a href=/>{self.words(3, 9)}</a><p>{self.words(8, 40)}</p></div>"
                for _ in range(3)
            )

        def generate_about() -> str:
            return f"<p>{self.words(10, 70)}</p>"

        heading = self.some(lambda: f"<h3>{self.words(1, 3)}</h3>", chance=0.7)
        return self.part(
            "sidebar",
            heading
            + self.some(generate_teasers, generate_about, chance=0.3)
            + self.links(2, 10),
        )

    def footer(self) -> str:
        line = self.dice.choice(["{}", "<p>{}</p>"]).format(self.words(3, 50))
        return self.part("footer", self.some(self.menu) + line)

    def notice(self) -> str:
        action = self.dice.choice(["<button>{}</button>", "<a href=/>{}</a>"]).format(
            self.words(1, 3)
        )
        return self.part(
            "notice",
            self.dice.choice(["{} {}", "<p>{}</p>{}"]).format(
                self.words(8, 50), action
            ),
        )

    def remark(self) -> str:
        """Generate a boilerplate paragraph distinguishable from article text only by its class name."""
        section = self.dice.choice(["advert", "notice", "header"])
        tag, template = self.dice.choice(
            [("p", "{}"), ("p", "{}"), ("span", "<p>{}</p>"), ("span", "{}<br>")]
        )
        return (
            template.format(self.part(section, self.words(1, 30), tag))
            if self.style != "anonymous"
            else ""
        )

    def advert(self) -> str:
        templates = ["<a href=/>{}</a>", "<p><a href=/>{}</a></p>"] + [
            "{}",
            "<p>{}</p>",
        ] * (self.style != "anonymous")
        return self.part(
            "advert", self.dice.choice(templates).format(self.words(1, 40))
        )

    def form(self) -> str:
        fields = f"<label>{self.words(1, 3)}</label><input><button>{self.words(1, 2)}</button>"
        return self.part(
            "form",
            f"<p>{self.words(3, 30)}</p>{fields}",
            tag=self.dice.choice(["form", "div"]),
        )

    def comments(self) -> str:
        tag = self.dice.choice(
            ["div", "div", "li", "article" if self.style == "semantic" else "div"]
        )
        author_template = self.dice.choice(
            ["<b>{}</b>", "<div>{}</div>", "<p><a href=/>{}</a></p>", "<h4>{}</h4>", ""]
        )
        class_attr = (
            self.dice.choice(["", ' class="comment"'])
            if self.style != "anonymous"
            else ""
        )
        entries = "".join(
            f"<{tag}{class_attr}>{author_template.format(self.words(1, 4))}<p>{self.words(3, 150)}</p></{tag}>"
            for _ in range(self.dice.choice([1, 2, 3, 5, 12]))
        )
        heading = self.some(
            lambda: f"<h{self.dice.choice('23')}>{self.words(1, 3)}</h2>", chance=0.7
        )
        body = f"<ol>{entries}</ol>" if tag == "li" else entries
        if self.style != "anonymous" and self.dice.random() < 0.25:
            # Bare paragraphs are structured like an article, so only the container's class marks them as comments.
            body = "".join(
                f"<p>{self.words(3, 80)}</p>"
                for _ in range(self.dice.choice([2, 4, 8, 30]))
            )
        return self.part(
            "comments",
            heading + body + self.some(self.form),
            self.dice.choice(["div", "section"]),
        )

    def part(self, section: str, inner_html: str, tag: str | None = None) -> str:
        use_semantic_tag = (
            self.style == "semantic" and section in _SEMANTIC_TAGS and not tag
        )
        use_class_name = (
            self.style == "named" or self.style == "semantic" and not use_semantic_tag
        )
        tag = _SEMANTIC_TAGS[section] if use_semantic_tag else tag or "div"
        return f'<{tag} class="{self.dice.choice(SECTION_KEYWORDS[section].split()) if use_class_name else "x"}">{inner_html}</{tag}>'

    def wrapped(self, inner_html: str) -> str:
        """Wrap the HTML in up to two layout divs, occasionally with misleading class names."""
        for _ in range(self.dice.randrange(3)):
            class_name = self.dice.choices(
                ["x", "content", "sidebar-left"],
                [16, 4 * (self.style != "anonymous"), 1],
            )[0]
            inner_html = f'<div class="{class_name}">{inner_html}</div>'
        return inner_html

    def links(self, min_words: int, max_words: int) -> str:
        links = [
            f"<a href=/>{self.words(min_words, max_words)}</a>"
            for _ in range(self.dice.randint(1, 6))
        ]
        return (
            " | ".join(links)
            if self.dice.random() < 0.3
            else "<ul><li>" + "<li>".join(links) + "</ul>"
        )

    def some(self, *builders, chance: float = 0.4) -> str:
        return "".join(
            builder()
            for builder in self.dice.sample(builders, len(builders))
            if self.dice.random() < chance
        )

    def words(self, min_words: int, max_words: int) -> str:
        """Generate placeholder boilerplate text, occasionally including a known boilerplate phrase."""
        phrases = (
            [self.dice.choice(BOILERPLATE_PHRASES)] if self.dice.random() < 0.15 else []
        )
        return " ".join(phrases + ["lorem"] * self.length(min_words, max_words))

    def length(self, min_words: int, max_words: int) -> int:
        return round(min_words + (max_words - min_words) * self.dice.random() ** 2)

    def kept(self, min_words: int, max_words: int) -> str:
        """Generate a content block, occasionally with linked text, and record it in `main_text`."""
        phrases = (
            [self.dice.choice(BOILERPLATE_PHRASES)] if self.dice.random() < 0.03 else []
        )
        words = ["ipsum"] * self.length(min_words, max_words) + phrases
        self.main_text.append(" ".join(words))
        link_word_count = self.dice.randint(1, 4) if self.dice.random() < 0.2 else 0
        return f"<a href=/>{' '.join(words[:link_word_count])}</a> {' '.join(words[link_word_count:])}"
