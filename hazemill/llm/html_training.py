"""Generate training data for the block labeller without manual annotation.

Labels are inferred from the markup of pages that use `<article>` or `<main>`. To help the model
generalise to other pages, the same text is also placed in synthetic layouts with few or no hints in
their tags and class names, so the model must rely on each block's words and neighbouring blocks.
"""

from collections.abc import Sequence
from html import escape
from itertools import compress
from random import Random

from hazemill.llm.html_blocks import REGION_NAMES, Block, parse_blocks, encode_tag_path

LabelledPage = tuple[list[Block], list[bool]]

# Semantic HTML tags for each page region.
_REGION_TAGS = {
    "content": ["article", "main"],
    "header": ["header"],
    "menu": ["nav", "menu"],
    "notice": ["dialog"],
    "sidebar": ["aside"],
    "form": ["form"],
    "footer": ["footer"],
}

# Boilerplate phrases for synthetic pages, by region.
_PHRASES = {
    "menu": [
        "Home",
        "News",
        "About us",
        "Contact",
        "Log in",
        "Privacy policy",
        "Terms of use",
    ],
    "notice": [
        "We use cookies to improve your experience. By continuing you accept our cookie policy.",
        "This site uses cookies. Accept all cookies or manage your privacy settings.",
        "Please enable JavaScript to view this site.",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now and save 50%!"],
    "sidebar": [
        "Related articles",
        "Most popular",
        "Read more",
        "You may also like",
        "Archives",
    ],
    "share": ["Share this", "Tweet", "Email", "Print", "Follow us"],
    "form": [
        "Subscribe to our newsletter",
        "Your email address",
        "Search",
        "Leave a reply",
    ],
    "comments": ["Comments", "3 comments", "Reader comments", "Join the discussion"],
    "footer": [
        "© 2024 All rights reserved.",
        "Copyright 2019. Powered by",
        "© Privacy · Terms",
    ],
}
_PLACEHOLDER_TEXT = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor labore."

# Prefixes main-text blocks in synthetic pages. It is never part of a word, so the label cannot leak.
_MAIN_TEXT_MARKER = "\x01"

_CONTENT_MASK = encode_tag_path(_REGION_TAGS["content"])
_HEADLINE = encode_tag_path(["h1"])
_HEADER = encode_tag_path(["header", ".header"])
_BOILERPLATE_MASK = encode_tag_path(
    name
    for region, names in REGION_NAMES.items()
    if region != "content"
    for name in (*_REGION_TAGS.get(region, ()), *(f".{name}" for name in names))
)


def infer_labels_from_markup(blocks: Sequence[Block]) -> list[bool] | None:
    """Return a main-text label for each block, or None if the markup identifies no main text."""

    def is_main_text(path: int) -> bool:
        exclude_mask = (
            _BOILERPLATE_MASK & ~_HEADER if path & _HEADLINE else _BOILERPLATE_MASK
        )
        return bool(path & _CONTENT_MASK) and not path & exclude_mask

    labels = [is_main_text(block.path) for block in blocks]
    return labels if any(labels) else None


def build_training_pages(
    pages: Sequence[list[Block]], num_layouts: int
) -> list[LabelledPage]:
    """Return pages labelled from their markup, plus synthetic pages built from the input text."""
    labelled = [
        (blocks, labels)
        for blocks in pages
        if (labels := infer_labels_from_markup(blocks))
    ]
    prose = [block.text for page in labelled for block in compress(*page)]
    prose = prose or [
        block.text for blocks in pages for block in blocks if len(block.text) > 80
    ]
    return labelled + [
        _SyntheticPage(Random(seed), prose or [_PLACEHOLDER_TEXT]).page()
        for seed in range(num_layouts)
    ]


class _SyntheticPage:
    """Random page generator that marks regions with semantic tags, class names only, or neither."""

    def __init__(self, rng: Random, prose: Sequence[str]) -> None:
        self._random = rng
        self._prose = prose
        self._style = rng.choice(
            ["semantic", "semantic", "named", "named", "anonymous"]
        )

    def page(self) -> LabelledPage:
        trailing_regions = self._some("share", "sidebar", "advert", "comments", "form")
        num_nested = (
            self._random.randint(0, len(trailing_regions))
            if self._style != "anonymous"
            else 0
        )
        main_column = self._region(
            "content", self._article() + "".join(trailing_regions[:num_nested])
        )
        main_column += "".join(trailing_regions[num_nested:])
        while self._chance(0.4):
            main_column = self._region("content", main_column)
        columns = [
            *self._some("sidebar", share=0.2),
            main_column,
            *self._some("sidebar"),
        ]
        if self._chance(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        top_regions = [*self._some("notice"), *self._some("header", "menu", share=0.7)]
        bottom_regions = [
            *self._some("footer", share=0.8),
            *self._some("notice", share=0.2),
        ]
        body = "".join([*top_regions, *self._some("advert"), *columns, *bottom_regions])
        body = self._article() if self._chance(0.06) else body
        body = f"<div>{body}</div>" if self._chance(0.3) else body
        blocks = parse_blocks(f"<body>{body}</body>" if self._chance(0.8) else body)
        return blocks, [block.text.startswith(_MAIN_TEXT_MARKER) for block in blocks]

    def _article(self) -> str:
        paragraph_tag = "p" if self._chance(0.85) else "div"
        parts = [self._main("h1", 10)] if self._chance(0.8) else []
        if parts and self._style == "semantic" and self._chance(0.2):
            parts = [f"<header>{parts[0]}</header>"]
        for _ in range(self._random.choice([1, 1, 2, 3, 5, 8])):
            parts.append(self._main(paragraph_tag, 6 if self._chance(0.25) else None))
            variant = self._random.randrange(24)
            if variant < 3:
                parts += [
                    self._main(f"h{self._random.randint(2, 6)}", 6),
                    self._main(paragraph_tag),
                ]
            elif variant < 8:
                outer_tag, item_tag = self._random.choice(
                    [
                        ("ul", "li"),
                        ("ol", "li"),
                        ("table><tr", "td"),
                        ("table><tr", "th"),
                    ]
                    + [
                        ("dl", "dd"),
                        ("blockquote", "p"),
                        ("section", "p"),
                        ("div", "pre"),
                    ]
                    + [("figure", "figcaption")]
                )
                items = "".join(
                    self._main(item_tag, 30) for _ in range(self._random.randint(1, 3))
                )
                parts.append(f"<{outer_tag}>{items}</{outer_tag.partition('>')[0]}>")
            elif variant < 11 and self._style != "anonymous":
                parts += self._some(
                    "advert", "sidebar", "share", "form", "notice", share=0.25
                )
        return "".join(parts)

    def _main(self, tag: str, max_words: int | None = None) -> str:
        words = self._words(max_words)
        if len(words) > 5 and self._chance(0.2):
            words[2] = f"<a>{words[2]}</a>"
        return f"<{tag}>{_MAIN_TEXT_MARKER}{' '.join(words)}</{tag}>"

    def _some(self, *regions: str, share: float = 0.4) -> list[str]:
        return [
            self._region(name, self._filling(name))
            for name in regions
            if self._chance(share)
        ]

    def _filling(self, region: str) -> str:
        has_hints = self._style != "anonymous"
        phrase = self._random.choice(_PHRASES.get(region, [""]))
        prose = f"<p>{self._other(60)}</p>" if has_hints and self._chance(0.5) else ""
        level = self._random.randint(2, 4)
        heading = f"<h{level}>{self._other(4) if has_hints and self._chance(0.6) else phrase}</h{level}>"
        if region in ("menu", "share"):
            return self._links(region, 2)
        if region == "header":
            tag = self._random.choice(["div", "h1"])
            link = "<a>" * (not has_hints or self._chance(0.4))
            return f"<{tag}>{link}{self._other(4)}</{tag}>{prose}"
        if region == "sidebar":
            return f"{heading}{prose}{self._links(region, 8) * self._chance(0.9)}"
        if region == "form":
            return f"<label>{phrase}</label><input>{prose}"
        if region == "comments":
            comments = "".join(
                self._comment() for _ in range(self._random.randint(1, 3))
            )
            return heading * (not has_hints or self._chance(0.6)) + comments
        if region == "footer":
            links = self._links("menu", 2) * self._chance(0.4)
            return f"{links}<p>{phrase} {self._other(4)}</p>{prose}"
        return prose or (
            f"{phrase} <a>{self._other(8)}</a>" if self._chance(0.5) else phrase
        )

    def _comment(self) -> str:
        tag = self._random.choice(
            ["div", "li", *["article"] * 2 * (self._style == "semantic")]
        )
        author = f"<div><a>{self._other(2)}</a> wrote:</div>"
        author *= self._style == "anonymous" or self._chance(0.4)
        reply = "<a>Reply</a>" * self._chance(0.4)
        return f"<{tag}>{author}<p>{self._other(60)}</p>{reply}</{tag}>"

    def _links(self, region: str, max_words: int) -> str:
        texts = [
            (
                self._random.choice(_PHRASES[region])
                if self._chance(0.4)
                else self._other(max_words)
            )
            for _ in range(self._random.randint(2, 5))
        ]
        if self._chance(0.4):
            return f"<div>{' | '.join(f'<a>{text}</a>' for text in texts)}</div>"
        return f"<ul>{''.join(f'<li><a>{text}</a></li>' for text in texts)}</ul>"

    def _region(self, region: str, inner_html: str) -> str:
        tag = self._random.choice(["div", "div", "section"])
        class_names = [
            "".join(self._random.choices("bcdfgklmz", k=4)) for _ in range(3)
        ]
        class_names = [name for name in class_names if self._chance(0.3)]
        if self._style == "semantic" and region in _REGION_TAGS and self._chance(0.85):
            tag = self._random.choice(_REGION_TAGS[region])
            class_names += REGION_NAMES[region][:1] * self._chance(0.25)
        elif self._style != "anonymous" and (region != "content" or self._chance(0.8)):
            class_names.append(self._random.choice(REGION_NAMES[region]))
        return f"<{tag} class='{' '.join(class_names)}'>{inner_html}</{tag}>"

    def _other(self, max_words: int) -> str:
        return " ".join(self._words(max_words))

    def _words(self, max_words: int | None) -> list[str]:
        words = escape(self._random.choice(self._prose)).split()
        return words[: self._random.randint(1, max_words)] if max_words else words

    def _chance(self, share: float) -> bool:
        return self._random.random() < share
