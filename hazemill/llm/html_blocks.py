"""Parse HTML pages into text blocks and encode each block as a feature vector."""

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hazemill.llm.arrays import parent_indices
from hazemill.llm.words import hash_words

# HTML tag sets: block-level elements, void elements, and elements whose text is treated as hidden.
BLOCK_TAGS = (
    """address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p
    pre section summary table td th tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = set(
    "button iframe noscript script select style svg template textarea title".split()
)

# Maps a start tag to the elements it implicitly closes, since their end tags are optional.
_CLOSED_BY = dict(
    li="li", dt="dt dd", dd="dt dd", td="td th", th="td th", tr="td th tr"
)

# Keywords in class, id and role attributes that commonly identify each page region.
REGION_NAMES = {
    "content": "article content entry main post story text".split(),
    "header": "banner header masthead top".split(),
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pagination".split(),
    "notice": "alert consent cookie cookies gdpr modal notice popup".split(),
    "advert": "ad ads advert advertisement promo sponsor sponsored".split(),
    "sidebar": "aside complementary recommended related side sidebar widget".split(),
    "share": "share sharing social tags".split(),
    "form": "form login newsletter search signup subscribe".split(),
    "comments": "comment comments discussion replies reply responses".split(),
    "footer": "bottom contentinfo copyright foot footer legal".split(),
}

# All keywords for a region share one bit, so rare keywords give the same signal as common ones.
_KNOWN_NAME_GROUPS = [[tag] for tag in (*BLOCK_TAGS, "a", "label")]
_KNOWN_NAME_GROUPS += [
    [f".{name}" for name in names] for names in REGION_NAMES.values()
]
_NAME_TO_BIT = {
    name: 1 << index for index, names in enumerate(_KNOWN_NAME_GROUPS) for name in names
}
_PATH_BITS = (len(_KNOWN_NAME_GROUPS) + 32) // 8 * 8
_WORD_BUCKETS = 256
_NUM_SHAPE_FEATURES = 6
NUM_FEATURES = _PATH_BITS + _WORD_BUCKETS + _NUM_SHAPE_FEATURES

# Per-feature training noise. Word hashes collide, so predictions must not rely on a few buckets.
FEATURE_NOISE = np.where(np.arange(NUM_FEATURES) < _PATH_BITS, 0, 0.1).astype(
    np.float32
)

_BLOCK_TAGS = frozenset(BLOCK_TAGS)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{8})\d*")


class Block(NamedTuple):
    """The text between two block boundaries, with its position in the DOM tree.

    `path` is a bitmask of the ancestor tags and names common to all of its text. `up` and `down`
    count the levels ascended and then descended to reach it from the previous block.
    """

    text: str
    path: int
    link_share: float
    up: int
    down: int


def encode_tag_path(names: Iterable[str]) -> int:
    """Encode tags and `.names` as a bitmask, hashing unknown ones into the remaining bits."""
    path = 0
    for name in names:
        num_hash_bits = _PATH_BITS - len(_KNOWN_NAME_GROUPS)
        path |= _NAME_TO_BIT.get(name) or 1 << (
            len(_KNOWN_NAME_GROUPS) + zlib.crc32(name.encode()) % num_hash_bits
        )
    return path


def parse_blocks(html: str) -> list[Block]:
    """Extract the visible text blocks from possibly malformed HTML.

    Character references are decoded and whitespace is collapsed.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.blocks


def vectorize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Build a feature vector per block from its tag path, hashed bag of words and shape features."""
    paths = b"".join(block.path.to_bytes(_PATH_BITS // 8) for block in blocks)
    word_hashes, offsets = hash_words(
        pa.array([block.text for block in blocks], pa.large_string())
    )
    lengths = np.diff(offsets)
    bag_of_words = np.zeros((len(blocks), _WORD_BUCKETS), np.float32)
    bag_of_words[parent_indices(lengths), word_hashes % _WORD_BUCKETS] = 1
    shape_features = [
        (
            block.link_share,
            min(block.up, 4) / 2,
            min(block.down, 4) / 2,
            block.text[-1] in ".!?",
        )
        for block in blocks
    ]
    columns = [
        np.unpackbits(np.frombuffer(paths, np.uint8)).reshape(-1, _PATH_BITS),
        bag_of_words / (bag_of_words.sum(axis=1, keepdims=True) / 4).clip(2),
        np.column_stack([np.log1p(lengths.clip(max=200)) / 3, lengths < 5]),
        np.reshape(shape_features, (-1, _NUM_SHAPE_FEATURES - 2)),
    ]
    return np.hstack(columns, dtype=np.float32)


class _Element(NamedTuple):
    tag: str
    path: int
    unseen: bool
    block_tag: str
    depth: int


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", 0, False, "", 0)]
        self._open_tags = Counter()
        self._leaves: list[tuple[str, int]] = []
        self._last_depth = self._common_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.end_block()
        if tag in _BLOCK_TAGS:
            while self._open[-1].block_tag in ("p", *_CLOSED_BY.get(tag, "").split()):
                self.handle_endtag(self._open[-1].block_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        path = parent.path | _NAME_TO_BIT.get(tag, 0)
        if attributes and tag not in ("html", "body"):
            attribute_text = " ".join(
                attributes.get(key) or "" for key in ("class", "id", "role")
            )
            path |= encode_tag_path(
                f".{word.lower()}" for word in _NAME_WORD.findall(attribute_text)
            )
        has_display_none = "display:none" in (attributes.get("style") or "").replace(
            " ", ""
        )
        is_hidden = (
            parent.unseen
            or tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or has_display_none
        )
        block_context = (
            (tag, parent.depth + 1)
            if tag in _BLOCK_TAGS
            else (parent.block_tag, parent.depth)
        )
        self._open.append(_Element(tag, path, is_hidden, *block_context))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        is_closed = not self._open_tags[tag]
        while not is_closed:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self.end_block()
            innermost_tag = self._open.pop().tag
            self._open_tags[innermost_tag] -= 1
            is_closed = innermost_tag == tag
        self._common_depth = min(self._common_depth, self._open[-1].depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._leaves.append((data, self._open[-1].path))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` sections as browsers do; some versions of `HTMLParser` raise on them."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        leaves, self._leaves = self._leaves, []
        if leaves and (text := " ".join("".join(data for data, _ in leaves).split())):
            path, link_chars, total_chars = -1, 0, 0
            for data, leaf_path in leaves:
                if num_chars := len(data.strip()):
                    path &= leaf_path
                    link_chars += num_chars * bool(leaf_path & _NAME_TO_BIT["a"])
                    total_chars += num_chars
            depth = self._open[-1].depth
            up = self._last_depth - self._common_depth
            down = depth - self._common_depth
            self.blocks.append(Block(text, path, link_chars / total_chars, up, down))
            self._last_depth = self._common_depth = depth
