"""Parse HTML pages into block trees and extract features for separating main content from boilerplate.

A node is a block element or a text run between blocks. Inline markup creates no nodes and adds no
whitespace. Malformed markup is repaired much as in browsers, and nesting depth is unlimited.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

# Labels an element's text as main content in training pages, unless a closer ancestor sets it to "false".
LABEL_ATTRIBUTE = "data-main"

# Block-level tags, grouped into the categories used as model features.
_BLOCK_TAG_GROUPS = {
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "dd dl dt li menu ol ul",
    "table": "caption table tbody td tfoot th thead tr",
    "inset": "blockquote details figcaption figure pre summary",
    "box": "address article aside body center dialog div fieldset footer form header hgroup hr legend main nav section",
}
_TAG_TO_GROUP = {
    tag: group
    for group, tags in enumerate(_BLOCK_TAG_GROUPS.values())
    for tag in tags.split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# These tags are often unclosed or misnested and do not affect the output, so they are not tracked.
_FORMATTING_TAGS = frozenset("b big em font i s small strike strong tt u".split())
_FORM_CONTROL_TAGS = frozenset("button input label select textarea".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    tag: closed
    for closed in (("tr", "td", "th"), ("td", "th"), ("dd", "dt"), ("li",))
    for tag in closed
}

# Keywords in a tag's name, class, id or role, grouped by the page section they suggest.
HINTS = {
    "article": "article entry post prose story",
    "content": "content main primary text",
    "header": "brand header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary rail secondary side sidebar widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising banner promo sponsor sponsored",
    "comment": "comment comments discussion feedback replies reply respond responses",
    "related": "popular recommended related share sharing social tags teaser trending",
    "form": "form login newsletter search signup subscribe",
}
_HINT_BITS = {hint: 1 << i for i, hint in enumerate(HINTS)}
_WORD_TO_HINT_BIT = {
    word: _HINT_BITS[hint] for hint, words in HINTS.items() for word in words.split()
}
_CONTENT_HINT_MASK = _HINT_BITS["article"] | _HINT_BITS["content"]
_ATTRIBUTE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes like "has-comments" or "tag-social" describe an element without identifying its role.
_QUALIFYING_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Matches a comment, raw text element, tag or declaration. As in browsers, an unclosed one
# extends to the end of the page, so no input is scanned twice.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title)(?=[\s>])(?![^<>]*/>).*?(?:</(?P=raw)[^>]*+>?|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# Python's integer string conversion limit rejects numbers with thousands of digits.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

# Fields stored per node. A node's subtree spans from its own index up to `end` (exclusive).
_NODE_FIELDS = (
    "end",
    "controls",
    "parent",
    "depth",
    "group",
    "hints",
    "chars",
    "link_chars",
    "is_main",
)
_END, _N_CONTROLS, _DEPTH, _GROUP = map(
    _NODE_FIELDS.index, ("end", "controls", "depth", "group")
)


class _TreeBuilder:
    """Parses one page, appending its nodes to `nodes` in document order and their text to `texts`."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        self._nodes, self._texts = nodes, texts
        self._run: list[str] = []
        self._link_chars = 0
        self._n_open = Counter()
        # Stack of open elements: (tag, block tag, block node, hidden, in_link, is_main).
        self._open = [("", "", len(nodes), False, False, False)]
        nodes.append([0, 0, len(nodes), 0, _TAG_TO_GROUP["body"], 0, 0, 0, False])
        texts.append("")

    def read(self, html: str) -> None:
        html = _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
        position = 0
        for markup in _MARKUP.finditer(html):
            self._text(html[position : markup.start()])
            position, (_, is_end, tag, raw_attrs) = markup.end(), markup.groups()
            if tag and not is_end:
                attributes = {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE.findall(raw_attrs)
                }
                self._start_tag(tag.lower(), attributes)
            if tag and (
                is_end or raw_attrs.endswith(('"/', "'/", " /")) or raw_attrs == "/"
            ):
                self._end_tag(tag.lower())
        self._text(html[position:])
        self._close_above(1)
        self._end_run()
        self._nodes[self._open[0][2]][_END] = len(self._nodes)

    def _start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        # Ignore page-level attributes: they do not identify sections, and scripts unhide a page hidden by its style.
        attributes = {} if tag in ("html", "body") else attributes
        hints = _WORD_TO_HINT_BIT.get(tag, 0)
        for name in attributes.keys() & ("class", "id", "role", "itemprop"):
            for word in _ATTRIBUTE_WORD.findall(
                _QUALIFYING_CLASS.sub("", attributes[name])
            ):
                hints |= _WORD_TO_HINT_BIT.get(word.lower(), 0)
        is_block = tag in _TAG_TO_GROUP or bool(hints & _HINT_BITS["advert"])
        if tag in _TAG_TO_GROUP:
            while (
                block_tag := self._open[-1][1]
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_tag(block_tag)
        _, block_tag, node, hidden, in_link, is_main = self._open[-1]
        self._nodes[node][_N_CONTROLS] += tag in _FORM_CONTROL_TAGS
        hidden |= (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDING_STYLE.search(attributes.get("style", "")))
        )
        if tag == "br":
            self._run.append(" ")
        elif is_block and not hidden:
            self._end_run()
        if tag in _VOID_TAGS or (tag in _FORMATTING_TAGS and not attributes):
            return
        if is_block or hidden:
            block_tag = tag
        if is_block and not hidden:
            node = self._add(node, _TAG_TO_GROUP.get(tag, _TAG_TO_GROUP["div"]), hints)
        if LABEL_ATTRIBUTE in attributes:
            is_main = attributes[LABEL_ATTRIBUTE] != "false"
        self._open.append(
            (
                tag,
                block_tag,
                node,
                hidden,
                in_link or (tag == "a" and "href" in attributes),
                is_main,
            )
        )
        self._n_open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self._n_open[tag]:
            level = len(self._open) - 1
            while self._open[level][0] != tag:
                level -= 1
            self._close_above(level)
        elif tag in ("p", "br"):
            self._run.append(" ")

    def _text(self, data: str) -> None:
        *_, hidden, in_link, _ = self._open[-1]
        if data and not hidden:
            self._run.append(unescape(data))
            self._link_chars += in_link and len(data.strip())

    def _add(self, parent: int, group: int, hints: int, text: str = "") -> int:
        link_chars = min(self._link_chars, len(text))
        is_main = bool(text) and self._open[-1][-1]
        depth = self._nodes[parent][_DEPTH] + 1
        end = len(self._nodes) + 1
        self._nodes.append(
            [end, 0, parent, depth, group, hints, len(text), link_chars, is_main]
        )
        self._texts.append(text)
        return end - 1

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            parent = self._open[-1][2]
            self._add(parent, self._nodes[parent][_GROUP], 0, text)
        self._run, self._link_chars = [], 0

    def _close_above(self, level: int) -> None:
        while len(self._open) > level:
            tag, _, node, *_ = self._open[-1]
            if node != self._open[-2][2]:
                self._end_run()
                self._nodes[node][_END] = len(self._nodes)
            self._open.pop()
            self._n_open[tag] -= 1


class Forest:
    """The nodes of multiple pages, stored as arrays in preorder. Each page's root is its own parent."""

    def __init__(self, pages: Iterable[str]):
        nodes: list[list[int]] = []
        self.texts: list[str] = []
        for html in pages:
            _TreeBuilder(nodes, self.texts).read(html)
        columns = np.array(nodes, np.int64).reshape(-1, len(_NODE_FIELDS)).T.copy()
        (
            self._end,
            self._controls,
            self.parent,
            self._depth,
            self._group,
            self._hints,
        ) = columns[:6]
        self._chars, self._link_chars, self._is_main = columns[6:]
        self._node = np.arange(len(nodes))
        self.page = np.cumsum(self._depth == 0) - 1
        self._root = np.flatnonzero(self._depth == 0)[self.page]

    def labels(self) -> np.ndarray:
        """Return whether each node's subtree contains text labeled as main content."""
        return self._below(self._is_main) > 0

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per node."""
        subtree = self._subtree_features()
        ancestor_keys = ("link_density", "share_of_prose", "has_title", "n_controls")
        ancestor_features = (
            subtree[key][idx]
            for idx in (self.parent, self.parent[self.parent])
            for key in ancestor_keys
        )
        columns = [
            *subtree.values(),
            *ancestor_features,
            *self._attribute_features(subtree).values(),
            *self._position_features().values(),
            *self._sibling_features(subtree).values(),
        ]
        return np.array(columns, np.float32).T

    def _below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self._end] - prefix_sums[:-1]

    def _above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including itself, where `mask` is true."""
        return np.cumsum(
            mask - np.bincount(self._end[mask], minlength=len(mask) + 1)[:-1]
        )

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where `mask` is true, falling back to its root."""
        ancestors = np.where(mask, self._node, self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def _share_of_page(self, values: np.ndarray) -> np.ndarray:
        subtree_sums = self._below(values)
        return subtree_sums / np.maximum(1, subtree_sums[self._root])

    def _prose(self) -> np.ndarray:
        """Return each node's own non-link character count, divided by 20 under a boilerplate hint."""
        return (self._chars - self._link_chars) / np.where(
            self._above(self._hints & ~_CONTENT_HINT_MASK > 0) > 0, 20, 1
        )

    def _subtree_features(self) -> dict[str, np.ndarray]:
        chars = self._below(self._chars)
        n_runs = self._below(self._chars > 0)
        return {
            "is_text": self._chars > 0,
            **{
                f"is_{name}": self._group == group
                for group, name in enumerate(_BLOCK_TAG_GROUPS)
            },
            "chars": chars,
            "n_runs": n_runs,
            "chars_per_run": chars / np.maximum(1, n_runs),
            "chars_per_node": chars / (self._end - self._node),
            "link_density": self._below(self._link_chars) / np.maximum(1, chars),
            "paragraph_density": self._below(
                self._chars * (self._group == _TAG_TO_GROUP["p"])
            )
            / np.maximum(1, chars),
            "share_of_prose": self._share_of_page(np.ceil(self._prose())),
            "has_title": self._below(self._group == _TAG_TO_GROUP["h1"]) > 0,
            "has_copyright": self._below(np.array(["©" in text for text in self.texts]))
            > 0,
            "n_controls": self._below(self._controls),
        }

    def _attribute_features(
        self, subtree: dict[str, np.ndarray]
    ) -> dict[str, np.ndarray]:
        is_boilerplate = self._hints & ~_CONTENT_HINT_MASK > 0
        is_content = (self._hints > 0) & ~is_boilerplate
        features = {
            "is_wanted": is_content,
            "is_unwanted": is_boilerplate,
            "n_unwanted_above": self._above(is_boilerplate),
        }
        features |= {
            f"under_{hint}": self._above(self._hints & bit > 0) > 0
            for hint, bit in _HINT_BITS.items()
        }
        has_article = (
            self._below(is_content & (self._hints & _HINT_BITS["article"] > 0)) > 0
        )
        features |= {
            "has_article": has_article,
            "page_has_article": has_article[self._root],
        }
        features |= {
            "has_wanted": self._below(is_content) > 0,
            "page_has_wanted": self._below(is_content)[self._root] > 0,
        }
        for name, mask in (("wanted", is_content), ("unwanted", is_boilerplate)):
            nearest = self._nearest(mask)
            nearest_features = {
                "levels_up": self._depth - self._depth[nearest],
                "share": subtree["share_of_prose"][nearest],
                "has_title": subtree["has_title"][nearest],
                "has_article": has_article[nearest],
            }
            features |= {
                f"{name}_{key}": np.where(mask[nearest], value, -1)
                for key, value in nearest_features.items()
            }
        return features

    def _position_features(self) -> dict[str, np.ndarray]:
        # A page's core is the element with the highest prose score over its own text and its children's text.
        prose = np.ceil(self._prose())
        is_container = self._group == _TAG_TO_GROUP["div"]
        scores = sum(
            np.bincount(ancestor, prose * weight, len(prose))
            for ancestor, weight in (
                (self.parent, is_container),
                (self.parent[self.parent], np.where(is_container, 0.75, 1)),
            )
        )
        roots = np.flatnonzero(self._depth == 0)
        core = np.lexsort((-scores, self.page))[roots][self.page]
        contains_core = (self._node <= core) & (core < self._end)
        common_ancestor = self._nearest(contains_core)
        prose_before, titles_before = (
            np.cumsum(values) - values
            for values in (prose, self._group == _TAG_TO_GROUP["h1"])
        )
        branch = self._nearest(contains_core[self.parent])
        return {
            "depth": self._depth,
            "prose_before": prose_before - prose_before[self._root],
            "prose_after": (prose_before + self._below(prose))[self._root]
            - prose_before
            - self._below(prose),
            "after_title": titles_before > titles_before[self._root],
            "holds_core": contains_core,
            "after_core": self._node >= self._end[core],
            "levels_above_core": self._depth[core] - self._depth[common_ancestor],
            "levels_off_core": self._depth - self._depth[common_ancestor],
            "core_has_title": self._below(self._group == _TAG_TO_GROUP["h1"])[core] > 0,
            "meeting_share_of_text": self._share_of_page(self._chars)[common_ancestor],
            "branch_link_density": (
                self._below(self._link_chars) / np.maximum(1, self._below(self._chars))
            )[branch],
            "branch_controls": self._below(self._controls)[branch],
            "branch_is_box": is_container[branch],
        }

    def _sibling_features(
        self, subtree: dict[str, np.ndarray]
    ) -> dict[str, np.ndarray]:
        def average_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
            return (
                np.bincount(group_ids, values) / np.maximum(1, np.bincount(group_ids))
            )[group_ids]

        parent_group_key = self.parent * len(_BLOCK_TAG_GROUPS) + self._group
        following = np.where(self._end < self._end[self.parent], self._end, self._node)
        preceding = self._node.copy()
        preceding[following[following != self._node]] = self._node[
            following != self._node
        ]
        features = {
            "n_siblings": np.bincount(self.parent)[self.parent],
            "n_alike": np.bincount(parent_group_key)[parent_group_key],
            "alike_chars": average_by_group(parent_group_key, subtree["chars"]),
            "sibling_link_density": average_by_group(
                self.parent, subtree["link_density"]
            ),
            "sibling_paragraphs": average_by_group(
                self.parent, subtree["is_paragraph"]
            ),
        }
        for side, sibling in (("preceding", preceding), ("following", following)):
            for name in ("chars_per_run", "link_density"):
                features[f"{side}_{name}"] = np.where(
                    sibling != self._node, subtree[name][sibling], -1
                )
        return features
