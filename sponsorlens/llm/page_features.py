"""Extract features from a page's DOM nodes for the content model."""

import re
from functools import lru_cache

from sponsorlens.llm.dom import HEADINGS, TEXT, Node

# Keywords in class names, ids and roles, grouped by the page section they usually indicate.
SECTION_KEYWORDS = {
    "menu": "nav navbar navigation menu breadcrumb crumb pagination pager toolbar topbar tag toc",
    "header": "masthead banner branding logo byline",
    "footer": "footer foot contentinfo colophon copyright legal",
    "sidebar": "sidebar side aside complementary widget rail related recommended popular trending teaser",
    "notice": "cookie consent gdpr notice alert modal popup dialog paywall disclaimer share sharing social",
    "advert": "ad advert advertisement advertising adsense sponsor sponsored promo promotion",
    "form": "form search newsletter subscribe signup login",
    "comments": "comment reply replie respond response discussion feedback disqus",
    "article": "article content main post entry story text prose body",
}
# Phrases common in short boilerplate blocks.
BOILERPLATE_PHRASES = (
    "advertisement, sponsored, cookies, subscribe, newsletter, sign up, log in, share this, related, read more, "
    "comments, replies, reply, posted by, wrote:, says:, all rights reserved, privacy policy, ©"
).split(", ")
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
# Words that form compounds with section keywords, as in `commentlist`.
LAYOUT_WORDS = frozenset(
    "area bar block bottom box container header left links list page right section site slot sub top unit user wrap"
    " wrapper".split()
)
# Classes with these prefixes describe an element's state or topic, not its purpose.
STATE_PREFIXES = (
    "has-",
    "no-",
    "with-",
    "category-",
    "tag-",
    "comments-open",
    "comments-closed",
)

_SECTION_BY_KEYWORD = {
    word: section
    for section, words in SECTION_KEYWORDS.items()
    for word in words.split()
}
_ARTICLE_TAGS = ("article", "main")
_MAX_KEYWORD_LENGTH = max(map(len, _SECTION_BY_KEYWORD))
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_BOILERPLATE_PATTERN = re.compile("|".join(map(re.escape, BOILERPLATE_PHRASES)))
_SHORT_BLOCK = 160
_PROSE_TAGS = (
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figure figcaption".split()
)
_TAG_FAMILIES = dict.fromkeys(_PROSE_TAGS, "prose") | {TEXT: TEXT}
_ROLE_WEIGHTS = {"furniture": 0.001, "plain": 1, "article": 8}
_TITLE_LEAD = 100


def classify_roles(nodes: list[Node]) -> list[str]:
    """Classify each node by its tag and names as `furniture` (boilerplate), `article`, `header` or `plain`.

    A `header` may belong to either the article or the boilerplate. An element that matches both
    article and boilerplate is classified as `article` if it contains the first `h1`.
    """
    roles = [
        _classify_role(
            node.tag,
            (
                f"{node.names} {node.id}"
                if node.id and not _is_anchor(nodes, index)
                else node.names
            ),
        )
        for index, node in enumerate(nodes)
    ]
    ancestor = next((node.parent for node in nodes if node.tag == "h1"), 0)
    while ancestor:
        if nodes[ancestor].tag in _ARTICLE_TAGS or "article" in map(
            _lookup_section, _tokenize_names(nodes[ancestor].names)
        ):
            roles[ancestor] = "article"
        ancestor = nodes[ancestor].parent
    return roles


def _is_anchor(nodes: list[Node], index: int) -> bool:
    """Return whether the node's id belongs to a heading or just repeats its section's heading text.

    Comment and advert sections are excluded, since their ids can also match their headings.
    """
    if nodes[index].tag in HEADINGS:
        return True
    words = _tokenize_names(nodes[index].id)
    heading = next((node for node in nodes[index + 1 : index + 3] if node.text), None)
    return (
        heading is not None
        and nodes[heading.parent].tag in HEADINGS
        and words == _tokenize_names(heading.text)
        and {"comments", "advert"}.isdisjoint(map(_lookup_section, words))
        and not all(map(_lookup_section, words))
    )


@lru_cache(maxsize=2**14)
def _classify_role(tag: str, names: str) -> str:
    words = _tokenize_names(
        " ".join(name for name in names.split() if not name.startswith(STATE_PREFIXES))
    )
    sections = set(map(_lookup_section, words)) - {None}
    if tag in BOILERPLATE_TAGS or sections - {"article"}:
        return "furniture"
    if sections or tag in _ARTICLE_TAGS:
        return "article"
    return "header" if tag == "header" or "header" in words else "plain"


def _lookup_section(word: str) -> str | None:
    return _SECTION_BY_KEYWORD.get(word) or _SECTION_BY_KEYWORD.get(
        word.removesuffix("s")
    )


def _tokenize_names(names: str) -> list[str]:
    return [
        token
        for word in _WORD_PATTERN.findall(names)
        for token in _split_compound(word.lower())
    ]


def _split_compound(word: str) -> tuple[str, ...]:
    """Split an unknown word into two known words if possible; otherwise return it unsplit."""
    for split_at in range(
        2, 0 if _lookup_section(word) else min(len(word), _MAX_KEYWORD_LENGTH + 2)
    ):
        if all(
            token in LAYOUT_WORDS or _lookup_section(token)
            for token in (word[:split_at], word[split_at:])
        ):
            return word[:split_at], word[split_at:]
    return (word,)


def node_features(nodes: list[Node]) -> list[tuple[str, ...]]:
    """Return a fixed-length tuple of categorical features for each node."""
    stats = _PageStats(nodes)
    return [stats.features(index) for index in range(len(nodes))]


class _PageStats:
    """Subtree aggregates for each node, plus two reference nodes used for positional features.

    The reference nodes are the title and the *core*: the container with the most prose in its
    direct children, weighted in favour of containers near the title or marked as the article.
    """

    def __init__(self, nodes: list[Node]):
        self.nodes, node_count = nodes, len(nodes)
        self.families = [_TAG_FAMILIES.get(node.tag, "container") for node in nodes]
        self.chars = [len(node.text) for node in nodes]
        self.links = [node.link_chars for node in nodes]
        self.controls = [node.controls for node in nodes]
        self.last = list(range(node_count))
        self.prose = [0] * node_count
        self.phrased = [
            len(node.text) < _SHORT_BLOCK
            and bool(_BOILERPLATE_PATTERN.search(node.text.lower()))
            for node in nodes
        ]
        self.children: list[list[str]] = [[] for _ in nodes]
        self.precedes_prose = [False] * node_count
        for index in range(node_count - 1, 0, -1):
            self._add_to_parent(index, nodes[index].parent)

        self.roles = classify_roles(nodes)
        self.within = ["plain"] * node_count
        for index, node in enumerate(nodes[1:], 1):
            inherited_role = self.within[node.parent]
            parent_role = self.roles[node.parent]
            use_parent_role = (
                parent_role == "furniture"
                or nodes[node.parent].tag == "main"
                or inherited_role == "plain"
            )
            self.within[index] = parent_role if use_parent_role else inherited_role
            if self.roles[index] == "header":
                is_article_header = (
                    self.within[index] == "article"
                    or node.parent
                    and self.precedes_prose[index]
                )
                self.roles[index] = "plain" if is_article_header else "furniture"

        headings = [index for index, node in enumerate(nodes) if node.tag == "h1"]
        title_scores = {
            index: (self.within[index] == "article", self._unlinked(index))
            for index in headings
        }
        self.title = max(
            (index for index in headings if any(title_scores[index])),
            key=title_scores.get,
            default=0,
        )
        self.core = max(range(node_count), key=self._claim_to_core)

    def features(self, index: int) -> tuple[str, ...]:
        node = self.nodes[index]
        family = self.families[index]
        role = self.roles[index]
        parent = max(node.parent, 0)
        children = self.children[index]
        kind = f"{self.nodes[parent].tag} text" if node.tag == TEXT else node.tag
        core_relation = self._place(index, self.core)
        title_relation = self._place(index, self.title) if self.title else "untitled"
        position = f"{family} {core_relation} core"
        link_density_bucket = -(-4 * self.links[index] // max(self.chars[index], 1))
        return (
            f"kind {kind}",
            f"{kind} {core_relation} core",
            f"named {role}",
            f"named {role}, {core_relation} core",
            f"named {role}, {title_relation} title",
            f"{family} within {self.within[index]}",
            f"{family} linked {link_density_bucket}",
            position,
            f"{position}, {title_relation} title, which is {self._place(self.title, self.core)} core",
            f"{position}, parent {self._place(parent, self.core)} and {self.roles[parent]}",
            f"{position}, within {self.within[index]}",
            f"{position}, of length {min(self.chars[index].bit_length() // 2, 6)}",
            f"{position}, linked {link_density_bucket}",
            f"{position}, controls {self.controls[index] > 0}",
            f"{position}, phrase {self.phrased[index]}",
            f"{position}, before prose {self.precedes_prose[index]}, nested {'container' in children}",
            f"{position}, holds {[min(children.count(child_family), 3) for child_family in (TEXT, 'prose', 'container')]}",
        )

    def _add_to_parent(self, index: int, parent: int) -> None:
        self.chars[parent] += self.chars[index]
        self.links[parent] += self.links[index]
        self.controls[parent] += self.controls[index]
        self.phrased[parent] |= self.phrased[index]
        self.last[parent] = max(self.last[parent], self.last[index])
        self.children[parent].append(self.families[index])
        self.precedes_prose[index] = self.prose[parent] > 0
        if self.families[index] != "container":
            self.prose[parent] += self._unlinked(index)

    def _unlinked(self, index: int) -> int:
        return self.chars[index] - self.links[index]

    def _claim_to_core(self, index: int) -> float:
        if self.families[index] != "container":
            return 0
        is_near_title = self.title and (
            index <= self.title <= self.last[index]
            or 0 < index - self.last[self.title] <= 3
        )
        role_weight = (
            _ROLE_WEIGHTS[self.roles[index]] * _ROLE_WEIGHTS[self.within[index]] ** 0.5
        )
        return self.prose[index] * role_weight * (_TITLE_LEAD if is_near_title else 1)

    def _place(self, index: int, reference_index: int) -> str:
        if index <= reference_index:
            return "around" if reference_index <= self.last[index] else "before"
        return "inside" if index <= self.last[reference_index] else "after"
