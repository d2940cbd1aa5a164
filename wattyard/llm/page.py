"""Parse a web page into text runs in an element tree. Accepts any string and runs in time linear in its length.

Only explicit markup, such as ``nav`` or ``hidden``, is treated as definite boilerplate. Class names and ids are hints:
they lower the score of the enclosed content, but an ancestor's names never disqualify a container from selection.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection
from enum import IntEnum
from html import unescape
from itertools import groupby
from operator import itemgetter

from xxhash import xxh3_64_intdigest

ROOT = "body"
#: A path is generalised by replacing each number with the wildcard, since numbers may differ between pages.
NUMBER, WILDCARD = "[0-9]+", "*"

# HTML tags grouped by their role in a page.
_CONTAINER_TAGS = frozenset("article center div form main section table".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select svg template".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li menu nav ol p pre summary tbody td tfoot th thead tr ul".split()
)
_FORMATTING_TAGS = frozenset("a b big code em font i s small strong u".split())
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
#: Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLICITLY_CLOSED_BY["tr"] = ("td", "th", "tr")

# Keywords in a class, id or role: boilerplate markers, ambiguous words that may also be an article's subject, generic
# filler words found in boilerplate names, and main content markers.
_BOILERPLATE_WORD = re.compile(
    r"ads?|ad(?:box|slot|sense|vert\w*)|breadcrumbs?|comments|commentlist|contentinfo|cookies?|disqus|footer|gdpr|"
    r"masthead|menubar|nav(?:bar)?|newsletter|pager|pagination|popup|promo|sidebar|signup|subscribe|toolbar|topbar"
)
_AMBIGUOUS_WORD = re.compile(
    r"adv|alert|banner|comment|complementary|consent|dialog|foot|login|menu|modal|navigation|notices?|promo\w+|"
    r"related|repl(?:y|ies)|search|shar(?:e|ing)|side|social|sponsor\w*|widgets?"
)
_GENERIC_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content entry form global icons inline "
    "item items links list main media page panel post posts primary reader section site stories text thread tools top "
    "user wrap wrapper".split()
)
_CONTENT_NAME = re.compile(r"\b(?:article|content|entry|main|post|story|text)\b")
#: Classes that describe the page or its state rather than the element.
_MODIFIER_PREFIX = re.compile(
    r"(?:author|category|format|has|is|lang|no|status|tag|with)-"
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
#: Numeric character references far outside the Unicode range, which can exceed Python's integer parsing limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


class _BoilerplateLevel(IntEnum):
    """Strength of the evidence that an element is boilerplate."""

    NONE = 0
    #: Kept inside the article, unless the same text appears alongside many other articles on the same host.
    SOME = 1
    #: Removed from the article.
    STRONG = 2


#: Score multiplier for the text inside an element, indexed by the element's boilerplate level.
_CONTENT_WEIGHTS = (1.0, 0.5, 0.001)


def _boilerplate_level_by_name(
    name: str, is_class: bool, in_content: bool
) -> _BoilerplateLevel:
    """Classify a class, id or role. Ids are often generated from headings, so one keyword in an id is weak evidence."""
    words = re.findall(r"[^\W\d_]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", name).lower())
    strong_markers = set(filter(_BOILERPLATE_WORD.fullmatch, words))
    markers = strong_markers | {
        word
        for word in words
        if _AMBIGUOUS_WORD.fullmatch(word) or (word == "header" and not in_content)
    }
    if not markers:
        return _BoilerplateLevel.NONE
    is_strong = (is_class and strong_markers) or _GENERIC_WORDS.issuperset(
        set(words) - markers
    )
    return (
        _BoilerplateLevel.STRONG
        if is_strong and words[0] != "content"
        else _BoilerplateLevel.SOME
    )


class _Element:
    """An HTML element with its boilerplate level (``doubt``) and its nearest ``container``, which may be itself.

    Containers also have a path segment (``step``) and ``children``.
    """

    doubt = _BoilerplateLevel.NONE
    hidden = leads = in_menu = False
    characters = link_characters = links = digest = 0
    weight = trust = 1.0
    score = 0.0

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        self.tag, self.parent = tag, parent
        if parent is None:
            self.block = self.container = self
            self.step = ROOT
            self.children = []
            self.article = None
            self.in_link = self.in_content = self.in_form = self.in_code = False
            return
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.in_link = tag == "a" or (parent.in_link and tag not in _CONTAINER_TAGS)
        self.in_content = parent.in_content or tag in ("article", "main")
        self.in_form = parent.in_form or tag == "form"
        self.in_code = parent.in_code or tag == "pre"
        is_boilerplate = tag in _BOILERPLATE_TAGS and not (
            tag == "header" and self.in_content
        )
        self.hidden = (
            parent.hidden
            or is_boilerplate
            or (self.in_form and tag in ("label", "legend"))
        )
        selector = self._read(attributes) if attributes else ""
        self.container = parent.container
        self.article = parent.article
        if not self.hidden and (tag in _CONTAINER_TAGS or (tag == "td" and selector)):
            parent.container.children.append(self)
            self.container = self
            self.step = tag + selector.replace(">", "_")
            self.children = []
            if tag == "article":
                self.article, self.weight = self, 3.0

    def _read(self, attributes: str) -> str:
        """Apply the hints in the attributes and return the path selector: the classes, falling back to the id."""
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        self.hidden |= "hidden" in attrs or attrs.get("aria-hidden") == "true"
        self.hidden |= "display:none" in attrs.get("style", "").replace(" ", "").lower()
        if self.block is not self or self.parent.in_code:
            return ""
        classes = [
            name
            for name in attrs.get("class", "").split()
            if not _MODIFIER_PREFIX.match(name)
        ]
        names = [
            *classes,
            attrs.get("role", ""),
            "" if re.fullmatch("h[1-6]", self.tag) else attrs.get("id", ""),
        ]
        levels = {
            name: _boilerplate_level_by_name(name, name in classes, self.in_content)
            for name in names
            if name
        }
        self.doubt = max(levels.values(), default=_BoilerplateLevel.NONE)
        unflagged_names = " ".join(name for name, level in levels.items() if not level)
        is_content = _CONTENT_NAME.search(
            re.sub(r"[\d_]|(?<=[a-z])(?=[A-Z])", " ", unflagged_names).lower()
        )
        if (is_content and self.tag in ("article", "main")) or self.tag in (
            "td",
            "th",
            "tr",
        ):
            self.doubt = min(self.doubt, _BoilerplateLevel.SOME)
        if is_content:
            self.in_content, self.weight = True, 1.5
        return "".join(f".{name}" for name in sorted(set(classes))) or (
            f"#{attrs['id']}" if "id" in attrs else ""
        )


class Page:
    """A parsed page with scored containers. Text can be extracted from any container with boilerplate removed.

    A *path* lists the containers from the body down, each by its tag and classes, such as ``body>div.post>article``.
    Sibling containers with the same tag and no class or id are indexed: ``div[2/3]`` is the second of three.
    """

    def __init__(self, html: str):
        self._elements = [_Element(ROOT, "", None)]
        self._runs: list[tuple[int, _Element, str]] = []
        self._parse(_OVERSIZED_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")))
        self._elements = [element for element in self._elements if not element.hidden]
        self._runs = [run for run in self._runs if not run[1].hidden]
        self._containers = [
            element for element in self._elements if element.container is element
        ]
        self._number_siblings()
        self._weigh_doubts()
        self._score()

    def _parse(self, html: str) -> None:
        current = self._elements[0]
        open_elements = defaultdict(list)
        block_id = 0
        position = 0

        def close_tag(element: _Element, tag: str) -> _Element:
            while True:
                open_elements[element.tag].pop()
                if element.tag == tag:
                    return element.parent
                element = element.parent

        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._runs.append((block_id, current, html[position : markup.start()]))
            position = markup.end()
            _, is_end_tag, tag, attributes = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag in _BLOCK_TAGS or tag == "br":
                block_id += 1
            if (is_end_tag or tag == "a") and open_elements[tag]:
                # Closing a formatting tag that was opened outside the current container must not close the container.
                if (
                    tag not in _FORMATTING_TAGS
                    or open_elements[tag][-1].container is current.container
                ):
                    current = close_tag(current, tag)
            if is_end_tag:
                continue
            while tag in _BLOCK_TAGS and (
                current.block.tag == "p"
                or current.block.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                current = close_tag(current, current.block.tag)
            if tag not in _VOID_TAGS and (
                tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
            ):
                current = _Element(tag, attributes, current)
                self._elements.append(current)
                open_elements[tag].append(current)
        self._runs.append((block_id, current, html[position:]))

    def _number_siblings(self) -> None:
        for container in self._containers:
            for tag in (
                ("center", "div", "table") if len(container.children) > 1 else ()
            ):
                siblings = [child for child in container.children if child.step == tag]
                for position, child in enumerate(
                    siblings if len(siblings) > 1 else (), 1
                ):
                    child.step = f"{tag}[{position}/{len(siblings)}]"

    def _weigh_doubts(self) -> None:
        for _, element, text in self._runs:
            if stripped := text.strip():
                element.characters += len(stripped)
                element.digest += xxh3_64_intdigest(stripped.encode(errors="replace"))
        root, *descendants = self._elements
        for element in reversed(descendants):
            parent = element.parent
            parent.characters += element.characters
            parent.digest += element.digest
            parent.link_characters += (
                element.characters if element.in_link else element.link_characters
            )
            parent.links += element.links + (element.tag == "a")
            is_title = element.tag == "h1" or (
                element.tag == "h2" and element.article is not None
            )
            parent.leads |= element.leads or is_title or element.tag == "main"
        for element in descendants:
            non_link_chars = element.characters - element.link_characters
            is_form = element.tag == "form"
            # An element with the title and most of the non-link text wraps the article, regardless of its name.
            if (
                element.leads or is_form
            ) and 2 * non_link_chars > root.characters - root.link_characters:
                element.doubt, is_form = _BoilerplateLevel.NONE, False
            element.trust = (
                element.parent.trust * _CONTENT_WEIGHTS[max(element.doubt, is_form)]
            )
            is_menu = (
                element.links >= 3
                and 5 * non_link_chars < element.characters
                and element.tag != "p"
                and not element.leads
            )
            element.in_menu = is_menu or element.parent.in_menu
            if is_form:
                element.doubt = _BoilerplateLevel.STRONG
            elif is_menu or (
                element.container is element and element.step.endswith("]")
            ):
                element.doubt = max(element.doubt, _BoilerplateLevel.SOME)

    def _score(self) -> None:
        """Score each container by its weighted text length plus 0.6 of its children's, with a headline boost."""
        text_scores: Counter[_Element] = Counter()
        for _, element, text in self._runs:
            text_scores[element.container] += (
                len(text.strip()) * element.trust * (0.1 if element.in_link else 1)
            )
        h1_containers = [
            element.container for element in self._elements if element.tag == "h1"
        ]
        for container in reversed(self._containers):
            container.score = (
                text_scores[container]
                * container.weight
                * (2 if container in h1_containers[-1:] else 1)
            )
            if container.parent:
                text_scores[container.parent.container] += 0.6 * text_scores[container]

    def matches(self, path: str) -> list[_Element]:
        """Return the containers matching an exact or generalised path; only the best if a position is a wildcard."""
        matched = self._elements[:1]
        for step in path.split(">")[1:]:
            children = (child for container in matched for child in container.children)
            matched = [
                child
                for child in children
                if step in (child.step, re.sub(NUMBER, WILDCARD, child.step))
            ]
        if matched and f"[{WILDCARD}/" in path:
            return [max(matched, key=lambda container: container.score)]
        return matched

    def best_path(self) -> str | None:
        """Return the most likely article path based on this page alone, or None if the page has no article.

        Scores are summed over containers with the same path, and ties go to the first. If the best container is
        inside an ``article`` element, that element's path is returned.
        """
        first_by_path = {}
        representatives = {}
        scores = Counter()
        for container in self._containers:
            parent_key = (
                container.parent and representatives[container.parent.container]
            )
            representatives[container] = first_by_path.setdefault(
                (parent_key, container.step), container
            )
            scores[representatives[container]] += container.score * (
                container.doubt < _BoilerplateLevel.STRONG
            )
        best, steps = max(scores, key=scores.get), []
        best = best.article or best
        while best:
            steps.append(best.step)
            best = best.parent and best.parent.container
        path = ">".join(reversed(steps))
        retained = self._kept(path)
        return (
            path
            if any(
                element in retained and text.strip() for _, element, text in self._runs
            )
            else None
        )

    def _kept(self, path: str, repeated_digests: Collection[int] = ()) -> set[_Element]:
        retained = set(self.matches(path))
        for element in self._elements:
            if element.parent in retained and element.doubt < _BoilerplateLevel.STRONG:
                if not element.doubt or element.digest % 2**63 not in repeated_digests:
                    retained.add(element)
        return retained

    def digests(self, path: str) -> tuple[int, list[int]]:
        """Return a digest of the text under a path, and the digests of its candidate boilerplate elements."""
        candidates = {
            element.digest % 2**63
            for element in self._kept(path)
            if element.doubt and element.digest
        }
        return sum(
            container.digest for container in self.matches(path)
        ) % 2**63, sorted(candidates)

    def text(self, path: str, repeated_digests: Collection[int] = ()) -> str:
        """Return the text under a path, one block per line, with HTML entities decoded and whitespace normalised.

        Boilerplate is removed, including candidate elements whose :meth:`digests` are in ``repeated_digests``.
        """
        retained = self._kept(path, repeated_digests)
        runs = [run for run in self._runs if run[1] in retained]
        if path == ROOT:
            # The article has no enclosing container, so treat leading and trailing link lists as menus.
            content_indices = [
                i
                for i, (_, element, text) in enumerate(runs)
                if text.strip() and not element.in_menu
            ]
            runs = (
                runs[content_indices[0] : content_indices[-1] + 1]
                if content_indices
                else []
            )
        blocks = (
            "".join(unescape(text) for *_, text in block)
            for _, block in groupby(runs, itemgetter(0))
        )
        return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))
