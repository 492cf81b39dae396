"""Parse a page into text blocks and their containers in a single pass that tolerates malformed HTML."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import batched, pairwise, takewhile

# HTML tags, grouped by their role in the page layout.
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_LIST_TAGS = frozenset("dl ol table ul".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Inside an article, a header contains the title and a nested article is a reader comment.
_ARTICLE_BOILERPLATE_TAGS = _BOILERPLATE_TAGS - {"header"} | {"article"}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _LIST_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        """address blockquote caption dd details dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 li p pre summary th
    tr""".split()
    )
)
_CONTROL_TAGS = frozenset(
    "audio button canvas label noscript object select svg template video".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as main content or as noise.
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
_NOISE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply respond share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
# Classes with these prefixes describe a page's state or topic, not the site's layout.
_IGNORED_CLASS_PREFIXES = (
    "author-",
    "category-",
    "has-",
    "is-",
    "no-",
    "tag-",
    "with-",
)

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|style|itemprop", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile("&#0*+([0-9]{1,8})[0-9]*")
_NOISE_HEADING = re.compile(
    r"(?i)(?:[0-9]+ )?(?:comments?|replies|responses|related (?:articles|posts))[ :()0-9]*"
)
# In a class or id, long numbers are page-specific; short ones, such as grid widths, are part of the layout.
_PAGE_NUMBER = re.compile("[0-9]{3,}|/")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# A text's score is multiplied by this factor for each container between it and the one being scored.
_SCORE_DECAY = 0.6
_MAX_LINK_DENSITY = 0.8
_MAX_TITLE_CHARS = 300


class _Element:
    """A block element. After scoring, ``chars``, ``link_chars`` and ``score`` include its non-noise descendants."""

    def __init__(
        self,
        tag: str,
        step: str,
        parent: _Element | None,
        is_noise: bool,
        is_content: bool,
    ) -> None:
        self.tag = tag
        self.step = step
        self.parent = parent
        self.is_noise = is_noise
        self.is_content = is_content
        self.article = self if tag == "article" else parent and parent.article
        self.has_title = tag == "h1"
        self.holds_article = tag == "main" or (
            self.has_title and self.article is not None
        )
        self.chars = self.link_chars = 0
        self.score = 0.0


class Page:
    """A parsed page. A container's *path* is the tags and class names from the body down to it."""

    def __init__(self, markup: str) -> None:
        self._elements = [_Element("body", "body", None, False, False)]
        self._blocks: list[tuple[_Element, str]] = []
        self._read(markup)
        self._score()

    def best_path(self) -> str | None:
        """Return the path of the most likely article container, or None if the page has no content text."""
        steps, element = [], self._best()
        while element:
            steps.append(element.step)
            element = element.parent
        return "/".join(reversed(steps)) or None

    def main_text(self, paths: Sequence[str] = ()) -> tuple[str, str | None]:
        """Return ``(text, path)`` for the first matching path, falling back to the page's own best path."""
        for path in paths:
            if containers := self._at(path):
                return self._text_under(containers), path
        path = self.best_path()
        return self._text_under(self._at(path)) if path else "", path

    def _read(self, markup: str) -> None:
        block, fragments, open_counts = self._elements[0], [], Counter()
        # For each open tag: its name, and the block, link and suppression state to restore when it closes.
        stack: list[tuple[str, _Element, bool, bool]] = []
        in_link = suppressed = False

        def flush_block() -> None:
            if text := "".join(fragments).strip():
                self._blocks.append((block, text))
                block.chars += len(text)
            fragments.clear()

        def close_tag(tag: str) -> None:
            nonlocal block, in_link, suppressed
            name = None
            while name != tag:
                name, outer_block, in_link, suppressed = stack.pop()
                open_counts[name] -= 1
                if outer_block is not block:
                    flush_block()
                    block = outer_block

        for text, _, slash, tag, attributes in batched(
            [*_MARKUP.split(markup), None, None, None, None], 5
        ):
            if text and not suppressed:
                fragments.append(
                    html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
                if in_link and block.tag != "h1":
                    block.link_chars += len(fragments[-1].strip())
            if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if tag in ("br", "hr"):
                flush_block()
            elif slash:
                if open_counts[tag]:
                    close_tag(tag)
            elif (
                tag in _BLOCK_TAGS
                or not attributes.endswith(('"/', "'/", " /"))
                and attributes != "/"
            ):
                while tag in _BLOCK_TAGS and (
                    block.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(block.tag, ())
                ):
                    close_tag(block.tag)
                step, is_noise, is_content = _classify_element(tag, attributes)
                stack.append((tag, block, in_link, suppressed))
                open_counts[tag] += 1
                if tag in _BLOCK_TAGS:
                    flush_block()
                    is_boilerplate = tag in (
                        _ARTICLE_BOILERPLATE_TAGS
                        if block.article
                        else _BOILERPLATE_TAGS
                    )
                    block = _Element(
                        tag, step, block, is_noise or is_boilerplate, is_content
                    )
                    self._elements.append(block)
                else:
                    in_link, suppressed = (
                        in_link or tag == "a",
                        suppressed or is_noise or tag in _CONTROL_TAGS,
                    )
        flush_block()

    def _score(self) -> None:
        for element in self._elements:
            element.score = element.chars - element.link_chars
        first_children = {
            child
            for parent, child in pairwise(self._elements[1:])
            if child.parent is parent
        }
        for element, text in self._blocks:
            if (
                element.tag in ("h2", "h3", "h4")
                and element in first_children
                and _NOISE_HEADING.fullmatch(text)
            ):
                element.parent.is_noise = True
        for element in reversed(self._elements[1:]):
            parent, is_container = element.parent, element.tag in _CONTAINER_TAGS
            if element.holds_article:
                element.is_noise = element.is_noise and element.tag in (
                    "article",
                    "aside",
                    "h1",
                )
                parent.holds_article |= not element.is_noise
            elif (
                is_container or element.tag in _LIST_TAGS
            ) and element.link_chars > _MAX_LINK_DENSITY * element.chars:
                element.is_noise = True
            if not element.is_noise:
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.score += element.score * (_SCORE_DECAY if is_container else 1)
                parent.has_title |= element.has_title
                parent.is_content |= element.tag == "h1" and parent.tag != "body"
        for element in self._elements[1:]:
            element.is_noise |= element.parent.is_noise

    def _best(self) -> _Element | None:
        """Return the top-scoring container, expanded to its article or to a parent that mostly just adds a title."""
        body, *descendants = self._elements
        parts = _select_content_containers(
            [
                body,
                *(
                    el
                    for el in descendants
                    if el.tag in _CONTAINER_TAGS and not el.is_noise
                ),
            ]
        )
        best = max(parts, key=_score_container)
        if best.score <= 0:
            return None
        parent = best.parent
        content_chars = sum(part.chars for part in parts)
        adds_title = (
            parent and parent.parent and parent.has_title and not best.has_title
        )
        return best.article or (
            parent
            if adds_title and parent.chars <= content_chars + _MAX_TITLE_CHARS
            else best
        )

    def _at(self, path: str) -> set[_Element]:
        """Return the top-scoring container at this path, along with any siblings that continue its content."""
        steps = path.split("/")
        depths = {None: -1}
        for element in self._elements:
            depth = depths.get(element.parent, len(steps)) + 1
            if (
                depth < len(steps)
                and element.step == steps[depth]
                and not element.is_noise
            ):
                depths[element] = depth
        matches = [
            element for element, depth in depths.items() if depth == len(steps) - 1
        ]
        return set(_select_content_containers(matches))

    def _text_under(self, selected: set[_Element]) -> str:
        """Join the text blocks in the selected containers, including the title if it immediately precedes them."""
        has_title = any(container.has_title for container in selected)
        for element in self._elements:
            if element.parent in selected and not element.is_noise:
                selected.add(element)
        text_elements = (element for element, _ in self._blocks if not element.is_noise)
        preceding = list(
            takewhile(lambda element: element not in selected, text_elements)
        )
        selected.update(el for el in preceding[-1:] if el.tag == "h1" and not has_title)
        return "\n".join(
            " ".join(text.split())
            for element, text in self._blocks
            if element in selected
        )


def _select_content_containers(containers: Sequence[_Element]) -> list[_Element]:
    """Return the top-scoring container or sibling group. Sibling sections, and divs sharing a class, are grouped."""
    groups = defaultdict(list)
    for el in containers:
        groups[
            (el.parent, el.step) if el.step.startswith(("section", "div.")) else el
        ].append(el)
    return max(
        groups.values(), key=lambda group: sum(map(_score_container, group)), default=[]
    )


def _score_container(container: _Element) -> float:
    return container.score * (
        1 + container.is_content + 2 * (container.tag == "article")
    )


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's path step, whether it is hidden or marked as noise, and whether it is marked as content."""
    if not attributes or not _RELEVANT_ATTRIBUTE.search(attributes):
        return tag, False, tag == "main"
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name
        for name in values.get("class", "").split()
        if not name.startswith(_IGNORED_CLASS_PREFIXES)
    ]
    # Heading and anchor ids are usually generated from their text, so they do not indicate the element's role.
    element_id = (
        values.get("id", "") if tag in _CONTAINER_TAGS or tag in _LIST_TAGS else ""
    )
    names = " ".join(
        [*classes, element_id, values.get("role", ""), values.get("itemprop", "")]
    )
    words = {word.lower() for word in _NAME_PART.findall(names)}
    style = values.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or "display:none" in style
    )
    layout_names = sorted(
        {_PAGE_NUMBER.sub("", name.lower()) for name in classes or [element_id]} - {""}
    )
    is_content = tag == "main" or not words.isdisjoint(_CONTENT_WORDS)
    return (
        ".".join([tag, *layout_names]),
        is_hidden or not words.isdisjoint(_NOISE_WORDS),
        is_content,
    )
