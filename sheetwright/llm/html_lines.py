"""Parse an HTML page into text lines, one per block element, annotated with context from the markup.

Text is only removed here on an unambiguous signal: an element such as ``<nav>``, a role, or a name made up entirely of
boilerplate words, such as ``cookie-notice``. A name that merely contains such a word, such as ``comments-open``, is a
*hint*. Hints never count against the element that holds the main content or against its paragraphs, and most other
hints are resolved later by comparing pages from the same host.
"""

import re
from collections import Counter, defaultdict
from enum import IntEnum
from itertools import pairwise
from typing import NamedTuple

from sheetwright.llm.html_tokens import (
    parse_attributes,
    decode_char_refs,
    tokenize_html,
)

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Prose elements and layout-only elements. Each of them starts and ends a line.
_PARAGRAPH_TAGS = frozenset("blockquote p pre".split())
_PROSE_TAGS = (
    _HEADING_TAGS
    | _PARAGRAPH_TAGS
    | frozenset("article caption dd dt figcaption li summary td th".split())
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address aside body br center details dialog div dl fieldset figure footer form header hgroup hr html legend main "
    "menu nav ol section table tbody tfoot thead tr ul".split()
)

# Void elements, elements whose content is not readable text, and elements implicitly closed by a same-name sibling.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option p td th tr".split())

# Tags, and words in a class, id or role, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_AD_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _AD_WORDS | frozenset(
    "alert alertdialog banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo "
    "cookie cookies dialog footer masthead menu menubar modal nav navbar navigation newsletter notice pagination popup "
    "related replies search share sidebar sidenav social subnav subscribe topbar topnav widget".split()
)

# The subset that marks text which is never main content and varies from page to page.
_AD_OR_COMMENT_WORDS = _AD_WORDS | {
    word for word in _BOILERPLATE_WORDS if word.startswith("comment")
}

# Prefixes of names that describe the layout or topic rather than boilerplate, such as has-sidebar or tag-cookies.
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())

# Hint name for an article nested in another article, which is usually a user comment.
_NESTED_ARTICLE_HINT = "<article>"

# Maximum number of words in a byline, and of characters in a call to action.
_BYLINE_WORDS, _PROMPT_CHARS = 8, 200

# Minimum fraction of a page's prose that can qualify as its main content.
_MIN_STORY_SHARE = 0.2

_SENTENCE_END_PATTERN = re.compile(r"[.!?…。！？][^\w.!?…。！？]*\Z")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Suffixes of a self-closing tag. Any other trailing slash is part of an unquoted attribute value.
_SELF_CLOSING_SUFFIXES = (" /", '"/', "'/")


class Line(NamedTuple):
    """A line of text. ``is_article_prose`` means the markup marks it as content, even if an adjacent page repeats it.

    ``hint`` is the name of an enclosing element that counts as boilerplate if the host's other pages also have it.
    ``is_presumed_furniture`` is the fallback when there is no other page to compare against.
    """

    text: str
    is_heading: bool
    is_article_prose: bool
    hint: str | None = None
    is_presumed_furniture: bool = False


class Page(NamedTuple):
    """A parsed page. ``headline`` is the text of its ``<title>`` and ``<h1>`` elements, if any."""

    lines: list[Line]
    headline: str | None


class _HintStrength(IntEnum):
    """When a hint applies: if another page has the same line, if it has the hint, unless it lacks it, or always."""

    FAINT, SLIGHT, STRONG, CERTAIN = range(4)


class _BoilerplateHint(NamedTuple):
    """A boilerplate signal. ``start`` is the element's first line, which distinguishes elements with the same name."""

    doubt: _HintStrength
    name: str
    start: int


class _ElementContext(NamedTuple):
    """The context that text inherits from its enclosing elements.

    ``furniture_start`` and ``article_start`` are the first lines of the outermost boilerplate and article elements.
    """

    block: str = "body"
    unread: bool = False
    in_link: bool = False
    in_code: bool = False
    in_main: bool = False
    in_section: bool = False
    in_article_header: bool = False
    in_advert: bool = False
    furniture_depth: int = 0
    furniture_start: int | None = None
    article_start: int | None = None
    hint: _BoilerplateHint | None = None

    @property
    def in_article(self) -> bool:
        return self.article_start is not None

    @property
    def in_landmark(self) -> bool:
        return self.in_main or self.in_article

    @property
    def is_suspect(self) -> bool:
        return self.hint is not None and self.hint.doubt > _HintStrength.SLIGHT

    @property
    def is_condemned(self) -> bool:
        return self.hint is not None and self.hint.doubt is _HintStrength.CERTAIN


class _ContextualLine(NamedTuple):
    text: str
    place: _ElementContext
    only_links: bool


def read_page(html: str) -> Page:
    """Extract the page's lines in order, dropping those that the markup marks as boilerplate or outside the article.

    Character references are decoded and whitespace is collapsed. Malformed markup is tolerated.
    """
    parser = _LineParser(html)
    depth = _find_content_depth(parser.lines)
    lines = [
        line
        for line in parser.lines
        if line.place.furniture_depth <= depth and not _is_byline_or_menu(line)
    ]
    # An element may hold most of the main content but not most of the page, so evaluate hints at both scopes.
    lines = _clear_story_hints(_filter_to_landmarks(_clear_story_hints(lines)))
    lines = [
        line
        for line in _weaken_topic_hints(_weaken_prose_hints(lines))
        if not line.place.is_condemned
    ]
    titles = [
        parser.title,
        *(text for text, ctx, _ in lines if ctx.block == "h1" and not ctx.hint),
    ]
    return Page(
        list(map(_to_output_line, lines)), "\n".join(filter(None, titles)) or None
    )


def _to_output_line(line: _ContextualLine) -> Line:
    text, ctx, _ = line
    is_heading = ctx.block in _HEADING_TAGS
    if not ctx.hint:
        return Line(
            text,
            is_heading,
            ctx.in_article
            and ctx.block in _PROSE_TAGS
            and not _is_call_to_action(text),
        )
    if ctx.hint.doubt is _HintStrength.FAINT:
        return Line(text, is_heading, ctx.in_article and is_heading)
    return Line(text, is_heading, False, ctx.hint.name, ctx.is_suspect)


def _is_call_to_action(text: str) -> bool:
    """Check for a short line with two or more distinct boilerplate words, such as "Subscribe to our newsletter"."""
    return (
        len(text) <= _PROMPT_CHARS
        and len(_BOILERPLATE_WORDS.intersection(_split_name_words(text))) > 1
    )


def _find_content_depth(lines: list[_ContextualLine]) -> int:
    """Return how many boilerplate nesting levels to ignore, as some sites wrap a page in a form or a sidebar class.

    Such a wrapper contains either the only article, or all non-link text along with nested boilerplate.
    """
    candidates = [
        ctx for _, ctx, only_links in lines if ctx.in_article or not only_links
    ]
    if content_depths := [
        ctx.furniture_depth
        for ctx in candidates
        if ctx.in_article or not ctx.furniture_depth
    ]:
        return min(content_depths)
    if len({ctx.furniture_start for ctx in candidates}) != 1:
        return 0
    min_depth = min(ctx.furniture_depth for ctx in candidates)
    return (
        min_depth
        if any(line.place.furniture_depth > min_depth for line in lines)
        else 0
    )


def _is_byline_or_menu(line: _ContextualLine) -> bool:
    """Check for a byline or menu. In an article header, a short non-sentence is a byline and other text is the lead."""
    text, ctx, only_links = line
    is_byline = (
        ctx.in_article_header
        and text.count(" ") < _BYLINE_WORDS
        and not _SENTENCE_END_PATTERN.search(text)
    )
    is_menu = only_links and (ctx.in_article_header or not ctx.in_article)
    return ctx.block not in _HEADING_TAGS and (is_byline or is_menu)


def _clear_story_hints(lines: list[_ContextualLine]) -> list[_ContextualLine]:
    """Clear the hints that share a name with the element holding the main content.

    Such a name covers at least ``_MIN_STORY_SHARE`` of all prose, and one of its elements has over twice the preceding
    prose. Lines are weighted by squared length, since menus and notes are many short lines and content a few long ones.
    """
    if not any(line.place.hint for line in lines):
        return lines
    weighted_hints = [
        (ctx.hint, len(text) ** 2)
        for text, ctx, _ in lines
        if ctx.block not in _HEADING_TAGS
    ]
    weight_by_element = Counter()
    weight_by_name = Counter()
    for hint, weight in weighted_hints:
        weight_by_element[hint] += weight
        weight_by_name[hint and hint.name] += weight

    cleared_names = set()
    preceding_weight = 0
    min_weight = _MIN_STORY_SHARE * weight_by_name.total()
    for hint, weight in weighted_hints:
        if (
            hint
            and weight_by_element[hint] > 2 * preceding_weight
            and weight_by_name[hint.name] >= min_weight
        ):
            cleared_names.add(hint.name)
        preceding_weight += weight * (not hint or hint.name in cleared_names)
    return _replace_hints(
        lines,
        {
            hint: None
            for hint in weight_by_element
            if hint and hint.name in cleared_names
        },
    )


def _weaken_prose_hints(lines: list[_ContextualLine]) -> list[_ContextualLine]:
    """Weaken hints on prose elements without link-only lines, if they are in the main content or named after a heading.

    Many articles have a ``share-price`` or ``related-work``, so finding that name on an adjacent page is not a signal.
    """
    hinted_lines = [
        (line.place.hint, line)
        for line in lines
        if line.place.hint and not line.place.is_condemned
    ]
    if not hinted_lines:
        return lines
    headings = (
        (hint, line.text)
        for hint, line in hinted_lines
        if line.place.block in _HEADING_TAGS
    )
    heading_hints = {
        hint
        for hint, heading in headings
        if _split_name_words(heading) == _split_name_words(hint.name)
    }
    to_weaken = (
        hint
        for hint in _find_prose_hints(hinted_lines)
        if hint.doubt is _HintStrength.SLIGHT or hint in heading_hints
    )
    return _replace_hints(
        lines, {hint: hint._replace(doubt=_HintStrength.FAINT) for hint in to_weaken}
    )


def _weaken_topic_hints(lines: list[_ContextualLine]) -> list[_ContextualLine]:
    """Weaken hints on main-content prose whose element name only incidentally contains an ad or comment word.

    User comments follow the content, so a mid-article ``expert-comment`` is part of it. Ads can appear anywhere, but a
    page that mentions "ad hoc" may have an ``ad-hoc-networks`` section, which is dropped only if the next page has one.
    """
    flagged_lines = [
        (line.place.hint, line)
        for line in lines
        if line.place.is_condemned and line.place.in_landmark
    ]
    words_by_hint = {
        hint: _split_name_words(hint.name)
        for hint in _find_prose_hints(flagged_lines)
        if hint.name != _NESTED_ARTICLE_HINT
    }
    words_by_hint = {
        hint: words
        for hint, words in words_by_hint.items()
        if not _BOILERPLATE_WORDS.issuperset(words)
    }
    if not words_by_hint:
        return lines
    sentences = (text for text, _, _ in lines if _SENTENCE_END_PATTERN.search(text))
    ad_bigrams = {
        pair
        for text in sentences
        for pair in pairwise(_split_name_words(text))
        if not _AD_WORDS.isdisjoint(pair)
    }
    mid_story_hints = _find_mid_story_hints(lines)
    replacements = {}
    for hint, words in words_by_hint.items():
        if not ad_bigrams.isdisjoint(pairwise(words)):
            replacements[hint] = hint._replace(doubt=_HintStrength.SLIGHT)
        elif hint in mid_story_hints and _AD_WORDS.isdisjoint(words):
            replacements[hint] = hint._replace(doubt=_HintStrength.FAINT)
    return _replace_hints(lines, replacements)


def _find_mid_story_hints(lines: list[_ContextualLine]) -> set[_BoilerplateHint]:
    """Return the hints preceded by some main-content sentences and followed by at least ``_MIN_STORY_SHARE`` of them."""
    weights = [
        len(text) ** 2 * bool(not ctx.is_suspect and _SENTENCE_END_PATTERN.search(text))
        for text, ctx, _ in lines
    ]
    hints = set()
    preceding_weight = 0
    max_preceding_weight = (1 - _MIN_STORY_SHARE) * sum(weights)
    for line, weight in zip(lines, weights):
        if line.place.hint and 0 < preceding_weight <= max_preceding_weight:
            hints.add(line.place.hint)
        preceding_weight += weight
    return hints


def _find_prose_hints(
    hinted_lines: list[tuple[_BoilerplateHint, _ContextualLine]],
) -> set[_BoilerplateHint]:
    """Return the hints on elements that contain a sentence and no link-only line."""
    with_sentences = {
        hint for hint, line in hinted_lines if _SENTENCE_END_PATTERN.search(line.text)
    }
    return with_sentences - {hint for hint, line in hinted_lines if line.only_links}


def _replace_hints(
    lines: list[_ContextualLine],
    replacements: dict[_BoilerplateHint, _BoilerplateHint | None],
) -> list[_ContextualLine]:
    def replace_hint(line: _ContextualLine) -> _ContextualLine:
        return line._replace(
            place=line.place._replace(hint=replacements[line.place.hint])
        )

    return [
        replace_hint(line) if line.place.hint in replacements else line
        for line in lines
    ]


def _filter_to_landmarks(lines: list[_ContextualLine]) -> list[_ContextualLine]:
    """Filter to the lines in ``<main>``, if there are any, and then to the title and the lines in ``<article>``.

    The article filter applies only if a single article holds more text than there is outside all articles.
    """
    lines = [line for line in lines if line.place.in_main] or lines
    chars_by_article = Counter()
    for text, ctx, _ in lines:
        chars_by_article[ctx.article_start] += len(text) * (
            not ctx.is_suspect and (ctx.in_article or ctx.block != "h1")
        )
    if chars_by_article.pop(None, 0) >= max(chars_by_article.values(), default=0):
        return lines
    has_title = any(ctx.in_article and ctx.block == "h1" for _, ctx, _ in lines)
    title_tags = ("h1",) if lines[0].place.in_main or not has_title else ()
    return [
        line
        for line in lines
        if line.place.in_article or line.place.block in title_tags
    ]


class _LineParser:
    def __init__(self, html: str) -> None:
        self.lines: list[_ContextualLine] = []
        self.title = ""
        self._open = [("", _ElementContext())]
        self._n_open = defaultdict(int)
        self._parts: list[tuple[str, _ElementContext]] = []
        self._plain_places: dict[tuple[_ElementContext, str], _ElementContext] = {}
        for text, slash, name, tag_body in tokenize_html(html):
            if text := text and decode_char_refs(text):
                self._add_text(text)
            if name:
                tag = name.lower()
                if self._parts and tag in _BLOCK_TAGS:
                    self._end_line()
                if not slash:
                    self._enter(tag, tag_body)
                if (
                    slash
                    or tag_body.endswith(_SELF_CLOSING_SUFFIXES)
                    or tag_body == "/"
                ):
                    self._close(tag)
        self._end_line()

    def _add_text(self, text: str) -> None:
        tag, ctx = self._open[-1]
        if not ctx.unread:
            self._parts.append((text, ctx))
        elif tag == "title":
            self.title = self.title or " ".join(text.split())

    def _enter(self, tag: str, tag_body: str) -> None:
        if tag in _BLOCK_TAGS:
            block = self._open[-1][1].block
            if (
                block == "p"
                and tag != "br"
                or block == tag
                and tag in _SIBLING_CLOSED_TAGS
            ):
                self._close(block)
        if tag in _VOID_TAGS:
            return
        _, parent = self._open[-1]
        if tag_body or tag in _BOILERPLATE_TAGS or tag == "article":
            ctx = _derive_child_context(
                parent, tag, parse_attributes(tag_body), len(self.lines)
            )
        elif not (ctx := self._plain_places.get((parent, tag))):
            # Most tags are attribute-free paragraphs and items. Cache their context, which ignores the line number.
            ctx = self._plain_places[parent, tag] = _derive_child_context(
                parent, tag, {}, 0
            )
        self._open.append((tag, ctx))
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        while self._n_open[tag]:
            closed_tag, _ = self._open.pop()
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _end_line(self) -> None:
        parts, self._parts = self._parts, []
        non_blank_parts = [part for part in parts if not part[0].isspace()]
        if len(non_blank_parts) > 1:
            _, ctx = min(
                non_blank_parts,
                key=lambda part: (part[1].furniture_depth, part[1].hint is not None),
            )
            content_parts = _strip_boilerplate_parts(parts, ctx)
            non_link_chars = (
                char
                for data, part_ctx in content_parts
                if not part_ctx.in_link
                for char in data
            )
            only_links = any(
                part_ctx.in_link for _, part_ctx in content_parts
            ) and not any(map(str.isalnum, non_link_chars))
            self.lines.append(
                _ContextualLine(
                    " ".join("".join(data for data, _ in content_parts).split()),
                    ctx,
                    only_links,
                )
            )
        elif non_blank_parts:
            [(text, ctx)] = non_blank_parts
            self.lines.append(_ContextualLine(" ".join(text.split()), ctx, ctx.in_link))


def _strip_boilerplate_parts(
    parts: list[tuple[str, _ElementContext]], line_ctx: _ElementContext
) -> list[tuple[str, _ElementContext]]:
    """Remove ads and leading or trailing boilerplate from a line. Mid-sentence boilerplate labels are only styling."""

    def is_boilerplate(ctx: _ElementContext) -> bool:
        return (
            ctx.furniture_depth > line_ctx.furniture_depth
            or ctx.is_suspect
            and ctx.hint != line_ctx.hint
        )

    content_indices = [
        i
        for i, (data, ctx) in enumerate(parts)
        if data.strip() and not is_boilerplate(ctx)
    ]
    return [
        (data, ctx)
        for data, ctx in parts[content_indices[0] : content_indices[-1] + 1]
        if line_ctx.in_advert or not ctx.in_advert
    ]


def _derive_child_context(
    parent: _ElementContext, tag: str, attributes: dict[str, str | None], line_no: int
) -> _ElementContext:
    changes: dict[str, object] = {"block": tag} if tag in _BLOCK_TAGS else {}
    if (
        tag in _SKIPPED_TAGS
        or "hidden" in attributes
        or (style := attributes.get("style"))
        and _HIDDEN_STYLE_PATTERN.search(style)
    ):
        changes["unread"] = True
    if tag == "a" and "href" in attributes:
        changes["in_link"] = True
    elif tag in ("code", "pre"):
        changes["in_code"] = True
    elif tag == "section":
        changes["in_section"] = True
    if tag == "main" or attributes.get("role") == "main":
        changes |= {
            "in_main": True,
            "in_advert": False,
            "furniture_depth": 0,
            "furniture_start": None,
            "hint": None,
        }
    elif tag == "header" and (parent.in_landmark or parent.in_section):
        changes["in_article_header"] = True
    else:
        labels, hint = _classify_element_names(tag, attributes, parent, line_no)
        if labels or tag in _BOILERPLATE_TAGS:
            changes["furniture_depth"] = parent.furniture_depth + 1
            changes["furniture_start"] = (
                parent.furniture_start if parent.furniture_depth else line_no
            )
            changes["in_advert"] = parent.in_advert or not _AD_WORDS.isdisjoint(labels)
        elif tag == "article" and parent.in_article:
            changes["hint"] = _BoilerplateHint(
                _HintStrength.CERTAIN, _NESTED_ARTICLE_HINT, line_no
            )
        elif hint and (not parent.hint or hint.doubt >= parent.hint.doubt):
            changes["hint"] = hint
    if not parent.in_article and (
        tag == "article" or attributes.get("itemprop") == "articleBody"
    ):
        changes["article_start"] = line_no
    return parent._replace(**changes) if changes else parent


def _classify_element_names(
    tag: str, attributes: dict[str, str | None], parent: _ElementContext, line_no: int
) -> tuple[set[str], _BoilerplateHint | None]:
    """Return the words in an element's names that unambiguously mark it as boilerplate, and its strongest hint.

    Names are ignored on page-level elements and in highlighted code, as is a heading's id, which only repeats its text.
    """
    labels, hints = set(), []
    if not attributes or tag in ("html", "body") or parent.in_code:
        return labels, None
    for attribute in (
        ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    ):
        names = attributes.get(attribute) or ""
        for name in names.split():
            words = _split_name_words(name)
            strength = _get_hint_strength(words, attribute, tag, parent)
            # A single word among a block's other classes, as in "post sponsored", may be just a modifier.
            words_to_check = (
                _split_name_words(names)
                if len(words) == 1 and tag in _BLOCK_TAGS
                else words
            )
            if words in (["header"], ["site", "header"]) and not parent.in_landmark:
                labels.add("header")
            elif strength is _HintStrength.CERTAIN and _BOILERPLATE_WORDS.issuperset(
                words_to_check
            ):
                labels.update(words)
            elif strength is not None:
                hints.append(
                    _BoilerplateHint(
                        strength,
                        names if strength is _HintStrength.CERTAIN else name,
                        line_no,
                    )
                )
    return labels, max(hints, default=None)


def _get_hint_strength(
    words: list[str], attribute: str, tag: str, parent: _ElementContext
) -> _HintStrength | None:
    """Return how strongly a single name suggests that its element is boilerplate, or None if it does not.

    On a section or within the main content, an id is usually a link anchor that repeats a heading, such as
    ``related-work``. A one-word class on prose there may likewise be a topic, and one word in a longer name, such as
    ``expert-comment``, never yields ``CERTAIN`` for a main-content paragraph.
    """
    all_boilerplate = _BOILERPLATE_WORDS.issuperset(words)
    in_content = parent.in_landmark or tag in ("article", "section")
    may_be_anchor = attribute == "id" and in_content
    if (
        _BOILERPLATE_WORDS.isdisjoint(words)
        or words[0] in _QUALIFIER_WORDS
        or may_be_anchor
        and not all_boilerplate
    ):
        return None
    holds_prose = (
        tag == "article"
        or parent.in_landmark
        and (tag == "section" or tag in _PROSE_TAGS)
    )
    may_be_topic = (
        may_be_anchor or holds_prose and attribute == "class" and len(words) == 1
    )
    is_ad_or_comment = not _AD_OR_COMMENT_WORDS.isdisjoint(words) and (
        all_boilerplate or not (parent.in_landmark and tag in _PARAGRAPH_TAGS)
    )
    if all_boilerplate and not may_be_topic or is_ad_or_comment:
        return _HintStrength.CERTAIN
    return _HintStrength.SLIGHT if in_content else _HintStrength.STRONG


def _split_name_words(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
