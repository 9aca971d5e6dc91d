"""Tokenize HTML into text and tags with a single regex, in linear time even for malformed markup.

As in a browser, comments, declarations, scripts, styles and unterminated markup produce no text.
"""

import re
from collections.abc import Iterator
from html import unescape

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (script|style)(?=[\s/>]){_TAG_BODY_PATTERN}(?<!/)> .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# A numeric character reference outside the Unicode range, which could exceed Python's integer conversion limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


def tokenize_html(
    html: str,
) -> Iterator[tuple[str, str | None, str | None, str | None]]:
    """Return (text, closing slash, tag name, tag body) for each run of raw text and the tag that follows it, if any."""
    tokens = [*_MARKUP_PATTERN.split(html), None, None, None, None]
    return zip(tokens[0::5], tokens[2::5], tokens[3::5], tokens[4::5])


def decode_char_refs(text: str) -> str:
    """Decode the HTML character references in raw text."""
    return (
        unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def parse_attributes(tag_body: str) -> dict[str, str]:
    return {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
            tag_body
        )
    }
