"""Rules for tokenizing HTML and classifying elements by tag and common class and role names."""

import re


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Matches one comment, raw text element, tag, declaration or text run without backtracking.
TOKEN = re.compile(
    r"""(?P<text>(?:[^<]++|<(?![a-z!?/]))++)
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|iframe|noembed|noframes)(?=[\s>])(?![^<>]*/>)
        .*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
SELF_CLOSING = re.compile(r"""(^|["'\s])/$""")
# A numeric character reference too long to be a valid code point, or for Python to parse.
HUGE_NUMBER = re.compile(r"&#[0-9]{100,};?")
# The Latin, Arabic, ideographic and full-width commas.
COMMAS = ",،、，"

IGNORED_TAGS = _name_set("html head body")
VOID_TAGS = _name_set(
    "area base col embed hr img input link meta param source track wbr"
)
# Block elements used for body text rather than page layout.
TEXT_BLOCK_TAGS = _name_set(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figure figcaption"
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | _name_set(
    """address article aside body caption center details dialog div fieldset footer form header
    hgroup hr main menu nav section summary table tbody td tfoot th thead tr"""
)
# Block elements treated as menus when their link density is high, even inside the article.
MENU_BLOCK_TAGS = _name_set("body div section table ul ol dl")
# Inline elements whose end tag does not close blocks opened inside them.
FORMATTING_TAGS = _name_set("b big em i s small strike strong tt u")
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": _name_set("li"),
    "dt": _name_set("dt dd"),
    "dd": _name_set("dt dd"),
    "td": _name_set("td th tr tbody tfoot"),
    "th": _name_set("td th tr tbody tfoot"),
    "tr": _name_set("tr tbody tfoot"),
}

_UNWANTED_TAGS = _name_set(
    """aside audio button canvas dialog footer form header label menu nav noscript object select svg
    template video"""
)
_UNWANTED_NAMES = _name_set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion disqus foot footer gdpr header login masthead
    menu menubar modal nav navbar navigation newsletter notice notices overlay pager pagination
    popup promo recommended related replies reply respond share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget widgets"""
)
_WANTED_NAMES = _name_set("article blog content entry main post story")

_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes like "has-sidebar" and "tag-menu" describe a page or its topic, not the element.
_DESCRIPTIVE = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def _parse_attributes(text: str) -> dict[str, str]:
    return {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(text)}


def _name_parts(tag: str, attributes: dict[str, str]) -> set[str]:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return {
        part.lower()
        for part in _NAME_PART.findall(_DESCRIPTIVE.sub("", f"{tag} {names}"))
    }


def hint(tag: str, attribute_text: str) -> int:
    """Return -1 for hidden or boilerplate markup, 1 for article markup, and 0 otherwise."""
    if tag in _UNWANTED_TAGS:
        return -1
    if not attribute_text and "-" not in tag:
        return int(tag in _WANTED_NAMES)
    attributes = _parse_attributes(attribute_text)
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return -1
    if tag.startswith("h") and tag[1:].isdigit():
        # Ignore heading ids, which are usually slugs of the heading text.
        attributes.pop("id", None)
    parts = _name_parts(tag, attributes)
    if parts & _UNWANTED_NAMES or _INVISIBLE.search(attributes.get("style", "")):
        return -1
    return int(bool(parts & _WANTED_NAMES))


def is_header(tag: str, attribute_text: str) -> bool:
    """Return whether ``header`` is the element's only boilerplate keyword."""
    return _name_parts(tag, _parse_attributes(attribute_text)) & _UNWANTED_NAMES == {
        "header"
    }
