"""Constants and parameters shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Tags that carry no structure of their own: the path builder drops their start and
# end tags and keeps their content (formatting, table cells, scripts, form controls).
SKIPPED_TAGS = (
    "link br pre hr b i u sup sub font tr th td bgsound embed strong em map script "
    "noscript time blockquote area button input"
).split()

# Tags whose start tag also ends the element.
VOID_TAGS = ("img",)

# Prefixes that make a path step a "content" step when splitting a path into
# block (group_lv1), list item (group_lv2) and remainder (sub_xpath).
CONTENT_STEP_PREFIXES = ("a", "form", "h2", "h3", "h4", "img", "li", "p", "span", "ul")

# Steps that can close a list-item group.
LIST_STEPS = ("li", "ul")

# Last-step tags of elements that may reveal more content when hovered.
HOVER_TAGS = ("div", "li", "ui", "span")

# Attribute names a fact may carry.
KNOWN_DATATYPES = ("innerHTML", "href", "text", "alt", "src", "title", "class")

# Datatypes that feed the section (main) branch and the menu branch.
MAIN_DATATYPES = ("href", "innerHTML", "text", "alt")
MENU_DATATYPES = ("href", "innerHTML", "text")

# Terminator appended to every value in a pivoted link cell.
CELL_SEP = "||"


@dataclass(frozen=True)
class LinkParams:
    """Parameters of the link jobs.

    menu_class: pivot_class given to every menu row ("site-wide categories").
    tab_marker: text that marks tab-strip classes in the rule table ("link").
    ignore_word: class name of blocks whose rows are logged and dropped.
    heading_pattern: sub_xpath ending that makes a row a section heading.
    split_datatypes: datatypes whose values are cut at the first '?'.
    """

    menu_class: str = "全站分類"
    tab_marker: str = "連結"
    ignore_word: str = "Ignore"
    heading_pattern: str = "(h3|h4)$"
    split_datatypes: tuple[str, ...] = ("href", "text")


DEFAULT_LINK_PARAMS = LinkParams()

# Config tables (rules, attributes, routes) are broadcast or inlined only when they
# are at most this many rows; larger ones go through ordinary shuffle joins.
CONFIG_INLINE_LIMIT = 5_000
CONFIG_BROADCAST_LIMIT = 200_000
