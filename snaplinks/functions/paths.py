"""Column expressions over element paths such as ``div[4]/div/ul/li[2]/a``.

A path is a list of steps separated by ``/``; a step is a tag name, optionally
followed by ``[n]`` (the n-th same-name sibling, ``[1]`` omitted).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaplinks.config import CONTENT_STEP_PREFIXES, LIST_STEPS

_CONTENT = "(?:" + "|".join(CONTENT_STEP_PREFIXES) + ")"
_LIST_STEP = "(?:" + "|".join(LIST_STEPS) + r")(?:\[[^/]*)?"

# The part before the first content step (a step after the first one that starts
# with a content prefix); lazy, so the first such step wins.
_LV1 = r"^(.*?)/" + _CONTENT
# The part through the last li/ul step that is directly followed by a content step;
# greedy, so the last such step wins.
_LV2 = r"^(.*/" + _LIST_STEP + ")/" + _CONTENT


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_groups(xpath) -> Column:
    """Split a path into ``struct(group_lv1, group_lv2, sub_xpath)``.

    group_lv1 is the block: the path before the first content step, or the whole
    path when there is none (then the other two parts are '').  group_lv2 is the
    list item: the path through the last ``li``/``ul`` step directly followed by a
    content step, or ''.  sub_xpath is the rest, with its leading '/' only when
    group_lv2 is set.
    """
    x = _col(xpath)
    has_content = x.rlike(_LV1)
    lv1 = F.when(has_content, F.regexp_extract(x, _LV1, 1)).otherwise(x)
    has_lv2 = x.rlike(_LV2)
    lv2 = F.when(has_lv2, F.regexp_extract(x, _LV2, 1)).otherwise(F.lit(""))
    sub = (
        F.when(has_lv2, F.substring(x, F.length(lv2) + 1, 1 << 30))
        .when(has_content, F.substring(x, F.length(lv1) + 2, 1 << 30))
        .otherwise(F.lit(""))
    )
    return F.struct(lv1.alias("group_lv1"), lv2.alias("group_lv2"), sub.alias("sub_xpath"))


def last_step(xpath) -> Column:
    return F.substring_index(_col(xpath), "/", -1)


def step_name(step) -> Column:
    """A step's tag name: its text before '['."""
    return F.substring_index(_col(step), "[", 1)


def last_tag(xpath) -> Column:
    return step_name(last_step(xpath))


def parent_path(xpath) -> Column:
    """The path without its last step ('' for a one-step path)."""
    return F.regexp_replace(_col(xpath), r"/?[^/]+$", "")


def path_depth(xpath) -> Column:
    return F.size(F.split(_col(xpath), "/"))


def natural_key(xpath, width: int = 20) -> Column:
    """A string whose plain (code point) order is the natural order of paths.

    Paths are compared run by run: digit runs by numeric value, other runs as plain
    strings, and a path that is a run-wise prefix of another comes first.  Every
    non-digit run is closed by U+0001, which sorts below any path character, and every
    digit run is left-padded with zeros to ``width`` digits.  A longer run is preceded by
    a colon, which sorts above the digits, and by its length.
    """
    x = _col(xpath)
    pad = "0" * width
    k = F.regexp_replace(x, r"(\d+)", "\u0001" + pad + "$1")
    k = F.regexp_replace(k, "\u0001" + r"0*(\d{" + str(width) + r"})(?!\d)", "\u0001$1")

    def padded(run: Column) -> Column:
        digits = F.regexp_replace(run, r"^0+(?=\d)", "")
        length = F.lpad(F.length(digits).cast("string"), 10, "0")
        short = F.concat(F.lit("\u0001"), F.lpad(digits, width, "0"))
        long = F.concat(F.lit("\u0001:"), length, digits)
        return F.when(~run.rlike(r"^\d"), run).when(F.length(digits) <= width, short).otherwise(long)

    runs = F.array_join(F.transform(F.regexp_extract_all(x, F.lit(r"(\d+|\D+)"), F.lit(1)), padded), "")
    k = F.when(x.rlike(r"\d{" + str(width + 1) + "}"), runs).otherwise(k)
    return F.regexp_replace(k, r"(\D)$", "$1\u0001")
