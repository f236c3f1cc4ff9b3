"""The leaf-path rules over the events of Python's own HTML parser, to check the page reader."""

from __future__ import annotations

from html.parser import HTMLParser

from snaplinks.config import SKIPPED_TAGS


class _Leaves(HTMLParser):
    def __init__(self):
        super().__init__()
        self.state = "head"
        self.leaves: list[tuple[int, str]] = []
        self.open: list[dict] = [{"path": [], "children": []}]
        self.seen = 0
        self.after_p = False

    def close_current(self):
        if len(self.open) > 1:
            element = self.open.pop()
            if not element["children"]:
                self.leaves.append((element["order"], "/".join(element["path"])))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_starttag(self, tag, attrs):
        if self.state == "head":
            self.state = "body" if tag == "body" else "head"
        elif self.state == "body" and tag != "style" and tag not in SKIPPED_TAGS:
            if self.after_p and tag == "p":
                self.close_current()
            parent = self.open[-1]
            parent["children"].append(tag)
            number = parent["children"].count(tag)
            self.seen += 1
            step = tag if number == 1 else f"{tag}[{number}]"
            self.open.append({"path": parent["path"] + [step], "children": [], "order": self.seen})
            self.after_p = tag == "p"
            if tag == "img":
                self.close_current()

    def handle_endtag(self, tag):
        if tag == "body" and self.state == "body":
            self.state = "end"
        elif self.state == "body" and tag != "style" and tag not in SKIPPED_TAGS:
            if self.after_p and tag != "p":
                self.close_current()
            self.close_current()
            self.after_p = False


def leaf_paths(html: str) -> list[str]:
    parser = _Leaves()
    # A tag that the document's end cuts off counts as one.
    parser.feed((html or "") + ">")
    parser.close()
    while len(parser.open) > 1:
        parser.close_current()
    return [path for _, path in sorted(parser.leaves)]
