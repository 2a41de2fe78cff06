"""Per-page helper: read the titled panel tables of one detail page.

This is the only step of the job that runs Python on the executors; Spark
partitions the pages and calls it on Arrow batches (see ``html_tables``). The
markup of a plainly written page is split by one regular expression; any other page
goes to the standard library's ``html.parser``, several times slower, with the same
tree for both. Tables of plain rows and cells stay markup in that tree, and their cells
are split when the table is read. Where all panels of a page are plain too, they are read
without any tree. The reader keeps to what the job needs:

* a panel is an element whose class list is exactly ``panel panel-info``;
* its title is the text of the first ``h3`` inside its first inner ``div``;
* its table is the first ``table`` inside the next sibling element of that
  heading's parent;
* a table's header is its ``thead`` rows, else its leading rows made only of
  ``th`` cells (the last header row names the columns); ``tfoot`` rows follow
  the body; ``colspan``/``rowspan`` repeat a cell's text into every slot they
  cover; short rows are padded with NULL; elements styled ``display:none`` are
  dropped;
* cell text: entities decoded, every tag boundary counts as white space, white
  space runs (including no-break space) collapsed to one space and trimmed;
  empty cells and the usual missing-value tokens become NULL.

Void and unclosed tags are tolerated the way a lenient tree builder does: an end
tag closes the most recent open element of that name, and an end tag with no
open element is ignored. A new cell, row or table section closes the open one of
the same table.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Tags whose text is never page content.
_NON_TEXT = frozenset(("script", "style", "template"))

# Whole-cell values read as missing, besides the empty cell.
MISSING_TOKENS = frozenset(
    ["N/A", "n/a", "NA", "NULL", "null", "None", "NaN", "nan", "#N/A", "<NA>"]
)

_NO_VALUE = MISSING_TOKENS | {""}

PANEL_CLASSES = ["panel", "panel-info"]

# A cell that covers more slots than any real table has; the page is reported as unreadable.
_ABSURD_SPAN = 100_000

_CELLS = frozenset(("td", "th"))
_SECTIONS = frozenset(("thead", "tbody", "tfoot"))
# What a start tag closes within its table, if it is still open.
_CLOSES = {
    **dict.fromkeys(_CELLS, _CELLS),
    "tr": _CELLS | {"tr"},
    **dict.fromkeys(_SECTIONS, _CELLS | {"tr"} | _SECTIONS),
}


# One tag, comment or document type in plain form, with the text after it and, where the element
# ends there, its end tag and the text after that; a lone "<" stands for all else.
_NAME = r"[a-zA-Z][a-zA-Z0-9_.:-]*"
_VALUE = r"""(?:"[^"<>]*"|'[^'<>]*'|[^\s"'<>=`]+)"""
_MARKUP = re.compile(
    rf"<(?:(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[ \t\n]+{_NAME}(?:={_VALUE})?)*)[ \t\n]*(/?)"
    r"|(!)(?:[dD][oO][cC][tT][yY][pP][eE][^<>]*|--(?:(?!--)[^<>])*--))>([^<]*)(?:(</\2>)([^<]*))?|<"
)
_ATTRIBUTE = re.compile(rf"({_NAME})(?:=({_VALUE}))?")
# A table of bare rows and cells, which hold text and bold text only: attributes, head rows, body rows.
_TEXT = r"[^<]*+(?:<b>[^<]*+</b>[^<]*+)*+"
_ATTRIBUTES = rf"(?:[ \t\n]+{_NAME}(?:={_VALUE})?)*+"
_ROWS = (
    rf"(?:<thead>\s*+((?:<tr>(?:<th>{_TEXT}</th>)++</tr>\s*+)++)</thead>\s*+)?+"
    rf"<tbody>\s*+((?:<tr>(?:<td>{_TEXT}</td>)++</tr>\s*+)*+)</tbody>\s*+</table>"
)
_PLAIN_TABLE = re.compile(rf"<table({_ATTRIBUTES})>\s*+{_ROWS}")
# A panel of a heading and a body, which holds a plain table or text: title, head rows, body rows.
_PLAIN_PANEL = re.compile(
    rf'<div class="panel panel-info">\s*+<div{_ATTRIBUTES}>\s*+<h3{_ATTRIBUTES}>([^<]*+)</h3>\s*+</div>\s*+'
    rf"<div{_ATTRIBUTES}>\s*+(?:<table{_ATTRIBUTES}>\s*+{_ROWS}|<p>[^<]*+</p>|[^<]*+)\s*+</div>\s*+</div>"
)
# Markup inside these elements is text.
_TEXT_ONLY = frozenset(("script", "style", "title", "textarea"))
_TEXT_ONLY_NAME = rf"(?i:{'|'.join(sorted(_TEXT_ONLY))})(?![a-zA-Z0-9])"
# Markup in plain form from end to end, so that no tag, comment or text-only element is open after it.
_PLAIN_MARKUP = re.compile(
    rf"[^<]*+(?:<(?:/[a-zA-Z][a-zA-Z0-9]*+[ \t\n]*+|(?!{_TEXT_ONLY_NAME})[a-zA-Z][a-zA-Z0-9]*+{_ATTRIBUTES}[ \t\n]*+/?"
    rf"|({_TEXT_ONLY_NAME}){_ATTRIBUTES}[ \t\n]*+>[^<]*+</\1"
    r"|!(?:[dD][oO][cC][tT][yY][pP][eE][^<>]*+|--(?:(?!--)[^<])*+--))>[^<]*+)*+"
)
_CLASS = re.compile(r"""[ \t\n]class=("[^"]*"|'[^']*'|[^\s>]*)""", re.IGNORECASE)


class _Node:
    """An element. It doesn't know its parent, so that a tree is freed at once when it is done with.

    A plain table has no ``children`` but ``plain``, the match of its markup.
    """

    __slots__ = ("tag", "attrs", "children", "plain")

    def __init__(self, tag, attrs, plain=None):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.plain = plain


class _Tree:
    """Elements and texts put together in the order in which they are read."""

    def __init__(self):
        self.root = _Node("#root", {})
        self._open = [self.root]

    def _close_unclosed(self, closes):
        i = len(self._open) - 1
        last = i + 1
        while i > 0 and self._open[i].tag != "table":
            if self._open[i].tag in closes:
                last = i
            i -= 1
        del self._open[last:]

    def start(self, tag, attrs):
        if tag in _CLOSES:
            self._close_unclosed(_CLOSES[tag])
        node = _Node(tag, attrs)
        self._open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self._open.append(node)

    def plain_table(self, found):
        self._open[-1].children.append(_Node("table", _attributes(found[1]), found))

    def start_and_end(self, tag, attrs):
        self._open[-1].children.append(_Node(tag, attrs))

    def text_element(self, tag, attrs, text):
        """An element, not a void one, that holds nothing but ``text``."""
        if tag in _CLOSES:
            self._close_unclosed(_CLOSES[tag])
        node = _Node(tag, attrs)
        self._open[-1].children.append(node)
        if text:
            node.children.append(text)

    def end(self, tag):
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag == tag:
                del self._open[i:]
                return

    def text(self, text):
        """Adjacent character data forms one text node; comments and declarations separate them."""
        kids = self._open[-1].children
        if kids and type(kids[-1]) is str:
            kids[-1] += text
        else:
            kids.append(text)

    def separator(self):
        self._open[-1].children.append("")


class _LenientParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tree = _Tree()

    def handle_starttag(self, tag, attrs):
        self.tree.start(tag, {k: (v or "") for k, v in attrs})

    def handle_startendtag(self, tag, attrs):
        self.tree.start_and_end(tag, {k: (v or "") for k, v in attrs})

    def handle_endtag(self, tag):
        self.tree.end(tag)

    def handle_data(self, data):
        self.tree.text(data)

    def handle_comment(self, data):
        self.tree.separator()

    def handle_decl(self, decl):
        self.tree.separator()

    def handle_pi(self, data):
        self.tree.separator()

    def unknown_decl(self, data):
        self.tree.separator()


def _attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): unescape(value[1:-1] if value[:1] in ("'", '"') else value)
        for name, value in _ATTRIBUTE.findall(text)
    }


def _plain_document(html: str, whole_tables: bool = False) -> _Node | None:
    """The element tree of ``html``, or None if some of its markup isn't in plain form.

    With ``whole_tables`` plain tables are not taken apart.
    """
    tree = _Tree()
    done = 0
    for found in _PLAIN_TABLE.finditer(html) if whole_tables else ():
        if not _add_markup(tree, html[done : found.start()]):
            return None
        tree.plain_table(found)
        done = found.end()
    return tree.root if _add_markup(tree, html[done:]) else None


def _add_markup(tree: _Tree, html: str) -> bool:
    """Add what ``html`` holds to ``tree``; false if some of it isn't in plain form."""
    start, end, add_text = tree.start, tree.end, tree.text
    before = html.partition("<")[0]
    if before:
        add_text(unescape(before))
    for closing, name, attrs, empty, other, text, ended, after in _MARKUP.findall(html):
        tag = name.lower()
        if "&" in text and (closing or tag not in HTMLParser.CDATA_CONTENT_ELEMENTS):
            text = unescape(text)
        if ended and not (closing or empty or tag in VOID_TAGS):
            tree.text_element(tag, _attributes(attrs) if attrs else {}, text)
        else:
            if closing:
                if attrs or empty:
                    return False
                end(tag)
            elif empty:
                tree.start_and_end(tag, _attributes(attrs))
            elif other:
                tree.separator()
            elif not tag or tag in _TEXT_ONLY:
                return False
            else:
                start(tag, _attributes(attrs) if attrs else {})
            if text:
                add_text(text)
            if ended:
                end(tag)
        if after:
            add_text(unescape(after) if "&" in after else after)
    return True


def parse_document(html: str) -> _Node:
    """The element tree of ``html``, with plain tables left whole."""
    plain = _plain_document(html, whole_tables=True)
    if plain is not None:
        return plain
    parser = _LenientParser()
    parser.feed(html)
    parser.close()
    return parser.tree.root


def _iter_elements(node: _Node):
    """Descendant elements in document order (iterative, so deep pages cannot overflow)."""
    stack = [c for c in reversed(node.children) if type(c) is _Node]
    while stack:
        el = stack.pop()
        yield el
        stack += [c for c in reversed(el.children) if type(c) is _Node]


def _find(node: _Node, tag: str) -> _Node | None:
    for el in _iter_elements(node):
        if el.tag == tag:
            return el
    return None


def _parent(node: _Node, top: _Node) -> _Node:
    """The element under ``top``, or ``top`` itself, that ``node`` lies in."""
    if any(c is node for c in top.children):
        return top
    return next(el for el in _iter_elements(top) if any(c is node for c in el.children))


def _next_sibling_element(node: _Node, top: _Node) -> _Node | None:
    seen = False
    for c in _parent(node, top).children:
        if c is node:
            seen = True
        elif seen and isinstance(c, _Node):
            return c
    return None


def _hidden(el: _Node) -> bool:
    if not el.attrs:
        return False
    style = el.attrs.get("style")
    return bool(style) and "display:none" in style.replace(" ", "").lower()


def _strings(node: _Node, skip_hidden: bool):
    """Text pieces under ``node``; each piece boundary is a tag boundary."""
    stack = [node]
    while stack:
        cur = stack.pop()
        if isinstance(cur, str):
            yield cur
            continue
        if cur.tag in _NON_TEXT or (skip_hidden and _hidden(cur)):
            continue
        kids = _plain_document(cur.plain[0]).children if cur.plain else cur.children
        stack.extend(reversed(kids))


def normalise_text(text: str) -> str:
    return " ".join(text.split())


def cell_value(text: str) -> str | None:
    """Normalised cell text, or None for an empty or missing-value cell."""
    t = normalise_text(text)
    return None if t in _NO_VALUE else t


def _span(el: _Node, name: str) -> int:
    try:
        v = int(str(el.attrs.get(name, "1")).strip() or "1")
    except ValueError:
        return 1
    if v > _ABSURD_SPAN:
        raise ValueError(f"{name} of {v}")
    return max(v, 1)


def _table_rows(table: _Node):
    """(head, body, foot) row elements of this table, nested tables excluded."""
    head, body, foot = [], [], []
    stack = [(c, None) for c in reversed(table.children) if isinstance(c, _Node)]
    while stack:
        el, section = stack.pop()
        if el.tag == "table" or _hidden(el):
            continue
        if el.tag == "tr":
            {"thead": head, "tfoot": foot}.get(section, body).append(el)
            continue
        sub = el.tag if el.tag in ("thead", "tbody", "tfoot") else section
        stack.extend((c, sub) for c in reversed(el.children) if isinstance(c, _Node))
    return head, body, foot


def _cells(tr: _Node):
    return [c for c in tr.children if isinstance(c, _Node) and c.tag in ("td", "th") and not _hidden(c)]


def _expand(rows):
    """Lay out rows of (text, rowspan, colspan) cells on a grid."""
    carried: dict[int, dict[int, str | None]] = {}
    grid = []
    for r, cells in enumerate(rows):
        slots = carried.pop(r, {})
        c = 0
        for text, rowspan, colspan in cells:
            while c in slots:
                c += 1
            for k in range(colspan):
                slots[c + k] = text
                for dr in range(1, rowspan):
                    carried.setdefault(r + dr, {})[c + k] = text
            c += colspan
        grid.append(slots)
    # Rows that exist only because a rowspan runs past the last row.
    for r in sorted(carried):
        grid.append(carried[r])
    return [[slots.get(i) for i in range(max(slots) + 1)] if slots else [] for slots in grid]


def _cell_text(td: _Node) -> str | None:
    kids = td.children
    if all([type(k) is str for k in kids]):
        return cell_value(" ".join(kids))
    return cell_value(" ".join(_strings(td, True)))


def _section(rows):
    cells = [_cells(tr) for tr in rows]
    if not any(td.attrs for row in cells for td in row):
        return [[_cell_text(td) for td in row] for row in cells]
    return _expand([[(_cell_text(td), _span(td, "rowspan"), _span(td, "colspan")) for td in row] for row in cells])


def _plain_rows(markup: str | None, tag: str) -> list[list[str | None]]:
    """The cells of a plain table's rows, all of them ``tag`` elements."""
    if not markup:
        return []
    if "<b>" in markup:
        markup = markup.replace("<b>", " ").replace("</b>", " ")
    start, end = f"<{tag}>", f"</{tag}>"
    # White space is collapsed for the whole table, which takes far less time than cell by cell.
    markup = " ".join(markup.split()).replace(f"{start} ", start).replace(f" {end}", end).replace("</tr> <tr>", "</tr><tr>")
    rows = markup[len(f"<tr>{start}") : -len(f"{end}</tr>")].split(f"{end}</tr><tr>{start}")
    between = end + start
    if "&" in markup:
        return [[cell_value(unescape(t)) if "&" in t else None if t in _NO_VALUE else t for t in r.split(between)] for r in rows]
    return [[None if t in _NO_VALUE else t for t in row.split(between)] for row in rows]


def _grids(table: _Node):
    """(header rows, other rows) of one table."""
    if table.plain:
        return _plain_rows(table.plain[2], "th"), _plain_rows(table.plain[3], "td")
    head, body, foot = _table_rows(table)
    if not head:
        while body and all(c.tag == "th" for c in _cells(body[0])):
            head.append(body.pop(0))
    return _section(head), _section(body) + _section(foot)


def read_table(table: _Node):
    """(header, rows) of one table; header is [] when the table has none."""
    return _evened(*_grids(table))


def _evened(header_grid, rows):
    """The last header row and all other rows, padded to the table's width."""
    header = header_grid[-1] if header_grid else []
    width = max([len(header)] + [len(r) for r in rows]) if (header or rows) else 0
    if header:
        header = header + [None] * (width - len(header))
    rows = [r if len(r) == width else r + [None] * (width - len(r)) for r in rows]
    return header, rows


def _is_panel(el: _Node) -> bool:
    return bool(el.attrs) and el.attrs.get("class", "").split() == PANEL_CLASSES


def _panel(idx: int, title: str | None, table: tuple | None) -> dict:
    header, rows = table or (None, None)
    return {"panel_idx": idx, "title": title, "has_table": table is not None, "header": header, "rows": rows}


def _plain_panels(html: str, titles: frozenset[str] | None) -> list[dict] | None:
    """As :func:`read_panels` for a page whose panels are all plain, or None for any other page.

    A plain panel closes what it opens, so it reads the same wherever it lies, except in
    another panel, a comment or a script.
    """
    pieces = _PLAIN_PANEL.split(html)
    for between in pieces[::4]:
        if not between.isspace() and (
            not _PLAIN_MARKUP.fullmatch(between) or any("panel-info" in unescape(c) for c in _CLASS.findall(between))
        ):
            return None
    panels = []
    for idx, (title, head, body) in enumerate(zip(pieces[1::4], pieces[2::4], pieces[3::4], strict=True)):
        title = normalise_text(unescape(title))
        if titles is None or title in titles:
            table = None if body is None else _evened(_plain_rows(head, "th"), _plain_rows(body, "td"))
            panels.append(_panel(idx, title, table))
    return panels


def read_panels(html: str, titles: frozenset[str] | None = None):
    """All panels of a page as dicts; ``titles`` limits which tables are read.

    Raises whatever the parser raises on a page it cannot read at all.
    """
    plain = _plain_panels(html, titles)
    return _panels_of_tree(html, titles) if plain is None else plain


def _panels_of_tree(html: str, titles: frozenset[str] | None) -> list[dict]:
    root = parse_document(html)
    panels = []
    idx = 0
    for el in _iter_elements(root):
        if not _is_panel(el):
            continue
        panel_idx = idx
        idx += 1
        inner = _find(el, "div")
        h3 = _find(inner, "h3") if inner is not None else None
        title = None
        table = None
        if h3 is not None:
            title = normalise_text("".join(_strings(h3, False)))
            sibling = _next_sibling_element(_parent(h3, inner), el)
            if sibling is not None:
                table = _find(sibling, "table")
        if titles is not None and title not in titles:
            continue
        panels.append(_panel(panel_idx, title, None if table is None else read_table(table)))
    return panels
