import time

from pages import assessments, full_page, page, panel, table

from parcelkit.operators.html_reader import (
    _LenientParser,
    _panels_of_tree,
    _plain_document,
    _plain_panels,
    parse_document,
    read_panels,
    read_table,
)


def _table(html):
    root = parse_document(html)
    from parcelkit.operators.html_reader import _find

    return read_table(_find(root, "table"))


def test_colspan_repeats_text():
    assert _table("<table><tr><td colspan='2'>A</td><td>B</td></tr></table>") == ([], [["A", "A", "B"]])


def test_tag_boundaries_entities_and_missing_tokens():
    header, rows = _table("<table><tr><td><b>Acres</b>1.5</td><td>A &amp; B</td><td>N/A</td><td> </td></tr></table>")
    assert rows == [["Acres 1.5", "A & B", None, None]]


def test_rowspan_header_rows_and_footer():
    html = (
        "<table><tr><th>h1</th><th>h2</th></tr><tr><td rowspan=2>x</td><td>y</td></tr>"
        "<tr><td>z</td></tr><tfoot><tr><td>f</td></tr></tfoot></table>"
    )
    assert _table(html) == (["h1", "h2"], [["x", "y"], ["x", "z"], ["f", None]])


def test_last_header_row_names_columns():
    html = "<table><thead><tr><th>group</th></tr><tr><th>a</th><th>b</th></tr></thead><tr><td>1</td><td>2</td></tr></table>"
    assert _table(html) == (["a", "b"], [["1", "2"]])


def test_hidden_cells_dropped_and_nbsp_collapsed():
    assert _table("<table><tr><td style='display: none'>h</td><td>v&nbsp;&nbsp; w</td></tr></table>") == ([], [["v w"]])


def test_numbers_keep_commas_and_short_rows_pad():
    assert _table("<table><tr><td>1,234</td><td>x</td></tr><tr><td>7</td></tr></table>") == (
        [],
        [["1,234", "x"], ["7", None]],
    )


def test_panel_class_must_match_exactly():
    html = page(panel("Billing", table([["a"]]), cls="panel panel-info wide"), panel("Notes", table([["b"]])))
    assert [p["title"] for p in read_panels(html)] == ["Notes"]


def test_titles_trimmed_and_panels_without_table_kept():
    html = page(panel("  Billing  ", table([["a"]])), panel("Notices", "<p>No notices on file.</p>"))
    got = read_panels(html)
    assert [(p["title"], p["has_table"]) for p in got] == [("Billing", True), ("Notices", False)]


def test_script_text_is_not_markup():
    # The page header carries a script whose string literal looks like a panel.
    got = read_panels(full_page())
    assert [p["title"] for p in got] == ["Property Information", "Assessments", "Billing", "Parcel Owner Information"]


def test_plain_pages_give_the_same_tree_as_the_lenient_parser():
    def tree(node):
        return node if isinstance(node, str) else (node.tag, node.attrs, [tree(c) for c in node.children])

    # Markup made up for the test.
    plain = [
        panel("Billing", table([["a", "b"]])),
        "a &amp; b<p>c</p>d &lt e<br></br><br/>f<!-- x -->g<!doctype html>",
        "<TD Class='a  b' rowspan=2 hidden>x<td>y</TD></td></script>&amp;</b>z<a href=/x/>t",
        "<title>a &amp; b</title><script>1 &amp; 2</script><table><tr><td>1</td><td>2<tr><td>3</table>",
    ]
    for html in plain:
        parser = _LenientParser()
        parser.feed(html)
        parser.close()
        assert tree(_plain_document(html)) == tree(parser.tree.root)
    for html in ["a < b", "<script>'<td>'</script>", "<p a = b>", "<!-- <b> -->", "<td", "<td a='>'>"]:
        assert _plain_document(html) is None


def test_plain_tables_stay_whole_and_read_the_same():
    # Markup made up for the test.
    head = "<thead><tr><th></th><th>x &amp; y</th></tr>\n</thead>"
    rows = "<tr><td><b>a</b>b&nbsp; c</td><td>N/A</td><td>1 &lt 2</td></tr>\n <tr><td></td></tr>"
    for html in [f"<table class=t>{head}<tbody>{rows}</tbody></table>", f"<table>\n<tbody>{rows}</tbody></table>", f"<table>{head}<tbody></tbody></table>"]:
        whole = parse_document(html).children[0]
        assert whole.plain and not whole.children
        assert read_table(whole) == read_table(_plain_document(html).children[0])
    inner = f"<table><tr><td>a{html}b</td></tr></table>"
    assert _table(inner) == ([], [["a x & y b"]])


def test_plain_panels_are_read_without_a_tree():
    # Markup made up for the test.
    body = "<table class=t><thead><tr><th>A</th><th>B &amp; C</th></tr></thead><tbody><tr><td><b>x</b>1</td></tr></tbody></table>"

    def plain(title, body):
        return f'<div class="panel panel-info">\n<div><h3 class=t>{title}</h3></div><div class=b>{body}</div></div>'

    one = plain(" Tax &amp;  Bill ", body)
    for html in [one, f"<p>a<td>{one}<br>{plain('Notes', '<p>None.</p>')}</div>{plain('', 'x')}<script>1 &amp; 2</script>"]:
        for titles in (None, frozenset(["Notes"])):
            assert _plain_panels(html, titles) == _panels_of_tree(html, titles)
    assert read_panels(one) == [
        {"panel_idx": 0, "title": "Tax & Bill", "has_table": True, "header": ["A", "B & C"], "rows": [["x 1", None]]}
    ]
    around = [
        ("<!-- ", " -->", 0),
        ("<script>", "</script>", 0),
        ("<div class='panel&#32;panel-info'>", "</div>", 2),
        ("<div class='panel panel&#45;info'>", "</div>", 2),
    ]
    for before, after, n_panels in around:
        assert _plain_panels(before + one + after, None) is None
        assert len(read_panels(before + one + after)) == n_panels


def test_unclosed_tags_and_garbage_do_not_fail():
    for html in ["<div class='panel panel-info'><div><h3>T", "<<<>>>", "</p></div>", "<li><li><p>x", ""]:
        read_panels(html)


def test_stale_panel_order_kept():
    html = page(assessments(homesite="1"), assessments(homesite="2"))
    got = read_panels(html)
    assert [p["rows"][0][1] for p in got] == ["1", "2"]


def test_pages_cut_inside_a_tag_are_read_at_once():
    for tail in ["<td class='" + "a b=\"c' " * 5000, '<td "' + "x" * 50000, "<td " + "a='b\" " * 5000]:
        started = time.perf_counter()
        read_panels(page(panel("Billing", table([["a"]]))) + tail)
        assert time.perf_counter() - started < 1


def test_unclosed_cells_and_rows_keep_every_cell():
    assert _table("<table><tr><td>a</td><tr><td>b</td></table>") == ([], [["a"], ["b"]])
    assert _table("<table><tbody><tr><td>a<td>b<tr><td>c<td>d</table>") == ([], [["a", "b"], ["c", "d"]])
    nested = "<table><tr><td>a<table><tr><td>in</table><td>b</table>"
    assert _table(nested) == ([], [["a in", "b"]])


def test_wide_spans_fill_every_slot():
    assert _table("<table><tr><td colspan=1500>a</td></tr></table>") == ([], [["a"] * 1500])


def test_lone_angle_bracket_is_text_and_comments_separate_words():
    html = "<table><tr><td>5<6 &amp; x<!-- note -->y</td><td>a<br>b</td></tr></table>"
    assert _table(html) == ([], [["5<6 & x y", "a b"]])


def test_title_text_joins_inline_tags_without_space():
    html = page(panel("Bill<span>ing</span>", table([["a"]])))
    assert [p["title"] for p in read_panels(html)] == ["Billing"]


def test_white_space_and_entities_of_plain_cells():
    # Markup made up for the test.
    html = (
        "<table><thead>\n<tr><th> Year </th><th>&nbsp;</th></tr> \n</thead>\n<tbody>\n<tr><td>\xa0 a > \t b\n</td><td></td></tr>\n\t"
        "<tr><td>A &amp;  B</td><td> N/A </td></tr><tr><td>&nbsp;<b> x</b>&lt;td&gt; &nbsp;y</td><td>R & D</td></tr>\r\n</tbody></table>"
    )
    expected = (["Year", None], [["a > b", None], ["A & B", None], ["x <td> y", "R & D"]])
    assert _table(html) == read_table(_plain_document(html).children[0]) == expected
