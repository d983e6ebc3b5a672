"""Test the plain-cell fast path against tag-by-tag parsing, using synthetic and deliberately malformed pages."""

import random
from html.parser import HTMLParser

from podiumcast.functions.html_tables import Page

HTML_FRAGMENTS = [
    "<table>",
    "</table>",
    "<table><tr>",
    "<tr>",
    "<tr>",
    "</tr>",
    '<tr style="display: none">',
    "<td>",
    "</td>",
    "<td>1</td>",
    "<td></td>",
    '<th scope="row"> a\n b </th>',
    "<td>&amp;&lt &#65;&am</td>",
    "<td>a</th>",
    '<td><a href="/x?a&b">Ann</a></td>',
    '<td><a style="display:none">Bo</a></td>',
    "<td><a>open</td>",
    '<td colspan="2">c</td>',
    '<td class="x" rowspan="2">r</td>',
    '<td COLSPAN="3">c</td>',
    '<td title="a>b">t</td>',
    '<td style="display:none">h</td>',
    "<td>1 < 2</td>",
    "<td/>",
    "<div>",
    "</div>",
    " ",
    "<!--<td>no</td>-->",
    "<script><td>no</td></script>",
    "<td",
]


class ReferenceParser(Page):
    parse_starttag = HTMLParser.parse_starttag


def extract_tables_and_comments(page: Page) -> tuple:
    return [list(page.layout(table)) for table in page.tables], page.comments


def test_fast_path_matches_reference_parser_on_random_html():
    rng = random.Random(3)
    for _ in range(2000):
        html = "<table><tr>" + "".join(rng.choices(HTML_FRAGMENTS, k=25))
        assert extract_tables_and_comments(Page(html)) == extract_tables_and_comments(
            ReferenceParser(html)
        ), html


def test_plain_cells_bypass_start_tag_handler(monkeypatch):
    handled_tags = []
    original_handler = Page.handle_starttag
    monkeypatch.setattr(
        Page,
        "handle_starttag",
        lambda page, tag, attrs: handled_tags.append(tag)
        or original_handler(page, tag, attrs),
    )
    page = Page(
        '<table><tr><th scope="row">1</th><td><a href="/a">Ann</a></td><td>25</td></tr></table>'
    )
    assert [cell.text for cell in page.layout(page.tables[0])] == ["1", "Ann", "25"]
    assert handled_tags == ["table", "tr"]
