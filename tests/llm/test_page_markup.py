"""Pages as they come: malformed tags, and names that differ from page to page."""

from __future__ import annotations

import pytest

from wellpath.llm.page_text import blocks, page_text


@pytest.mark.parametrize("tag", [
    '<p class="a"">', "<p title=it's>", "<p title=it's a='b'>", '<p a=\'x>y\' b="c>d">', "<p a = 'b' / >",
    '<p "">', "<p a=>", '<p a=b"c>'])
def test_tags_end_where_browsers_end_them(tag):
    assert [text for _, text in blocks(f"<div>One{tag}Two</p><p title='x'>Three</p></div>")] == [
        "One", "Two", "Three"]


def test_bare_attribute_values_end_at_a_blank():
    (path, _), = blocks("<div id=main class=wide data-id=7>Text</div>")
    assert path == ("div wide main",)


@pytest.mark.parametrize("name", ['id="{}"', 'class="{}"', 'class="post-{}"'])
def test_names_of_single_pages_are_no_part_of_the_template(spark, name):
    # Invented pages: each article's element is named after the article; one page is there twice.
    titles = ["how-to-cook", "fixing-a-bike", "winter-walks", "old-maps", "tea", "tea"]
    rows = [(k, f"http://a.example/{k}", f"""<body><div class="top">Site name</div>
        <div {name.format(title)}><p>All about {title}.</p><p>More words on {title} follow here.</p></div>
        <div class="bottom">All rights reserved</div></body>""") for k, title in enumerate(titles)]
    rows += [(10 + k, f"http://a.example/{k}", rows[k % 4][2].replace(titles[k % 4], f"{'xyz' * (k + 1)}"))
             for k in range(60)]
    schema = "page_id bigint, url string, html string"
    got = page_text(spark.createDataFrame(rows, schema).repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.text.startswith("All about ") and r.text.endswith(" follow here.") and r.text.count("\n\n") == 1
