"""Main text of pages with unusual structure; all pages are made up for the tests."""

from __future__ import annotations

from fernlake.llm import pages


def test_deeply_nested_page():
    deep = "<div>" * 5_000 + "<p>Text at the bottom"
    assert pages.extract_group([deep, deep + " again"]) == ["Text at the bottom", "Text at the bottom again"]


def test_alignment_keeps_order():
    a, b = (pages.merged(pages.parse(h)) for h in
            ("<div id=a><p>1</div><ul><li>2</ul><h1>3</h1>", "<h1>3</h1><div id=a><p>1</div><ul><li>2</ul>"))
    assert [x.tag for x, _ in pages.align(a, b)] == ["html", "div", "ul", "p", "li"]


def test_text_around_the_largest_container_stays():
    pages_ = [f"<div class=nav>Home</div><div id=content><h1>Title {i}</h1><p>Lead {i}</p><div class=body>"
              f"<p>{f'Long text {i}. ' * 30}</p></div></div>" for i in range(8)]
    for group in (pages_, pages_[:1]):
        for i, text in enumerate(pages.extract_group(group)):
            assert text.split("\n")[:2] == [f"Title {i}", f"Lead {i}"] and text.count(f"Long text {i}.") == 30


def test_content_is_never_a_menu():
    layouts = ["<div class='layout has-sidebar'>{nav}<article>{text}</article><aside><article>Other</article></aside></div>",
               "{nav}<main><article class='post category-social'>{text}</article></main>",
               "<form id=page>{nav}<div id=body>{text}</div><div class=footer>Imprint</div></form>",
               "<div class='layout has-sidebar'>{nav}<div id=body>{text}</div></div>",
               "{nav}<article>{text}</article><div id=comments><article class=comment>" + "Nice! " * 400
               + "</article></div>"]
    for layout in layouts:
        group = [layout.format(nav="<div class=nav>Home</div>", text=f"<h1>Title {i}</h1><p>{f'Text {i}. ' * 40}")
                 for i in range(8)]
        for some in (group, group[:1]):
            for i, text in enumerate(pages.extract_group(some)):
                assert text == f"Title {i}\n{f'Text {i}. ' * 40}".strip(), layout
