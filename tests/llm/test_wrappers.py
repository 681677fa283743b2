from marginlab.llm.wrappers import infer, main_text

PAGE = "<html><head><title>t</title></head><body><div class='top'><ul><li>Home<li>About</ul></div>%s</body></html>"


def test_text_beside_the_largest_container_stays():
    pages = [PAGE % f"<div><h1>Title {i}</h1><div>{f'body{i} ' * 200}</div><p>Last {i}</p></div>" for i in range(4)]
    for some in (pages, pages[:2]):
        where = infer(some)
        assert [main_text(page, where) for page in pages] == [f"Title {i} {f'body{i} ' * 200}Last {i}" for i in range(4)]
    assert "Title 0" in main_text(pages[0], infer(pages[:1]))


def test_parts_that_no_sampled_page_has_stay():
    for tag in ("article", "div"):
        def page(i, more=""):
            return PAGE % f"<{tag} class='story'><h1>Title {i}</h1><p>Text {i}</p></{tag}>{more}"

        where = infer([page(i) for i in range(8)])
        assert main_text(page(9), where) == "Title 9 Text 9"
        assert main_text(page(9, f"<{tag} class='review'><p>Review 9</p></{tag}>"), where) == "Title 9 Text 9 Review 9"
