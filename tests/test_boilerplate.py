"""Boilerplate removal on pages made up for the test."""

from textsieve import schemas
from textsieve.operators.boilerplate import remove_boilerplate, site_boilerplate


def test_menus_and_footers_go_and_articles_stay(spark):
    article = lambda i: f"Story {i} begins.\n\nStory {i} ends."
    page = lambda i: f"Home | News | About \n{article(i)}\n  Imprint\r"
    rows = [("f", f"http://site.example/{i}", page(i), 60, i) for i in range(20)]
    rows += [("f", "http://site.example/0", page(0), 60, 90)] * 9  # fetched again and again
    rows += [("f", f"http://small.example/{i}", "Home | News | About\nown", 23, i) for i in range(4)]
    rows += [("f", "http://site.example/menu", "Imprint", 7, 1), ("f", None, "Imprint", 7, 2), ("f", "no address", "Imprint", 7, 3),
             ("f", "http://site.example/none", None, None, 4), ("f", "http://site.example/empty", "", 0, 5)]
    docs = spark.createDataFrame(rows, schemas.RAW_DOCS)
    found = {tuple(r) for r in site_boilerplate(docs).collect()}
    assert found == {("site.example", "Home | News | About", 20, 23), ("site.example", "Imprint", 21, 23)}
    cleaned = remove_boilerplate(docs)
    assert cleaned.columns == [*docs.columns, "removed_lines"]
    want = []
    for source, url, text, length, number in rows:
        if url and url.startswith("http://site.example/") and text:
            left = "" if text == "Imprint" else article(int(url.rsplit("/", 1)[1]))
            want.append((source, url, left, len(left), number, 1 if text == "Imprint" else 2))
        else:
            want.append((source, url, text, length, number, 0))
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, cleaned.collect()), key=key) == sorted(want, key=key)
    assert remove_boilerplate(docs.limit(0)).count() == 0
