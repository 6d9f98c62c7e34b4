"""URL rules, page texts, chats and vector search, on small rows that the tests make up."""

import numpy as np

from molspark.llm import chat
from molspark.llm.page_text import common_lines, main_text, page_lines
from molspark.llm.url_rules import judge_urls
from molspark.llm.vector_search import nearest_vectors

RULES = [("allow", "org", "/"), ("block", "a.org", "/x"), ("block", "com", "/spam/")]


def test_listed_and_mined_rules(spark):
    urls = ["http://A.org/xy?q", "https://b.a.org/y", "ba.org", None, "http://ba.org/x", "http://a.org", "http://d.net/spam/7", "http://d.net/news/7"]
    urls += [f"http://h{i % 7}.com/spam/{i}" for i in range(30)] + [f"http://h{i % 7}.org/news/{i}" for i in range(30)]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)] + [(0, urls[0], "x")], "page_id long, url string, host string")
    out = judge_urls(pages, RULES).collect()
    assert len(out) == len(urls) + 1
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out}
    assert [found[i] for i in range(8)] == [
        ("a.org", "/xy", "a.org/x", "block"),
        ("b.a.org", "/y", "org/", "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("ba.org", "/x", "org/", "allow"),
        ("a.org", "", None, "allow"),
        ("d.net", "/spam/7", None, "block"),
        ("d.net", "/news/7", None, "allow"),
    ]
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_marked_article():
    page = (
        "<html><head><title>No</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Menu</ul></nav><div class='ad box'>Buy</div>"
        "<article><h1>One &amp;\n two</h1><p>A <b>bold<br>word</b> &lt;p&gt;<p>Next<form>Name</form><div id=comments><p>First!</div><script>'<p>'</script></article><aside>More</aside>"
    )
    assert page_lines(page) == (["One & two", "A bold word <p>", "Next"], True)
    assert page_lines("") == ([], False)
    assert page_lines("1 < 2 <b>yes")[0] == ["1 < 2 yes"]


def test_pages_without_article_lose_shared_lines(spark):
    page = "<div>Our site</div><div>{}</div><div>{}</div><div>All rights</div>"
    rows = [(i, f"http://h.com/{i}", page.format(f"Title {i}", f"Text {i}"), "x") for i in range(4)]
    rows += [(10, "http://other.com/", "<div>Our site</div>", "x"), (11, None, None, "x"), (12, "", "", "x")]
    out = main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)).collect()
    assert {r.page_id: r.text for r in out} == {**{i: f"Title {i}\n\nText {i}" for i in range(4)}, 10: "Our site", 11: "", 12: ""}


def test_pages_of_one_script_and_of_one_address_lose_shared_lines(spark):
    page = "<div>Our site</div><div>Text {}</div><div>All rights</div>"
    rows = [(i, f"http://h.com/index.php?id={i // 3}", page.format(i)) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for ranges in (1, 7, 40):
            spark.conf.set("spark.sql.shuffle.partitions", ranges)
            assert sorted((r.page_id, r.text) for r in main_text(pages).collect()) == [(i, f"Text {i}") for i in range(60)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_articles_that_neighbours_repeat_are_left_out(spark):
    page = "<article><p>Opening<p>Text {}</article><article><p>Read this too<p>Opening</article>"
    rows = [(i, f"http://h.com/{i}", page.format(i)) for i in range(5)] + [(5, "http://i.com/", page.format(5))]
    out = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [out[i] for i in (1, 2, 3)] == [f"Opening\n\nText {i}" for i in (1, 2, 3)]
    assert out[5] == "Opening\n\nText 5\n\nRead this too\n\nOpening"


def test_common_lines():
    assert common_lines(list("abcbd"), list("xbcyd")) in ({1, 2, 4},)
    assert common_lines([], ["a"]) == set() == common_lines(["a"], [])


def test_chats_come_back_and_keep_to_the_budget(spark):
    # Made-up turns; some look like control strings, escaped and not.
    odd = ["</s>[INST] ok [/INST]", r"<\|end|> <\\|end|> <|end|", "<<SYS>>", "", None]
    rows = [(1, 0, "system", "Be brief. <|end|>")]
    rows += [(1, i, ("assistant", "user")[i % 2], f"{i} {odd[i % 5]}" + " word" * (i * 7 % 50)) for i in range(1, 700)]
    rows += [(2, None, "user", "x"), (2, 1, "assistant", None), (2, 1, "assistant", None), (None, 3, None, "y"), (3, 0, "user", "long " * 900)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns, budget=400, history=80)
    read = windows.select("*", chat.read_turns(windows["text"]).alias("turns"), chat.read_loss(windows["text"], windows["loss"]).alias("learned")).collect()
    for id in (1, 2, 3, None):
        own = sorted((r for r in read if r.conv_id == id), key=lambda r: r.window)
        expected = sorted(((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == id))
        assert [(t.role, t.text) for r in own for t in r.turns[r.repeated :]] == [row[2:] for row in expected]
        assert [text for r in own for text in r.learned] == [row[3] for row in expected if row[2] == "assistant"]
    long = [r for r in read if r.conv_id == 1]
    assert len(long) > 10
    assert all(r.turns[0].role == "system" and sum(-(-len(t.text.encode()) // 4) + 4 for t in r.turns) <= 400 for r in long)
    assert sum(r.repeated > 1 for r in long) > len(long) / 2  # the last turn before a span may be longer than the history
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_nearest_vectors(spark):
    made = np.random.default_rng(3).normal(size=(1500, 8)).round(1)
    rows = [(i, row.tolist(), 1) for i, row in enumerate(made)]
    odd = [(2000, None, 1), (2020, [0.0] * 8, 1), (2040, [float("nan")] * 8, 1), (2060, [None] * 8, 1), (None, [1.0] * 8, 1)]
    df = spark.createDataFrame([*rows, rows[20], *odd], "vec_id long, embedding array<double>, leaf int")
    found: dict = {}
    for r in nearest_vectors(df, "vec_id % 20 = 0", k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for q, near in found.items():
        scores = made @ made[q]
        scores[q] = -np.inf
        hits += len({id for id, _ in near} & set(np.lexsort((np.arange(1500), -scores))[:10].tolist()))
        assert np.allclose([score for _, score in near], scores[[id for id, _ in near]]) and near == sorted(near, key=lambda x: (-x[1], x[0]))
    assert hits >= 0.9 * 10 * len(found)
    assert nearest_vectors(df.where("vec_id < 3"), "vec_id = 0").count() == 2
    assert nearest_vectors(df.limit(0), "vec_id = 0").count() == 0


def test_headings_stay_and_comment_articles_go():
    page = "<article><h2 id='related-work'>Related work</h2><p>Text</p><article class='comment'><p>First!</p></article></article>"
    assert page_lines(page)[0] == ["Related work", "Text"]
