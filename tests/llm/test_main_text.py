import pytest

from churnlens.llm.main_text import PageNodes, fit_main_text, with_main_text

# Made-up pages.
TEXT = "A long sentence of the article that goes on for a while, as sentences do. "
PAGE = ("<html><head><title>T{i}</title><style>p{{}}</style><script>var t='</p>';</script></head><body><nav><ul><li><a href='/'>Home"
        "</a></li><li><a href='/b'>More</a></li></ul></nav><div class='ad'>Buy this now.</div><article><h1>Head {i}</h1>"
        "<p><b>" + TEXT * 3 + "<br><p>Tom &amp; Jerry\n  {i}</p></article><footer>&copy; someone</footer></body></html>")
ODD = ("<div id='sidebar'><p>Links</div><div class='main-content'><p>" + TEXT * 2 + "</p><div class='comments'><p>" + TEXT
       + "</p></div><form><p>Your name</p></form></div><div class='cookie-notice'>We use cookies.</div>")


@pytest.fixture(scope="module")
def result(spark):
    rows = [(i, PAGE.format(i=i)) for i in range(60)] + [(100, None), (101, ""), (102, ODD), (103, "<script>x"), (104, "<" * 500)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    return {r["page_id"]: r["text"] for r in with_main_text(pages, fit_main_text(pages)).collect()}


def test_article_alone_is_kept_with_single_spaces(result):
    assert all(result[i] == f"Head {i} {(TEXT * 3).strip()} Tom & Jerry {i}" for i in range(60))


def test_unseen_layouts_and_odd_pages(result):
    assert result[102] == (TEXT * 2).strip()
    assert result[100] == result[101] == result[103] == ""


@pytest.mark.parametrize("start, end", [("<body class='has-sidebar'>", ""), ("<body><div class='search header'>", "</div>")])
def test_articles_in_a_page_named_after_its_other_parts(spark, start, end):
    rows = [(i, PAGE.format(i=i).replace("<body>", start).replace("</body>", end + "</body>")) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in with_main_text(pages, fit_main_text(pages)).collect()}
    assert found == {i: f"Head {i} {(TEXT * 3).strip()} Tom & Jerry {i}" for i in range(60)}


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert with_main_text(pages, fit_main_text(pages)).count() == 0


@pytest.mark.parametrize("before", [
    "<datalist><option value=a></datalist>", "<select><option>One<option>Two</select>", "<div><option>Stray</div>", "<div><button>Go</div>",
    "<button><div>Go</div> now</button>", "<head><title>T</title><meta name=x>", "<html><head><script>var a</script><noscript><p>No</p></noscript>",
    "<head><title>T</title></head>", "<video><p>Old browser</video>", "<svg><title>Icon</title><g></svg>", "<div><audio>Old</div>"])
def test_omitted_end_tags_hide_nothing_that_follows(before):
    page = PageNodes(f"{before}<article><p>First<p>Second<ul><li>Third<li>Fourth</ul></article>")
    assert [text for _, text in page.texts] == ["First", "Second", "Third", "Fourth"]


def test_text_ends_an_open_head():
    assert [t.lstrip("\n ") for _, t in PageNodes("<head><title>T</title> \nPlain text <b>goes</b> on").texts] == ["Plain text ", "goes", "on"]


def test_whole_long_pages_and_repeated_rows(spark):
    def page(paragraphs):
        return PAGE.format(i=2).replace("<p><b>", f"<p>{TEXT}</p>" * paragraphs + "<p><b>")
    # Articles of various lengths, so that length alone does not tell an article.
    model = fit_main_text(spark.createDataFrame([(i, page(i * i % 47)) for i in range(300)], "page_id long, html string"))
    pages = spark.createDataFrame([(1, page(20_000)), (2, page(0)), (2, page(0))], "page_id long, html string")
    found = with_main_text(pages.selectExpr("*", "'old' as text"), model).orderBy("page_id").collect()
    assert [r["text"] for r in found] == [f"Head 2 {TEXT * n}Tom & Jerry 2" for n in (20_003, 3, 3)]
