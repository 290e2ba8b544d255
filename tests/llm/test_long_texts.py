"""Long texts take time in proportion, articles stay whole, and benchmark ids may have any type."""

import time

import pytest

from carebridge.llm import decontamination, page_text, personal_data
from tests.llm.odd_rows import PROSE, odd_documents


def seconds(run):
    start = time.perf_counter()
    run()
    return time.perf_counter() - start


def test_places_are_right_beyond_one_run_of_matches(spark):
    addresses = [f"10.{k % 7}.{k % 256}.{k % 199}" for k in range(3 * personal_data.RUN + 5)]
    for n in (1, personal_data.RUN, personal_data.RUN + 1, len(addresses)):
        text = " é ".join(addresses[:n])
        spans = personal_data.find_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().base
        assert [text[s.start:s.end] for s in spans] == [s.value for s in spans] == addresses[:n]


def test_many_addresses_take_time_in_proportion(spark):
    def search(n):
        docs = spark.createDataFrame([(1, "10.20.30.40 " * n)], "doc_id long, text string")
        return seconds(lambda: personal_data.find_spans(docs).selectExpr("size(base)").collect())

    search(1000)
    assert search(80_000) < 4 * search(20_000) + 4


def test_unclosed_tags_take_time_in_proportion():
    def extract(n):
        return seconds(lambda: page_text.main_text("<body><p>x" + "<b>word " * n + "</i>" * n))

    assert extract(64_000) < 10 * extract(16_000) + 1


@pytest.mark.parametrize(("html", "text"), [
    ('<article><h2 id="related-work">Related</h2><p>a b</p><h2 id="navigation">Ways</h2><p>c</p></article>',
     "Related\na b\nWays\nc"),
    ('<p>It costs <span class="share-price">12 EUR</span> now', "It costs 12 EUR now"),
    ("<p>Hello<img>, world", "Hello, world"),
    ("<div>one<hr>two<br>three</div>", "one\ntwo three"),
    ('<body><div class="share">Share this</div><p>The text of the page</p></body>', "The text of the page"),
])
def test_articles_stay_whole(html, text):
    assert page_text.main_text(html) == text


@pytest.mark.parametrize("kind", ["int", "long", "short", "string"])
def test_benchmark_ids_of_any_type(spark, kind):
    benchmark = spark.createDataFrame([(7, PROSE[:600])], "item_id int, text string").selectExpr(
        f"cast(item_id AS {kind}) AS item_id", "text")
    docs = odd_documents(spark)
    found = decontamination.benchmark_leaks(docs, benchmark)
    assert found.schema["item_id"].dataType == benchmark.schema["item_id"].dataType
    assert {(row.doc_id, str(row.item_id)) for row in found.collect()} == {(1, "7"), (2, "7"), (3, "7")}
    assert decontamination.benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0
