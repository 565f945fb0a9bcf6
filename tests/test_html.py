"""Extraction from small hand-written pages (made up for the tests)."""

import datetime as dt
import gc

import pyarrow as pa

from recordsmith.operators import html as H

NBSP = "\u00a0"

ROW = (
    "<tr id='eventRowId_{n}' data-event-datetime='{ts}'>"
    "<td class='first left time'>{t}</td>"
    "<td class='left flagCur noWrap'><span title='{country}' class='flag'>&nbsp;</span> X</td>"
    "<td class='left textNum sentiment noWrap' data-img_key='{imp}'><i></i></td>"
    "<td class='left event'><a href='/e'>{name}</a></td>"
    "<td id='eventActual_{n}'>{actual}</td><td id='eventForecast_{n}'>{forecast}</td>"
    "<td id='eventPrevious_{n}'><span title=''>{previous}</span></td></tr>"
)


def row(n, ts="2024/03/16 04:00:00", country="United States", imp="bull3", name="GDP (QoQ)", actual="0.4%",
        forecast="&nbsp;", previous="0.2%"):
    return ROW.format(n=n, ts=ts, t="04:00", country=country, imp=imp, name=name, actual=actual,
                      forecast=forecast, previous=previous)


def page(*rows, tail="</tbody></table></body></html>"):
    head = ("<html><body><ul class='nav'><li><a href='/a'>A<li><a href='/b'>B</ul>"
            "<table><tbody><tr><td colspan='7' class='theDay'>Saturday</td></tr>")
    return head + "".join(rows) + tail


def test_release_fields_first_match_and_entities():
    rows = H.release_rows(page(row(1, name="\n  Core CPI (MoM) (Oct) \t", actual="1,234K"), row(2)))
    assert [r["row_pos"] for r in rows] == [0, 1]
    first = rows[0]
    assert first["schedule_text"] == "2024/03/16 04:00:00"
    assert first["country"] == "United States"
    assert first["importance"] == "bull3"
    assert first["event_text"] == "\n  Core CPI (MoM) (Oct) \t"
    assert first["actual_text"] == "1,234K"
    assert first["forecast_text"] == NBSP
    assert first["previous_text"] == "0.2%"


def test_missing_fields_are_null_and_time_can_sit_below_the_row():
    bare = ("<tr id='x-eventRowId_9'><td><div data-event-datetime='2024/01/02 03:04:05'></div></td>"
            "<td class='left event'><a></a></td><td id='eventActual_9'></td></tr>")
    (only,) = H.release_rows(page(bare))
    assert only["schedule_text"] == "2024/01/02 03:04:05"
    assert only["country"] is None and only["importance"] is None
    assert only["event_text"] is None and only["actual_text"] is None
    assert only["previous_text"] is None and only["forecast_text"] is None


def test_unclosed_cells_and_a_cut_off_page_keep_what_was_read():
    unclosed = ("<tr id='eventRowId_3' data-event-datetime='2024/03/16 05:00:00'><td class='left event'><a>CPI</a>"
                "<td id='eventActual_3'>0.1%<td id='eventForecast_3'>0.2%")
    cut = "<tr id='eventRowId_4' data-event-datetime='2024/03/16 06:00:00'><td class='left event'><a>PPI</a></td><td id='eventAc"
    rows = H.release_rows(page(unclosed, cut, tail=""))
    assert [r["event_text"] for r in rows] == ["CPI", "PPI"]
    assert rows[0]["actual_text"] == "0.1%" and rows[0]["forecast_text"] == "0.2%"
    assert rows[1]["schedule_text"] == "2024/03/16 06:00:00" and rows[1]["actual_text"] is None


def test_importance_needs_the_exact_class():
    odd = row(5).replace("class='left textNum sentiment noWrap'", "class='left textNum sentiment noWrap extra'")
    assert H.release_rows(page(odd))[0]["importance"] is None


QUOTE = ("<div class='quote'><span class='text'>“{text}”</span><span>by <small class='author'>{author}</small></span>"
         "<div class='tags'>Tags: {tags}</div></div>")


def quote(text, author, tags):
    return QUOTE.format(text=text, author=author, tags="".join(f"<a class='tag' href='#'>{t}</a>" for t in tags))


def test_quote_blocks_exact_classes_and_tag_order():
    html = ("<html><body>" + quote("Café &amp; “déjà” vu", "A. Writer", ["love", "Life"])
            + "<div class='quote-card'><span class='text'>no</span></div>"
            + "<div class='quote extra'><span class='text'>no</span></div>"
            + "<div class='quote'><span class='text'>“Only text”</span></div>"
            + "<a class='tag'>outside</a></body></html>")
    blocks = H.quote_blocks(html)
    assert [b["position"] for b in blocks] == [0, 1]
    assert blocks[0]["author"] == "A. Writer"
    assert blocks[0]["raw_quote"] == "“Café & “déjà” vu”"
    assert blocks[0]["tags"] == ["love", "Life"]
    assert blocks[1]["author"] is None and blocks[1]["tags"] == []


def test_next_link_resolution():
    base = "https://quotes.example.test/s0/c1/page/2/"
    html = "<nav><ul class='pager'><li class='next'><a href='../3/'>Next <span>&rarr;</span></a></li></ul></nav>"
    assert H.resolve(base, H.next_link(html)) == "https://quotes.example.test/s0/c1/page/3/"
    assert H.resolve(base, "/s0/c1/page/4/") == "https://quotes.example.test/s0/c1/page/4/"
    assert H.host_of("https://elsewhere.example.invalid/page/2/") == "elsewhere.example.invalid"
    assert H.next_link("<li class='next other'><a href='/x'>n</a></li>") is None


def test_extract_on_spark_keeps_page_ids_and_times(spark):
    fetched = dt.datetime(2024, 3, 16, 18, 0, tzinfo=dt.timezone.utc)
    pages = spark.createDataFrame(
        [(1, "https://calendar.example.test/c", fetched, 200, page(row(1), row(2))),
         (2, "https://calendar.example.test/c", fetched, 503, None),
         (3, "https://quotes.example.test/page/1/", fetched, 200, "<html>" + quote("x", "y", ["z"]) + "</html>")],
        "page_id bigint, url string, fetched_ts timestamp, status int, html string",
    )
    rel = H.extract_release_rows(pages).collect()
    assert sorted((r.page_id, r.row_pos) for r in rel) == [(1, 0), (1, 1)]
    assert rel[0].fetched_ts.replace(tzinfo=None) == dt.datetime(2024, 3, 16, 18, 0)
    q = H.extract_quote_blocks(pages).collect()
    assert [(r.page_id, r.position, r.tags) for r in q] == [(3, 0, ["z"])]


def test_author_and_tags_may_stand_deeper_in_their_block():
    (block,) = H.quote_blocks(
        "<div class='quote'><span class='text'>Hm</span><span>by <b><small class='author'>A. Writer</small></b></span>"
        "<div class='tags'><ul><li><a class='tag'>love</a><li><a class='tag x'>no</a></ul><a class='tag'>life</a></div></div>"
        "<small class='author'>Other</small><a class='tag'>outside</a>")
    assert (block["author"], block["raw_quote"], block["tags"]) == ("A. Writer", "Hm", ["love", "life"])


def test_a_parsed_page_is_freed_without_the_garbage_collector():
    html = page(*[row(n) for n in range(50)])
    gc.collect()
    gc.disable()
    try:
        H.release_rows(html)
        assert not any(isinstance(o, H.Node) for o in gc.get_objects())
    finally:
        gc.enable()


def test_records_leave_the_parser_in_small_batches():
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(500))})
    schema = pa.schema({"page_id": pa.int64(), "n": pa.int32()})
    batches = list(H.record_batches([pages], lambda page_id: [{"page_id": page_id, "n": n} for n in range(10)], schema))
    assert max(b.num_rows for b in batches) == H.RECORDS_PER_BATCH
    assert pa.Table.from_batches(batches).to_pylist() == [{"page_id": p, "n": n} for p in range(500) for n in range(10)]
