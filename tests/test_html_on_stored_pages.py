"""Page extraction on the stored pages, checked against plain regular-expression
readings of the same markup (every page of these sites follows one template)."""

import html as htmlmod
import os
import re

import pyarrow.parquet as pq
import pytest

from recordsmith.operators import html as H

ROW_START = re.compile(r"<tr\b[^>]*\bid='[^']*eventRowId[^']*'[^>]*>")


def first(pattern, text):
    m = re.search(pattern, text, re.S)
    return None if m is None else htmlmod.unescape(m.group(1))


def regex_release_rows(page):
    starts = [m.start() for m in ROW_START.finditer(page)]
    out = []
    for i, start in enumerate(starts):
        end = starts[i + 1] if i + 1 < len(starts) else len(page)
        chunk = page[start:end]
        nxt = chunk.find("</tr>")
        chunk = chunk if nxt < 0 else chunk[:nxt]
        out.append({
            "row_pos": i,
            "schedule_text": first(r"data-event-datetime='([^']*)'", chunk),
            "country": first(r"<td[^>]*><span title='([^']*)'", chunk),
            "importance": first(r"<td class='left textNum sentiment noWrap'[^>]*data-img_key='([^']*)'", chunk),
            "event_text": first(r"<td class='left event'[^>]*>\s*<a[^>]*>([^<]+)</a>", chunk),
            "actual_text": first(r"<td[^>]*id='[^']*eventActual[^']*'[^>]*>([^<]+)", chunk),
            "forecast_text": first(r"<td[^>]*id='[^']*eventForecast[^']*'[^>]*>([^<]+)", chunk),
            "previous_text": first(r"<td[^>]*id='[^']*eventPrevious[^']*'[^>]*><span[^>]*>([^<]+)", chunk),
        })
    return out


def stored_pages(data_dir, name):
    path = os.path.join(data_dir, name, "crawl_pages.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {name} pages")
    return [h for h in pq.read_table(path, columns=["html"]).column("html").to_pylist() if h is not None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_release_rows_match_a_regex_reading(data_dir, scale):
    pages = [p for p in stored_pages(data_dir, scale) if "eventRowId" in p]
    assert pages
    compared = 0
    for page in pages:
        if page.rstrip().endswith("</html>"):  # cut-off pages end mid-row; the unit tests cover them
            got = H.release_rows(page)
            want = regex_release_rows(page)
            assert got == want
            compared += len(got)
    assert compared > 100


def regex_quotes(page):
    blocks = re.findall(r"<div class='quote'[^>]*>(.*?)</div></div>", page, re.S)
    out = []
    for i, block in enumerate(blocks):
        tags_div = first(r"<div class='tags'>(.*)", block) or ""
        out.append({
            "position": i,
            "author": first(r"<small class='author'[^>]*>([^<]+)</small>", block),
            "raw_quote": first(r"<span class='text'[^>]*>([^<]+)</span>", block),
            "tags": [htmlmod.unescape(t) for t in re.findall(r"<a class='tag'[^>]*>([^<]+)</a>", tags_div)],
        })
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quote_blocks_match_a_regex_reading(data_dir, scale):
    pages = [p for p in stored_pages(data_dir, scale) if "class='quote'" in p]
    assert pages
    for page in pages:
        assert H.quote_blocks(page) == regex_quotes(page)
