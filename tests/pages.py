"""Builders of small calendar pages for the tests (made-up releases)."""

import datetime as dt

ROW = (
    "<tr id='eventRowId_{n}' data-event-datetime='{ts}'>"
    "<td class='left flagCur noWrap'><span title='{country}'>&nbsp;</span></td>"
    "<td class='left textNum sentiment noWrap' data-img_key='{imp}'></td>"
    "<td class='left event'><a>{name}</a></td>"
    "<td id='eventActual_{n}'>{actual}</td><td id='eventForecast_{n}'>{forecast}</td>"
    "<td id='eventPrevious_{n}'><span>{previous}</span></td></tr>"
)


def row(n, ts, name, actual, previous="0.1%", forecast="&nbsp;", country="United States", imp="bull2"):
    return ROW.format(n=n, ts=ts, name=name, actual=actual, previous=previous, forecast=forecast,
                      country=country, imp=imp)


def calendar_page(*rows):
    return "<html><body><table><tbody>" + "".join(rows) + "</tbody></table></body></html>"


def utc(day, hour, minute=0):
    return dt.datetime(2024, 7, day, hour, minute, tzinfo=dt.timezone.utc)


def polls_df(spark, polls):
    """polls: list of (page_id, fetched_ts, html)."""
    data = [(pid, "https://calendar.example.test/economic-calendar/?day=x", ts, 200, html) for pid, ts, html in polls]
    return spark.createDataFrame(data, "page_id bigint, url string, fetched_ts timestamp, status int, html string")


def scenario():
    """Pending in poll 1, released in poll 2, revised in poll 3; poll 4 is empty; an unlisted event throughout."""
    cpi = "2024/07/01 08:30:00"  # 12:30 UTC
    other = row(9, cpi, "Zebra Index", "5.0%")
    return [
        (11, utc(1, 12, 45), calendar_page(row(1, cpi, "Core CPI (Jun)", "&nbsp;"), other)),
        (12, utc(1, 13, 0), calendar_page(row(1, cpi, "Core CPI (Jun)", "0.3%", previous="0.5%"), other)),
        (13, utc(1, 14, 0), calendar_page(row(1, cpi, "Core CPI (Jun)", "0.4%", previous="0.5%"), other)),
        (14, utc(1, 15, 0), calendar_page()),
    ]
