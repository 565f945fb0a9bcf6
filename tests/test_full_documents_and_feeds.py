"""Documents with every child collection, resumed feeds, indicator history, late deliveries and long link chains."""

import json
from collections import defaultdict

from pyspark.sql import functions as F

from pages import calendar_page, polls_df, row, scenario, utc
from recordsmith.functions import json as J
from recordsmith.plans import releases, reports, school, student, trips
from recordsmith.sources.topics import Topics
from recordsmith.streaming import trips as stream


def unordered(value):
    """Parsed JSON with arrays sorted."""
    if isinstance(value, dict):
        return {k: unordered(v) for k, v in value.items()}
    return sorted(map(unordered, value), key=json.dumps) if isinstance(value, list) else value


def filled(record, skip):
    return {k: v for k, v in record.items() if v is not None and k not in skip}


def clean(record):
    """A record as the student and link jobs clean it, without the NA rule."""
    return {k: (v.strip(" ") or None) if isinstance(v, str) else v for k, v in record.items()}


def distinct_children(records, keys, skip=()):
    found = defaultdict(dict)
    for r in records:
        if None not in (key := tuple(r[k] for k in keys)) and (held := filled(r, {*keys, *skip})):
            found[key][json.dumps(held, sort_keys=True)] = held
    return {key: list(v.values()) for key, v in found.items()}


def stored(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def test_full_student_documents_hold_every_collection(spark, sf001):
    keys, children = ["studentUniqueId", "Operation"], {}

    def table(name):
        return [clean({k: None if v == "NA" else v for k, v in r.items()}) for r in stored(spark, sf001, name)]

    children["otherNames"] = distinct_children(table("student_other_names"), keys)
    children["visas"] = distinct_children(table("student_visas"), keys)
    rows = table("student_children")
    for name in ["identificationDocuments", "crisisEvents", "studentCensusBlockGroups"]:
        children[name] = distinct_children([r for r in rows if r["collection"] == name], keys, ["collection"])
    want = set()
    for r in table("students"):
        doc = filled(r, {*keys, "personId", "sourceSystemDescriptor"})
        if reference := filled({k: r[k] for k in ["personId", "sourceSystemDescriptor"]}, ()):
            doc["personReference"] = reference
        key = tuple(r[k] for k in keys)
        doc |= {name: held[key] for name, held in children.items() if key in held}
        want.add((*key, json.dumps(unordered(doc), sort_keys=True)))
    got = [(r[0], r[1], json.dumps(unordered(json.loads(r[2])), sort_keys=True)) for r in student.full_documents_job(spark, sf001).collect()]
    assert len(got) == len(want) and set(got) == want


def test_full_school_documents_keep_orphans_and_skip_unknown_collections(spark, tmp_path):
    base = "schoolId long, Operation string, nameOfInstitution string, localEducationAgencyId long, schoolYearTypeReference_schoolYear string"
    spark.createDataFrame([(1, "I", "A", 7, "2024"), (1, "I", "A", 7, "2024"), (2, "I", "", None, None)], base).write.parquet(f"{tmp_path}/schools.parquet")
    spark.createDataFrame([(1, "I", "Nel")] * 2, "schoolId long, Operation string, city string").write.parquet(f"{tmp_path}/school_addresses.parquet")
    rows = [(1, "I", "gradeLevels", "First", None), (1, "I", "gradeLevels", "First", None), (1, "I", "indicators", None, "x"),
            (3, "I", "indicators", None, "y"), (4, "I", "unknown", "z", None), (2, "I", "indicators", None, None)]
    spark.createDataFrame(rows, "schoolId long, Operation string, collection string, gradeLevelDescriptor string, indicatorValue string"
                          ).write.parquet(f"{tmp_path}/school_children.parquet")
    got = {r.schoolId: json.loads(r.document) for r in school.full_documents_job(spark, str(tmp_path)).collect()}
    assert got == {
        1: {"nameOfInstitution": "A", "localEducationAgencyReference": {"localEducationAgencyId": 7},
            "schoolYearTypeReference": {"schoolYear": "2024"}, "addresses": [{"city": "Nel"}],
            "gradeLevels": [{"gradeLevelDescriptor": "First"}], "indicators": [{"indicatorValue": "x"}]},
        2: {"nameOfInstitution": ""}, 3: {"indicators": [{"indicatorValue": "y"}]}}


def test_messages_keep_numbers_as_written(spark):
    texts = ['{"id":1.50,"a":1e7}', '{"id":12345678901234567890.5,"a":"1, 2"}', '{"id":1,"id":2}', '{"id":1} x', '{"id":1}]', '{"id":01}']
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [tuple(r) for r in J.json_to_columns(df, "v", J.text_schema(["id", "a"])).collect()]
    assert got == [("1.50", "1e7"), ("12345678901234567890.5", "1, 2"), ("2", None)] + [(None, None)] * 3


def test_second_backfill_sends_nothing_again(spark, tmp_path):
    pages = polls_df(spark, scenario())
    whole = {r.page_id: r.message for r in releases.publish_feed(spark, pages, f"{tmp_path}/once").collect()}
    root = f"{tmp_path}/resumed"
    releases.publish_feed(spark, pages.where("page_id <= 12"), root)
    for _ in range(2):
        again = {r.page_id: json.loads(r.message) for r in releases.publish_feed(spark, pages, root).collect()}
        assert again.keys() == whole.keys() and all(set(m) == {"Timestamp"} for m in again.values())
    assert len(json.loads(whole[12])) == 2


def test_history_takes_the_latest_value_and_the_release_before(spark):
    june, july = "2024/06/03 08:30:00", "2024/07/01 08:30:00"
    polls = [(1, utc(1, 13), calendar_page(row(1, june, "Core CPI", "0.1%"), row(2, july, "Core CPI", "0.3%"))),
             (2, utc(1, 14), calendar_page(row(1, july, "Core CPI", "0.4%"), row(2, july, "Core CPI", "0.9%"), row(3, june, "Core CPI", "&nbsp;")))]
    got = releases.indicator_history(releases.release_table(polls_df(spark, polls))).orderBy("schedule_ts").collect()
    assert [(r.actual, r.prior_actual, r.page_id, r.row_pos) for r in got] == [(0.1, None, 1, 0), (0.4, 0.1, 2, 0)]


def test_fare_totals_survive_restarts_and_redeliveries(spark, sf001, tmp_path):
    messages = spark.read.parquet(f"{sf001}/trip_topic.parquet")
    topic, sink, checkpoint = (f"{tmp_path}/{name}" for name in ("topic", "sink", "checkpoint"))
    even = F.pmod(F.col("offset"), F.lit(2)) == 0
    for rows in (messages.where(even), messages.where(~even), messages.where(even & F.col("key").isNotNull())):  # the last ones come again
        rows.write.mode("append").parquet(topic)
        stream.consume_fares(spark, Topics(path=topic), sink, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = {(r[0], r[1]): (r[2], r[3] and round(r[3], 4)) for r in stream.zone_hour_totals(spark.read.parquet(sink)).collect()}
    want = defaultdict(lambda: [0, None])
    for r in trips.ingest(messages.where(F.col("topic") == trips.TRIP_TOPIC))[0].collect():
        at = want[r.PULocationID, r.lpep_pickup_datetime and r.lpep_pickup_datetime.replace(minute=0, second=0)]
        at[0] += 1
        at[1] = at[1] if r.fare_amount is None else (at[1] or 0) + r.fare_amount
    assert got == {k: (n, fare and round(fare, 4)) for k, (n, fare) in want.items()}


def test_row_count_of_a_hot_key_needs_no_rows(spark):
    hot = spark.range(400).select(F.lit(1).alias("k"))
    got = reports.payload_row_count({"a": hot, "b": hot, "c": hot}, "a", ["k"]).first()
    assert tuple(got) == (64_000_000, 400, 1)
