"""Appending to topics: batches add up, and one that comes again adds nothing."""

import os

from pyspark.sql import functions as F

from keyline.plans import topics
from keyline.sources import read_log
from tests.tables import user, write_table


def _append(spark, scratch, topic, name, rows, batch):
    os.makedirs(f"{scratch}/{name}")
    write_table(f"{scratch}/{name}", "user_log", rows)
    topics.append_users(read_log(spark, f"{scratch}/{name}", "user_log"), topic, F.lit(batch))


def test_a_topic_keeps_what_it_holds_and_takes_a_batch_once(spark, scratch):
    topic = f"{scratch}/topic"
    nothing = dict.fromkeys(["user_id", "company_id", "first_name", "last_name", "status", "country", "department",
                             "active", "created_at", "age", "salary"])
    first = [user(1, "a", 1000, first_name=' "Zoë"\n \t'), user(2, "b", 2000, delete=True)]
    second = [user(3, "a", 3000, salary=0.1 + 0.2), user(4, "c ", 4000, partition=1, **nothing)]
    _append(spark, scratch, topic, "one", first, 0)
    _append(spark, scratch, topic, "two", second, 1)
    _append(spark, scratch, topic, "again", second, 1)
    got = {r.seq: r for r in topics.read_users(spark, topic).collect()}
    assert sorted(got) == [1, 2, 3, 4] and topics.read_users(spark, topic).count() == 4
    assert got[1].first_name == ' "Zoë"\n \t' and got[2].is_delete and got[3].salary == 0.1 + 0.2
    assert not got[4].is_delete and got[4].user_id is None and got[4].record_key == "c "


def test_the_report_shows_gaps_copies_and_late_records(spark, scratch):
    rows = [user(1, "a", 5000, offset=10), user(2, "b", 2000, offset=11), user(2, "b", 2000, offset=11),
            user(5, "c", 6000, offset=14)]
    for name, held in (("user_log", rows), ("reading_log", []), ("company_log", [])):
        write_table(scratch, name, held)
    assert [tuple(r) for r in topics.log_delivery_report(spark, scratch).collect()] == [
        ("user_log", 0, 3, 1, 10, 14, 2, 1, 3000)]
