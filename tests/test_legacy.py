"""Readers of earlier file formats, on small files written by the test."""

from __future__ import annotations

from loomwatch.operators.alarms import alarm_subjects
from loomwatch.sources.legacy import read_alarm_log_csv, read_alert_keys_json


def test_csv_alarm_log(spark, tmp_path):
    # Invented log rows; addresses use the reserved example domain.
    (tmp_path / "log.csv").write_text(
        "Timestamp,Department,Count,Email Sent To\n"
        "2026-06-01 09:00:01,QA,9,qa@example.com\n"
        "2026-06-01 09:00:04,Packing,4,\n"
    )
    rows = read_alarm_log_csv(spark, str(tmp_path / "log.csv")).orderBy("logged_at").collect()
    assert [(str(r.logged_at), r.dept, r.complaints, r.recipient, r.run_id) for r in rows] == [
        ("2026-06-01 09:00:01", "QA", 9, "qa@example.com", "imported"),
        ("2026-06-01 09:00:04", "Packing", 4, None, "imported"),
    ]


def test_json_key_arrays(spark, tmp_path):
    # Invented keys in the customer|issue|age form.
    (tmp_path / "a.json").write_text('["Acme|Holes|8", "Birch|nan|3",\n "Acme|Holes|8"]')
    (tmp_path / "b.json").write_text('["Cedar|Pilling|2"]')
    keys = sorted(r.alert_key for r in read_alert_keys_json(spark, str(tmp_path)).collect())
    assert keys == ["Acme|Holes|8", "Birch|nan|3", "Cedar|Pilling|2"]


def test_alarm_subjects(spark):
    outbox = spark.createDataFrame([("QA", 3, "qa@example.com"), ("Yarn", 1, "y@example.com")], "dept string, complaints long, recipient string")
    got = {r.dept: r.subject for r in alarm_subjects(outbox).collect()}
    assert got == {"QA": "Quality - 3 overdue complaints in QA", "Yarn": "Quality - 1 overdue complaint in Yarn"}
