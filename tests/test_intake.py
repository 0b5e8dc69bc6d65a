"""Intake: shaping, validation, serial numbering and reference numbers."""

from __future__ import annotations

import datetime as dt
import decimal
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from loomwatch.operators import intake
from loomwatch.operators.numbering import rank_within
from loomwatch.plans import intake as intake_jobs
from loomwatch.plans.statements import COMPLAINTS_AFTER_INTAKE_SQL
from loomwatch.sources import registrations
from tests.builders import feed, registry, table
from tests.compare import diff, duck

WHEN = dt.datetime(2026, 6, 10, 9, 30)


def _form(i, **kw):
    base = {
        "submission_id": i, "submitted_at": WHEN, "source_id": "common", "country": "FR",
        "customer": "North Star Mills", "item": "Fabric", "issue": "Holes", "dept": "QA",
        "registered_at": WHEN, "quantity": 1, "net_price": None,
    }
    return {**base, **kw}


def test_all_errors_in_fixed_order(spark):
    forms = table(spark, "intake_forms", [
        _form(1, customer=" ", item="\t"),
        _form(2, issue="Other (specify)", issue_other=" "),
        _form(3, dept="Other (specify)", dept_other=None, quantity=-1, source_id="NOBODY"),
        _form(4, issue="Other (specify)", issue_other="Frayed edge"),
    ])
    accounts = table(spark, "feed_registry", [{"source_id": "ACME"}])
    got = {r.submission_id: (r.errors, r.accepted, r.issue) for r in
           intake.validate_intake(intake.shape_intake(forms), accounts).collect()}
    assert got[1] == (["Customer Name is required.", "Item Description is required."], False, "Holes")
    assert got[2] == (["Complaint Description is required."], False, " ")
    assert got[3][0] == ["Department is required.", "Delivery Qty must not be negative.", "Big customer file not found."]
    assert got[4] == ([], True, "Frayed edge")


def test_redelivered_submissions_count_once(spark):
    forms = table(spark, "intake_forms", [_form(1), _form(1), _form(2)])
    assert intake.shape_intake(forms).count() == 2


def test_common_reference_number(spark):
    forms = table(spark, "intake_forms", [_form(1)])
    accepted = intake.validate_intake(intake.shape_intake(forms), table(spark, "feed_registry", []))
    numbered = intake.assign_common_serials(accepted, F.lit(9))
    (row,) = intake.reference_number(numbered.withColumn("sr_no", F.col("sr_no").cast("string"))).collect()
    assert (row.sr_no, row.reference_no) == ("10", "CC/FR/North_Star/PD/10062026/10")


def test_account_serials_continue_after_largest_number(spark):
    forms = table(spark, "intake_forms", [_form(5, source_id="Acme"), _form(7, source_id="Acme")])
    accounts = table(spark, "feed_registry", [{"source_id": "Acme"}])
    accepted = intake.validate_intake(intake.shape_intake(forms), accounts)
    serials = spark.createDataFrame([("Acme", "B9"), ("Acme", "B10"), ("Acme", "none"), ("Acme", None)], "source_id string, serial string")
    numbered = intake.assign_account_serials(accepted, intake.account_serial_base(serials))
    got = sorted((r.submission_id, r.sr_no, r.reference_no) for r in intake.reference_number(numbered).collect())
    assert got == [(5, "B11", "CC/BE/Acme/PD/10062026/B11"), (7, "B12", "CC/BE/Acme/PD/10062026/B12")]


def test_rank_within_matches_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot", i) for i in rng.sample(range(100_000), 3000)]
    rows += [(f"g{k}", i) for k in range(5) for i in rng.sample(range(1000), 40)]
    df = spark.createDataFrame(rows, "grp string, id long").repartition(6)
    got = {(r.grp, r.id): r.rank for r in rank_within(df, "grp", "id", partitions=5).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for pos, i in enumerate(sorted(i for gg, i in rows if gg == g), start=1):
            want[(g, i)] = pos
    assert got == want


def test_registration_never_registers_twice(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    store = str(tmp_path / "intake")
    first = sorted(intake_jobs.register_complaints(spark, folder, store=store).collect())
    second = sorted(intake_jobs.register_complaints(spark, folder, store=store).collect())
    assert first == second
    stored = registrations.accepted(spark, store)
    assert stored.count() == stored.select("submission_id").distinct().count()
    per_source = stored.groupBy("source_id").agg(F.count("*").alias("n"), F.countDistinct("sr_no").alias("d"))
    assert all(r.n == r.d for r in per_source.collect())


def test_registered_complaints_keep_every_field(spark, tmp_path):
    form = _form(
        4, customer_code="00000001", order_no="O1", invoice_no="I1", material="M1", batch="B1", grey_lot="G1",
        billing_date=dt.date(2026, 5, 1), quantity=3, net_price=decimal.Decimal("1.50"),
    )
    store = str(tmp_path / "intake")
    accounts = table(spark, "feed_registry", []).select("source_id")
    serials = spark.createDataFrame([("common", decimal.Decimal(7))], "source_id string, _base decimal(38,0)")
    registrations.register_forms(table(spark, "intake_forms", [form, _form(5, dept=" ")]), store, serials, accounts)
    (kept,) = registrations.accepted(spark, store).collect()
    assert {k: kept[k] for k in form} == form
    assert (kept.sr_no, kept.reference_no, kept.errors) == ("8", "CC/FR/North_Star/PD/10062026/8", [])
    (refused,) = registrations.refused(spark, store).collect()
    assert (refused.submission_id, refused.sr_no, refused.errors) == (5, None, ["Department is required."])


def test_two_intake_jobs_share_one_sequence(spark, tmp_path):
    store = str(tmp_path / "intake")
    accounts = table(spark, "feed_registry", []).select("source_id")
    serials = spark.createDataFrame([("common", decimal.Decimal(0))], "source_id string, _base decimal(38,0)")

    def job(first):
        for i in range(first, first + 6, 2):
            forms = table(spark, "intake_forms", [_form(i), _form(i + 1), _form(100)])
            registrations.register_forms(forms, store, serials, accounts)

    with ThreadPoolExecutor(2) as pool:
        for done in [pool.submit(job, 0), pool.submit(job, 50)]:
            done.result()
    rows = registrations.submissions(spark, store).collect()
    assert sorted(r.submission_id for r in rows) == [*range(6), *range(50, 56), 100]
    assert sorted(int(r.sr_no) for r in rows) == list(range(1, 14))


def test_new_complaints_appear_in_loads(spark, tmp_path):
    # Invented rows: one old complaint, one account whose only file cannot be used.
    table(spark, "register_rows", [{
        "sr_no": 7, "register_date": "06/29/2026", "customer": "North Star Mills", "issue": "Holes", "dept": "QA",
        "received_at": WHEN,
    }]).write.parquet(str(tmp_path / "register_rows.parquet"))
    feed(spark, {"feeds/acme/a.csv": ["only,two"]}).write.parquet(str(tmp_path / "feed_lines.parquet"))
    registry(spark, [("Acme", "feeds/acme/")]).write.parquet(str(tmp_path / "feed_registry.parquet"))
    forms = [_form(1), _form(2, source_id="Acme"), _form(3, customer="")]
    table(spark, "intake_forms", forms).write.parquet(str(tmp_path / "intake_forms.parquet"))
    for _ in range(2):
        got = intake_jobs.complaints_after_intake(spark, str(tmp_path), store=str(tmp_path / "store")).collect()
        assert sorted((r.submission_id or 0, r.source_id, r.sr_no, r.is_repeat, r.is_overdue, r.days_open) for r in got) == [
            (0, "common", "7", True, False, 1), (1, "common", "8", True, True, 20), (2, "Acme", "B1", False, True, 20),
        ]


def test_after_intake_equals_the_statement(spark, data_root, tmp_path):
    for name in ("sf0.001", "odd"):
        folder = f"{data_root}/{name}"
        got = intake_jobs.complaints_after_intake(spark, folder, store=str(tmp_path / name))
        problem = diff(got, duck(folder), COMPLAINTS_AFTER_INTAKE_SQL)
        assert not problem, problem
