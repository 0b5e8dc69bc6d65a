"""Dashboard metrics: headline counts, rates, scores and per-group summaries.

Every metric is a conditional aggregation (``count_if``), so Spark computes
partial aggregates before the shuffle and only one small row per group
crosses the network.  Per-group "top issue" uses a second aggregation over
the (group, issue) counts instead of a window, so no group, however large,
is sorted within one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwatch.functions import parse_day, strip_spaces
from loomwatch.settings import ACTION_WITHIN_HOURS, BAND_AVERAGE, BAND_GOOD, COMMON, SCORE_WEIGHTS


def _is(decision: str) -> Column:
    return F.lower(F.col("decision")) == decision


def action_done(action: Column) -> Column:
    """Whether a corrective action says anything."""
    s = strip_spaces(action)
    return action.isNotNull() & (s != "") & (s != "nan")


def order_key() -> Column:
    """File order of a complaint: register by serial, then feeds by registry
    position, file path and line number."""
    return F.struct(
        F.col("source_ord"), F.coalesce(F.col("file_path"), F.lit("")), F.col("row_seq")
    )


def percent(part: Column, total: Column) -> Column:
    """``part / total * 100`` rounded half to even; 0 when total is 0."""
    ratio = F.try_divide(part.cast("double"), total.cast("double"))
    return F.coalesce(F.bround(ratio * 100.0, 0), F.lit(0.0)).cast("int")


def quality_score_expr(
    n: Column, accepted: Column, overdue: Column, repeats: Column,
    weights: Sequence[float] = SCORE_WEIGHTS,
) -> Column:
    """``a/n*w1 + (1 - o/n)*w2 + (1 - r/n)*w3``, rounded half to even and
    clamped to 0..100; 100 when there are no complaints."""
    w_acc, w_time, w_rep = (float(w) for w in weights)
    nd = n.cast("double")
    raw = (
        accepted.cast("double") / nd * w_acc
        + (F.lit(1.0) - overdue.cast("double") / nd) * w_time
        + (F.lit(1.0) - repeats.cast("double") / nd) * w_rep
    )
    clamped = F.least(F.greatest(F.bround(raw, 0), F.lit(0.0)), F.lit(100.0))
    return F.when(n == 0, F.lit(100)).otherwise(clamped.cast("int")).cast("int")


def band(score: Column) -> Column:
    """Good, Average or Poor by the score bands."""
    return (
        F.when(score >= BAND_GOOD, "Good")
        .when(score >= BAND_AVERAGE, "Average")
        .otherwise("Poor")
    )


def measure(name: str) -> Column:
    """Named conditions counted by the summaries."""
    if name == "accepted":
        return _is("accepted")
    flags = {"rejected": "is_rejected", "overdue": "is_overdue", "repeats": "is_repeat", "critical": "is_critical"}
    return F.col(flags[name])


def with_top_issue(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    """Per group of ``keys``: ``total``, the named measures and the top issue.

    The top issue is the non-null issue with most rows; ties go to the issue
    whose first row comes earliest in file order.  ``issue_rows`` is its row
    count, 0 (with a null ``top_issue``) when every issue of the group is
    null.  Rows whose keys are null form no group.
    """
    keys = list(keys)
    kept = df
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    # The heavy first step groups every row with fixed-width buffers only,
    # so it runs as a hash aggregation; the first row in file order is found
    # per file (smallest line), then among the few files of each group.
    file_key = F.coalesce(F.col("file_path"), F.lit(""))
    per_file = kept.groupBy(*keys, "issue", "source_ord", file_key.alias("_file")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("row_seq").alias("_line"),
        *[F.count_if(measure(m)).alias(m) for m in measures],
    )
    by_issue = per_file.groupBy(*keys, "issue").agg(
        F.sum("_rows").alias("_rows"),
        F.min(F.struct("source_ord", "_file", "_line")).alias("_first"),
        *[F.sum(m).alias(m) for m in measures],
    )
    top = F.min(
        F.when(
            F.col("issue").isNotNull(),
            F.struct((-F.col("_rows")).alias("neg_rows"), F.col("_first"), F.col("issue")),
        )
    )
    grouped = by_issue.groupBy(*keys).agg(
        F.sum("_rows").cast("bigint").alias("total"),
        *[F.sum(m).cast("bigint").alias(m) for m in measures],
        top.alias("_top"),
    )
    return grouped.select(
        *keys,
        "total",
        *measures,
        F.col("_top.issue").alias("top_issue"),
        F.coalesce(-F.col("_top.neg_rows"), F.lit(0)).cast("bigint").alias("issue_rows"),
    )


def top_issue(df: DataFrame, by: str = "dept") -> DataFrame:
    """Most frequent non-null issue per non-null value of ``by``."""
    return with_top_issue(df, [by]).select(by, "top_issue", "issue_rows")


def overview_kpis(df: DataFrame) -> DataFrame:
    """Headline counts over all sources; closed and pending over the register.

    All counts are 0, not null, on empty input.
    """
    common = F.col("source_id") == COMMON
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("is_critical").alias("critical"),
        F.count_if("is_rejected").alias("rejected"),
        F.count_if("is_overdue").alias("overdue"),
        F.count_if("is_repeat").alias("repeats"),
        F.count_if(common & _is("closed")).alias("closed"),
        F.count_if(common & (F.col("decision") == "Pending")).alias("pending"),
    )


def active_alarm_count(df: DataFrame) -> DataFrame:
    """Critical complaints across every source: the navigation badge."""
    return df.agg(F.count_if("is_critical").alias("alarms"))


def selection_kpis(df: DataFrame) -> DataFrame:
    """Headline counts of an already filtered selection."""
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("is_rejected").alias("rejected"),
        F.count_if("is_overdue").alias("overdue"),
        F.count_if("is_repeat").alias("repeats"),
        F.count_if(_is("accepted")).alias("accepted"),
    )


def department_summary(df: DataFrame) -> DataFrame:
    """Per department: total, critical, all-clear flag and top issue."""
    s = with_top_issue(df, ["dept"], ["critical"])
    return s.select(
        "dept", "total", "critical", (F.col("critical") == 0).alias("all_clear"), "top_issue"
    )


def quality_rates(df: DataFrame) -> DataFrame:
    """Decision counts, acceptance, rejection and resolution percentages and
    mean age (one decimal, half to even); every field 0 on empty input."""
    agg = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_is("accepted")).alias("accepted"),
        F.count_if(_is("rejected")).alias("rejected"),
        F.count_if(_is("closed")).alias("closed"),
        F.count_if(_is("pending")).alias("pending"),
        F.sum("days_open").alias("_age_sum"),
    )
    total = F.col("total")
    mean_age = F.try_divide(F.col("_age_sum").cast("double") * 10.0, total.cast("double"))
    return agg.select(
        "total", "accepted", "rejected", "closed", "pending",
        (F.col("accepted") + F.col("closed")).alias("resolved"),
        percent(F.col("accepted"), total).alias("acceptance_pct"),
        percent(F.col("rejected"), total).alias("rejection_pct"),
        percent(F.col("accepted") + F.col("closed"), total).alias("resolution_pct"),
        F.coalesce(F.bround(mean_age, 0) / 10.0, F.lit(0.0)).alias("mean_age"),
    )


def quality_score(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The 0-100 quality score overall, or per group of ``by``."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    agg = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_is("accepted")).alias("_a"),
        F.count_if("is_overdue").alias("_o"),
        F.count_if("is_repeat").alias("_r"),
    )
    score = quality_score_expr(F.col("n"), F.col("_a"), F.col("_o"), F.col("_r"))
    return agg.select(*by, score.alias("score"), "n")


def department_scorecard(df: DataFrame) -> DataFrame:
    """Per department: score, band, decision and flag counts, top issue;
    ordered by score, lowest first."""
    s = with_top_issue(df, ["dept"], ["accepted", "rejected", "overdue", "repeats"])
    score = quality_score_expr(F.col("total"), F.col("accepted"), F.col("overdue"), F.col("repeats"))
    out = s.withColumn("score", score)
    return out.select(
        "dept", "score", band(F.col("score")).alias("band"), "total", "accepted",
        "rejected", "overdue", "repeats", "top_issue",
    ).orderBy("score", "dept")


def customer_summary(df: DataFrame) -> DataFrame:
    """Per customer across sources: counts, acceptance % and top issue;
    largest customers first."""
    s = with_top_issue(df, ["customer"], ["accepted", "rejected", "repeats", "overdue"])
    return s.select(
        "customer", "total", "accepted", "rejected", "repeats", "overdue",
        percent(F.col("accepted"), F.col("total")).alias("acceptance_pct"),
        "top_issue",
    ).orderBy(F.desc("total"), "customer")


def issue_risk(df: DataFrame) -> DataFrame:
    """Per issue: counts and a High, Medium or Low risk rating."""
    agg = df.filter(F.col("issue").isNotNull()).groupBy("issue").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("is_rejected").alias("rejected"),
        F.count_if("is_repeat").alias("repeats"),
        F.count_if("is_overdue").alias("overdue"),
    )
    risk = (
        F.when((F.col("rejected") > 2) | (F.col("repeats") > 3), "High")
        .when(F.col("repeats") > 1, "Medium")
        .otherwise("Low")
    )
    return agg.withColumn("risk", risk).orderBy(F.desc("total"), "issue")


def facet_values(df: DataFrame, columns: Sequence[str] = ("dept", "decision", "customer", "issue")) -> DataFrame:
    """Distinct non-null values users can pick for each filter column."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in columns])
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.facet", "p.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )


def source_quality(df: DataFrame) -> DataFrame:
    """Per source: decision and flag counts, acceptance % and quality score."""
    agg = df.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_is("accepted")).alias("accepted"),
        F.count_if("is_rejected").alias("rejected"),
        F.count_if("is_overdue").alias("overdue"),
        F.count_if("is_repeat").alias("repeats"),
    )
    return agg.select(
        "source_id", "total", "accepted", "rejected", "overdue", "repeats",
        percent(F.col("accepted"), F.col("total")).alias("acceptance_pct"),
        quality_score_expr(F.col("total"), F.col("accepted"), F.col("overdue"), F.col("repeats")).alias("score"),
    )


def monthly_quality_trend(df: DataFrame) -> DataFrame:
    """Per month of registration: volume, decision and flag counts, score."""
    agg = (
        df.filter(F.col("registered_at").isNotNull())
        .groupBy(F.date_format("registered_at", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(_is("accepted")).alias("accepted"),
            F.count_if("is_rejected").alias("rejected"),
            F.count_if("is_overdue").alias("overdue"),
            F.count_if("is_repeat").alias("repeats"),
        )
    )
    return agg.select(
        "month", "total", "accepted", "rejected", "overdue", "repeats",
        quality_score_expr(F.col("total"), F.col("accepted"), F.col("overdue"), F.col("repeats")).alias("score"),
    ).orderBy("month")


# Upper bounds (inclusive, in days) of the age bands of open complaints; the
# last band holds everything older.
AGE_BANDS = (2, 7, 30)


def aging_buckets(df: DataFrame, bands: Sequence[int] = AGE_BANDS) -> DataFrame:
    """Open complaints per department by age band.

    Open means neither closed nor accepted.  Band ``upto_N`` counts ages up
    to N days (undated and future-dated complaints fall in the first band),
    ``over_M`` those older than the last bound; ``overdue`` and ``oldest``
    complete the row.
    """
    from loomwatch.operators.enrich import resolved

    open_rows = df.filter(F.col("dept").isNotNull() & ~resolved("decision"))
    aggs = []
    lower = None
    for upper in bands:
        cond = F.col("days_open") <= upper
        if lower is not None:
            cond = cond & (F.col("days_open") > lower)
        aggs.append(F.count_if(cond).alias(f"upto_{upper}"))
        lower = upper
    aggs.append(F.count_if(F.col("days_open") > lower).alias(f"over_{lower}"))
    return open_rows.groupBy("dept").agg(
        F.count(F.lit(1)).alias("open_rows"),
        *aggs,
        F.count_if("is_overdue").alias("overdue"),
        F.max("days_open").alias("oldest"),
    )


def response_times(df: DataFrame, in_time: int = ACTION_WITHIN_HOURS // 24) -> DataFrame:
    """Per department, the days from registration to corrective action.

    The day of an action is the first month/day/year date in its text.  Actions
    without one, or with one before the registration, are ``undated``;
    complaints without action are ``unanswered``.
    """
    written = F.regexp_extract("corrective_action", r"(?<![0-9])[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}(?![0-9])", 0)
    acted = F.coalesce(action_done(F.col("corrective_action")), F.lit(False))
    days = F.date_diff(parse_day(written, "M/d/yyyy").cast("date"), F.to_date("registered_at")).cast("bigint")
    rows = df.filter(F.col("dept").isNotNull()).select("dept", acted.alias("acted"), F.when(acted & (days >= 0), days).alias("days"))
    return rows.groupBy("dept").agg(
        F.count("days").alias("answered"),
        F.count_if(F.col("days") <= in_time).alias("in_time"),
        F.percentile("days", 0.5).alias("median_days"),
        F.max("days").alias("longest_days"),
        F.count_if(F.col("acted") & F.col("days").isNull()).alias("undated"),
        F.count_if(~F.col("acted")).alias("unanswered"),
    )
