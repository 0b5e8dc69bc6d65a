"""Key-account feeds: CSV exports whose headers differ by account.

The raw lines of every feed file arrive in one table.  Instead of one scan
per file, the jobs resolve each file's header once into a small *layout*
row (which field feeds which canonical column) and join the layouts to the
lines: one scan covers every feed, and the plan does not grow with the
number of files or accounts.  Fields are split by a quote-aware regular
expression inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwatch.functions import blank_to_null, csv_fields, parse_register_date
from loomwatch.functions.text import drop_trailing_cr
from loomwatch.settings import ACCOUNT_KIND

# Header rules: which header supplies each canonical column.  The first
# header, left to right, that matches wins; the comment gives the fallback
# used when none matches.
SERIAL_HEADERS = ("Sr no", "SRNO")          # else the first header
DATE_HEADER = "CTG RECD DATE"               # else the third header
DECISION_HEADER = "qa decision"             # lower-cased, exact; else 'Pending'
ISSUE_WORDS = ("complaint", "desc")         # lower-cased, both contained
ISSUE_HEADER = "Complian"                   # exact; else ''
DEPT_HEADER = "Dept"                        # exact; else 'Unknown'
ACTION_WORD = "corrective"                  # lower-cased, contained; else null
CAUSE_HEADER = "route cause analysis"       # lower-cased, exact; else null
NAME_HEADER = "Name"                        # exact; else null (account name fill)

# Values used when a feed has no header for the column.
FALLBACK_DECISION = "Pending"
FALLBACK_ISSUE = ""
FALLBACK_DEPT = "Unknown"

# A header needs at least this many fields for the file to be usable.
MIN_HEADER_FIELDS = 3

LAYOUT_COLUMNS = [
    "file_path", "source_id", "usable", "sr_no_header", "date_header",
    "decision_header", "issue_header", "dept_header", "action_header",
    "cause_header", "name_header",
]

FEED_COLUMNS = [
    "source_id", "source_ord", "file_path", "line_no", "sr_no", "registered_at",
    "customer", "issue", "dept", "decision_raw", "root_cause",
    "corrective_action", "has_action_col",
]


def _first_index(fields: Column, predicate) -> Column:
    """1-based position of the first field satisfying ``predicate``; 0 if none."""
    return F.array_position(F.transform(fields, predicate), True)


def _index_of(fields: Column, name: str) -> Column:
    return F.array_position(fields, F.lit(name))


def _either(first: Column, second: Column) -> Column:
    return F.when(first > 0, first).otherwise(second)


def file_sources(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct feed files and the registered account whose path prefixes them.

    Every prefix of a file path is generated (bounded by the path length)
    so that the registry match is an equi-join against the small registry;
    when several registry paths prefix one file, the longest wins.  Files
    under folders that no registry path prefixes are dropped.
    """
    files = lines.select("file_path").distinct()
    # The registry has one row per key account: a small, fixed table.
    matched = _prefixes(files).join(
        F.broadcast(registry.select("path", "source_id", "source_ord")), "path"
    )
    best = matched.groupBy("file_path").agg(
        F.min(F.struct(-F.length("path"), "source_ord", "source_id")).alias("m")
    )
    return best.select("file_path", "m.source_id", "m.source_ord")


def _header_positions(fields: Column) -> dict[str, Column]:
    """1-based position of the header supplying each column, 0 if none."""
    def lower(x: Column) -> Column:
        return F.lower(x)

    return {
        "sr_no": _either(
            _index_of(fields, SERIAL_HEADERS[0]),
            _either(_index_of(fields, SERIAL_HEADERS[1]), F.lit(1)),
        ),
        "date": _either(_index_of(fields, DATE_HEADER), F.lit(3)),
        "decision": _first_index(fields, lambda x: lower(x) == DECISION_HEADER),
        "issue": _either(
            _first_index(
                fields,
                lambda x: lower(x).contains(ISSUE_WORDS[0]) & lower(x).contains(ISSUE_WORDS[1]),
            ),
            _index_of(fields, ISSUE_HEADER),
        ),
        "dept": _index_of(fields, DEPT_HEADER),
        "action": _first_index(fields, lambda x: lower(x).contains(ACTION_WORD)),
        "cause": _first_index(fields, lambda x: lower(x) == CAUSE_HEADER),
        "name": _index_of(fields, NAME_HEADER),
    }


def _prefixes(df: DataFrame) -> DataFrame:
    """Every prefix of each row's ``file_path``, as ``path``."""
    return df.withColumn(
        "path",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.length("file_path")),
                lambda n: F.substring(F.col("file_path"), F.lit(1), n),
            )
        ),
    )


def header_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Header line of every file with one, with the account it belongs to.

    One small aggregation resolves the longest matching registry path and
    drops re-delivered copies of a header line at the same time.
    """
    heads = lines.filter(F.col("line_no") == 0).select(
        "file_path", drop_trailing_cr("line").alias("header")
    )
    # The registry has one row per key account: a small, fixed table.
    matched = _prefixes(heads).join(
        F.broadcast(registry.select("path", "source_id", "source_ord")), "path"
    )
    best = matched.groupBy("file_path").agg(
        F.min(F.struct(-F.length("path"), "source_ord", "source_id")).alias("m"),
        F.min("header").alias("header"),
    )
    return best.select("file_path", "m.source_id", "m.source_ord", "header")


def _unique_headers(fields: Column) -> Column:
    """The header texts, with ``.1``, ``.2`` and so on behind those that stood further left."""

    def fresh(seen: Column, x: Column) -> Column:
        tries = F.transform(F.sequence(F.lit(1), F.size(fields)), lambda k: F.concat(x, F.lit("."), k.cast("string")))
        free = F.filter(tries, lambda t: ~F.array_contains(seen, t) & ~F.array_contains(fields, t))
        return F.when(F.array_contains(seen, x), F.get(free, F.lit(0))).otherwise(x)

    return F.aggregate(fields, F.array().cast("array<string>"), lambda seen, x: F.concat(seen, F.array(fresh(seen, x))))


def _extra_fields(fields: Column, used: Column) -> Column:
    """Places and names of the header fields that supply no canonical column."""
    named = F.transform(_unique_headers(fields), lambda x, i: F.struct((i + 1).alias("place"), x.alias("name")))
    return F.filter(named, lambda f: ~F.array_contains(used, f["place"]))


def _resolve(h: DataFrame) -> DataFrame:
    """Layout columns from ``file_path``, ``source_id``, ``source_ord`` and
    the header text (null when the file has no header line)."""
    h = h.withColumn("fields", F.when(F.col("header").isNotNull(), csv_fields("header")))
    fields = F.col("fields")
    n = F.coalesce(F.size(fields), F.lit(0))
    usable = n >= MIN_HEADER_FIELDS
    positions = {
        k: F.when(usable & (pos > 0), pos.cast("int"))
        for k, pos in _header_positions(fields).items()
    }
    used = F.array_compact(F.array(*positions.values()))
    return h.select(
        "file_path",
        "source_id",
        "source_ord",
        usable.alias("usable"),
        _extra_fields(fields, used).alias("extra_fields"),
        *[F.try_element_at(fields, pos).alias(f"{k}_header") for k, pos in positions.items()],
        *[pos.alias(f"{k}_idx") for k, pos in positions.items()],
        F.when(F.col("header").isNotNull(), n).alias("header_fields"),
    )


def usable_layouts(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Layouts of the registered files that can be read (header of at least
    three fields): all that reading the data lines needs."""
    return _resolve(header_lines(lines, registry)).filter("usable")


def feed_layouts(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Resolve every registered feed file's header into a layout row.

    One row per distinct file that a registry path prefixes.  ``*_header``
    names the header supplying each canonical column (null where the
    fallback applies) and ``*_idx`` its 1-based field position, used to read
    the data lines.  A file is usable when its header has at least three
    fields; for other files, including files without a header line, every
    header column is null.
    """
    files = file_sources(lines, registry)
    heads = header_lines(lines, registry).select("file_path", "header")
    return _resolve(files.join(heads, "file_path", "left"))


def layout_view(layouts: DataFrame) -> DataFrame:
    """The public columns of :func:`feed_layouts`."""
    return layouts.select(*LAYOUT_COLUMNS)


def _field(idx: str) -> Column:
    return blank_to_null(F.try_element_at(F.col("fields"), F.col(idx)))


def _split_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """The fields of every data line of the usable files, with the file's layout."""
    data = lines.filter(F.col("line_no") > 0).select(
        "file_path", "line_no", drop_trailing_cr("line").alias("text")
    ).filter(F.col("text") != "")
    return data.join(layouts.filter("usable"), "file_path").withColumn("fields", csv_fields("text"))


def feed_rows(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Canonical complaint rows of every usable feed file.

    One row per data line (``line_no`` above 0) that is not empty once a
    trailing carriage return is dropped; repeated lines stay.  Each column
    takes the field under its resolved header; a missing or empty field is
    null, extra fields are ignored, and text is kept untrimmed.
    """
    joined = _split_lines(lines, layouts)
    action = _field("action_idx")
    return joined.select(
        "source_id",
        "source_ord",
        F.lit(ACCOUNT_KIND).alias("source_kind"),
        "file_path",
        "line_no",
        _field("sr_no_idx").alias("sr_no"),
        parse_register_date(_field("date_idx")).alias("registered_at"),
        _field("name_idx").alias("customer"),
        F.when(F.col("issue_idx").isNull(), F.lit(FALLBACK_ISSUE))
        .otherwise(_field("issue_idx")).alias("issue"),
        F.when(F.col("dept_idx").isNull(), F.lit(FALLBACK_DEPT))
        .otherwise(_field("dept_idx")).alias("dept"),
        F.when(F.col("decision_idx").isNull(), F.lit(FALLBACK_DECISION))
        .otherwise(_field("decision_idx")).alias("decision_raw"),
        _field("cause_idx").alias("root_cause"),
        action.alias("corrective_action"),
        F.col("action_idx").isNotNull().alias("has_action_col"),
    )


def read_account_feed(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Every registered feed's data lines in canonical complaint columns."""
    return feed_rows(lines, usable_layouts(lines, registry)).select(*FEED_COLUMNS)


def feed_extras(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """The fields of every feed row that no canonical column takes, as a map.

    All rows of a file have the same keys, its own header texts; an empty or
    missing field is null, and text is kept as delivered.
    """
    rows = _split_lines(lines, usable_layouts(lines, registry))
    entries = F.transform(
        "extra_fields",
        lambda f: F.struct(f["name"], blank_to_null(F.get(F.col("fields"), f["place"] - 1))),
    )
    return rows.select(
        "file_path", "line_no", "source_id", _field("sr_no_idx").alias("sr_no"), F.map_from_entries(entries).alias("extras")
    )


def feed_status(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered feed: files found, rows contributed and a status.

    ``missing`` when no file starts with the registry path, ``unusable``
    when files exist but none has a usable header, ``found`` otherwise.  A
    broken feed contributes no rows and never stops the others.
    """
    layouts = feed_layouts(lines, registry)
    files = lines.select("file_path").distinct()
    per_path = _prefixes(files).join(F.broadcast(registry.select("path")), "path").groupBy(
        "path"
    ).agg(F.count("*").alias("files"))
    usable_files = layouts.groupBy("source_id").agg(
        F.count_if("usable").alias("usable_files")
    )
    rows = feed_rows(lines, layouts).groupBy("source_id").agg(F.count(F.lit(1)).alias("rows"))
    files_n = F.coalesce(F.col("files"), F.lit(0)).cast("bigint")
    out = (
        registry.join(per_path, "path", "left")
        .join(usable_files, "source_id", "left")
        .join(rows, "source_id", "left")
    )
    return out.select(
        "source_id",
        "source_ord",
        files_n.alias("files"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.when(files_n == 0, "missing")
        .when(F.coalesce(F.col("usable_files"), F.lit(0)) == 0, "unusable")
        .otherwise("found")
        .alias("status"),
    )


def feed_line_checks(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per feed file: blank, short, repeated and unreadable-date line counts.

    ``short`` lines have fewer fields than the header; ``repeated`` counts
    non-blank lines beyond the first of each distinct text; ``bad_date``
    counts lines of usable files whose date field is non-empty yet does not
    read as a date.
    """
    layouts = feed_layouts(lines, registry)
    data = lines.filter(F.col("line_no") > 0).select(
        "file_path", drop_trailing_cr("line").alias("text")
    )
    j = data.join(
        layouts.select("file_path", "usable", "header_fields", "date_idx"), "file_path"
    )
    j = j.withColumn("blank", F.col("text") == "").withColumn(
        "fields", F.when(~F.col("blank"), csv_fields("text"))
    )
    date_field = F.try_element_at(F.col("fields"), F.col("date_idx"))
    bad_date = (
        ~F.col("blank")
        & F.col("usable")
        & date_field.isNotNull()
        & (date_field != "")
        & parse_register_date(date_field).isNull()
    )
    per_file = j.groupBy("file_path").agg(
        F.count("*").alias("data_lines"),
        F.count_if("blank").alias("blank"),
        F.count_if(~F.col("blank") & (F.size("fields") < F.col("header_fields"))).alias("short"),
        (F.count_if(~F.col("blank")) - F.count_distinct(F.when(~F.col("blank"), F.col("text"))))
        .alias("repeated"),
        F.count_if(bad_date).alias("bad_date"),
    )
    zero = F.lit(0).cast("bigint")
    return layouts.select("file_path").join(per_file, "file_path", "left").select(
        "file_path",
        *[
            F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
            for c in ("data_lines", "blank", "short", "repeated", "bad_date")
        ],
    )
