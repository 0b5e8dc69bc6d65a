"""Business rules shared by all jobs.

The values are the defaults of the complaint-handling process; every job
accepts overrides through its parameters.
"""

# Days a complaint may stay without a corrective action before it is overdue.
OVERDUE_AFTER_DAYS = 2

# Days after which a complaint counts as aged in reports.
AGED_AFTER_DAYS = 5

# Weights of the 0-100 quality score: acceptance, timeliness, no repeats.
SCORE_WEIGHTS = (50.0, 30.0, 20.0)

# Score bands: a score at or above the first bound is Good, at or above the
# second Average, anything lower Poor.
BAND_GOOD = 75
BAND_AVERAGE = 50

# Number of detail rows a report shows before summarising the rest.
REPORT_DETAIL_ROWS = 12

# Close of the reporting period the standard jobs evaluate ages against.
PERIOD_END = "2026-06-30 12:00:00"

# Source identifier and display kind of the common register.
COMMON = "common"
COMMON_KIND = "Common"
ACCOUNT_KIND = "Big Customer"

# Department whose route receives alarms of departments without their own.
DEFAULT_ROUTE = "Other"

# Choice in the intake form that is replaced by the submitter's own text.
OTHER_CHOICE = "Other (specify)"

# Decisions that close a complaint (compared lower-cased).
RESOLVED_DECISIONS = ("closed", "accepted")

# Hours after registration in which an alarm asks for action, and after its
# first alarm when a complaint still without action goes to senior management.
ACTION_WITHIN_HOURS = 48
ESCALATE_AFTER_HOURS = 72
