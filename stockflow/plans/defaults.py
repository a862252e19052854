"""Default reporting dates for the job functions.

The dates are fixed so that results are reproducible. The CLI shifts them relative to the current date.
"""

from datetime import date, timedelta

# A day in the reporting week, and the dates of that week's opening and closing snapshots.
AS_OF = "2024-06-19"
OPENING_DAY = "2024-06-17"
CLOSING_DAY = "2024-06-23"

# The six-month backlog period, and the end of the demand forecast's training window within it.
FIRST_DAY = "2024-01-01"
LAST_DAY = "2024-06-30"
LAST_TRAINING_DAY = "2024-06-02"

# Train/test split: models are trained on rows before this date and predict the rest.
PREDICT_FROM = "2024-05-01"

# The month of orders to audit; the end date is exclusive.
AUDIT_SINCE = "2024-04-01"
AUDIT_UNTIL = "2024-05-01"

# Initial cursors for the two feeds.
SINCE_ID = 1
CREATED_AFTER = "2024-01-01T00:00:00"


def shift_default_dates(today: date) -> dict[str, str]:
    """Map each default date to its equivalent relative to ``today`` instead of ``AS_OF``."""

    def month_start(month_offset: int) -> date:
        year, month = divmod(12 * today.year + today.month - 1 + month_offset, 12)
        return date(year, month + 1, 1)

    monday = today - timedelta(days=today.weekday())
    shifted_dates = {
        AS_OF: today,
        OPENING_DAY: monday,
        CLOSING_DAY: monday + timedelta(days=6),
        FIRST_DAY: month_start(-5),
        LAST_DAY: month_start(1) - timedelta(days=1),
        LAST_TRAINING_DAY: monday - timedelta(days=15),
        AUDIT_SINCE: month_start(-2),
        CREATED_AFTER: f"{month_start(-5)}T00:00:00",
    } | dict.fromkeys((PREDICT_FROM, AUDIT_UNTIL), month_start(-1))
    return {default: str(shifted) for default, shifted in shifted_dates.items()}
