"""Business vocabulary of the membership lifecycle.

Event names, feed statuses and cancel reasons are matched exactly
(case-sensitive). The active flag and tie rank of each event type are
input data in ``event_types``; nothing here hard-codes them.
"""

from __future__ import annotations

from datetime import date

# Event type names, grouped by the role they play in the lifecycle.
CREATE = "Creation"
INITIAL = "Initial Payment"
PAY = "Recurring Payment"
REFUND = "Refund"
PENDING = "Pending Cancellation"
PAUSED = "Paused"
RESUMED = "Resumed"
FAIL_TYPES = ("Missed Payment", "Assumed Tokenization Issue", "Declined Payment")
UPGRADE_TYPES = ("Upgraded From Active", "Upgraded From Inactive")
CANCEL_TYPES = ("Cancelled", "Assumed Cancelled", "Default Cancelled")
ASSUMED_CANCEL = "Assumed Cancelled"

# Cancel reasons (cancel_action / cancel_reason values).
REASON_PAYMENT_ISSUE = "Payment Issue"
REASON_REFUND = "Refund"
REASON_REQUESTED = "Cancel Requested"
REASON_ASSUMED = "Cancel Assumed"
REASON_CANCELLED = "Cancelled"
REASON_UPGRADED = "Upgraded"
REASON_LAPSED = "Lapsed"
REASON_TERM_ROLLER = "Term Roller"

# Cancel actions whose own date is also the termination date.
TERMINATING_ACTIONS = (REASON_PAYMENT_ISSUE, REASON_REFUND, REASON_UPGRADED, REASON_LAPSED)

# External feed statuses that mean the membership is closed.
FEED_TERMINATED = "Terminated"
FEED_UPGRADED = "Upgraded"
FEED_ACTIVE = "Active"
CLOSED_FEED_STATUSES = (FEED_TERMINATED, FEED_UPGRADED)

# A membership whose last payment (or join) is this many days old has lapsed.
LAPSE_DAYS = 33

# Lower-cased payment frequencies of monthly and annual tickets (not trimmed).
MONTHLY = "monthly"
ANNUAL = "annual"

# Product scope of the membership report, compared in lower case.
ANNUAL_SUBGROUP = "annual"
MEMBER_WORD = "member"
ACTIVATION_FEE_SUFFIX = "membership activation fee"

# Report date used when a caller gives none: the last day of the loaded history.
DEFAULT_AS_OF = date(2024, 12, 31)
