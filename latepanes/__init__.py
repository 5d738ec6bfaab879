"""latepanes: event-time payment analytics on Spark.

Confirmed totals per merchant and time window when payment records arrive out
of order, repeated or late; an audit of why each record was counted or not;
accumulating early, on-time and late panes; and sinks that stay correct when
writes are retried.
"""

from latepanes.policy import DEFAULT_POLICY, WindowPolicy

__all__ = ["DEFAULT_POLICY", "WindowPolicy"]
