"""A streaming runner for any `IncrementalTable`, plus tables designed for streaming input.

There are no watermarks: late messages are never dropped and instead correct the stored rows.
"""

from loanbook.streaming.runner import catch_up, follow

__all__ = ["catch_up", "follow"]
