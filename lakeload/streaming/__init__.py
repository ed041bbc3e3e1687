"""Streaming versions of the jobs. Results are independent of arrival order, micro-batch boundaries and restarts."""
