"""Structured Streaming jobs that keep stored tables up to date as metric files arrive.

Late data is always accepted, so there are no watermarks. Results are independent of delivery
order and micro-batch boundaries.
"""
