"""Structured Streaming jobs.

Results are independent of micro-batch boundaries, and late data is never dropped. Bookings are
corrected months after they are made, so the jobs set no watermark.
"""
