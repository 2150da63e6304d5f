"""Structured Streaming jobs that update stored tables incrementally as files arrive.

None of them uses a watermark: corrections can arrive arbitrarily late, and results must not depend
on arrival order or micro-batch boundaries.
"""
