"""Structured Streaming jobs that incrementally update stored tables as files arrive.

No job uses a watermark. Payments are entered months late and dates are mistyped, so any cutoff
would silently drop payments. Each job instead retains enough state to handle arbitrarily late data.
"""
