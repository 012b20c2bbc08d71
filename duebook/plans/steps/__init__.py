"""Intermediate results of the daily reports, for tracing how a value was derived.

Each step applies one business rule to the full tables, using the same operators as the reports,
and returns its inputs alongside its result. Filter a step by contract to debug an incorrect value.
"""
