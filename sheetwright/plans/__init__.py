"""Tariff jobs and reports, composed from operators, sources and sinks.

Functions that return a DataFrame are read-only. Functions that return a ``JobResult`` write and publish output.
"""
