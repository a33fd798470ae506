"""Analytic jobs over the telemetry tables, one function per job.

Each job function takes the session and the folder holding the tables and
returns the job's result as a DataFrame, leaving the action to the caller.
"""
