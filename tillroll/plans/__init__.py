"""Query plans of the retail mart: conform, join, summarize, report, audit.

Modules hold ``DataFrame -> DataFrame`` steps; :mod:`tillroll.plans.jobs`
wires them to inputs and tables as runnable jobs.
"""
