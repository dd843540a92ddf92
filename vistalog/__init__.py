"""Spark jobs for app event logs and article collections.

See the README for the package layout; the jobs over a table folder live in
:mod:`vistalog.plans`, the streaming jobs in :mod:`vistalog.streaming`.
"""
