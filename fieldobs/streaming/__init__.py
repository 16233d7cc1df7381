"""Streaming jobs that incrementally update results as export files arrive.

Each job monitors a directory, tracks progress in ``checkpoint`` under its output directory, and can be restarted
at any time without losing or duplicating rows. By default it processes the available files and exits; with a
trigger interval it keeps running. As in ``fieldobs.plans``, jobs take paths and queries take a data directory,
whose exports they read as a stream.
"""
