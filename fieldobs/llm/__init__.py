"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Per-document operators return their input with columns added. Existing columns with the same names are overwritten,
all other columns pass through, duplicate rows are preserved, and null text is treated as empty.
"""
