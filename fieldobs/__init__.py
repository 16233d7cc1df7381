"""Spark jobs that clean, map and analyse machine-identified bird recordings."""

__version__ = "0.1.0"
