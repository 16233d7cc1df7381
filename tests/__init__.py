"""Tests for the fieldobs library."""
