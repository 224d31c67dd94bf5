"""Tests for the loadstone library."""
