"""Tests for the salesmill library."""
