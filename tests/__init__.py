"""Tests for the library. All data they generate is synthetic."""
