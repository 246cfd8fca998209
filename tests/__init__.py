"""Tests of the stepfree library."""
