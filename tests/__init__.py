"""Tests for the wakeline library."""
