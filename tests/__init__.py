"""Tests for the ledgerflow library."""
