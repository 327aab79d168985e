"""Whole jobs: fixed attestation migrations, mapping-driven migration, league reports."""
