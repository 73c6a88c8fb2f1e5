"""Dimension tables for prescribing data: drugs, practices, CCGs and geography."""
