"""Spending time series, summary tables and analyses built on the prescribing table."""
