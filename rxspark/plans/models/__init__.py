"""Statistical models: peer grouping, weight estimation, forecasting and outlier detection."""
