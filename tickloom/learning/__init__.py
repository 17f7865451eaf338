"""Models for anomaly detection, forecasting, trade side inference, regimes and price impact."""
