"""Models trained on session totals: segmentation, forecasting, abuse scoring and outlier detection."""
