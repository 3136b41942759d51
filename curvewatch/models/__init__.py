"""Statistical and ML models for data repair, segmentation, forecasting, clustering and effect estimation."""
