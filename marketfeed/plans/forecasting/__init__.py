"""The price forecasting model, its feature engineering and validation, and auxiliary models."""
