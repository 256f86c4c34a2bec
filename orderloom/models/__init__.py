"""Seasonality, forecasting, pricing, market basket and customer models fitted to order data."""
