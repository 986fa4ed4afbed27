"""Models on the daily fact table: return forecasting, price-drop classification and clustering."""
