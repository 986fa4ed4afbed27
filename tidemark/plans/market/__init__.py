"""Market analytics: candles, calendar metrics, attribute history and deregistration risk."""
