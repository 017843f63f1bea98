"""Jobs that fit statistical models to sales data: valuations, price indexes and forecasts."""
