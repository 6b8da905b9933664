"""Models trained on sales data. Forecasts hold out the most recent days and return their actuals for comparison."""
