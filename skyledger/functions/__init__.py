"""Column expressions for parsing (numbers, dates, intervals, CSV, HTML), statistics and binning."""
