"""Column helpers (text, time, words) and pandas UDFs for what built-in expressions cannot say."""
