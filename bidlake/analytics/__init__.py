"""Analytics on service demand, filing trends and applicants."""
