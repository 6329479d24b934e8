"""Reports on the polled history of quotes, profiles, financials, news and listings."""
