"""DataFrame-to-DataFrame operators over bars, quotes, history and forecasts."""
