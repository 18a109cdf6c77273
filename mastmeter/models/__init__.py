"""Models fitted on archived messages: forecasts, predictions, segments and scores."""
