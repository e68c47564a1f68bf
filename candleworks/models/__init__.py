"""Models trained on candles and logs."""
