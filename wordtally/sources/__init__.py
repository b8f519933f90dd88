"""Sources and sinks: JSON Lines parsing, Parquet publishing, report history."""
