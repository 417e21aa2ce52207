"""Power plant fuel consumption: yearly CSV files processed through bronze, silver and gold layers."""
