"""Sources and sinks: staged CSV files, file inventories and stored layer tables."""
