"""Archives, input tables, history tables and the keyed serving store."""
